import pytest
from pyspark.sql import Row

from tests.conftest import assert_same_rows
from tests.fixtures import frame, question_frame, solution_frame
from vellum import schemas
from vellum.operators import edits as ops
from vellum.plans import edits

CASES = [
    (edits.ingest_custom_tags, edits.INGEST_TAGS_SQL),
    (edits.summarize_release_outcomes, edits.OUTCOME_SUMMARY_SQL),
    (edits.remove_custom_tag, edits.REMOVE_TAG_SQL),
    (edits.match_documents, edits.MATCH_DOCUMENTS_SQL),
    (edits.prune_empty_taxonomy, edits.PRUNE_TAXONOMY_SQL),
    (edits.upsert_video_tag, edits.UPSERT_VTAG_SQL),
    (edits.upsert_video_tag2, edits.UPSERT_VTAG2_SQL),
    (edits.fill_blank_legacy_vtag, edits.FILL_LEGACY_VTAG_SQL),
    (edits.touch_learning_objectives, edits.TOUCH_OBJECTIVES_SQL),
    (edits.backup_latest_arrays, edits.BACKUP_ARRAYS_SQL),
    (edits.apply_taxonomy_release, edits.APPLY_RELEASE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_edit_jobs_match_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def requests(spark, rows):
    return frame(spark, schemas.TAG_REQUESTS, rows)


def test_ingest_outcomes_and_rerun(spark):
    qs = question_frame(spark, [
        dict(_id="a", oldQuestionId=1, version=1, customTags=None),
        dict(_id="b", oldQuestionId=1, version=2, customTags=[dict(tag_name="pyq", value="no")]),
        dict(_id="c", oldQuestionId=2, version=1, customTags=[])])
    req = requests(spark, [
        dict(input_pos=0, file_name="f", old_question_id=" 1 ", custom_tag_name="pyq"),
        dict(input_pos=1, file_name="f", old_question_id="1", custom_tag_name="pyq"),
        dict(input_pos=2, file_name="f", old_question_id="9", custom_tag_name="pyq"),
        dict(input_pos=3, file_name="f", old_question_id="1.0", custom_tag_name="pyq"),
        dict(input_pos=4, file_name="f", old_question_id="2", custom_tag_name="nan"),
        dict(input_pos=5, file_name="f", old_question_id="2", custom_tag_name="Hard"),
        dict(input_pos=6, file_name="f", old_question_id="1", custom_tag_name="Hard")])
    result, new = ops.ingest_custom_tags(qs, req)
    got = {r.input_pos: (r.outcome, r.docs_changed) for r in result.collect()}
    assert got == {0: ("success", 1), 1: ("already exists", 0), 2: ("not found", 0),
                   3: ("rejected", 0), 4: ("rejected", 0), 5: ("success", 1), 6: ("success", 2)}
    tags = {r._id: [t.tag_name for t in r.customTags] for r in new.collect()}
    assert tags == {"a": ["pyq", "Hard"], "b": ["pyq", "Hard"], "c": ["Hard"]}
    again, _ = ops.ingest_custom_tags(new, req)
    assert not [r for r in again.collect() if r.outcome == "success"]


def _video_docs(spark):
    return solution_frame(spark, [
        dict(_id="s1", oldQuestionId=1, videoSolutions=[dict(vTag="x")]),
        dict(_id="s2", oldQuestionId=1, videoSolutions=[dict(vTag=None, vTag2="y"), dict(vTag="old")]),
        dict(_id="s3", oldQuestionId=1, videoSolutions=[dict(vTag2="y"), dict()]),
        dict(_id="s4", oldQuestionId=1, videoSolutions=None),
        dict(_id="s5", oldQuestionId=1, videoSolutions=[dict(vTag2="z")])])


def test_video_tag_five_cases(spark):
    changes = spark.createDataFrame([Row(oldQuestionId=1, value="x", input_pos=0),
                                     Row(oldQuestionId=7, value="x", input_pos=1)])
    result, new = ops.upsert_video_tag(_video_docs(spark), changes, "vTag")
    got = {r._id: (r.outcome, r.vtags) for r in result.collect()}
    assert got == {"s1": ("skipped", ["x"]), "s2": ("updated", [None, "x"]),
                   "s3": ("updated", [None, "x"]), "s4": ("added", ["x"]),
                   "s5": ("added", [None, "x"]), None: ("skipped", None)}
    again, _ = ops.upsert_video_tag(new, changes, "vTag")
    assert {r.outcome for r in again.collect()} == {"skipped"}


def test_video_changes_last_wins_and_rejects(spark):
    req = requests(spark, [
        dict(input_pos=0, file_name="v", old_question_id="1", v_tag=" a "),
        dict(input_pos=1, file_name="v", old_question_id="1", v_tag="b"),
        dict(input_pos=2, file_name="v", old_question_id="x", v_tag="c"),
        dict(input_pos=3, file_name="v", old_question_id="2", v_tag="nan")])
    acc, rej = ops.video_changes(req, "v_tag", keep="last")
    assert [(r.oldQuestionId, r.value) for r in acc.collect()] == [(1, "b")]
    assert sorted(r.input_pos for r in rej.collect()) == [2, 3]
    first, _ = ops.video_changes(req, "v_tag", keep="first")
    assert [(r.oldQuestionId, r.value) for r in first.collect()] == [(1, "a")]


def test_prune_taxonomy_idempotent(spark):
    qs = question_frame(spark, [dict(_id="a", oldQuestionId=1, taxonomyData=[
        dict(taxonomyId="t", subjectId="s", topicId=" ", subtopicId="x"),
        dict(taxonomyId="t", subjectId="", topicId="p", subtopicId="x"), None])])
    result, new = ops.prune_taxonomy(qs)
    r = result.collect()[0]
    assert r.n_removed == 2 and len(r.taxonomyData) == 1
    again, _ = ops.prune_taxonomy(new)
    assert again.collect()[0].n_removed == 0


def test_release_replaces_whole_element_and_locks_latest(spark):
    qs = question_frame(spark, [
        dict(_id="a", oldQuestionId=1, version=1, taxonomyData=[dict(taxonomyId="t", conceptId="old")]),
        dict(_id="b", oldQuestionId=1, version=2, taxonomyData=None, customTags=[dict(tag_name="pyq")])])
    mapping = spark.createDataFrame([Row(question_id="1", taxonomy_id="t", class_id="c", subject_id="s",
                                         topic_id="p", subtopic_id="u", concept_id="", tag="pyq",
                                         file_name="f", line_no=1)])
    result, new = ops.apply_release(qs, ops.release_rows(mapping))
    got = {r._id: (r.tax_action, r.tag_added, r.questionQualityStatus) for r in result.collect()}
    assert got == {"a": ("replaced", True, None), "b": ("appended", False, 2)}
    docs = {r._id: r for r in new.collect()}
    assert docs["a"].taxonomyData[0].conceptId is None and docs["a"].taxonomyData[0].classId == "c"
    preview = ops.preview_changes(new, ops.apply_release(new, ops.release_rows(mapping))[1],
                                  ["taxonomyData", "customTags", "questionQualityStatus"])
    assert preview.count() == 0


def test_remove_custom_tag_keeps_null_elements(spark):
    qs = question_frame(spark, [dict(_id="a", oldQuestionId=1, customTags=[
        dict(tag_name="pyq"), None, dict(tag_name="PYQ"), dict(tag_name="pyq ")]),
        dict(_id="b", oldQuestionId=2, customTags=[dict(tag_name="x")])])
    result, new = ops.remove_custom_tag(qs, "pyq")
    rows = result.collect()
    assert len(rows) == 1 and rows[0].n_removed == 1 and len(rows[0].customTags) == 3
    assert ops.remove_custom_tag(new, "pyq")[0].count() == 0
