"""Change-list jobs: custom tags, video tags, taxonomy releases and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.text import digits_to_long, trim_ws
from vellum.operators import edits
from vellum.operators import search as search_ops
from vellum.plans import sqlparts as q
from vellum.plans.uploads import KEY_LIST_SQL
from vellum.sources import uploads
from vellum.sources.tables import Tables

DEFAULT_REMOVED_TAG = "pyq"
RELEASE_FIELDS = ["taxonomyData", "customTags", "questionQualityStatus"]


def ingest_custom_tags(spark: SparkSession, root: str) -> DataFrame:
    """Outcome per custom tag request row after adding the tags to every version."""
    t = Tables(spark, root)
    return edits.ingest_custom_tags(t.question_docs, t.tag_requests)[0]


def summarize_release_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Run totals and shares of the custom tag ingestion outcomes."""
    return edits.summarize_outcomes(ingest_custom_tags(spark, root))


def remove_custom_tag(spark: SparkSession, root: str, name: str = DEFAULT_REMOVED_TAG) -> DataFrame:
    """Documents that carried the tag, with the tag removed."""
    return edits.remove_custom_tag(Tables(spark, root).question_docs, name)[0]


def match_documents(spark: SparkSession, root: str) -> DataFrame:
    """Active, unlocked documents of the usual types that carry the ``pyq`` tag."""
    return edits.match_documents(Tables(spark, root).question_docs)


def prune_empty_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its taxonomy elements of empty levels dropped."""
    return edits.prune_taxonomy(Tables(spark, root).question_docs)[0]


def upsert_video_tag(spark: SparkSession, root: str) -> DataFrame:
    """Primary video tags set on every solution version of changed keys."""
    t = Tables(spark, root)
    changes, _ = edits.video_changes(t.tag_requests, "v_tag", keep="last")
    return edits.upsert_video_tag(t.solution_docs, changes, "vTag")[0]


def upsert_video_tag2(spark: SparkSession, root: str) -> DataFrame:
    """Secondary video tags set on every solution version of changed keys."""
    t = Tables(spark, root)
    changes, _ = edits.video_changes(t.tag_requests, "v_tag2", keep="last")
    return edits.upsert_video_tag(t.solution_docs, changes, "vTag2")[0]


def fill_blank_legacy_vtag(spark: SparkSession, root: str) -> DataFrame:
    """Legacy video tags filled where blank, with an outcome per key."""
    t = Tables(spark, root)
    changes, _ = edits.video_changes(t.tag_requests, "v_tag", keep="first")
    return edits.fill_blank_legacy_vtag(t.legacy_questions, changes)[0]


def touch_learning_objectives(spark: SparkSession, root: str) -> DataFrame:
    """Legacy content rows of listed keys with one space appended to the learning objective."""
    t = Tables(spark, root)
    return edits.touch_rows(t.legacy_content, uploads.listed_keys(t.upload_lines))[0]


def tag_request_keys(requests: DataFrame) -> DataFrame:
    oid = digits_to_long(trim_ws("old_question_id"))
    return (requests.where(F.col("custom_tag_name").isNotNull()).select(oid.alias("oldQuestionId"))
            .where(F.col("oldQuestionId").isNotNull()).distinct())


def backup_latest_arrays(spark: SparkSession, root: str) -> DataFrame:
    """The arrays a tag release changes, saved from each requested key's latest version."""
    t = Tables(spark, root)
    return edits.backup_latest(t.question_docs, tag_request_keys(t.tag_requests))


def release_mapping(lines: DataFrame) -> DataFrame:
    """Release lines of ``taxonomy_release_*_a.tsv`` files, one per legacy id."""
    a_files = lines.where(F.col("file_name").endswith("_a.tsv"))
    return edits.release_rows(uploads.parse_taxonomy_tsv(a_files))


def apply_taxonomy_release(spark: SparkSession, root: str) -> DataFrame:
    """Per document of a release key: taxonomy action, tag added and quality status."""
    t = Tables(spark, root)
    return edits.apply_release(t.question_docs, release_mapping(t.upload_lines))[0].drop("is_latest")


def preview_release_changes(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of the release: the fields that would change, with old and new values."""
    t = Tables(spark, root)
    release = release_mapping(t.upload_lines)
    before = t.question_docs.join(release.select("oldQuestionId"), "oldQuestionId", "left_semi")
    _, after = edits.apply_release(before, release)
    return edits.preview_changes(before, after, RELEASE_FIELDS)


def release_and_reindex(spark: SparkSession, root: str) -> DataFrame:
    """Search documents of released keys, rebuilt from the released question versions."""
    t = Tables(spark, root)
    release = release_mapping(t.upload_lines)
    keys = release.select("oldQuestionId")
    released_docs = t.question_docs.join(keys, "oldQuestionId", "left_semi")
    _, updated = edits.apply_release(released_docs, release)
    sols = t.solution_docs.join(keys, "oldQuestionId", "left_semi")
    docs = search_ops.build_language_documents(updated, sols, "qbank")
    return docs.select("_id", "content_position", "old_question_id", "custom_tags", "class_tax",
                       "subject_tax", "topic_tax", "sub_topic_tax", "concept_tax")


# ------------------------------------------------------------ reference SQL

_T = q.trim
_DIG_ID = q.digits_to_long(_T("old_question_id"))
_LISTED = (f"(SELECT DISTINCT old_question_id FROM ({KEY_LIST_SQL}) kl "
           f"WHERE old_question_id IS NOT NULL)")

_INGEST = f"""
WITH r AS (SELECT input_pos, old_question_id, custom_tag_name, {_DIG_ID} AS oid FROM tag_requests
           WHERE custom_tag_name IS NOT NULL),
acc AS (SELECT *, (oid IS NULL OR custom_tag_name IN ('', 'nan')) AS rej FROM r),
pairs AS (SELECT oid, custom_tag_name AS name, min(input_pos) AS fp FROM acc WHERE NOT rej GROUP BY 1, 2),
st AS (SELECT p.oid, p.name, p.fp, count(q._id) AS n_docs,
              count(q._id) FILTER (WHERE NOT coalesce(list_bool_or(list_transform(q.customTags,
                  lambda t: t.tag_name = p.name)), false)) AS changed
       FROM pairs p LEFT JOIN question_docs q ON q.oldQuestionId = p.oid GROUP BY 1, 2, 3)
SELECT a.input_pos, a.old_question_id, a.custom_tag_name,
       CASE WHEN a.rej THEN 'rejected' WHEN st.n_docs = 0 THEN 'not found'
            WHEN a.input_pos = st.fp AND st.changed > 0 THEN 'success' ELSE 'already exists' END AS outcome,
       CASE WHEN NOT a.rej AND a.input_pos = st.fp AND st.changed > 0 THEN st.changed ELSE 0 END AS docs_changed
FROM acc a LEFT JOIN st ON NOT a.rej AND st.oid = a.oid AND st.name = a.custom_tag_name
"""

# Reference SQL for ingest_custom_tags.
INGEST_TAGS_SQL = _INGEST

# Reference SQL for summarize_release_outcomes.
OUTCOME_SUMMARY_SQL = f"""
WITH o AS ({_INGEST}),
g AS (SELECT outcome, count(*) AS n_rows, CAST(sum(docs_changed) AS BIGINT) AS docs_changed FROM o GROUP BY 1
      UNION ALL SELECT 'total', count(*), CAST(coalesce(sum(docs_changed), 0) AS BIGINT) FROM o)
SELECT outcome, n_rows, docs_changed, n_rows / (SELECT count(*) FROM o) AS share FROM g
"""

# Reference SQL for remove_custom_tag (name pyq).
REMOVE_TAG_SQL = """
WITH k AS (SELECT *, list_filter(customTags, lambda t: NOT coalesce(t.tag_name = 'pyq', false)) AS kept
           FROM question_docs)
SELECT _id, oldQuestionId, CAST(len(customTags) - len(kept) AS INTEGER) AS n_removed, kept AS customTags
FROM k WHERE coalesce(list_bool_or(list_transform(customTags, lambda t: coalesce(t.tag_name = 'pyq', false))),
                      false)
"""

# Reference SQL for match_documents.
MATCH_DOCUMENTS_SQL = """
SELECT _id, oldQuestionId FROM question_docs
WHERE status = 2 AND type IN (1, 2, 3) AND questionQualityStatus IS DISTINCT FROM 2
  AND coalesce(list_bool_or(list_transform(customTags, lambda t: t.tag_name = 'pyq')), false)
"""

# Reference SQL for prune_empty_taxonomy.
PRUNE_TAXONOMY_SQL = """
WITH k AS (SELECT *, list_filter(coalesce(taxonomyData, []), lambda e: e IS NOT NULL
             AND e.subjectId IS NOT NULL AND e.subjectId <> '' AND e.topicId IS NOT NULL
             AND e.topicId <> '' AND e.subtopicId IS NOT NULL AND e.subtopicId <> '') AS kept
           FROM question_docs WHERE oldQuestionId IS NOT NULL)
SELECT _id, oldQuestionId, CASE WHEN len(kept) > 0 THEN kept END AS taxonomyData,
       CAST(coalesce(len(taxonomyData), 0) - len(kept) AS INTEGER) AS n_removed
FROM k
"""


def _video_sql(source: str, field: str, out: str) -> str:
    empty = " AND ".join(f"e.{f} IS NULL" for f in ("vTag", "vTag2", "vTagType", "language", "videoPath"))
    return f"""
WITH c AS (SELECT input_pos, {_DIG_ID} AS oid, {_T(source)} AS value FROM tag_requests
           WHERE {source} IS NOT NULL),
ch AS (SELECT oid AS oldQuestionId, value FROM c WHERE oid IS NOT NULL AND value NOT IN ('', 'nan')
       QUALIFY row_number() OVER (PARTITION BY oid ORDER BY input_pos DESC) = 1),
d AS (SELECT s._id, s.oldQuestionId, coalesce(s.videoSolutions, []) AS v, ch.value
      FROM solution_docs s JOIN ch USING (oldQuestionId)),
p AS (SELECT *, coalesce(list_position(list_transform(v, lambda e: e.{field} IS NOT NULL), true), 0) AS fs,
             coalesce(list_position(list_transform(v, lambda e: e IS NULL OR ({empty})), true), 0) AS fe
      FROM d)
SELECT oldQuestionId, _id,
       CASE WHEN fs > 0 AND v[fs].{field} = value THEN 'skipped' WHEN fs > 0 OR fe > 0 THEN 'updated'
            ELSE 'added' END AS outcome,
       CASE WHEN fs > 0 AND v[fs].{field} = value THEN list_transform(v, lambda e: e.{field})
            WHEN fs > 0 THEN list_transform(v, lambda e, i: CASE WHEN i = fs THEN value ELSE e.{field} END)
            WHEN fe > 0 THEN list_transform(v, lambda e, i: CASE WHEN i = fe THEN value ELSE e.{field} END)
            WHEN len(v) = 0 THEN [value]
            ELSE list_append(list_transform(v, lambda e: e.{field}), value) END AS {out}
FROM p
UNION ALL
SELECT oldQuestionId, CAST(NULL AS VARCHAR), 'skipped', CAST(NULL AS VARCHAR[]) FROM ch
WHERE NOT EXISTS (SELECT 1 FROM solution_docs s WHERE s.oldQuestionId = ch.oldQuestionId)
"""


# Reference SQL for upsert_video_tag.
UPSERT_VTAG_SQL = _video_sql("v_tag", "vTag", "vtags")
# Reference SQL for upsert_video_tag2.
UPSERT_VTAG2_SQL = _video_sql("v_tag2", "vTag2", "vtags2")

# Reference SQL for fill_blank_legacy_vtag.
FILL_LEGACY_VTAG_SQL = f"""
WITH c AS (SELECT input_pos, {_DIG_ID} AS oid, {_T('v_tag')} AS value FROM tag_requests
           WHERE v_tag IS NOT NULL),
ch AS (SELECT oid, value FROM c WHERE oid IS NOT NULL AND value NOT IN ('', 'nan')
       QUALIFY row_number() OVER (PARTITION BY oid ORDER BY input_pos) = 1),
j AS (SELECT ch.oid, ch.value, l.id AS lid, l.vtag, l.vtag_type,
             (l.vtag IS NULL OR {_T('l.vtag')} = '') AS blank
      FROM ch LEFT JOIN legacy_questions l ON l.id = ch.oid)
SELECT oid AS id, CASE WHEN lid IS NULL THEN 'NOT_FOUND' WHEN blank THEN 'ADDED' ELSE 'SKIPPED' END AS outcome,
       CASE WHEN lid IS NULL THEN NULL WHEN blank THEN value ELSE vtag END AS vtag,
       CASE WHEN lid IS NULL THEN NULL WHEN blank THEN 'video' ELSE vtag_type END AS vtag_type
FROM j
"""

# Reference SQL for touch_learning_objectives.
TOUCH_OBJECTIVES_SQL = f"""
SELECT qns_id, language, learning_objective || ' ' AS learning_objective FROM legacy_content
WHERE qns_id IN {_LISTED}
"""

# Reference SQL for backup_latest_arrays.
BACKUP_ARRAYS_SQL = f"""
WITH k AS (SELECT DISTINCT {_DIG_ID} AS oid FROM tag_requests WHERE custom_tag_name IS NOT NULL),
l AS (SELECT *, {q.latest_rank()} AS rn FROM question_docs WHERE oldQuestionId IN (SELECT oid FROM k))
SELECT oldQuestionId, _id, questionId, version, coalesce(customTags, []) AS customTags,
       coalesce(taxonomyData, []) AS taxonomyData
FROM l WHERE rn = 1
"""

_RELEASE = f"""
WITH r AS (SELECT file_name, line_no, line, string_split(line, chr(9)) AS c FROM upload_lines
           WHERE starts_with(file_name, 'taxonomy_release_') AND ends_with(file_name, '_a.tsv')),
ok AS (SELECT * FROM r WHERE len(c) = 8 AND {_T('line')} <> ''),
rel AS (SELECT {q.digits_to_long('c[6]')} AS oid, c[1] AS tax, c[8] AS tag FROM ok
        WHERE {q.digits_to_long('c[6]')} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {q.digits_to_long('c[6]')}
                                   ORDER BY file_name DESC, line_no DESC) = 1)
"""

# Reference SQL for apply_taxonomy_release.
APPLY_RELEASE_SQL = f"""
{_RELEASE},
d AS (SELECT q._id, q.oldQuestionId, q.taxonomyData, q.customTags, q.questionQualityStatus, rel.tax, rel.tag,
             row_number() OVER (PARTITION BY q.oldQuestionId ORDER BY q.version DESC NULLS LAST, q._id DESC) AS lrn
      FROM question_docs q JOIN rel ON rel.oid = q.oldQuestionId)
SELECT _id, oldQuestionId,
       CASE WHEN coalesce(list_bool_or(list_transform(taxonomyData, lambda e: e.taxonomyId = tax)), false)
            THEN 'replaced' ELSE 'appended' END AS tax_action,
       tag IS NOT NULL AND NOT coalesce(list_bool_or(list_transform(customTags,
           lambda t: t.tag_name IS NOT DISTINCT FROM tag)), false) AS tag_added,
       CAST(CASE WHEN lrn = 1 THEN 2 ELSE questionQualityStatus END AS INTEGER) AS questionQualityStatus
FROM d
"""
