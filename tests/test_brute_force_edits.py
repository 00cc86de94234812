"""Array edits and legacy fixes against direct Python readings of their rules on the sample tables."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from vellum.functions.text import WHITESPACE
from vellum.plans import edits, uploads


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def same(got, expected):
    a, b = Counter(map(repr, got)), Counter(map(repr, expected))
    assert a == b, (list((a - b).elements())[:3], list((b - a).elements())[:3])


def as_list(structs):
    return None if structs is None else [None if s is None else list(s.values()) if isinstance(s, dict)
                                         else list(s) for s in structs]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_remove_custom_tag(spark, root):
    name = edits.DEFAULT_REMOVED_TAG
    expected = []
    for d in rows(root, "question_docs"):
        tags = d["customTags"]
        if tags is None or not any(t is not None and t["tag_name"] == name for t in tags):
            continue
        kept = [t for t in tags if t is None or t["tag_name"] != name]
        expected.append((d["_id"], d["oldQuestionId"], len(tags) - len(kept), as_list(kept)))
    got = edits.remove_custom_tag(spark, root).collect()
    same([(r._id, r.oldQuestionId, r.n_removed, as_list(r.customTags)) for r in got], expected)


def test_prune_empty_taxonomy(spark, root):
    def filled(v):
        return v is not None and v != ""

    expected = []
    for d in rows(root, "question_docs"):
        if d["oldQuestionId"] is None:
            continue
        tax = d["taxonomyData"] or []
        kept = [e for e in tax if e is not None and filled(e["subjectId"]) and filled(e["topicId"])
                and filled(e["subtopicId"])]
        expected.append((d["_id"], d["oldQuestionId"], as_list(kept) if kept else None, len(tax) - len(kept)))
    got = edits.prune_empty_taxonomy(spark, root).collect()
    same([(r._id, r.oldQuestionId, as_list(r.taxonomyData), r.n_removed) for r in got], expected)


def test_fill_blank_legacy_vtag(spark, root):
    changes = {}
    for r in rows(root, "tag_requests"):
        if r["v_tag"] is None:
            continue
        oid, v = (r["old_question_id"] or "").strip(WHITESPACE), r["v_tag"].strip(WHITESPACE)
        if not re.fullmatch(r"[0-9]+", oid) or v in ("", "nan"):
            continue
        if int(oid) not in changes or r["input_pos"] < changes[int(oid)][0]:
            changes[int(oid)] = (r["input_pos"], v)
    legacy = {r["id"]: r for r in rows(root, "legacy_questions")}
    expected = []
    for k, (_, v) in changes.items():
        leg = legacy.get(k)
        if leg is None:
            expected.append((k, "NOT_FOUND", None, None))
        elif leg["vtag"] is None or leg["vtag"].strip(WHITESPACE) == "":
            expected.append((k, "ADDED", v, "video"))
        else:
            expected.append((k, "SKIPPED", leg["vtag"], leg["vtag_type"]))
    got = edits.fill_blank_legacy_vtag(spark, root).select("id", "outcome", "vtag", "vtag_type")
    same([tuple(r) for r in got.collect()], expected)


def test_touch_learning_objectives(spark, root):
    keys = {r.old_question_id for r in uploads.read_key_list(spark, root).collect()
            if r.old_question_id is not None}
    expected = [(r["qns_id"], r["language"], None if r["learning_objective"] is None else r["learning_objective"] + " ")
                for r in rows(root, "legacy_content") if r["qns_id"] in keys]
    got = edits.touch_learning_objectives(spark, root).select("qns_id", "language", "learning_objective")
    same([tuple(r) for r in got.collect()], expected)
