"""Laws the composite jobs must satisfy on the sample tables."""

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from vellum.plans import edits, versions


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def latest_by_key(docs):
    out = {}
    for d in docs:
        k = d["oldQuestionId"]
        rank = (d["version"] is not None, d["version"] or 0, d["_id"])
        if k is not None and (k not in out or rank > out[k][0]):
            out[k] = (rank, d)
    return {k: d for k, (_, d) in out.items()}


def test_repaired_keys_with_a_solution_audit_correct(spark, root):
    latest = latest_by_key(rows(root, "question_docs"))
    sols = rows(root, "solution_docs")
    with_solution = {s["oldQuestionId"] for s in sols}
    # A solution whose versionId is above every version of its key outranks any repair,
    # since no repair step removes solutions; such keys stay mismatched.
    ahead = {s["oldQuestionId"] for s in sols if s["oldQuestionId"] in latest and s["versionId"] is not None
             and latest[s["oldQuestionId"]]["version"] is not None
             and s["versionId"] > latest[s["oldQuestionId"]]["version"]}
    # A solution of the latest (questionId, version) stored under another or a NULL key
    # stops the clone, and the audit, which matches on the key, does not see it.
    elsewhere = {(s["questionId"], s["versionId"]) for s in sols}
    own = {(s["oldQuestionId"], s["questionId"], s["versionId"]) for s in sols}
    ahead |= {k for k, top in latest.items() if (top["questionId"], top["version"]) in elsewhere
              and (k, top["questionId"], top["version"]) not in own}
    audit = {r.OldQuestionID: r.verdict for r in versions.repair_and_audit_versions(spark, root).collect()}
    assert set(audit) == set(latest)
    checked = 0
    for k, top in latest.items():
        if top["version"] is not None and top["questionId"] and k in with_solution and k not in ahead:
            assert audit[k] == "correct", k
            checked += 1
    assert checked > 0
    assert all(audit[k] == "mismatch" for k in ahead)


def test_refresh_stamps_lie_in_the_last_day_and_repeat(spark, root):
    now = versions.DEFAULT_NOW_MS
    first = {r.oldQuestionId: r for r in versions.refresh_recent_snapshot(spark, root).collect()}
    again = {r.oldQuestionId: r.updatedAt for r in versions.refresh_recent_snapshot(spark, root).collect()}
    other = {r.oldQuestionId: r.updatedAt
             for r in versions.refresh_recent_snapshot(spark, root, seed=versions.DEFAULT_SEED + 1).collect()}
    latest = latest_by_key(rows(root, "question_docs"))
    assert set(first) == set(latest)
    for k, r in first.items():
        assert now - 86400000 <= r.updatedAt <= now
        assert r._id == latest[k]["_id"]
        assert int(r.updatedAtTTL.timestamp() * 1000) == r.updatedAt
        assert again[k] == r.updatedAt
    assert sum(other[k] != first[k].updatedAt for k in first) > len(first) // 2


def test_release_reindex_equals_index_of_released_documents(spark, root):
    got = edits.release_and_reindex(spark, root)
    applied = {r._id for r in edits.apply_taxonomy_release(spark, root).collect()}
    keys = {r.oldQuestionId for r in edits.apply_taxonomy_release(spark, root).collect()}
    rows_ = got.collect()
    assert {r.old_question_id for r in rows_} <= keys
    assert applied or not rows_
    assert all(r.custom_tags is not None for r in rows_)
