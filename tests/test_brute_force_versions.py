"""Pointer reads, health and hot-key reports, cache deletion and expiry against direct readings."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from vellum.plans import versions


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def same(got, expected):
    a, b = Counter(map(repr, got)), Counter(map(repr, expected))
    assert a == b, (list((a - b).elements())[:3], list((b - a).elements())[:3])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_latest_pointer_per_key(spark, root):
    lists = {}
    for p in rows(root, "version_pointers"):
        if p["position"] is not None:
            lists.setdefault(p["key"], []).append(p)
    expected = []
    for key, ps in lists.items():
        value = max(ps, key=lambda p: p["position"])["value"]
        qid, ver = value.split("_", 1) if "_" in value else (value, "")
        tail = key.rsplit(".", 1)[-1]
        expected.append((key, int(tail) if re.fullmatch(r"[0-9]+", tail) else None, value, qid, ver, len(ps)))
    got = versions.latest_pointer_per_key(spark, root).select(
        "key", "old_question_id", "value", "question_id", "version", "n_elements")
    same([tuple(r) for r in got.collect()], expected)


def test_version_health_report(spark, root):
    docs = [d for d in rows(root, "question_docs") if d["oldQuestionId"] is not None]
    by_key = {}
    for d in docs:
        by_key.setdefault(d["oldQuestionId"], []).append(d)
    pairs = {(s["questionId"], s["versionId"]) for s in rows(root, "solution_docs")}
    lists = {}
    for p in rows(root, "version_pointers"):
        if p["position"] is not None:
            cur = lists.get(p["key"])
            if cur is None or p["position"] > cur[0]:
                lists[p["key"]] = (p["position"], p["value"])
    expected = []
    for k, ds in by_key.items():
        top = max(ds, key=lambda d: (d["version"] is not None, d["version"] or 0, d["_id"]))
        versions_ = [d["version"] for d in ds if d["version"] is not None]
        tied = bool(versions_) and versions_.count(max(versions_)) >= 2
        cur = lists.get(f"qbank.q.{k}")
        current = (cur is not None and top["version"] is not None
                   and cur[1] == f'{top["questionId"]}_{top["version"]}')
        expected.append((k, len(ds), sum(1 for d in ds if d["status"] == 2), tied, top["status"] == 2,
                         (top["questionId"], top["version"]) in pairs and top["version"] is not None
                         and top["questionId"] is not None, cur is not None, current))
    got = versions.version_health_report(spark, root).select(
        "oldQuestionId", "n_docs", "n_active", "top_tied", "latest_active", "has_solution", "has_pointer",
        "pointer_current")
    same([tuple(r) for r in got.collect()], expected)


def test_hot_key_report(spark, root):
    docs = rows(root, "question_docs")
    groups = {}
    for d in docs:
        groups.setdefault(d["oldQuestionId"], []).append(d)
    order = sorted(groups.items(), key=lambda kv: (-len(kv[1]), kv[0] is None, kv[0] or 0))
    expected = [(i + 1, k, len(ds), len({d["version"] for d in ds if d["version"] is not None}),
                 round(len(ds) / len(docs), 12)) for i, (k, ds) in enumerate(order[:versions.DEFAULT_TOP_K])]
    got = versions.hot_key_report(spark, root).select("rank", "oldQuestionId", "n_docs", "n_versions", "share")
    same([(r[0], r[1], r[2], r[3], round(r[4], 12)) for r in got.collect()], expected)


def test_delete_cached_key_range_and_expiry(spark, root):
    pointers = rows(root, "version_pointers")
    ids = [int(m.group(1)) for p in pointers for m in [re.fullmatch(r"qbank\.q\.(0|[1-9][0-9]*)", p["key"])] if m]
    lo, hi = min(ids), max(ids)
    gone = [p for p in pointers
            if (m := re.fullmatch(r"qbank\.q\.(0|[1-9][0-9]*)", p["key"])) and lo <= int(m.group(1)) <= hi]
    expected = [(hi - lo + 1, len({p["key"] for p in gone}), len(gone), len(pointers) - len(gone))]
    got = versions.delete_cached_key_range(spark, root).select("processed", "deleted", "rows_removed", "rows_left")
    same([tuple(r) for r in got.collect()], expected)

    cut = versions.DEFAULT_NOW_MS - 86400 * 1000
    expected = [(d["_id"], d["updatedAt"]) for d in rows(root, "question_docs")
                if d["updatedAt"] is None or d["updatedAt"] > cut]
    got = versions.expire_snapshot_rows(spark, root).select("_id", "updatedAt")
    same([tuple(r) for r in got.collect()], expected)
