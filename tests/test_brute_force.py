"""Version repair, pointer publishing, the store audit and the video tag upsert against
direct Python readings of their rules, row by row, on the sample tables."""

import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from vellum.functions.text import WHITESPACE
from vellum.plans import edits, versions


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def rank(d, v="version"):
    return (d[v] is not None, d[v] if d[v] is not None else 0, d["_id"])


def latest_by_key(docs, v="version"):
    out = {}
    for d in docs:
        k = d["oldQuestionId"]
        if k is not None and (k not in out or rank(d, v) > rank(out[k], v)):
            out[k] = d
    return out


def last_list_values(pointers):
    lists = {}
    for p in pointers:
        if p["key"].startswith("qbank.q.activeVersion.") or p["position"] is None:
            continue
        cur = lists.get(p["key"])
        if cur is None or p["position"] > cur[0]:
            lists[p["key"]] = (p["position"], p["value"])
    return lists


def same(got, expected):
    a, b = Counter(map(repr, got)), Counter(map(repr, expected))
    assert a == b, (list((a - b).elements())[:3], list((b - a).elements())[:3])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_reset_active_version(spark, root):
    docs = rows(root, "question_docs")
    latest = latest_by_key(docs)
    now = versions.DEFAULT_NOW_MS
    expected = []
    for d in docs:
        k = d["oldQuestionId"]
        if k is None:
            continue
        top = latest[k]
        status, updated, changed = d["status"], d["updatedAt"], False
        if d["version"] != top["version"]:
            status, updated, changed = 3, now, True
        elif top["status"] != 2:
            status, updated, changed = 2, now, True
        expected.append((d["_id"], k, d["version"], status, updated, changed))
    got = versions.reset_active_version(spark, root).select(
        "_id", "oldQuestionId", "version", "status", "updatedAt", "changed").collect()
    same([tuple(r) for r in got], expected)


def test_publish_version_pointers(spark, root):
    latest = latest_by_key(rows(root, "question_docs"))
    lists = last_list_values(rows(root, "version_pointers"))
    expected = []
    for k, top in latest.items():
        if top["version"] is None or not top["questionId"]:
            continue
        element = f'{top["questionId"]}_{top["version"]}'
        cur = lists.get(f"qbank.q.{k}")
        if cur is None or cur[1] != element:
            expected.append((f"qbank.q.{k}", 0 if cur is None else cur[0] + 1, element))
        record = {"questionId": top["questionId"], "uniqueIdentifier": top["uniqueIdentifier"] or "",
                  "version": top["version"]}
        expected.append((f"qbank.q.activeVersion.{k}", None,
                         json.dumps(record, separators=(",", ":"), ensure_ascii=False)))
    same([tuple(r) for r in versions.publish_version_pointers(spark, root).collect()], expected)


def test_audit_version_stores(spark, root):
    latest = latest_by_key(rows(root, "question_docs"))
    sol = latest_by_key(rows(root, "solution_docs"), "versionId")
    lists = last_list_values(rows(root, "version_pointers"))
    expected = []
    for k, top in latest.items():
        qid, qv = top["questionId"] or "", top["version"] or 0
        s = sol.get(k)
        sid, sv = (s["questionId"] or "", s["versionId"] or 0) if s else ("", 0)
        cur = lists.get(f"qbank.q.{k}")
        rid, rv = ("", "") if cur is None else tuple(cur[1].split("_", 1)) if "_" in cur[1] else (cur[1], "")
        ok = qid == sid == rid and str(qv) == str(sv) == rv
        expected.append((k, qid, qv, sid, sv, rid, rv, "correct" if ok else "mismatch"))
    same([tuple(r) for r in versions.audit_version_stores(spark, root).collect()], expected)


@pytest.mark.parametrize("field,source", [("vTag", "v_tag"), ("vTag2", "v_tag2")])
def test_upsert_video_tag(spark, root, field, source):
    changes = {}
    for r in rows(root, "tag_requests"):
        if r[source] is None:
            continue
        oid = r["old_question_id"].strip(WHITESPACE) if r["old_question_id"] is not None else ""
        value = r[source].strip(WHITESPACE)
        if not re.fullmatch(r"[0-9]+", oid) or value in ("", "nan"):
            continue
        if int(oid) not in changes or r["input_pos"] > changes[int(oid)][0]:
            changes[int(oid)] = (r["input_pos"], value)
    by_key = {}
    for d in rows(root, "solution_docs"):
        by_key.setdefault(d["oldQuestionId"], []).append(d)
    expected = []
    for k, (_, v) in changes.items():
        if k not in by_key:
            expected.append((k, None, "skipped", None))
            continue
        for d in by_key[k]:
            vids = [dict(e) if e is not None else None for e in (d["videoSolutions"] or [])]
            first = next((i for i, e in enumerate(vids) if e is not None and e.get(field) is not None), None)
            empty = next((i for i, e in enumerate(vids)
                          if e is not None and all(x is None for x in e.values())), None)
            if first is not None:
                outcome = "skipped" if vids[first][field] == v else "updated"
                vids[first][field] = v
            elif empty is not None:
                vids[empty][field], outcome = v, "updated"
            else:
                vids, outcome = vids + [{field: v}], "added"
            expected.append((k, d["_id"], outcome, [e.get(field) if e is not None else None for e in vids]))
    job, listed = (edits.upsert_video_tag, "vtags") if field == "vTag" else (edits.upsert_video_tag2, "vtags2")
    got = [(r.oldQuestionId, r._id, r.outcome, list(r[listed]) if r[listed] is not None else None)
           for r in job(spark, root).collect()]
    same(got, expected)


def test_demote_duplicate_active(spark, root):
    docs = [d for d in rows(root, "question_docs") if d["status"] == 2 and d["oldQuestionId"] is not None]
    keep = latest_by_key(docs)
    expected = [(d["_id"], d["oldQuestionId"], d["version"], 2 if keep[d["oldQuestionId"]] is d else 3)
                for d in docs]
    got = versions.demote_duplicate_active(spark, root).select("_id", "oldQuestionId", "version", "new_status")
    same([tuple(r) for r in got.collect()], expected)


def test_lock_latest_version(spark, root):
    keys = set()
    for r in rows(root, "tag_requests"):
        oid = (r["old_question_id"] or "").strip(WHITESPACE)
        if re.fullmatch(r"[0-9]+", oid):
            keys.add(int(oid))
    docs = [d for d in rows(root, "question_docs") if d["oldQuestionId"] in keys]
    latest = latest_by_key(docs)
    expected = [(d["_id"], d["oldQuestionId"], 2 if latest[d["oldQuestionId"]] is d else d["questionQualityStatus"],
                 latest[d["oldQuestionId"]] is d) for d in docs]
    got = versions.lock_latest_version(spark, root).select("_id", "oldQuestionId", "questionQualityStatus", "locked")
    same([tuple(r) for r in got.collect()], expected)


def test_ingest_custom_tags(spark, root):
    docs = rows(root, "question_docs")
    by_key = {}
    for d in docs:
        if d["oldQuestionId"] is not None:
            by_key.setdefault(d["oldQuestionId"], []).append(d)
    reqs = sorted((r for r in rows(root, "tag_requests") if r["custom_tag_name"] is not None),
                  key=lambda r: r["input_pos"])
    seen, expected = {}, []
    for r in reqs:
        oid, name = (r["old_question_id"] or "").strip(WHITESPACE), r["custom_tag_name"]
        if not re.fullmatch(r"[0-9]+", oid) or name in ("", "nan"):
            expected.append((r["input_pos"], "rejected", 0))
            continue
        k = int(oid)
        if k not in by_key:
            expected.append((r["input_pos"], "not found", 0))
            continue
        if (k, name) in seen:
            expected.append((r["input_pos"], "already exists", 0))
            continue
        changed = sum(1 for d in by_key[k] if not any(t["tag_name"] == name for t in (d["customTags"] or [])))
        seen[(k, name)] = changed
        expected.append((r["input_pos"], "success" if changed else "already exists", changed))
    got = edits.ingest_custom_tags(spark, root).select("input_pos", "outcome", "docs_changed").collect()
    same([tuple(r) for r in got], expected)


def test_clone_missing_solutions(spark, root):
    latest = latest_by_key(rows(root, "question_docs"))
    sols = rows(root, "solution_docs")
    pairs = {(s["questionId"], s["versionId"]) for s in sols}
    donors = latest_by_key(sols, "versionId")
    expected = []
    for k, top in latest.items():
        if top["version"] is None or not top["questionId"]:
            continue
        if (top["questionId"], top["version"]) in pairs or k not in donors:
            continue
        expected.append((k, top["questionId"], top["version"], donors[k]["_id"]))
    got = versions.clone_missing_solutions(spark, root).select("oldQuestionId", "questionId", "versionId", "donor_id")
    same([tuple(r) for r in got.collect()], expected)
