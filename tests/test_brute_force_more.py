"""Release application, video tag types, document matching and ledgers against direct readings."""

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


def upload_lines(root, prefix):
    seen = {(r["file_name"], r["line_no"]): r["line"] for r in rows(root, "upload_lines")
            if r["file_name"].startswith(prefix)}
    return sorted((f, n, line) for (f, n), line in seen.items())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_apply_taxonomy_release(spark, root):
    release = {}
    for f, n, line in upload_lines(root, "taxonomy_release_"):
        cells = line.split("\t")
        if not f.endswith("_a.tsv") or len(cells) != 8 or not re.fullmatch(r"[0-9]+", cells[5]):
            continue
        k = int(cells[5])
        if k not in release or (f, n) > release[k][0]:
            release[k] = ((f, n), cells)
    by_key = {}
    for d in rows(root, "question_docs"):
        if d["oldQuestionId"] in release:
            by_key.setdefault(d["oldQuestionId"], []).append(d)
    expected = []
    for k, ds in by_key.items():
        cells = release[k][1]
        top = max(ds, key=lambda d: (d["version"] is not None, d["version"] or 0, d["_id"]))
        for d in ds:
            tax = [e for e in (d["taxonomyData"] or [])]
            action = "replaced" if any(e is not None and e["taxonomyId"] == cells[0] for e in tax) else "appended"
            tag = cells[7]
            added = not any(t is not None and t["tag_name"] == tag for t in (d["customTags"] or []))
            expected.append((d["_id"], k, action, added, 2 if d is top else d["questionQualityStatus"]))
    got = edits.apply_taxonomy_release(spark, root).select(
        "_id", "oldQuestionId", "tax_action", "tag_added", "questionQualityStatus")
    same([tuple(r) for r in got.collect()], expected)


def test_match_documents(spark, root):
    expected = [(d["_id"], d["oldQuestionId"]) for d in rows(root, "question_docs")
                if d["status"] == 2 and d["type"] in (1, 2, 3) and d["questionQualityStatus"] != 2
                and any(t is not None and t["tag_name"] == "pyq" for t in (d["customTags"] or []))]
    got = edits.match_documents(spark, root).select("_id", "oldQuestionId")
    same([tuple(r) for r in got.collect()], expected)


def test_failure_ledger_and_duplicate_keys(spark, root):
    expected = []
    for f, n, line in upload_lines(root, "failed_ids_"):
        if line.strip(WHITESPACE) == "" or line.startswith("#"):
            continue
        head, _, rest = line.partition(",")
        head = head.strip(WHITESPACE)
        if not re.fullmatch(r"[+-]?[0-9]+", head):
            continue
        expected.append((f, n, int(head), rest.strip(WHITESPACE)))
    got = uploads.parse_failure_ledger(spark, root).select("file_name", "line_no", "old_question_id", "reason")
    same([tuple(r) for r in got.collect()], expected)

    counts = Counter(r.old_question_id for r in uploads.read_key_list(spark, root).collect()
                     if r.old_question_id is not None)
    expected = [(k, n) for k, n in counts.items() if n > 1]
    got = uploads.find_duplicate_keys(spark, root).select("old_question_id", "n")
    same([tuple(r) for r in got.collect()], expected)


def test_latest_version_and_backup(spark, root):
    from vellum.plans import versions
    docs = rows(root, "question_docs")
    groups = {}
    for d in docs:
        if d["oldQuestionId"] is not None:
            groups.setdefault(d["oldQuestionId"], []).append(d)

    def top(ds):
        return max(ds, key=lambda d: (d["version"] is not None, d["version"] or 0, d["_id"]))

    expected = [(k, top(ds)["_id"], top(ds)["questionId"], top(ds)["version"], top(ds)["status"], len(ds))
                for k, ds in groups.items()]
    got = versions.latest_version(spark, root).select(
        "oldQuestionId", "_id", "questionId", "version", "status", "n_versions")
    same([tuple(r) for r in got.collect()], expected)

    keys = {int(o) for r in rows(root, "tag_requests") if r["custom_tag_name"] is not None
            for o in [(r["old_question_id"] or "").strip(WHITESPACE)] if re.fullmatch(r"[0-9]+", o)}

    def as_lists(arr):
        return [None if e is None else list(e.values()) for e in (arr or [])]

    expected = [(k, t["_id"], t["questionId"], t["version"], as_lists(t["customTags"]), as_lists(t["taxonomyData"]))
                for k, ds in groups.items() if k in keys for t in [top(ds)]]
    got = edits.backup_latest_arrays(spark, root).collect()
    same([(r.oldQuestionId, r._id, r.questionId, r.version,
           [None if e is None else list(e) for e in r.customTags],
           [None if e is None else list(e) for e in r.taxonomyData]) for r in got], expected)


def test_export_mapping_profile_and_outcome_totals(spark, root):
    from vellum.plans import reports
    parsed = uploads.parse_taxonomy_tsv(spark, root).collect()
    numeric = sorted((int(r.question_id), r) for r in parsed if re.fullmatch(r"[0-9]+", r.question_id))
    expected = [(i + 1, q, r.taxonomy_id, r.class_id, r.subject_id, r.topic_id, r.subtopic_id, r.concept_id, r.tag)
                for i, (q, r) in enumerate(numeric)]
    got = uploads.export_taxonomy_mapping(spark, root).select(
        "rank", "question_id", "taxonomy_id", "class_id", "subject_id", "topic_id", "subtopic_id", "concept_id", "tag")
    same([tuple(r) for r in got.collect()], expected)

    table = pq.read_table(f"{root}/question_docs.parquet")
    expected = [(i + 1, name, table.column(name).null_count, table.num_rows - table.column(name).null_count)
                for i, name in enumerate(table.column_names)]
    got = reports.profile_table(spark, root).select("ordinal", "column_name", "n_rows", "n_filled").collect()
    same([(r.ordinal, r.column_name, table.num_rows - r.n_filled, r.n_filled) for r in got], expected)
    assert {r.n_rows for r in got} == {table.num_rows}

    outcomes = edits.ingest_custom_tags(spark, root).collect()
    total = len(outcomes)
    per = Counter(r.outcome for r in outcomes)
    changed = Counter()
    for r in outcomes:
        changed[r.outcome] += r.docs_changed
    expected = [(o, n, changed[o], round(n / total, 12)) for o, n in per.items()]
    expected.append(("total", total, sum(changed.values()), 1.0))
    got = edits.summarize_release_outcomes(spark, root).select("outcome", "n_rows", "docs_changed", "share")
    same([(r[0], r[1], r[2], round(r[3], 12)) for r in got.collect()], expected)


def test_near_copies_retire_and_promote(spark, root):
    import json as _json
    from vellum.plans import versions
    docs = rows(root, "question_docs")

    def body(d):
        return _json.dumps({k: v for k, v in d.items() if k != "_id"}, sort_keys=True, default=str)

    groups = {}
    for d in docs:
        if d["oldQuestionId"] is not None:
            groups.setdefault((d["oldQuestionId"], body(d)), []).append(d["_id"])
    expected = [(k, min(ids), sorted(ids)[1:], len(ids)) for (k, _), ids in groups.items() if len(ids) >= 2]
    got = versions.near_copy_documents(spark, root).collect()
    same([(r.oldQuestionId, r.keep_id, list(r.copy_ids), r.n) for r in got], expected)

    keys = {r.old_question_id for r in uploads.read_key_list(spark, root).collect() if r.old_question_id is not None}
    by_key = {}
    for d in docs:
        if d["oldQuestionId"] in keys:
            by_key.setdefault(d["oldQuestionId"], []).append(d)
    expected = [(d["_id"], k, 3, len(ds)) for k, ds in by_key.items() for d in ds if d["status"] == 2]
    got = versions.retire_active_status(spark, root).select("_id", "oldQuestionId", "new_status", "n_key_docs")
    same([tuple(r) for r in got.collect()], expected)

    expected = []
    for k in keys:
        ds = by_key.get(k)
        if not ds:
            expected.append((k, "not found", None, None))
        else:
            top = max(ds, key=lambda d: (d["version"] is not None, d["version"] or 0, d["_id"]))
            expected.append((k, "promoted", top["_id"], top["version"]))
    got = versions.promote_latest_to_active(spark, root).select("oldQuestionId", "outcome", "source_id", "version")
    same([tuple(r) for r in got.collect()], expected)


def test_change_messages(spark, root):
    from vellum.plans import messages
    latest = {}
    for d in rows(root, "question_docs"):
        k = d["oldQuestionId"]
        rank = (d["version"] is not None, d["version"] or 0, d["_id"])
        if k is not None and (k not in latest or rank > latest[k][0]):
            latest[k] = (rank, d)
    expected = []
    for k, (_, d) in latest.items():
        if not d["questionId"]:
            continue
        for i, e in enumerate(d["content"] or []):
            lang = (e or {}).get("language") or 0
            expected.append((k, i, messages.DEFAULT_CLIENT_ID, messages.DEFAULT_ENTITY_TYPE,
                             f'{d["questionId"]}_{lang}', "UPSERT", messages.DEFAULT_NOW_S, messages.DEFAULT_NOW_S))
    got = messages.build_change_messages(spark, root).select(
        "oldQuestionId", "content_position", "clientId", "entityType", "uniqueIdentifier", "operationType",
        "operationTimestamp", "messageSentAt")
    same([tuple(r) for r in got.collect()], expected)
