"""Upload parsers and ledgers against direct Python readings of their rules on the sample tables."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from vellum.functions.text import WHITESPACE
from vellum.plans import uploads


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def lines_of(root, prefix):
    seen = {}
    for r in rows(root, "upload_lines"):
        if r["file_name"].startswith(prefix):
            seen[(r["file_name"], r["line_no"])] = r["line"]
    return sorted((f, n, line) for (f, n), line in seen.items())


def digits(s):
    return int(s) if re.fullmatch(r"[0-9]+", s) else None


def same(got, expected):
    a, b = Counter(map(repr, got)), Counter(map(repr, expected))
    assert a == b, (list((a - b).elements())[:3], list((b - a).elements())[:3])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_read_key_list(spark, root):
    files = {}
    for f, n, line in lines_of(root, "key_list_"):
        files.setdefault(f, []).append((n, line))
    expected = []
    for f, ls in files.items():
        header = dict(ls).get(1)
        if header is None or "oldQuestionId" not in [c.strip(WHITESPACE) for c in header.split(",")]:
            continue
        for n, line in ls:
            if n == 1:
                continue
            v = line.strip(WHITESPACE)
            oid = digits(v)
            expected.append((f, n, oid, None if oid is not None else ("empty" if v == "" else "not an integer")))
    got = uploads.read_key_list(spark, root).select("file_name", "line_no", "old_question_id", "reason")
    same([tuple(r) for r in got.collect()], expected)


def test_read_multi_key_csv(spark, root):
    expected = []
    for f, n, line in lines_of(root, "multi_keys_"):
        if n == 1:
            continue
        for i, cell in enumerate(line.split(",")):
            v = cell.strip(WHITESPACE)
            if v:
                expected.append((f, n, i, v, digits(v)))
    got = uploads.read_multi_key_csv(spark, root).select("file_name", "line_no", "cell", "value", "old_question_id")
    same([tuple(r) for r in got.collect()], expected)


def test_parse_taxonomy_tsv(spark, root):
    best = {}
    for f, n, line in lines_of(root, "taxonomy_release_"):
        cells = line.split("\t")
        want = 8 if f.endswith("_a.tsv") else 7 if f.endswith("_b.tsv") else None
        if want is None or line.strip(WHITESPACE) == "" or len(cells) != want:
            continue
        if want == 7:
            cells = cells[:6] + [None] + cells[6:]
        qid = cells[5]
        if qid not in best or (f, n) > best[qid][0]:
            best[qid] = ((f, n), cells)
    expected = [(qid, c[0], c[1], c[2], c[3], c[4], c[6], c[7], fn[0], fn[1]) for qid, (fn, c) in best.items()]
    got = uploads.parse_taxonomy_tsv(spark, root).select(
        "question_id", "taxonomy_id", "class_id", "subject_id", "topic_id", "subtopic_id", "concept_id", "tag",
        "file_name", "line_no")
    same([tuple(r) for r in got.collect()], expected)


def test_consolidate_failed_ranges(spark, root):
    ranges = sorted((r.range_start, r.range_end) for r in uploads.parse_range_ledger(spark, root).collect()
                    if r.range_start <= r.range_end)
    merged = []
    for s, e in ranges:
        if merged and s <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], e)
            merged[-1][2] += 1
        else:
            merged.append([s, e, 1])
    got = uploads.consolidate_failed_ranges(spark, root).select("range_start", "range_end", "n_ranges")
    same([tuple(r) for r in got.collect()], [tuple(m) for m in merged])


def test_dedupe_change_requests_first(spark, root):
    groups = {}
    for r in rows(root, "tag_requests"):
        key = (r["old_question_id"] or "").strip(WHITESPACE)
        if key:
            groups.setdefault((r["file_name"], key), []).append(r)
    expected = []
    for g in groups.values():
        first = min(g, key=lambda r: r["input_pos"])
        expected.append((first["input_pos"], first["file_name"], first["old_question_id"], len(g) - 1))
    got = uploads.dedupe_change_requests(spark, root).select("input_pos", "file_name", "old_question_id", "n_dropped")
    same([tuple(r) for r in got.collect()], expected)


def listed_keys(root):
    return {r.old_question_id for r in uploads.read_key_list(*root).collect() if r.old_question_id is not None}


def test_collect_and_latest_video_tags(spark, root):
    from vellum.plans import reports
    keys = listed_keys((spark, root))
    docs = {}
    for d in rows(root, "solution_docs"):
        if d["oldQuestionId"] in keys:
            docs.setdefault(d["oldQuestionId"], []).append(d)

    def joined(values):
        vals = sorted({v for v in values if v is not None})
        return ", ".join(vals) if vals else "NA"

    expected = []
    for k, ds in docs.items():
        vids = [v for d in ds for v in (d["videoSolutions"] or []) if v is not None]
        expected.append((k, joined(d["questionId"] for d in ds), joined(v["vTag"] for v in vids),
                         joined(v["vTag2"] for v in vids)))
    got = reports.collect_video_tags(spark, root).select("old_question_id", "question_ids", "vtags", "vtags2")
    same([tuple(r) for r in got.collect()], expected)

    expected = []
    for k, ds in docs.items():
        top = max(ds, key=lambda d: (d["versionId"] if d["versionId"] is not None else 0, d["_id"]))
        version = top["versionId"] if top["versionId"] is not None else 0   # absent reads 0
        vids = top["videoSolutions"] or []
        if not vids:
            expected.append((k, None, top["_id"], version, "NA", "NA"))
        for i, v in enumerate(vids):
            v = v or {"vTag": None, "vTag2": None}
            expected.append((k, i, top["_id"], version, v["vTag"] if v["vTag"] is not None else "NA",
                             v["vTag2"] if v["vTag2"] is not None else "NA"))
    got = reports.latest_video_tags(spark, root).select("old_question_id", "position", "_id", "version_id",
                                                         "vtag", "vtag2")
    same([tuple(r) for r in got.collect()], expected)


def test_pending_work_and_key_ranges(spark, root):
    by_file = {}
    for r in rows(root, "tag_requests"):
        by_file.setdefault(r["file_name"], []).append(r["input_pos"])
    n = uploads.DEFAULT_RESUME_N
    expected = [(p, f, i + 1) for f, ps in by_file.items() for i, p in enumerate(sorted(ps)) if i + 1 > n]
    got = uploads.pending_work(spark, root).select("input_pos", "file_name", "ordinal")
    same([tuple(r) for r in got.collect()], expected)

    ids = [r["id"] for r in rows(root, "legacy_questions")]
    lo, hi, size = min(ids), max(ids), uploads.DEFAULT_RANGE_SIZE
    expected = []
    for s in range(lo, hi + 1, size):
        e = min(s + size - 1, hi)
        expected.append((s, e, sum(1 for i in ids if s <= i <= e)))
    got = uploads.plan_key_ranges(spark, root).select("range_start", "range_end", "n_ids")
    same([tuple(r) for r in got.collect()], expected)
