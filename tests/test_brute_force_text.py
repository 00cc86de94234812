"""Formula extraction, URL rewriting, sheet and range parsing, secondary tags and the
approximate reports, against direct readings and exact counts."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from vellum.functions.text import WHITESPACE
from vellum.plans import reports, uploads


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


def test_extract_formulas(spark, root):
    inline, display = re.compile(r"\\\(([^\n]*?)\\\)"), re.compile(r"\\\[([^\n]*?)\\\]")
    expected = []
    for d in rows(root, "question_docs"):
        for pos, e in enumerate(d["content"] or []):
            text = ((e or {}).get("questionStem") or {}).get("text")
            if text is None:
                continue
            expected += [(d["_id"], pos, "inline", i, f) for i, f in enumerate(inline.findall(text))]
            rest = inline.sub(" ", text)
            expected += [(d["_id"], pos, "display", i, f) for i, f in enumerate(display.findall(rest))]
    got = reports.extract_formulas(spark, root).select("_id", "position", "kind", "idx", "formula")
    same([tuple(r) for r in got.collect()], expected)


def test_rewrite_video_urls(spark, root):
    old, new = reports.OLD_VIDEO_BASE, reports.NEW_VIDEO_BASE
    expected = []
    for s in rows(root, "solution_docs"):
        for i, v in enumerate(s["videoSolutions"] or []):
            path = (v or {}).get("videoPath")
            if path is not None:
                hit = path.startswith(old)
                expected.append((s["_id"], i, new + path[len(old):] if hit else path, hit))
    got = reports.rewrite_video_urls(spark, root).select("_id", "position", "videoPath", "rewritten")
    same([tuple(r) for r in got.collect()], expected)


def test_range_ledger_and_sheet(spark, root):
    expected = []
    for f, n, line in upload_lines(root, "failed_ranges_"):
        parts = line.strip(WHITESPACE).split("-")
        if len(parts) == 2 and all(re.fullmatch(r"[+]?[0-9]+", p) for p in parts):
            expected.append((f, n, int(parts[0]), int(parts[1])))
    got = uploads.parse_range_ledger(spark, root).select("file_name", "line_no", "range_start", "range_end")
    same([tuple(r) for r in got.collect()], expected)

    def level(cell):
        if cell is None:
            return None
        c = cell.strip(WHITESPACE)
        return int(c) if re.fullmatch(r"[+-]?[0-9]+", c) and -2 ** 31 <= int(c) < 2 ** 31 else None

    best = {}
    for f, n, line in upload_lines(root, "taxonomy_sheet_"):
        cells = line.split("\t")
        if n == 1 or len(cells) < 6:
            continue
        qid = cells[0].strip(WHITESPACE)
        if qid not in best or (f, n) > best[qid][0]:
            best[qid] = ((f, n), cells)
    expected = [(q, c[1].strip(WHITESPACE), *[level(c[i]) for i in range(2, 6)],
                 level(c[6]) if len(c) > 6 else None) for q, (_, c) in best.items()]
    got = uploads.parse_taxonomy_sheet(spark, root).select(
        "question_id", "taxonomy_id", "class_id", "subject_id", "topic_id", "subtopic_id", "concept_id")
    same([tuple(r) for r in got.collect()], expected)


def test_secondary_video_tags(spark, root):
    keys = {r.old_question_id for r in uploads.read_key_list(spark, root).collect() if r.old_question_id is not None}
    tags = {}
    for s in rows(root, "solution_docs"):
        if s["oldQuestionId"] in keys:
            bucket = tags.setdefault(s["oldQuestionId"], set())
            bucket.update(v["vTag2"] for v in (s["videoSolutions"] or [])
                          if v is not None and v["vTag2"] not in (None, ""))
    expected = [(k, ", ".join(sorted(v)) if v else "NA", bool(v)) for k, v in tags.items()]
    got = reports.collect_secondary_video_tags(spark, root).select("old_question_id", "vtags2", "present")
    same([tuple(r) for r in got.collect()], expected)


def test_approximate_reports_within_bounds(spark, root):
    keys, counts, lengths = {}, Counter(), {}
    for d in rows(root, "question_docs"):
        for e in d["content"] or []:
            if e is None or e["language"] is None:
                continue
            counts[e["language"]] += 1
            if d["oldQuestionId"] is not None:
                keys.setdefault(e["language"], set()).add(d["oldQuestionId"])
            stem = (e["questionStem"] or {}).get("text")
            if stem is not None:
                lengths.setdefault(e["language"], []).append(len(stem))
    got = {r.language: r for r in reports.approx_keys_per_language(spark, root).collect()}
    assert set(got) == set(counts)
    for lang, r in got.items():
        exact = len(keys.get(lang, ()))
        assert r.n_elements == counts[lang]
        assert abs(r.approx_keys - exact) <= 0.03 * exact
    got = {r.language: r for r in reports.approx_stem_length_quantiles(spark, root).collect()}
    assert set(got) == set(lengths)
    for lang, r in got.items():
        xs = sorted(lengths[lang])
        assert r.n == len(xs)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks and min(abs(rank - q * len(xs)) for rank in ranks) <= 0.01 * len(xs) + 1
