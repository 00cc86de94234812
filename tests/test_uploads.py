import pytest
from pyspark.sql import Row

from tests.conftest import assert_same_rows
from vellum.operators.ranges import consolidate_ranges
from vellum.plans import uploads
from vellum.sources import uploads as src

CASES = [
    (uploads.read_key_list, uploads.KEY_LIST_SQL),
    (uploads.read_multi_key_csv, uploads.MULTI_KEY_SQL),
    (uploads.parse_taxonomy_tsv, uploads.TAXONOMY_TSV_SQL),
    (uploads.parse_taxonomy_sheet, uploads.TAXONOMY_SHEET_SQL),
    (uploads.parse_failure_ledger, uploads.FAILURE_LEDGER_SQL),
    (uploads.parse_range_ledger, uploads.RANGE_LEDGER_SQL),
    (uploads.export_taxonomy_mapping, uploads.TAXONOMY_EXPORT_SQL),
    (uploads.find_duplicate_keys, uploads.DUPLICATE_KEYS_SQL),
    (uploads.consolidate_failed_ranges, uploads.CONSOLIDATED_RANGES_SQL),
    (uploads.plan_key_ranges, uploads.KEY_RANGES_SQL),
    (uploads.dedupe_change_requests, uploads.DEDUPE_REQUESTS_SQL),
    (uploads.pending_work, uploads.PENDING_WORK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_upload_jobs_match_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def lines(spark, file_name, texts):
    return spark.createDataFrame(
        [Row(file_name=file_name, line_no=i + 1, line=t) for i, t in enumerate(texts)],
        "file_name string, line_no bigint, line string")


def test_key_list_reasons(spark):
    df = lines(spark, "key_list_x.csv", ["oldQuestionId", " 12 ", "", "12.0", "abc", "12"])
    got = sorted((r.line_no, r.old_question_id, r.reason) for r in src.read_key_list(df).collect())
    assert got == [(2, 12, None), (3, None, "empty"), (4, None, "not an integer"),
                   (5, None, "not an integer"), (6, 12, None)]


def test_key_list_without_header_is_rejected(spark):
    df = lines(spark, "key_list_y.csv", ["id", "5"])
    assert src.read_key_list(df).count() == 0
    assert [r.reason for r in src.key_list_rejected_files(df).collect()] == ["missing header column"]


def test_failure_ledger_keeps_commas_in_reason(spark):
    df = lines(spark, "failed_ids_1.txt", ["# a", "# b", "", "7,timeout, gave up", "8", "x,y"])
    got = sorted((r.old_question_id, r.reason) for r in src.parse_failure_ledger(df).collect())
    assert got == [(7, "timeout, gave up"), (8, "")]


def test_range_ledger_validity(spark):
    df = lines(spark, "failed_ranges_1.txt", ["1-5", " 9-3 ", "1-2-3", "a-4", "7"])
    got = sorted((r.range_start, r.range_end) for r in src.parse_range_ledger(df).collect())
    assert got == [(1, 5), (9, 3)]


def test_taxonomy_tsv_column_counts_and_last_line_wins(spark):
    a = ["t\tc\ts\tp\tst\t11\tcn\ttag", "t\tc\ts\tp\tst\t11\t\tnew", "bad\tline"]
    df = lines(spark, "taxonomy_release_1_a.tsv", a).unionByName(
        lines(spark, "taxonomy_release_1_b.tsv", ["t\tc\ts\tp\tst\t12\ttag"]))
    got = {r.question_id: (r.concept_id, r.tag) for r in src.parse_taxonomy_tsv(df).collect()}
    assert got == {"11": ("", "new"), "12": (None, "tag")}
    assert [r.n_columns for r in src.taxonomy_tsv_rejects(df).collect()] == [2]


def test_consolidate_golden_case(spark):
    df = spark.createDataFrame([(1, 100), (10, 20), (50, 60), (101, 110), (112, 120)],
                               "range_start bigint, range_end bigint")
    got = sorted(tuple(r) for r in consolidate_ranges(df, bucket_width=16).collect())
    assert got == [(1, 110, 4), (112, 120, 1)]


def test_consolidate_matches_brute_force_across_buckets(spark):
    import random
    rnd = random.Random(7)
    data = []
    for _ in range(300):
        s = rnd.randint(0, 5000)
        data.append((s, s + rnd.randint(0, 200)))
    data += data[:20]
    df = spark.createDataFrame(data, "range_start bigint, range_end bigint")
    expected = []
    for s, e in sorted(data):
        if expected and s <= expected[-1][1] + 1:
            expected[-1][1] = max(expected[-1][1], e)
            expected[-1][2] += 1
        else:
            expected.append([s, e, 1])
    got = sorted(list(r) for r in consolidate_ranges(df, bucket_width=64).collect())
    assert got == expected
