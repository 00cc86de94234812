"""Typed document scans and small column helpers."""

import os

from pyspark.sql import functions as F

from vellum.functions.text import composite_key, default_nulls, filter_complete_rows
from vellum.sources.documents import scan_documents, scan_parquet_documents


def test_scan_documents_skips_undecodable_lines(spark, tmp_out):
    path = os.path.join(tmp_out, "docs.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"_id": "a", "version": 3, "content": [{"language": 1}, {"language": 2}]}\n')
        f.write('{"_id": "b", "version": "not a number"}\n')   # made-up broken document
        f.write('{"_id": "c", \n')                              # made-up truncated line
        f.write('{"_id": "d", "content": null}\n')
    good, bad = scan_documents(spark, path, "_id string, version bigint, content array<struct<language:int>>",
                               fields=["_id", "content.language"])
    assert sorted((r._id, r.content_language) for r in good.collect()) == [("a", [1, 2]), ("d", None)]
    assert bad.count() == 2


def test_scan_parquet_documents_whole_or_capped(spark, tmp_out):
    path = os.path.join(tmp_out, "search")
    spark.range(10).select(F.col("id"), F.array(F.col("id")).alias("tags")).write.parquet(path)
    assert scan_parquet_documents(spark, path).count() == 10
    assert scan_parquet_documents(spark, path, max_rows=3).count() == 3


def test_default_nulls_and_complete_rows(spark):
    df = spark.createDataFrame([(None, None, None, [1]), ("x", 2, 1.5, None)],
                               "s string, n int, d double, a array<int>")
    got = [tuple(r) for r in default_nulls(df).orderBy("s").collect()]
    assert got == [("", 0, 0.0, [1]), ("x", 2, 1.5, None)]
    assert filter_complete_rows(spark.createDataFrame([("", 1), (None, 2)], "s string, n int"), ["s"]).count() == 1


def test_composite_key_keeps_positions(spark):
    df = spark.createDataFrame([("q1", 2), (None, 3)], "q string, l int")
    assert [r.k for r in df.select(composite_key(["q", "l"]).alias("k")).collect()] == ["q1_2", "_3"]
