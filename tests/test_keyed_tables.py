"""Tables changed bucket by bucket read the same as full rewrites."""

import random

import pytest
from pyspark.sql import functions as F

from vellum.sinks.keyed import KeyedTable
from vellum.sinks.snapshots import apply_changes, upsert_by_key
from vellum.sources.tables import read_table

COLUMNS = ["_id", "oldQuestionId", "version", "status", "content"]


def same(a, b):
    return a.select(*b.columns).exceptAll(b).isEmpty() and b.exceptAll(a.select(*b.columns)).isEmpty()


def test_changes_equal_full_rewrites(spark, small_root, tmp_out):
    whole = read_table(spark, small_root, "question_docs").select(*COLUMNS)
    table = KeyedTable.create(whole, f"{tmp_out}/docs", buckets=6, lookups=("oldQuestionId",))
    assert same(table.read(), whole)
    draw = random.Random(3)
    ids = sorted(r[0] for r in whole.select("_id").collect())
    for step in range(2):
        picked = spark.createDataFrame([(i,) for i in draw.sample(ids, 15)], "_id string")
        changes = picked.withColumn("status", F.lit(step).cast("int"))
        table.update(changes.unionByName(spark.createDataFrame([("unknown", 1)], "_id string, status int")))
        whole = apply_changes(whole, changes)
        rows = whole.join(picked, "_id").limit(5).withColumn("_id", F.concat("_id", F.lit(f"-{step}")))
        rows = spark.createDataFrame(rows.select(*COLUMNS).collect(), whole.schema)
        table.upsert(rows)
        whole = upsert_by_key(whole, rows, "_id")
        gone = spark.createDataFrame([(i,) for i in draw.sample(ids, 3)], "_id string")
        table.delete(gone)
        whole = whole.join(gone, "_id", "left_anti").select(*COLUMNS)
        assert same(table.read(), whole)
        table.compact()
    assert same(KeyedTable(spark, f"{tmp_out}/docs").read(), whole)
    keys = whole.select("oldQuestionId").where("oldQuestionId IS NOT NULL").limit(7)
    keys = spark.createDataFrame(keys.collect(), keys.schema)
    assert same(table.lookup("oldQuestionId", keys), whole.join(keys.distinct(), "oldQuestionId", "left_semi").select(*COLUMNS))


def test_a_change_writes_only_its_buckets(spark, tmp_out):
    rows = spark.range(20_000).select(F.col("id").alias("_id"), (F.col("id") * 7).alias("v"))
    table = KeyedTable.create(rows, f"{tmp_out}/t", buckets=64)
    before = set(table.files)
    table.update(spark.createDataFrame([(5, 0), (6, 0)], "_id long, v long"))
    new = set(table.files) - before
    assert 1 <= len(new) <= 2 and before < set(table.files)
    assert table.read().where("v = 0").count() == 3
    folder = next(iter(new))[1]
    assert spark.read.parquet(f"{tmp_out}/t/data/{folder}").count() == 2
    table.compact()
    assert len(before & set(table.files)) == 64 - len(new) and table.read().count() == 20_000


def rows_scanned(df):
    """Rows that the file scans of a query returned."""
    df.collect()
    plan, total = df._jdf.queryExecution().executedPlan(), 0
    leaves = plan.collectLeaves()
    for k in range(leaves.size()):
        if "numFiles" in str(leaves.apply(k).metrics().keySet()):
            total += leaves.apply(k).metrics().apply("numOutputRows").value()
    return total


def test_lookups_skip_files(spark, tmp_out):
    rows = spark.range(50_000).select(F.sha1(F.col("id").cast("string")).alias("_id"),
                                      F.sha1((F.col("id") % 10_000).cast("string")).alias("question"))
    table = KeyedTable.create(rows, f"{tmp_out}/t", buckets=50, lookups=("question",))
    values = spark.createDataFrame(rows.select("question").limit(1).collect(), "question string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = table.lookup("question", values)
        assert found.count() == 5
        assert rows_scanned(found) <= 12 * 1000  # of 50 files with 1,000 rows each
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_two_writers_do_not_overwrite_each_other(spark, tmp_out):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "_id long, v string")
    first = KeyedTable.create(rows, f"{tmp_out}/t", buckets=4)
    second = KeyedTable(spark, f"{tmp_out}/t")
    first.upsert(spark.createDataFrame([(1, "c")], rows.schema))
    with pytest.raises(Exception, match="already exists"):
        second.upsert(spark.createDataFrame([(1, "d")], rows.schema))
    assert {tuple(r) for r in KeyedTable(spark, f"{tmp_out}/t").read().collect()} == {(1, "c"), (2, "b")}
    first.delete(rows.select("_id"))
    first.compact()
    assert first.read().isEmpty() and KeyedTable(spark, f"{tmp_out}/t").read().isEmpty()
