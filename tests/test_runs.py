"""End-to-end runs write every output once, keep untouched rows, and rerun cleanly."""

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vellum.plans import edits as edit_jobs
from vellum.plans import runs
from vellum.sources.tables import TABLE_NAMES, table_path


def test_tag_ingestion_run_then_rerun_on_its_snapshot(spark, tmp_out):
    root = data_dir("sf0.001")
    paths = runs.run_custom_tag_ingestion(spark, root, f"{tmp_out}/first")
    outcomes = spark.read.option("header", True).csv(paths["outcomes"])
    assert outcomes.count() == edit_jobs.ingest_custom_tags(spark, root).count()
    assert spark.read.parquet(paths["question_docs"]).count() == \
        spark.read.parquet(table_path(root, "question_docs")).count()
    assert spark.read.parquet(paths["quarantine"]).where(F.col("reason").isNull()).count() == 0
    # A second run reads the new snapshot in place of the old table.
    second_root = f"{tmp_out}/second_root"
    os.makedirs(second_root)
    for name in TABLE_NAMES:
        src = paths["question_docs"] if name == "question_docs" else table_path(root, name)
        os.symlink(src, table_path(second_root, name))
    again = runs.run_custom_tag_ingestion(spark, second_root, f"{tmp_out}/second", dry_run=True)
    assert "question_docs" not in again
    rerun = spark.read.option("header", True).csv(again["outcomes"])
    assert rerun.where(F.col("outcome") == "success").count() == 0


def test_release_run_backs_up_and_dry_run_writes_no_snapshot(spark, tmp_out):
    root = data_dir("sf0.001")
    dry = runs.run_taxonomy_release(spark, root, f"{tmp_out}/dry", dry_run=True)
    assert "question_docs" not in dry and spark.read.parquet(dry["preview"]).count() > 0
    live = runs.run_taxonomy_release(spark, root, f"{tmp_out}/live")
    backup = spark.read.json(live["backup"])
    assert backup.count() == spark.read.parquet(live["counters"]).first().found
    counters = spark.read.parquet(live["counters"]).first()
    assert counters.keys == counters.found + counters.not_found
    # One document per found key is locked; those locked before don't count.
    outcomes = spark.read.option("header", True).csv(live["outcomes"])
    assert counters.locked == counters.found == outcomes.where("is_latest = 'true'").count()
    assert counters.documents_updated == outcomes.count() >= counters.found
    assert counters.tags_added == outcomes.where("tag_added = 'true'").count()


def test_video_tag_run(spark, tmp_out):
    root = data_dir("sf0.001")
    paths = runs.run_video_tag_upsert(spark, root, f"{tmp_out}/v", field="vTag2")
    new = spark.read.parquet(paths["solution_docs"])
    assert new.count() == spark.read.parquet(table_path(root, "solution_docs")).count()
    counts = {r.outcome: r.n_documents for r in spark.read.parquet(paths["counters"]).collect()}
    assert sum(counts.values()) == spark.read.parquet(paths["outcomes"]).count()
