"""Writers round-trip through fresh folders."""

import glob
import json
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vellum.operators.messages import bulk_index_lines
from vellum.plans import messages, versions
from vellum.sinks.files import write_ledger
from vellum.sinks.snapshots import write_csv_report, write_snapshot


def text_lines(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out += f.read().splitlines()
    return out


def test_ledger_has_header_blank_line_then_sorted_lines(spark, tmp_out):
    ledger = messages.write_failure_ledger(spark, data_dir("sf0.001"))
    path = write_ledger(ledger.repartition(4), os.path.join(tmp_out, "ledger"), ["# failed ids", "# id,reason"])
    lines = text_lines(path)
    expected = [r.line for r in ledger.orderBy("rank").collect()]
    assert lines == ["# failed ids", "# id,reason", ""] + expected


def test_snapshot_and_split_csv_report(spark, tmp_out):
    audit = versions.audit_version_stores(spark, data_dir("sf0.001"))
    csv_path = write_csv_report(audit, os.path.join(tmp_out, "audit"), split_by="verdict")
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(csv_path, "verdict=*")))
    assert folders == sorted(f"verdict={r.verdict}" for r in audit.select("verdict").distinct().collect())
    back = spark.read.option("header", True).csv(csv_path)
    assert back.count() == audit.count()
    snap = write_snapshot(audit, os.path.join(tmp_out, "snap"))
    assert spark.read.parquet(snap).where(F.col("verdict") == "correct").count() == \
        audit.where(F.col("verdict") == "correct").count()
