"""Typed scans of document collections exported as JSON lines or Parquet.

JSON exports are read with the declared schema and a corrupt-record column,
so a document that does not decode is counted and skipped rather than failing
the job; nested fields are pruned by selecting them. Parquet exports of search
documents keep their array columns; a row cap exists for previews only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.schemas import struct_type

CORRUPT = "_corrupt_record"


def scan_documents(spark: SparkSession, path: str, ddl: str, fields: list[str] | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """``(documents, rejected)`` from JSON lines at ``path`` read with schema ``ddl``.

    ``documents`` holds the decoded documents (only ``fields`` when given,
    which may be nested paths such as ``content.language``); ``rejected``
    holds the raw text of every line that did not decode.
    """
    schema = struct_type(f"{ddl}, {CORRUPT} string")
    decoded = F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    lines = spark.read.text(path).where(F.trim("value") != "").select("value", decoded.alias("d"))
    good = lines.where(F.col(f"d.{CORRUPT}").isNull()).select("d.*").drop(CORRUPT)
    bad = lines.where(F.col(f"d.{CORRUPT}").isNotNull()).select(F.col("value").alias("line"))
    if fields:
        good = good.select(*[F.col(f).alias(f.replace(".", "_")) if "." in f else F.col(f) for f in fields])
    return good, bad


def scan_parquet_documents(spark: SparkSession, path: str, max_rows: int | None = None) -> DataFrame:
    """Search documents stored as Parquet, whole, or only the first ``max_rows`` for a preview."""
    df = spark.read.parquet(path)
    return df.limit(max_rows) if max_rows is not None else df
