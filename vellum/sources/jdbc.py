"""Relational source tables read over JDBC, split into parallel key ranges.

The legacy tables live in a relational database. Spark reads them in parallel
queries, each covering a slice of a numeric key. Slices of equal width suit dense
keys; where keys are sparse, cut them by ``balanced_ranges`` over stored
documents with the same keys, so that all tasks get about equal work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_key_range_jdbc(spark: SparkSession, url: str, table: str, key: str, lo: int, hi: int,
                        columns: list[str], num_partitions: int = 64,
                        properties: dict | None = None) -> DataFrame:
    """Columns ``columns`` of rows with ``lo <= key <= hi``, read in parallel slices."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", key).option("lowerBound", str(lo))
              .option("upperBound", str(hi + 1)).option("numPartitions", str(num_partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().where(F.col(key).between(lo, hi)).select(*columns)


def slice_conditions(ranges: list[tuple[int, int]], key: str, lo: int, hi: int) -> list[str]:
    """One SQL condition per slice of ``[lo, hi]``, cut at the starts of the given ranges.

    Each key from ``lo`` to ``hi`` meets exactly one of them, whether or not the ranges cover it.
    """
    starts = [lo, *sorted({start for start, _ in ranges if lo < start <= hi})]
    ends = [start - 1 for start in starts[1:]] + [hi]
    return [f"{key} BETWEEN {start} AND {end}" for start, end in zip(starts, ends)] if lo <= hi else ["1 = 0"]


def scan_balanced_jdbc(spark: SparkSession, url: str, table: str, key: str, lo: int, hi: int, columns: list[str],
                       ranges: DataFrame, properties: dict | None = None) -> DataFrame:
    """As ``scan_key_range_jdbc``, with a query for each of ``ranges``, a result of ``balanced_ranges``."""
    bounds = [(r.range_start, r.range_end) for r in ranges.collect()]
    return spark.read.jdbc(url, table, predicates=slice_conditions(bounds, key, lo, hi),
                           properties=properties or {}).select(*columns)
