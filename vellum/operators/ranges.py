"""Id ranges: planning fixed-size work ranges and merging failed ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.operators.ordering import DEFAULT_BUCKET_WIDTH, bucket_of, total_before


def plan_key_ranges(spark: SparkSession, ids: DataFrame, lo: int, hi: int, size: int,
                    id_col: str = "id") -> DataFrame:
    """Consecutive closed ranges ``[lo + k*size, min(lo + (k+1)*size - 1, hi)]``.

    ``n_ids`` counts the ids inside each range. Ids are bucketed by
    arithmetic, so the count is a grouped aggregate rather than a range join.
    """
    if size <= 0:
        raise ValueError("size must be positive")
    if lo > hi:
        return spark.createDataFrame([], "range_start bigint, range_end bigint, n_ids bigint")
    ranges = spark.range(lo, hi + 1, size).select(
        F.col("id").alias("range_start"),
        F.least(F.col("id") + F.lit(size - 1), F.lit(hi)).alias("range_end"),
        F.floor((F.col("id") - F.lit(lo)) / F.lit(size)).cast("bigint").alias("_k"))
    counts = (ids.select(F.col(id_col).alias("_v"))
                 .where(F.col("_v").between(lo, hi))
                 .groupBy(F.floor((F.col("_v") - F.lit(lo)) / F.lit(size)).cast("bigint").alias("_k"))
                 .agg(F.count(F.lit(1)).alias("n_ids")))
    return (ranges.join(counts, "_k", "left")
                  .select("range_start", "range_end",
                          F.coalesce("n_ids", F.lit(0)).cast("bigint").alias("n_ids")))


def consolidate_ranges(ranges: DataFrame, start: str = "range_start", end: str = "range_end",
                       bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Merge closed ranges that overlap or touch (next start <= current end + 1).

    Repeated ranges are first combined with their multiplicity. Sorted by
    start, a range opens a new merged range when its start exceeds the
    largest end seen before it plus one. That running maximum and the running
    count of openings are computed per start bucket plus an offset from all
    earlier buckets, so no task sees more than one bucket.
    """
    distinct = (ranges.select(F.col(start).alias("s"), F.col(end).alias("e"))
                      .groupBy("s", "e").agg(F.count(F.lit(1)).alias("cnt"))
                      .withColumn("_b", bucket_of(F.col("s"), bucket_width)))
    per_bucket = distinct.groupBy("_b").agg(F.max("e").alias("_bmax"))
    bucket_prev = total_before(per_bucket, "_bmax", "_prev_bucket_max", "_b", width=bucket_width, total=F.max)
    in_bucket = Window.partitionBy("_b").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    marked = (distinct.join(bucket_prev, "_b")
              .withColumn("_prev", F.greatest(F.max("e").over(in_bucket), F.col("_prev_bucket_max")))
              .withColumn("_open", F.when(F.col("_prev").isNull() |
                                          (F.col("s") > F.col("_prev") + 1), 1).otherwise(0)))
    opens = marked.groupBy("_b").agg(F.sum("_open").alias("_bopen"))
    open_prev = total_before(opens, "_bopen", "_open_before", "_b", width=bucket_width)
    upto = Window.partitionBy("_b").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, 0)
    grouped = (marked.join(open_prev, "_b")
               .withColumn("_grp", F.sum("_open").over(upto) + F.coalesce("_open_before", F.lit(0))))
    return (grouped.groupBy("_grp")
                   .agg(F.min("s").alias("range_start"), F.max("e").alias("range_end"),
                        F.sum("cnt").cast("bigint").alias("n_ranges"))
                   .select("range_start", "range_end", "n_ranges"))


RANGE_DOCS = "range_start bigint, range_end bigint, n_docs bigint"


def balanced_ranges(rows: DataFrame, id_col: str, parts: int) -> DataFrame:
    """Closed id ranges with about equally many rows: ``(range_start, range_end, n_docs)``.

    They cover all ids from the smallest to the largest without gaps. There are at
    most ``2 * parts``, and none holds more than twice the mean of ``parts``
    ranges, unless all its rows have one id. Bounds come from a quantile sketch, and a
    second pass counts the rows exactly, so nothing is sorted or shuffled but counts.
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    ids = rows.select(F.col(id_col).cast("bigint").alias("id")).where("id IS NOT NULL")
    shares = [k / parts for k in range(1, parts + 1)]
    least, most, bounds = ids.agg(F.min("id"), F.max("id"), F.percentile_approx("id", shares, 100 * parts)).first()
    if not bounds:
        return rows.sparkSession.createDataFrame([], RANGE_DOCS)
    bounds = sorted({*bounds, most})

    def place(first: int, last: int) -> Column:
        """The place of the first bound at or above the id, by halving."""
        if first == last:
            return F.lit(first)
        middle = (first + last) // 2
        return F.when(F.col("id") <= bounds[middle], place(first, middle)).otherwise(place(middle + 1, last))

    counts = {r[0]: r[1:] for r in ids.groupBy(place(0, len(bounds) - 1).alias("place")).agg(
        F.count("*"), F.count_if(F.col("id").isin(bounds))).collect()}
    found, start, total = [], least, sum(n for n, _ in counts.values())
    for k, bound in enumerate(bounds):
        n, at_bound = counts[k]
        if n * parts > 2 * total and start < bound:  # an id with very many rows gets a range of its own
            found.append((start, bound - 1, n - at_bound))
            start, n = bound, at_bound
        found.append((start, bound, n))
        start = bound + 1
    return rows.sparkSession.createDataFrame(found, RANGE_DOCS)
