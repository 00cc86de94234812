"""Version-history operators: pick the current version of each key.

A key's latest document has the highest version, a NULL version ranking below
every value, with ties going to the highest ``_id``. The ranking is a struct
``(version is not null, version, _id)`` compared field by field.

Picking the latest is written as a grouped ``max_by`` rather than a window:
the aggregate combines partially on the map side, so a key holding a large
share of all documents is reduced inside every input task before the shuffle,
and no single task ever holds all documents of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.text import col_


def version_rank(version="version", tiebreak="_id") -> Column:
    """Orderable struct: NULL versions lowest, then by version, then by tiebreak."""
    v = col_(version)
    return F.struct(v.isNotNull().alias("has_version"), v.alias("version"),
                    col_(tiebreak).alias("tiebreak"))


def latest_per_key(df: DataFrame, key: str = "oldQuestionId", version: str = "version",
                   tiebreak: str = "_id", columns: list[str] | None = None,
                   count_as: str | None = None, keep_null_key: bool = False) -> DataFrame:
    """One row per key with the named columns of its latest row.

    ``columns`` defaults to every column. ``count_as`` adds the key's row count.
    Rows with a NULL key are dropped unless ``keep_null_key``.
    """
    columns = [c for c in (columns or df.columns) if c != key]
    src = df if keep_null_key else df.where(F.col(key).isNotNull())
    aggs = [F.max_by(F.struct(*[F.col(c) for c in columns]),
                     version_rank(version, tiebreak)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = src.groupBy(key).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(key, *[F.col("_latest")[c].alias(c) for c in columns], *extra)


def latest_ids(df: DataFrame, key: str = "oldQuestionId", version: str = "version",
               tiebreak: str = "_id") -> DataFrame:
    """``(key, latest_id, latest_version)`` for every non-NULL key."""
    top = (df.where(F.col(key).isNotNull())
             .groupBy(key).agg(F.max(version_rank(version, tiebreak)).alias("_top")))
    return top.select(key, F.col("_top.tiebreak").alias("latest_id"),
                      F.col("_top.version").alias("latest_version"))


def flag_latest(df: DataFrame, key: str = "oldQuestionId", version: str = "version",
                tiebreak: str = "_id", flag: str = "is_latest") -> DataFrame:
    """Add a boolean column marking each key's latest row.

    The per-key winners are joined back on the unique ``tiebreak`` column,
    which spreads evenly however skewed the key is.
    """
    winners = latest_ids(df, key, version, tiebreak).select(
        F.col("latest_id").alias(tiebreak), F.lit(True).alias(flag))
    return (df.join(winners, tiebreak, "left")
              .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def dedupe_by_position(df: DataFrame, keys: list[str], order: str = "input_pos",
                       keep: str = "first", count_dropped: str | None = None) -> DataFrame:
    """Keep one row per ``keys``: the lowest ``order`` (first) or the highest (last).

    Written as a partially combined ``min``/``max`` of ``order`` followed by a
    join back on the unique position, so a repeated key is reduced map-side.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    pick = F.min(order) if keep == "first" else F.max(order)
    aggs = [pick.alias("_kept")]
    if count_dropped:
        aggs.append((F.count(F.lit(1)) - 1).alias(count_dropped))
    winners = df.groupBy(*keys).agg(*aggs)
    cols = [winners["_kept"].alias(order)] + ([winners[count_dropped]] if count_dropped else [])
    return df.join(winners.select(*cols), order, "inner")
