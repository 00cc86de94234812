"""Writing changed tables as new snapshots.

Parquet tables are immutable here: a change produces a complete new table
written to a new path, never over the path being read. ``apply_changes``
and ``upsert_by_key`` build the new table; ``write_snapshot`` stores it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_changes(target: DataFrame, changes: DataFrame, key: str = "_id") -> DataFrame:
    """Set the columns present in ``changes`` on target rows with a matching key.

    Never inserts; other columns and the column order are kept. ``changes``
    must hold at most one row per key.
    """
    cols = [c for c in changes.columns if c != key]
    ch = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols],
                        F.lit(True).alias("_hit"))
    joined = target.join(ch, key, "left")
    out = []
    for c in target.columns:
        if c in cols:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def upsert_by_key(target: DataFrame, rows: DataFrame, key: str | list[str]) -> DataFrame:
    """Replace target rows whose key occurs in ``rows`` and insert the others."""
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(rows.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(rows.select(*target.columns))


#: For tables whose rows repeat long arrays: these take little room if a page holds several of them by their numbers
#: in the dictionary.
REPEATING = {"compression": "zstd", "parquet.dictionary.page.size": str(64 << 20), "parquet.page.size": str(4 << 20)}


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
    """Write ``df`` to a new path; refuses to overwrite an existing one."""
    df.write.mode("errorifexists").format(fmt).options(**(options or {})).save(path)
    return path


def write_json_lines(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").json(path)
    return path


def write_csv_report(df: DataFrame, path: str, split_by: str | None = None) -> str:
    """CSV with a header; optionally one folder per value of ``split_by``."""
    w = df.write.mode("errorifexists").option("header", True)
    if split_by:
        w = w.partitionBy(split_by)
    w.csv(path)
    return path
