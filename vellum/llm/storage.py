"""Where intermediate tables go."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vellum.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    The reader knows the table's size, so joins broadcast it only while it is
    under Spark's own limit and shuffle it beyond that.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

