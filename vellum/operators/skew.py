"""Joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest sum of the sizes that one piece of a key's rows takes on, and most pieces of a key.
PIECE, MOST_PIECES = 10_000_000, 512


def splittable(df: DataFrame) -> DataFrame:
    """The same rows, dealt out evenly.

    Adaptive execution splits a hot key only where both sides of a join are
    shuffled for that join. A side that is already grouped on the key, or a later
    grouping that reuses the join's partitioning, prevents it. Applied to
    that side, or to the join's result, this restores it.
    """
    return df.hint("rebalance")


def joined_in_pieces(rows: DataFrame, fields: DataFrame, key: str, row_id: str, size: Column, how: str = "left",
                     piece: int = PIECE) -> DataFrame:
    """Join ``rows`` to the row of their key in ``fields``, which may be large.

    What a key gives is its number of rows times the ``size`` of its fields, which no
    size of either side tells. Such keys are dealt out by ``row_id``, and their
    fields repeated for each piece.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("_n")).join(fields.select(key, size.alias("_size")), key)
    pieces = F.ceil(F.col("_n") * (F.greatest("_size", F.lit(0)) + 1000) / piece)
    # Few keys can be both frequent and large, so their list is always short.
    split = F.broadcast(counts.select(key, F.least(pieces, F.lit(MOST_PIECES)).cast("int").alias("_pieces")).where("_pieces > 1"))
    number = F.when(F.col(key).isNull(), MOST_PIECES).otherwise(F.coalesce("_pieces", F.lit(1)))
    dealt = rows.join(split, key, "left").withColumn("_piece", F.pmod(F.xxhash64(row_id), number).cast("int")).drop("_pieces")
    repeated = fields.join(split, key, "left").withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1))).drop("_pieces")
    # With a fixed number of partitions, pieces aren't put together again for their small input.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(partitions, key, "_piece").join(repeated, [key, "_piece"], how).drop("_piece")
