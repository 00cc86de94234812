"""Connected components of a link table, computed by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.operators.skew import splittable
from vellum.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it reaches.

    ``links`` has two columns of node ids, in any order and with repeats. The
    result has columns ``node`` and ``component`` and one row per node that
    has a link to another node and is not itself the smallest of its component.

    Each round links every node's larger neighbours to its smallest one, then
    every node's smaller neighbours likewise, until each component is a star.
    Only links move between tasks, and each round ends in a checkpoint.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = cut_lineage(_downward(links.select(a.alias("a"), b.alias("b"))))
    seen = None
    while (now := _digest(edges)) != seen:
        seen = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        upward = _starred(both, both.where("b > a"))
        edges = cut_lineage(_starred(upward, upward))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _starred(edges: DataFrame, moved: DataFrame) -> DataFrame:
    """Link each node, and the far end of each of its moved links, to the smallest node at or next to it."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = moved.join(splittable(low), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _downward(linked.unionByName(low.withColumnRenamed("low", "b")))


def _downward(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
