"""Mixing sources to target weights by repeating or sampling their documents.

Every source gets words in proportion to its weight, but never more than
``epochs`` times its own size; what a clamped source can't take goes to the
others by weight. This is water filling: source *i* gets
``min(epochs * size_i, level * weight_i)``, with one level for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.llm.storage import stored
from vellum.llm.text import GAP, WORD
from vellum.sources.tables import read_table

#: Weights of the sources in code-point order, over and over.
WEIGHTS = (5, 2, 1)
SHARE = 1.5
EPOCHS = 2

#: Documents are drawn in the order of a seeded hash of this many bits,
#: which is cut in two equal halves to find where a source's last repetition ends.
DRAW_BITS = 24
HALF = DRAW_BITS // 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(2**DRAW_BITS))


def targets(sizes: DataFrame, share: float = SHARE, epochs: float = EPOCHS, weights: tuple = WEIGHTS) -> DataFrame:
    """Target words of each source: one row per source goes in (``source``, ``source_size``) and out."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, len(weights)) + 1)
    # Sources reach their limits in the order of limit / weight. With the first
    # of them clamped, the rest share a level; the true one is the highest that
    # keeps the next source under its limit.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    return (sizes.withColumn("weight", weight)
            .withColumn("limit", epochs * F.col("source_size"))
            .withColumn("level", (share * F.sum("source_size").over(every)
                                  - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after))
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
                        .over(every))
            .select("source", "source_size",
                    F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), "limit"))
                    .cast("double").alias("target")))


def repetitions(sized: DataFrame, goals: DataFrame) -> DataFrame:
    """How often each source is repeated: ``whole`` times, and once more up to a place in the draw order.

    Documents drawn before ``last_draw`` are repeated once more, and those
    drawn at it by ``last_part`` of their words. The place is found in two
    steps of fixed-size histograms, so no source is ever sorted as a whole.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    goals = (goals.withColumn("whole", F.floor(ratio + 1e-12))
             .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))
    coarse = _crossing(sized.withColumn("cell", F.shiftright("draw", HALF)), goals.select("source", "rest"))
    coarse = stored(coarse.select(F.col("source").alias("_source"), F.col("cell").alias("_cell"), "rest"), "cells")
    inside = sized.join(coarse, F.col("source").eqNullSafe(F.col("_source"))
                        & (F.shiftright("draw", HALF) == F.col("_cell")))
    fine = _crossing(inside.withColumn("cell", F.col("draw")).select("source", "cell", "size"),
                     coarse.select(F.col("_source").alias("source"), "rest"))
    fine = fine.select(F.col("source").alias("_source"), F.col("cell").alias("last_draw"),
                       (F.col("rest") / F.col("cell_size")).alias("last_part"))
    return goals.join(fine, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "rest")


def _crossing(cells: DataFrame, rests: DataFrame) -> DataFrame:
    """The cell of each source in which the running size passes ``rest``, and what is left of it there."""
    running = Window.partitionBy("source").orderBy("cell")
    rests = rests.withColumnRenamed("source", "_source")
    return (cells.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
            .withColumn("until", F.sum("cell_size").over(running))
            .join(rests, F.col("source").eqNullSafe(F.col("_source")))
            .where((F.col("until") > F.col("rest")) & (F.col("until") - F.col("cell_size") <= F.col("rest")))
            .select("source", "cell", "cell_size",
                    (F.col("rest") - F.col("until") + F.col("cell_size")).alias("rest")))


def planned(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Sizes, targets and repetitions of the documents' sources, as a small stored table."""
    sized = stored(docs.select(F.col("source").cast("string"), draw(F.col("doc_id"), seed).alias("draw"),
                               word_count(F.col("text")).alias("size")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return stored(repetitions(sized, stored(targets(sizes), "targets")), "mix")


def _with_plan(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Add to each document its source's plan and ``extra``, the part of a further repetition it gets."""
    place, last = draw(F.col("doc_id"), seed), F.col("_plan.last_draw")
    plan = plan.select(F.struct(*plan.columns).alias("_plan"))
    extra = F.when(place < last, 1.0).when(place == last, F.col("_plan.last_part")).otherwise(0.0)
    return (docs.join(plan, docs["source"].cast("string").eqNullSafe(F.col("_plan.source")))
            .withColumn("_extra", extra))


def mix_shares(docs: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes of each document.

    Columns: ``doc_id``, ``size`` in words, ``source_size``, the source's
    ``target`` and ``taken`` (words, repeats counted). A null text has size 0,
    null is a source of its own, and rows with equal ids are drawn together.
    Reruns with the same seed give the same mix. Other columns are ignored.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return _with_plan(sized, planned(docs, seed), seed).select(
        "doc_id", "size", "_plan.source_size", "_plan.target",
        (F.col("size") * F.col("_plan.whole") + F.round(F.col("size") * F.col("_extra"))).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as it is taken, numbered by ``repetition`` from 1.

    The last repetition of a source may end inside a document, whose leading words it then holds.
    """
    part, text = F.col("_extra"), F.col("text")
    count = F.col("_plan.whole") + F.when(part > 0, 1).otherwise(0)
    pieces = F.split(text, f"(?<={GAP[:-1]})(?={WORD[:-1]})")
    cut = F.array_join(F.slice(pieces, 1, F.round(F.size(pieces) * part).cast("int")), "")
    partial = (part > 0) & (part < 1) & (F.col("repetition") > F.col("_plan.whole"))
    return (_with_plan(docs, planned(docs, seed), seed)
            .withColumn("repetition", F.explode(F.when(count > 0, F.sequence(F.lit(1).cast("long"), count))))
            .withColumn("text", F.when(partial, cut).otherwise(text))
            .select(*[F.col(f"`{c}`") for c in docs.columns], "repetition"))


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of every document when sources are mixed to their weights."""
    return mix_shares(read_table(spark, root, "documents"))
