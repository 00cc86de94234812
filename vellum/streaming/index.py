"""Streaming upkeep of the per-language search index and of queue change messages.

Question and solution documents arrive as streams of new versions. One
streaming aggregation per key keeps the key's latest question (by version,
NULL lowest, ties to the highest ``_id``) and latest solution (by
``versionId``) in the state store; ``max_by`` combines partially inside every
input task, so a key holding a large share of the documents is reduced before
the shuffle. In update mode each micro-batch sees only the keys whose state
changed, rebuilds their rows with the same functions as the batch jobs, and
writes them to batch-partitioned logs (see ``changelog``). The rows of a
micro-batch are checkpointed once, since several outputs are derived from
them and recomputing would re-run the stateful step. Every batch opens and
commits each partition of the state and writes its outputs by it, so their number
follows the cores (see ``started``).

The language index log holds, per batch, the full new rows of each rebuilt
key (``docs``), the keys rebuilt (``keys``) and deletes for every ``_id`` that was in
the index until then and that no key holds any more (``deletes``). The index after
any batch is the rows of each key's latest rebuild, which does not depend on
batch boundaries or on the order in which documents arrive.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vellum.operators.messages import change_messages, content_languages, message_json
from vellum.operators.search import (QUESTION_FIELDS, SOLUTION_FLAGS, language_documents,
                                     solution_flag_columns)
from vellum.operators.versions import version_rank
from vellum.schemas import struct_type
from vellum.session import cut_lineage
from vellum.streaming import changelog as log

KEY = "oldQuestionId"
INDEX_COLUMNS = ["_id", "content_position", "old_question_id", "current_version_id", "language",
                 "has_text_solution", "has_vtag"]


def table_stream(spark: SparkSession, path: str, ddl: str, files_per_trigger: int = 1) -> DataFrame:
    """A Parquet folder (or glob) read as a stream of arriving files."""
    return (spark.readStream.schema(struct_type(ddl))
                 .option("maxFilesPerTrigger", files_per_trigger).parquet(path))


def started(spark: SparkSession, writer: DataStreamWriter, partitions: int | None = None) -> StreamingQuery:
    """Start a stateful query with so many partitions of state: by default two for each core, or the session's if fewer.

    Adaptive execution never merges partitions of state, and a query keeps the
    number that it first started with. The session's own setting is left as it was.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, partitions or min(int(before), 2 * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, before)


def latest_state(questions: DataFrame, solutions: DataFrame) -> DataFrame:
    """Per key: latest question fields ``q`` and latest solution flags ``s``."""
    s = solutions.where(F.col(KEY).isNotNull()).select(
        KEY, version_rank("versionId", "_id").alias("s_rank"),
        F.struct(*solution_flag_columns()).alias("s"))
    q = questions.where(F.col(KEY).isNotNull()).select(
        KEY, version_rank().alias("q_rank"), F.struct(*[F.col(c) for c in QUESTION_FIELDS]).alias("q"))
    both = q.unionByName(s, allowMissingColumns=True)
    return both.groupBy(KEY).agg(F.max_by("q", "q_rank").alias("q"), F.max_by("s", "s_rank").alias("s"))


def rebuilt_documents(updated: DataFrame, source_root: str) -> DataFrame:
    latest = updated.where(F.col("q").isNotNull()).select(
        KEY, *[F.col("q")[c].alias(c) for c in QUESTION_FIELDS],
        *[F.col("s")[c].alias(c) for c in SOLUTION_FLAGS])
    return language_documents(latest, source_root)


def removed_ids(before: DataFrame, updated: DataFrame, docs: DataFrame) -> DataFrame:
    """``(old_question_id, _id)`` for ids that were in the index and that no key holds now.

    ``before`` is the index before this batch; ``docs`` are the new rows of the ``updated`` keys.
    """
    rebuilt = updated.select(F.col(KEY).alias("old_question_id"), F.lit(True).alias("rebuilt"))
    # Ids are never null. Saying so here gives both uses of the old ids the same filter, so they share one read.
    held = before.select("old_question_id", "_id").where("_id IS NOT NULL").distinct()
    held = held.join(rebuilt, "old_question_id", "left")
    kept = held.where("rebuilt IS NULL").select("_id").unionByName(docs.select("_id"))
    return held.where("rebuilt").join(kept, "_id", "left_anti").select("old_question_id", "_id")


class LanguageIndexStream:
    """Keeps the per-language search index current from question and solution streams."""

    def __init__(self, spark: SparkSession, out_root: str, source_root: str = "",
                 snapshot_every: int = 20, state_partitions: int | None = None):
        self.spark = spark
        self.state_partitions = state_partitions
        self.out_root = out_root
        self.source_root = source_root
        self.snapshot_every = snapshot_every

    def _process(self, updated: DataFrame, batch_id: int) -> None:
        updated = cut_lineage(updated)
        docs = rebuilt_documents(updated, self.source_root)
        log.write_batch(docs, self.out_root, "docs", batch_id)
        gone = docs.select("old_question_id", "_id").limit(0)
        if batch_id > log.EMPTY_BATCH:
            before = log.fold(self.spark, self.out_root, "docs", "keys", "old_question_id", batch_id - 1,
                              log.snapshot_before(batch_id - 1, self.snapshot_every))
            gone = removed_ids(before, updated, docs)
        log.write_batch(gone, self.out_root, "deletes", batch_id)
        log.write_batch(updated.select(F.col(KEY).alias("old_question_id")), self.out_root,
                        "keys", batch_id)
        log.write_snapshot_if_due(self.spark, self.out_root, "docs", "keys", "old_question_id",
                                  batch_id, self.snapshot_every)

    def start(self, questions: DataFrame, solutions: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        state = latest_state(questions, solutions)
        self._process(self.spark.createDataFrame([], state.schema), log.EMPTY_BATCH)
        writer = (state.writeStream.outputMode("update")
                  .option("checkpointLocation", checkpoint).foreachBatch(self._process))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return started(self.spark, writer, self.state_partitions)

    def index(self) -> DataFrame:
        """The index now: the rows of each key's latest rebuild."""
        return log.current(self.spark, self.out_root, "docs", "keys", "old_question_id",
                           self.snapshot_every)

    def deletes(self) -> DataFrame:
        """Every delete emitted, with the batch that emitted it."""
        return self.spark.read.parquet(log.log_path(self.out_root, "deletes"))


class ChangeMessageStream:
    """Emits queue change messages whenever a key's latest question document changes.

    The ``keys`` log keeps the rank of the document that each key's last messages
    were for, and a key whose latest document is still that one is left out.
    The messages of the others are written to the ``messages`` log and, as
    JSON with the six message fields, to the ``outbox`` log that a publisher
    sends from. Timestamps are the batch's emission time in epoch seconds.
    Delivery is at least once: a replayed batch writes its messages again.
    """

    def __init__(self, spark: SparkSession, out_root: str, client_id: str, entity_type: str,
                 operation: str = "UPSERT", clock=time.time, snapshot_every: int = 20,
                 state_partitions: int | None = None):
        self.state_partitions = state_partitions
        self.snapshot_every = snapshot_every
        self.spark = spark
        self.out_root = out_root
        self.client_id = client_id
        self.entity_type = entity_type
        self.operation = operation
        self.clock = clock

    def _process(self, updated: DataFrame, batch_id: int) -> None:
        now = int(self.clock())
        if batch_id > log.EMPTY_BATCH:
            sent = log.latest_before(self.spark, self.out_root, "keys", updated.select(KEY, "rank").schema, [KEY],
                                     batch_id, self.snapshot_every)
            updated = updated.join(sent.withColumnRenamed("rank", "sent_rank"), KEY, "left").where(
                ~F.col("rank").eqNullSafe(F.col("sent_rank"))).drop("sent_rank")
        updated = cut_lineage(updated)
        latest = updated.select(KEY, "q.questionId", "q.languages")
        msgs = change_messages(latest, self.client_id, self.entity_type, self.operation,
                               F.lit(now)).persist()
        log.write_batch(msgs, self.out_root, "messages", batch_id)
        log.write_batch(message_json(msgs), self.out_root, "outbox", batch_id)
        ranks = updated.select(KEY, "rank")
        log.write_batch(ranks, self.out_root, "keys", batch_id)
        log.write_latest_if_due(self.spark, self.out_root, "keys", ranks.schema, [KEY], batch_id, self.snapshot_every)
        log.write_snapshot_if_due(self.spark, self.out_root, "messages", "keys", KEY, batch_id,
                                  self.snapshot_every)
        msgs.unpersist()

    def start(self, questions: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        q = questions.where(F.col(KEY).isNotNull()).select(
            KEY, version_rank().alias("q_rank"),
            F.struct("questionId", content_languages()).alias("q"))
        state = q.groupBy(KEY).agg(F.max_by("q", "q_rank").alias("q"), F.max("q_rank").alias("rank"))
        self._process(self.spark.createDataFrame([], state.schema), log.EMPTY_BATCH)
        writer = (state.writeStream.outputMode("update")
                  .option("checkpointLocation", checkpoint).foreachBatch(self._process))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return started(self.spark, writer, self.state_partitions)

    def messages(self) -> DataFrame:
        """The last message per content element of each key's latest document."""
        return log.current(self.spark, self.out_root, "messages", "keys", KEY, self.snapshot_every)
