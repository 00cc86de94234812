"""Custom tag requests applied as change files arrive.

Each micro-batch of request rows is checked; rejected rows go to a
quarantine log with their reason. Accepted rows are reduced to one row per
``(key, tag name)`` before they meet any state, so a hot key costs one row.
The job keeps, per ``(key, name)``, the lowest request position seen so far
(``first``), the raw id text of that row, the key's document count and how
many documents lacked the tag when the pair was first requested; this state
lives in the ``pairs`` log, one row per pair per batch that touched it.

Outcomes follow the batch job: ``success`` for the lowest position of a pair
that changed a document, ``already exists`` for the others, ``not found`` when
the key has no document, ``rejected`` for bad rows. When a file arrives late
with a lower position for a pair already applied, the earlier success row is
revised to ``already exists`` in the same batch. The result per request row is
its latest outcome, which therefore does not depend on the order in which
files arrive. The tagged documents are derived from the original documents
and the pair state, tags appended in ``first`` order, exactly as the batch job
appends them.

Every batch reads only state of earlier batches and overwrites its own
folders, so a restarted query replays its unfinished batch without applying
any row twice. Every ``compact_every`` batches the pair state and the outcomes are also
written as snapshots, so a batch or reader reads one snapshot plus at most
``compact_every`` small batch folders, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vellum.operators.edits import add_boolean_tags, tag_requests_checked
from vellum.schemas import struct_type
from vellum.streaming import changelog as log

KEY = "oldQuestionId"
PAIR = ["_key", "custom_tag_name"]
PAIR_STATE = ("_key bigint, custom_tag_name string, first bigint, first_raw_id string, "
              "n_docs bigint, changed bigint")
OUTCOMES = ("input_pos bigint, old_question_id string, custom_tag_name string, outcome string, "
            "docs_changed bigint")
QUARANTINE = "input_pos bigint, file_name string, old_question_id string, custom_tag_name string, reason string"


def _outcome(first, n_docs, changed) -> F.Column:
    success = (F.col("input_pos") == first) & (changed > 0)
    return (F.when(n_docs.isNull() | (n_docs == 0), F.lit("not found"))
             .when(success, F.lit("success")).otherwise(F.lit("already exists")))


class TagRequestStream:
    """Applies custom tag request rows arriving as a stream to ``questions``."""

    def __init__(self, spark: SparkSession, questions: DataFrame, out_root: str,
                 compact_every: int = 20):
        self.spark = spark
        self.questions = questions
        self.out_root = out_root
        self.compact_every = compact_every

    def _compact(self, name: str, ddl: str, key: list[str], batch_id: int) -> None:
        log.write_latest_if_due(self.spark, self.out_root, name, struct_type(ddl), key, batch_id, self.compact_every)

    def _latest(self, name: str, ddl: str, key: list[str]) -> DataFrame:
        """The latest row per key, from the last snapshot on."""
        last = log.last_batch(self.spark, self.out_root, name)
        return log.latest_before(self.spark, self.out_root, name, struct_type(ddl), key, last + 1, self.compact_every)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        checked = tag_requests_checked(batch).persist()
        rejected = checked.where(F.col("reason").isNotNull())
        log.write_batch(
            batch.select("input_pos", "file_name").join(
                rejected.select("input_pos", "old_question_id", "custom_tag_name", "reason"),
                "input_pos"), self.out_root, "quarantine", batch_id)
        accepted = checked.where(F.col("reason").isNull())
        here = accepted.groupBy(*PAIR).agg(
            F.min_by("old_question_id", "input_pos").alias("b_raw_id"),
            F.min("input_pos").alias("b_first")).persist()
        before = log.latest_before(self.spark, self.out_root, "pairs", struct_type(PAIR_STATE), PAIR, batch_id,
                                   self.compact_every)
        prior = before.join(here.select(*PAIR), PAIR, "left_semi").select(
            *PAIR, F.col("first").alias("p_first"), F.col("first_raw_id").alias("p_raw_id"),
            F.col("n_docs").alias("p_n_docs"), F.col("changed").alias("p_changed"))
        j = here.join(prior, PAIR, "left")
        fresh = j.where(F.col("p_first").isNull()).select(*PAIR, F.col("b_first").alias("_first"))
        fresh = fresh.persist()
        stats, _ = add_boolean_tags(self.questions, fresh)
        stats = stats.select(F.col(KEY).alias("_key"), "custom_tag_name",
                             F.col("_n_docs").alias("f_n_docs"), F.col("_changed").alias("f_changed"))
        moved = F.col("b_first") < F.col("p_first")
        state = j.join(stats, PAIR, "left").select(
            *PAIR,
            F.least("b_first", "p_first").alias("first"),
            F.when(F.col("p_first").isNull() | moved, F.col("b_raw_id"))
             .otherwise(F.col("p_raw_id")).alias("first_raw_id"),
            F.coalesce("p_n_docs", "f_n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
            F.coalesce("p_changed", "f_changed", F.lit(0)).cast("bigint").alias("changed"),
            F.when(moved, F.col("p_first")).alias("_revise"),
            F.col("p_raw_id").alias("_revise_raw")).persist()
        log.write_batch(state.drop("_revise", "_revise_raw"), self.out_root, "pairs", batch_id)
        self._compact("pairs", PAIR_STATE, PAIR, batch_id)

        rows = checked.join(state.select(*PAIR, "first", "n_docs", "changed"), PAIR, "left")
        outcome = F.when(F.col("reason").isNotNull(), F.lit("rejected")).otherwise(
            _outcome(F.col("first"), F.col("n_docs"), F.col("changed")))
        done = rows.select(
            "input_pos", "old_question_id", "custom_tag_name", outcome.alias("outcome"),
            F.when(outcome == "success", F.col("changed")).otherwise(F.lit(0))
             .cast("bigint").alias("docs_changed"))
        revised = state.where(F.col("_revise").isNotNull()).select(
            F.col("_revise").alias("input_pos"), F.col("_revise_raw").alias("old_question_id"),
            "custom_tag_name",
            F.when(F.col("n_docs") > 0, F.lit("already exists")).otherwise(F.lit("not found"))
             .alias("outcome"),
            F.lit(0).cast("bigint").alias("docs_changed"))
        log.write_batch(done.unionByName(revised), self.out_root, "outcomes", batch_id)
        self._compact("outcomes", OUTCOMES, ["input_pos"], batch_id)
        for df in (state, fresh, here, checked):
            df.unpersist()

    def start(self, requests: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        for name, ddl in (("pairs", PAIR_STATE), ("outcomes", OUTCOMES), ("quarantine", QUARANTINE)):
            log.write_batch(self.spark.createDataFrame([], struct_type(ddl)), self.out_root, name,
                            log.EMPTY_BATCH)
        writer = (requests.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(self._process))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def outcomes(self) -> DataFrame:
        """The latest outcome of every request row seen so far."""
        return self._latest("outcomes", OUTCOMES, ["input_pos"])

    def quarantine(self) -> DataFrame:
        return log.read_log(self.spark, self.out_root, "quarantine", struct_type(QUARANTINE))

    def tagged_questions(self) -> DataFrame:
        """The question documents with every applied tag, as the batch job leaves them."""
        pairs = self._latest("pairs", PAIR_STATE, PAIR)
        return add_boolean_tags(self.questions, pairs.select(*PAIR, F.col("first").alias("_first")))[1]
