"""Jobs that hand their results to outside services: the search index, the change
queue, the search callback, the range backfill service and the formula renderer.

Each job builds its requests with Spark from the stored tables and passes a
caller-supplied function to an operator of ``vellum.operators.remote``, which
calls it on the executors and returns receipts and failures as tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import delivery, remote
from vellum.operators import render as render_ops
from vellum.operators.messages import build_callback_requests as callback_requests
from vellum.operators.messages import bulk_index_lines, message_json
from vellum.plans.messages import (DEFAULT_CLIENT_ID, DEFAULT_ENTITY_TYPE, build_change_messages,
                                   failed_keys)
from vellum.plans.search import build_language_documents
from vellum.plans.uploads import DEFAULT_RANGE_SIZE, plan_key_ranges
from vellum.session import scratch_path
from vellum.sources import uploads
from vellum.sources.tables import Tables

DEFAULT_INDEX = "questions"
RETRY_PIECE = 100


def deliver_bulk_documents(spark: SparkSession, root: str, send: Callable[[str], list],
                           index: str = DEFAULT_INDEX, batch_size: int = 100,
                           attempts: int = remote.DEFAULT_ATTEMPTS,
                           base_delay: float = remote.DEFAULT_BASE_DELAY) -> DataFrame:
    """Index the per-language search documents in bulk; one receipt per document."""
    lines = bulk_index_lines(build_language_documents(spark, root), index)
    return remote.deliver_bulk(lines, send, batch_size, attempts, base_delay)


def resume_bulk_delivery(spark: SparkSession, root: str, send: Callable[[int, int, str], list], index: str = DEFAULT_INDEX,
                         batch_size: int = 100, stop_batch: int | None = None, attempts: int = remote.DEFAULT_ATTEMPTS,
                         base_delay: float = remote.DEFAULT_BASE_DELAY) -> DataFrame:
    """Index the search documents in two runs, the second taking up the first from its ledger; one row per batch."""
    lines = bulk_index_lines(build_language_documents(spark, root), index)
    return delivery.deliver_in_two_runs(lines, send, scratch_path(spark, "delivery-ledger"), batch_size, stop_batch,
                                        attempts, base_delay)


def publish_change_messages(spark: SparkSession, root: str, send: Callable,
                            attempts: int = remote.DEFAULT_ATTEMPTS,
                            base_delay: float = remote.DEFAULT_BASE_DELAY, **message_args) -> DataFrame:
    """Send one queue message per change-message row; failed sends are recorded."""
    messages = message_json(build_change_messages(spark, root, **message_args))
    return remote.publish_messages(messages, send, attempts, base_delay)


def fetch_callback_documents(spark: SparkSession, root: str, call: Callable,
                             client_id: str = DEFAULT_CLIENT_ID,
                             entity_type: str = DEFAULT_ENTITY_TYPE,
                             attempts: int = remote.DEFAULT_ATTEMPTS,
                             base_delay: float = remote.DEFAULT_BASE_DELAY) -> DataFrame:
    """Raw callback responses for the keys of the failure ledgers, each marked with
    whether any language of its key failed."""
    t = Tables(spark, root)
    requests = callback_requests(t.question_docs, failed_keys(t.upload_lines), client_id, entity_type)
    ok = requests.where(F.col("reason").isNull())
    responses, keys = remote.fetch_documents(ok, call, "old_question_id", attempts, base_delay)
    return responses.join(keys.select("old_question_id", F.col("failed").alias("key_failed")),
                          "old_question_id")


def run_range_backfill(spark: SparkSession, root: str, call: Callable,
                       size: int = DEFAULT_RANGE_SIZE, attempts: int = remote.DEFAULT_ATTEMPTS,
                       base_delay: float = remote.DEFAULT_BASE_DELAY) -> DataFrame:
    """One backfill request per id range over the legacy id space; the failed ids,
    each with its range and reason, form the ledger for a retry."""
    ranges = plan_key_ranges(spark, root, size=size).select(
        F.col("range_start").alias("start"), F.col("range_end").alias("end"))
    failed, _ = remote.run_range_requests(ranges, call, attempts, base_delay)
    return failed


def replay_failed_work(spark: SparkSession, root: str, range_call: Callable, fetch_call: Callable,
                       piece: int = RETRY_PIECE, client_id: str = DEFAULT_CLIENT_ID,
                       entity_type: str = DEFAULT_ENTITY_TYPE,
                       attempts: int = remote.DEFAULT_ATTEMPTS,
                       base_delay: float = remote.DEFAULT_BASE_DELAY) -> DataFrame:
    """Rerun the work of the uploaded failure ledgers and return the new ledger.

    Failed ranges are re-split into pieces of ``piece`` ids and sent to the
    range service again; failed ids are fetched from the search callback again.
    The new ledger lists ``(kind, id, reason)`` for what still fails.
    """
    t = Tables(spark, root)
    ranges = uploads.parse_range_ledger(t.upload_lines).select(
        F.col("range_start").alias("start"), F.col("range_end").alias("end"))
    pieces = remote.split_ranges(ranges.where(F.col("start") <= F.col("end")), piece).distinct()
    range_failed, _ = remote.run_range_requests(pieces, range_call, attempts, base_delay)
    requests = callback_requests(t.question_docs, failed_keys(t.upload_lines), client_id, entity_type)
    no_request = requests.where(F.col("reason").isNotNull()).select("old_question_id", "reason")
    responses, _ = remote.fetch_documents(requests.where(F.col("reason").isNull()), fetch_call,
                                          "old_question_id", attempts, base_delay)
    fetch_failed = responses.where("failed").select(
        "old_question_id",
        F.coalesce(F.concat(F.lit("status "), F.col("status_code").cast("string")),
                   F.concat(F.lit("transport: "), F.col("error"))).alias("reason"))
    ids = no_request.unionByName(fetch_failed).groupBy("old_question_id").agg(
        F.array_join(F.array_sort(F.collect_set("reason")), "; ").alias("reason"))
    return (range_failed.select(F.lit("range").alias("kind"), "id", "reason")
            .unionByName(ids.select(F.lit("id").alias("kind"), F.col("old_question_id").alias("id"),
                                    "reason")))


def resolve_formula_images(spark: SparkSession, root: str, call: Callable, old_base: str,
                           new_base: str) -> DataFrame:
    """An image link per distinct formula of the uploaded explanations."""
    parsed = render_ops.parse_explanations(Tables(spark, root).upload_lines)
    formulas = render_ops.field_formulas(parsed.where(F.col("reason").isNull()))
    return remote.resolve_images(formulas, call, old_base, new_base)


def render_bot_solutions(spark: SparkSession, root: str, call: Callable, old_base: str,
                         new_base: str, banner: str = render_ops.DEFAULT_BANNER) -> DataFrame:
    """HTML solutions for the uploaded explanations, stored as JSON strings; rejected
    rows are listed with their reason and no solution."""
    parsed = render_ops.parse_explanations(Tables(spark, root).upload_lines)
    images = remote.resolve_images(render_ops.field_formulas(parsed.where(F.col("reason").isNull())),
                                   call, old_base, new_base)
    rendered = render_ops.render_solutions(parsed, images, banner).select(
        "file_name", "line_no", "id", "solution", F.lit(None).cast("string").alias("reason"))
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "id", F.lit(None).cast("string").alias("solution"), "reason")
    return rendered.unionByName(rejected)


def fill_blank_solutions(spark: SparkSession, root: str, call: Callable, old_base: str,
                         new_base: str, banner: str = render_ops.DEFAULT_BANNER):
    """Write rendered solutions into empty language-1 legacy content rows.

    Returns ``(outcomes, new_legacy_content)``.
    """
    rendered = render_bot_solutions(spark, root, call, old_base, new_base, banner).where(
        F.col("reason").isNull())
    return render_ops.fill_blank_solutions(Tables(spark, root).legacy_content, rendered)
