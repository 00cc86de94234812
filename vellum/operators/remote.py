"""Calls to outside services, run on the executors, with failures kept as rows.

Every operator takes the call as a plain Python function supplied by the
caller (an HTTP client, a queue producer, a bulk-index client), so this module
holds no wire protocol. Rows travel to the function in Arrow batches through
``mapInPandas``; each task calls the service for its own rows, so the number
of concurrent callers is the number of running tasks, bounded by the
partitioning of the input. Nothing is gathered on the driver.

Within a task, calls run on a small thread pool (``concurrency`` at a time),
since they wait on the network rather than the CPU; results keep row order.

Transport errors are retried with exponential back-off: the wait before retry
``k`` (from 0) is ``base_delay * 2**k`` seconds plus 0.1 to 1 s of jitter.
Results come back as receipts, stored once in the shared checkpoint folder
before they are returned, so later actions on them never call the service
again; these operators therefore run when called. A task that is retried
after an executor loss
calls the service again for its rows, so delivery is at least once; requests
carry stable ids (document id, batch number, range) for the service to
deduplicate.
"""

from __future__ import annotations

import random
import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.session import cut_lineage

# The per-batch functions below are shipped to the Python workers by value, so
# executors need pandas and pyspark but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_ATTEMPTS = 5
DEFAULT_BASE_DELAY = 2.0
DEFAULT_CONCURRENCY = 8
HELD_RESPONSES = 64


def with_retries(call: Callable, payload, attempts: int = DEFAULT_ATTEMPTS,
                 base_delay: float = DEFAULT_BASE_DELAY, sleep=time.sleep, jitter=random.random):
    """``(result, attempts_used, error)``: the call's result, or the last error text."""
    error = None
    for attempt in range(attempts):
        try:
            return call(payload), attempt + 1, None
        except Exception as exc:  # any transport failure is retried
            error = f"{type(exc).__name__}: {exc}"
            if attempt + 1 < attempts:
                sleep(base_delay * (2 ** attempt) + 0.1 + 0.9 * jitter())
    return None, attempts, error


def _map_calls(call: Callable, payloads: list, attempts: int, base_delay: float,
               concurrency: int) -> list:
    """``with_retries`` over ``payloads`` on up to ``concurrency`` threads, in order."""
    if concurrency <= 1 or len(payloads) <= 1:
        return [with_retries(call, p, attempts, base_delay) for p in payloads]
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        return list(pool.map(lambda p: with_retries(call, p, attempts, base_delay), payloads))


# ------------------------------------------------------------------ bulk index

RECEIPT_SCHEMA = ("doc_id string, batch string, attempts int, status string, error string")


def deliver_bulk(lines: DataFrame, send: Callable[[str], list], batch_size: int = 100,
                 attempts: int = DEFAULT_ATTEMPTS, base_delay: float = DEFAULT_BASE_DELAY,
                 id_col: str = "doc_id") -> DataFrame:
    """Send bulk-index requests of ``batch_size`` documents and return a receipt per document.

    ``lines`` holds ``(doc_id, action, body)`` as built by ``bulk_index_lines``.
    ``send(payload)`` receives the NDJSON text of one batch and returns one
    item result per document in order: ``None`` when indexed, else an error
    text. Item errors are reported, not retried; a batch whose transport fails
    on every attempt reports ``failed`` for all its documents.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        prefix = f"{ctx.stageId() if ctx else 0}-{ctx.partitionId() if ctx else 0}"
        pending: list[tuple] = []
        seq = 0

        def flush(rows):
            nonlocal seq
            batch_id = f"{prefix}-{seq}"
            seq += 1
            payload = "".join(f"{a}\n{b}\n" for _, a, b in rows)
            items, used, error = with_retries(send, payload, attempts, base_delay)
            out = []
            for i, (doc_id, _, _) in enumerate(rows):
                if error is not None:
                    out.append((doc_id, batch_id, used, "failed", error))
                else:
                    item = items[i] if items is not None and i < len(items) else "no item result"
                    out.append((doc_id, batch_id, used, "indexed" if item is None else "item_error",
                                item))
            return pd.DataFrame(out, columns=["doc_id", "batch", "attempts", "status", "error"])

        for pdf in batches:
            for row in zip(pdf[id_col], pdf["action"], pdf["body"]):
                pending.append(row)
                if len(pending) == batch_size:
                    yield flush(pending)
                    pending = []
        if pending:
            yield flush(pending)

    return cut_lineage(lines.select(id_col, "action", "body").mapInPandas(run, RECEIPT_SCHEMA))


# ------------------------------------------------------------------ queue

SEND_SCHEMA = "key string, attempts int, status string, error string"


def publish_messages(messages: DataFrame, send: Callable[[tuple[str, str]], None],
                     attempts: int = DEFAULT_ATTEMPTS, base_delay: float = DEFAULT_BASE_DELAY,
                     concurrency: int = DEFAULT_CONCURRENCY) -> DataFrame:
    """Send one queue message per ``(key, value)`` row; a failed send is recorded and
    the job goes on. Returns ``(key, attempts, status, error)`` per message."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pairs = list(zip(pdf["key"], pdf["value"]))
            results = _map_calls(send, pairs, attempts, base_delay, concurrency)
            out = [(key, used, "sent" if error is None else "failed", error)
                   for (key, _), (_, used, error) in zip(pairs, results)]
            yield pd.DataFrame(out, columns=["key", "attempts", "status", "error"])

    return cut_lineage(messages.select("key", "value").mapInPandas(run, SEND_SCHEMA))


# ------------------------------------------------------------------ callbacks

RESPONSE_FIELDS = "status_code int, response string, attempts int, error string"


def call_per_row(requests: DataFrame, call: Callable[[dict], tuple[int, str]], columns: list[str],
                 attempts: int = DEFAULT_ATTEMPTS, base_delay: float = DEFAULT_BASE_DELAY,
                 concurrency: int = DEFAULT_CONCURRENCY) -> DataFrame:
    """Call the service once per row with the named columns as a dict.

    ``call`` returns ``(status_code, body)``. Adds ``status_code``, ``response``,
    ``attempts`` and ``error`` to the request columns; a transport failure on
    every attempt leaves ``status_code`` NULL with the error text. Responses can be
    long, so a task holds those of a few requests at a time.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in requests.select(*columns).schema.fields) + ", " + RESPONSE_FIELDS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in (frame[k:k + HELD_RESPONSES] for frame in batches for k in range(0, len(frame), HELD_RESPONSES)):
            codes, bodies, used_list, errors = [], [], [], []
            records = pdf[columns].to_dict("records")
            for result, used, error in _map_calls(call, records, attempts, base_delay, concurrency):
                code, body = result if result is not None else (None, None)
                codes.append(code)
                bodies.append(body)
                used_list.append(used)
                errors.append(error)
            out = pdf[columns].copy()
            out["status_code"] = pd.array(codes, dtype="Int32")
            out["response"] = bodies
            out["attempts"] = pd.array(used_list, dtype="Int32")
            out["error"] = errors
            yield out

    return cut_lineage(requests.select(*columns).mapInPandas(run, schema))


def fetch_documents(requests: DataFrame, call, key: str = "old_question_id",
                    attempts: int = DEFAULT_ATTEMPTS, base_delay: float = DEFAULT_BASE_DELAY):
    """Raw callback responses per request, and per key whether any language failed.

    A request failed when the transport failed or the status is not 200. A key
    is failed if any of its requests failed; its other responses are kept.
    Returns ``(responses, keys)``.
    """
    cols = [key, "language", "client_id", "entity_type", "unique_identifier"]
    responses = call_per_row(requests, call, cols, attempts, base_delay).withColumn(
        "failed", F.coalesce(F.col("status_code") != 200, F.lit(True)))
    keys = responses.groupBy(key).agg(F.bool_or("failed").alias("failed"),
                                      F.count(F.lit(1)).alias("requests"),
                                      F.count_if("failed").alias("failed_requests"))
    return responses, keys


# ------------------------------------------------------------------ ranges

def run_range_requests(ranges: DataFrame, call, attempts: int = DEFAULT_ATTEMPTS,
                       base_delay: float = DEFAULT_BASE_DELAY):
    """Send one request per closed range ``(start, end)`` and read an id-to-boolean map.

    A transport error, a status other than 200 or a body that is not such a
    map fails every id of the range; otherwise the ids whose value is not true
    fail. One failed id marks the whole range for retry. Returns
    ``(failed_ids, failed_ranges)`` with a reason on each row.
    """
    resp = call_per_row(ranges, call, ["start", "end"], attempts, base_delay)
    parsed = F.from_json("response", "map<string,boolean>")
    resp = resp.withColumn("_map", F.when(F.col("status_code") == 200, parsed))
    whole = (F.when(F.col("status_code").isNull(), F.concat(F.lit("transport: "), F.col("error")))
              .when(F.col("status_code") != 200,
                    F.concat(F.lit("status "), F.col("status_code").cast("string")))
              .when(F.col("_map").isNull(), F.lit("bad response")))
    resp = resp.withColumn("_whole", whole)
    ids = resp.select("start", "end", "_whole", "_map",
                      F.explode(F.sequence("start", "end")).alias("id"))
    value = F.try_element_at(F.col("_map"), F.col("id").cast("string"))
    reason = F.coalesce(F.col("_whole"),
                        F.when(value.isNull(), F.lit("missing in response"))
                         .when(~value, F.lit("reported failed")))
    failed_ids = ids.select("id", "start", "end", reason.alias("reason")).where(
        F.col("reason").isNotNull())
    failed_ranges = failed_ids.groupBy("start", "end").agg(
        F.count(F.lit(1)).alias("failed_ids"), F.min("reason").alias("reason"))
    return failed_ids, failed_ranges


def split_ranges(ranges: DataFrame, piece: int = 100) -> DataFrame:
    """Re-split closed ranges ``(start, end)`` into consecutive pieces of ``piece`` ids."""
    s = ranges.select("start", "end", F.explode(F.sequence("start", "end", F.lit(piece).cast("bigint")))
                      .alias("p"))
    return s.select(F.col("p").alias("start"), F.least(F.col("p") + (piece - 1), F.col("end")).alias("end"))


# ------------------------------------------------------------------ formula images

def resolve_images(formulas: DataFrame, call, old_base: str, new_base: str, column: str = "formula",
                   attempts: int = 1, base_delay: float = 0.0) -> DataFrame:
    """An image link per distinct formula: the response's key ``"0"``, or ``""`` on
    any failure, with a leading ``old_base`` swapped for ``new_base``."""
    from vellum.operators.reports import rewrite_url_prefix
    distinct = formulas.select(column).where(F.col(column).isNotNull()).distinct()
    resp = call_per_row(distinct, call, [column], attempts, base_delay)
    link = F.when(F.col("status_code") == 200, F.get_json_object("response", "$.0"))
    return resp.select(column, rewrite_url_prefix(F.coalesce(link, F.lit("")), old_base, new_base)
                       .alias("image_url"))
