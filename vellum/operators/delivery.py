"""Bulk delivery that a stopped run can take up again.

Documents are put into numbered batches by their ids and contents, so a later run over the
same documents forms the same batches. A ledger in shared storage lists what became of
each batch. A run sends the batches that aren't finished, in several waves, and adds
each wave to the ledger when it is through; a run that breaks off loses one wave at most.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import count, groupby

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.ordering import ordinal
from vellum.operators.remote import DEFAULT_ATTEMPTS, DEFAULT_BASE_DELAY, DEFAULT_CONCURRENCY, with_retries
from vellum.session import cut_lineage

# Sent to the Python workers by value, as in the module for other service calls.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEDGER = ("batch long, documents long, run int, requests int, finished boolean, indexed long, rejected long, "
          "rejects array<struct<doc_id:string,error:string>>, error string")


def numbered_batches(lines: DataFrame, batch_size: int = 100) -> DataFrame:
    """Add ``batch``, from 0, to bulk-index lines; all batches but the last hold ``batch_size`` documents."""
    ordered = ordinal(lines.withColumn("_order", F.crc32(F.coalesce("doc_id", F.lit("")))),
                      ["_order", "doc_id", "action", "body"], "_place")
    return ordered.withColumn("batch", F.floor((F.col("_place") - 1) / batch_size).cast("long")).drop("_order")


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(ledger)


def deliver_batches(batches: DataFrame, send: Callable[[int, int, str], list], ledger: str, run: int,
                    until: int | None = None, waves: int = 4, attempts: int = DEFAULT_ATTEMPTS,
                    base_delay: float = DEFAULT_BASE_DELAY, concurrency: int = DEFAULT_CONCURRENCY) -> None:
    """Send the batches that the ledger doesn't list as finished, or those of them below ``until``.

    ``send(batch, request, payload)`` gets the number of the batch and of its
    request, over all runs, by which the service can tell a repeated one. It
    returns a result per document, ``None`` or an error text. Such errors are
    final: the batch is finished all the same. A batch whose requests all fail isn't.
    Each task has up to ``concurrency`` batches under way, so one that waits to be sent
    again doesn't hold up the others.
    """
    spark = batches.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)

    def sent_batch(batch: int, sent: int, lines: list) -> pd.DataFrame:
        requests = count(int(sent) + 1)
        payload = "".join(f"{action}\n{body}\n" for _, action, body in lines)
        items, used, error = with_retries(lambda text: send(batch, next(requests), text), payload, attempts, base_delay)
        rejects = []
        if error is None:
            items = [*items, *["no result"] * (len(lines) - len(items))]
            rejects = [{"doc_id": doc, "error": item} for (doc, _, _), item in zip(lines, items) if item is not None]
        done = error is None
        return pd.DataFrame([(batch, len(lines), run, used, done, done * (len(lines) - len(rejects)), len(rejects),
                              rejects, error)], columns=[f.split()[0] for f in LEDGER.split(", ")])

    def deliver(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
        rows = (row for frame in frames for row in
                frame[["batch", "sent", "doc_id", "action", "body"]].itertuples(index=False, name=None))
        under_way = set()
        with ThreadPoolExecutor(concurrency) as pool:
            for (batch, sent), own in groupby(rows, key=lambda row: row[:2]):
                under_way.add(pool.submit(sent_batch, batch, sent, [row[2:] for row in own]))
                if len(under_way) >= concurrency:
                    done, under_way = wait(under_way, return_when=FIRST_COMPLETED)
                    yield from (f.result() for f in done)
            yield from (f.result() for f in under_way)

    for wave in range(waves):
        past = read_ledger(spark, ledger).groupBy("batch").agg(F.sum("requests").alias("sent"), F.bool_or("finished").alias("done"))
        due = (batches.where((F.col("batch") % waves == wave) & (F.lit(True) if until is None else F.col("batch") < until))
               .join(past, "batch", "left").where(~F.coalesce("done", F.lit(False))))
        (due.select("batch", F.coalesce("sent", F.lit(0)).alias("sent"), "_place", "doc_id", "action", "body")
         .repartition("batch").sortWithinPartitions("batch", "_place").mapInPandas(deliver, LEDGER)
         .write.mode("append").parquet(ledger))


def delivery_report(batches: DataFrame, ledger: str) -> DataFrame:
    """What became of each batch: the run that finished it, all requests for it, and its documents by outcome."""
    past = read_ledger(batches.sparkSession, ledger).groupBy("batch").agg(
        F.max(F.when(F.col("finished"), F.col("run"))).alias("run"), F.sum("requests").cast("int").alias("requests"),
        F.sum("indexed").alias("indexed"), F.sum("rejected").alias("rejected"))
    sizes = batches.groupBy("batch").agg(F.count("*").alias("documents"))
    return sizes.join(past, "batch", "left").select(
        "batch", "documents", "run", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("requests", "indexed", "rejected")])


def deliver_in_two_runs(lines: DataFrame, send: Callable[[int, int, str], list], ledger: str, batch_size: int = 100,
                        stop_batch: int | None = None, attempts: int = DEFAULT_ATTEMPTS,
                        base_delay: float = DEFAULT_BASE_DELAY) -> DataFrame:
    """Deliver the batches below ``stop_batch`` (default: half of them), then resume from the ledger with the rest."""
    batches = cut_lineage(numbered_batches(lines, batch_size))
    total = batches.agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]
    until = (total + 1) // 2 if stop_batch is None else stop_batch
    deliver_batches(batches, send, ledger, 1, until, attempts=attempts, base_delay=base_delay)
    deliver_batches(batches, send, ledger, 2, attempts=attempts, base_delay=base_delay)
    return delivery_report(batches, ledger)
