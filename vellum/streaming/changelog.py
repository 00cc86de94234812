"""Change logs written by streaming jobs, one folder per micro-batch.

A micro-batch writes each of its outputs to ``<root>/<log>/batch_id=<n>`` in
overwrite mode. When a stopped query restarts, Structured Streaming replays
the last unfinished batch with the same input, so the replay overwrites that
batch's folders with the same rows: no change is lost and none is written
twice. State a batch reads is taken only from folders of earlier batches,
which were all committed before this one started.

Readers fold the logs: for keyed snapshots, the rows of each key's latest
batch stand (``rows_of_latest_batch``); for per-row results, the latest row
per key (``latest_rows``). Every few batches the fold itself is stored as a
snapshot, so a reader reads one snapshot and a bounded number of batch
folders however long the stream has run (``current``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
# A job writes this batch, with no rows, before it starts, so that every log
# can be read with its schema even before the first real batch.
EMPTY_BATCH = -1


def log_path(root: str, log: str) -> str:
    return f"{root.rstrip('/')}/{log}"


def write_batch(df: DataFrame, root: str, log: str, batch_id: int) -> None:
    """Store one batch's rows of ``log``; a replay of the batch overwrites them."""
    df.write.mode("overwrite").parquet(f"{log_path(root, log)}/{BATCH}={batch_id}")


def read_log(spark: SparkSession, root: str, log: str, schema: T.StructType | None = None,
             after: int | None = None, upto: int | None = None) -> DataFrame:
    """Rows of ``log`` with their ``batch_id``: all, or those of the batches from ``after + 1`` to ``upto``.

    Every batch writes its folder even without rows, so a range is read folder by
    folder, without listing what older batches left.
    """
    reader = spark.read.option("basePath", log_path(root, log))
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
    if upto is None:
        return reader.parquet(log_path(root, log))
    first = EMPTY_BATCH if after is None else after + 1
    return reader.parquet(*[f"{log_path(root, log)}/{BATCH}={n}" for n in range(first, upto + 1)])


def last_batch(spark: SparkSession, root: str, log: str) -> int:
    """The highest batch written, from the names of its files: no batch is read for it."""
    files = read_log(spark, root, log).inputFiles()
    return max((int(file.rsplit(f"/{BATCH}=", 1)[1].split("/")[0]) for file in files), default=EMPTY_BATCH)


def latest_rows(log: DataFrame, key: list[str]) -> DataFrame:
    """The row of the highest batch per ``key`` (each batch holds one row per key)."""
    last = log.groupBy(*key).agg(F.max(BATCH).alias(BATCH))
    return log.join(last, [*key, BATCH]).drop(BATCH)


def rows_of_latest_batch(rows: DataFrame, touched: DataFrame, key: str,
                         keep_batch: bool = False) -> DataFrame:
    """Rows written for each key by the latest batch that touched the key.

    ``touched`` lists ``(key, batch_id)`` for every batch that rewrote a key,
    including batches that left it with no rows, so such keys drop out.
    """
    last = touched.groupBy(key).agg(F.max(BATCH).alias(BATCH))
    out = rows.join(last, [key, BATCH])
    return out if keep_batch else out.drop(BATCH)


SNAPSHOT_ORIGIN = "origin_batch"


def snapshot_before(batch_id: int, every: int) -> int | None:
    """The last snapshot batch before ``batch_id``; snapshots are taken at ids n with
    ``(n + 1) % every == 0``."""
    c = (batch_id // every) * every - 1
    return c if c >= 0 else None


def latest_before(spark: SparkSession, root: str, log: str, schema: T.StructType, key: list[str],
                  batch_id: int, every: int) -> DataFrame:
    """The latest row per ``key`` among batches before ``batch_id``: the last snapshot and the batches after it."""
    base = snapshot_before(batch_id - 1, every)
    rows = read_log(spark, root, log, schema, base, batch_id - 1)
    if base is not None:
        stored = spark.read.schema(schema).parquet(f"{log_path(root, log)}_latest/{BATCH}={base}")
        rows = rows.unionByName(stored.withColumn(BATCH, F.lit(base).cast("bigint")))
    return latest_rows(rows, key)


def write_latest_if_due(spark: SparkSession, root: str, log: str, schema: T.StructType, key: list[str],
                        batch_id: int, every: int) -> None:
    """At every ``every``-th batch, store the latest row per ``key``; call after the batch's own log."""
    if batch_id >= 0 and (batch_id + 1) % every == 0:
        latest_before(spark, root, log, schema, key, batch_id + 1, every).write.mode("overwrite").parquet(
            f"{log_path(root, log)}_latest/{BATCH}={batch_id}")


def fold(spark: SparkSession, root: str, rows_log: str, keys_log: str, key: str, upto: int,
         base: int | None, keep_batch: bool = False) -> DataFrame:
    """Each key's latest rows among batches up to ``upto``, starting from snapshot ``base``.

    The snapshot holds every row of the fold at ``base`` with the batch that
    wrote it, so only the batch folders after it are read.
    """
    rows = read_log(spark, root, rows_log, None, base, upto)
    keys = read_log(spark, root, keys_log, None, base, upto).select(key, BATCH)
    if base is not None:
        snap = spark.read.parquet(f"{log_path(root, rows_log + '_snapshot')}/{BATCH}={base}")
        snap = snap.withColumnRenamed(SNAPSHOT_ORIGIN, BATCH)
        rows, keys = rows.unionByName(snap), keys.unionByName(snap.select(key, BATCH).distinct())
    return rows_of_latest_batch(rows, keys, key, keep_batch)


def write_snapshot_if_due(spark: SparkSession, root: str, rows_log: str, keys_log: str, key: str,
                          batch_id: int, every: int) -> None:
    """At every ``every``-th batch, store the fold so far; call after the batch's logs.

    Readers use a snapshot only once a later batch has been written, so a
    snapshot cut short by a stop is never read before its replay rewrites it.
    """
    if batch_id < 0 or (batch_id + 1) % every:
        return
    folded = fold(spark, root, rows_log, keys_log, key, batch_id, snapshot_before(batch_id, every),
                  keep_batch=True).withColumnRenamed(BATCH, SNAPSHOT_ORIGIN)
    folded.write.mode("overwrite").parquet(f"{log_path(root, rows_log + '_snapshot')}/{BATCH}={batch_id}")


def current(spark: SparkSession, root: str, rows_log: str, keys_log: str, key: str,
            every: int) -> DataFrame:
    """The fold over every batch written so far, from the last complete snapshot on."""
    last = last_batch(spark, root, keys_log)
    return fold(spark, root, rows_log, keys_log, key, last, snapshot_before(last, every))
