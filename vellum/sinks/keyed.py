"""A stored table whose changes are written by themselves.

Rows are dealt into buckets by a hash of their key. A change writes only the changed
rows, as further files of their buckets; reading takes the newest row of each
key, and ``compact`` folds the changes of a bucket into its base. A small
manifest per edition names the live files, so readers see whole editions only
and two writers can't both add the same one.

Files carry Bloom filters on the key and on the columns that rows are looked up by, so a
short list of values is sought only in the files that may hold them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.sinks.snapshots import apply_changes

MANIFEST = "bucket int, folder string, change boolean, key string, buckets int, lookups array<string>, row_schema string"

#: Longest list of values that is sought as a filter on the files; a longer one is joined.
MOST_LITERALS = 1000

EDITION, DELETED = "_edition", "_deleted"


class KeyedTable:
    """The newest edition of the table at ``path``; each change makes a new edition and moves on to it.

    Keys must be unique and not null.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        every = spark.read.schema(f"{MANIFEST}, edition long").parquet(f"{path}/manifest")
        self.edition = every.agg(F.max("edition")).first()[0]
        rows = every.where(F.col("edition") == self.edition).collect()  # a few rows for each bucket
        first = rows[0]
        self.key, self.buckets, self.lookups = first.key, first.buckets, first.lookups
        self.schema = T.StructType.fromJson(json.loads(first.row_schema))
        self.files = [(r.bucket, r.folder, r.change) for r in rows if r.bucket is not None]

    @classmethod
    def create(cls, rows: DataFrame, path: str, key: str = "_id", buckets: int = 256,
               lookups: tuple[str, ...] = ()) -> KeyedTable:
        """Store ``rows`` as a new table; choose ``buckets`` so that one fits a task."""
        table = cls.__new__(cls)
        table.spark, table.path, table.edition = rows.sparkSession, path, -1
        table.key, table.buckets, table.lookups, table.schema = key, buckets, list(lookups), rows.schema
        table.files = []
        table._publish(table._written(rows, F.lit(False)), change=False)
        return table

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """The table, or its rows in some buckets."""
        return self._merged(buckets, None)

    def lookup(self, column: str, values: DataFrame) -> DataFrame:
        """The rows whose ``column`` is among ``values``, a table of one column."""
        wanted = values.select(F.col(values.columns[0]).alias(column)).where(F.col(column).isNotNull()).distinct()
        listed = [r[0] for r in wanted.limit(MOST_LITERALS + 1).collect()]
        if len(listed) > MOST_LITERALS:
            return self.read().join(wanted, column, "left_semi").select(*self.schema.names)
        return self._merged(self._buckets_of(wanted) if column == self.key else None, F.col(column).isin(listed))

    def update(self, changes: DataFrame) -> None:
        """Set the columns of ``changes`` on the rows with its keys; keys without a row are passed over."""
        old = self.read(self._buckets_of(changes)).join(changes.select(self.key), self.key, "left_semi")
        self.upsert(apply_changes(old.select(*self.schema.names), changes, self.key))

    def upsert(self, rows: DataFrame) -> None:
        """Replace rows by key, and add those with new keys."""
        self._publish(self._written(rows, F.lit(False)), change=True)

    def delete(self, keys: DataFrame) -> None:
        """Remove the rows with the given keys."""
        empty = [F.lit(None).cast(f.dataType).alias(f.name) if f.name != self.key else F.col(f.name) for f in self.schema]
        self._publish(self._written(keys.select(self.key).distinct().select(*empty), F.lit(True)), change=True)

    def compact(self) -> None:
        """Fold all changes into the base of their buckets; other buckets keep their files."""
        if changed := {bucket for bucket, _, change in self.files if change}:
            written = self._written(self.read(changed), F.lit(False))
            self.files = [f for f in self.files if f[0] not in changed]
            self._publish(written, change=False)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, keys: DataFrame) -> set[int]:
        key = keys.select(F.col(self.key).cast(self.schema[self.key].dataType).alias(self.key))
        return {r[0] for r in key.select(self._bucket()).distinct().collect()}

    def _written(self, rows: DataFrame, deleted: Column) -> str:
        folder = f"{self.edition + 1}-{uuid.uuid4().hex}"
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema],
                           F.lit(self.edition + 1).cast("long").alias(EDITION), deleted.alias(DELETED),
                           self._bucket().alias("_bucket"))
        writer = rows.repartition("_bucket").write.partitionBy("_bucket").option("parquet.bloom.filter.adaptive.enabled", "true")
        for column in {self.key, *self.lookups}:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer.parquet(f"{self.path}/data/{folder}")
        return folder

    def _stored(self) -> T.StructType:
        return T.StructType([*self.schema, T.StructField(EDITION, T.LongType()), T.StructField(DELETED, T.BooleanType())])

    def _publish(self, folder: str, change: bool) -> None:
        stored = self.spark.read.schema(self._stored().add("_bucket", T.IntegerType())).parquet(f"{self.path}/data/{folder}")
        self.files += [(r[0], folder, change) for r in stored.select("_bucket").distinct().collect()]
        self.edition += 1
        own = (self.key, self.buckets, self.lookups, self.schema.json())
        rows = [(*file, *own) for file in self.files] or [(None, None, False, *own)]
        (self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("errorifexists")
         .parquet(f"{self.path}/manifest/edition={self.edition}"))

    def _files(self, change: bool, buckets: set[int] | None, wanted: Column | None) -> DataFrame | None:
        paths = [f"{self.path}/data/{folder}/_bucket={bucket}" for bucket, folder, kind in self.files
                 if kind == change and (buckets is None or bucket in buckets)]
        if not paths:
            return None
        rows = self.spark.read.schema(self._stored()).parquet(*paths)
        return rows if wanted is None else rows.where(wanted)

    def _merged(self, buckets: set[int] | None, wanted: Column | None) -> DataFrame:
        names = self.schema.names
        base, changes = self._files(False, buckets, wanted), self._files(True, buckets, None)
        if base is None:
            base = self.spark.createDataFrame([], self._stored())
        if changes is None:
            return base.select(*names)
        newest = changes.groupBy(self.key).agg(F.max_by(F.struct(*changes.columns), EDITION).alias("_row")).select("_row.*")
        # All changes replace the base, whether or not they are wanted themselves.
        added = newest.where(~F.col(DELETED))
        return (base.join(newest.select(self.key), self.key, "left_anti").select(*names)
                .unionByName((added if wanted is None else added.where(wanted)).select(*names)))
