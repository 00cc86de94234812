"""Benchmark decontamination: documents that contain test items.

A test item is far shorter than the documents it may hide in, so the items are
sketched and the documents are not. An item's MinHash is its few smallest
shingle hashes. Items are partitioned by size, and each partition's sketch is
long enough that a document holding the required share of an item's shingles
must hold one of the sketch. Documents with a sketched shingle are candidates;
their shingles are then compared with the items' own, as text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.storage import stored
from vellum.llm.text import word_runs
from vellum.operators.skew import splittable
from vellum.session import cut_lineage
from vellum.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8

#: Shingle hashes are marked in bit maps of 2**26 bits (8 MB), whatever the
#: number of items. With very many items more documents pass as candidates;
#: the result stays the same.
MAP_BITS = 26

_MARKS = re.compile(rb"[!-/:-@\[-`{-\x7f]+")


def plain(text: str | None) -> bytes:
    """Lower-case text with ASCII punctuation turned into spaces."""
    return _MARKS.sub(b" ", (text or "").lower().encode())


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash for each window of ``size`` words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ codes[k:len(codes) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def sketch_length(shingles: int, share: float) -> int:
    """Sketch size for the partition of items that have from 2**n to 2**(n+1) - 1 shingles.

    Of ``m`` shingles at most ``(1 - share) * m`` may be missing from a
    document, so of one more than that, at least one is there.
    """
    largest = 2 ** shingles.bit_length() - 1
    return int((1 - share) * largest + 1e-9) + 1


def item_shingles(items: DataFrame, size: int, share: float) -> DataFrame:
    """Each item's distinct shingles with their slot in the bit maps and whether the sketch has them."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = plain(text).split()
                hashes = shingle_hashes(words, size).tolist()
                found = {b" ".join(words[k:k + size]): h for k, h in enumerate(hashes)}
                sketch = set(sorted(found.values())[:sketch_length(len(found), share)])
                rows += [(item, s.decode(), len(found), h >> (64 - MAP_BITS), h in sketch) for s, h in found.items()]
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["item_id", "shingle", "n_shingles", "slot", "sketched"])

    return items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "item_id long, shingle string, n_shingles long, slot long, sketched boolean")


def bit_map(slots: DataFrame) -> np.ndarray:
    """The given slots as a bit map of fixed size."""
    place = F.col("slot") + 1
    parts = (slots.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    marked = np.zeros(2**MAP_BITS // 8, np.uint8)
    for part, bits in parts.collect():  # at most 2**26 bits in all
        start = (part - 1) * 4096
        marked[start:start + len(bits)] = np.frombuffer(bits, np.uint8)
    return marked


def _held(marked: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(64 - MAP_BITS)
    return (marked[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def candidates(docs: DataFrame, sketched: np.ndarray, known: np.ndarray, size: int) -> DataFrame:
    """Documents with a sketched shingle, with all their distinct shingles that some item may have."""
    spark = docs.sparkSession
    maps = spark.sparkContext.broadcast((sketched, known))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, every = maps.value
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch.column(0), batch.column(1)):
                hit, shared = False, set()
                for words in word_runs(plain(text.as_py()), size - 1):
                    hashes = shingle_hashes(words, size)
                    hit |= bool(_held(first, hashes).any())
                    shared.update(b" ".join(words[k:k + size]) for k in np.flatnonzero(_held(every, hashes)).tolist())
                if hit:
                    ids.append(doc.as_py())
                    found.append(sorted(s.decode() for s in shared))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.list_(pa.string()))],
                                             ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id long, shingles array<string>")


def contained_items(docs: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS,
                    share: float = CONTAINMENT) -> DataFrame:
    """One row per document and test item that it contains.

    Columns: ``doc_id``, ``item_id``, ``n_shared`` and ``n_shingles`` (the
    item's distinct shingles in the document, and in all) and ``containment``,
    their ratio, at least ``share``. Case, punctuation and white space don't
    count. Null texts and items of fewer than ``size`` words match nothing;
    repeated documents or items give one row per distinct pair of ids. Other
    columns are ignored.
    """
    shingles = cut_lineage(item_shingles(items, size, share).distinct())
    found = cut_lineage(candidates(docs, bit_map(shingles.where("sketched")), bit_map(shingles), size)
                        .withColumn("passage", F.sha2(F.array_join("shingles", "\n"), 256)))
    # Copies of a passage share their shingles, so each such set is compared once.
    passages = found.groupBy("passage").agg(F.first("shingles").alias("shingles"))
    leaks = (passages.select("passage", F.explode("shingles").alias("shingle"))
             .join(shingles.drop("slot", "sketched"), "shingle")
             .groupBy("passage", "item_id", "n_shingles").agg(F.countDistinct("shingle").alias("n_shared"))
             .where(F.col("n_shared") >= share * F.col("n_shingles") - 1e-9))
    return (found.select("doc_id", "passage").join(splittable(leaks), "passage")
            .select("doc_id", "item_id", "n_shared", "n_shingles",
                    (F.col("n_shared") / F.col("n_shingles")).alias("containment")).distinct())


def without_test_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no test item, with all their columns."""
    leaked = stored(contained_items(docs, items).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, docs["doc_id"] == leaked["doc_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents: 5-word shingles, containment of 0.8 or more."""
    return contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
