"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found exactly: two of them that
differ in at most ``radius`` bits agree on one of ``radius + 1`` slices of
the fingerprint, so only fingerprints with an equal slice are compared. The
comparison is bit-sliced: bit *b* of 64 fingerprints is one machine word, and
a few word operations update the distances of all 64 at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.components import connected_components
from vellum.llm.storage import stored
from vellum.llm.text import word_runs
from vellum.operators.skew import splittable
from vellum.session import cut_lineage
from vellum.sources.tables import read_table

BITS = 64
HASH_SEED = 42
ALL = np.uint64(2**64 - 1)
ONE = np.uint64(1)

#: Fingerprints with an equal slice that are compared in one piece; larger
#: groups are cut into pieces, and every pair of pieces is compared.
PIECE = 32_768


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority vote, bit by bit, over the hashes of a text's word shingles.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle;
    a text without words has fingerprint 0.
    """
    ones, total, run = np.zeros(BITS, np.int64), 0, []
    for run in word_runs((text or "").encode().lower(), shingle_words - 1):
        if len(run) >= shingle_words:
            shingles = map(b" ".join, zip(*(run[k:] for k in range(shingle_words))))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
            ones += _bits(hashes).sum(axis=0, dtype=np.int64)
            total += len(hashes)
    if not total and run:
        return xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id long, fingerprint long")


def near(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions i < j < ends[i] whose fingerprints differ in at most ``radius`` bits.

    Planes hold one bit of 64 neighbouring fingerprints per word. A carry-save
    counter of a few planes starts so that it overflows when a distance passes
    the radius; a word whose 64 distances have all passed it is abandoned.
    """
    pad = -len(prints) % BITS
    planes = np.packbits(_bits(np.append(prints, np.zeros(pad, np.uint64))).T.copy(), axis=1,
                         bitorder="little").view(np.uint64)
    rows = np.arange(len(prints))
    step = 0
    while len(rows := rows[(rows // BITS + step) * BITS < ends[rows]]):
        for part in np.array_split(rows, 1 + len(rows) // 65_536):
            yield from _near_words(prints, ends, planes, part, part // BITS + step, radius)
        step += 1


def _near_words(prints, ends, planes, row, word, radius):
    below = lambda n: np.where(n >= BITS, ALL, (ONE << np.minimum(n, BITS - 1).astype(np.uint64)) - ONE)
    first, last = np.maximum(row + 1 - word * BITS, 0), np.minimum(ends[row] - word * BITS, BITS)
    past = ~(below(last) & ~below(first))
    width = radius.bit_length()
    counter = [np.full(len(row), ALL if (2**width - 1 - radius) >> k & 1 else 0, np.uint64) for k in range(width)]
    own = prints[row]
    for bit in range(BITS):
        carry = planes[bit][word] ^ (np.uint64(0) - (own >> np.uint64(bit) & ONE))
        for k in range(width):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        past |= carry
        if bit % 8 == 7 and (over := past == ALL).any():
            row, word, own, past = (x[~over] for x in (row, word, own, past))
            counter = [x[~over] for x in counter]
            if not len(row):
                return
    at, lane = np.nonzero(_bits(~past))
    yield row[at], word[at] * BITS + lane


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of a[i] and b[i]; ``root`` stays flat and holds each set's smallest position."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]


def _link_groups(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the first of its kind in its group; rows arrive ordered by group."""
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            table = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)])
            held = table if held is None else np.concatenate([held, table], axis=1)
            done = np.searchsorted(held[0], held[0][-1])  # the last group may go on in the next batch
        elif held is None:
            return
        else:
            done = held.shape[1]
        group, prints, ids = held[:, :done]
        held = held[:, done:]
        if done:
            root = np.arange(done)
            ends = np.searchsorted(group, group, side="right")
            for a, b in near(prints.view(np.uint64), ends, radius):
                _merge(root, a, b)
            linked = np.flatnonzero(root != np.arange(done))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has one row per distinct ``fingerprint`` with its ``node`` id.
    Pairs inside a group come out as a spanning forest, so a group of n gives
    fewer than n links, and no connection is lost.
    """
    slices = radius + 1
    size = BITS // slices
    keys = [F.struct(F.lit(k).alias("slice"),
                     F.shiftrightunsigned("fingerprint", k * size).bitwiseAND((1 << size) - 1).alias("key"))
            for k in range(slices)]
    keyed = prints.select("fingerprint", "node", F.inline(F.array(*keys)))
    pieces = (keyed.groupBy("slice", "key").count().where(F.col("count") > PIECE)
              .select("slice", "key", F.ceil(F.col("count") / PIECE).alias("pieces")))
    paired = (keyed.join(pieces, ["slice", "key"], "left")
              .withColumn("pieces", F.coalesce("pieces", F.lit(1).cast("long")))
              .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "pieces"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
              .select(F.xxhash64("slice", "key", F.least("own", "other"), F.greatest("own", "other")).alias("part"),
                      "fingerprint", "node"))
    return (paired.repartition("part").sortWithinPartitions("part")
            .mapInArrow(lambda batches: _link_groups(batches, radius), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document with its ``fingerprint`` and ``component_id``.

    Fingerprints at most ``radius`` bits apart are linked, and ``component_id``
    is the smallest ``doc_id`` that a document reaches over links, itself
    included. Null and blank texts share fingerprint 0 and are linked like any
    others. Rows without a ``doc_id`` get the component of their fingerprint,
    or null when no row of the component has an id. Other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = connected_components(links(nodes.where("node IS NOT NULL"), radius))
    classes = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(splittable(classes), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id, with all its columns.

    Rows without an id stay.
    """
    copies = stored(near_duplicates(docs).where("doc_id > component_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, docs["doc_id"] == copies["doc_id"], "left_anti")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of the documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(read_table(spark, root, "documents"))
