"""How likely a text is, by a hashed maximum-entropy model of its words.

A token is predicted from the two before it, in steps. A softmax gives its
class, a second one its slot in that class, and its share of the slot's
training tokens does the rest. Both softmaxes add up weights of n-gram and skip
features, which are hashed into tables of fixed size. Classes hold about equal
shares of all tokens, so that frequent words have a slot to themselves. Words
too rare for the vocabulary form the last class; their counts stay in a table
and are joined.

Training runs on all partitions at once: each one updates its own copy of the weights by
gradients over its texts, and the copies are averaged row by row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.storage import stored
from vellum.sources.tables import read_table

#: Most words that every task holds in memory, about 40 MB. Counts of the others are joined.
VOCABULARY = 1 << 18
CLASSES, SLOTS = 32, 32

#: Rows of the two weight tables: features that predict the class, and features that predict the slot.
CLASS_ROWS, SLOT_ROWS = 1 << 13, 1 << 14
ORDER = 2
SMOOTHING = 0.1
RATE = 0.5

#: Tokens per batch of gradients and scores, and rows of weights that are averaged together.
BATCH, BLOCK = 1 << 14, 256

#: The token after the last word; no word is empty.
END = b""


def _tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def token_counts(docs: DataFrame, most: int = 1 << 19) -> DataFrame:
    """``word`` and ``n`` for every token of the texts; a task counts up to ``most`` words before it passes them on."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        flushed = lambda: pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                counts.update(_tokens(text.as_py()))
                if len(counts) >= most:
                    yield flushed()
                    counts.clear()
        yield flushed()

    return docs.select(F.col("text").cast("string")).mapInArrow(read, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def _mixed(salt: int, *parts: np.ndarray) -> np.ndarray:
    """A 32-bit hash of whole numbers."""
    code = np.full(len(parts[0]), salt, np.uint32)
    for part in parts:
        code = (code ^ part.astype(np.uint32)) * np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
    return code * np.uint32(0x85EBCA77)


@dataclass
class WordModel:
    """The vocabulary with its counts, most frequent words first, and the weights of both softmaxes."""

    words: list[bytes]
    counts: np.ndarray
    rare: float
    class_weights: np.ndarray
    slot_weights: np.ndarray

    @cached_property
    def number(self) -> Callable[[bytes, int], int]:
        return {word: k for k, word in enumerate(self.words)}.get

    @cached_property
    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """The class and slot of every word, and of rare words at the end."""
        mass = np.cumsum(self.counts) - self.counts / 2
        groups = (mass / max(1, self.counts.sum()) * (CLASSES - 1)).astype(np.int64)
        rank = np.arange(len(groups)) - np.searchsorted(groups, groups)
        return np.append(groups, CLASSES - 1), np.append(rank % SLOTS, 0)

    @cached_property
    def priors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logarithms of the share of each class, of each slot in its class, and of each word in its slot."""
        groups, slots = self.places
        counts = np.append(self.counts, self.rare)
        sizes = np.zeros((CLASSES, SLOTS))
        np.add.at(sizes, (groups, slots), counts)
        with np.errstate(divide="ignore"):
            by_class = np.log(sizes.sum(axis=1) / sizes.sum())
            by_slot = np.log(sizes / np.maximum(sizes.sum(axis=1, keepdims=True), 1e-300))
        return (np.maximum(by_class, -1e4).astype(np.float32), np.maximum(by_slot, -1e4).astype(np.float32),
                np.log(counts / sizes[groups, slots]))

    def numbered(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The word numbers of texts laid end to end, and the places to predict; each text begins with some ends."""
        rare, end = len(self.words), self.number(END, len(self.words))
        codes = np.full(sum(map(len, texts)) + ORDER * len(texts), end)
        predicted, start = np.ones(len(codes), bool), 0
        for tokens in texts:
            predicted[start:start + ORDER] = False
            start += ORDER
            codes[start:start + len(tokens)] = np.fromiter(map(self.number, tokens, repeat(rare)), np.int64, len(tokens))
            start += len(tokens)
        return codes, np.flatnonzero(predicted)

    def features(self, codes: np.ndarray, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the class weights and of the slot weights that each place to predict draws on."""
        one, two = codes[at - 1], codes[at - 2]
        by_class = [_mixed(1, one), _mixed(2, one, two), _mixed(3, two)]
        by_slot = [_mixed(4, group, one), _mixed(5, group, two)]
        return np.stack(by_class) % CLASS_ROWS, np.stack(by_slot) % SLOT_ROWS

    def batches(self, codes: np.ndarray, places: np.ndarray) -> Iterator[tuple]:
        """For each batch of places and each softmax: weights, feature rows, log-probabilities and outcomes."""
        groups, slots = self.places
        by_class, by_slot, _ = self.priors
        for start in range(0, len(places), BATCH):
            at = places[start:start + BATCH]
            group, slot = groups[codes[at]], slots[codes[at]]
            first, second = self.features(codes, at, group)
            yield start, 0, first, _log_softmax(by_class, self.class_weights, first), group
            yield start, 1, second, _log_softmax(by_slot[group], self.slot_weights, second), slot


def _log_softmax(prior: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scores = prior + weights[rows[0]]
    for row in rows[1:]:
        scores += weights[row]
    np.minimum(scores, 60, out=scores)
    scores -= np.log(np.exp(scores) @ np.ones(scores.shape[1], np.float32))[:, None]
    return scores


@dataclass
class _Table:
    """One weight table in training, with the sum of squared gradients and the number of uses of each row."""

    weights: np.ndarray

    def __post_init__(self):
        # np.add.at is slow on arrays whose element type was unpickled, so all arrays are made anew.
        self.weights = np.array(self.weights.tolist(), np.float32)
        self.gradient = np.zeros(self.weights.shape, np.float32)
        self.steps, self.seen = np.zeros((2, len(self.weights)), np.float32)

    def descend(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Move the weights against the gradient; rows that have moved much take smaller steps."""
        columns = np.arange(gradient.shape[1])
        for row in rows:
            np.add.at(self.gradient.ravel(), (row[:, None] * len(columns) + columns).ravel(), gradient.ravel())
        uses = np.bincount(rows.ravel(), minlength=len(self.seen))
        changed = np.flatnonzero(uses)
        total = self.gradient[changed]
        self.gradient[changed] = 0
        self.seen[changed] += uses[changed]
        self.steps[changed] += np.einsum("ij,ij->i", total, total)
        self.weights[changed] -= RATE * total / np.sqrt(self.steps[changed, None] + 1e-6)


def trained(docs: DataFrame, model: WordModel) -> tuple[np.ndarray, np.ndarray]:
    """Both weight tables after one pass over all texts, averaged by how often each partition saw a row."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    schema = "block long, seen binary, weights binary"

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _Table(shared.value.class_weights), _Table(shared.value.slot_weights)
        own = replace(shared.value, class_weights=tables[0].weights, slot_weights=tables[1].weights)
        for batch in batches:
            for texts in _grouped(batch.column(0)):
                for _, level, rows, scores, outcome in own.batches(*own.numbered(texts)):
                    gradient = np.exp(scores)
                    gradient[np.arange(len(outcome)), outcome] -= 1
                    tables[level].descend(rows, gradient)
        blocks = [(t.seen[k:k + BLOCK], t.seen[k:k + BLOCK, None] * t.weights[k:k + BLOCK])
                  for t in tables for k in range(0, len(t.seen), BLOCK)]
        yield from _weight_rows({k: pair for k, pair in enumerate(blocks) if pair[0].any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for block, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                seen, weights = (np.frombuffer(p, np.float32).astype(np.float64) for p in parts)
                old = total.get(block, (0, 0))
                total[block] = old[0] + seen, old[1] + weights.reshape(BLOCK, -1)
        yield from _weight_rows(total)

    sums = docs.select(F.col("text").cast("string")).mapInArrow(learn, schema).repartition("block").mapInArrow(add, schema)
    whole = np.vstack([model.class_weights, model.slot_weights])
    for block, seen, weights in sums.collect():  # one row for each block of the two tables
        seen = np.frombuffer(seen, np.float32)[:, None]
        whole[block * BLOCK:(block + 1) * BLOCK] = np.frombuffer(weights, np.float32).reshape(BLOCK, -1) / np.maximum(seen, 1)
    return whole[:CLASS_ROWS], whole[CLASS_ROWS:]


def _weight_rows(blocks: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for block, parts in blocks.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([block]), *(pa.array([p.astype(np.float32).tobytes()]) for p in parts)], ["block", "seen", "weights"])


def _grouped(texts: pa.Array, most: int = 1 << 17) -> Iterator[list[list[bytes]]]:
    """The tokens of consecutive texts, about ``most`` at a time."""
    group, size = [], 0
    for text in texts:
        group.append(_tokens(text.as_py()))
        size += len(group[-1])
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def fitted(training: DataFrame, counts: DataFrame, vocabulary: int = VOCABULARY) -> tuple[WordModel, Column]:
    """The model, and the condition that tells the rows of ``counts`` whose words it holds.

    The vocabulary takes whole levels of frequency, as many as fit.
    """
    level = F.floor(16 * F.log2("n"))
    sizes = sorted(counts.groupBy(level.alias("level")).agg(F.count("*"), F.sum("n")).collect(), reverse=True)
    held = np.cumsum([n for _, n, _ in sizes]) <= vocabulary
    lowest = min([row[0] for row, fits in zip(sizes, held) if fits], default=1 << 20)
    rest = [row[1:] for row, fits in zip(sizes, held) if not fits]
    known = level >= lowest
    rows = sorted((-n, bytes(word)) for word, n in counts.where(known).select("word", "n").collect())
    rare = sum(n for _, n in rest) + SMOOTHING * (sum(words for words, _ in rest) + 1)
    model = WordModel([word for _, word in rows], np.array([-n for n, _ in rows], np.int64), rare,
                      np.zeros((CLASS_ROWS, CLASSES), np.float32), np.zeros((SLOT_ROWS, SLOTS), np.float32))
    model.class_weights, model.slot_weights = trained(training, model)
    return model, known


def text_scores(docs: DataFrame, model: WordModel) -> DataFrame:
    """For each text: sums over the words of the vocabulary, and the rare words themselves."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "n_tokens", "count_log", "model_log", "rare"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        share = own.priors[2]
        count_log = np.append(np.log10(own.counts + SMOOTHING), 0)
        for batch in batches:
            start = 0
            for texts in _grouped(batch.column(1)):
                codes, places = own.numbered(texts)
                found = codes[places]
                logs = share[found]
                for at, _, _, scores, outcome in own.batches(codes, places):
                    logs[at:at + len(outcome)] += scores[np.arange(len(outcome)), outcome]
                sizes = np.array([*map(len, texts)])
                starts = np.cumsum(sizes) - sizes
                unknown = [[texts[k][i] for i in np.flatnonzero(found[s:s + n] == len(own.words))]
                           for k, (s, n) in enumerate(zip(starts.tolist(), sizes.tolist()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(sizes, pa.int64()),
                     pa.array(np.add.reduceat(count_log[found], starts)),
                     pa.array(np.add.reduceat(logs, starts) / np.log(10)), pa.array(unknown, pa.list_(pa.binary()))], names)
                start += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id long, n_tokens long, count_log double, model_log double, rare array<binary>")


def scored(docs: DataFrame, training: DataFrame, vocabulary: int = VOCABULARY) -> DataFrame:
    """Score every text of ``docs`` by a model that learned from ``training``.

    Columns: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``. Both scores are base-10
    logarithms of the text's probability: by smoothed word counts alone, and by
    the model. Upper-case ASCII letters count as lower-case ones. Null and
    blank texts consist of their end only. Repeated rows give a row each and
    count each in training, an empty table gives no rows, without training
    texts every token is unknown, and other columns are ignored.
    """
    counts = stored(token_counts(training), "token-counts")
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model, known = fitted(training, counts, vocabulary)
    texts = stored(text_scores(docs, model).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (texts.select("row", F.explode("rare").alias("word")).join(counts.where(~known), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log"),
                                F.count("*").alias("n_rare"), F.count("n").alias("n_seen")))
    n = lambda name: F.coalesce(F.col(name), F.lit(0))
    return texts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - n("n_rare") + n("n_seen")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("count_log") + n("rare_log")
         - F.col("n_tokens") * float(np.log10(tokens + SMOOTHING * (words + 1)))).alias("base_score"),
        (F.col("model_log") + n("rare_log") - n("n_rare") * float(np.log10(model.rare))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A fixed tenth of the documents, kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model that learned from nine tenths of them."""
    docs = read_table(spark, root, "documents")
    return scored(docs, docs.where(~held_out(F.col("doc_id")))).withColumn("held_out", held_out(F.col("doc_id")))
