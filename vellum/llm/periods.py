"""Stretches of text that repeat with a period, found exactly.

A run is a stretch of words with a smallest period ``q`` that holds the period
at least twice and can't be made longer on either side. For each period the
words of a text are compared at the points of a grid of that width: every run
covers a grid point whose word recurs one period later. From there the run is
extended by asking how far the text at two places agrees. That takes constant
time: only suffixes at places of a difference cover are sorted. Any two places
reach such places together after a few words, and a sparse table over the
sorted suffixes gives the rest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run that counts, in words.
LEAST_WORDS = 12

#: Texts are worked on in blocks of about this many words; a longer text is a block of its own.
BLOCK_WORDS = 1 << 20

#: Every difference modulo 7 is one between two members of the cover.
WIDTH, COVER = 7, (0, 1, 3)

#: Words to skip until two places, given by their remainders, are both in the cover.
SKIP = np.array([[next(k for k in range(WIDTH) if (a + k) % WIDTH in COVER and (b + k) % WIDTH in COVER)
                  for b in range(WIDTH)] for a in range(WIDTH)])

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Extensions:
    """How far the words from two places on agree.

    ``codes`` numbers the words from 1; a zero follows the last one.
    """

    def __init__(self, codes: np.ndarray):
        self.codes, self.end = np.append(codes, 0), len(codes)
        places = np.arange(self.end + 1)
        samples = places[np.isin(places % WIDTH, COVER)]
        self._sort(samples)
        self._measure(samples)

    def _sort(self, samples: np.ndarray) -> None:
        """Rank the sampled suffixes, first by ``WIDTH`` words, then by twice as many each time."""
        word = lambda k: self.codes[np.minimum(samples + k, self.end)]
        keys = [word(k) << 32 | word(k + 1) for k in range(0, WIDTH - 1, 2)] + [word(WIDTH - 1)]
        by = np.lexsort(keys[::-1])
        self.order = samples[by]
        new = np.ones(len(by), bool)
        new[1:] = np.logical_or.reduce([k[by[1:]] != k[by[:-1]] for k in keys])
        self.rank = np.full(self.end + 1, -1)
        self.rank[self.order] = np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))
        self.opening = self.rank.copy()
        reach = WIDTH
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        while len(tied):
            places = self.order[tied]
            group, after = self.rank[places], self.rank[places + reach]
            by = np.lexsort((after, group))
            places, group, after = places[by], group[by], after[by]
            new = np.append(True, (group[1:] != group[:-1]) | (after[1:] != after[:-1]))
            self.order[tied] = places
            self.rank[places] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
            tied = tied[~new | ~np.append(new[1:], True)]
            reach *= 2

    def _measure(self, samples: np.ndarray) -> None:
        """How far each sampled suffix agrees with the one sorted before it, and minima of that over stretches.

        Where both follow equal words, this is known from the suffixes ``WIDTH``
        words earlier, so only the first of each such chain is measured. The
        table keeps suffixes that agree for ``WIDTH`` words or more; others are compared when asked for.
        """
        before = np.full(self.end + 1, -1)
        before[self.order[1:]] = self.order[:-1]
        deep = samples[(before[samples] >= 0) & (self.opening[samples] == self.opening[before[samples]])]
        deep = deep[np.argsort(deep % WIDTH, kind="stable")]
        back, other = deep - WIDTH, before[deep] - WIDTH
        first = (back < 0) | (other < 0) | (self.opening[back] != self.opening[other])
        chain = np.maximum.accumulate(np.where(first, np.arange(len(deep)), 0))
        agree = np.zeros(len(deep), np.int64)
        agree[first] = self._compared(deep[first], before[deep[first]])
        agree = agree[chain] - (deep - deep[chain])
        ranks = self.rank[deep]
        marked = np.zeros(len(self.order) + 1, np.int64)
        marked[ranks + 1] = 1
        self.deep = np.cumsum(marked)
        self.least = [agree[np.argsort(ranks)]]
        while 2 ** len(self.least) <= len(deep):
            last, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _compared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The same for any two places, word by word."""
        agree, left, width = np.zeros(len(a), np.int64), np.arange(len(a)), 1
        while len(left):
            at = agree[left, None] + np.arange(width)
            same = (self.codes[np.minimum(a[left, None] + at, self.end)]
                    == self.codes[np.minimum(b[left, None] + at, self.end)])
            found = np.where(same.all(axis=1), width, same.argmin(axis=1))
            agree[left] += found
            left = left[found == width]
            width = max(1, min(2 * width, (1 << 18) // max(1, len(left))))
        return agree

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of words that agree from ``a`` and ``b`` on; the places of a pair differ."""
        agree, skip = np.zeros(len(a), np.int64), SKIP[a % WIDTH, b % WIDTH]
        left = np.arange(len(a))
        for k in range(WIDTH):
            left = left[(skip[left] == k) | (self.codes[a[left] + k] == self.codes[b[left] + k])]
            there = skip[left] == k
            at, left = left[there], left[~there]
            agree[left] += 1
            agree[at] += self._synchronised(a[at] + k, b[at] + k)
        return agree

    def _synchronised(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        agree = np.zeros(len(a), np.int64)
        start, size = self.deep[low + 1], high - low
        within = self.deep[high + 1] - start == size
        agree[~within] = self._compared(a[~within], b[~within])
        start, size = start[within], size[within]
        level = np.frexp(size)[1] - 1
        found = np.zeros(len(start), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][start[at]], self.least[k][start[at] + size[at] - 2 ** k])
        agree[within] = found
        return agree


def find_runs(codes: np.ndarray, lengths: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Start, length and period of every run in texts laid end to end, longest text first.

    Texts must not share word numbers, so that no run crosses from one to the next.
    """
    ends = np.cumsum(lengths)
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for period in range(1, int(lengths[0] if len(lengths) else 0) // 2 + 1):
        texts = np.searchsorted(-lengths, -max(least, 2 * period), "right")
        if not texts:
            break
        end = ends[texts - 1]
        if len(hits := np.flatnonzero(codes[:end - period:period] == codes[period:end:period])):
            places.append(hits * period)
            periods.append(np.full(len(hits), period))
    at, period = np.concatenate(places), np.concatenate(periods)
    if not len(at):
        return np.empty((0, 3), np.int64)
    agree = Extensions(codes)
    ahead = agree(at, at + period)
    # To hold the period twice, the words before the grid point must agree as well.
    back = np.maximum(period - ahead, 0)
    fits = at >= back
    fits[fits] = codes[(at - back)[fits]] == codes[(at - back + period)[fits]]
    at, period, ahead, back = (x[fits] for x in (at, period, ahead, back))
    fits = agree(at - back, at - back + period) >= back
    at, period, ahead, back = (x[fits] for x in (at, period, ahead, back))
    # A run that reaches back to the grid point before is found from there.
    fits = at < period
    fits[~fits] = agree((at - period)[~fits], at[~fits]) < period[~fits]
    at, period, ahead, low = (x[fits] for x in (at, period, ahead, back))
    high = np.minimum(at, period - 1)
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_] + 1) // 2
        start = at[open_] - middle
        fits = agree(start, start + period[open_]) >= middle
        low[open_[fits]] = middle[fits]
        high[open_[~fits]] = middle[~fits] - 1
    start, length = at - low, low + period + ahead
    found = np.stack([start, length, period], axis=1)[length >= np.maximum(least, 2 * period)]
    found = found[np.lexsort(found.T[::-1])]
    # The same stretch is also found with multiples of its period.
    return found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))] if len(found) else found


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of consecutive texts, about ``BLOCK_WORDS`` at a time, with the number of texts before them."""
    start, block, size = 0, [], 0
    for k, text in enumerate(texts):
        block.append((text.as_py() or "").encode().split())
        size += len(block[-1])
        if size >= BLOCK_WORDS:
            yield start, block
            start, block, size = k + 1, [], 0
    if block:
        yield start, block


def _runs_and_rest(block: list[list[bytes]], least: int) -> tuple[pa.Array, list[bytes]]:
    """The runs of each text of a block, and its words without repetitions."""
    longest = np.argsort([-len(words) for words in block], kind="stable")
    lengths = np.array([len(block[k]) for k in longest], np.int64)
    codes, numbers = np.empty(lengths.sum(), np.int64), count(1)
    starts = np.cumsum(lengths) - lengths
    for k, start, length in zip(longest, starts, lengths):
        code = defaultdict(numbers.__next__)
        codes[start:start + length] = np.fromiter(map(code.__getitem__, block[k]), np.int64, length)
    runs = find_runs(codes, lengths, least)
    text = np.searchsorted(starts + lengths, runs[:, 0], "right")
    runs[:, 0] -= starts[text]
    text = longest[text]
    runs = runs[np.argsort(text, kind="stable")]
    sizes = np.bincount(text, minlength=len(block))
    offsets = np.append(0, np.cumsum(sizes))
    rest = []
    for k, words in enumerate(block):
        if sizes[k]:
            keep = np.ones(len(words), bool)
            for start, length, period in runs[offsets[k]:offsets[k + 1]].tolist():
                keep[start + period:start + length] = False
            words = compress(words, keep.tolist())
        rest.append(b" ".join(words))
    columns = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(RUNS.value_type))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), columns, type=RUNS), rest


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every document.

    ``runs`` holds the start (word number, from 0), length and period of each
    run of ``least`` words or more, by start and then period. ``collapsed`` is
    the text, words joined by one space, without the words that repeat an
    earlier part of a run. Null and blank texts have no words and no runs.
    Repeated rows give a row each, an empty table gives none, and other columns
    are ignored. Texts are never split, so a task needs memory for its longest one.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in _blocks(batch.column(1)):
                runs, rest = _runs_and_rest(block, least)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(block)), pa.array([len(w) for w in block], pa.int64()), runs,
                     pa.array(rest, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of every document, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    found = periodic_runs(docs).withColumn("longest", longest)
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
