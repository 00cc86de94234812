"""Periodic runs against a direct search for every period."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import documents, odd
from vellum.llm.periods import periodic_runs, run_digests


def direct(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts(seed, n):
    draw = random.Random(seed)
    for _ in range(n):
        words = [str(draw.randrange(draw.choice([1, 2, 3, 20]))) for _ in range(draw.randrange(120))]
        if words and draw.random() < 0.5:
            at, period = draw.randrange(len(words)), draw.randrange(1, 40)
            words[at:] = [words[min(at + k % period, len(words) - 1)] for k in range(len(words) - at)]
        yield words


def test_runs_and_collapsed_text(spark):
    every = list(texts(3, 400))
    for least in (12, 3):
        rows = {r.doc_id: r for r in periodic_runs(documents(spark, [" ".join(w) for w in every]), least).collect()}
        for k, words in enumerate(every):
            runs = direct(words, least)
            assert [tuple(r) for r in rows[k].runs] == runs
            repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert rows[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4))
def test_any_small_texts(block):
    from vellum.llm.periods import _runs_and_rest
    runs, _ = _runs_and_rest([[str(w).encode() for w in words] for words in block], 2)
    assert [[tuple(r.values()) for r in found] for found in runs.to_pylist()] == [direct(words, 2) for words in block]


def test_longest_run_and_odd_rows(spark):
    row = run_digests(documents(spark, ["a b c " * 5 + "x " + "d " * 15])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 15, 3, 5000)
    rows = run_digests(odd(spark)).collect()
    assert sorted((r.doc_id or 0, r.n_runs, r.length) for r in rows) == [
        (0, 0, None), (1, 0, None), (2, 0, None), (3, 0, None), (4, 0, None), (4, 0, None), (6, 0, None),
        (7, 1, 20_000), (8, 0, None)]
    assert run_digests(odd(spark).limit(0)).count() == 0
