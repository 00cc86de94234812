"""Word model: smoothed counts against a direct count, probabilities that add up, and held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.helpers import documents, odd
from vellum.llm.likelihood import CLASS_ROWS, CLASSES, SLOT_ROWS, SLOTS, WordModel, scored


def made_up(n, seed=1):
    """Texts in which the next word depends on the one before."""
    draw, texts = random.Random(seed), []
    for _ in range(n):
        word, words = draw.randrange(40), []
        for _ in range(60):
            word = (3 * word + draw.randrange(3)) % 40
            words.append(f"W{word}")
        texts.append(" ".join(words) + f" name{draw.randrange(500)}")
    return texts


@pytest.mark.parametrize("vocabulary", [1 << 18, 60])
def test_counts_and_model(spark, vocabulary):
    texts = made_up(400)
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in scored(docs, docs.where("doc_id < 350"), vocabulary).collect()}
    tokens = [[*text.lower().split(), ""] for text in texts]
    counts = Counter(word for words in tokens[:350] for word in words)
    total = sum(counts.values())
    for k, words in enumerate(tokens):
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert rows[k].base_score == pytest.approx(expected)
        assert (rows[k].n_tokens, rows[k].train_tokens) == (len(words), total)
        assert rows[k].n_known == sum(w in counts for w in words)
    held = range(350, 400)
    assert sum(rows[k].score for k in held) > 0.85 * sum(rows[k].base_score for k in held)  # nearer to 0


def test_probabilities_add_up():
    """Over all words of the vocabulary and the rare ones together, for any weights."""
    draw = np.random.default_rng(5)
    words = [b"", *(str(k).encode() for k in range(3000))]
    counts = np.sort(draw.integers(1, 500, len(words)))[::-1]
    model = WordModel(words, counts, 7.5, draw.normal(size=(CLASS_ROWS, CLASSES)).astype(np.float32),
                      draw.normal(size=(SLOT_ROWS, SLOTS)).astype(np.float32))
    total = 0
    for word in [*words, b"unknown"]:
        codes, places = model.numbered([[b"5", b"17", word]])
        _, last = zip(*((level, scores[-1, outcome[-1]]) for _, level, _, scores, outcome in model.batches(codes, places)))
        total += math.exp(sum(last) + model.priors[2][codes[-1]])
    assert total == pytest.approx(1, abs=1e-3)


def test_odd_rows_and_no_training_texts(spark):
    docs = odd(spark)
    rows = scored(docs, docs).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [
        (0, 6), (1, 1), (2, 1), (3, 1), (4, 5), (4, 5), (6, 2), (7, 20_001), (8, 5)]
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in rows)
    assert scored(docs.limit(0), docs).count() == 0
    assert {(r.n_known, r.train_tokens, r.score) for r in scored(docs, docs.limit(0)).collect()} == {(0, 0, 0.0)}
