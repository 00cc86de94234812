import numpy as np
import xxhash

from tests.llm.helpers import documents
from vellum.llm import simhash
from vellum.llm.components import connected_components
from vellum.llm.text import word_runs


def smallest_reachable(n, linked):
    label = list(range(n))
    while True:
        new = [min([label[i]] + [label[j] for j in range(n) if linked(i, j)]) for i in range(n)]
        if new == label:
            return label
        label = new


def test_fingerprints_and_classes_match_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = []
    for _ in range(40):
        words = [f"w{k}" for k in rng.integers(0, 500, 200)]
        texts.append(" ".join(words))
        for _ in range(3):  # near copies of the one before
            words = [*words]
            words[rng.integers(200)] = "other"
            texts.append(" ".join(words).upper())
    texts += [texts[0], "two words", "TWO  WORDS", "", None]

    def expected(text):
        words = (text or "").lower().split()
        shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [expected(t) for t in texts]
    label = smallest_reachable(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert got == {k: (f"{p:016x}", c) for k, (p, c) in enumerate(zip(prints, label))}


def test_bit_sliced_distances_match_popcount():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 2**64, 300, dtype=np.uint64)
    for k in range(150):  # neighbours at 0 to 7 bits
        prints[2 * k + 1] = prints[2 * k] ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, k % 8, replace=False)))
    group = np.sort(rng.integers(0, 4, 300))
    ends = np.searchsorted(group, group, side="right")
    for radius in (0, 1, 3, 5):
        got = {(int(a), int(b)) for i, j in simhash.near(prints, ends, radius) for a, b in zip(i, j)}
        assert got == {(i, j) for i in range(300) for j in range(i + 1, ends[i])
                       if int(prints[i] ^ prints[j]).bit_count() <= radius}


def test_large_groups_are_compared_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 7)
    values = [3 << 60 | 1 << k for k in range(50)]  # all within 2 bits of each other
    nodes = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v, k) for k, v in enumerate(values)],
                                  "fingerprint long, node long")
    found = connected_components(simhash.links(nodes, 3)).collect()
    assert {r.component for r in found} == {0} and len(found) == 49


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(70, 71), (70, 70)], "x long, y long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{k: 1 for k in range(2, 61)}, 71: 70}


def test_word_runs_hold_each_window_once():
    text = b" ".join(b"w%d" % k for k in range(1000))
    windows = [tuple(run[k:k + 3]) for run in word_runs(text, 2, block=50) for k in range(len(run) - 2)]
    words = text.split()
    assert windows == [tuple(words[k:k + 3]) for k in range(998)]
