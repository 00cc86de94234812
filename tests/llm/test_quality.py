import random
import re
from collections import Counter

from tests.llm.helpers import ODD, documents
from vellum.llm.quality import judged


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_counts_match_brute_force(spark):
    rng = random.Random(2)
    texts = [r[1] for r in ODD] + ["".join(rng.choices(["a ", "b ", "c\n", "d#", "\t", "é "], k=rng.randrange(300)))
                                   for _ in range(80)]
    got = {r.doc_id: tuple(r)[1:7] for r in judged(documents(spark, texts)).collect()}
    assert got == {k: counted(t) for k, t in enumerate(texts)}


def test_outliers_fail_and_ordinary_documents_stay(spark):
    rng = random.Random(3)
    text = lambda end="": " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) + end for _ in range(120))
    texts = [text() for _ in range(100)] + [text("###") for _ in range(3)] + [text() + " ###"]
    kept = {r.doc_id: r.kept for r in judged(documents(spark, texts)).collect()}
    assert sorted(k for k in kept if not kept[k]) == [100, 101, 102]


def test_much_junk_does_not_widen_the_limits(spark):
    rng = random.Random(5)
    text = lambda end="": " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) + end for _ in range(120))
    texts = [text() for _ in range(120)] + [text("#") for _ in range(80)]
    kept = {r.doc_id for r in judged(documents(spark, texts)).collect() if r.kept}
    assert kept == {*range(120)}
