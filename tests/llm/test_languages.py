import random

from pyspark.sql import functions as F

from tests.llm.helpers import DOCUMENTS
from vellum.llm.languages import identified

SYLLABLES = {"xa": "ba be bi ko ku la lo".split(), "xb": "sch ach ung eit ver zu".split(), "xc": "ção lhe nho que ria".split()}


def test_held_out_accuracy_and_rejection(spark):
    rng = random.Random(1)

    def text(lang):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60)))

    rows = [(k, text(lang := rng.choice([*SYLLABLES])), lang, "a") for k in range(600)]
    rows += [(1000, "Все люди рождаются свободными и равными", None, "a"), (1001, "12 34 !?", "xa", "a")]
    got = identified(spark.createDataFrame(rows, DOCUMENTS)).collect()
    truth = {r[0]: r[2] for r in rows}
    held_out = [r for r in got if r.held_out and r.doc_id < 1000]
    assert 150 < len(held_out) < 250
    assert sum(r.lang_pred == truth[r.doc_id] for r in held_out) >= 0.99 * len(held_out)
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.rejected} == {1000, 1001}
    assert next(r.lang_pred for r in got if r.doc_id == 1001) == "und"


def test_prediction_ignores_label_and_source(spark):
    rows = [(k, ("ba be bi " if k % 2 else "ung ver zu ") * 9, "xa" if k % 2 else "xb", "a") for k in range(60)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    other = docs.withColumn("lang", F.when(F.crc32(F.col("doc_id").cast("string")) % 3 != 1, F.col("lang")))
    assert sorted(identified(docs).collect()) == sorted(identified(other.withColumn("source", F.lit("z"))).collect())


def test_unknown_language_with_known_letters(spark):
    """Long texts of a language left out of the fit are rejected, although all share their letters and some syllables."""
    rng = random.Random(2)
    common = "en er an in te re".split()

    def text(lang, n):
        return " ".join("".join(rng.choices(SYLLABLES[lang] + common, k=rng.randint(1, 4))) for _ in range(n))

    rows = [(k, text(lang := rng.choice(["xa", "xb", "xc"]), rng.randint(100, 400)), None if lang == "xb" else lang, lang)
            for k in range(600)]
    got = {r.doc_id: r.rejected for r in identified(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    unknown = [got[k] for k, _, lang, _ in rows if lang is None]
    known = [got[k] for k, _, lang, _ in rows if lang]
    assert sum(unknown) >= 0.9 * len(unknown)
    assert not any(known)
