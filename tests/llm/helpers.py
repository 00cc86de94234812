"""Small documents for the text operator tests. All texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string"

#: Null, empty and blank texts, a repeated row, a missing id, a very long word and a very long text.
ODD = [
    (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", "a"),
    (4, "one two three four", "en", "a"), (4, "one two three four", "en", "a"),
    (None, "a text without an id", None, "b"), (6, "x" * 50_000, "en", "b"),
    (7, "word and number 12 " * 5_000, "de", None), (8, "İ ﷽ 👩‍👩‍👧 é", "fr", "c"),
]

#: Names that operators might use for columns of their own.
CLASHING = ("fingerprint component_id node size target line tokens words kept item_id draw limit level found host spans "
            "repetition doc passage template n_dropped").split()


def documents(spark, texts):
    return spark.createDataFrame([(k, text, "en", "a") for k, text in enumerate(texts)], DOCUMENTS)


def odd(spark):
    return spark.createDataFrame(ODD, DOCUMENTS).withColumns({name: F.lit("clash") for name in CLASHING})
