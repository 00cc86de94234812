"""Every operator gives a defined result for odd rows, empty tables and columns with clashing names."""

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import odd
from vellum.llm import credentials, decontamination, languages, mixing, quality, simhash, surrogates, templates
from vellum.llm.chat import format_digests
from vellum.llm.wrappers import extracted

PER_DOCUMENT = {
    "languages": languages.identified, "lines": templates.without_repeated_lines, "simhash": simhash.near_duplicates,
    "secrets": credentials.scanned, "mix": mixing.mix_shares, "quality": quality.judged,
    "surrogates": surrogates.with_surrogates,
}


def items(docs):
    return docs.select(F.col("doc_id").alias("item_id"), "text")


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_row_per_document(spark, name):
    docs = odd(spark)
    assert sorted(r.doc_id or 0 for r in PER_DOCUMENT[name](docs).collect()) == [0, 1, 2, 3, 4, 4, 6, 7, 8]
    assert PER_DOCUMENT[name](docs.limit(0)).count() == 0


def test_filters_keep_all_columns(spark):
    docs = odd(spark)
    kept = decontamination.without_test_items(docs, items(docs.where("doc_id = 7")))
    assert kept.columns == docs.columns
    assert 7 not in {r.doc_id for r in kept.collect()} and kept.count() == 8
    one_each = simhash.without_near_duplicates(docs)
    assert one_each.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in one_each.collect()) == [0, 1, 4, 4, 6, 7, 8]  # 1, 2 and 3 have no words
    # Nothing here tells a language from markup, but texts without letters always go.
    assert {1, 2, 3}.isdisjoint(r.doc_id for r in languages.in_known_languages(docs).collect())


def test_no_items_or_documents(spark):
    docs = odd(spark)
    assert decontamination.contained_items(docs, items(docs.limit(0))).count() == 0
    assert decontamination.contained_items(docs.limit(0), items(docs)).count() == 0


def test_empty_and_null_pages_and_turns(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "", ""), (2, "", ""), (3, "no host", "<p>a"), (4, None, "a < b")],
                                  "page_id long, url string, html string").withColumn("main", F.lit("clash"))
    assert sorted((r.page_id, r.text, r.n_chars) for r in extracted(pages).collect()) == [
        (1, "", 0), (2, "", 0), (2, "", 0), (3, "a", 1), (4, "a < b", 5)]
    assert extracted(pages.limit(0)).count() == 0
    turns = spark.createDataFrame([(1, None, None, None), (1, None, None, None), (2, 0, "user", "")],
                                  "conv_id long, turn long, role string, text string")
    assert {(r.conv_id, r.n_turns) for r in format_digests(turns).collect()} == {(1, 2), (2, 1)}
    assert format_digests(turns.limit(0)).count() == 0
