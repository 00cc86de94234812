"""Quality rules whose limits follow the data.

Each rule measures documents. Its limits come from quantile sketches kept per
language and source: a document fails when it lies far from the middle of its
group. The narrower side of the middle half sets the scale, so junk that fills
nearly half of a group doesn't widen its limits. Sketches of a language's sources
merge into one for the language, and a document has to be outside the limits of both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.storage import stored
from vellum.llm.text import SPACES, words
from vellum.session import cut_lineage
from vellum.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5

#: Adaptive rules: a measure and the least width that its middle half counts as,
#: so that groups of nearly equal documents don't lose slightly different ones.
RULES = {"word_length": 0.5, "symbol_share": 0.05, "dup_line_share": 0.1, "repeat_share": 0.1}

#: A document fails a rule beyond this many widths of the middle half from the median.
WIDTHS = 4.5


def repeated_words(hashes: Column) -> Column:
    """Words inside 3-word windows that occur twice or more, given the windows' hashes in order."""
    ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))

    def places(rows: Column) -> Column:
        same = lambda row, other: F.coalesce(row["h"] == F.get(rows, other)["h"], F.lit(False))
        found = F.transform(rows, lambda row, k: F.when(same(row, k - 1) | same(row, k + 1), row["k"]))
        return F.sort_array(F.array_compact(found))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    # transform over one-element arrays computes each step once and names it
    at = F.transform(F.array(ordered), places)
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
        F.transform(at, covered)[0])


def measures(docs: DataFrame) -> DataFrame:
    """Counts of every document, beside its id, language and source."""
    text = F.coalesce(F.col("text"), F.lit(""))
    without = lambda chars: F.char_length(F.translate(text, chars, ""))
    window = lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                                   lambda x, k: F.xxhash64(x, F.get(w, k + 1), F.get(w, k + 2)))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return (docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"),
                        without(SPACES).cast("long").alias("word_chars"),
                        (F.char_length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
                        lines.alias("lines"), words(text).alias("words"))
            .withColumn("windows", window(F.col("words")))
            .select("doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"), "word_chars",
                    "n_symbols", F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("windows")).alias("n_repeat_words")))


def _rates(counts: DataFrame) -> DataFrame:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counts.withColumns({
        "word_length": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words")})


def limits(rates: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each rule, per language and source."""
    groups = cut_lineage(rates.groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(rule).alias(rule) for rule in RULES]))
    languages = groups.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.kll_merge_agg_double(rule).alias(f"{rule}_all") for rule in RULES])

    def fences(rule: str, least: float) -> list[Column]:
        ends = []
        for sketch in (rule, f"{rule}_all"):
            low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
            reach = WIDTHS * F.greatest(2 * F.least(high - middle, middle - low), F.lit(least))
            ends.append((middle - reach, middle + reach))
        return [F.least(*[e[0] for e in ends]).alias(f"{rule}_low"),
                F.greatest(*[e[1] for e in ends]).alias(f"{rule}_high")]

    found = groups.join(languages, F.col("lang").eqNullSafe(F.col("_lang")))
    return found.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                        *[end for rule, least in RULES.items() for end in fences(rule, least)])


def judged(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed`` marks texts under 50 words or with more than half of their
    words in repeated 3-word windows. ``kept`` is false for those, and for
    documents outside the limits of any adaptive rule. Null and blank texts
    count as no words; null languages and sources are groups of their own.
    """
    counts = cut_lineage(measures(docs))
    rates = _rates(counts).withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                                      | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    bounds = stored(limits(rates.where("NOT base_failed")), "limits")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    inside = reduce(Column.__and__, [F.col(rule).between(F.col(f"{rule}_low"), F.col(f"{rule}_high"))
                                     for rule in RULES])
    return rates.join(bounds, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdicts of every document."""
    return judged(read_table(spark, root, "documents"))
