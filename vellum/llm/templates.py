"""Line deduplication by templates, so that lines that differ in a field count as repeats.

Lines are parsed by a tree of fixed depth: first by their number of tokens,
then by their leading tokens. Tokens with a digit are fields anywhere in a line.
Below a leaf, the other tokens fall into four equal runs, and one run may
be a field too: lines that agree in all runs but one share a template.
A template has to keep enough words; rows of figures and other lines that
are mostly fields are data, and only count as repeats when their text is equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.storage import stored
from vellum.llm.text import words
from vellum.operators.skew import splittable
from vellum.session import cut_lineage
from vellum.sources.tables import read_table

LEADING = 2
RUNS = 4

#: Shorter lines are left alone: a few words repeat by chance.
LEAST_TOKENS = 3

#: A run is a field only in lines of at least this many tokens, where the rest still tells templates apart.
FIELD_TOKENS = 12

#: A template with fields keeps at least this many words, and they are more than half of its tokens.
LEAST_WORDS = 3

#: A template is dropped when it occurs in at least this many documents.
LEAST_DOCUMENTS = 3

#: A field reaches from up to 64 characters before its first digit to the end of its token.
_FIELD = r"\b[^\s\d]{0,64}+\d\S*+"

#: A token with a letter; fields have none.
_WORD = r"\p{L}\S*+"


def _document(docs: DataFrame) -> Column:
    """Tells documents apart, ordered by id; rows that are equal in id and text are one document."""
    return F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text"))


def _telling(n_words: Column, n_tokens: Column) -> Column:
    """Whether a template with so many words among its tokens tells what a line says."""
    return (n_words >= LEAST_WORDS) & (2 * n_words > n_tokens)


def parsed_lines(docs: DataFrame) -> DataFrame:
    """Each line's document, place, leaf, the hashes of its token runs, and whether a run may be a field."""
    lines = F.arrays_zip(F.split("text", "\n", -1).alias("exact"),
                         F.split(F.regexp_replace("text", _FIELD, "*"), "\n", -1).alias("general"))
    exact, general = F.col("content.exact"), F.col("content.general")
    tokens, n, n_words = F.col("tokens"), F.size("tokens"), F.col("n_words")
    length = F.ceil((n - LEADING) / RUNS).cast("int")
    run = lambda k: F.xxhash64(F.slice(tokens, LEADING + 1 + k * length, F.greatest(length, F.lit(1))))
    return (docs.select(_document(docs).alias("doc"), F.posexplode(lines).alias("line", "content"))
            .select("doc", "line", exact.alias("exact"), words(general).alias("tokens"),
                    F.when(exact != general, F.regexp_count(general, F.lit(_WORD))).alias("n_words"))
            .where(n >= LEAST_TOKENS)
            .select("doc", "line", F.when(_telling(n_words, n) | n_words.isNull(), tokens)
                    .otherwise(words(F.col("exact"))).alias("tokens"), F.coalesce(n_words, n).alias("n_words"))
            .select("doc", "line", ((n >= FIELD_TOKENS) & _telling(n_words - length, n - length)).alias("varied"),
                    F.xxhash64(n, F.slice(tokens, 1, LEADING)).alias("leaf"),
                    *[run(k).alias(f"run{k}") for k in range(RUNS)]))


def _templates() -> Column:
    """The templates that a line fits: itself, and itself with one run as a field."""
    runs = [F.col(f"run{k}") for k in range(RUNS)]
    with_field = [F.xxhash64("leaf", F.lit(k), *runs[:k], *runs[k + 1:]) for k in range(RUNS)]
    own = F.xxhash64("leaf", *runs)
    return F.when(F.col("varied"), F.array(own, *with_field)).otherwise(F.array(own))


def repeated_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Lines (``doc``, ``lines``) of templates that ``least_documents`` or more documents hold.

    The first document of each template, by id, keeps its lines.
    """
    lines = stored(parsed_lines(docs), "lines")
    # Most leaves belong to one document, and their lines need no template.
    leaves = (lines.groupBy("leaf").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
              .where("first < last").select("leaf"))
    shared = lines.join(splittable(leaves), "leaf").select("doc", "line", F.explode(_templates()).alias("template"))
    shared = cut_lineage(shared)
    frequent = (shared.groupBy("template", "doc").agg(F.lit(1).alias("one"))
                .groupBy("template").agg(F.count("*").alias("documents"), F.min("doc").alias("first"))
                .where(F.col("documents") >= least_documents).select("template", "first"))
    return (shared.join(splittable(frequent), "template").where("doc > first")
            .groupBy("doc").agg(F.collect_set("line").alias("lines")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated lines taken out of ``text``; all other columns stay.

    ``n_dropped`` is added and counts them. No document is dropped: one that
    held nothing else ends up with an empty text. Null texts stay null.
    """
    found = stored(repeated_lines(docs), "repeated")
    found = found.select(F.struct("*").alias("_found"))
    lines = F.filter(F.split("text", "\n", -1), lambda _, k: ~F.array_contains("_found.lines", k))
    return (docs.join(found, _document(docs) == F.col("_found.doc"), "left")
            .select(*[F.when(F.col("_found").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n")).alias(c)
                      if c == "text" else F.col(f"`{c}`") for c in docs.columns],
                    F.coalesce(F.size("_found.lines"), F.lit(0)).alias("n_dropped")))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines whose template recurs in other documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return without_repeated_lines(docs)
