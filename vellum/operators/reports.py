"""Reports over documents and solutions: tags, identifiers, profiles and per-element views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.solutions import (has_structured_solution, has_text_solution, video_tags)
from vellum.functions.tags import empty_strings, format_pairs
from vellum.functions.taxonomy import all_taxonomy_keys
from vellum.operators.search import clean_options as clean_option_texts
from vellum.operators.versions import latest_per_key
from vellum.schemas import VIDEO

KEY = "oldQuestionId"
NA = "NA"


def _joined_or_na(arr) -> F.Column:
    return F.when(F.size(arr) > 0, F.array_join(arr, ", ")).otherwise(F.lit(NA))


def _keyed_solutions(solutions: DataFrame, keys: DataFrame) -> DataFrame:
    return solutions.join(keys.select(KEY).distinct(), KEY, "left_semi")


def collect_video_tags(solutions: DataFrame, keys: DataFrame) -> DataFrame:
    """Per listed key with solutions: distinct question ids, vTags and vTag2s over all versions."""
    docs = _keyed_solutions(solutions, keys)
    vids = F.coalesce("videoSolutions", F.array().cast(f"array<{VIDEO}>"))
    per_doc = docs.select(
        KEY, "questionId",
        F.array_distinct(F.filter(F.transform(vids, lambda e: e["vTag"]), lambda t: t.isNotNull())).alias("_t1"),
        F.array_distinct(F.filter(F.transform(vids, lambda e: e["vTag2"]), lambda t: t.isNotNull())).alias("_t2"))
    g = per_doc.groupBy(KEY).agg(
        F.array_sort(F.collect_set("questionId")).alias("_q"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_t1")))).alias("_v1"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_t2")))).alias("_v2"))
    return g.select(F.col(KEY).alias("old_question_id"), _joined_or_na(F.col("_q")).alias("question_ids"),
                    _joined_or_na(F.col("_v1")).alias("vtags"), _joined_or_na(F.col("_v2")).alias("vtags2"))


def collect_secondary_video_tags(solutions: DataFrame, keys: DataFrame) -> DataFrame:
    """Per listed key with solutions: distinct non-empty vTag2 values, or NA."""
    docs = _keyed_solutions(solutions, keys)
    vids = F.coalesce("videoSolutions", F.array().cast(f"array<{VIDEO}>"))
    per_doc = docs.select(KEY, F.array_distinct(F.filter(
        F.transform(vids, lambda e: e["vTag2"]), lambda t: t.isNotNull() & (t != ""))).alias("_t"))
    g = per_doc.groupBy(KEY).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_t")))).alias("_v"))
    joined = _joined_or_na(F.col("_v"))
    return g.select(F.col(KEY).alias("old_question_id"), joined.alias("vtags2"),
                    (joined != F.lit(NA)).alias("present"))


def latest_video_tags(solutions: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per video of each listed key's latest solution (absent versionId counts as 0)."""
    docs = _keyed_solutions(solutions, keys).withColumn("_ver", F.coalesce("versionId", F.lit(0)))
    latest = latest_per_key(docs.select(KEY, "_id", "_ver", "videoSolutions"), KEY, "_ver", "_id",
                            columns=["_id", "_ver", "videoSolutions"])
    rows = latest.select(KEY, "_id", "_ver", F.posexplode_outer("videoSolutions").alias("position", "e"))
    return rows.select(F.col(KEY).alias("old_question_id"), F.col("position").cast("int").alias("position"),
                       "_id", F.col("_ver").cast("bigint").alias("version_id"),
                       F.coalesce(F.col("e.vTag"), F.lit(NA)).alias("vtag"),
                       F.coalesce(F.col("e.vTag2"), F.lit(NA)).alias("vtag2"))


def list_tag_ids(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Each key-list row with its legacy custom tag ids, ascending and joined by commas."""
    ids = rows.select(F.col("old_question_id").alias("question_id")).distinct()
    per = (links.where(F.col("tag_id").isNotNull()).join(ids, "question_id", "left_semi")
           .groupBy("question_id").agg(F.sort_array(F.collect_list("tag_id")).alias("_ids")))
    j = rows.join(per.withColumnRenamed("question_id", "old_question_id"), "old_question_id", "left")
    return j.select("file_name", "line_no", "old_question_id",
                    F.when(F.col("_ids").isNotNull(), F.array_join(F.col("_ids").cast("array<string>"), ","))
                    .otherwise(F.lit(NA)).alias("tag_ids"),
                    F.coalesce(F.size("_ids"), F.lit(0)).cast("bigint").alias("n_tags"))


def lookup_legacy_id(questions: DataFrame, solutions: DataFrame) -> DataFrame:
    """Distinct question ids with the smallest legacy id found among their solutions, or NA."""
    qids = (questions.where(F.col("questionId").isNotNull() & (F.col("questionId") != ""))
            .select(F.col("questionId").alias("question_id")).distinct())
    legacy = (solutions.where(F.col(KEY).isNotNull()).groupBy(F.col("questionId").alias("question_id"))
              .agg(F.min(KEY).alias("_old")))
    return qids.join(legacy, "question_id", "left").select(
        "question_id", F.coalesce(F.col("_old").cast("string"), F.lit(NA)).alias("old_question_id"))


def profile_table(df: DataFrame) -> DataFrame:
    """Row count and per column its type and non-NULL count, in one aggregate pass."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                                 F.col(f"_c{i}").alias("n_filled")) for i, c in enumerate(cols)])
    out = agg.select("_n", F.explode(entries).alias("e"))
    return out.select(F.col("e.ordinal").cast("int").alias("ordinal"), "e.column_name", "e.data_type",
                      F.col("_n").alias("n_rows"), F.col("e.n_filled").cast("bigint").alias("n_filled"))


def taxonomy_search_keys(questions: DataFrame) -> DataFrame:
    return questions.select("_id", *all_taxonomy_keys("taxonomyData"))


def format_tag_pairs(questions: DataFrame) -> DataFrame:
    return questions.select("_id", format_pairs("customTags", "tag_name", "value").alias("custom_tags"),
                            format_pairs("hashTags", "hashTagId", "description").alias("hash_tags"))


def solution_flags(solutions: DataFrame) -> DataFrame:
    tags = video_tags("videoSolutions")
    return solutions.select("_id", has_text_solution("textSolutions").alias("has_text"), tags.alias("vtags"),
                            (F.size(tags) > 0).alias("has_vtag"),
                            has_structured_solution("structuredTextSolutions").alias("has_structured"))


def clean_options(questions: DataFrame) -> DataFrame:
    """Per content element: trimmed, non-blank option texts and how many were dropped."""
    rows = questions.select("_id", F.posexplode("content").alias("position", "e"))
    cleaned = clean_option_texts(F.col("e.options"))
    return rows.select("_id", F.col("position").cast("int").alias("position"), cleaned.alias("options"),
                       (F.coalesce(F.size("e.options"), F.lit(0)) - F.size(cleaned)).cast("int").alias("n_dropped"))


# Inline \( ... \) and display \[ ... \] formulas, shortest match, no newline inside.
INLINE_FORMULA = r"\\\(([^\n]*?)\\\)"
DISPLAY_FORMULA = r"\\\[([^\n]*?)\\\]"


def extract_formulas(questions: DataFrame) -> DataFrame:
    """Inline formulas of each stem, then display formulas of the stem with inline spans removed."""
    rows = questions.select("_id", F.posexplode("content").alias("position", "e")).select(
        "_id", F.col("position").cast("int").alias("position"), F.col("e.questionStem.text").alias("_t"))
    rows = rows.where(F.col("_t").isNotNull())
    inline = F.regexp_extract_all("_t", F.lit(INLINE_FORMULA), 1)
    rest = F.regexp_replace("_t", INLINE_FORMULA, " ")
    display = F.regexp_extract_all(rest, F.lit(DISPLAY_FORMULA), 1)
    both = rows.select("_id", "position", F.array(
        F.struct(F.lit("inline").alias("kind"), inline.alias("f")),
        F.struct(F.lit("display").alias("kind"), display.alias("f"))).alias("_k"))
    kinds = both.select("_id", "position", F.explode("_k").alias("k"))
    return kinds.select("_id", "position", "k.kind", F.posexplode("k.f").alias("idx", "formula")).select(
        "_id", "position", "kind", F.col("idx").cast("int").alias("idx"), "formula")


def rewrite_url_prefix(url, old: str, new: str) -> F.Column:
    """Swap a leading ``old`` base for ``new`` once; other values pass unchanged."""
    u = F.col(url) if isinstance(url, str) else url
    return F.when(u.startswith(old), F.concat(F.lit(new), F.substr(u, F.lit(len(old) + 1)))).otherwise(u)


def rewrite_video_urls(solutions: DataFrame, old_base: str, new_base: str) -> DataFrame:
    rows = solutions.select("_id", F.posexplode("videoSolutions").alias("position", "e"))
    path = F.col("e.videoPath")
    return rows.where(path.isNotNull()).select(
        "_id", F.col("position").cast("int").alias("position"),
        rewrite_url_prefix(path, old_base, new_base).alias("videoPath"),
        path.startswith(old_base).alias("rewritten"))


def approx_keys_per_language(questions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per content language: approximate distinct keys (HyperLogLog++) and the exact element count."""
    el = questions.select(KEY, F.explode(F.transform("content", lambda e: e["language"])).alias("language"))
    return (el.where(F.col("language").isNotNull()).groupBy("language")
              .agg(F.approx_count_distinct(KEY, rsd).alias("approx_keys"),
                   F.count(F.lit(1)).alias("n_elements")))


def approx_stem_length_quantiles(questions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per language: exact count and approximate 50th, 90th and 99th percentile stem lengths.

    A language whose stems are all NULL has count 0 and no percentiles.
    """
    el = questions.select(F.explode("content").alias("e")).select(
        F.col("e.language").alias("language"), F.char_length("e.questionStem.text").alias("_len"))
    g = (el.where(F.col("language").isNotNull()).groupBy("language")
           .agg(F.count("_len").alias("n"),
                F.percentile_approx("_len", [0.5, 0.9, 0.99], accuracy).alias("_p")))
    return g.select("language", "n", F.col("_p")[0].cast("int").alias("p50"),
                    F.col("_p")[1].cast("int").alias("p90"), F.col("_p")[2].cast("int").alias("p99"))


__all__ = ["collect_video_tags", "collect_secondary_video_tags", "latest_video_tags", "list_tag_ids",
           "lookup_legacy_id", "profile_table", "taxonomy_search_keys", "format_tag_pairs", "solution_flags",
           "clean_options", "extract_formulas", "rewrite_video_urls", "approx_keys_per_language",
           "approx_stem_length_quantiles", "empty_strings"]


def orphan_solutions(solutions: DataFrame, questions: DataFrame) -> DataFrame:
    """Solution documents that belong to no stored question version, with the reason.

    Reasons, in the order checked: ``no key`` (NULL ``oldQuestionId``),
    ``no version`` (NULL ``versionId``), ``no question for key`` and
    ``version not found``. Both lookups are reduced to distinct keys and
    distinct ``(key, version)`` pairs before the joins, so a key with many
    documents costs one row per version.
    """
    keys = questions.where(F.col(KEY).isNotNull()).select(KEY).distinct().withColumn("_k", F.lit(True))
    versions = (questions.where(F.col(KEY).isNotNull() & F.col("version").isNotNull())
                .select(KEY, F.col("version").alias("versionId")).distinct().withColumn("_v", F.lit(True)))
    j = (solutions.select("_id", KEY, "versionId")
         .join(keys, KEY, "left").join(versions, [KEY, "versionId"], "left"))
    reason = (F.when(F.col(KEY).isNull(), F.lit("no key"))
               .when(F.col("versionId").isNull(), F.lit("no version"))
               .when(F.col("_k").isNull(), F.lit("no question for key"))
               .when(F.col("_v").isNull(), F.lit("version not found")))
    return j.select("_id", KEY, "versionId", reason.alias("reason")).where(F.col("reason").isNotNull())


def solution_language_gaps(questions: DataFrame, solutions: DataFrame) -> DataFrame:
    """Per key and content language of its latest question, whether the key's latest
    solution has a non-blank text solution in that language (NULL language reads 0)."""
    from vellum.functions.text import not_blank
    lq = latest_per_key(questions.select(KEY, "_id", "version", F.col("content.language").alias("languages")),
                        columns=["languages"])
    langs = lq.select(KEY, F.explode(F.array_distinct(F.transform(
        "languages", lambda x: F.coalesce(x, F.lit(0))))).alias("language"))
    text_langs = F.array_distinct(F.transform(
        F.filter(F.coalesce("textSolutions", F.array()), lambda t: not_blank(t["text"])),
        lambda t: F.coalesce(t["language"], F.lit(0))))
    ls = latest_per_key(solutions.select(KEY, "_id", "versionId", text_langs.alias("_text")),
                        version="versionId", columns=["_text"])
    j = langs.join(ls, KEY, "left")
    return j.select(F.col(KEY).alias("old_question_id"), F.col("language").cast("int").alias("language"),
                    F.coalesce(F.array_contains("_text", F.col("language")), F.lit(False))
                    .alias("has_text_solution"))


def taxonomy_coverage(questions: DataFrame, solutions: DataFrame) -> DataFrame:
    """Current questions, and those with a solution of their version, per taxonomy topic and language.

    A question counts once for each distinct pair of taxonomy element and content
    language. Missing ids read ``""`` and missing languages 0, so every question counts somewhere.
    """
    from vellum.functions.text import not_blank
    levels = {"taxonomy_id": "taxonomyId", "class_id": "classId", "subject_id": "subjectId", "topic_id": "topicId"}
    topic = lambda e: F.struct(*[F.when(not_blank(e[f]), e[f]).otherwise(F.lit("")).alias(n) for n, f in levels.items()])
    nowhere = F.array(F.struct(*[F.lit("").alias(n) for n in levels]))
    some = lambda values, default: F.when(F.size(values) > 0, values).otherwise(default)
    lq = latest_per_key(questions.select(
        KEY, "_id", "version", "questionId", F.array_distinct(F.transform("taxonomyData", topic)).alias("topics"),
        F.array_distinct(F.transform("content.language", lambda x: F.coalesce(x, F.lit(0)))).alias("languages")),
        columns=["questionId", "version", "topics", "languages"])
    solved = solutions.select("questionId", F.col("versionId").alias("version")).distinct().withColumn("_solved", F.lit(True))
    each = lq.join(solved, ["questionId", "version"], "left").select(
        "_solved", F.explode(some(F.col("topics"), nowhere)).alias("topic"), "languages").select(
        "_solved", "topic.*", F.explode(some(F.col("languages"), F.array(F.lit(0)))).alias("language"))
    return each.groupBy(*levels, "language").agg(F.count(F.lit(1)).alias("n_questions"),
                                                 F.count("_solved").alias("n_solved"))
