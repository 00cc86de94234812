"""Parsers for uploaded work files stored as text lines.

Uploaded files arrive as rows ``(file_name, line_no, line)``, one per line,
with ``line_no`` counted from 1. Each parser selects its files by name,
splits lines with native string functions and returns typed rows. Rejected
lines are returned by separate ``*_rejects`` functions, so a job can write
them to a quarantine table next to its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.functions.text import digits_to_long, is_integer_text, trim_ws

KEY_LIST_HEADER = "oldQuestionId"


def files_named(lines: DataFrame, prefix: str, suffix: str = "") -> DataFrame:
    cond = F.col("file_name").startswith(prefix)
    if suffix:
        cond = cond & F.col("file_name").endswith(suffix)
    return lines.where(cond)


def _integer_or_null(c: Column, dtype: str = "bigint") -> Column:
    return F.when(is_integer_text(c), c.try_cast(dtype))


# ---------------------------------------------------------------- key lists

def read_key_list(lines: DataFrame) -> DataFrame:
    """Rows of ``key_list_*`` files after their header line.

    ``old_question_id`` is the trimmed line as bigint when it is all ASCII
    digits; otherwise NULL with ``reason`` ``empty`` or ``not an integer``.
    Files without the ``oldQuestionId`` header are rejected whole.
    """
    kl = files_named(lines, "key_list_")
    good_files = kl.where((F.col("line_no") == 1) &
                          F.array_contains(F.transform(F.split("line", ","), trim_ws),
                                           KEY_LIST_HEADER)).select("file_name")
    data = kl.where(F.col("line_no") > 1).join(good_files, "file_name", "left_semi")
    value = trim_ws("line")
    oid = digits_to_long(value)
    return data.select(
        "file_name", "line_no", oid.alias("old_question_id"),
        F.when(oid.isNull(), F.when(value == "", F.lit("empty")).otherwise(F.lit("not an integer")))
        .alias("reason"))


def key_list_rejected_files(lines: DataFrame) -> DataFrame:
    """``key_list_*`` files that are empty or lack the ``oldQuestionId`` header column."""
    kl = files_named(lines, "key_list_")
    per_file = kl.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count_if(F.col("line_no") > 1).alias("n_data"))
    has_header = F.coalesce(F.array_contains(F.transform(F.split("header", ","), trim_ws),
                                             KEY_LIST_HEADER), F.lit(False))
    return per_file.where(~has_header | (F.col("n_data") == 0)).select(
        "file_name",
        F.when(~has_header, F.lit("missing header column")).otherwise(F.lit("empty file"))
        .alias("reason"))


def listed_keys(lines: DataFrame) -> DataFrame:
    """Distinct valid ids of all key lists, as ``oldQuestionId``."""
    return (read_key_list(lines).where(F.col("old_question_id").isNotNull())
            .select(F.col("old_question_id").alias("oldQuestionId")).distinct())


def read_multi_key_csv(lines: DataFrame) -> DataFrame:
    """One row per non-empty comma cell of ``multi_keys_*`` files, header line skipped.

    ``cell`` is the 0-based position of the cell in its line.
    """
    mk = files_named(lines, "multi_keys_").where(F.col("line_no") > 1)
    cells = mk.select("file_name", "line_no",
                      F.posexplode(F.split("line", ",", -1)).alias("cell", "raw"))
    value = trim_ws("raw")
    return (cells.select("file_name", "line_no", F.col("cell").cast("int").alias("cell"),
                         value.alias("value"))
            .where(F.col("value") != "")
            .withColumn("old_question_id", digits_to_long("value")))


# ----------------------------------------------------------- taxonomy files

TSV_FIELDS_WITH_CONCEPT = ("taxonomy_id", "class_id", "subject_id", "topic_id", "subtopic_id",
                           "question_id", "concept_id", "tag")
TSV_FIELDS_WITHOUT_CONCEPT = ("taxonomy_id", "class_id", "subject_id", "topic_id", "subtopic_id",
                              "question_id", "tag")


def _release_lines(lines: DataFrame) -> DataFrame:
    rel = lines.where(F.col("file_name").startswith("taxonomy_release_") &
                      (F.col("file_name").endswith("_a.tsv") |
                       F.col("file_name").endswith("_b.tsv")))
    return rel.select("file_name", "line_no", "line",
                      F.col("file_name").endswith("_a.tsv").alias("with_concept"),
                      F.split("line", "\t", -1).alias("cells"))


def _release_valid(rel: DataFrame) -> Column:
    expected = F.when(F.col("with_concept"), F.lit(8)).otherwise(F.lit(7))
    return (F.size("cells") == expected) & (trim_ws("line") != "")


def parse_taxonomy_tsv(lines: DataFrame) -> DataFrame:
    """One release mapping per question id; the line with the highest (file, line) wins.

    ``_a.tsv`` lines need 8 tab cells (with concept), ``_b.tsv`` lines 7.
    Cells stay as stored strings; the question id is not cast.
    """
    rel = _release_lines(lines)
    ok = rel.where(_release_valid(rel))
    c = F.col("cells")
    concept = F.when(F.col("with_concept"), c[6])
    tag = F.when(F.col("with_concept"), c[7]).otherwise(c[6])
    rows = ok.select(
        c[5].alias("question_id"), c[0].alias("taxonomy_id"), c[1].alias("class_id"),
        c[2].alias("subject_id"), c[3].alias("topic_id"), c[4].alias("subtopic_id"),
        concept.alias("concept_id"), tag.alias("tag"), "file_name", "line_no")
    fields = [x for x in rows.columns if x != "question_id"]
    best = rows.groupBy("question_id").agg(
        F.max_by(F.struct(*fields), F.struct("file_name", "line_no")).alias("_w"))
    return best.select("question_id", *[F.col("_w")[f].alias(f) for f in fields])


def taxonomy_tsv_rejects(lines: DataFrame) -> DataFrame:
    """Release lines with the wrong column count or blank, with their column count."""
    rel = _release_lines(lines)
    return rel.where(~_release_valid(rel)).select(
        "file_name", "line_no", "line", F.size("cells").alias("n_columns"))


def parse_taxonomy_sheet(lines: DataFrame) -> DataFrame:
    """One row per question id of ``taxonomy_sheet_*`` files with integer level ids.

    Lines with fewer than 6 tab cells are rejected; the last line per
    question id (highest file name, line number) wins.
    """
    sheet = files_named(lines, "taxonomy_sheet_").where(F.col("line_no") > 1)
    cells = sheet.select("file_name", "line_no", F.split("line", "\t", -1).alias("c"))
    ok = cells.where(F.size("c") >= 6)
    c = F.col("c")

    def level(i):
        cell = trim_ws(F.get(c, i))
        return _integer_or_null(cell, "int")

    rows = ok.select(
        trim_ws(c[0]).alias("question_id"), trim_ws(c[1]).alias("taxonomy_id"),
        level(2).alias("class_id"), level(3).alias("subject_id"), level(4).alias("topic_id"),
        level(5).alias("subtopic_id"), level(6).alias("concept_id"), "file_name", "line_no")
    fields = ["taxonomy_id", "class_id", "subject_id", "topic_id", "subtopic_id", "concept_id"]
    best = rows.groupBy("question_id").agg(
        F.max_by(F.struct(*fields), F.struct("file_name", "line_no")).alias("_w"))
    return best.select("question_id", *[F.col("_w")[f].alias(f) for f in fields])


def taxonomy_sheet_rejects(lines: DataFrame) -> DataFrame:
    sheet = files_named(lines, "taxonomy_sheet_").where(F.col("line_no") > 1)
    return (sheet.withColumn("n_columns", F.size(F.split("line", "\t", -1)))
            .where(F.col("n_columns") < 6))


# ------------------------------------------------------------------ ledgers

def parse_failure_ledger(lines: DataFrame) -> DataFrame:
    """``failed_ids_*`` lines of ``id`` or ``id,reason``; comments and blanks skipped.

    The reason is everything after the first comma, trimmed, and may hold commas.
    """
    led = files_named(lines, "failed_ids_")
    kept = led.where((trim_ws("line") != "") & ~F.col("line").startswith("#"))
    parts = F.split("line", ",", 2)
    id_text = trim_ws(parts[0])
    reason = F.coalesce(trim_ws(F.get(parts, 1)), F.lit(""))
    rows = kept.select("file_name", "line_no", id_text.alias("_id_text"), reason.alias("reason"))
    return (rows.where(is_integer_text(F.col("_id_text")))
            .select("file_name", "line_no",
                    F.col("_id_text").cast("bigint").alias("old_question_id"), "reason"))


def parse_range_ledger(lines: DataFrame) -> DataFrame:
    """``failed_ranges_*`` lines of ``start-end``; other lines are skipped."""
    led = files_named(lines, "failed_ranges_")
    parts = F.split(trim_ws("line"), "-", -1)
    rows = led.select("file_name", "line_no", parts.alias("p"))
    ok = rows.where((F.size("p") == 2) & is_integer_text(F.col("p")[0]) &
                    is_integer_text(F.col("p")[1]))
    return ok.select("file_name", "line_no", F.col("p")[0].cast("bigint").alias("range_start"),
                     F.col("p")[1].cast("bigint").alias("range_end"))


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, line)`` of every text file in a folder.

    A line ends at a line feed, a carriage return or both. Large files are read in
    blocks by several tasks; a line's number is its place in its block plus the
    lines of the blocks before it.
    """
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lines.groupBy("file_name", "block").count().select(
        "file_name", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("place"))
    return lines.withColumn("within", within).join(before, ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("within")).alias("line_no"), "line")
