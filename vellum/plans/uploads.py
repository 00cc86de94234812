"""Jobs over uploaded work files: key lists, taxonomy releases, ledgers and ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.text import digits_to_long, trim_ws
from vellum.operators import ranges as range_ops
from vellum.operators.ordering import ordinal
from vellum.operators.versions import dedupe_by_position
from vellum.plans import sqlparts as q
from vellum.sources import uploads
from vellum.sources.tables import Tables

DEFAULT_RANGE_SIZE = 1000
DEFAULT_RESUME_N = 5


def read_key_list(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded key lists as legacy ids, with a reason for each rejected line."""
    return uploads.read_key_list(Tables(spark, root).upload_lines)


def read_multi_key_csv(spark: SparkSession, root: str) -> DataFrame:
    """Comma-separated multi-key files, one row per non-empty id cell."""
    return uploads.read_multi_key_csv(Tables(spark, root).upload_lines)


def parse_taxonomy_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Taxonomy release lines, one mapping per question id, last line winning."""
    return uploads.parse_taxonomy_tsv(Tables(spark, root).upload_lines)


def parse_taxonomy_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The headed taxonomy sheet, one row per question with integer level ids."""
    return uploads.parse_taxonomy_sheet(Tables(spark, root).upload_lines)


def parse_failure_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Failure ledgers as failed ids with reasons."""
    return uploads.parse_failure_ledger(Tables(spark, root).upload_lines)


def parse_range_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Failed-range ledgers as closed integer ranges."""
    return uploads.parse_range_ledger(Tables(spark, root).upload_lines)


def export_taxonomy_mapping_rows(mapping: DataFrame) -> DataFrame:
    """Numeric question ids of a parsed release, ranked in ascending numeric order."""
    numeric = mapping.select(digits_to_long("question_id").alias("_qid"),
                             F.col("question_id").alias("_raw"), "taxonomy_id", "class_id",
                             "subject_id", "topic_id", "subtopic_id", "concept_id", "tag")
    ranked = ordinal(numeric.where(F.col("_qid").isNotNull()), ["_qid", "_raw"], "rank")
    return ranked.select("rank", F.col("_qid").alias("question_id"), "taxonomy_id", "class_id",
                         "subject_id", "topic_id", "subtopic_id", "concept_id", "tag")


def export_taxonomy_mapping(spark: SparkSession, root: str) -> DataFrame:
    """The parsed release mapping keyed by question id in numeric order."""
    return export_taxonomy_mapping_rows(parse_taxonomy_tsv(spark, root))


def find_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids that occur more than once over all uploaded key lists."""
    rows = read_key_list(spark, root).where(F.col("old_question_id").isNotNull())
    return (rows.groupBy("old_question_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1))


def consolidate_failed_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Failed ranges merged into disjoint closed ranges."""
    led = parse_range_ledger(spark, root).where(F.col("range_start") <= F.col("range_end"))
    return range_ops.consolidate_ranges(led)


def plan_key_ranges(spark: SparkSession, root: str, lo: int | None = None,
                    hi: int | None = None, size: int = DEFAULT_RANGE_SIZE) -> DataFrame:
    """Fixed-size closed id ranges over the legacy id space, with ids counted per range."""
    legacy = Tables(spark, root).legacy_questions
    if lo is None or hi is None:
        bounds = legacy.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
        lo = bounds["lo"] if lo is None else lo
        hi = bounds["hi"] if hi is None else hi
    if lo is None or hi is None:
        return spark.createDataFrame([], "range_start bigint, range_end bigint, n_ids bigint")
    return range_ops.plan_key_ranges(spark, legacy, lo, hi, size)


def plan_balanced_ranges(spark: SparkSession, root: str, parts: int = 16) -> DataFrame:
    """Id ranges with about equally many stored question documents, for parallel backfills."""
    return range_ops.balanced_ranges(Tables(spark, root).question_docs, "oldQuestionId", parts)


def dedupe_requests(requests: DataFrame, keep: str = "first") -> DataFrame:
    """One change row per file and trimmed key, first or last by ``input_pos``."""
    keyed = (requests.withColumn("_key", trim_ws("old_question_id"))
                     .where(F.col("_key").isNotNull() & (F.col("_key") != "")))
    kept = dedupe_by_position(keyed, ["file_name", "_key"], "input_pos", keep,
                              count_dropped="n_dropped")
    return kept.select("input_pos", "file_name", "old_question_id",
                       F.col("n_dropped").cast("bigint").alias("n_dropped"))


def dedupe_change_requests(spark: SparkSession, root: str, keep: str = "first") -> DataFrame:
    """Change requests with one row kept per file and key."""
    return dedupe_requests(Tables(spark, root).tag_requests, keep)


def pending_rows(requests: DataFrame, resume_n: int) -> DataFrame:
    """Rows after the first ``resume_n`` of each file, in ``input_pos`` order."""
    if resume_n < 0:
        raise ValueError("resume_n must be >= 0")
    numbered = ordinal(requests.select("input_pos", "file_name"), ["input_pos"], "ordinal",
                       group_cols=["file_name"])
    return numbered.where(F.col("ordinal") > resume_n).select("input_pos", "file_name", "ordinal")


def pending_work(spark: SparkSession, root: str, resume_n: int = DEFAULT_RESUME_N) -> DataFrame:
    """Work left in each uploaded change file after ``resume_n`` rows are done."""
    return pending_rows(Tables(spark, root).tag_requests, resume_n)


# ------------------------------------------------------------ reference SQL

_T = q.trim


def _is_int(x: str) -> str:
    return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"


_KEY_LIST = f"""
WITH kl AS (SELECT * FROM upload_lines WHERE starts_with(file_name, 'key_list_')),
good AS (SELECT file_name FROM kl WHERE line_no = 1 AND
         list_contains(list_transform(string_split(line, ','), lambda c: {_T('c')}), 'oldQuestionId')),
d AS (SELECT file_name, line_no, {_T('line')} AS v FROM kl
      WHERE line_no > 1 AND file_name IN (SELECT file_name FROM good))
SELECT file_name, line_no, {q.digits_to_long('v')} AS old_question_id,
       CASE WHEN {q.digits_to_long('v')} IS NOT NULL THEN NULL
            WHEN v = '' THEN 'empty' ELSE 'not an integer' END AS reason
FROM d
"""

# Reference SQL for read_key_list.
KEY_LIST_SQL = _KEY_LIST

# Reference SQL for read_multi_key_csv.
MULTI_KEY_SQL = f"""
WITH mk AS (SELECT file_name, line_no, string_split(line, ',') AS cells FROM upload_lines
            WHERE starts_with(file_name, 'multi_keys_') AND line_no > 1),
c AS (SELECT file_name, line_no, unnest(cells) AS raw, generate_subscripts(cells, 1) - 1 AS cell
      FROM mk)
SELECT file_name, line_no, CAST(cell AS INTEGER) AS cell, {_T('raw')} AS value,
       {q.digits_to_long(_T('raw'))} AS old_question_id
FROM c WHERE {_T('raw')} <> ''
"""

_TSV_ROWS = f"""
WITH r AS (SELECT file_name, line_no, line, ends_with(file_name, '_a.tsv') AS wc,
                  string_split(line, chr(9)) AS c
           FROM upload_lines WHERE starts_with(file_name, 'taxonomy_release_')
             AND (ends_with(file_name, '_a.tsv') OR ends_with(file_name, '_b.tsv'))),
ok AS (SELECT * FROM r WHERE len(c) = CASE WHEN wc THEN 8 ELSE 7 END AND {_T('line')} <> ''),
rows AS (SELECT c[6] AS question_id, c[1] AS taxonomy_id, c[2] AS class_id, c[3] AS subject_id,
                c[4] AS topic_id, c[5] AS subtopic_id, CASE WHEN wc THEN c[7] END AS concept_id,
                CASE WHEN wc THEN c[8] ELSE c[7] END AS tag, file_name, line_no,
                row_number() OVER (PARTITION BY c[6] ORDER BY file_name DESC, line_no DESC) AS rn
         FROM ok)
SELECT question_id, taxonomy_id, class_id, subject_id, topic_id, subtopic_id, concept_id, tag,
       file_name, line_no FROM rows WHERE rn = 1
"""

# Reference SQL for parse_taxonomy_tsv.
TAXONOMY_TSV_SQL = _TSV_ROWS

# Reference SQL for export_taxonomy_mapping.
TAXONOMY_EXPORT_SQL = f"""
WITH m AS ({_TSV_ROWS}),
n AS (SELECT {q.digits_to_long('question_id')} AS qid, question_id AS raw, * EXCLUDE (question_id)
      FROM m)
SELECT row_number() OVER (ORDER BY qid, raw) AS rank, qid AS question_id, taxonomy_id, class_id,
       subject_id, topic_id, subtopic_id, concept_id, tag
FROM n WHERE qid IS NOT NULL
"""


def _level(i: int) -> str:
    cell = _T(f"c[{i}]")
    return f"CASE WHEN {_is_int(cell)} THEN TRY_CAST({cell} AS INTEGER) END"


# Reference SQL for parse_taxonomy_sheet.
TAXONOMY_SHEET_SQL = f"""
WITH s AS (SELECT file_name, line_no, string_split(line, chr(9)) AS c FROM upload_lines
           WHERE starts_with(file_name, 'taxonomy_sheet_') AND line_no > 1),
rows AS (SELECT {_T('c[1]')} AS question_id, {_T('c[2]')} AS taxonomy_id,
                {_level(3)} AS class_id, {_level(4)} AS subject_id, {_level(5)} AS topic_id,
                {_level(6)} AS subtopic_id, {_level(7)} AS concept_id,
                row_number() OVER (PARTITION BY {_T('c[1]')} ORDER BY file_name DESC, line_no DESC) rn
         FROM s WHERE len(c) >= 6)
SELECT question_id, taxonomy_id, class_id, subject_id, topic_id, subtopic_id, concept_id
FROM rows WHERE rn = 1
"""

_FAILURE_ROWS = f"""
WITH f AS (SELECT file_name, line_no, line, instr(line, ',') AS p FROM upload_lines
           WHERE starts_with(file_name, 'failed_ids_') AND {_T('line')} <> ''
             AND NOT starts_with(line, '#')),
g AS (SELECT file_name, line_no,
             {_T("CASE WHEN p > 0 THEN substr(line, 1, p - 1) ELSE line END")} AS id_text,
             CASE WHEN p > 0 THEN {_T('substr(line, p + 1)')} ELSE '' END AS reason FROM f)
SELECT file_name, line_no, CAST(id_text AS BIGINT) AS old_question_id, reason
FROM g WHERE {_is_int('id_text')}
"""

# Reference SQL for parse_failure_ledger.
FAILURE_LEDGER_SQL = _FAILURE_ROWS

_RANGE_ROWS = f"""
WITH r AS (SELECT file_name, line_no, string_split({_T('line')}, '-') AS p FROM upload_lines
           WHERE starts_with(file_name, 'failed_ranges_'))
SELECT file_name, line_no, CAST(p[1] AS BIGINT) AS range_start, CAST(p[2] AS BIGINT) AS range_end
FROM r WHERE len(p) = 2 AND {_is_int('p[1]')} AND {_is_int('p[2]')}
"""

# Reference SQL for parse_range_ledger.
RANGE_LEDGER_SQL = _RANGE_ROWS

# Reference SQL for find_duplicate_keys.
DUPLICATE_KEYS_SQL = f"""
WITH k AS ({_KEY_LIST})
SELECT old_question_id, count(*) AS n FROM k WHERE old_question_id IS NOT NULL
GROUP BY old_question_id HAVING count(*) > 1
"""

# Reference SQL for consolidate_failed_ranges.
CONSOLIDATED_RANGES_SQL = f"""
WITH r AS (SELECT range_start AS s, range_end AS e FROM ({_RANGE_ROWS}) x WHERE range_start <= range_end),
m AS (SELECT s, e, max(e) OVER (ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
      FROM r),
g AS (SELECT s, e, sum(CASE WHEN pm IS NULL OR s > pm + 1 THEN 1 ELSE 0 END)
                   OVER (ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM m)
SELECT min(s) AS range_start, max(e) AS range_end, count(*) AS n_ranges FROM g GROUP BY grp
"""

# Reference SQL for plan_key_ranges (defaults: the legacy id span, size 1000).
KEY_RANGES_SQL = """
WITH b AS (SELECT min(id) AS lo, max(id) AS hi FROM legacy_questions),
r AS (SELECT unnest(generate_series(lo, hi, 1000)) AS range_start, hi FROM b),
w AS (SELECT range_start, least(range_start + 999, hi) AS range_end FROM r)
SELECT range_start, range_end,
       (SELECT count(*) FROM legacy_questions l WHERE l.id BETWEEN w.range_start AND w.range_end)
           AS n_ids
FROM w
"""

# Reference SQL for dedupe_change_requests (keep first).
DEDUPE_REQUESTS_SQL = f"""
WITH k AS (SELECT *, {_T('old_question_id')} AS key FROM tag_requests
           WHERE old_question_id IS NOT NULL AND {_T('old_question_id')} <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name, key ORDER BY input_pos) AS rn,
             count(*) OVER (PARTITION BY file_name, key) AS n FROM k)
SELECT input_pos, file_name, old_question_id, n - 1 AS n_dropped FROM r WHERE rn = 1
"""

# Reference SQL for pending_work (resume after 5 rows per file).
PENDING_WORK_SQL = """
WITH r AS (SELECT input_pos, file_name,
                  row_number() OVER (PARTITION BY file_name ORDER BY input_pos) AS ordinal
           FROM tag_requests)
SELECT input_pos, file_name, ordinal FROM r WHERE ordinal > 5
"""
