"""Report jobs: video tags, identifiers, profiles and per-element views of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum import schemas
from vellum.operators import reports as ops
from vellum.plans import sqlparts as q
from vellum.plans.uploads import KEY_LIST_SQL
from vellum.sources import uploads
from vellum.sources.tables import Tables

# Video link bases swapped by the URL rewrite when no others are given.
OLD_VIDEO_BASE = "https://old-cdn.lessons.invalid/media/"
NEW_VIDEO_BASE = "https://media.lessons.invalid/"


def collect_video_tags(spark: SparkSession, root: str) -> DataFrame:
    """Distinct question ids and video tags over all solution versions of listed keys."""
    t = Tables(spark, root)
    return ops.collect_video_tags(t.solution_docs, uploads.listed_keys(t.upload_lines))


def collect_secondary_video_tags(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-empty secondary video tags per listed key."""
    t = Tables(spark, root)
    return ops.collect_secondary_video_tags(t.solution_docs, uploads.listed_keys(t.upload_lines))


def latest_video_tags(spark: SparkSession, root: str) -> DataFrame:
    """Video tags of each listed key's latest solution, one row per video."""
    t = Tables(spark, root)
    return ops.latest_video_tags(t.solution_docs, uploads.listed_keys(t.upload_lines))


def list_custom_tag_ids(spark: SparkSession, root: str) -> DataFrame:
    """Legacy custom tag ids of each listed question id."""
    t = Tables(spark, root)
    rows = uploads.read_key_list(t.upload_lines).where(F.col("old_question_id").isNotNull()).drop("reason")
    return ops.list_tag_ids(rows, t.custom_tag_links)


def lookup_legacy_id(spark: SparkSession, root: str) -> DataFrame:
    """Legacy id of each stored question id, taken from the solutions."""
    t = Tables(spark, root)
    return ops.lookup_legacy_id(t.question_docs, t.solution_docs)


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column types and non-NULL counts of the question documents."""
    return ops.profile_table(Tables(spark, root).question_docs)


def taxonomy_search_keys(spark: SparkSession, root: str) -> DataFrame:
    return ops.taxonomy_search_keys(Tables(spark, root).question_docs)


def format_tag_pairs(spark: SparkSession, root: str) -> DataFrame:
    return ops.format_tag_pairs(Tables(spark, root).question_docs)


def solution_flags(spark: SparkSession, root: str) -> DataFrame:
    return ops.solution_flags(Tables(spark, root).solution_docs)


def clean_options(spark: SparkSession, root: str) -> DataFrame:
    return ops.clean_options(Tables(spark, root).question_docs)


def extract_formulas(spark: SparkSession, root: str) -> DataFrame:
    return ops.extract_formulas(Tables(spark, root).question_docs)


def rewrite_video_urls(spark: SparkSession, root: str, old_base: str = OLD_VIDEO_BASE,
                       new_base: str = NEW_VIDEO_BASE) -> DataFrame:
    return ops.rewrite_video_urls(Tables(spark, root).solution_docs, old_base, new_base)


def taxonomy_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Current and solved questions per taxonomy topic and language."""
    t = Tables(spark, root)
    return ops.taxonomy_coverage(t.question_docs, t.solution_docs)


def approx_keys_per_language(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_keys_per_language(Tables(spark, root).question_docs)


def approx_stem_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_stem_length_quantiles(Tables(spark, root).question_docs)


def orphan_solutions(spark: SparkSession, root: str) -> DataFrame:
    """Solution documents that match no stored question version, with the reason."""
    t = Tables(spark, root)
    return ops.orphan_solutions(t.solution_docs, t.question_docs)


def solution_language_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Content languages of each key's latest question and whether its latest solution covers them."""
    t = Tables(spark, root)
    return ops.solution_language_gaps(t.question_docs, t.solution_docs)


# ------------------------------------------------------------ reference SQL

_LISTED = (f"(SELECT DISTINCT old_question_id AS oldQuestionId FROM ({KEY_LIST_SQL}) kl "
           f"WHERE old_question_id IS NOT NULL)")


def _na(x: str) -> str:
    return f"CASE WHEN len({x}) > 0 THEN array_to_string({x}, ', ') ELSE 'NA' END"


# Reference SQL for collect_video_tags.
COLLECT_VTAGS_SQL = f"""
WITH s AS (SELECT * FROM solution_docs WHERE oldQuestionId IN (SELECT oldQuestionId FROM {_LISTED} k)),
v AS (SELECT oldQuestionId, unnest(videoSolutions) AS e FROM s),
g1 AS (SELECT oldQuestionId, list_sort(list_distinct(list(questionId))) AS qs FROM s GROUP BY 1),
g2 AS (SELECT oldQuestionId, list_sort(list_distinct(list(e.vTag))) AS t1,
              list_sort(list_distinct(list(e.vTag2))) AS t2 FROM v GROUP BY 1)
SELECT g1.oldQuestionId AS old_question_id, {_na('g1.qs')} AS question_ids,
       {_na("coalesce(g2.t1, [])")} AS vtags, {_na("coalesce(g2.t2, [])")} AS vtags2
FROM g1 LEFT JOIN g2 USING (oldQuestionId)
"""

# Reference SQL for collect_secondary_video_tags.
COLLECT_VTAG2_SQL = f"""
WITH s AS (SELECT * FROM solution_docs WHERE oldQuestionId IN (SELECT oldQuestionId FROM {_LISTED} k)),
keys AS (SELECT DISTINCT oldQuestionId FROM s),
v AS (SELECT oldQuestionId, unnest(videoSolutions) AS e FROM s),
g AS (SELECT oldQuestionId, list_sort(list_distinct(list(e.vTag2) FILTER (WHERE e.vTag2 <> '')))
             AS t FROM v GROUP BY 1)
SELECT k.oldQuestionId AS old_question_id, {_na('coalesce(g.t, [])')} AS vtags2,
       {_na('coalesce(g.t, [])')} <> 'NA' AS present
FROM keys k LEFT JOIN g USING (oldQuestionId)
"""

# Reference SQL for latest_video_tags.
LATEST_VTAGS_SQL = f"""
WITH s AS (SELECT *, coalesce(versionId, 0) AS ver FROM solution_docs
           WHERE oldQuestionId IN (SELECT oldQuestionId FROM {_LISTED} k)),
l AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY oldQuestionId ORDER BY ver DESC, _id DESC) = 1),
e AS (SELECT oldQuestionId, _id, ver, unnest(videoSolutions) AS v, generate_subscripts(videoSolutions, 1) - 1 AS pos
      FROM l WHERE len(videoSolutions) > 0)
SELECT oldQuestionId AS old_question_id, CAST(pos AS INTEGER) AS position, _id, ver AS version_id,
       coalesce(v.vTag, 'NA') AS vtag, coalesce(v.vTag2, 'NA') AS vtag2 FROM e
UNION ALL
SELECT oldQuestionId, CAST(NULL AS INTEGER), _id, ver, 'NA', 'NA' FROM l
WHERE videoSolutions IS NULL OR len(videoSolutions) = 0
"""

# Reference SQL for list_custom_tag_ids.
TAG_IDS_SQL = f"""
WITH r AS (SELECT file_name, line_no, old_question_id FROM ({KEY_LIST_SQL}) kl WHERE old_question_id IS NOT NULL),
t AS (SELECT question_id, list_sort(list(tag_id)) AS ids FROM custom_tag_links WHERE tag_id IS NOT NULL
      GROUP BY 1)
SELECT r.file_name, r.line_no, r.old_question_id,
       CASE WHEN t.ids IS NULL THEN 'NA' ELSE array_to_string(t.ids, ',') END AS tag_ids,
       CAST(coalesce(len(t.ids), 0) AS BIGINT) AS n_tags
FROM r LEFT JOIN t ON t.question_id = r.old_question_id
"""

# Reference SQL for lookup_legacy_id.
LEGACY_ID_SQL = """
WITH qi AS (SELECT DISTINCT questionId FROM question_docs WHERE questionId IS NOT NULL AND questionId <> ''),
s AS (SELECT questionId, min(oldQuestionId) AS m FROM solution_docs GROUP BY 1)
SELECT qi.questionId AS question_id, coalesce(CAST(s.m AS VARCHAR), 'NA') AS old_question_id
FROM qi LEFT JOIN s USING (questionId)
"""


def _top_level_columns(ddl: str) -> list[tuple[str, str]]:
    cols, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            cols.append(cur.strip())
            cur = ""
        else:
            cur += ch
    cols.append(cur.strip())
    return [tuple(c.split(" ", 1)) for c in cols]


# Reference SQL for profile_table, from the declared question document schema.
PROFILE_TABLE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS ordinal, '{name}' AS column_name, '{dtype}' AS data_type, "
    f"(SELECT count(*) FROM question_docs) AS n_rows, count({name}) AS n_filled FROM question_docs"
    for i, (name, dtype) in enumerate(_top_level_columns(schemas.QUESTION_DOCS), 1))

# Reference SQL for taxonomy_search_keys.
TAXONOMY_KEYS_SQL = ("SELECT _id, " + ", ".join(f"{q.tax_keys('taxonomyData', f)} AS {n}" for n, f in q.TAX_FIELDS)
                     + " FROM question_docs")

# Reference SQL for format_tag_pairs.
TAG_PAIRS_SQL = (f"SELECT _id, {q.pairs('customTags', 'tag_name', 'value')} AS custom_tags, "
                 f"{q.pairs('hashTags', 'hashTagId', 'description')} AS hash_tags FROM question_docs")

# Reference SQL for solution_flags.
SOLUTION_FLAGS_SQL = f"""
WITH f AS (SELECT _id,
  coalesce(list_bool_or(list_transform(textSolutions, lambda t: {q.nonblank('t.text')})), false) AS has_text,
  list_sort(list_distinct(list_filter(flatten([list_transform(coalesce(videoSolutions, []), lambda v: v.vTag),
      list_transform(coalesce(videoSolutions, []), lambda v: v.vTag2)]), lambda x: x IS NOT NULL AND x <> '')))
      ::VARCHAR[] AS vtags,
  coalesce(len(structuredTextSolutions) > 0, false) AS has_structured FROM solution_docs)
SELECT _id, has_text, vtags, len(vtags) > 0 AS has_vtag, has_structured FROM f
"""

# Reference SQL for clean_options.
CLEAN_OPTIONS_SQL = f"""
WITH e AS (SELECT _id, unnest(content) AS el, generate_subscripts(content, 1) - 1 AS pos FROM question_docs),
c AS (SELECT _id, pos, el, coalesce(list_filter(list_transform(el.options, lambda o: {q.trim('o.text')}),
                                 lambda x: x IS NOT NULL AND x <> ''), [])::VARCHAR[] AS opts FROM e)
SELECT _id, CAST(pos AS INTEGER) AS position, opts AS options,
       CAST(coalesce(len(el.options), 0) - len(opts) AS INTEGER) AS n_dropped FROM c
"""

# Reference SQL for extract_formulas.
FORMULAS_SQL = r"""
WITH e AS (SELECT _id, unnest(content).questionStem.text AS t, generate_subscripts(content, 1) - 1 AS pos
           FROM question_docs),
k AS (SELECT _id, pos, 'inline' AS kind, regexp_extract_all(t, '\\\(([^\n]*?)\\\)', 1) AS f FROM e
      WHERE t IS NOT NULL
      UNION ALL
      SELECT _id, pos, 'display', regexp_extract_all(regexp_replace(t, '\\\([^\n]*?\\\)', ' ', 'g'),
                                                     '\\\[([^\n]*?)\\\]', 1) FROM e WHERE t IS NOT NULL),
u AS (SELECT _id, pos, kind, unnest(f) AS formula, generate_subscripts(f, 1) - 1 AS idx FROM k)
SELECT _id, CAST(pos AS INTEGER) AS position, kind, CAST(idx AS INTEGER) AS idx, formula FROM u
"""

# Reference SQL for rewrite_video_urls (default bases).
VIDEO_URLS_SQL = f"""
WITH e AS (SELECT _id, unnest(videoSolutions).videoPath AS p, generate_subscripts(videoSolutions, 1) - 1 AS pos
           FROM solution_docs)
SELECT _id, CAST(pos AS INTEGER) AS position,
       CASE WHEN starts_with(p, '{OLD_VIDEO_BASE}')
            THEN '{NEW_VIDEO_BASE}' || substr(p, {len(OLD_VIDEO_BASE) + 1}) ELSE p END AS videoPath,
       starts_with(p, '{OLD_VIDEO_BASE}') AS rewritten
FROM e WHERE p IS NOT NULL
"""

# Exact counterparts of the approximate language reports, for tolerance checks.
EXACT_KEYS_PER_LANGUAGE_SQL = """
WITH e AS (SELECT oldQuestionId, unnest(content).language AS language FROM question_docs)
SELECT language, count(DISTINCT oldQuestionId) AS keys, count(*) AS n_elements FROM e
WHERE language IS NOT NULL GROUP BY language
"""

STEM_LENGTHS_SQL = """
WITH e AS (SELECT unnest(content) AS el FROM question_docs)
SELECT el.language AS language, length(el.questionStem.text) AS len FROM e
WHERE el.language IS NOT NULL AND el.questionStem.text IS NOT NULL
"""


# Reference SQL for orphan_solutions.
ORPHAN_SOLUTIONS_SQL = """
SELECT s._id, s.oldQuestionId, s.versionId,
       CASE WHEN s.oldQuestionId IS NULL THEN 'no key'
            WHEN s.versionId IS NULL THEN 'no version'
            WHEN NOT EXISTS (SELECT 1 FROM question_docs q WHERE q.oldQuestionId = s.oldQuestionId)
                 THEN 'no question for key'
            ELSE 'version not found' END AS reason
FROM solution_docs s
WHERE s.oldQuestionId IS NULL OR s.versionId IS NULL
   OR NOT EXISTS (SELECT 1 FROM question_docs q
                  WHERE q.oldQuestionId = s.oldQuestionId AND q.version = s.versionId)
"""

# Reference SQL for solution_language_gaps.
SOLUTION_LANGUAGE_GAPS_SQL = f"""
WITH lq AS (SELECT oldQuestionId, content, {q.latest_rank()} AS rn
            FROM question_docs WHERE oldQuestionId IS NOT NULL),
ls AS (SELECT oldQuestionId, textSolutions, {q.latest_rank('oldQuestionId', 'versionId')} AS rn
       FROM solution_docs WHERE oldQuestionId IS NOT NULL),
langs AS (SELECT DISTINCT oldQuestionId, coalesce(e.language, 0) AS language
          FROM (SELECT oldQuestionId, unnest(content) AS e FROM lq WHERE rn = 1)),
texts AS (SELECT DISTINCT oldQuestionId, coalesce(t.language, 0) AS language
          FROM (SELECT oldQuestionId, unnest(textSolutions) AS t FROM ls WHERE rn = 1)
          WHERE {q.nonblank('t.text')})
SELECT l.oldQuestionId AS old_question_id, CAST(l.language AS INTEGER) AS language,
       t.oldQuestionId IS NOT NULL AS has_text_solution
FROM langs l LEFT JOIN texts t ON t.oldQuestionId = l.oldQuestionId AND t.language = l.language
"""
