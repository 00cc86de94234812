"""Version-history jobs: latest picks, status repair, solution and pointer repair, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.text import digits_to_long, trim_ws
from vellum.operators import repair
from vellum.operators.skew import splittable
from vellum.plans import sqlparts as q
from vellum.plans.uploads import KEY_LIST_SQL
from vellum.sources import uploads
from vellum.sources.tables import Tables

# Clock and seed used when a job is run without explicit ones (2026-07-01T00:00:00Z).
DEFAULT_NOW_MS = 1782864000000
DEFAULT_SEED = 17
DEFAULT_TOP_K = 10


def request_keys(requests: DataFrame) -> DataFrame:
    """Distinct ids of change requests whose trimmed id is all ASCII digits."""
    oid = digits_to_long(trim_ws("old_question_id"))
    return requests.select(oid.alias("oldQuestionId")).where(F.col("oldQuestionId").isNotNull()).distinct()


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The current stored version of every question key."""
    return repair.latest_version(Tables(spark, root).question_docs)


def demote_duplicate_active(spark: SparkSession, root: str, lo: int | None = None,
                            hi: int | None = None) -> DataFrame:
    """Active documents per key after keeping only the highest active version active."""
    return repair.demote_duplicate_active(Tables(spark, root).question_docs, lo, hi)[0]


def reset_active_version(spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Every document with its status after making each key's latest version active."""
    return repair.reset_active_version(Tables(spark, root).question_docs, now_ms)[0]


def lock_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Documents of requested keys, with only each key's latest one locked."""
    t = Tables(spark, root)
    return repair.lock_latest(t.question_docs, request_keys(t.tag_requests))[0]


def retire_active_status(spark: SparkSession, root: str) -> DataFrame:
    """Active documents of listed keys moved to superseded."""
    t = Tables(spark, root)
    return repair.retire_active(t.question_docs, uploads.listed_keys(t.upload_lines))[0]


def clone_missing_solutions(spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Solution copies made for latest question versions that have no solution."""
    t = Tables(spark, root)
    return repair.clone_missing_solutions(t.question_docs, t.solution_docs, now_ms)[0]


def publish_version_pointers(spark: SparkSession, root: str) -> DataFrame:
    """Pointer rows written to bring lists and active records up to the latest versions."""
    t = Tables(spark, root)
    return repair.publish_version_pointers(t.question_docs, t.version_pointers)[0]


def latest_pointer_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Last cached pointer of each list, split into question id and version."""
    return repair.latest_pointer_per_key(Tables(spark, root).version_pointers)


def audit_version_stores(spark: SparkSession, root: str) -> DataFrame:
    """Correct or mismatch per key across questions, solutions and pointers."""
    t = Tables(spark, root)
    return repair.audit_version_stores(t.question_docs, t.solution_docs, t.version_pointers)


def version_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Per key version, active, solution and pointer health."""
    t = Tables(spark, root)
    return repair.version_health_report(t.question_docs, t.solution_docs, t.version_pointers)


def hot_key_report(spark: SparkSession, root: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The keys with the most stored documents."""
    return repair.hot_key_report(Tables(spark, root).question_docs, k)


def audit_active_records(spark: SparkSession, root: str) -> DataFrame:
    """Each cached active-version record against the key's latest question document."""
    t = Tables(spark, root)
    return repair.audit_active_records(t.question_docs, t.version_pointers)


def near_copy_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical documents of one key stored under different ids."""
    return repair.near_copy_documents(Tables(spark, root).question_docs)


def repair_versions(questions: DataFrame, solutions: DataFrame, pointers: DataFrame, now_ms: int):
    """Reset statuses, clone missing solutions and publish pointers for every key.

    Returns the three repaired tables.
    """
    _, q2 = repair.reset_active_version(questions, now_ms)
    _, s2 = repair.clone_missing_solutions(q2, solutions, now_ms)
    _, p2 = repair.publish_version_pointers(q2, pointers)
    return q2, s2, p2


def repair_and_audit_versions(spark: SparkSession, root: str,
                              now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Repair all version histories, then audit the repaired stores."""
    t = Tables(spark, root)
    q2, s2, p2 = repair_versions(t.question_docs, t.solution_docs, t.version_pointers, now_ms)
    return repair.audit_version_stores(q2, s2, p2)


def promote_latest_to_active(spark: SparkSession, root: str) -> DataFrame:
    """Outcome per listed key of copying its latest version into the active collection."""
    t = Tables(spark, root)
    return repair.promote_latest(t.question_docs, uploads.listed_keys(t.upload_lines))[0]


def select_versions(questions: DataFrame, keys: DataFrame) -> DataFrame:
    """Every document of the listed keys, plus one row per key without documents."""
    keys = keys.select("oldQuestionId").distinct()
    found = questions.join(splittable(keys), "oldQuestionId").select(
        F.col("oldQuestionId").alias("old_question_id"), "_id", "version", "status",
        F.lit(True).alias("found"))
    missing = keys.join(questions.select("oldQuestionId"), "oldQuestionId", "left_anti").select(
        F.col("oldQuestionId").alias("old_question_id"), F.lit(None).cast("string").alias("_id"),
        F.lit(None).cast("bigint").alias("version"), F.lit(None).cast("int").alias("status"),
        F.lit(False).alias("found"))
    return found.unionByName(missing)


def select_versions_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """All stored versions of the listed keys, and the listed keys with none."""
    t = Tables(spark, root)
    return select_versions(t.question_docs, uploads.listed_keys(t.upload_lines))


def lookup_latest_identifier_rows(rows: DataFrame, questions: DataFrame) -> DataFrame:
    """Each key-list row with its key's latest question identifier and version."""
    keys = rows.select(F.col("old_question_id").alias("oldQuestionId")).distinct()
    docs = questions.join(keys, "oldQuestionId", "left_semi")
    latest = repair.latest_per_key(docs.select("oldQuestionId", "_id", "questionIdentifier", "version"),
                                   columns=["questionIdentifier", "version"])
    return rows.join(latest.withColumnRenamed("oldQuestionId", "old_question_id"),
                     "old_question_id", "left").select(
        "file_name", "line_no", "old_question_id",
        F.col("questionIdentifier").alias("question_identifier"), "version")


def lookup_latest_identifier(spark: SparkSession, root: str) -> DataFrame:
    """Latest question identifier and version for each listed id."""
    t = Tables(spark, root)
    rows = uploads.read_key_list(t.upload_lines).where(F.col("old_question_id").isNotNull())
    return lookup_latest_identifier_rows(rows.drop("reason"), t.question_docs)


def refresh_recent_snapshot(spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Latest documents stamped with an updatedAt inside the last day."""
    return repair.refresh_recent_snapshot(Tables(spark, root).question_docs, now_ms, seed)[0]


def expire_snapshot_rows(spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS,
                         ttl_seconds: int = 86400) -> DataFrame:
    """Documents kept by the retention rule."""
    docs = Tables(spark, root).question_docs.select("_id", "updatedAt")
    return repair.expire_rows(docs, now_ms, ttl_seconds)


def delete_cached_key_range(spark: SparkSession, root: str, lo: int | None = None,
                            hi: int | None = None) -> DataFrame:
    """Counts of pointer lists deleted for an id range."""
    return repair.delete_key_range(Tables(spark, root).version_pointers, lo, hi)[0]


# ------------------------------------------------------------ reference SQL

_RANK = q.latest_rank()
_SRANK = q.latest_rank("oldQuestionId", "versionId")
NOW = DEFAULT_NOW_MS
_LISTED = f"(SELECT DISTINCT old_question_id AS oldQuestionId FROM ({KEY_LIST_SQL}) kl " \
          f"WHERE old_question_id IS NOT NULL)"

# Reference SQL for latest_version.
LATEST_VERSION_SQL = f"""
WITH r AS (SELECT *, {_RANK} AS rn, count(*) OVER (PARTITION BY oldQuestionId) AS n
           FROM question_docs WHERE oldQuestionId IS NOT NULL)
SELECT oldQuestionId, _id, questionId, version, status, n AS n_versions FROM r WHERE rn = 1
"""

# Reference SQL for demote_duplicate_active.
DEMOTE_ACTIVE_SQL = f"""
WITH a AS (SELECT _id, oldQuestionId, version, {_RANK} AS rn FROM question_docs
           WHERE status = 2 AND oldQuestionId IS NOT NULL)
SELECT _id, oldQuestionId, version, CAST(CASE WHEN rn = 1 THEN 2 ELSE 3 END AS INTEGER) AS new_status
FROM a
"""

# Reference SQL for reset_active_version (clock 2026-07-01T00:00:00Z).
RESET_ACTIVE_SQL = f"""
WITH d AS (SELECT _id, oldQuestionId, version, status, updatedAt, {_RANK} AS rn FROM question_docs
           WHERE oldQuestionId IS NOT NULL),
l AS (SELECT oldQuestionId, version AS lv, status AS ls FROM d WHERE rn = 1),
j AS (SELECT d.*, d.version IS DISTINCT FROM l.lv AS differs,
             NOT coalesce(l.ls = 2, false) AS inactive FROM d JOIN l USING (oldQuestionId))
SELECT _id, oldQuestionId, version,
       CAST(CASE WHEN differs THEN 3 WHEN inactive THEN 2 ELSE status END AS INTEGER) AS status,
       CAST(CASE WHEN differs OR inactive THEN {NOW} ELSE updatedAt END AS BIGINT) AS updatedAt,
       differs OR inactive AS changed
FROM j
"""

_REQUEST_KEYS = f"""(SELECT DISTINCT {q.digits_to_long(q.trim('old_question_id'))} AS oldQuestionId
  FROM tag_requests WHERE {q.digits_to_long(q.trim('old_question_id'))} IS NOT NULL)"""

# Reference SQL for lock_latest_version.
LOCK_LATEST_SQL = f"""
WITH d AS (SELECT _id, oldQuestionId, questionQualityStatus, {_RANK} AS rn FROM question_docs
           WHERE oldQuestionId IN (SELECT oldQuestionId FROM {_REQUEST_KEYS} rk))
SELECT _id, oldQuestionId,
       CAST(CASE WHEN rn = 1 THEN 2 ELSE questionQualityStatus END AS INTEGER) AS questionQualityStatus,
       rn = 1 AS locked
FROM d
"""

# Reference SQL for retire_active_status.
RETIRE_ACTIVE_SQL = f"""
WITH d AS (SELECT _id, oldQuestionId, status, count(*) OVER (PARTITION BY oldQuestionId) AS n
           FROM question_docs WHERE oldQuestionId IN (SELECT oldQuestionId FROM {_LISTED} k))
SELECT _id, oldQuestionId, CAST(3 AS INTEGER) AS new_status, n AS n_key_docs FROM d WHERE status = 2
"""

_PUBLISHABLE = f"""
  SELECT oldQuestionId, questionId, version, uniqueIdentifier FROM
    (SELECT *, {_RANK} AS rn FROM question_docs WHERE oldQuestionId IS NOT NULL) x
  WHERE rn = 1 AND version IS NOT NULL AND questionId IS NOT NULL AND questionId <> ''
"""


def _clone_ctes(solutions: str = "solution_docs") -> str:
    return f"""
lq AS ({_PUBLISHABLE}),
need AS (SELECT * FROM lq WHERE NOT EXISTS (
           SELECT 1 FROM {solutions} s WHERE s.questionId = lq.questionId AND s.versionId = lq.version)),
donor AS (SELECT * FROM (SELECT *, {_SRANK} AS rn FROM {solutions} WHERE oldQuestionId IS NOT NULL) y
          WHERE rn = 1),
clones AS (SELECT need.oldQuestionId, need.questionId, need.version AS versionId, donor._id AS donor_id,
                  printf('%08x', {NOW} // 1000) ||
                  substr(sha256(donor._id || '|' || need.questionId || '|' || CAST(need.version AS VARCHAR)),
                         1, 16) AS _id
           FROM need JOIN donor USING (oldQuestionId))"""


# Reference SQL for clone_missing_solutions.
CLONE_SOLUTIONS_SQL = f"WITH {_clone_ctes()} SELECT * FROM clones"


def _publish_ctes(questions_ok: str = "lq", pointers: str = "version_pointers") -> str:
    return f"""
lastp AS (SELECT key, arg_max(value, position) AS lastv, max(position) AS mp FROM {pointers}
          WHERE position IS NOT NULL GROUP BY key),
pj AS (SELECT 'qbank.q.' || CAST(oldQuestionId AS VARCHAR) AS key,
              questionId || '_' || CAST(version AS VARCHAR) AS e, * FROM {questions_ok}),
written AS (
  SELECT pj.key, CAST(coalesce(lastp.mp + 1, 0) AS INTEGER) AS position, e AS value
  FROM pj LEFT JOIN lastp USING (key) WHERE lastp.lastv IS DISTINCT FROM e
  UNION ALL
  SELECT 'qbank.q.activeVersion.' || CAST(oldQuestionId AS VARCHAR), CAST(NULL AS INTEGER),
         '{{"questionId":' || CAST(to_json(questionId) AS VARCHAR) || ',"uniqueIdentifier":'
         || CAST(to_json(coalesce(uniqueIdentifier, '')) AS VARCHAR) || ',"version":'
         || CAST(version AS VARCHAR) || '}}'
  FROM {questions_ok})"""


# Reference SQL for publish_version_pointers.
PUBLISH_POINTERS_SQL = f"WITH lq AS ({_PUBLISHABLE}), {_publish_ctes()} SELECT * FROM written"

# Reference SQL for latest_pointer_per_key.
LATEST_POINTER_SQL = """
WITH l AS (SELECT key, arg_max(value, position) AS value, count(*) AS n FROM version_pointers
           WHERE position IS NOT NULL GROUP BY key),
s AS (SELECT *, regexp_extract(key, '[^.]*$') AS seg, instr(value, '_') AS p FROM l)
SELECT key, CASE WHEN regexp_full_match(seg, '[0-9]+') THEN TRY_CAST(seg AS BIGINT) END AS old_question_id,
       value, CASE WHEN p > 0 THEN substr(value, 1, p - 1) ELSE value END AS question_id,
       CASE WHEN p > 0 THEN substr(value, p + 1) ELSE '' END AS version, n AS n_elements
FROM s
"""


def _audit_body(questions: str, solutions: str, pointers: str) -> str:
    return f"""
keys AS (SELECT DISTINCT oldQuestionId FROM {questions} WHERE oldQuestionId IS NOT NULL),
aq AS (SELECT oldQuestionId, questionId, version FROM
        (SELECT *, {_RANK} AS rn FROM {questions} WHERE oldQuestionId IS NOT NULL) a WHERE rn = 1),
asol AS (SELECT oldQuestionId, questionId AS sq, versionId FROM
        (SELECT *, {_SRANK} AS rn FROM {solutions} WHERE oldQuestionId IS NOT NULL) b WHERE rn = 1),
ap AS (SELECT key, arg_max(value, position) AS v FROM {pointers} WHERE position IS NOT NULL GROUP BY key),
aj AS (SELECT k.oldQuestionId, coalesce(aq.questionId, '') AS a, coalesce(aq.version, 0) AS b,
              coalesce(asol.sq, '') AS c, coalesce(asol.versionId, 0) AS d,
              coalesce(CASE WHEN instr(ap.v, '_') > 0 THEN substr(ap.v, 1, instr(ap.v, '_') - 1)
                            ELSE ap.v END, '') AS e,
              coalesce(CASE WHEN instr(ap.v, '_') > 0 THEN substr(ap.v, instr(ap.v, '_') + 1)
                            ELSE '' END, '') AS f
       FROM keys k LEFT JOIN aq USING (oldQuestionId) LEFT JOIN asol USING (oldQuestionId)
       LEFT JOIN ap ON ap.key = 'qbank.q.' || CAST(k.oldQuestionId AS VARCHAR))
SELECT oldQuestionId AS OldQuestionID, a AS QuestionId, b AS QuestionVersion, c AS QuestionSolutionId,
       d AS QuestionSolutionVersion, e AS RedisQuestionId, f AS RedisQuestionVersion,
       CASE WHEN a = c AND c = e AND CAST(b AS VARCHAR) = CAST(d AS VARCHAR)
                 AND CAST(d AS VARCHAR) = f THEN 'correct' ELSE 'mismatch' END AS verdict
FROM aj"""


# Reference SQL for audit_version_stores.
AUDIT_STORES_SQL = "WITH " + _audit_body("question_docs", "solution_docs", "version_pointers")

# Reference SQL for repair_and_audit_versions: reset keeps ids and versions, so the audit
# runs on the stored questions, the solutions plus clones and the pointers plus written rows.
REPAIR_AUDIT_SQL = f"""
WITH {_clone_ctes()},
s2 AS (SELECT _id, questionId, versionId, oldQuestionId FROM solution_docs
       UNION ALL SELECT _id, questionId, versionId, oldQuestionId FROM clones),
{_publish_ctes()},
p2 AS (SELECT key, position, value FROM version_pointers
       WHERE key NOT IN (SELECT key FROM written WHERE position IS NULL)
       UNION ALL SELECT key, position, value FROM written),
{_audit_body('question_docs', 's2', 'p2')}
"""

# Reference SQL for version_health_report.
HEALTH_REPORT_SQL = f"""
WITH d AS (SELECT *, {_RANK} AS rn FROM question_docs WHERE oldQuestionId IS NOT NULL),
pk AS (SELECT oldQuestionId, count(*) AS n_docs, count(*) FILTER (WHERE status = 2) AS n_active,
              max(version) AS mv FROM d GROUP BY oldQuestionId),
tie AS (SELECT d.oldQuestionId, count(*) AS tn FROM d JOIN pk USING (oldQuestionId)
        WHERE d.version = pk.mv GROUP BY d.oldQuestionId),
l AS (SELECT oldQuestionId, questionId, version, status FROM d WHERE rn = 1),
lp AS (SELECT key, arg_max(value, position) AS v FROM version_pointers WHERE position IS NOT NULL
       GROUP BY key)
SELECT pk.oldQuestionId, n_docs, n_active, coalesce(tie.tn >= 2, false) AS top_tied,
       coalesce(l.status = 2, false) AS latest_active,
       EXISTS (SELECT 1 FROM solution_docs s WHERE s.questionId = l.questionId
               AND s.versionId = l.version) AS has_solution,
       lp.key IS NOT NULL AS has_pointer,
       coalesce(lp.v = l.questionId || '_' || CAST(l.version AS VARCHAR), false) AS pointer_current
FROM pk JOIN l USING (oldQuestionId) LEFT JOIN tie USING (oldQuestionId)
LEFT JOIN lp ON lp.key = 'qbank.q.' || CAST(pk.oldQuestionId AS VARCHAR)
"""

# Reference SQL for hot_key_report (k = 10).
HOT_KEYS_SQL = """
WITH g AS (SELECT oldQuestionId, count(*) AS n_docs, count(DISTINCT version) AS n_versions
           FROM question_docs GROUP BY oldQuestionId)
SELECT CAST(row_number() OVER (ORDER BY n_docs DESC, oldQuestionId ASC NULLS LAST) AS INTEGER) AS rank,
       oldQuestionId, n_docs, n_versions,
       n_docs / (SELECT count(*) FROM question_docs) AS share
FROM g ORDER BY n_docs DESC, oldQuestionId ASC NULLS LAST LIMIT 10
"""

_NON_ID_COLUMNS = ("questionId, oldQuestionId, version, status, type, qnsLevel, session, source, "
                   "sourceCenter, uniqueIdentifier, questionIdentifier, hasVideoSolution, "
                   "videoSolutionPaperCode, dirtyLevel, isPractice, isSingleCorrect, facultyBy, "
                   "extraInfo, duplicacyStatus, questionQualityStatus, createdAt, updatedAt, content, "
                   "taxonomyData, oldTags, customTags, hashTags")

# Reference SQL for near_copy_documents.
NEAR_COPIES_SQL = f"""
SELECT oldQuestionId, min(_id) AS keep_id, list_sort(list(_id))[2:] AS copy_ids, count(*) AS n
FROM question_docs WHERE oldQuestionId IS NOT NULL
GROUP BY {_NON_ID_COLUMNS} HAVING count(*) >= 2
"""

# Reference SQL for promote_latest_to_active.
PROMOTE_LATEST_SQL = f"""
WITH l AS (SELECT oldQuestionId, _id, version FROM
           (SELECT *, {_RANK} AS rn FROM question_docs WHERE oldQuestionId IS NOT NULL) x WHERE rn = 1)
SELECT k.oldQuestionId, CASE WHEN l._id IS NOT NULL THEN 'promoted' ELSE 'not found' END AS outcome,
       l._id AS source_id, l.version
FROM {_LISTED} k LEFT JOIN l USING (oldQuestionId)
"""

# Reference SQL for select_versions_by_keys.
SELECT_VERSIONS_SQL = f"""
WITH k AS {_LISTED}
SELECT q.oldQuestionId AS old_question_id, q._id, q.version, q.status, true AS found
FROM question_docs q JOIN k USING (oldQuestionId)
UNION ALL
SELECT k.oldQuestionId, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), false
FROM k WHERE NOT EXISTS (SELECT 1 FROM question_docs q WHERE q.oldQuestionId = k.oldQuestionId)
"""

# Reference SQL for lookup_latest_identifier.
LOOKUP_IDENTIFIER_SQL = f"""
WITH r AS (SELECT file_name, line_no, old_question_id FROM ({KEY_LIST_SQL}) kl
           WHERE old_question_id IS NOT NULL),
l AS (SELECT oldQuestionId, questionIdentifier, version FROM
      (SELECT *, {_RANK} AS rn FROM question_docs WHERE oldQuestionId IS NOT NULL) x WHERE rn = 1)
SELECT r.file_name, r.line_no, r.old_question_id, l.questionIdentifier AS question_identifier, l.version
FROM r LEFT JOIN l ON l.oldQuestionId = r.old_question_id
"""

# Reference SQL for refresh_recent_snapshot (clock 2026-07-01T00:00:00Z, seed 17).
REFRESH_SNAPSHOT_SQL = f"""
WITH l AS (SELECT oldQuestionId, _id, version FROM
           (SELECT *, {_RANK} AS rn FROM question_docs WHERE oldQuestionId IS NOT NULL) x WHERE rn = 1),
s AS (SELECT *, {NOW} - (CAST('0x' || substr(sha256(CAST(oldQuestionId AS VARCHAR) || '|{DEFAULT_SEED}'),
                                           1, 15) AS BIGINT) % 86400001) AS updatedAt FROM l)
SELECT oldQuestionId, _id, version, updatedAt, make_timestamp(updatedAt * 1000) AS updatedAtTTL FROM s
"""

# Reference SQL for expire_snapshot_rows (clock 2026-07-01T00:00:00Z, one day).
EXPIRE_ROWS_SQL = f"""
SELECT _id, updatedAt FROM question_docs WHERE updatedAt IS NULL OR updatedAt > {NOW} - 86400000
"""

# Reference SQL for delete_cached_key_range (the table's whole list id span).
DELETE_KEY_RANGE_SQL = r"""
WITH t AS (SELECT *, CASE WHEN regexp_full_match(key, 'qbank\.q\.(0|[1-9][0-9]*)')
                          THEN TRY_CAST(regexp_extract(key, '[0-9]+$') AS BIGINT) END AS pid
           FROM version_pointers),
b AS (SELECT min(pid) AS lo, max(pid) AS hi FROM t)
SELECT CAST(max(hi) - max(lo) + 1 AS BIGINT) AS processed,
       count(DISTINCT CASE WHEN pid BETWEEN lo AND hi THEN key END) AS deleted,
       count(*) FILTER (WHERE pid BETWEEN lo AND hi) AS rows_removed,
       count(*) FILTER (WHERE NOT coalesce(pid BETWEEN lo AND hi, false)) AS rows_left
FROM t, b
"""


# Reference SQL for audit_active_records.
ACTIVE_RECORDS_SQL = f"""
WITH rec AS (
  SELECT CAST(substr(key, {len('qbank.q.activeVersion.') + 1}) AS BIGINT) AS k, max(value) AS value
  FROM version_pointers
  WHERE starts_with(key, 'qbank.q.activeVersion.')
    AND regexp_full_match(substr(key, {len('qbank.q.activeVersion.') + 1}), '[0-9]+')
  GROUP BY 1
),
r AS (
  SELECT k, TRY_CAST(CASE WHEN json_valid(value) THEN json_extract(value, '$.version') END AS BIGINT) AS rv,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.questionId') END AS rq
  FROM rec
),
lq AS (SELECT oldQuestionId AS k, version, questionId, {q.latest_rank()} AS rn
       FROM question_docs WHERE oldQuestionId IS NOT NULL)
SELECT coalesce(r.k, lq.k) AS old_question_id, r.rv AS record_version, lq.version AS latest_version,
       CASE WHEN r.rv IS NULL THEN NULL ELSE r.rq END AS record_question_id,
       lq.questionId AS latest_question_id,
       CASE WHEN r.k IS NULL THEN 'missing record'
            WHEN r.rv IS NULL THEN 'bad record'
            WHEN lq.k IS NULL THEN 'no document'
            WHEN r.rv IS NOT DISTINCT FROM lq.version AND r.rq IS NOT DISTINCT FROM lq.questionId
                 THEN 'current'
            ELSE 'stale' END AS verdict
FROM r FULL JOIN (SELECT * FROM lq WHERE rn = 1) lq ON r.k = lq.k
"""
