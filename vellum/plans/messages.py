"""Jobs that build outgoing records for the queue, the callback service and the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import messages as ops
from vellum.plans import search
from vellum.plans import sqlparts as q
from vellum.plans.uploads import FAILURE_LEDGER_SQL
from vellum.sources import uploads
from vellum.sources.tables import Tables

DEFAULT_CLIENT_ID = "qbank-search"
DEFAULT_ENTITY_TYPE = "question"
DEFAULT_OPERATION = "UPSERT"
DEFAULT_NOW_S = 1782864000
DEFAULT_INDEX = "questions"


def build_change_messages(spark: SparkSession, root: str, client_id: str = DEFAULT_CLIENT_ID,
                          entity_type: str = DEFAULT_ENTITY_TYPE, operation: str = DEFAULT_OPERATION,
                          now_s: int = DEFAULT_NOW_S) -> DataFrame:
    """One queue change message per content element of each key's latest version."""
    return ops.build_change_messages(Tables(spark, root).question_docs, client_id, entity_type,
                                     operation, now_s)


def failed_keys(lines: DataFrame) -> DataFrame:
    return (uploads.parse_failure_ledger(lines).select(F.col("old_question_id").alias("oldQuestionId"))
            .distinct())


def build_callback_requests(spark: SparkSession, root: str, client_id: str = DEFAULT_CLIENT_ID,
                            entity_type: str = DEFAULT_ENTITY_TYPE) -> DataFrame:
    """Callback requests for the keys of the failure ledgers, with failure rows for the rest."""
    t = Tables(spark, root)
    return ops.build_callback_requests(t.question_docs, failed_keys(t.upload_lines), client_id, entity_type)


def write_failure_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct ledger lines of the callback request failures."""
    failures = build_callback_requests(spark, root).where(F.col("reason").isNotNull())
    return ops.failure_ledger(failures)


def write_bulk_index_lines(spark: SparkSession, root: str, index: str = DEFAULT_INDEX) -> DataFrame:
    """Bulk-index action and body lines for the per-language search documents."""
    return ops.bulk_index_lines(search.build_language_documents(spark, root), index)


# ------------------------------------------------------------ reference SQL

# Reference SQL for build_change_messages (default parameters).
CHANGE_MESSAGES_SQL = f"""
WITH l AS (SELECT * FROM question_docs WHERE oldQuestionId IS NOT NULL
           QUALIFY {q.latest_rank()} = 1),
e AS (SELECT oldQuestionId, questionId, unnest(content) AS el, generate_subscripts(content, 1) - 1 AS pos
      FROM l WHERE questionId IS NOT NULL AND questionId <> '')
SELECT oldQuestionId, CAST(pos AS INTEGER) AS content_position, '{DEFAULT_CLIENT_ID}' AS clientId,
       '{DEFAULT_ENTITY_TYPE}' AS entityType,
       questionId || '_' || CAST(coalesce(el.language, 0) AS VARCHAR) AS uniqueIdentifier,
       '{DEFAULT_OPERATION}' AS operationType, CAST({DEFAULT_NOW_S} AS BIGINT) AS operationTimestamp,
       CAST({DEFAULT_NOW_S} AS BIGINT) AS messageSentAt
FROM e
"""

_CALLBACK = f"""
WITH k AS (SELECT DISTINCT old_question_id AS oid FROM ({FAILURE_LEDGER_SQL}) f),
l AS (SELECT * FROM question_docs WHERE oldQuestionId IN (SELECT oid FROM k)
      QUALIFY {q.latest_rank()} = 1),
b AS (SELECT k.oid, l.questionId, l._id,
             list_sort(list_distinct(list_filter(list_transform(coalesce(l.content, []), lambda e: e.language),
                                                 lambda x: x IS NOT NULL))) AS langs
      FROM k LEFT JOIN l ON l.oldQuestionId = k.oid),
r AS (SELECT *, CASE WHEN _id IS NULL THEN '{ops.NO_DOCUMENT}'
                     WHEN questionId IS NULL OR questionId = '' THEN '{ops.NO_QUESTION_ID}'
                     WHEN len(langs) = 0 THEN '{ops.NO_LANGUAGES}' END AS reason FROM b),
u AS (SELECT oid, questionId, unnest(langs) AS language FROM r WHERE reason IS NULL),
out AS (
  SELECT oid AS old_question_id, CAST(language AS INTEGER) AS language, '{DEFAULT_CLIENT_ID}' AS client_id,
         '{DEFAULT_ENTITY_TYPE}' AS entity_type, questionId || '_' || CAST(language AS VARCHAR) AS unique_identifier,
         CAST(NULL AS VARCHAR) AS reason FROM u
  UNION ALL
  SELECT oid, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), reason
  FROM r WHERE reason IS NOT NULL)
"""

# Reference SQL for build_callback_requests (default parameters).
CALLBACK_REQUESTS_SQL = _CALLBACK + "SELECT * FROM out"

# Reference SQL for write_failure_ledger.
FAILURE_LEDGER_LINES_SQL = _CALLBACK + """
, d AS (SELECT DISTINCT old_question_id, reason FROM out WHERE reason IS NOT NULL)
SELECT row_number() OVER (ORDER BY old_question_id, reason) AS rank, old_question_id, reason,
       CAST(old_question_id AS VARCHAR) || ',' || reason AS line FROM d
"""
