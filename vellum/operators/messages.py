"""Outgoing records: queue change messages, callback requests, bulk index lines, ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.operators.ordering import ordinal
from vellum.operators.versions import latest_per_key

KEY = "oldQuestionId"
MESSAGE_FIELDS = ["clientId", "entityType", "uniqueIdentifier", "operationType", "operationTimestamp",
                  "messageSentAt"]

# Failure reasons of callback requests, in the order they are checked.
NO_DOCUMENT = "No question document found"
NO_QUESTION_ID = "No questionId found"
NO_LANGUAGES = "No languages found in content"


def content_languages() -> Column:
    """The language of every content element; texts and options are not read for it."""
    return F.col("content.language").alias("languages")


def build_change_messages(questions: DataFrame, client_id: str, entity_type: str,
                          operation: str, now_s: int) -> DataFrame:
    """One change message per content element of each key's latest version."""
    lq = latest_per_key(questions.select(KEY, "_id", "version", "questionId", content_languages()),
                        columns=["questionId", "languages"])
    return change_messages(lq, client_id, entity_type, operation, F.lit(now_s))


def change_messages(latest: DataFrame, client_id: str, entity_type: str, operation: str,
                    now_s) -> DataFrame:
    """Messages from one row per key holding its latest ``questionId`` and content ``languages``.

    Keys whose latest has a NULL or empty ``questionId`` or no content give no rows.
    """
    ok = latest.where(F.col("questionId").isNotNull() & (F.col("questionId") != ""))
    rows = ok.select(KEY, "questionId", F.posexplode("languages").alias("content_position", "language"))
    now = F.lit(now_s) if not isinstance(now_s, F.Column) else now_s
    return rows.select(
        KEY, F.col("content_position").cast("int").alias("content_position"),
        F.lit(client_id).alias("clientId"), F.lit(entity_type).alias("entityType"),
        F.concat("questionId", F.lit("_"), F.coalesce("language", F.lit(0)).cast("string"))
        .alias("uniqueIdentifier"),
        F.lit(operation).alias("operationType"), now.cast("bigint").alias("operationTimestamp"),
        now.cast("bigint").alias("messageSentAt"))


def message_json(messages: DataFrame) -> DataFrame:
    """The six message fields as one JSON text per row, keyed for the queue."""
    return messages.select(F.col("uniqueIdentifier").alias("key"),
                           F.to_json(F.struct(*MESSAGE_FIELDS)).alias("value"))


def build_callback_requests(questions: DataFrame, keys: DataFrame, client_id: str,
                            entity_type: str) -> DataFrame:
    """One request per distinct non-NULL language of each key's latest version, else a failure row."""
    keys = keys.select(KEY).distinct()
    docs = questions.select(KEY, "_id", "version", "questionId", content_languages()).join(keys, KEY, "left_semi")
    lq = latest_per_key(docs, columns=["questionId", "languages"])
    j = keys.join(lq.withColumn("_found", F.lit(True)), KEY, "left")
    langs = F.coalesce(F.array_sort(F.array_distinct(F.array_compact("languages"))), F.array().cast("array<int>"))
    reason = (F.when(F.col("_found").isNull(), F.lit(NO_DOCUMENT))
               .when(F.col("questionId").isNull() | (F.col("questionId") == ""), F.lit(NO_QUESTION_ID))
               .when(F.size(langs) == 0, F.lit(NO_LANGUAGES)))
    base = j.select(KEY, "questionId", langs.alias("_langs"), reason.alias("reason"))
    ok = base.where(F.col("reason").isNull()).select(KEY, "questionId", F.explode("_langs").alias("language"))
    requests = ok.select(F.col(KEY).alias("old_question_id"), "language", F.lit(client_id).alias("client_id"),
                         F.lit(entity_type).alias("entity_type"),
                         F.concat("questionId", F.lit("_"), F.col("language").cast("string")).alias("unique_identifier"),
                         F.lit(None).cast("string").alias("reason"))
    failures = base.where(F.col("reason").isNotNull()).select(
        F.col(KEY).alias("old_question_id"), F.lit(None).cast("int").alias("language"),
        F.lit(None).cast("string").alias("client_id"), F.lit(None).cast("string").alias("entity_type"),
        F.lit(None).cast("string").alias("unique_identifier"), "reason")
    return requests.unionByName(failures)


def failure_ledger(failures: DataFrame) -> DataFrame:
    """Distinct ``(id, reason)`` pairs ranked by id then reason, with their ledger line."""
    pairs = failures.select("old_question_id", "reason").distinct()
    ranked = ordinal(pairs, ["old_question_id", "reason"], "rank")
    return ranked.select("rank", "old_question_id", "reason",
                         F.concat(F.col("old_question_id").cast("string"), F.lit(","), "reason").alias("line"))


def bulk_index_lines(docs: DataFrame, index: str, id_col: str = "_id") -> DataFrame:
    """Bulk-index action and body per document; the id moves out of the body.

    NULL fields and empty arrays are left out of the body; a NULL or empty
    id gives an action without ``_id``.
    """
    body_cols = [c for c in docs.columns if c != id_col]
    dtypes = dict(docs.dtypes)
    fields = [F.when(F.size(c) > 0, F.col(c)).alias(c) if dtypes[c].startswith("array") else F.col(c)
              for c in body_cols]
    doc_id = F.col(id_col)
    has_id = doc_id.isNotNull() & (doc_id != "")
    action = F.when(has_id, F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                                        doc_id.alias("_id")).alias("index"))))
    action = F.coalesce(action, F.to_json(F.struct(F.struct(F.lit(index).alias("_index")).alias("index"))))
    return docs.select(doc_id.alias("doc_id"), action.alias("action"), F.to_json(F.struct(*fields)).alias("body"))


def bulk_text(lines: DataFrame) -> DataFrame:
    """The action line and the body line of each document as one two-line text row."""
    return lines.select(F.concat_ws("\n", "action", "body").alias("value"))
