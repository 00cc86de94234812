"""Repair and audit of version histories across the document, solution and pointer stores.

Every operator here is a pure function. Those that change a table return a
pair ``(result, new_table)``: the per-row outcome the job reports and the
complete new snapshot to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.text import digits_to_long
from vellum.operators.skew import splittable
from vellum.operators.versions import flag_latest, latest_per_key, version_rank
from vellum.sinks.snapshots import apply_changes

KEY = "oldQuestionId"
LIST_PREFIX = "qbank.q."
ACTIVE_PREFIX = "qbank.q.activeVersion."
# A list key is the prefix and an unpadded decimal id.
LIST_KEY_PATTERN = r"^qbank\.q\.(0|[1-9][0-9]*)$"


def _keyed(questions: DataFrame, keys: DataFrame | None) -> DataFrame:
    docs = questions.where(F.col(KEY).isNotNull())
    if keys is not None:
        docs = docs.join(keys.select(KEY).distinct(), KEY, "left_semi")
    return docs


def new_object_id(*parts: Column, now_ms: int | None = None) -> Column:
    """A 24-hex id derived from the given parts, stable across reruns.

    With ``now_ms`` the id is shaped like a document-store object id: eight hex
    digits of the insertion time in seconds, then sixteen derived from the
    parts, so a document inserted now sorts after every document stored
    before it.
    """
    digest = F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256)
    if now_ms is None:
        return F.substring(digest, 1, 24)
    stamp = F.lpad(F.lower(F.hex(F.lit(now_ms // 1000))), 8, "0")
    return F.concat(stamp, F.substring(digest, 1, 16))


# ------------------------------------------------------------ latest picks

def latest_version(questions: DataFrame) -> DataFrame:
    """Current document of every key, with the key's document count."""
    return latest_per_key(questions.select(KEY, "_id", "questionId", "version", "status"),
                          columns=["_id", "questionId", "version", "status"],
                          count_as="n_versions")


def demote_duplicate_active(questions: DataFrame, lo: int | None = None, hi: int | None = None):
    """Keep the highest active version of each key active; other active ones become 3."""
    cond = (F.col("status") == 2) & F.col(KEY).isNotNull()
    if lo is not None:
        cond = cond & (F.col(KEY) >= lo)
    if hi is not None:
        cond = cond & (F.col(KEY) <= hi)
    active = questions.where(cond).select("_id", KEY, "version")
    flagged = flag_latest(active)
    result = flagged.select("_id", KEY, "version",
                            F.when(F.col("is_latest"), 2).otherwise(3).cast("int").alias("new_status"))
    changes = result.where(F.col("new_status") == 3).select("_id", F.col("new_status").alias("status"))
    return result, apply_changes(questions, changes)


def reset_active_version(questions: DataFrame, now_ms: int, keys: DataFrame | None = None):
    """Latest version active (2), every other version superseded (3), stamping changed rows."""
    docs = _keyed(questions, keys).select("_id", KEY, "version", "status", "updatedAt")
    latest = docs.groupBy(KEY).agg(
        F.max_by(F.struct("version", "status"), version_rank()).alias("_l"))
    j = docs.join(splittable(latest), KEY)
    differs = ~F.col("version").eqNullSafe(F.col("_l.version"))
    latest_inactive = ~F.coalesce(F.col("_l.status") == 2, F.lit(False))
    changed = differs | latest_inactive
    result = j.select(
        "_id", KEY, "version",
        F.when(differs, 3).when(latest_inactive, 2).otherwise(F.col("status")).cast("int")
        .alias("status"),
        F.when(changed, F.lit(now_ms)).otherwise(F.col("updatedAt")).cast("bigint")
        .alias("updatedAt"),
        changed.alias("changed"))
    changes = result.where("changed").select("_id", "status", "updatedAt")
    return result, apply_changes(questions, changes)


def lock_latest(questions: DataFrame, keys: DataFrame):
    """Set ``questionQualityStatus = 2`` on each listed key's latest document only."""
    docs = _keyed(questions, keys).select("_id", KEY, "version", "questionQualityStatus")
    flagged = flag_latest(docs)
    result = flagged.select(
        "_id", KEY,
        F.when(F.col("is_latest"), F.lit(2)).otherwise(F.col("questionQualityStatus")).cast("int")
        .alias("questionQualityStatus"),
        F.col("is_latest").alias("locked"))
    changes = result.where("locked").select("_id", "questionQualityStatus")
    return result, apply_changes(questions, changes)


def retire_active(questions: DataFrame, keys: DataFrame):
    """Every status-2 document of the listed keys, latest included, becomes 3."""
    docs = _keyed(questions, keys).select("_id", KEY, "status")
    counts = docs.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_key_docs"))
    result = (docs.where(F.col("status") == 2).join(splittable(counts), KEY)
                  .select("_id", KEY, F.lit(3).cast("int").alias("new_status"), "n_key_docs"))
    changes = result.select("_id", F.col("new_status").alias("status"))
    return result, apply_changes(questions, changes)


def transition_counts(result: DataFrame) -> DataFrame:
    """Per key: documents found with status 2 and documents changed."""
    return result.groupBy(KEY).agg(F.count(F.lit(1)).alias("changed"))


# ----------------------------------------------------- solutions, pointers

def _latest_publishable(questions: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = ["questionId", "version"] + (extra or [])
    lq = latest_per_key(questions.select(KEY, "_id", *cols), columns=cols)
    return lq.where(F.col("version").isNotNull() & F.col("questionId").isNotNull() &
                    (F.col("questionId") != ""))


def clone_missing_solutions(questions: DataFrame, solutions: DataFrame, now_ms: int | None = None):
    """Copy the newest solution under the latest question version when none matches it.

    With ``now_ms`` the copies get ids stamped with that time, so among
    solutions of one version the copy, being the newest document, wins ties.
    """
    need = _latest_publishable(questions).join(
        solutions.select("questionId", F.col("versionId").alias("version")),
        ["questionId", "version"], "left_anti")
    donors = latest_per_key(solutions.select(KEY, "versionId", "_id"), KEY, "versionId", "_id", columns=["_id"])
    new_id = new_object_id(F.col("donor_id"), F.col("questionId"), F.col("version"), now_ms=now_ms)
    result = need.join(donors.withColumnRenamed("_id", "donor_id"), KEY).select(
        KEY, "questionId", F.col("version").alias("versionId"), "donor_id", new_id.alias("_id"))
    changed = ["_id", KEY, "questionId", "versionId"]
    rows = (solutions.withColumnRenamed("_id", "donor_id").drop(*changed)
            .join(result, "donor_id").select(*solutions.columns))
    return result, solutions.unionByName(rows)


def last_list_elements(pointers: DataFrame) -> DataFrame:
    """Per list key: the value at the highest position and the element count."""
    lists = pointers.where(F.col("position").isNotNull())
    return lists.groupBy("key").agg(F.max_by("value", "position").alias("value"),
                                    F.max("position").alias("max_position"),
                                    F.count(F.lit(1)).alias("n_elements"))


def split_pointer(value: Column) -> tuple[Column, Column]:
    """``(question id, version text)`` split at the first ``_``; no ``_`` gives ``(value, "")``."""
    pos = F.instr(value, "_")
    qid = F.when(pos > 0, F.substring_index(value, "_", 1)).otherwise(value)
    ver = F.when(pos > 0, F.substr(value, pos + 1)).otherwise(F.lit(""))
    return qid, ver


def latest_pointer_per_key(pointers: DataFrame) -> DataFrame:
    """Last element of each pointer list, split into question id and version."""
    last = last_list_elements(pointers)
    qid, ver = split_pointer(F.col("value"))
    return last.select("key", digits_to_long(F.substring_index("key", ".", -1)).alias("old_question_id"),
                       "value", qid.alias("question_id"), ver.alias("version"), "n_elements")


def publish_version_pointers(questions: DataFrame, pointers: DataFrame):
    """Append each key's latest ``<questionId>_<version>`` and rewrite its active record."""
    lq = _latest_publishable(questions, ["uniqueIdentifier"])
    element = F.concat("questionId", F.lit("_"), F.col("version").cast("string"))
    last = last_list_elements(pointers).select("key", F.col("value").alias("_last"), "max_position")
    j = lq.withColumn("key", F.concat(F.lit(LIST_PREFIX), F.col(KEY).cast("string"))).join(last, "key", "left")
    list_rows = j.where(~F.col("_last").eqNullSafe(element)).select(
        "key", F.coalesce(F.col("max_position") + 1, F.lit(0)).cast("int").alias("position"),
        element.alias("value"))
    payload = F.to_json(F.struct("questionId",
                                 F.coalesce("uniqueIdentifier", F.lit("")).alias("uniqueIdentifier"),
                                 "version"))
    active_rows = lq.select(F.concat(F.lit(ACTIVE_PREFIX), F.col(KEY).cast("string")).alias("key"),
                            F.lit(None).cast("int").alias("position"), payload.alias("value"))
    written = list_rows.unionByName(active_rows)
    kept = pointers.join(active_rows.select("key"), "key", "left_anti")
    return written, kept.unionByName(written)


def audit_version_stores(questions: DataFrame, solutions: DataFrame, pointers: DataFrame,
                         keys: DataFrame | None = None) -> DataFrame:
    """Label each key correct when question, solution and pointer agree on id and version."""
    if keys is None:
        keys = questions.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    lq = latest_per_key(questions.select(KEY, "_id", "questionId", "version"),
                        columns=["questionId", "version"])
    ls = latest_per_key(solutions.select(KEY, "_id", "questionId", "versionId"), KEY, "versionId",
                        columns=["questionId", "versionId"]).withColumnRenamed("questionId", "_sq")
    last = last_list_elements(pointers).select(F.col("key").alias("_pkey"), F.col("value").alias("_pv"))
    pq, pv = split_pointer(F.col("_pv"))
    j = (keys.select(KEY).join(lq, KEY, "left").join(ls, KEY, "left")
             .join(last, F.concat(F.lit(LIST_PREFIX), F.col(KEY).cast("string")) == F.col("_pkey"), "left"))
    out = j.select(
        F.col(KEY).alias("OldQuestionID"),
        F.coalesce("questionId", F.lit("")).alias("QuestionId"),
        F.coalesce("version", F.lit(0)).cast("bigint").alias("QuestionVersion"),
        F.coalesce("_sq", F.lit("")).alias("QuestionSolutionId"),
        F.coalesce("versionId", F.lit(0)).cast("bigint").alias("QuestionSolutionVersion"),
        F.coalesce(pq, F.lit("")).alias("RedisQuestionId"),
        F.coalesce(pv, F.lit("")).alias("RedisQuestionVersion"))
    agree = ((F.col("QuestionId") == F.col("QuestionSolutionId")) &
             (F.col("QuestionSolutionId") == F.col("RedisQuestionId")) &
             (F.col("QuestionVersion").cast("string") ==
              F.col("QuestionSolutionVersion").cast("string")) &
             (F.col("QuestionSolutionVersion").cast("string") == F.col("RedisQuestionVersion")))
    return out.withColumn("verdict", F.when(agree, "correct").otherwise("mismatch"))


def version_health_report(questions: DataFrame, solutions: DataFrame,
                          pointers: DataFrame) -> DataFrame:
    """Per key: version counts, top ties, active state, solution and pointer health."""
    base = questions.where(F.col(KEY).isNotNull()).select(KEY, "_id", "questionId", "version", "status")
    per_key = base.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("status") == 2).alias("n_active"),
        F.max_by(F.struct("questionId", "version", "status"), version_rank()).alias("_l"))
    top = (base.where(F.col("version").isNotNull()).groupBy(KEY, "version")
               .agg(F.count(F.lit(1)).alias("_n"))
               .groupBy(KEY).agg(F.max_by("_n", "version").alias("_top_n")))
    sol_pairs = (solutions.where(F.col("questionId").isNotNull() & F.col("versionId").isNotNull())
                 .select(F.col("questionId").alias("_sq"), F.col("versionId").alias("_sv"))
                 .distinct().withColumn("_has_sol", F.lit(True)))
    last = last_list_elements(pointers).select(F.col("key").alias("_pkey"), F.col("value").alias("_pv"))
    j = (per_key.join(top, KEY, "left")
         .join(sol_pairs, (F.col("_l.questionId") == F.col("_sq")) & (F.col("_l.version") == F.col("_sv")),
               "left")
         .join(last, F.concat(F.lit(LIST_PREFIX), F.col(KEY).cast("string")) == F.col("_pkey"), "left"))
    element = F.concat(F.col("_l.questionId"), F.lit("_"), F.col("_l.version").cast("string"))
    return j.select(
        KEY, "n_docs", "n_active",
        F.coalesce(F.col("_top_n") >= 2, F.lit(False)).alias("top_tied"),
        F.coalesce(F.col("_l.status") == 2, F.lit(False)).alias("latest_active"),
        F.coalesce("_has_sol", F.lit(False)).alias("has_solution"),
        F.col("_pkey").isNotNull().alias("has_pointer"),
        F.coalesce(F.col("_pv") == element, F.lit(False)).alias("pointer_current"))


# ------------------------------------------------------------------ reports

def hot_key_report(questions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most documents, their distinct versions and share."""
    total = questions.agg(F.count(F.lit(1))).scalar()
    groups = questions.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_docs"),
                                        F.count_distinct("version").alias("n_versions"))
    top = groups.orderBy(F.desc("n_docs"), F.asc_nulls_last(KEY)).limit(k)
    order = Window.orderBy(F.desc("n_docs"), F.asc_nulls_last(KEY))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), KEY, "n_docs",
                      "n_versions", (F.col("n_docs") / total).cast("double").alias("share"))


def near_copy_documents(questions: DataFrame) -> DataFrame:
    """Groups of documents of one key equal in every column but ``_id``.

    Each document is reduced to a SHA-256 digest of its other columns on the
    map side, so the shuffle carries only ``(key, digest, _id)``.
    """
    cols = [c for c in questions.columns if c != "_id"]
    digest = F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)
    d = questions.where(F.col(KEY).isNotNull()).select(KEY, digest.alias("_digest"), "_id")
    g = d.groupBy(KEY, "_digest").agg(F.min("_id").alias("keep_id"),
                                       F.array_sort(F.collect_list("_id")).alias("_ids"),
                                       F.count(F.lit(1)).alias("n"))
    return g.where(F.col("n") >= 2).select(
        KEY, "keep_id", F.array_remove("_ids", F.col("keep_id")).alias("copy_ids"), "n")


# ------------------------------------------------------------ copy & stamp

def promote_latest(questions: DataFrame, keys: DataFrame, target: DataFrame | None = None):
    """Replace each found key's rows in ``target`` with its latest document under a new ``_id``."""
    keys = keys.select(KEY).distinct()
    lq = latest_per_key(questions.select(KEY, "_id", "version").join(keys, KEY, "left_semi"), columns=["_id", "version"])
    result = keys.join(lq.select(KEY, F.col("_id").alias("source_id"), "version"), KEY, "left").select(
        KEY, F.when(F.col("source_id").isNotNull(), "promoted").otherwise("not found").alias("outcome"),
        "source_id", "version")
    inserted = (questions.join(lq.select("_id"), "_id", "left_semi").select(*questions.columns)
                .withColumn("_id", new_object_id(F.lit("active"), F.col("_id"))))
    if target is None:
        return result, inserted
    kept = target.join(lq.select(KEY), KEY, "left_anti")
    return result, kept.unionByName(inserted)


def recent_stamp(key: Column, seed: int, now_ms: int) -> Column:
    """A time in ``[now_ms - 86400000, now_ms]`` that depends only on key and seed."""
    h = F.conv(F.substring(F.sha2(F.concat_ws("|", key.cast("string"), F.lit(str(seed))), 256), 1, 15),
               16, 10).cast("bigint")
    return (F.lit(now_ms) - F.pmod(h, F.lit(86400001))).cast("bigint")


def refresh_recent_snapshot(questions: DataFrame, now_ms: int, seed: int,
                            lo: int | None = None, hi: int | None = None,
                            snapshot: DataFrame | None = None):
    """Stamp each key's latest document with a recent ``updatedAt`` and build expiring copies.

    Returns ``(result, new_questions, new_snapshot)``; the snapshot keeps one
    row per key.
    """
    docs = questions.where(F.col(KEY).isNotNull())
    if lo is not None:
        docs = docs.where(F.col(KEY) >= lo)
    if hi is not None:
        docs = docs.where(F.col(KEY) <= hi)
    lq = latest_per_key(docs.select(KEY, "_id", "version"), columns=["_id", "version"]).withColumn(
        "updatedAt", recent_stamp(F.col(KEY), seed, now_ms))
    result = lq.select(KEY, "_id", "version", "updatedAt",
                       F.timestamp_millis("updatedAt").alias("updatedAtTTL"))
    new_questions = apply_changes(questions, lq.select("_id", "updatedAt"))
    copies = (questions.drop("updatedAt").join(lq.select("_id", "updatedAt"), "_id").select(*questions.columns)
              .withColumn("updatedAtTTL", F.timestamp_millis("updatedAt")))
    if snapshot is None:
        return result, new_questions, copies
    kept = snapshot.join(copies.select(KEY), KEY, "left_anti")
    return result, new_questions, kept.unionByName(copies)


def expire_rows(df: DataFrame, now_ms: int, ttl_seconds: int = 86400, ts: str = "updatedAt") -> DataFrame:
    """Rows whose timestamp is NULL or newer than ``now_ms - ttl``."""
    return df.where(F.col(ts).isNull() | (F.col(ts) > F.lit(now_ms - ttl_seconds * 1000)))


def delete_key_range(pointers: DataFrame, lo: int | None = None, hi: int | None = None):
    """Delete list keys ``qbank.q.<id>`` with ``lo <= id <= hi``; active records survive.

    Returns ``(counts, new_pointers)``. Missing bounds default to the smallest
    and largest list id in the table.
    """
    tagged = pointers.withColumn("_pid", list_id())
    lo_c = F.lit(lo) if lo is not None else tagged.agg(F.min("_pid")).scalar()
    hi_c = F.lit(hi) if hi is not None else tagged.agg(F.max("_pid")).scalar()
    gone = F.coalesce(F.col("_pid").between(lo_c, hi_c), F.lit(False))
    counts = tagged.agg(
        F.count_distinct(F.when(gone, F.col("key"))).alias("deleted"),
        F.count_if(gone).alias("rows_removed"),
        F.count_if(~gone).alias("rows_left"))
    counts = counts.select((hi_c - lo_c + 1).cast("bigint").alias("processed"), "deleted",
                           "rows_removed", "rows_left")
    return counts, tagged.where(~gone).drop("_pid")


def list_id(key: str = "key") -> Column:
    """The id of a pointer list's key; NULL for other keys."""
    return F.when(F.col(key).rlike(LIST_KEY_PATTERN), F.substring_index(key, ".", -1).try_cast("bigint"))


def list_id_bounds(pointers: DataFrame) -> tuple[int | None, int | None]:
    """The smallest and largest list id."""
    return tuple(pointers.agg(F.min(list_id()), F.max(list_id())).first())


def delete_unfinished_ranges(pointers: DataFrame, lo: int, hi: int, size: int, finished: DataFrame | None = None,
                             stop_id: int | None = None):
    """Delete list keys range by range, leaving out ranges in ``finished``.

    Ids from ``lo`` to ``hi`` are cut into ranges of ``size``. With ``stop_id``, only ranges
    that end by then are done. Returns ``(ledger, new_pointers)``; the ledger has
    one row per range that held a key: its bounds, keys and rows removed.
    """
    pid = list_id()
    start = F.col("_pid") - F.pmod(F.col("_pid") - lo, F.lit(size))
    ranged = (pointers.withColumn("_pid", F.when(pid.between(lo, hi), pid)).withColumn("range_start", start)
              .withColumn("range_end", F.least(F.col("range_start") + size - 1, F.lit(hi))))
    due = F.col("range_start").isNotNull() & (F.col("range_end") <= (hi if stop_id is None else stop_id))
    if finished is not None:
        ranged = ranged.join(finished.select("range_start", F.lit(True).alias("_done")), "range_start", "left")
        due = due & F.col("_done").isNull()
    ledger = ranged.where(due).groupBy("range_start", "range_end").agg(
        F.count_distinct("key").alias("deleted"), F.count(F.lit(1)).alias("rows_removed"))
    return ledger, ranged.where(~due).select(*pointers.columns)


ACTIVE_RECORD = "questionId string, uniqueIdentifier string, version bigint"


def audit_active_records(questions: DataFrame, pointers: DataFrame) -> DataFrame:
    """Compare each cached active-version record with the key's latest question.

    One row per key that has a record or a question document. Verdicts:
    ``current`` (record version and question id equal the latest document's),
    ``stale`` (they differ), ``bad record`` (the record is not JSON with a
    version), ``no document`` (a record for a key without documents) and
    ``missing record`` (documents but no record). Copies of a record collapse;
    of two different records for one key the greatest text is taken.
    """
    records = (pointers.where(F.col("key").startswith(ACTIVE_PREFIX))
               .select(digits_to_long(F.substr("key", F.lit(len(ACTIVE_PREFIX) + 1))).alias(KEY),
                       "value")
               .where(F.col(KEY).isNotNull())
               .groupBy(KEY).agg(F.max("value").alias("value")))
    parsed = records.select(KEY, F.lit(True).alias("_rec"),
                            F.from_json("value", ACTIVE_RECORD).alias("r"))
    latest = latest_per_key(questions.select(KEY, "_id", "version", "questionId"),
                            columns=["version", "questionId"]).withColumn("_doc", F.lit(True))
    j = parsed.join(latest, KEY, "full")
    rv, lv = F.col("r.version"), F.col("version")
    verdict = (F.when(F.col("_rec").isNull(), F.lit("missing record"))
                .when(rv.isNull(), F.lit("bad record"))
                .when(F.col("_doc").isNull(), F.lit("no document"))
                .when(rv.eqNullSafe(lv) & F.col("r.questionId").eqNullSafe(F.col("questionId")),
                      F.lit("current"))
                .otherwise(F.lit("stale")))
    return j.select(F.col(KEY).alias("old_question_id"), rv.alias("record_version"),
                    lv.alias("latest_version"),
                    F.when(rv.isNotNull(), F.col("r.questionId")).alias("record_question_id"),
                    F.col("questionId").alias("latest_question_id"), verdict.alias("verdict"))
