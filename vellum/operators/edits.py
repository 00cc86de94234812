"""Edits of arrays inside documents, driven by change lists.

Change lists are reduced to one row per key (or per key and name) before they
meet the documents, and edits are expressed with higher-order functions on
the arrays, so each document row is rewritten in place inside one task.
Where several changes can land on the same document, the candidate rows are
regrouped by the unique ``_id``, which spreads evenly however hot a key is.
Every edit returns ``(result, new_table)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.tags import has_tag_named
from vellum.functions.text import digits_to_long, is_blank, trim_ws
from vellum.operators.skew import splittable
from vellum.operators.versions import dedupe_by_position, flag_latest, latest_per_key
from vellum.schemas import CUSTOM_TAG, TAXONOMY, VIDEO
from vellum.sinks.snapshots import apply_changes

KEY = "oldQuestionId"
REJECTED_VALUES = ("", "nan")


def _boolean_tag(name: Column) -> Column:
    return F.struct(name.alias("tag_name"), F.lit("yes").alias("value"),
                    F.lit("boolean").alias("tag_type"))


# --------------------------------------------------------------- custom tags

def tag_requests_checked(requests: DataFrame) -> DataFrame:
    """Custom tag request rows with their parsed key and a rejection reason."""
    rows = requests.where(F.col("custom_tag_name").isNotNull())
    oid = digits_to_long(trim_ws("old_question_id"))
    reason = (F.when(oid.isNull(), F.lit("id is not an integer"))
               .when(F.col("custom_tag_name").isin(*REJECTED_VALUES), F.lit("blank tag name")))
    return rows.select("input_pos", "old_question_id", "custom_tag_name",
                       oid.alias("_key"), reason.alias("reason"))


def ingest_custom_tags(questions: DataFrame, requests: DataFrame):
    """Append ``{name, yes, boolean}`` to every version lacking that tag name.

    Outcome per request row: ``rejected``, ``not found``, ``success`` (the
    first row of a key and name that changed a document) or ``already exists``.
    """
    checked = tag_requests_checked(requests)
    pairs = (checked.where(F.col("reason").isNull())
             .groupBy("_key", "custom_tag_name").agg(F.min("input_pos").alias("_first")))
    stats, new_questions = add_boolean_tags(questions, pairs)
    j = (checked.join(pairs, ["_key", "custom_tag_name"], "left")
                .join(stats.withColumnRenamed(KEY, "_key"), ["_key", "custom_tag_name"], "left"))
    success = (F.col("input_pos") == F.col("_first")) & (F.col("_changed") > 0)
    outcome = (F.when(F.col("reason").isNotNull(), "rejected")
                .when(F.col("_n_docs").isNull(), "not found")
                .when(success, "success").otherwise("already exists"))
    result = j.select("input_pos", "old_question_id", "custom_tag_name", outcome.alias("outcome"),
                      F.when(F.col("reason").isNull() & success, F.col("_changed"))
                      .otherwise(F.lit(0)).cast("bigint").alias("docs_changed"))
    return result, new_questions


def add_boolean_tags(questions: DataFrame, pairs: DataFrame):
    """Append the requested boolean tags to every version of their key lacking that name.

    ``pairs`` holds one row per ``(_key, custom_tag_name)`` with ``_first``, the
    request position that orders the tags appended to one document. Returns
    ``(stats, new_questions)``: per pair the key's document count ``_n_docs``
    and the number of documents changed ``_changed``; pairs whose key has no
    document are absent from ``stats``.
    """
    docs = questions.where(F.col(KEY).isNotNull()).select("_id", KEY, "customTags")
    wanted = splittable(pairs.select(F.col("_key").alias(KEY), "custom_tag_name", "_first"))
    cand = splittable(docs.join(wanted, KEY).withColumn(
        "_missing", ~has_tag_named("customTags", F.col("custom_tag_name"))))
    stats = cand.groupBy(KEY, "custom_tag_name").agg(
        F.count(F.lit(1)).alias("_n_docs"), F.count_if("_missing").alias("_changed"))
    added = (cand.where("_missing").groupBy("_id").agg(
        F.first("customTags").alias("customTags"),
        F.array_sort(F.collect_list(F.struct("_first", "custom_tag_name"))).alias("_new")))
    new_tags = added.select("_id", F.concat(
        F.coalesce("customTags", F.array().cast(f"array<{CUSTOM_TAG}>")),
        F.transform("_new", lambda x: _boolean_tag(x["custom_tag_name"]))).alias("customTags"))
    return stats, apply_changes(questions, new_tags)


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Rows and documents changed per outcome, a total row, and each outcome's share."""
    totals = outcomes.rollup("outcome").agg(
        F.grouping("outcome").alias("_total"), F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("docs_changed"), F.lit(0)).cast("bigint").alias("docs_changed"))
    return totals.select(F.when(F.col("_total") == 1, F.lit("total")).otherwise(F.col("outcome")).alias("outcome"),
                         "n_rows", "docs_changed",
                         (F.col("n_rows") / F.max("n_rows").over(Window.partitionBy())).alias("share"))


def remove_custom_tag(questions: DataFrame, name: str, keys: DataFrame | None = None):
    """Drop every ``customTags`` element whose ``tag_name`` is exactly ``name``."""
    docs = questions
    if keys is not None:
        docs = docs.join(keys.select(KEY).distinct(), KEY, "left_semi")
    hit = F.exists("customTags", lambda t: F.coalesce(t["tag_name"] == F.lit(name), F.lit(False)))
    carrying = docs.where(F.coalesce(hit, F.lit(False)))
    kept = F.filter("customTags", lambda t: ~F.coalesce(t["tag_name"] == F.lit(name), F.lit(False)))
    result = carrying.select("_id", KEY, (F.size("customTags") - F.size(kept)).cast("int").alias("n_removed"),
                             kept.alias("customTags"))
    return result, apply_changes(questions, result.select("_id", "customTags"))


def match_documents(questions: DataFrame, status_eq: int = 2, type_in=(1, 2, 3),
                    quality_ne: int = 2, tag_name: str = "pyq") -> DataFrame:
    """Documents matching equality, membership, not-equal and any-element conditions."""
    cond = ((F.col("status") == status_eq) & F.col("type").isin(*type_in) &
            ~F.col("questionQualityStatus").eqNullSafe(F.lit(quality_ne)) &
            F.coalesce(F.exists("customTags", lambda t: t["tag_name"] == F.lit(tag_name)), F.lit(False)))
    return questions.where(cond).select("_id", KEY)


# ------------------------------------------------------------------ taxonomy

def prune_taxonomy(questions: DataFrame, keys: DataFrame | None = None):
    """Keep taxonomy elements whose subject, topic and subtopic are all filled (untrimmed)."""
    docs = questions.where(F.col(KEY).isNotNull())
    if keys is not None:
        docs = docs.join(keys.select(KEY).distinct(), KEY, "left_semi")

    def filled(c: Column) -> Column:
        return c.isNotNull() & (c != F.lit(""))

    kept = F.filter(F.coalesce("taxonomyData", F.array().cast(f"array<{TAXONOMY}>")),
                    lambda e: e.isNotNull() & filled(e["subjectId"]) & filled(e["topicId"]) &
                    filled(e["subtopicId"]))
    result = docs.select(
        "_id", KEY, F.when(F.size(kept) > 0, kept).alias("taxonomyData"),
        (F.coalesce(F.size("taxonomyData"), F.lit(0)) - F.size(kept)).cast("int").alias("n_removed"))
    return result, apply_changes(questions, result.select("_id", "taxonomyData"))


def release_rows(mapping: DataFrame) -> DataFrame:
    """Parsed release lines keyed by legacy id, with the taxonomy element they carry."""
    element = F.struct(
        F.col("taxonomy_id").alias("taxonomyId"), F.col("class_id").alias("classId"),
        F.col("subject_id").alias("subjectId"), F.col("topic_id").alias("topicId"),
        F.col("subtopic_id").alias("subtopicId"), F.lit(None).cast("string").alias("supertopicId"),
        F.when(F.col("concept_id") != "", F.col("concept_id")).alias("conceptId"))
    keyed = mapping.select(digits_to_long("question_id").alias(KEY), "taxonomy_id", "tag",
                           element.alias("_element"), "file_name", "line_no")
    keyed = keyed.where(F.col(KEY).isNotNull())
    best = keyed.groupBy(KEY).agg(
        F.max_by(F.struct("taxonomy_id", "tag", "_element"), F.struct("file_name", "line_no")).alias("_w"))
    return best.select(KEY, "_w.taxonomy_id", "_w.tag", "_w._element")


def apply_release(questions: DataFrame, release: DataFrame):
    """Upsert the release taxonomy, add its tag and lock the latest version, for each key.

    Returns ``(result, new_questions)``.
    """
    docs = questions.join(splittable(release.select(KEY)), KEY, "left_semi").select(
        "_id", KEY, "version", "taxonomyData", "customTags", "questionQualityStatus")
    flagged = flag_latest(docs).join(splittable(release), KEY)
    tax = F.coalesce("taxonomyData", F.array().cast(f"array<{TAXONOMY}>"))
    matches = F.exists(tax, lambda e: e["taxonomyId"] == F.col("taxonomy_id"))
    matches = F.coalesce(matches, F.lit(False))
    new_tax = F.when(matches, F.transform(tax, lambda e: F.when(
        F.coalesce(e["taxonomyId"] == F.col("taxonomy_id"), F.lit(False)), F.col("_element")).otherwise(e))
    ).otherwise(F.concat(tax, F.array("_element")))
    tag_added = ~has_tag_named("customTags", F.col("tag")) & F.col("tag").isNotNull()
    new_tags = F.when(tag_added, F.concat(F.coalesce("customTags", F.array().cast(f"array<{CUSTOM_TAG}>")),
                                          F.array(_boolean_tag(F.col("tag"))))).otherwise(F.col("customTags"))
    quality = F.when(F.col("is_latest"), F.lit(2)).otherwise(F.col("questionQualityStatus")).cast("int")
    edited = flagged.select("_id", KEY, F.when(matches, "replaced").otherwise("appended").alias("tax_action"),
                            tag_added.alias("tag_added"), quality.alias("questionQualityStatus"),
                            new_tax.alias("taxonomyData"), new_tags.alias("customTags"), "is_latest")
    result = edited.select("_id", KEY, "tax_action", "tag_added", "questionQualityStatus", "is_latest")
    changes = edited.select("_id", "taxonomyData", "customTags", "questionQualityStatus")
    return result, apply_changes(questions, changes)


def release_counters(release: DataFrame, result: DataFrame) -> DataFrame:
    """Keys, found, not found, documents updated, tags added and locked, in one row."""
    found = result.select(KEY).distinct()
    keys = release.select(KEY).distinct()
    k = keys.join(found.withColumn("_found", F.lit(True)), KEY, "left")
    per_key = k.agg(F.count(F.lit(1)).alias("keys"), F.count_if(F.col("_found").isNotNull()).alias("found"))
    per_doc = result.agg(F.count(F.lit(1)).alias("documents_updated"),
                         F.count_if("tag_added").alias("tags_added"),
                         F.count_if("is_latest").alias("locked"))
    return per_key.select("keys", "found", (F.col("keys") - F.col("found")).alias("not_found")).join(per_doc)


def preview_changes(before: DataFrame, after: DataFrame, fields: list[str], key: str = "_id") -> DataFrame:
    """One row per (key, field) whose value differs NULL-safely, with JSON of both sides."""
    b = before.select(key, *[F.col(f).alias(f"_old_{f}") for f in fields])
    a = after.select(key, *[F.col(f).alias(f"_new_{f}") for f in fields])

    def row(f: str) -> Column:
        old, new = F.col(f"_old_{f}"), F.col(f"_new_{f}")
        return F.when(~old.eqNullSafe(new), F.struct(F.lit(f).alias("field"), _as_json(old).alias("old_value"),
                                                     _as_json(new).alias("new_value")))

    return b.join(a, key).select(key, F.inline(F.array_compact(F.array(*map(row, fields)))))


def _as_json(c: Column) -> Column:
    return F.to_json(F.struct(c.alias("v")))


def backup_latest(questions: DataFrame, keys: DataFrame) -> DataFrame:
    """For each listed key, the latest document's id, version and the arrays a release edits."""
    docs = questions.join(keys.select(KEY).distinct(), KEY, "left_semi")
    cols = ["_id", "questionId", "version", "customTags", "taxonomyData"]
    lq = latest_per_key(docs.select(KEY, *cols), columns=cols)
    return lq.select(KEY, "_id", "questionId", "version",
                     F.coalesce("customTags", F.array().cast(f"array<{CUSTOM_TAG}>")).alias("customTags"),
                     F.coalesce("taxonomyData", F.array().cast(f"array<{TAXONOMY}>")).alias("taxonomyData"))


# ----------------------------------------------------------------- video tags

VIDEO_FIELDS = (("vTag", "string"), ("vTag2", "string"), ("vTagType", "int"), ("language", "int"),
                ("videoPath", "string"))


def video_changes(requests: DataFrame, source_col: str, keep: str = "last"):
    """``(accepted, rejected)`` video tag changes; one accepted row per key.

    A row is rejected when its trimmed id is not all ASCII digits or its
    trimmed value is ``""`` or ``nan``.
    """
    rows = requests.where(F.col(source_col).isNotNull())
    oid = digits_to_long(trim_ws("old_question_id"))
    value = trim_ws(source_col)
    checked = rows.select("input_pos", "file_name", "old_question_id", oid.alias(KEY), value.alias("value"),
                          F.when(oid.isNull(), F.lit("id is not an integer"))
                          .when(value.isin(*REJECTED_VALUES), F.lit("blank value")).alias("reason"))
    ok = checked.where(F.col("reason").isNull())
    accepted = dedupe_by_position(ok, [KEY], "input_pos", keep).select(KEY, "value", "input_pos")
    return accepted, checked.where(F.col("reason").isNotNull())


def _video_element(field: str, value: Column) -> Column:
    return F.struct(*[(value if name == field else F.lit(None).cast(t)).alias(name) for name, t in VIDEO_FIELDS])


def _all_null(e: Column) -> Column:
    cond = e.isNull()
    empty = None
    for name, _ in VIDEO_FIELDS:
        empty = e[name].isNull() if empty is None else empty & e[name].isNull()
    return cond | empty


def upsert_video_tag(solutions: DataFrame, changes: DataFrame, field: str = "vTag"):
    """Set ``field`` on every solution version of each changed key by the five-case rule.

    1. the first element with the field set already holds the value: skipped;
    2. it holds another value: set it there only, updated;
    3. no element has the field and one is an empty object: fill the first, updated;
    4. the array is NULL or empty: one new element, added;
    5. otherwise append a new element, added.
    A key without documents gives one row with NULL ``_id``, outcome skipped.
    """
    out_col = "vtags" if field == "vTag" else "vtags2"
    docs = solutions.where(F.col(KEY).isNotNull()).select("_id", KEY, "videoSolutions")
    j = docs.join(changes.select(KEY, "value"), KEY)
    vids = F.coalesce("videoSolutions", F.array().cast(f"array<{VIDEO}>"))
    v = F.col("value")
    first_set = F.array_position(F.transform(vids, lambda e: e[field].isNotNull()), True)
    first_empty = F.array_position(F.transform(vids, _all_null), True)
    current = F.when(first_set > 0, F.element_at(vids, first_set.cast("int"))[field])

    def set_at(pos: Column) -> Column:
        return F.transform(vids, lambda e, i: F.when(
            i + 1 == pos, F.when(e.isNull(), _video_element(field, v)).otherwise(e.withField(field, v))
        ).otherwise(e))

    outcome = (F.when((first_set > 0) & (current == v), "skipped")
                .when(first_set > 0, "updated")
                .when(first_empty > 0, "updated")
                .otherwise("added"))
    new_vids = (F.when((first_set > 0) & (current == v), F.col("videoSolutions"))
                 .when(first_set > 0, set_at(first_set))
                 .when(first_empty > 0, set_at(first_empty))
                 .when(F.size(vids) == 0, F.array(_video_element(field, v)))
                 .otherwise(F.concat(vids, F.array(_video_element(field, v)))))
    edited = j.select("_id", KEY, outcome.alias("outcome"), new_vids.alias("videoSolutions"))
    per_doc = edited.select(KEY, "_id", "outcome",
                            F.transform(F.coalesce("videoSolutions", F.array().cast(f"array<{VIDEO}>")),
                                        lambda e: e[field]).alias(out_col))
    missing = changes.join(docs.select(KEY), KEY, "left_anti").select(
        KEY, F.lit(None).cast("string").alias("_id"), F.lit("skipped").alias("outcome"),
        F.lit(None).cast("array<string>").alias(out_col))
    result = per_doc.unionByName(missing)
    changed = edited.where(F.col("outcome") != "skipped").select("_id", "videoSolutions")
    return result, apply_changes(solutions, changed)


def fill_blank_legacy_vtag(legacy: DataFrame, changes: DataFrame):
    """Fill NULL or blank legacy ``vtag`` from the first change per key; report per key."""
    j = changes.select(F.col(KEY).alias("id"), "value").join(
        legacy.select("id", "vtag", "vtag_type", F.lit(True).alias("_found")), "id", "left")
    blank = is_blank(F.col("vtag"))
    outcome = F.when(F.col("_found").isNull(), "NOT_FOUND").when(blank, "ADDED").otherwise("SKIPPED")
    result = j.select("id", outcome.alias("outcome"),
                      F.when(F.col("_found").isNull(), F.lit(None).cast("string"))
                      .when(blank, F.col("value")).otherwise(F.col("vtag")).alias("vtag"),
                      F.when(F.col("_found").isNull(), F.lit(None).cast("string"))
                      .when(blank, F.lit("video")).otherwise(F.col("vtag_type")).alias("vtag_type"))
    added = result.where(F.col("outcome") == "ADDED").select("id", "vtag", "vtag_type")
    return result, apply_changes(legacy, added, key="id")


def touch_rows(content: DataFrame, keys: DataFrame):
    """Append one space to ``learning_objective`` of all rows of the listed keys (NULL stays NULL)."""
    k = keys.select(F.col(KEY).alias("qns_id")).distinct().withColumn("_hit", F.lit(True))
    j = content.join(k, "qns_id", "left")
    touched = F.when(F.col("_hit"), F.concat("learning_objective", F.lit(" "))).otherwise(F.col("learning_objective"))
    new = j.select(*[touched.alias(c) if c == "learning_objective" else F.col(c) for c in content.columns],
                   F.coalesce("_hit", F.lit(False)).alias("_hit"))
    result = new.where("_hit").select("qns_id", "language", "learning_objective")
    return result, new.drop("_hit")
