"""Operators stay exact when one key holds a third of all rows."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.fixtures import frame, question_frame, solution_frame
from vellum import schemas
from vellum.operators import edits
from vellum.operators.versions import flag_latest, latest_per_key
from vellum.plans import updates
from vellum.schemas import CONTENT, TAXONOMY


def skewed_rows(n=30000, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = 7 if i % 3 == 0 else rnd.randint(1, 2000)
        version = None if rnd.random() < 0.05 else rnd.randint(1, 50)
        out.append((f"{i:024x}", key, version))
    return out


def test_latest_and_flags_with_a_hot_key(spark):
    data = skewed_rows()
    df = spark.createDataFrame(data, "_id string, oldQuestionId bigint, version bigint").repartition(16)
    best = {}
    for _id, k, v in data:
        rank = (v is not None, v or 0, _id)
        if k not in best or rank > best[k]:
            best[k] = rank
    got = {r.oldQuestionId: r._id for r in latest_per_key(df, columns=["_id", "version"]).collect()}
    assert got == {k: r[2] for k, r in best.items()}
    flagged = {r._id for r in flag_latest(df).where("is_latest").collect()}
    assert flagged == {r[2] for r in best.values()}


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture()
def skewed_tables(spark):
    """Documents of which one key holds a third, and a session that splits skewed joins early."""
    tags = "array<struct<tag_name:string,value:string,tag_type:string>>"
    docs = spark.createDataFrame(skewed_rows(), "_id string, oldQuestionId bigint, version bigint").select(
        "*", F.pmod(F.xxhash64("_id"), F.lit(4)).cast("int").alias("status"), F.lit(1).cast("long").alias("updatedAt"),
        F.lit(1).alias("questionQualityStatus"),
        F.array(F.struct(F.sha2("_id", 256).alias("tag_name"), F.lit("v").alias("value"), F.lit("t").alias("tag_type")))
        .cast(tags).alias("customTags"),
        F.from_json(F.lit('[{"language":1}]'), f"array<{CONTENT}>").alias("content"),
        F.lit(None).cast(f"array<{TAXONOMY}>").alias("taxonomyData")).repartition(16)
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield docs, docs.select("oldQuestionId").distinct()
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def tagged(docs, keys):
    return edits.add_boolean_tags(docs, keys.select(F.col("oldQuestionId").alias("_key"), F.lit("t").alias("custom_tag_name"),
                                                    F.lit(1).alias("_first")))[0]


def released(docs, keys):
    return edits.apply_release(docs, keys.select("oldQuestionId", F.lit("t").alias("taxonomy_id"), F.lit("g").alias("tag"),
                                                 F.lit(None).cast(TAXONOMY).alias("_element")))[0]


def tag_links(spark, n):
    """Hashtags of question 7, each with a description, and the tables that the backfill reads besides."""
    defs = spark.range(n).select("id", F.concat(F.lit("tag"), "id").alias("hashtag"), F.sha2(F.col("id").cast("string"), 256).alias("description"))
    return {"hashtag_defs": defs, "hashtag_links": defs.select(F.lit(7).cast("long").alias("question_id"), F.col("id").alias("hashtag")),
            "center_info": spark.createDataFrame([(1, "north")], "id long, name string"),
            "legacy_questions": frame(spark, schemas.LEGACY_QUESTIONS, [{"id": k} for k in range(1, 40)]),
            "legacy_content": frame(spark, schemas.LEGACY_CONTENT, [{"qns_id": 7, "language": 1}])}


def versions(spark, n):
    rows = spark.range(n).select(F.lpad(F.hex("id"), 24, "0").alias("_id"), F.lit(7).cast("long").alias("oldQuestionId"), "id")
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in question_frame(spark, []).schema if f.name not in ("_id", "oldQuestionId", "version", "questionId")]
    return rows.select("_id", "oldQuestionId", F.col("id").alias("version"), F.lit("q7").alias("questionId"), *empty)


def shuffled_bytes(plan) -> int:
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return shuffled_bytes(plan.executedPlan())
    if name.endswith("QueryStage"):
        return shuffled_bytes(plan.plan())
    children = plan.children()
    own = plan.metrics().apply("dataSize").value() if name == "Exchange" else 0
    return own + sum(shuffled_bytes(children.apply(k)) for k in range(children.size()))


def test_migrated_versions_share_the_room_of_their_hashtags(spark, tmp_out):
    t = tag_links(spark, 2000) | {
        "question_docs": versions(spark, 1000), "solution_docs": solution_frame(spark, []), "spark": spark,
        "version_pointers": spark.createDataFrame([], schemas.VERSION_POINTERS)}
    tables, latest = updates.migrated_tables(SimpleNamespace(**t), tmp_out, 1)
    sizes = tables["question_docs"].after.select(F.size("hashTags").alias("n")).groupBy("n").count().collect()
    assert [tuple(r) for r in sizes] == [(2000, 1000)]
    assert [(r.version, r.status, len(r.hashTags)) for r in latest.collect()] == [(999, 2, 2000)]
    assert sum(p.stat().st_size for p in Path(tmp_out, "question_docs.parquet").iterdir()) < 1_000_000
