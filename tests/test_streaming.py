"""Streaming jobs against their batch counterparts, across restarts and arrival orders."""

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import _fill
from vellum.operators.edits import ingest_custom_tags
from vellum.operators.messages import build_change_messages
from vellum.plans.streams import run_change_messages, run_language_index, run_tag_requests
from vellum.schemas import QUESTION_DOCS, SOLUTION_DOCS, struct_type
from vellum.sources.tables import Tables
from vellum.streaming import changelog
from vellum.streaming.index import removed_ids


def write_parts(df, folder, part_col, parts):
    for i in parts:
        df.where(part_col == i).coalesce(1).write.parquet(os.path.join(folder, f"part={i:03d}"))
    return os.path.join(folder, "part=*", "*.parquet")


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def question(_id, key, version, question_id, *languages):
    return _filled({"_id": _id, "oldQuestionId": key, "version": version, "questionId": question_id,
                    "content": [{"language": n} for n in languages]})


def _filled(row):
    return _fill(row, struct_type(QUESTION_DOCS))


def arriving(spark, folder, *batches):
    """Write each batch of question rows as one file; they arrive in this order."""
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, struct_type(QUESTION_DOCS)).coalesce(1).write.parquet(f"{folder}/part={k:03d}")
    return f"{folder}/part=*/*.parquet"


def test_ids_that_another_key_holds_are_not_deleted(spark, tmp_out):
    # Keys 1 and 2 share the id "_1" until key 1 moves on; key 2 then moves on too.
    qs = arriving(spark, f"{tmp_out}/q", [question("a", 1, 1, "", 1), question("b", 2, 1, "", 1)],
                  [question("c", 1, 2, "q1", 1)], [question("d", 2, 2, "q2", 1)], [question("e", 2, 3, "q2", 1)])
    ss = f"{tmp_out}/s"
    spark.createDataFrame([], struct_type(SOLUTION_DOCS)).write.parquet(ss)
    deletes = run_language_index(spark, qs, ss, f"{tmp_out}/work", "qbank", snapshot_every=2).deletes()
    assert [(r.batch_id, r.old_question_id, r._id) for r in deletes.collect()] == [(2, 2, "_1")]


def test_removed_ids_read_the_old_index_once(spark, tmp_out):
    # Key 1 held "a" twice and "b", key 2 holds "b" too, and key 3 held "c" and has no rows now.
    old = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "b"), (3, "c"), (4, "d")],
                                "old_question_id bigint, _id string")
    for batch, written in ((changelog.EMPTY_BATCH, old.limit(0)), (0, old)):
        changelog.write_batch(written, tmp_out, "docs", batch)
        changelog.write_batch(written.select("old_question_id").distinct(), tmp_out, "keys", batch)
    before = changelog.fold(spark, tmp_out, "docs", "keys", "old_question_id", 0, None)
    updated = spark.createDataFrame([(1,), (3,), (4,), (5,)], "oldQuestionId bigint")
    docs = spark.createDataFrame([(4, "d"), (5, "e")], "old_question_id bigint, _id string")
    gone = removed_ids(before, updated, docs)
    found = gone.collect()
    assert sorted((r.old_question_id, r._id) for r in found) == [(1, "a"), (3, "c")]
    ran = gone._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("FileScan parquet [old_question_id") == 2, ran     # the rows and the keys of the index


def test_last_batch_is_found_by_its_files(spark, tmp_out):
    folder = f"{tmp_out}/batch_id=99/a log"     # a folder of that name further up doesn't count
    keys = spark.createDataFrame([(1,)], "old_question_id bigint")
    changelog.write_batch(keys.limit(0), folder, "keys", changelog.EMPTY_BATCH)
    assert changelog.last_batch(spark, folder, "keys") == changelog.EMPTY_BATCH
    changelog.write_batch(keys, folder, "keys", 2)
    changelog.write_batch(keys.limit(0), folder, "keys", 10)
    assert changelog.last_batch(spark, folder, "keys") == 10


def test_state_of_the_language_index_follows_the_cores(spark, tmp_out):
    qs, ss, work = arriving(spark, f"{tmp_out}/q", [question("a", 1, 1, "q1", 1)]), f"{tmp_out}/s", f"{tmp_out}/work"
    spark.createDataFrame([], struct_type(SOLUTION_DOCS)).write.parquet(ss)
    cores = spark.sparkContext.defaultParallelism
    assert state_partitions(spark, lambda: run_language_index(spark, qs, ss, work), work) == 2 * cores


def test_no_message_when_the_latest_document_stays(spark, tmp_out):
    qs = arriving(spark, f"{tmp_out}/q", [question("b", 1, 5, "q1", 1), question("x", 2, 1, "q2", 1)],
                  [question("a", 1, 4, "q1", 1)], [question("y", 2, 2, "q2", 1)], [question("z", 2, 1, "q2", 1)])
    run_change_messages(spark, qs, f"{tmp_out}/work", "c", "question", snapshot_every=2)
    sent = spark.read.parquet(f"{tmp_out}/work/messages/outbox").where("batch_id >= 0").collect()
    assert sorted((r.batch_id, r.key) for r in sent) == [(0, "q1_1"), (0, "q2_1"), (2, "q2_1")]


def state_partitions(spark, run, work):
    """How many partitions of state a job has in a session that asks for 64."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        run()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    return sum(name.isdigit() for name in os.listdir(f"{work}/checkpoint/state/0"))


def test_state_of_change_messages_follows_the_cores(spark, tmp_out):
    qs = arriving(spark, f"{tmp_out}/q", [question("a", 1, 1, "q1", 1)])
    work, cores = f"{tmp_out}/work", spark.sparkContext.defaultParallelism
    assert state_partitions(spark, lambda: run_change_messages(spark, qs, work), work) == 2 * cores
    chosen = f"{tmp_out}/chosen"
    assert state_partitions(spark, lambda: run_change_messages(spark, qs, chosen, state_partitions=3), chosen) == 3


def test_change_messages_stream_matches_batch(spark, tmp_out):
    t = Tables(spark, data_dir("sf0.001"))
    part = F.pmod(F.xxhash64("_id"), F.lit(3))
    qs = write_parts(t.question_docs, f"{tmp_out}/q", part, [2])
    run_change_messages(spark, qs, f"{tmp_out}/work", "c", "question", snapshot_every=2)
    write_parts(t.question_docs, f"{tmp_out}/q", part, [0, 1])
    job = run_change_messages(spark, qs, f"{tmp_out}/work", "c", "question", snapshot_every=2)
    assert os.path.isdir(f"{tmp_out}/work/messages/messages_snapshot/batch_id=1")
    cols = ["oldQuestionId", "content_position", "uniqueIdentifier", "operationType"]
    expected = build_change_messages(t.question_docs, "c", "question", "UPSERT", 0)
    got = job.messages()
    assert rows(got, cols) == rows(expected, cols)
    assert got.where(F.col("operationTimestamp") <= 0).count() == 0


def test_tag_requests_late_file_revises_success(spark, tmp_out):
    questions = spark.createDataFrame(
        [("a", 1, None), ("b", 1, [("x", "yes", "boolean")]), ("c", 2, None)],
        "_id string, oldQuestionId bigint, customTags array<struct<tag_name:string,value:string,tag_type:string>>")
    reqs = spark.createDataFrame(
        [(10, "f2", "1", "x"), (11, "f2", "1", "y"), (12, "f2", "9", "y"), (13, "f2", "1.0", "y"),
         (1, "f1", " 1 ", "y"), (2, "f1", "2", "nan"), (3, "f1", "2", "z")],
        "input_pos bigint, file_name string, old_question_id string, custom_tag_name string")
    reqs = reqs.select("input_pos", "file_name", "old_question_id", "custom_tag_name",
                       F.lit(None).cast("string").alias("v_tag"), F.lit(None).cast("string").alias("v_tag2"))
    part = F.when(F.col("file_name") == "f2", 0).otherwise(1)   # f2 arrives first
    path = write_parts(reqs, f"{tmp_out}/r", part, [0])
    early = run_tag_requests(spark, questions, path, f"{tmp_out}/work")
    assert {r.input_pos: r.outcome for r in early.outcomes().collect()}[11] == "success"
    write_parts(reqs, f"{tmp_out}/r", part, [1])
    job = run_tag_requests(spark, questions, path, f"{tmp_out}/work")
    expected, tagged = ingest_custom_tags(questions, reqs)
    cols = ["input_pos", "old_question_id", "custom_tag_name", "outcome", "docs_changed"]
    assert rows(job.outcomes(), cols) == rows(expected, cols)
    assert {r.input_pos: r.outcome for r in job.outcomes().collect()}[11] == "already exists"
    assert rows(job.tagged_questions(), ["_id", "customTags"]) == rows(tagged, ["_id", "customTags"])
    assert sorted(r.input_pos for r in job.quarantine().collect()) == [2, 13]


def test_tag_requests_stream_matches_batch_on_tables(spark, tmp_out):
    t = Tables(spark, data_dir("sf0.001"))
    part = F.pmod(F.xxhash64("file_name"), F.lit(5))
    path = write_parts(t.tag_requests, f"{tmp_out}/r", part, [2, 0, 4])
    run_tag_requests(spark, t.question_docs, path, f"{tmp_out}/work", compact_every=2)
    write_parts(t.tag_requests, f"{tmp_out}/r", part, [1, 3])
    job = run_tag_requests(spark, t.question_docs, path, f"{tmp_out}/work", compact_every=2)
    for name in ("pairs_latest", "outcomes_latest"):
        assert {"batch_id=1", "batch_id=3"} <= set(os.listdir(f"{tmp_out}/work/tags/{name}"))
    expected, tagged = ingest_custom_tags(t.question_docs, t.tag_requests)
    cols = ["input_pos", "outcome", "docs_changed"]
    assert rows(job.outcomes(), cols) == rows(expected, cols)
    assert rows(job.tagged_questions(), ["_id", "customTags"]) == rows(tagged, ["_id", "customTags"])
