"""Updates of stored tables: one runner for every job that changes a table.

A run reads the tables under ``root`` and writes under ``out``, a new folder: the
job's report, the number of rows it matched and modified per table, and, unless it
is a dry run, the complete new snapshot of each changed table. Run on its own
snapshots, a repair changes nothing more.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import backfill, edits, repair
from vellum.operators.search import build_language_documents
from vellum.operators.versions import latest_per_key
from vellum.plans.edits import DEFAULT_REMOVED_TAG
from vellum.plans.search import DEFAULT_SOURCE_ROOT
from vellum.plans.versions import DEFAULT_NOW_MS, DEFAULT_SEED, request_keys
from vellum.session import scratch_path
from vellum.sinks.snapshots import REPEATING, write_snapshot
from vellum.sources import uploads
from vellum.sources.tables import Tables, read_table

MIGRATED_COLUMNS = ["_id", "content_position", "old_question_id", "current_version_id", "status", "source",
                    "source_center", "language", "has_text_solution", "has_vtag", "has_bot_solution", "hashTags"]
RANGE_SIZE = 5000


@dataclass(frozen=True)
class Update:
    """``apply(tables, now_ms)`` gives the report and the new version of ``table``."""

    table: str
    apply: Callable[[Tables, int], tuple[DataFrame, DataFrame]]


def _listed(t: Tables) -> DataFrame:
    return uploads.listed_keys(t.upload_lines)


def _expired(t: Tables, now_ms: int) -> tuple[DataFrame, DataFrame]:
    kept = repair.expire_rows(t.question_docs, now_ms)
    return kept.select("_id", "updatedAt"), kept


def _backfilled(t: Tables) -> tuple[DataFrame, DataFrame]:
    return backfill.backfill_questions(t.question_docs, t.legacy_questions, t.center_info, t.hashtag_links,
                                       t.hashtag_defs, t.legacy_content)


UPDATES = {
    "demote_duplicate_active": Update("question_docs", lambda t, now: repair.demote_duplicate_active(t.question_docs)),
    "reset_active_version": Update("question_docs", lambda t, now: repair.reset_active_version(t.question_docs, now)),
    "lock_latest_version": Update(
        "question_docs", lambda t, now: repair.lock_latest(t.question_docs, request_keys(t.tag_requests))),
    "retire_active_status": Update("question_docs", lambda t, now: repair.retire_active(t.question_docs, _listed(t))),
    "clone_missing_solutions": Update(
        "solution_docs", lambda t, now: repair.clone_missing_solutions(t.question_docs, t.solution_docs, now)),
    "publish_version_pointers": Update(
        "version_pointers", lambda t, now: repair.publish_version_pointers(t.question_docs, t.version_pointers)),
    "refresh_recent_snapshot": Update(
        "question_docs", lambda t, now: repair.refresh_recent_snapshot(t.question_docs, now, DEFAULT_SEED)[:2]),
    "expire_snapshot_rows": Update("question_docs", _expired),
    "delete_cached_key_range": Update("version_pointers", lambda t, now: repair.delete_key_range(t.version_pointers)),
    "backfill_questions": Update("question_docs", lambda t, now: _backfilled(t)),
    "backfill_single_correct": Update(
        "question_docs", lambda t, now: backfill.backfill_single_correct(t.question_docs, t.legacy_questions)),
    "merge_content_by_language": Update(
        "question_docs", lambda t, now: backfill.merge_content_by_language(t.question_docs, t.legacy_content)),
    "backfill_solution_video_type": Update(
        "solution_docs", lambda t, now: backfill.backfill_solution_video_type(t.solution_docs, t.legacy_questions)),
    "prune_empty_taxonomy": Update("question_docs", lambda t, now: edits.prune_taxonomy(t.question_docs)),
    "remove_custom_tag": Update(
        "question_docs", lambda t, now: edits.remove_custom_tag(t.question_docs, DEFAULT_REMOVED_TAG)),
    "fill_blank_legacy_vtag": Update("legacy_questions", lambda t, now: edits.fill_blank_legacy_vtag(
        t.legacy_questions, edits.video_changes(t.tag_requests, "v_tag", keep="first")[0])),
    "touch_learning_objectives": Update("legacy_content", lambda t, now: edits.touch_rows(t.legacy_content, _listed(t))),
}


def change_counts(before: DataFrame, after: DataFrame, report: DataFrame) -> DataFrame:
    """``matched`` rows of the report, and rows ``added``, ``removed`` or ``modified`` between two snapshots.

    Rows are compared by a hash of all their columns. Tables without an ``_id`` have no
    modified rows: a changed row counts as one removed and one added.
    """
    key = "_id" if "_id" in before.columns else "_row"

    def hashed(df: DataFrame, name: str) -> DataFrame:
        row = F.xxhash64(*df.columns)
        counted = df.select(row.alias("_row"), *([key] if key == "_id" else []))
        return counted.groupBy(key).agg(F.count(F.lit(1)).alias(name), F.sum(F.col("_row").cast("decimal(38,0)")).alias(f"{name}_row"))

    both = hashed(before, "old").join(hashed(after, "new"), key, "full").select(
        F.coalesce("old", F.lit(0)).alias("old"), F.coalesce("new", F.lit(0)).alias("new"),
        (F.col("old_row") != F.col("new_row")).alias("differs"))
    counts = both.agg(F.coalesce(F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))), F.lit(0)).alias("added"),
                      F.coalesce(F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))), F.lit(0)).alias("removed"),
                      F.count_if(F.col("differs") & (F.col("old") == F.col("new"))).alias("modified"))
    return counts.select(F.lit(report.count()).cast("long").alias("matched"), "added", "removed", "modified")


def run_update(spark: SparkSession, root: str, out: str, name: str, now_ms: int = DEFAULT_NOW_MS,
               dry_run: bool = False) -> dict[str, str]:
    """Run one job of ``UPDATES``; returns the written paths by name."""
    update, tables = UPDATES[name], Tables(spark, root)
    report, after = update.apply(tables, now_ms)
    paths = {"report": write_snapshot(report, f"{out}/report")}
    if not dry_run:
        paths[update.table] = write_snapshot(after, f"{out}/{update.table}.parquet")
        after = spark.read.parquet(paths[update.table])
    counts = change_counts(getattr(tables, update.table), after, spark.read.parquet(paths["report"]))
    return paths | {"counts": write_snapshot(counts, f"{out}/counts")}


def run_version_repair(spark: SparkSession, root: str, out: str, now_ms: int = DEFAULT_NOW_MS) -> dict[str, str]:
    """Write the three repaired snapshots, each from those before it, and audit what was written.

    The audit is a CSV report with a folder per verdict.
    """
    t = Tables(spark, root)
    stored = lambda name, df: spark.read.parquet(write_snapshot(df, f"{out}/{name}.parquet"))
    questions = stored("question_docs", repair.reset_active_version(t.question_docs, now_ms)[1])
    solutions = stored("solution_docs", repair.clone_missing_solutions(questions, t.solution_docs, now_ms)[1])
    pointers = stored("version_pointers", repair.publish_version_pointers(questions, t.version_pointers)[1])
    audit = repair.audit_version_stores(questions, solutions, pointers)
    audit.write.mode("errorifexists").option("header", True).partitionBy("verdict").csv(f"{out}/audit")
    return {name: f"{out}/{name}" for name in ("question_docs.parquet", "solution_docs.parquet",
                                               "version_pointers.parquet", "audit")}


@dataclass(frozen=True)
class Migrated:
    """A migrated table as stored, and what tells the rows that its steps matched from the others."""

    after: DataFrame
    matched: DataFrame


def migrated_tables(t: Tables, out: str, now_ms: int) -> tuple[dict[str, Migrated], DataFrame]:
    """Write questions, solutions and pointers after the legacy backfill and the version repair.

    Also returns the latest version of each question. No step reads the legacy
    fields, so they are set last: with them, all versions of a question hold all its
    hashtags, which would be moved by every join after that.
    """
    def stored(name: str, after: DataFrame, folder: str = out, **options) -> DataFrame:
        return t.spark.read.parquet(write_snapshot(after, f"{folder}/{name}.parquet", **options))

    def filled(questions: DataFrame) -> tuple[DataFrame, DataFrame]:
        return backfill.backfill_questions(questions, t.legacy_questions, t.center_info, t.hashtag_links, t.hashtag_defs)

    _, questions = backfill.merge_content_by_language(t.question_docs, t.legacy_content)
    merged = backfill.merged_content(t.question_docs, t.legacy_content).where("matched")
    typed, solutions = backfill.backfill_solution_video_type(t.solution_docs, t.legacy_questions)
    reset, questions = repair.reset_active_version(questions, now_ms)
    questions = stored("repaired_questions", questions, scratch_path(t.spark, "migration"))
    cloned, solutions = repair.clone_missing_solutions(questions, solutions, now_ms)
    published, pointers = repair.publish_version_pointers(questions, t.version_pointers)
    rows, after = filled(questions)
    ids = lambda *rows: reduce(DataFrame.unionByName, [r.select("_id") for r in rows]).distinct()
    return {"question_docs": Migrated(stored("question_docs", after, options=REPEATING),
                                      ids(rows, merged, reset.where("changed"))),
            "solution_docs": Migrated(stored("solution_docs", solutions), ids(typed.where("matched"), cloned)),
            "version_pointers": Migrated(stored("version_pointers", pointers), published)
            }, filled(latest_per_key(questions).select(*questions.columns))[1]


def migrate_question_bank(spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS,
                          source_root: str = DEFAULT_SOURCE_ROOT) -> DataFrame:
    """Search documents rebuilt from the question bank as the whole migration leaves it."""
    tables, latest = migrated_tables(Tables(spark, root), scratch_path(spark, "migration"), now_ms)
    return build_language_documents(latest, tables["solution_docs"].after, source_root).select(*MIGRATED_COLUMNS)


def run_migration(spark: SparkSession, root: str, out: str, now_ms: int = DEFAULT_NOW_MS) -> dict[str, str]:
    """Write the migrated snapshots with change counts, and bulk index lines for the rebuilt documents."""
    from vellum.operators.messages import bulk_index_lines
    from vellum.plans.messages import DEFAULT_INDEX
    from vellum.sinks.files import write_bulk_lines
    t, paths = Tables(spark, root), {}
    tables, latest = migrated_tables(t, out, now_ms)
    for name, table in tables.items():
        paths[name] = f"{out}/{name}.parquet"
        counts = change_counts(getattr(t, name), table.after, table.matched)
        paths[f"{name}_counts"] = write_snapshot(counts, f"{out}/{name}_counts")
    docs = build_language_documents(latest, tables["solution_docs"].after, DEFAULT_SOURCE_ROOT)
    paths["bulk"] = write_bulk_lines(bulk_index_lines(docs, DEFAULT_INDEX), f"{out}/bulk")
    return paths


def run_key_deletion(spark: SparkSession, pointers: DataFrame, out: str, lo: int, hi: int, size: int = RANGE_SIZE,
                     finished: DataFrame | None = None, stop_id: int | None = None,
                     dry_run: bool = False) -> tuple[DataFrame, DataFrame]:
    """Delete cached pointer lists range by range, as far as ``stop_id``; returns ledger and pointers as written.

    Given the ledger of a stopped run as ``finished``, it does only what is left. The
    ledger is written last, so a run that broke off before is simply done again. A
    dry run writes nothing; its ledger says what would be deleted, and the pointers are as before.
    """
    ledger, left = repair.delete_unfinished_ranges(pointers, lo, hi, size, finished, stop_id)
    if dry_run:
        return ledger, pointers
    write_snapshot(left, f"{out}/version_pointers.parquet")
    write_snapshot(ledger, f"{out}/ledger")
    return spark.read.parquet(f"{out}/ledger"), spark.read.parquet(f"{out}/version_pointers.parquet")


def resume_cached_key_deletion(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None,
                               size: int = RANGE_SIZE, stop_id: int | None = None) -> DataFrame:
    """Delete all cached pointer lists in two runs, the second resuming where the first was stopped."""
    pointers, out = read_table(spark, root, "version_pointers"), scratch_path(spark, "key-deletion")
    least, most = repair.list_id_bounds(pointers)
    lo, hi = (least or 0) if lo is None else lo, (most or 0) if hi is None else hi
    stop_id = (lo + hi) // 2 if stop_id is None else stop_id
    first, left = run_key_deletion(spark, pointers, f"{out}/run-1", lo, hi, size, stop_id=stop_id)
    second, _ = run_key_deletion(spark, left, f"{out}/run-2", lo, hi, size, finished=first)
    return first.withColumn("run", F.lit(1)).unionByName(second.withColumn("run", F.lit(2))).select(
        "range_start", "range_end", "run", "deleted", "rows_removed")
