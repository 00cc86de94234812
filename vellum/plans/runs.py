"""End-to-end runs of the update jobs: every output a run leaves behind, written once.

Each run reads the stored tables under ``root`` and writes under ``out`` (a
new folder): rejected change rows with their reasons (quarantine), the
per-row outcomes as a CSV report, run counters, and, unless ``dry_run``, the
complete new snapshot of the changed table. Releases back up the arrays they
will change before anything else; their dry run writes the field-level
preview instead of a snapshot. Outcomes are checkpointed once, so the report
and the counters come from the same computed rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vellum.operators import edits
from vellum.plans.edits import RELEASE_FIELDS, release_mapping
from vellum.session import cut_lineage
from vellum.sinks.snapshots import write_csv_report, write_json_lines, write_snapshot
from vellum.sources.tables import Tables

KEY = "oldQuestionId"


def run_custom_tag_ingestion(spark: SparkSession, root: str, out: str, dry_run: bool = False) -> dict:
    """Add requested boolean custom tags; returns the written paths by name."""
    t = Tables(spark, root)
    checked = edits.tag_requests_checked(t.tag_requests)
    result, new_questions = edits.ingest_custom_tags(t.question_docs, t.tag_requests)
    result = cut_lineage(result)
    paths = {
        "quarantine": write_snapshot(checked.where(F.col("reason").isNotNull()).drop("_key"),
                                     f"{out}/quarantine"),
        "outcomes": write_csv_report(result, f"{out}/outcomes"),
        "counters": write_snapshot(edits.summarize_outcomes(result), f"{out}/counters"),
    }
    if not dry_run:
        paths["question_docs"] = write_snapshot(new_questions, f"{out}/question_docs")
    return paths


def run_taxonomy_release(spark: SparkSession, root: str, out: str, dry_run: bool = False) -> dict:
    """Back up, then upsert taxonomy, add tags and lock latest versions of the release keys."""
    t = Tables(spark, root)
    release = cut_lineage(release_mapping(t.upload_lines))
    paths = {"backup": write_json_lines(edits.backup_latest(t.question_docs, release.select(KEY)),
                                        f"{out}/backup")}
    result, new_questions = edits.apply_release(t.question_docs, release)
    result = cut_lineage(result)
    paths["outcomes"] = write_csv_report(result, f"{out}/outcomes")
    paths["counters"] = write_snapshot(edits.release_counters(release, result), f"{out}/counters")
    if dry_run:
        before = t.question_docs.join(release.select(KEY), KEY, "left_semi")
        _, after = edits.apply_release(before, release)
        paths["preview"] = write_snapshot(edits.preview_changes(before, after, RELEASE_FIELDS),
                                          f"{out}/preview")
    else:
        paths["question_docs"] = write_snapshot(new_questions, f"{out}/question_docs")
    return paths


def run_video_tag_upsert(spark: SparkSession, root: str, out: str, field: str = "vTag",
                         dry_run: bool = False) -> dict:
    """Set ``vTag`` (or ``vTag2``) on every solution version of the changed keys."""
    t = Tables(spark, root)
    source = "v_tag" if field == "vTag" else "v_tag2"
    changes, rejected = edits.video_changes(t.tag_requests, source, keep="last")
    result, new_solutions = edits.upsert_video_tag(t.solution_docs, changes, field)
    result = cut_lineage(result)
    counts = result.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_documents"))
    paths = {
        "quarantine": write_snapshot(rejected, f"{out}/quarantine"),
        "outcomes": write_snapshot(result, f"{out}/outcomes"),
        "counters": write_snapshot(counts, f"{out}/counters"),
    }
    if not dry_run:
        paths["solution_docs"] = write_snapshot(new_solutions, f"{out}/solution_docs")
    return paths
