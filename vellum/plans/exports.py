"""Files that other tools read: every export of a question bank, written by name.

Each export reads the stored tables under ``root`` and writes a new folder. Rows that
an upload parser rejects go to a quarantine folder beside the accepted ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vellum.plans import messages, search, uploads
from vellum.sinks.files import write_bulk_lines, write_ledger, write_outbox
from vellum.sinks.snapshots import write_json_lines, write_snapshot

LEDGER_HEADER = ["# failed ids", "# id,reason"]


def _parsed(rows: DataFrame, path: str) -> str:
    """Accepted rows under ``accepted`` and the others, with their reason, under ``quarantine``."""
    write_snapshot(rows.where("reason IS NULL").drop("reason"), f"{path}/accepted")
    write_snapshot(rows.where("reason IS NOT NULL"), f"{path}/quarantine")
    return path


EXPORTS: dict[str, Callable[[SparkSession, str, str], str]] = {
    "key_list": lambda spark, root, path: _parsed(uploads.read_key_list(spark, root), path),
    "taxonomy_mapping": lambda spark, root, path: write_json_lines(
        uploads.export_taxonomy_mapping(spark, root).orderBy("rank"), path),
    "failure_ledger": lambda spark, root, path: write_ledger(
        messages.write_failure_ledger(spark, root), path, LEDGER_HEADER),
    "change_messages": lambda spark, root, path: write_outbox(messages.build_change_messages(spark, root), path),
    "callback_requests": lambda spark, root, path: _parsed(messages.build_callback_requests(spark, root), path),
    "bulk_index_lines": lambda spark, root, path: write_bulk_lines(messages.write_bulk_index_lines(spark, root), path),
    "language_documents": lambda spark, root, path: write_snapshot(search.build_language_documents(spark, root), path),
}


def run_export(spark: SparkSession, root: str, out: str, name: str) -> str:
    """Write one of ``EXPORTS`` to ``<out>/<name>`` and return that path."""
    return EXPORTS[name](spark, root, f"{out}/{name}")
