"""Streaming jobs run to completion over the files present in their source folders.

Each job reads its inputs as file streams (``maxFilesPerTrigger`` files per
micro-batch), keeps its own checkpoint and logs under ``work_root``, and runs
with an available-now trigger: it processes what has arrived and stops. Run
again with the same ``work_root`` after more files arrive and it resumes from
its checkpoint. On a cluster ``work_root`` must be on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum.plans.messages import DEFAULT_CLIENT_ID, DEFAULT_ENTITY_TYPE, DEFAULT_OPERATION
from vellum.plans.search import DEFAULT_SOURCE_ROOT
from vellum.schemas import QUESTION_DOCS, SOLUTION_DOCS, TAG_REQUESTS
from vellum.streaming.index import ChangeMessageStream, LanguageIndexStream, table_stream
from vellum.streaming.tags import TagRequestStream

STREAM_MESSAGE_COLUMNS = ["oldQuestionId", "content_position", "uniqueIdentifier", "operationType",
                          "operationTimestamp", "messageSentAt"]


def run_language_index(spark: SparkSession, questions_path: str, solutions_path: str,
                       work_root: str, source_root: str = DEFAULT_SOURCE_ROOT,
                       files_per_trigger: int = 1, snapshot_every: int = 20,
                       state_partitions: int | None = None) -> LanguageIndexStream:
    """Bring the language index under ``work_root`` up to date with the arrived files."""
    job = LanguageIndexStream(spark, f"{work_root}/index", source_root, snapshot_every, state_partitions)
    query = job.start(table_stream(spark, questions_path, QUESTION_DOCS, files_per_trigger),
                      table_stream(spark, solutions_path, SOLUTION_DOCS, files_per_trigger),
                      f"{work_root}/checkpoint")
    query.awaitTermination()
    return job


def run_change_messages(spark: SparkSession, questions_path: str, work_root: str,
                        client_id: str = DEFAULT_CLIENT_ID, entity_type: str = DEFAULT_ENTITY_TYPE,
                        operation: str = DEFAULT_OPERATION,
                        files_per_trigger: int = 1, snapshot_every: int = 20,
                        state_partitions: int | None = None) -> ChangeMessageStream:
    """Emit change messages for every key whose latest document changed in the arrived files."""
    job = ChangeMessageStream(spark, f"{work_root}/messages", client_id, entity_type, operation,
                              snapshot_every=snapshot_every, state_partitions=state_partitions)
    query = job.start(table_stream(spark, questions_path, QUESTION_DOCS, files_per_trigger),
                      f"{work_root}/checkpoint")
    query.awaitTermination()
    return job


def run_tag_requests(spark: SparkSession, questions: DataFrame, requests_path: str, work_root: str,
                     files_per_trigger: int = 1, **options) -> TagRequestStream:
    """Apply the custom tag request files that have arrived to ``questions``.

    ``options`` go to ``TagRequestStream`` (``compact_every``).
    """
    job = TagRequestStream(spark, questions, f"{work_root}/tags", **options)
    query = job.start(table_stream(spark, requests_path, TAG_REQUESTS, files_per_trigger),
                      f"{work_root}/checkpoint")
    query.awaitTermination()
    return job
