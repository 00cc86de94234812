"""Text outputs that other tools read line by line: ledgers, bulk-index files and outboxes.

Each writer keeps the output distributed: rows are globally sorted where
order matters, so the part files, read in name order, give the lines in order;
nothing is gathered into one task or onto the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.operators.messages import bulk_text, message_json


def write_ledger(ledger: DataFrame, path: str, header: list[str], order: str = "rank",
                 line: str = "line") -> str:
    """Header lines, one blank line, then ``line`` of every row in ``order``, as text files."""
    spark = ledger.sparkSession
    head = spark.createDataFrame([(i - len(header) - 1, h) for i, h in enumerate(header + [""])],
                                 f"{order} bigint, {line} string")
    body = ledger.select(F.col(order).cast("bigint").alias(order), F.col(line))
    head.unionByName(body).orderBy(order).select(line).write.mode("errorifexists").text(path)
    return path


def write_bulk_lines(lines: DataFrame, path: str) -> str:
    """Bulk-index files: the action line then the body line of every document."""
    bulk_text(lines).write.mode("errorifexists").text(path)
    return path


def write_outbox(messages: DataFrame, path: str) -> str:
    """Queue messages as JSON lines of ``key`` and the message ``value`` text."""
    message_json(messages).write.mode("errorifexists").json(path)
    return path
