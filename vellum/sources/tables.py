"""Access to the stored tables of a question bank folder.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Reads are
lazy, so later projections and filters prune columns and push predicates
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "question_docs", "solution_docs", "legacy_questions", "legacy_content",
    "hashtag_defs", "hashtag_links", "custom_tag_links", "center_info",
    "section_info", "version_pointers", "tag_requests", "upload_lines",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table lazily."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Attribute access to the tables under one root: ``Tables(spark, root).question_docs``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
