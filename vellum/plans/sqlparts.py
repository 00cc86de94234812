"""Snippets for the DuckDB reference SQL that tests compare the jobs with.

The reference SQL is written independently of the Spark code: windows with
``row_number`` where the jobs use aggregates, list lambdas where the jobs use
higher-order functions.
"""

from __future__ import annotations

# Characters of the Unicode White_Space property, as an RE2 class.
_WS = r"[\s\v\x{85}\p{Z}]"


def trim(x: str) -> str:
    """SQL trimming Unicode white space from both ends of ``x``."""
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def nonblank(x: str) -> str:
    return f"({x} IS NOT NULL AND {trim(x)} <> '')"


def latest_rank(key: str = "oldQuestionId", version: str = "version", tiebreak: str = "_id") -> str:
    return (f"row_number() OVER (PARTITION BY {key} ORDER BY {version} DESC NULLS LAST, "
            f"{tiebreak} DESC)")


def tag_value(tags: str, name: str) -> str:
    return f"coalesce(list_filter({tags}, lambda t: lower(t.name) = '{name.lower()}')[1].value, '')"


def tax_keys(tax: str, field: str) -> str:
    return (f"list_sort(list_distinct(list_transform(list_filter(coalesce({tax}, []), "
            f"lambda e: {nonblank('e.taxonomyId')} AND {nonblank('e.' + field)}), "
            f"lambda e: e.taxonomyId || '_' || e.{field})))::VARCHAR[]")


def pairs(arr: str, left: str, right: str) -> str:
    return (f"list_transform(list_filter(coalesce({arr}, []), "
            f"lambda e: {nonblank('e.' + left)} AND {nonblank('e.' + right)}), "
            f"lambda e: e.{left} || '|' || e.{right})::VARCHAR[]")


def null_if_empty(x: str) -> str:
    return f"CASE WHEN len({x}) = 0 THEN NULL ELSE {x} END"


def digits_to_long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


TAX_FIELDS = (("class_tax", "classId"), ("subject_tax", "subjectId"), ("topic_tax", "topicId"),
              ("sub_topic_tax", "subtopicId"), ("concept_tax", "conceptId"))
