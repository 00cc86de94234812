"""Column builders over tag arrays of question documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions.text import col_, not_blank


def empty_strings():
    return F.array().cast("array<string>")


def tag_value(tags, name: str) -> Column:
    """Value of the first ``{name, value}`` element whose name equals ``name`` ignoring case.

    Returns ``""`` when no element matches or the matching value is NULL.
    """
    wanted = F.lit(name.lower())
    hits = F.filter(col_(tags), lambda t: F.lower(t["name"]) == wanted)
    return F.coalesce(F.get(hits, 0)["value"], F.lit(""))


def tag_value_list(tags, name: str) -> Column:
    """``[value]`` for :func:`tag_value`, or ``[]`` when that value is ``""``."""
    v = tag_value(tags, name)
    return F.when(v == F.lit(""), empty_strings()).otherwise(F.array(v))


def format_pairs(array, left: str, right: str) -> Column:
    """``left|right`` strings for elements whose two parts are both non-blank.

    Parts are used untrimmed; order and duplicates are kept; NULL gives ``[]``.
    """
    kept = F.filter(F.coalesce(col_(array), F.array()),
                    lambda e: not_blank(e[left]) & not_blank(e[right]))
    return F.coalesce(
        F.transform(kept, lambda e: F.concat(e[left], F.lit("|"), e[right])),
        empty_strings())


def has_tag_named(tags, name_col) -> Column:
    """True when some ``tag_name`` equals ``name_col`` exactly (NULL-safe)."""
    return F.coalesce(F.exists(col_(tags), lambda t: t["tag_name"].eqNullSafe(name_col)),
                      F.lit(False))
