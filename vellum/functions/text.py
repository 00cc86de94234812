"""Text helpers as native Column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, the en quad to hair space block, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Trim leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def is_blank(c) -> Column:
    """True when NULL or empty after trimming white space."""
    c = col_(c)
    return c.isNull() | (trim_ws(c) == F.lit(""))


def not_blank(c) -> Column:
    c = col_(c)
    return c.isNotNull() & (trim_ws(c) != F.lit(""))


def is_ascii_digits(c) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(col_(c).rlike("^[0-9]+$"), F.lit(False))


def digits_to_long(c) -> Column:
    """The text as bigint when it is all ASCII digits, else NULL."""
    c = col_(c)
    return F.when(is_ascii_digits(c), c.try_cast("bigint"))


def is_integer_text(c) -> Column:
    """An optionally signed run of ASCII digits that fits a bigint."""
    c = col_(c)
    return F.coalesce(c.rlike("^[+-]?[0-9]+$"), F.lit(False)) & c.try_cast("bigint").isNotNull()


def default_nulls(df, columns: list[str] | None = None):
    """NULL text becomes ``""`` and NULL numbers become 0 in the named (default: all
    top-level string and numeric) columns; other columns pass unchanged."""
    from pyspark.sql import types as T
    names = set(columns or df.columns)
    out = []
    for f in df.schema.fields:
        if f.name in names and isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(F.col(f.name), F.lit("")).alias(f.name))
        elif f.name in names and isinstance(f.dataType, T.NumericType):
            out.append(F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def filter_complete_rows(df, columns: list[str]):
    """Rows whose named columns are all non-NULL; empty strings pass."""
    return df.dropna(how="any", subset=columns)


def composite_key(parts, separator: str = "_") -> Column:
    """Parts joined by ``separator``, a NULL part read as ``""`` so positions hold."""
    return F.concat_ws(separator, *[F.coalesce(col_(p).cast("string"), F.lit("")) for p in parts])
