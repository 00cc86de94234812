"""Word handling shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"

_GAP_BYTES = re.compile(GAP.encode())


def words(text: Column) -> Column:
    """The words of a text as an array; none for a text that is null or blank."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, GAP))


def word_runs(text: bytes, overlap: int, block: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in runs of about ``block`` bytes, so that a long text needs little memory.

    Each run begins with the last ``overlap`` words of the one before it, so
    every window of ``overlap + 1`` words lies whole in exactly one run.
    """
    start, tail = 0, []
    while start < len(text):
        gap = _GAP_BYTES.search(text, start + block)
        end = gap.start() if gap else len(text)
        run = tail + text[start:end].split()
        yield run
        start, tail = end, run[max(0, len(run) - overlap):]
