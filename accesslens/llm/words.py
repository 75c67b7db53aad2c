"""Blank-separated words of a text, in Spark SQL and in Python."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Maximal runs of anything but blanks (space and U+0009 to U+000D).
BLANK_SEPARATED = r"[^\x20\x09-\x0D]+"


def lower_ascii_words(text: str | None) -> list[bytes]:
    """The words as UTF-8 with A-Z lower-cased; other letters keep their case. None has no words."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def count_words(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(BLANK_SEPARATED)), F.lit(0)).cast("long")


def in_parts(texts: Iterable[str | None], characters: int = 2_000_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``characters`` or one longer text; one empty list if there are none."""
    part, n = [], 0
    for text in texts:
        part.append(text)
        n += len(text or "")
        if n >= characters:
            yield part
            part, n = [], 0
    yield part
