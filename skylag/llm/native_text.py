"""Column expressions over whole texts, evaluated by Spark itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_CLASS = r" \t\n\x0B\f\r"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: str | Column) -> Column:
    """Words of a text, split at ASCII white space; a null or blank text has none."""
    trimmed = F.btrim(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{BLANK_CLASS}]+"))


def word_count(text: str | Column) -> Column:
    """Number of words of a text as a long."""
    return F.size(words(text)).cast("long")
