"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_CLASS = r"[^\x20\x09-\x0D]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    Written inline, a value used inside a lambda would be computed again for every element.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null."""
    parts = F.split(F.coalesce(text, F.lit("")), f"{SPACE_CLASS}+", -1)
    return F.filter(parts, lambda w: w != "")


def array_sum(values: Column) -> Column:
    """Sum of an array of longs (0 when empty)."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)
