"""Column expressions on words. A word is a longest run of characters other
than space, tab, line feed, vertical tab, form feed and carriage return."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for a null text."""
    return F.size(words(text)).cast("long")


def row_key(text: Column) -> Column:
    """A 64-bit digest that tells apart rows sharing an id but not a text."""
    return F.xxhash64(text)
