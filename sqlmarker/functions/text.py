"""Column expressions for text matching in the way the homework database does it.

The homework database compares text case-insensitively: `city = 'Velmora'` also
matches 'VELMORA', but spaces and accents still count.  These helpers spell that
out with built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def equals_ignore_case(column: Column, value: str) -> Column:
    """column = value ignoring letter case; NULL never matches."""
    return F.lower(column) == F.lit(value.lower())


def in_ignore_case(column: Column, values: Iterable[str]) -> Column:
    """column IN values ignoring letter case; NULL gives unknown, as in SQL."""
    return F.lower(column).isin([v.lower() for v in values])


def not_in_ignore_case(column: Column, values: Iterable[str]) -> Column:
    """column NOT IN values ignoring letter case; NULL gives unknown and drops out."""
    return ~in_ignore_case(column, values)


def contains_ignore_case(column: Column, word: str) -> Column:
    """column LIKE '%word%' ignoring letter case; NULL drops out."""
    return column.ilike(f"%{word}%")
