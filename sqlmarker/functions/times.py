"""Arithmetic on times without a zone.

Casting such times to instants would read them in the session's time zone, where a day
on which the clocks change has 23 or 25 hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, negative if ``end`` comes first."""
    part = lambda unit: F.extract(F.lit(unit), end - start)
    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")


def start_of_hour(time: Column) -> Column:
    """``time`` without its minutes and seconds."""
    part = lambda unit: F.extract(F.lit(unit), time)
    return time - F.make_dt_interval(F.lit(0), F.lit(0), part("MINUTE"), part("SECOND"))
