"""Time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_year(c: Column | str) -> Column:
    """Calendar year of a wall-clock timestamp, as INT; NULL gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.year(col).cast("int")


def timestamp_text(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, plus ``.ffffff`` only when there are microseconds.

    This is how Python prints a ``datetime``, and so how a CSV written from
    database rows shows timestamps.
    """
    col = F.col(c) if isinstance(c, str) else c
    # the stored wall-clock value, whatever the session's time zone
    parts = F.split(col.cast("string"), r"\.")
    whole, fraction = parts[0], F.try_element_at(parts, F.lit(2))
    return F.when(fraction.isNull(), whole).otherwise(F.concat(whole, F.lit("."), F.rpad(fraction, 6, "0")))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one wall-clock time to another, whatever the session's time zone."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    parts = (("DAY", 86_400), ("HOUR", 3_600), ("MINUTE", 60), ("SECOND", 1))
    seconds = sum(F.extract(F.lit(unit), end - start).cast("decimal(18,6)") * size for unit, size in parts)
    return (seconds * 1_000_000).cast("bigint")
