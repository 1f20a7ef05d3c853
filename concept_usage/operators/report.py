"""Projection of sections onto the ten report columns, and their stacking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concept_usage.schema import REPORT_COLUMNS


def report_layout(df: DataFrame, event_type: str | None = None) -> DataFrame:
    """Project ``df`` onto the ten report columns in order.

    Columns that ``df`` lacks become typed NULLs; with ``event_type`` the
    tag column is that constant.
    """
    present = set(df.columns)
    cols = []
    for name, kind in REPORT_COLUMNS:
        if name == "event_type" and event_type is not None:
            cols.append(F.lit(event_type).alias(name))
        elif name in present:
            cols.append(F.col(name).cast(kind).alias(name))
        else:
            cols.append(F.lit(None).cast(kind).alias(name))
    return df.select(*cols)


def count_sections(counts: DataFrame) -> DataFrame:
    """Usage counts (event_type, concept_id, event_year, n) in report layout."""
    return report_layout(counts)


def stack_sections(*sections: DataFrame) -> DataFrame:
    """UNION ALL of sections that are already in report layout."""
    return reduce(lambda a, b: a.unionByName(b), sections)
