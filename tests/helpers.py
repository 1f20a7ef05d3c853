"""Comparison helpers for tests."""

from __future__ import annotations

import collections
import datetime
import math

import duckdb

from concept_usage.schema import CONTEXT_TABLES, TABLE_NAMES


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> collections.Counter:
    """Rows as a multiset of tuples, with floats rounded."""
    return collections.Counter(tuple(normal(v) for v in r) for r in rows)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the source tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in TABLE_NAMES + CONTEXT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
