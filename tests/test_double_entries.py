"""Double entries against a brute-force reading of the definition.

The rows are made up for the tests: runs of repeated content, NULL entry
times, NULL and empty text, and ties in entry time broken by row id.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from concept_usage.operators.double_entries import double_entries

SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("entered", T.TimestampNTZType()),
        T.StructField("concept_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("voided", T.IntegerType()),
    ]
)

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def brute_force(rows):
    def order(r):
        return (r[1] is not None, r[1] or T0, r[0])

    found, last = [], {}
    for row in sorted(rows, key=order):
        before = last.get(row[2:])
        if before:
            seconds = None if row[1] is None or before[1] is None else (row[1] - before[1]).total_seconds()
            found.append((row[0], before[0], seconds, row[4]))
        last[row[2:]] = row
    return sorted(found, key=lambda r: r[0])


def found(spark, rows):
    got = double_entries(spark.createDataFrame(rows, SCHEMA), "row_id", "entered").collect()
    return sorted(((r.row_id, r.previous_row_id, r.seconds_after, r.voided) for r in got), key=lambda r: r[0])


def test_repeats_with_other_rows_in_between(spark):
    rows = [
        (1, T0, 7, "same", 0),
        (2, T0 + dt.timedelta(seconds=1), 8, "other", 0),
        (3, T0 + dt.timedelta(seconds=2), 7, "same", 0),
        (4, None, 7, None, 0),
        (5, T0, 7, None, 0),
        (6, T0, 7, "", 0),
    ]
    assert found(spark, rows) == [(3, 1, 2.0, 0), (5, 4, None, 0)]


def test_content_times_that_differ_in_microseconds_are_not_repeats(spark):
    rows = [(i, T0, T0 + dt.timedelta(microseconds=us), 0) for i, us in enumerate((1, 2, 2))]
    df = spark.createDataFrame(rows, "row_id bigint, entered timestamp_ntz, seen timestamp_ntz, voided int")
    assert [(r.row_id, r.previous_row_id) for r in double_entries(df, "row_id", "entered").collect()] == [(2, 1)]


entered = st.one_of(st.none(), st.integers(0, 6).map(lambda s: T0 + dt.timedelta(seconds=s)))
content = st.tuples(st.sampled_from([1, 2]), st.sampled_from([None, "", "a"]), st.sampled_from([0, 1, None]))
rows_strategy = st.lists(st.tuples(entered, content), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None)
@given(drawn=rows_strategy)
def test_matches_brute_force(spark, drawn):
    rows = [(i + 1, when, *values) for i, (when, values) in enumerate(drawn)]
    assert found(spark, rows) == brute_force(rows)
