"""Counts under entries and deletions that arrive in any order, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from concept_usage.streaming.changes import CHANGE_SCHEMA, change_counts, read_counts, start_change_stream
from tests.helpers import bag
from tests.test_streaming import forget_first_batch_commit

T0 = dt.datetime(2020, 5, 1)

ENTERED = [
    ("obs", 1, 5, 8, T0, 0),
    ("obs", 2, 5, None, T0, 0),
    ("obs", 3, None, None, None, 0),
    ("clinical_orders", 1, 5, None, T0, 0),  # the same id as an observation
]
DELETED = [("obs", 1, 5, 8, T0, 1), ("obs", 4, 6, None, T0, 1)]


def run(spark, folder: str, rows=None, part: int = 0) -> None:
    if rows is not None:
        spark.createDataFrame(rows, CHANGE_SCHEMA).write.parquet(f"{folder}/landing/slice-{part}")
    stream = spark.readStream.schema(CHANGE_SCHEMA).parquet(f"{folder}/landing/slice-*")
    start_change_stream(stream, f"{folder}/counts", f"{folder}/checkpoint").awaitTermination()


def counted(spark, folder: str):
    return bag(read_counts(spark, f"{folder}/counts").collect())


def test_deletions_take_rows_out_again(spark, scratch):
    run(spark, scratch, DELETED, 0)  # before their entries
    assert counted(spark, scratch) == bag([])
    run(spark, scratch, ENTERED + ENTERED[:2], 1)
    left = [("obs_concept", 5, 2020, 1), ("obs_concept", None, None, 1), ("order", 5, 2020, 1)]
    assert counted(spark, scratch) == bag(left)
    run(spark, scratch, ENTERED + DELETED + [("obs", 4, 6, None, T0, 0)], 2)  # nearly all of it known
    assert counted(spark, scratch) == bag(left)
    run(spark, scratch)  # a restart without news
    assert counted(spark, scratch) == bag(left)


def test_a_replayed_batch_changes_nothing(spark, scratch):
    run(spark, scratch, ENTERED, 0)
    before = counted(spark, scratch)
    forget_first_batch_commit(scratch)
    run(spark, scratch)
    assert counted(spark, scratch) == before


def test_a_new_checkpoint_needs_a_new_folder(spark, scratch):
    run(spark, scratch, ENTERED, 0)
    stream = spark.readStream.schema(CHANGE_SCHEMA).parquet(f"{scratch}/landing/slice-*")
    with pytest.raises(ValueError, match="new folder"):
        start_change_stream(stream, f"{scratch}/counts", f"{scratch}/other-checkpoint")


def test_change_counts_keep_groups_below_zero(spark):
    got = change_counts(spark.createDataFrame(DELETED, CHANGE_SCHEMA))
    assert bag(got.collect()) == bag([("obs_concept", 5, 2020, -1), ("obs_value", 8, 2020, -1), ("obs_concept", 6, 2020, -1)])
