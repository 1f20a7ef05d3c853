"""Incremental refreshes of the stored counts, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from concept_usage import jobs
from concept_usage.streaming.upsert import add_new_rows, build_counts, read_counts

OBS = "concept_id bigint, value_coded bigint, obs_datetime timestamp_ntz, date_created timestamp_ntz, voided int"
ORDERS = "concept_id bigint, date_created timestamp_ntz, voided int"
SEEN = dt.datetime(2020, 5, 1)


def hour(h: int) -> dt.datetime:
    return dt.datetime(2024, 3, 10, h)


def facts(spark, hours):
    """One observation of concept 1 per entry hour (None: unknown), and no orders."""
    rows = [(1, None, SEEN, None if h is None else hour(h), 0) for h in hours]
    return spark.createDataFrame(rows, OBS), spark.createDataFrame([], ORDERS)


def counted(spark, folder) -> int:
    return sum(r.n for r in read_counts(spark, folder).collect())


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_rows_that_arrive_between_refreshes_are_counted(spark, scratch, zone):
    folder = f"{scratch}/counts"
    assert build_counts(folder, *facts(spark, [0, 1, 2, None]), hour(2))
    assert counted(spark, folder) == 3
    assert add_new_rows(folder, *facts(spark, [0, 1, 2, None]), hour(2), hour(3))
    assert counted(spark, folder) == 4
    later = facts(spark, [0, 1, 2, 3, 4, 5, None, None])
    assert not add_new_rows(folder, *later, hour(2), hour(3))
    assert add_new_rows(folder, *later, hour(3), hour(6))
    assert counted(spark, folder) == 8


def test_a_rebuild_takes_a_new_folder_and_can_be_refreshed(spark, scratch):
    rows = facts(spark, range(9))
    build_counts(f"{scratch}/old", *rows, hour(4))
    add_new_rows(f"{scratch}/old", *rows, hour(4), hour(9))
    with pytest.raises(ValueError, match="new folder"):
        build_counts(f"{scratch}/old", *rows, hour(1))
    assert build_counts(f"{scratch}/new", *rows, hour(1))
    assert not build_counts(f"{scratch}/new", *rows, hour(1))
    assert add_new_rows(f"{scratch}/new", *rows, hour(1), hour(9))
    assert counted(spark, f"{scratch}/new") == 9


def test_a_refresh_must_follow_stored_counts(spark, scratch):
    rows = facts(spark, range(3))
    build_counts(f"{scratch}/counts", *rows, hour(1))
    with pytest.raises(ValueError, match="no counts up to"):
        add_new_rows(f"{scratch}/counts", *rows, hour(2), hour(3))


@pytest.mark.parametrize("with_orders", [False, True])
def test_refresh_without_observations(spark, scratch, with_orders):
    orders = [(1, 5, hour(1), 0), (2, 5, hour(3), 0)] if with_orders else []
    obs = "obs_id bigint, concept_id bigint, value_coded bigint, obs_datetime timestamp_ntz, date_created timestamp_ntz, voided int"
    spark.createDataFrame([], obs).write.parquet(f"{scratch}/obs.parquet")
    spark.createDataFrame(orders, f"order_id bigint, {ORDERS}").write.parquet(f"{scratch}/clinical_orders.parquet")
    got = [(r.event_type, r.concept_id, r.event_year, r.n) for r in jobs.usage_counts_upsert(spark, scratch).collect()]
    assert got == ([("order", 5, 2024, 2)] if with_orders else [])
