"""Streaming upkeep of the counts: arrivals in slices, restarts and a replayed batch.

The fact rows are the made-up edge-case site; they land as Parquet files in
two slices, as files would arrive at a site.
"""

from __future__ import annotations

import os

import pytest

from concept_usage.operators.report import count_sections
from concept_usage.operators.usage import usage_counts
from concept_usage.plans.prevalence import prevalence_report
from concept_usage.schema import REPORT_SCHEMA, table_schema
from concept_usage.streaming import usage_stream
from concept_usage.streaming.usage_stream import (
    COUNT_SCHEMA,
    fact_stream,
    start_report_stream,
    start_usage_counts_stream,
)
from concept_usage.streaming.versions import read_latest
from tests.edge_tables import OBS, ORDERS, edge_tables, numbered
from tests.helpers import bag


def land(spark, folder: str, table: str, rows, part: int) -> None:
    spark.createDataFrame(rows, table_schema(table)).write.parquet(f"{folder}/landing/{table}/slice-{part}")


def run_once(spark, folder: str, start=start_usage_counts_stream) -> None:
    query = start(
        fact_stream(spark, f"{folder}/landing/obs/slice-*", "obs"),
        fact_stream(spark, f"{folder}/landing/clinical_orders/slice-*", "clinical_orders"),
        f"{folder}/result",
        f"{folder}/checkpoint",
    )
    query.awaitTermination()


def forget_commit(folder: str, batch: int) -> None:
    """As if the driver stopped after the write but before the stream recorded the micro-batch."""
    os.remove(f"{folder}/checkpoint/commits/{batch}")
    if os.path.exists(f"{folder}/checkpoint/commits/.{batch}.crc"):
        os.remove(f"{folder}/checkpoint/commits/.{batch}.crc")


def forget_first_batch_commit(folder: str) -> None:
    forget_commit(folder, 0)


def test_counts_survive_restarts_and_a_replayed_batch(spark, scratch):
    obs, orders = numbered(OBS), numbered(ORDERS)
    half_obs, half_orders = len(obs) // 2, len(orders) // 2

    land(spark, scratch, "obs", obs[:half_obs], 0)
    land(spark, scratch, "clinical_orders", orders[:half_orders], 0)
    run_once(spark, scratch)
    first = bag(read_latest(spark, f"{scratch}/result", COUNT_SCHEMA).collect())

    # The restart replays batch 0, which must add nothing.
    forget_first_batch_commit(scratch)
    run_once(spark, scratch)
    assert bag(read_latest(spark, f"{scratch}/result", COUNT_SCHEMA).collect()) == first

    land(spark, scratch, "obs", obs[half_obs:], 1)
    land(spark, scratch, "clinical_orders", orders[half_orders:], 1)
    run_once(spark, scratch)
    run_once(spark, scratch)

    site = edge_tables(spark)
    want = count_sections(usage_counts(site.obs, site.clinical_orders)).collect()
    assert bag(count_sections(read_latest(spark, f"{scratch}/result", COUNT_SCHEMA)).collect()) == bag(want)


def test_a_later_batch_that_is_replayed_adds_nothing(spark, scratch):
    for part, rows in enumerate((numbered(OBS)[:3], numbered(OBS)[3:])):
        land(spark, scratch, "obs", rows, part)
        if part == 0:
            land(spark, scratch, "clinical_orders", numbered(ORDERS), part)
        run_once(spark, scratch)
    forget_commit(scratch, 1)
    run_once(spark, scratch)
    site = edge_tables(spark)
    want = bag(usage_counts(site.obs, site.clinical_orders).collect())
    assert bag(read_latest(spark, f"{scratch}/result", COUNT_SCHEMA).collect()) == want


def test_files_of_a_micro_batch_do_not_grow_with_the_shuffle_partitions(spark, scratch):
    land(spark, scratch, "obs", numbered(OBS), 0)
    land(spark, scratch, "clinical_orders", numbered(ORDERS), 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        run_once(spark, scratch)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    made = [name for top in ("checkpoint", "result") for _, _, names in os.walk(f"{scratch}/{top}") for name in names]
    assert len([name for name in made if not name.endswith(".crc")]) < 20


def test_unfinished_versions_are_not_read(spark, scratch):
    land(spark, scratch, "obs", numbered(OBS), 0)
    land(spark, scratch, "clinical_orders", numbered(ORDERS), 0)
    assert read_latest(spark, f"{scratch}/result", COUNT_SCHEMA).count() == 0
    run_once(spark, scratch)
    before = bag(read_latest(spark, f"{scratch}/result", COUNT_SCHEMA).collect())
    os.makedirs(f"{scratch}/result/batch-{9:020d}-stopped")
    assert bag(read_latest(spark, f"{scratch}/result", COUNT_SCHEMA).collect()) == before


def test_a_new_checkpoint_needs_a_new_folder(spark, scratch):
    land(spark, scratch, "obs", numbered(OBS), 0)
    land(spark, scratch, "clinical_orders", numbered(ORDERS), 0)
    run_once(spark, scratch)
    with pytest.raises(ValueError, match="new folder"):
        start_usage_counts_stream(
            fact_stream(spark, f"{scratch}/landing/obs/slice-*", "obs"),
            fact_stream(spark, f"{scratch}/landing/clinical_orders/slice-*", "clinical_orders"),
            f"{scratch}/result",
            f"{scratch}/other-checkpoint",
        )


def test_a_stream_removes_its_superseded_versions(spark, scratch, monkeypatch):
    monkeypatch.setattr(usage_stream, "KEPT_VERSIONS", 1)
    for part, rows in enumerate((numbered(OBS)[:3], numbered(OBS)[3:])):
        land(spark, scratch, "obs", rows, part)
    land(spark, scratch, "clinical_orders", numbered(ORDERS), 0)
    start_usage_counts_stream(
        fact_stream(spark, f"{scratch}/landing/obs/slice-*", "obs", max_files_per_trigger=1),
        fact_stream(spark, f"{scratch}/landing/clinical_orders/slice-*", "clinical_orders"),
        f"{scratch}/result",
        f"{scratch}/checkpoint",
    ).awaitTermination()
    assert len(os.listdir(f"{scratch}/result")) == 1
    site = edge_tables(spark)
    want = bag(usage_counts(site.obs, site.clinical_orders).collect())
    assert bag(read_latest(spark, f"{scratch}/result", COUNT_SCHEMA).collect()) == want


def test_report_stream_survives_a_replayed_batch(spark, scratch):
    obs, orders = numbered(OBS), numbered(ORDERS)
    site = edge_tables(spark)

    def start(obs_stream, orders_stream, folder, checkpoint):
        return start_report_stream(obs_stream, orders_stream, site, folder, checkpoint)

    land(spark, scratch, "obs", obs[:3], 0)
    land(spark, scratch, "clinical_orders", orders[:3], 0)
    run_once(spark, scratch, start)
    forget_first_batch_commit(scratch)
    run_once(spark, scratch, start)
    land(spark, scratch, "obs", obs[3:], 1)
    land(spark, scratch, "clinical_orders", orders[3:], 1)
    run_once(spark, scratch, start)

    got = read_latest(spark, f"{scratch}/result", REPORT_SCHEMA).collect()
    assert bag(got) == bag(prevalence_report(site).collect())
