"""Physical plans: one pass over each fact table, pushed filters, no slow paths.

The fact tables are the only inputs that grow with clinical activity, so
the shape of the plans over them decides how the jobs scale.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from concept_usage import read_parquet_tables
from concept_usage.operators.timeliness import late_entry_lag_by_year
from concept_usage.operators.usage import distinct_patients_per_concept_year, usage_counts, used_concept_ids
from concept_usage.plans.prevalence import concept_dictionary, mapping_list, prevalence_report
from concept_usage.sources.parquet import read_parquet_table

# Plan nodes that must never appear: row-at-a-time or Arrow Python
# evaluation, and joins that pair every row with every row.
SLOW_NODES = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans_of(plan: str, table: str) -> list[str]:
    """The formatted detail blocks of the Parquet scans of ``table``."""
    blocks = re.split(r"\n(?=\(\d+\) )", plan)
    return [b for b in blocks if b.startswith("(") and "Scan parquet" in b and f"/{table}.parquet" in b]


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return read_parquet_tables(spark, sf0001)


def test_counts_read_each_fact_table_once(tables):
    plan = formatted_plan(usage_counts(tables.obs, tables.clinical_orders))
    assert len(scans_of(plan, "obs")) == 1
    assert len(scans_of(plan, "clinical_orders")) == 1


@pytest.mark.parametrize("table", ["obs", "clinical_orders"])
def test_live_filter_reaches_the_scan(tables, table):
    plan = formatted_plan(usage_counts(tables.obs, tables.clinical_orders))
    (scan,) = scans_of(plan, table)
    assert "EqualTo(voided,0)" in scan


def test_obs_scan_reads_only_the_needed_columns(tables):
    plan = formatted_plan(usage_counts(tables.obs, tables.clinical_orders))
    (scan,) = scans_of(plan, "obs")
    read_schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    columns = {field.split(":")[0] for field in read_schema.split(",")}
    assert columns == {"concept_id", "value_coded", "obs_datetime", "voided"}


def test_counts_aggregate_before_the_shuffle(tables):
    plan = formatted_plan(usage_counts(tables.obs, tables.clinical_orders))
    assert "partial_count(1)" in plan


def test_used_ids_read_obs_once(tables):
    plan = formatted_plan(used_concept_ids(tables.obs, tables.clinical_orders))
    assert len(scans_of(plan, "obs")) == 1
    assert len(scans_of(plan, "clinical_orders")) == 1


def test_dictionary_reads_each_fact_table_once(tables):
    plan = formatted_plan(concept_dictionary(tables))
    assert len(scans_of(plan, "obs")) == 1
    assert len(scans_of(plan, "clinical_orders")) == 1


def test_report_reads_staged_counts_not_facts(tables):
    plan = formatted_plan(prevalence_report(tables))
    assert scans_of(plan, "obs") == []
    assert scans_of(plan, "clinical_orders") == []


@pytest.mark.parametrize(
    "build",
    [
        lambda t: usage_counts(t.obs, t.clinical_orders),
        lambda t: concept_dictionary(t),
        lambda t: prevalence_report(t),
        lambda t: mapping_list(t),
    ],
    ids=["counts", "dictionary", "report", "mapping_list"],
)
def test_no_python_evaluation_or_pairing_joins(tables, build):
    plan = formatted_plan(build(tables))
    for node in SLOW_NODES:
        assert node not in plan


def test_distinct_patients_spread_hot_concepts_over_patients(spark, sf0001):
    obs = read_parquet_table(spark, sf0001, "obs", with_patient=True)
    orders = read_parquet_table(spark, sf0001, "clinical_orders", with_patient=True)
    plan = formatted_plan(distinct_patients_per_concept_year(obs, orders))
    assert len(scans_of(plan, "obs")) == 1
    assert "Expand" not in plan
    exchanges = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any("patient_id" in keys for keys in exchanges)
    assert any("patient_id" not in keys for keys in exchanges)


def test_entry_lag_reads_obs_once_and_shuffles_no_rows(spark, sf0001):
    plan = formatted_plan(late_entry_lag_by_year(read_parquet_table(spark, sf0001, "obs", with_entry_time=True)))
    assert len(scans_of(plan, "obs")) == 1
    assert "partial_count(1)" in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
