"""Every job against its plain SQL statement, run by DuckDB on the same snapshot."""

from __future__ import annotations

import pytest

from concept_usage import jobs
from concept_usage.reference_sql import statement, statement_names
from tests.helpers import bag, duckdb_over

# Statements that are not one job's result on their own.
HELPERS = {"report_as_csv_text"}
JOB_STATEMENTS = [n for n in statement_names() if n not in HELPERS]

EXPORTS = [
    "concept_prevalence_export",
    "concept_prevalence_export_excel",
    "concept_prevalence_export_excel_tab",
    "concept_prevalence_export_latin1",
    "concept_prevalence_export_directory",
]


@pytest.mark.parametrize("name", EXPORTS)
def test_export_reads_back_as_report_text(spark, sf0001, name):
    got = bag(getattr(jobs, name)(spark, sf0001).collect())
    want = bag(duckdb_over(sf0001).execute(statement("report_as_csv_text")).fetchall())
    assert got == want


def test_approx_distinct_within_five_percent(spark, odd):
    sql = """
    WITH uses AS (
      SELECT 'obs_concept' AS event_type, concept_id, CAST(year(obs_datetime) AS INTEGER) AS event_year FROM obs WHERE voided = 0
      UNION ALL SELECT 'obs_value', value_coded, CAST(year(obs_datetime) AS INTEGER) FROM obs WHERE voided = 0 AND value_coded IS NOT NULL
      UNION ALL SELECT 'order', concept_id, CAST(year(date_created) AS INTEGER) FROM clinical_orders WHERE voided = 0)
    SELECT event_type, event_year, COUNT(DISTINCT concept_id) FROM uses GROUP BY 1, 2"""
    exact = {(t, y): n for t, y, n in duckdb_over(odd).execute(sql).fetchall()}
    got = {(r.event_type, r.event_year): r.distinct_concepts for r in jobs.approx_used_concepts_per_year(spark, odd).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key
