"""Properties of the counts and the report over random small sites.

Observations and orders are drawn at random (made up for the tests) against
the edge-case vocabulary, with NULL ids, NULL years, unknown ids and every
kind of ``voided`` flag.  The counts are checked against a brute-force count
in plain Python.
"""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from concept_usage.plans.prevalence import prevalence_report, usage_count_sections
from concept_usage.schema import CONCEPT, OBS_CONCEPT, OBS_VALUE, ORDER
from concept_usage.sources.tables import SourceTables
from tests.edge_tables import edge_tables
from tests.helpers import bag

concept_ids = st.one_of(st.none(), st.integers(1, 12), st.just(404))
years = st.one_of(st.none(), st.integers(2019, 2021))
flags = st.sampled_from([0, 0, 0, 1, None])
obs_rows = st.lists(st.tuples(concept_ids, concept_ids, years, flags), max_size=25)
order_rows = st.lists(st.tuples(concept_ids, years, flags), max_size=15)

FEW = settings(max_examples=10, deadline=None)


def at(year):
    return None if year is None else dt.datetime(year, 6, 1, 12, 0, 0)


def site(spark, obs, orders, partitions: int = 1) -> SourceTables:
    tables = edge_tables(
        spark,
        obs=[(q, a, at(y), v) for q, a, y, v in obs],
        orders=[(c, at(y), v) for c, y, v in orders],
    )
    frames = dict(tables.items())
    frames["obs"] = frames["obs"].repartition(partitions)
    frames["clinical_orders"] = frames["clinical_orders"].repartition(partitions)
    return SourceTables(**frames)


def brute_force_counts(obs, orders) -> collections.Counter:
    counts = collections.Counter()
    for question, answer, year, voided in obs:
        if voided == 0:
            counts[(OBS_CONCEPT, question, year)] += 1
            if answer is not None:
                counts[(OBS_VALUE, answer, year)] += 1
    for concept_id, year, voided in orders:
        if voided == 0:
            counts[(ORDER, concept_id, year)] += 1
    return counts


@FEW
@given(obs=obs_rows, orders=order_rows, partitions=st.integers(1, 4))
def test_count_sections_equal_brute_force(spark, obs, orders, partitions):
    sections = usage_count_sections(site(spark, obs, orders, partitions)).collect()
    got = collections.Counter()
    for row in sections:
        got[(row.event_type, row.concept_id, row.event_year)] += row.n
    assert len(sections) == len(got)
    assert got == brute_force_counts(obs, orders)


@FEW
@given(obs=obs_rows, orders=order_rows, extra_obs=obs_rows, extra_orders=order_rows)
def test_deleted_rows_change_nothing(spark, obs, orders, extra_obs, extra_orders):
    deleted_obs = [(q, a, y, 1) for q, a, y, _ in extra_obs]
    deleted_orders = [(c, y, 1) for c, y, _ in extra_orders]
    plain = prevalence_report(site(spark, obs, orders)).collect()
    padded = prevalence_report(site(spark, obs + deleted_obs, orders + deleted_orders, 3)).collect()
    assert bag(padded) == bag(plain)


@FEW
@given(obs=obs_rows, orders=order_rows)
def test_every_dictionary_row_has_counts(spark, obs, orders):
    report = prevalence_report(site(spark, obs, orders)).collect()
    described = {r.concept_id for r in report if r.event_type == CONCEPT}
    counted = {r.concept_id for r in report if r.event_type != CONCEPT}
    assert None not in described
    assert described <= counted
