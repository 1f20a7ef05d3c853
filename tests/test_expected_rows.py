"""Counts, summaries and reviews on the hand-made edge-case site, with rows derived by hand.

The site is described in ``edge_tables``: NULL and unknown ids, deleted and
unflagged rows, missing classes, terms and sources, and repeated links.
"""

from __future__ import annotations

import datetime as dt

import pytest

from concept_usage.operators import analytics, dictionary, quality, timeliness, usage
from tests.edge_tables import T0, edge_tables
from tests.helpers import bag


@pytest.fixture(scope="module")
def site(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def counts(site):
    return usage.usage_counts(site.obs, site.clinical_orders)


@pytest.fixture(scope="module")
def used(site):
    return usage.used_concept_ids(site.obs, site.clinical_orders)


def links(site):
    return site.concept_reference_map, site.concept_reference_term, site.concept_reference_source


def test_question_answer_counts(site):
    want = [(1, 2, 2023, 1), (1, 2, 2024, 1), (5, 6, 2024, 1), (8, 7, 2024, 1)]
    assert bag(usage.question_answer_counts(site.obs).collect()) == bag(want)


def test_top_questions_keep_a_tie_at_the_last_rank(spark):
    rows = [(i, 2020, 100 - i) for i in range(9)] + [(50, 2020, 7), (51, 2020, 7), (52, 2020, 6), (1, None, 999), (None, 2021, 3)]
    got = analytics.top_question_concepts_per_year(spark.createDataFrame(rows, "concept_id bigint, event_year int, n bigint"))
    want = [(2020, i + 1, i, 100 - i) for i in range(9)] + [(2020, 10, 50, 7), (2020, 10, 51, 7), (2021, 1, None, 3)]
    assert bag(got.collect()) == bag(want)


def test_usage_totals_by_concept(counts):
    assert bag(analytics.usage_totals_by_concept(counts).collect()) == bag(
        [
            ("obs_concept", 1, 3, 2023, 2024, 2),
            ("obs_concept", 5, 1, 2024, 2024, 1),
            ("obs_concept", 8, 1, 2024, 2024, 1),
            ("obs_concept", 404, 1, None, None, 0),
            ("obs_value", 2, 2, 2023, 2024, 2),
            ("obs_value", 6, 1, 2024, 2024, 1),
            ("obs_value", 7, 1, 2024, 2024, 1),
            ("order", 3, 2, 2022, 2022, 1),
            ("order", 9, 1, 2023, 2023, 1),
            ("order", 11, 1, 2023, 2023, 1),
            ("order", None, 1, 2023, 2023, 1),
        ]
    )


def test_yearly_usage_by_class(site, counts):
    got = analytics.yearly_usage_by_class(counts, site.concept, site.concept_class)
    assert bag(got.collect()) == bag(
        [
            (1, "Question", "obs_concept", 2023, 1, 1),
            (1, "Question", "obs_concept", 2024, 3, 2),
            (99, None, "obs_concept", 2024, 1, 1),  # the class row is missing
            (None, None, "obs_concept", None, 1, 1),  # the concept is unknown
            (2, "Diagnosis", "obs_value", 2023, 1, 1),
            (2, "Diagnosis", "obs_value", 2024, 3, 3),
            (3, "Drug", "order", 2022, 2, 1),
            (1, "Question", "order", 2023, 2, 2),
            (None, None, "order", 2023, 1, 0),  # an order of no concept
        ]
    )


def test_yearly_usage_by_external_code(site, counts):
    ciel, beta, icd = (1, "CIEL", "100"), (2, "beta", "z"), (3, "ICD:10,WHO", "B50:0,x")
    none = (None, None, None)
    got = analytics.yearly_usage_by_external_code(counts, site.concept, *links(site))
    assert bag(got.collect()) == bag(
        [(*code, "obs_concept", year, 1, n) for code in (ciel, (1, "CIEL", "20"), beta) for year, n in ((2023, 1), (2024, 2))]
        + [(*none, "obs_concept", 2024, 2, 2), (*none, "obs_concept", None, 1, 1)]
        + [(*icd, "obs_value", 2023, 1, 1), (*icd, "obs_value", 2024, 1, 1)]
        + [(*ciel, "obs_value", 2024, 1, 1), (*beta, "obs_value", 2024, 1, 1)]
        + [(*none, "order", 2022, 1, 2), (*none, "order", 2023, 2, 3)]
    )


def test_retired_and_unused_concepts(site, counts, used):
    assert bag(quality.retired_concepts_in_use(site.concept, counts).collect()) == bag([(3, 0, 0, 2, 2022)])
    assert bag(quality.unused_concepts(site.concept, used).collect()) == bag([(4, 1, 0, T0), (10, 1, 0, T0)])


def test_used_concepts_without_a_code(site, used):
    got = quality.unmapped_used_concepts(site.concept, *links(site), used)
    assert bag(got.collect()) == bag([(3, 0), (5, 0), (8, 0), (9, 0), (11, 1)])


def test_multiple_english_names(site, used):
    got = quality.multiple_english_names(site.concept, site.concept_name, used)
    assert bag(got.collect()) == bag([(6, 1, 2), (7, 2, 2)])


def test_coverage_of_terminologies(site, used):
    got = analytics.reference_source_coverage(site.concept, *links(site), used)
    assert bag(got.collect()) == bag([(1, "CIEL", 2, 2 / 9), (2, "beta", 2, 2 / 9), (3, "ICD:10,WHO", 1, 1 / 9)])


def test_mappings_as_rows(site, used):
    got = analytics.used_concept_mappings_long(site.concept, *links(site), used)
    assert bag(got.collect()) == bag(
        [
            (1, 1, "CIEL", "100", 1),
            (1, 1, "CIEL", "20", 1),
            (1, 2, "beta", "z", 1),
            (2, 3, "ICD:10,WHO", "B50:0,x", 1),
            (6, 1, "CIEL", "100", 1),
            (7, 2, "beta", "z", 2),
        ]
    )


def test_mapping_links_keep_what_is_broken(site):
    unmapped = [(i, None, None, None, None) for i in (3, 4, 5, 8, 9, 10)]
    assert bag(dictionary.concept_mapping_links(site.concept, *links(site)).collect()) == bag(
        [
            (1, 1, "100", 1, "CIEL"),
            (1, 2, "z", 2, "beta"),
            (1, 4, "20", 1, "CIEL"),
            (1, 5, "lost", 99, None),
            (1, 6, None, 1, "CIEL"),
            (2, 3, "B50:0,x", 3, "ICD:10,WHO"),
            (6, 1, "100", 1, "CIEL"),
            (7, 2, "z", 2, "beta"),
            (7, 2, "z", 2, "beta"),
            (11, 99, None, None, None),
            *unmapped,
        ]
    )


def test_distinct_patients(spark):
    obs = spark.createDataFrame(
        [(1, 5, None, T0, 0), (1, 5, 6, T0, 0), (2, 5, 6, T0, 0), (3, 5, 6, T0, 1), (2, 5, None, None, 0)],
        "person_id bigint, concept_id bigint, value_coded bigint, obs_datetime timestamp_ntz, voided int",
    )
    orders = spark.createDataFrame(
        [(1, None, T0, 0), (1, None, T0, 0), (9, 5, T0, None)],
        "patient_id bigint, concept_id bigint, date_created timestamp_ntz, voided int",
    )
    assert bag(usage.distinct_patients_per_concept_year(obs, orders).collect()) == bag(
        [("obs_concept", 5, 2020, 3, 2), ("obs_concept", 5, None, 1, 1), ("obs_value", 6, 2020, 2, 2), ("order", None, 2020, 2, 1)]
    )


def test_entry_lag(spark):
    seen = dt.datetime(2020, 12, 30, 23)
    entered = [0, 0, 0, 1, 1, 2, 2, 3, 40, -5]  # days after the observation
    rows = [(seen, seen + dt.timedelta(days=d), 0) for d in entered]
    rows += [(seen, None, 0), (seen, seen, 1), (None, seen, 0)]
    obs = spark.createDataFrame(rows, "obs_datetime timestamp_ntz, date_created timestamp_ntz, voided int")
    assert bag(timeliness.late_entry_lag_by_year(obs).collect()) == bag(
        [(2020, 11, 4, 1, 2021, 40, 1, 3, 40), (None, 1, 0, 0, 2020, None, None, None, None)]
    )


def test_recorded_value_kinds(spark):
    obs = spark.createDataFrame(
        [
            (1, 7, None, None, 0), (1, 7, 1.5, None, 0), (1, None, None, None, 0), (1, None, None, "x", 1),
            (2, None, 1.0, None, 0), (2, None, None, "", 0), (3, 7, None, "x", 0), (404, None, 2.0, None, 0),
        ],
        "concept_id bigint, value_coded bigint, value_numeric double, value_text string, voided int",
    )
    concept = spark.createDataFrame([(1, 10), (2, 11), (3, 12)], "concept_id bigint, datatype_id bigint")
    datatype = spark.createDataFrame([(10, "coded "), (11, "Numeric"), (12, "N/A")], "concept_datatype_id bigint, name string")
    assert bag(quality.recorded_value_kinds(obs, concept, datatype).collect()) == bag(
        [
            (1, "coded ", 3, 2, 1, 0, 1, 1),
            (2, "Numeric", 2, 0, 1, 1, 0, 1),  # an empty text is a value
            (3, "N/A", 1, 1, 0, 1, 0, 0),
            (404, None, 1, 0, 1, 0, 0, 0),
        ]
    )
