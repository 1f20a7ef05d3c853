"""Sets within sets and places within places, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

from concept_usage.operators.hierarchy import concept_set_members, descendants, yearly_usage_by_location
from concept_usage.operators.results import grouped_medians, orders_with_results
from tests.helpers import bag
from tests.test_plan_shape import formatted_plan

T0 = dt.datetime(2024, 3, 9, 12)


def hours(n: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


def test_descendants_end_circles_and_take_the_shortest_way(spark):
    links = [(1, 2), (2, 3), (1, 3), (1, 3), (3, 1), (3, 4), (4, 5), (7, 7), (8, None), (None, 9)]
    got = descendants(spark.createDataFrame(links, "ancestor bigint, descendant bigint"))
    assert bag(got.collect()) == bag(
        [(1, 2, 1), (1, 3, 1), (1, 4, 2), (1, 5, 3), (2, 3, 1), (2, 1, 2), (2, 4, 2), (2, 5, 3)]
        + [(3, 1, 1), (3, 4, 1), (3, 2, 2), (3, 5, 2), (4, 5, 1)]
    )


def test_descendants_of_nothing(spark):
    assert descendants(spark.createDataFrame([], "ancestor bigint, descendant bigint")).count() == 0


def test_set_members_need_the_set_flag_and_keep_unknown_concepts(spark):
    concept = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, None)], "concept_id bigint, is_set int")
    # sets 1 and 2 hold each other; 3 is no set although rows name it as one; 99 is in no dictionary
    members = [(1, 2), (2, 1), (2, 3), (2, 3), (3, 4), (1, 99)]
    concept_set = spark.createDataFrame(members, "concept_set bigint, concept_id bigint")
    counts = spark.createDataFrame(
        [("obs_concept", 2, 2020, 5), ("order", 2, None, 1), ("obs_value", 3, 2021, 7), ("order", None, 2020, 9)],
        "event_type string, concept_id bigint, event_year int, n bigint",
    )
    got = concept_set_members(concept, concept_set, counts)
    assert bag(got.collect()) == bag([(1, 2, 1, 0, 6), (1, 99, 1, 0, 0), (1, 3, 2, 0, 7), (2, 1, 1, 6, 0), (2, 3, 1, 6, 7), (2, 99, 2, 6, 0)])


def test_places_count_what_lies_below_them_once(spark):
    # region 1 > hospital 2 > ward 3; 4 and 5 name each other, 6 itself; 7's parent doesn't exist
    location = spark.createDataFrame(
        [(1, "North", None), (2, "Hospital ", 1), (3, "Ward", 2), (4, "A", 5), (5, "B", 4), (6, "C", 6), (7, "D", 70)],
        "location_id bigint, name string, parent_location bigint",
    )
    encounter = spark.createDataFrame(
        [(10, 2), (11, 3), (12, 4), (13, 6), (14, None), (15, 404)], "encounter_id bigint, location_id bigint"
    )
    visits = [10, 11, 11, 12, 13, 14, 15, 16, None]
    roles = spark.createDataFrame(
        [("order", 9, 2020, v) for v in visits],
        "event_type string, concept_id bigint, event_year int, encounter_id bigint",
    )
    got = {(r.location_id, r.location_name): (r.n_own, r.n) for r in yearly_usage_by_location(roles, encounter, location).collect()}
    assert got == {
        (1, "North"): (0, 3), (2, "Hospital "): (1, 3), (3, "Ward"): (2, 2),
        (4, "A"): (1, 1), (5, "B"): (0, 1), (6, "C"): (1, 1), (None, None): (4, 4),
    }
    assert sum(own for own, _ in got.values()) == len(visits)


USES = "event_type string, concept_id bigint, event_year int, encounter_id bigint"
PLACES = "location_id bigint, name string, parent_location bigint"


def test_places_stored_twice_and_uses_without_concept_or_year(spark):
    location = spark.createDataFrame([(1, "North", None), (2, "Ward", 1), (2, "Ward", 1)], PLACES)
    encounter = spark.createDataFrame([(10, 2), (11, 404), (12, 405)], "encounter_id bigint, location_id bigint")
    roles = spark.createDataFrame([("order", None, None, v) for v in (10, 11, 12, None)], USES)
    got = yearly_usage_by_location(roles, encounter, location)
    assert bag(got.collect()) == bag(
        [(1, "North", "order", None, None, 0, 2), (None, None, "order", None, None, 3, 3)]
        + 2 * [(2, "Ward", "order", None, None, 4, 4)]
    )


def test_counts_per_place_are_shuffled_once_before_they_are_summed_upwards(spark):
    location = spark.createDataFrame([(1, "North", None), (2, "Ward", 1)], PLACES)
    encounter = spark.createDataFrame([(10, 2)], "encounter_id bigint, location_id bigint")
    roles = spark.createDataFrame([("order", 9, 2020, 10)], USES)
    plan = formatted_plan(yearly_usage_by_location(roles, encounter, location))
    by_count = [keys for keys in re.findall(r"hashpartitioning\(([^)]*)\)", plan) if "event_year" in keys]
    assert len(by_count) == 2  # the counts at each place, then those with the places below


def test_orders_take_the_first_result_at_or_after_their_start(spark):
    orders = spark.createDataFrame(
        [
            (1, 5, hours(0), T0, 0),  # answered at the very start
            (1, 5, hours(1), T0, 0),  # answered 29 hours later
            (1, 5, hours(31), T0, 0),  # nothing follows
            (2, 50, hours(0), T0, 0),  # a set, answered through its member
            (2, 5, hours(0), T0, 1),  # deleted
            (3, None, hours(0), None, 0),
            (3, 5, None, T0, 0),  # no start
        ],
        "patient_id bigint, concept_id bigint, date_activated timestamp_ntz, date_created timestamp_ntz, voided int",
    )
    obs = spark.createDataFrame(
        [(1, 5, hours(-1), 0), (1, 5, hours(0), 0), (1, 5, hours(2), 1), (1, 5, hours(30), 0), (2, 6, hours(12), 0), (3, 5, None, 0), (3, 5, T0, 0)],
        "person_id bigint, concept_id bigint, obs_datetime timestamp_ntz, voided int",
    )
    members = spark.createDataFrame([(50, 6), (51, 5)], "set_id bigint, member_id bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # where the clocks changed on the next day
    try:
        got = bag(orders_with_results(obs, orders, members).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == bag([(5, 2024, 4, 2, 29 / 48), (50, 2024, 1, 1, 0.5), (None, None, 1, 0, None)])


def test_medians_over_counted_values(spark):
    rows = [("a", 1, 2), ("a", 5, 1), ("a", 90, 1), ("b", 7, 3), ("b", 8, 2), ("c", None, 4), (None, 10, 1), (None, 25, 1)]
    counted = spark.createDataFrame(rows, "k string, v bigint, n bigint")
    got = {r.k: r["median"] for r in grouped_medians(counted, ["k"], "v", 10).collect()}
    assert got == {"a": 3.0, "b": 7.0, None: 17.5}
