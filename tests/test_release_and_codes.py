"""Counts for release, reporting gaps and external codes, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest

from concept_usage.operators.gaps import reporting_gaps
from concept_usage.operators.release import shareable_usage_counts
from concept_usage.operators.same_meaning import linked_groups, same_meaning_concepts
from concept_usage.plans import coded_records as coded
from tests.helpers import bag

OBS = "person_id bigint, concept_id bigint, value_coded bigint, obs_datetime timestamp_ntz, voided int"
ORDERS = "patient_id bigint, concept_id bigint, date_created timestamp_ntz, voided int"


def day(year: int, month: int = 5, n: int = 1) -> dt.datetime:
    return dt.datetime(year, month, n, 8)


def test_small_groups_are_merged_until_they_can_be_shown(spark):
    def uses(concept, year, patients):
        return [(p, concept, None, year and day(year), 0) for p in patients]

    rows = (
        uses(1, 2020, range(3)) * 2 + uses(1, 2021, [5])  # exactly three patients can be shown, one can't
        + uses(2, 2020, [1, 2]) + uses(2, 2021, [2, 3])  # three over both years
        + uses(3, 2020, [1, 1]) + uses(4, None, [2, 3])  # three in their class, with concept 1 of 2021 a fourth
        + uses(77, 2020, [7]) + uses(None, 2020, [8, 9])  # three of no known class
        + [(p, 3, None, day(2020), 1) for p in range(9)]
    )
    orders = [(p, 2, day(2020), 0) for p in (1, 2)]  # too few at every level
    concept = spark.createDataFrame([(1, 6), (2, 6), (3, 6), (4, 6)], "concept_id bigint, class_id bigint")
    got = shareable_usage_counts(spark.createDataFrame(rows, OBS), spark.createDataFrame(orders, ORDERS), concept, least=3)
    assert bag(got.collect()) == bag(
        [
            ("year", "obs_concept", 1, None, 2020, 3, 6),
            ("concept", "obs_concept", 2, None, None, 3, 4),
            ("class", "obs_concept", None, 6, None, 4, 5),
            ("class", "obs_concept", None, None, None, 3, 3),
        ]
    )


def test_facts_are_shuffled_once_for_shown_and_merged_counts(spark):
    from concept_usage.operators import release

    schema = "patient_id bigint, concept_id bigint, n bigint"
    uses = spark.createDataFrame([(p, p % 3, 1) for p in range(20)], schema).groupBy("patient_id", "concept_id").sum("n")
    shown, left = release._shown_and_left(uses.withColumnRenamed("sum(n)", "n"), "concept", ["concept_id"], 7)
    both = shown.unionByName(left, allowMissingColumns=True)
    assert len(both.collect()) == 2 + 6
    assert "ReusedExchange" in both._jdf.queryExecution().executedPlan().toString()


def test_facts_are_read_once_for_all_levels(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(p, p % 4, 4, day(2020 + p % 3), 0) for p in range(60)]
    obs = spark.createDataFrame(rows, OBS).mapInArrow(counted, OBS)
    concept = spark.createDataFrame([(1, 6), (2, 6)], "concept_id bigint, class_id bigint")
    shareable_usage_counts(obs, spark.createDataFrame([], ORDERS), concept).collect()
    assert read.value == len(rows)


def test_gaps_lie_between_months_with_visits(spark):
    # ward 2 belongs to hospital 1; 3 and 4 name each other as parent
    location = spark.createDataFrame(
        [(1, "H", None), (2, "W", 1), (3, "A", 4), (4, "B", 3)], "location_id bigint, name string, parent_location bigint"
    )
    visits = [
        (10, 1, day(2020, 11, 30)), (11, 2, day(2021, 3)), (12, 1, day(2021, 3, 31)), (13, 2, day(2021, 5)),
        (14, 1, day(2021, 1)),  # nothing live was recorded
        (15, 3, day(2020, 1)), (16, 4, day(2020, 3)), (17, 99, day(2020, 1)), (18, None, day(2022, 1)), (19, 1, None),
    ]
    encounter = spark.createDataFrame(visits, "encounter_id bigint, location_id bigint, encounter_datetime timestamp_ntz")
    kind = "encounter_id bigint, voided int"
    obs = spark.createDataFrame([(i, 0) for i in (10, 10, 11, 13, 15, 17, 18, 19, None)] + [(14, 1), (14, None)], kind)
    orders = spark.createDataFrame([(12, 0), (16, 0), (10, 0)], kind)
    first = dt.date
    assert bag(reporting_gaps(obs, orders, encounter, location).collect()) == bag(
        [
            (1, first(2020, 12, 1), first(2021, 2, 1), 3, 4 / 7),
            (1, first(2021, 4, 1), first(2021, 4, 1), 1, 4 / 7),
            (2, first(2021, 4, 1), first(2021, 4, 1), 1, 2 / 3),
            (3, first(2020, 2, 1), first(2020, 2, 1), 1, 2 / 3),
            (4, first(2020, 2, 1), first(2020, 2, 1), 1, 2 / 3),
        ]
    )


def plain_groups(links):
    group = {m: m for m, _ in links}
    changed = True
    while changed:
        changed = False
        for key in {k for _, k in links}:
            members = [m for m, k in links if k == key]
            low = min(group[m] for m in members)
            for m in members:
                changed |= group[m] != low
                group[m] = low
    return group


@pytest.mark.parametrize("seed", range(3))
def test_groups_equal_a_plain_search(spark, seed):
    draw = random.Random(seed)
    ids = draw.sample(range(1000), 120)
    chain = [(m, f"c{i + k}") for i, m in enumerate(ids[:40]) for k in (0, 1)]  # one chain of forty
    links = chain + [(draw.choice(ids[40:]), f"k{draw.randrange(60)}") for _ in range(90)]
    frame = spark.createDataFrame(links + links[:5] + [(None, "k1"), (5000, None)], "member bigint, key string")
    assert {r.member: r.group_id for r in linked_groups(frame).collect()} == plain_groups(links)


def dictionary(spark, links):
    """Terms 1 to 7 of two terminologies and one without a name, with the given map rows."""
    term = spark.createDataFrame(
        [(1, 1, "A"), (2, 1, "a"), (3, 2, "A"), (4, 1, "  "), (5, 9, "A"), (6, 404, "A"), (7, 1, "A")],
        "concept_reference_term_id bigint, concept_source_id bigint, code string",
    )
    source = spark.createDataFrame([(1, "One"), (2, "Two"), (9, None)], "concept_source_id bigint, name string")
    kind = "concept_id bigint, concept_reference_term_id bigint, concept_map_type_id bigint"
    return spark.createDataFrame(links, kind), term, source


def test_same_meaning_needs_the_same_code_of_the_same_terminology(spark):
    links = [
        (10, 1, 1), (11, 7, 1), (11, 3, 1), (12, 3, 1),  # 10 and 12 are joined through 11
        (13, 2, 1), (14, 1, 2),  # another case, another kind of link
        (15, 4, 1), (16, 4, 1), (17, 5, 1), (18, 5, 1), (17, 6, 1), (18, 6, 1),  # no usable code
        (404, 2, 1),  # not in the dictionary
    ]
    concept = spark.createDataFrame([(i,) for i in range(10, 20)], "concept_id bigint")
    counts = spark.createDataFrame([(10, 3), (10, 4), (12, 1), (13, 9)], "concept_id bigint, n bigint")
    got = same_meaning_concepts(concept, *dictionary(spark, links), counts)
    assert bag(got.collect()) == bag([(10, 10, 3, 7, 8), (11, 10, 3, 0, 8), (12, 10, 3, 1, 8)])


@pytest.mark.parametrize("limit", [coded.BROADCAST_BYTES, 0])
def test_records_carry_codes_or_are_set_aside(spark, scratch, monkeypatch, limit):
    monkeypatch.setattr(coded, "BROADCAST_BYTES", limit)
    concept = spark.createDataFrame([(i,) for i in range(10, 20)], "concept_id bigint")
    links = [(10, 3, 2), (10, 2, 1), (10, 1, 1), (10, 4, 1), (11, 3, 4), (12, 4, 1), (404, 1, 1)]
    codes = coded.preferred_codes(concept, *dictionary(spark, links))
    assert bag(codes.collect()) == bag([(10, "One", "A"), (11, "Two", "A")])
    t = day(2020)
    obs = spark.createDataFrame(
        [(1, 5, 10, None, t, 1.5, 0), (2, 5, 10, 11, t, None, 0), (2, 5, 10, 11, t, None, 0), (3, 5, 11, 12, None, None, 0),
         (4, 5, 404, 12, t, None, 0), (5, 5, None, None, t, 2.0, 0), (6, 5, 10, None, t, None, 1), (7, 5, 10, None, t, None, None)],
        "obs_id bigint, person_id bigint, concept_id bigint, value_coded bigint, obs_datetime timestamp_ntz, value_numeric double, voided int",
    )
    orders = spark.createDataFrame([(1, 8, 11, day(2021), 0)], "order_id bigint, " + ORDERS)
    path = f"{scratch}/records"
    coded.write_coded_records(coded.coded_records(obs, orders, codes), path)
    whole = [
        ("obs", 1, 5, t, "One", "A", None, None, 1.5, None),
        ("obs", 2, 5, t, "One", "A", "Two", "A", None, None),
        ("obs", 2, 5, t, "One", "A", "Two", "A", None, None),
        ("order", 1, 8, day(2021), "Two", "A", None, None, None, None),
    ]
    lacking = [
        ("obs", 3, 5, None, "Two", "A", None, None, None, "no_answer_code"),
        ("obs", 4, 5, t, None, None, None, None, None, "no_code"),
        ("obs", 5, 5, t, None, None, None, None, 2.0, "no_code"),
    ]
    assert bag(coded.read_coded_records(spark, path, coded.CODED).collect()) == bag(whole)
    assert bag(coded.read_coded_records(spark, path, coded.SET_ASIDE).collect()) == bag(lacking)
    assert bag(coded.read_coded_records(spark, path).collect()) == bag(whole + lacking)
    assert {p.name for p in Path(path, "part=coded").iterdir() if p.is_dir()} == {"event_year=2020", "event_year=2021"}


def test_no_facts_give_no_rows(spark):
    none = spark.createDataFrame([], f"{OBS}, encounter_id bigint")
    no_orders = spark.createDataFrame([], f"{ORDERS}, encounter_id bigint")
    concept = spark.createDataFrame([(1, 1)], "concept_id bigint, class_id bigint")
    assert shareable_usage_counts(none, no_orders, concept).count() == 0
    encounter = spark.createDataFrame([], "encounter_id bigint, location_id bigint, encounter_datetime timestamp_ntz")
    location = spark.createDataFrame([(1, None)], "location_id bigint, parent_location bigint")
    assert reporting_gaps(none, no_orders, encounter, location).count() == 0
    assert linked_groups(spark.createDataFrame([], "member bigint, key string")).count() == 0
