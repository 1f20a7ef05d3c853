"""Name matching, episodes and panels, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from concept_usage.functions import name_words
from concept_usage.operators.episodes import measurement_episodes
from concept_usage.operators.names import mapping_suggestions, misspelt_concept_names
from concept_usage.operators.panels import concepts_recorded_together
from tests.helpers import bag


def english(spark, rows):
    rows = [(i, name, "en", "FULLY_SPECIFIED", 0) for i, name in rows]
    kind = "concept_id bigint, name string, locale string, concept_name_type string, voided int"
    return spark.createDataFrame(rows, kind).withColumn(
        "concept_name_id", F.monotonically_increasing_id()
    )


def test_name_words(spark):
    names = ["Fever, severe", "severe  FEVER fever!", "Fièvre", "Fièvre", "B-12", " ,.", None]
    got = [r.w for r in spark.createDataFrame([(n,) for n in names], "n string").select(name_words("n").alias("w")).collect()]
    assert got == ["fever severe"] * 2 + ["fièvre", "fièvre", "12 b", "", None]


def test_suggestions_from_terms_and_from_other_concepts(spark):
    concept = spark.createDataFrame([(i,) for i in range(1, 8)], "concept_id bigint")
    names = english(
        spark,
        [(1, "Malaria, severe"), (2, "severe malaria"), (3, "SEVERE MALARIA "), (4, "Maláría severe"), (5, "?"), (6, "Cough"), (404, "Cough")],
    )
    term = spark.createDataFrame(
        [(10, 1, "M1", "Severe (malaria)"), (11, 1, "M2", None), (12, 1, None, "severe malaria"), (13, 9, "M3", "severe malaria"), (14, 2, "M4", "severe malaria"), (15, 1, "C", "?!")],
        "concept_reference_term_id bigint, concept_source_id bigint, code string, name string",
    )
    source = spark.createDataFrame([(1, "CIEL"), (2, None)], "concept_source_id bigint, name string")
    links = [(2, 11), (2, 11), (3, 11), (3, 10), (404, 11), (1, 12)]
    reference_map = spark.createDataFrame(links, "concept_id bigint, concept_reference_term_id bigint")
    used = spark.createDataFrame([(1,), (4,), (5,), (6,), (None,)], "concept_id bigint")
    got = mapping_suggestions(concept, names, reference_map, term, source, used)
    # concept 1 has no usable code of its own; accents keep 4 apart; 404 is no concept
    assert bag(got.collect()) == bag([(1, 10, 1, "M1", True, 1), (1, 11, 1, "M2", False, 2)])


def one_error(a: str, b: str) -> bool:
    if a == b:
        return False
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
        return len(differ) == 1 or swapped
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_misspellings_equal_brute_force(spark):
    draw = random.Random(3)
    names = {"".join(draw.choice("abé1") for _ in range(draw.choice([4, 5, 5, 6, 6, 7]))) for _ in range(400)}
    names |= {"stage 1", "stage 2", "anaemia", "naaemia", "anameia", "anemia", "xbcde", "bcdex"}
    listed = sorted(names)
    concept = spark.createDataFrame([(i,) for i in range(len(listed))], "concept_id bigint")
    rows = [(i, n.upper() + " " if i % 2 else n) for i, n in enumerate(listed)]
    counts = spark.createDataFrame([(i, 2020 + k, i) for i in range(0, len(listed), 3) for k in (0, 1)], "concept_id bigint, event_year int, n bigint")
    used = {n: 0 if i % 3 else 2 * i for i, n in enumerate(listed)}
    want = [
        (a, b, used[a], used[b])
        for a, b in itertools.combinations(listed, 2)
        if min(len(a), len(b)) >= 5
        and one_error(a, b)
        and [c for c in a if c.isdigit()] == [c for c in b if c.isdigit()]
    ]
    assert len(want) > 50
    assert bag(misspelt_concept_names(concept, english(spark, rows), counts).collect()) == bag(want)


def test_episodes_end_after_more_than_a_day(spark):
    t0 = dt.datetime(2023, 12, 31, 6)
    day, us = dt.timedelta(days=1), dt.timedelta(microseconds=1)
    rows = [
        (1, 7, t0, 0), (1, 7, t0, 0), (1, 7, t0 + day, 0),  # exactly a day later: the same episode
        (1, 7, t0 + 2 * day + us, 0),  # a new one, in the next year
        (1, 7, t0 + day + us, 1),  # deleted, so it joins nothing
        (2, 7, t0 + day, 0), (1, 7, None, 0), (1, 7, None, 0), (1, 8, None, 1),
    ]
    obs = spark.createDataFrame(rows, "person_id bigint, concept_id bigint, obs_datetime timestamp_ntz, voided int")
    assert bag(measurement_episodes(obs).collect()) == bag([(7, 2023, 1, 3), (7, 2024, 2, 2), (7, None, 2, 2)])


def closed_sets(visits: list[set[int]], one_in: int):
    """Every frequent set to which nothing can be added for free, by trying all of them."""
    n = len(visits)
    ids = sorted(set().union(*visits))
    held = {s: sum(s <= v for v in visits) for k in range(1, len(ids) + 1) for s in map(frozenset, itertools.combinations(ids, k))}
    found = []
    for s, k in held.items():
        if len(s) > 1 and k * one_in >= n and not any(held[s | {i}] == k for i in ids if i not in s):
            expected = float(n)
            for i in s:
                expected *= held[frozenset([i])] / n
            found.append((sorted(s), k, expected))
    return found


def test_panels_equal_brute_force(spark):
    draw = random.Random(5)
    panel = {1, 2, 3}  # always recorded whole
    visits = [{i for i in range(4, 10) if draw.random() < 0.4} | (panel if draw.random() < 0.5 else set()) for _ in range(60)]
    visits = [v for v in visits if v]
    kind = "encounter_id bigint, concept_id bigint, voided int"
    rows = [(e, c, 0) for e, v in enumerate(visits) for c in v]
    orders = [r for r in rows if r[1] % 2] + [(500, 1, 1), (None, 2, 0), (501, None, 0)]
    got = concepts_recorded_together(spark.createDataFrame(rows + rows[:9], kind), spark.createDataFrame(orders, kind), one_in=5)
    assert bag(got.collect()) == bag(closed_sets(visits, 5))


def test_no_visits_give_no_panels(spark):
    none = spark.createDataFrame([], "encounter_id bigint, concept_id bigint, voided int")
    assert concepts_recorded_together(none, none).count() == 0
