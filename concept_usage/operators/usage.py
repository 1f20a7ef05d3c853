"""How often each concept is used, per role and calendar year.

A concept is used as the *question* of an observation (``obs.concept_id``),
as its coded *answer* (``obs.value_coded``) or as the concept of an *order*
(``clinical_orders.concept_id``).  Only live rows count.

Scale notes.  Fact tables are the only inputs that grow with clinical
activity.  Every count here is a hash aggregation whose partial step runs in
the scan's stage, so what is shuffled is one row per (key, year) per task,
not per fact row; a concept that holds a large share of all rows (a vital
sign, a routine lab test) collapses map-side and needs no salting.
:func:`obs_roles` reads ``obs`` once for both observation roles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concept_usage.functions import event_year
from concept_usage.operators.filters import coded_answers, live_rows
from concept_usage.schema import OBS_CONCEPT, OBS_VALUE, ORDER

COUNT_COLUMNS = ("event_type", "concept_id", "event_year", "n")


def obs_event_years(obs: DataFrame) -> DataFrame:
    """obs_id and the calendar year of obs_datetime, for every row."""
    return obs.select("obs_id", event_year("obs_datetime").alias("event_year"))


def question_ids(obs: DataFrame) -> DataFrame:
    """Distinct question concepts of live observations (NULL kept once)."""
    return live_rows(obs).select("concept_id").distinct()


def answer_ids(obs: DataFrame) -> DataFrame:
    """Distinct coded answers of live observations.

    Live rows without a coded answer add one NULL row.
    """
    return live_rows(obs).select(F.col("value_coded").alias("concept_id")).distinct()


def order_ids(orders: DataFrame) -> DataFrame:
    """Distinct concepts of live orders (NULL kept once)."""
    return live_rows(orders).select("concept_id").distinct()


def used_concept_ids(obs: DataFrame, orders: DataFrame) -> DataFrame:
    """Every id used as live question, live coded answer or live order, once.

    ``obs`` is scanned once: both of its id columns are unpivoted into one
    column before the distinct, whose partial aggregation runs per task on
    both inputs of the union.
    """
    from_obs = live_rows(obs).select(F.explode(F.array("concept_id", "value_coded")).alias("concept_id"))
    from_orders = live_rows(orders).select("concept_id")
    return from_obs.unionByName(from_orders).distinct()


def question_counts(obs: DataFrame) -> DataFrame:
    """Live observations per question concept and year: concept_id, event_year, n."""
    return (
        live_rows(obs)
        .groupBy("concept_id", event_year("obs_datetime").alias("event_year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def answer_counts(obs: DataFrame) -> DataFrame:
    """Live coded observations per answer concept and year, over all questions."""
    return (
        coded_answers(obs)
        .groupBy(F.col("value_coded").alias("concept_id"), event_year("obs_datetime").alias("event_year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def order_counts(orders: DataFrame) -> DataFrame:
    """Live orders per concept and year of entry (``date_created``)."""
    return (
        live_rows(orders)
        .groupBy("concept_id", event_year("date_created").alias("event_year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def question_answer_counts(obs: DataFrame) -> DataFrame:
    """Live coded observations per (question, answer, year)."""
    return (
        coded_answers(obs)
        .groupBy(
            F.col("concept_id").alias("question_concept_id"),
            F.col("value_coded").alias("answer_concept_id"),
            event_year("obs_datetime").alias("event_year"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def obs_roles(obs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Live observations unpivoted into (event_type, concept_id, event_year).

    Each live row yields its question, and its coded answer when it has one.
    Columns named in ``keep`` are carried along unchanged.
    """
    stacked = live_rows(obs).select(
        event_year("obs_datetime").alias("event_year"),
        *keep,
        F.inline(
            F.array(
                F.struct(F.lit(OBS_CONCEPT).alias("event_type"), F.col("concept_id")),
                F.struct(F.lit(OBS_VALUE).alias("event_type"), F.col("value_coded").alias("concept_id")),
            )
        ),
    )
    return stacked.filter((F.col("event_type") != F.lit(OBS_VALUE)) | F.col("concept_id").isNotNull()).select(
        "event_type", "concept_id", "event_year", *keep
    )


def order_roles(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Live orders as (event_type, concept_id, event_year), plus the ``keep`` columns."""
    return live_rows(orders).select(
        F.lit(ORDER).alias("event_type"), "concept_id", event_year("date_created").alias("event_year"), *keep
    )


def usage_roles(obs: DataFrame, orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every counted use, one row each: event_type, concept_id, event_year, and ``keep``."""
    return obs_roles(obs, keep).unionByName(order_roles(orders, keep))


def usage_counts(obs: DataFrame, orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All three count sections: event_type, concept_id, event_year, n.

    With ``keep``, counts are kept apart by these columns of both tables, too.

    One scan of each fact table.  The result has at most
    3 x (distinct ids) x (distinct years) rows, whatever the fact sizes.
    """
    return (
        usage_roles(obs, orders, keep)
        .groupBy("event_type", "concept_id", "event_year", *keep)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distinct_patients_per_concept_year(obs: DataFrame, orders: DataFrame) -> DataFrame:
    """Uses and distinct patients per role, concept and year.

    ``obs`` must carry ``person_id`` and ``orders`` ``patient_id`` (the same
    ids).  Row counts over-weight patients measured many times; the patient
    count says how many people a concept touches.  Columns: event_type,
    concept_id, event_year, n, patients.

    The distinct count is planned in two steps: rows are first combined per
    (role, concept, year, patient) and shuffled on all four, so a concept
    that holds a large share of the rows is spread over its patients; the
    per-task results are then counted and shuffled on (role, concept, year).
    """
    from_obs = obs_roles(obs.withColumnRenamed("person_id", "patient_id"), keep=("patient_id",))
    from_orders = order_roles(orders, keep=("patient_id",))
    return (
        from_obs.unionByName(from_orders)
        .groupBy("event_type", "concept_id", "event_year")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("patient_id").alias("patients"))
    )
