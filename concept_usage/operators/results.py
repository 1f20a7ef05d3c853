"""Which orders led to a recorded result, and how soon.

A result is the first observation of the same patient, at or after the start
of the order, whose question is the ordered concept or a member of the
ordered set.

Scale notes.  Pairing a patient's orders with all of that patient's
observations would grow with the square of a patient's records.  Instead both
are put in one sequence per patient and ordered concept, latest first, and a
running minimum hands each order the nearest result behind it.  Every row is
looked at once, and a long sequence is sorted on disk.  Only observations
that can answer some order take part.  Waiting times are counted per distinct
value before any median is taken, and the median first narrows down the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concept_usage.functions import event_year, micros_between
from concept_usage.operators.filters import live_rows
from concept_usage.session import stage

MICROS_PER_DAY = 86_400_000_000


def nearest_results(obs: DataFrame, orders: DataFrame, members: DataFrame) -> DataFrame:
    """Each live order's concept_id and event_year with ``wait``, the microseconds to its first result.

    ``obs`` must carry ``person_id``, ``orders`` ``patient_id`` and
    ``date_activated``; ``members`` lists the members of set concepts
    (set_id, member_id).  ``wait`` is NULL for orders without a result.  An
    observation may answer several orders.
    """
    placed = live_rows(orders).select(
        "patient_id",
        "concept_id",
        F.col("date_activated").alias("at"),
        F.lit(False).alias("is_result"),
        event_year("date_created").alias("event_year"),
    )
    ordered = placed.select("concept_id").where("concept_id is not null").distinct()
    answers = (
        members.select(F.col("member_id").alias("question"), F.col("set_id").alias("concept_id"))
        .join(ordered, "concept_id", "left_semi")
        .unionByName(ordered.select(F.col("concept_id").alias("question"), "concept_id"))
    )
    results = (
        live_rows(obs)
        .where("obs_datetime is not null")
        .select(F.col("person_id").alias("patient_id"), F.col("concept_id").alias("question"), "obs_datetime")
        .join(answers, "question")
        .select(
            "patient_id",
            "concept_id",
            F.col("obs_datetime").alias("at"),
            F.lit(True).alias("is_result"),
            F.lit(None).cast("int").alias("event_year"),
        )
    )
    # a result at the very start of the order still answers it
    latest_first = (
        Window.partitionBy("patient_id", "concept_id")
        .orderBy(F.col("at").desc_nulls_first(), F.col("is_result").desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result = F.min(F.when(F.col("is_result"), F.col("at"))).over(latest_first)
    return (
        placed.unionByName(results)
        .withColumn("result_at", result)
        .where("not is_result")
        .select("concept_id", "event_year", micros_between("at", "result_at").alias("wait"))
    )


def grouped_medians(counted: DataFrame, keys: list[str], value: str, coarse: int) -> DataFrame:
    """The exact median of ``value`` per group, from rows of distinct values with their count ``n``.

    The mean of the middle two for an even number.  First the counts per
    ``coarse`` units of the value show where the middle lies; only the values
    there are then put in order.  So no task orders all values of a large
    group.  Columns: the keys and ``median``.
    """
    bucket = F.floor(F.col(value) / coarse).alias("bucket")
    counted = counted.where(F.col(value).isNotNull()).select(*keys, bucket, F.col(value).alias("value"), "n")
    group = Window.partitionBy(*keys)
    running = group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("n").over(group)
    middle = (
        counted.groupBy(*keys, "bucket")
        .agg(F.sum("n").alias("n"))
        .select(
            *(F.col(k).alias(f"of_{k}") for k in keys),
            F.col("bucket").alias("of_bucket"),
            (F.sum("n").over(running) - F.col("n")).alias("before"),
            F.col("n").alias("inside"),
            F.floor((total + 1) / 2).alias("low"),
            (F.floor(total / 2) + 1).alias("high"),
        )
        .where("before < high and before + inside >= low")
    )
    same = F.col("bucket") == F.col("of_bucket")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"of_{k}"))
    within = Window.partitionBy(*keys, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.sum("n").over(within)
    return (
        counted.join(middle, same)
        .withColumn("reached", reached)
        .groupBy(*keys)
        .agg(
            F.min(F.when(F.col("reached") >= F.col("low"), F.col("value"))).alias("lower"),
            F.min(F.when(F.col("reached") >= F.col("high"), F.col("value"))).alias("upper"),
        )
        .select(*keys, ((F.col("lower") + F.col("upper")) / 2).alias("median"))
    )


def orders_with_results(obs: DataFrame, orders: DataFrame, members: DataFrame) -> DataFrame:
    """Orders per concept and year of entry, how many had a result, and the median wait.

    See :func:`nearest_results` for the inputs.  Columns: concept_id,
    event_year, n, n_with_result, median_days (exact; NULL without a result).
    """
    keys = ["concept_id", "event_year"]
    waits = stage(nearest_results(obs, orders, members).groupBy(*keys, "wait").agg(F.count(F.lit(1)).alias("n")))
    medians = grouped_medians(waits, keys, "wait", MICROS_PER_DAY)
    medians = medians.select(
        *(F.col(k).alias(f"of_{k}") for k in keys), (F.col("median") / MICROS_PER_DAY).alias("median_days")
    )
    same = F.col("concept_id").eqNullSafe(F.col("of_concept_id")) & F.col("event_year").eqNullSafe(F.col("of_event_year"))
    with_result = F.when(F.col("wait").isNotNull(), F.col("n")).otherwise(0)
    return (
        waits.groupBy(*keys)
        .agg(F.sum("n").cast("bigint").alias("n"), F.sum(with_result).cast("bigint").alias("n_with_result"))
        .join(medians, same, "left")
        .select(*keys, "n", "n_with_result", "median_days")
    )
