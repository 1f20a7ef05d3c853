"""Months in which a place recorded nothing although it did before and after.

Low use counts may mean that little happened, or that records are missing.  A
whole month without a visit, between months that have some, hints at the latter.

Scale notes.  Fact rows are reduced to distinct encounter ids within each task, and these
meet the encounters in one shuffle.  What follows has a row per place and
month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concept_usage.operators.filters import live_rows
from concept_usage.operators.hierarchy import places_within


def recorded_visits(obs: DataFrame, orders: DataFrame, encounter: DataFrame) -> DataFrame:
    """Encounters that at least one live observation or order belongs to."""
    held = live_rows(obs).select("encounter_id").unionByName(live_rows(orders).select("encounter_id")).distinct()
    return encounter.join(held, "encounter_id", "left_semi")


def reporting_gaps(obs: DataFrame, orders: DataFrame, encounter: DataFrame, location: DataFrame) -> DataFrame:
    """Unbroken runs of calendar months without a visit, per location.

    ``obs`` and ``orders`` must carry ``encounter_id``.  A location includes
    those below it.  Only months between its first and its last visit count,
    and visits without a time or a known location are ignored.  Columns:
    location_id, first_month, last_month (the first day of each), months,
    visits_per_month (over all months from the first visit to the last).
    """
    monthly = (
        recorded_visits(obs, orders, encounter)
        .where("encounter_datetime is not null")
        .groupBy(
            F.col("location_id").alias("within_id"),
            F.trunc(F.col("encounter_datetime").cast("date"), "month").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    by_place = (
        monthly.join(places_within(location), "within_id").groupBy("location_id", "month").agg(F.sum("visits").alias("visits"))
    )
    place = Window.partitionBy("location_id")
    before = F.lag("month").over(place.orderBy("month"))
    span = F.months_between(F.max("month").over(place), F.min("month").over(place)) + 1
    rate = F.sum("visits").over(place) / span
    return (
        by_place.select("location_id", "month", before.alias("before"), rate.alias("visits_per_month"))
        .withColumn("months", (F.months_between("month", "before") - 1).cast("int"))
        .where("months > 0")
        .select(
            "location_id",
            F.add_months("before", 1).alias("first_month"),
            F.add_months("month", -1).alias("last_month"),
            "months",
            "visits_per_month",
        )
    )
