"""How long after the observation time observations are entered.

Observation counts are kept per calendar year of ``obs_datetime``, but rows
arrive by entry time (``date_created``).  A row entered in a later year
changes a year that was already counted, so the lag between the two decides
how far back a refresh of the counts must look, and how late a report on a
year may be run before it is final.

Scale notes.  The observations are scanned once and reduced to a histogram
keyed by (event year, lag in days).  Its size is bounded by the
years and the distinct day lags, never by the number of rows, so a year that
holds most of the rows is collapsed map-side like any other.  The exact
percentiles are read off the histogram with a running sum per year, over at
most one row per distinct lag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concept_usage.functions import event_year
from concept_usage.operators.filters import live_rows

# Percentiles of the lag reported per year, in percent.
LAG_PERCENTILES = (50, 90, 99)


def entry_lag_histogram(obs: DataFrame) -> DataFrame:
    """Live observations per (event_year, lag_days).

    ``lag_days`` is the number of calendar days from ``obs_datetime`` to
    ``date_created`` (negative when entered before the stated observation
    time, NULL when either time is missing).  ``obs`` must carry
    ``date_created``.  Columns: event_year, lag_days, rows,
    entered_later_year (rows entered in a later calendar year than
    observed), last_entry_year.
    """
    entry_year = event_year("date_created")
    observed_year = event_year("obs_datetime")
    return (
        live_rows(obs)
        .select(
            observed_year.alias("event_year"),
            entry_year.alias("entry_year"),
            F.datediff(F.to_date("date_created"), F.to_date("obs_datetime")).alias("lag_days"),
        )
        .groupBy("event_year", "lag_days")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("entry_year") > F.col("event_year"), 1).otherwise(0)).alias("entered_later_year"),
            F.max("entry_year").alias("last_entry_year"),
        )
    )


def late_entry_lag_by_year(obs: DataFrame) -> DataFrame:
    """Entry delay of live observations per calendar year of observation.

    Columns: event_year; live_rows; entered_later_year (rows entered in a
    later calendar year than observed); entered_before_observed (negative
    lag, a sign of mistyped dates); last_entry_year (the latest year in
    which a row of this year was entered, so the last year whose refresh
    changed it); max_lag_days; lag_days_p50, lag_days_p90, lag_days_p99.
    The p-th percentile is exact (nearest rank): the smallest lag whose
    running row count reaches p% of the year's rows with a known lag.  A
    NULL observation time forms its own year.

    The running count is a window per year over the histogram, and the final
    aggregation by year reuses the window's partitioning, so the whole job
    shuffles the histogram twice and the observations never.
    """
    known_rows = F.when(F.col("lag_days").isNotNull(), F.col("rows")).otherwise(0)
    running = Window.partitionBy("event_year").orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    whole_year = Window.partitionBy("event_year")
    ranked = entry_lag_histogram(obs).select(
        "*",
        F.sum(known_rows).over(running).alias("reached"),
        F.sum(known_rows).over(whole_year).alias("known"),
    )

    def percentile(p: int):
        reaches = F.col("lag_days").isNotNull() & (F.col("reached") * 100 >= F.col("known") * p)
        return F.min(F.when(reaches, F.col("lag_days"))).alias(f"lag_days_p{p}")

    return ranked.groupBy("event_year").agg(
        F.sum("rows").cast("bigint").alias("live_rows"),
        F.sum("entered_later_year").cast("bigint").alias("entered_later_year"),
        F.sum(F.when(F.col("lag_days") < 0, F.col("rows")).otherwise(0)).cast("bigint").alias(
            "entered_before_observed"
        ),
        F.max("last_entry_year").alias("last_entry_year"),
        F.max("lag_days").alias("max_lag_days"),
        *[percentile(p) for p in LAG_PERCENTILES],
    )
