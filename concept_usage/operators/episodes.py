"""Repeated recordings of one question for one patient, counted as episodes.

A patient who is measured every hour adds a day's worth of rows to a count; an
episode counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concept_usage.functions import event_year
from concept_usage.operators.filters import live_rows

#: Recordings up to and including this long apart belong together.
GAP = "24 hours"


def measurement_episodes(obs: DataFrame, gap: str = GAP) -> DataFrame:
    """Episodes of live observations per question concept and the year in which they begin.

    ``obs`` must carry ``person_id``.  An episode goes on while each
    observation of the same patient and question comes within ``gap`` of the
    one before.  An observation without a time is an episode of its own, in a
    NULL year.  Columns: concept_id, event_year, episodes, n (observations in
    these episodes, those of a later year included).

    Spark merges the windows of each task before it shuffles them, by patient
    and question, so a question that holds a large share of all rows is spread
    over its patients.
    """
    live = live_rows(obs)
    timed = (
        live.where("obs_datetime is not null")
        .groupBy("person_id", "concept_id", F.session_window("obs_datetime", gap).alias("episode"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("concept_id", event_year("episode.start").alias("event_year"))
        .agg(F.count(F.lit(1)).alias("episodes"), F.sum("n").alias("n"))
    )
    untimed = (
        live.where("obs_datetime is null")
        .groupBy("concept_id", F.lit(None).cast("int").alias("event_year"))
        .agg(F.count(F.lit(1)).alias("episodes"), F.count(F.lit(1)).alias("n"))
    )
    return timed.unionByName(untimed)
