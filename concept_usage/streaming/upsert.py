"""Incremental refresh of a stored yearly count table.

The counts of all fact rows entered before a cutoff are built once.  Each
refresh then counts only the rows entered since, up to a stated end, and
adds them to the stored groups.  Rows entered late (months after their
observation time) simply add to their own year's group.

A stored version is named by the entry time up to which it counts.  A
refresh reads the version that ends where its window starts and writes the
one that ends where its window ends, so it can neither skip nor repeat rows,
and running it again does nothing.  Rows without an entry time fit no
window; they are counted afresh by every refresh and kept apart from the rest.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concept_usage.operators.usage import usage_counts
from concept_usage.schema import struct_type
from concept_usage.streaming.usage_stream import COUNT_KEY
from concept_usage.streaming.versions import find_version, read_latest, write_version

STORED = struct_type(
    (("event_type", "string"), ("concept_id", "bigint"), ("event_year", "int"), ("dated", "int"), ("n", "bigint"))
)


def _label(until: datetime.datetime) -> str:
    if until.tzinfo is not None:
        raise ValueError("entry times are wall-clock times without a time zone")
    return until.strftime("until-%Y%m%dT%H%M%S.%f")


def _moment(time: datetime.datetime) -> Column:
    """The wall-clock time as it stands, whatever the time zones of Python and the session."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def _counts(obs: DataFrame, orders: DataFrame, window: Column) -> DataFrame:
    """Counts of the rows in the window of entry time and, apart, of those without one."""
    wanted = F.col("date_created").isNull() | window
    dated = F.col("date_created").isNotNull().cast("int")
    return usage_counts(
        obs.filter(wanted).withColumn("dated", dated), orders.filter(wanted).withColumn("dated", dated), keep=("dated",)
    ).select(*STORED.fieldNames())


def build_counts(folder: str, obs: DataFrame, orders: DataFrame, cutoff: datetime.datetime) -> bool:
    """Store the counts of all fact rows entered before ``cutoff`` in a new ``folder``.

    ``obs`` and ``orders`` must carry their entry time (``date_created``).
    Returns False when these counts are already there.  A rebuild, for
    instance after rows were deleted late, takes a new folder.
    """
    spark = obs.sparkSession
    if find_version(spark, folder, _label(cutoff)):
        return False
    if find_version(spark, folder):
        raise ValueError(f"{folder} holds counts up to another time; build into a new folder")
    write_version(_counts(obs, orders, F.col("date_created") < _moment(cutoff)), folder, _label(cutoff))
    return True


def add_new_rows(
    folder: str, obs: DataFrame, orders: DataFrame, since: datetime.datetime, until: datetime.datetime
) -> bool:
    """Add the fact rows entered from ``since`` to just before ``until``.

    ``since`` is the end of the build or of an earlier refresh.  ``until``
    must lie in the past of the data: a row that gets an entry time before it
    only later is not counted.  Returns False when this was done before.
    """
    spark = obs.sparkSession
    if until < since:
        raise ValueError("a refresh cannot end before it starts")
    if find_version(spark, folder, _label(until)):
        return False
    before = find_version(spark, folder, _label(since))
    if before is None:
        raise ValueError(f"{folder} holds no counts up to {since}")
    entered = F.col("date_created")
    new = _counts(obs, orders, (entered >= _moment(since)) & (entered < _moment(until)))
    stored = spark.read.schema(STORED).parquet(before).filter("dated = 1")
    merged = stored.unionByName(new).groupBy(*COUNT_KEY, "dated").agg(F.sum("n").alias("n"))
    write_version(merged, folder, _label(until))
    return True


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stored counts: event_type, concept_id, event_year, n."""
    return read_latest(spark, folder, STORED).groupBy(*COUNT_KEY).agg(F.sum("n").alias("n"))
