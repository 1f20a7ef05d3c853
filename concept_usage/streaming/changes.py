"""Yearly usage counts kept current from a stream of entries and deletions.

A deleted row is taken out of the count that it was once part of.  Each change
carries the whole row, so an entry adds one to the row's groups and a deletion
takes one away, in whatever order the two arrive.  A change that arrives twice
is recognised by the row's id and counts once.

The stream therefore remembers the id of every change it has seen.  That state
grows with the fact tables.  It is spread over all executors by row id, and
kept on their disks where the session uses the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).  The counts themselves stay
as small as the report's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from concept_usage.functions import event_year
from concept_usage.schema import OBS_CONCEPT, OBS_VALUE, ORDER, struct_type
from concept_usage.sinks import fs
from concept_usage.streaming.usage_stream import COUNT_KEY, COUNT_SCHEMA, KEPT_VERSIONS
from concept_usage.streaming.versions import find_version, read_latest, write_version

#: A change of one fact row: ``deleted`` is 0 for its entry and 1 for its deletion.
CHANGE_SCHEMA = struct_type(
    (
        ("table_name", "string"),
        ("row_id", "bigint"),
        ("concept_id", "bigint"),
        ("value_coded", "bigint"),
        ("event_time", "timestamp_ntz"),
        ("deleted", "int"),
    )
)


def as_changes(facts: DataFrame, table: str, deleted: bool) -> DataFrame:
    """Rows of ``obs`` or ``clinical_orders`` as changes that enter or delete them."""
    is_obs = table == "obs"
    return facts.select(
        F.lit(table).alias("table_name"),
        F.col("obs_id" if is_obs else "order_id").alias("row_id"),
        "concept_id",
        (F.col("value_coded") if is_obs else F.lit(None).cast("bigint")).alias("value_coded"),
        F.col("obs_datetime" if is_obs else "date_created").alias("event_time"),
        F.lit(int(deleted)).alias("deleted"),
    )


def change_counts(changes: DataFrame) -> DataFrame:
    """Entries less deletions per group: event_type, concept_id, event_year, n."""
    is_obs = F.col("table_name") == "obs"
    uses = F.array(
        F.struct(F.when(is_obs, F.lit(OBS_CONCEPT)).otherwise(F.lit(ORDER)).alias("event_type"), F.col("concept_id")),
        F.struct(F.lit(OBS_VALUE).alias("event_type"), F.col("value_coded").alias("concept_id")),
    )
    return (
        changes.select(
            event_year("event_time").alias("event_year"), (1 - 2 * F.col("deleted")).alias("change"), F.inline(uses)
        )
        .where((F.col("event_type") != OBS_VALUE) | F.col("concept_id").isNotNull())
        .groupBy(*COUNT_KEY)
        .agg(F.sum("change").cast("bigint").alias("n"))
    )


def _label(batch_id: int) -> str:
    return f"batch-{batch_id:020d}"


def start_change_stream(
    changes: DataFrame, folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps ``folder`` equal to the counts of all rows entered and not deleted.

    ``changes`` is a stream with :data:`CHANGE_SCHEMA`.  Each micro-batch adds
    what its new changes amount to onto the version before it, and writes the
    sum as the next one.  A micro-batch that is replayed after a restart starts
    from the same version again, so no change is applied twice.  Read the
    counts with :func:`read_counts`.  The folder belongs to the checkpoint: a
    new checkpoint needs a new folder.
    """
    spark = changes.sparkSession
    if find_version(spark, folder) and not fs.exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{folder} holds the results of another stream; a new checkpoint needs a new folder")
    written: list[str] = []

    def apply(new: DataFrame, batch_id: int) -> None:
        counts = change_counts(new)
        if batch_id:
            before = find_version(spark, folder, _label(batch_id - 1))
            if before is None:
                raise ValueError(f"{folder} lacks the counts before micro-batch {batch_id}")
            counts = counts.unionByName(spark.read.schema(COUNT_SCHEMA).parquet(before))
        # a deletion may arrive before its entry, so a group can be below zero for a while
        merged = counts.groupBy(*COUNT_KEY).agg(F.sum("n").alias("n")).where("n <> 0")
        written.append(write_version(merged, folder, _label(batch_id)))
        while len(written) > KEPT_VERSIONS:
            fs.remove_own_folder(spark, written.pop(0))

    writer = (
        changes.dropDuplicates(["table_name", "row_id", "deleted"])
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest counts: event_type, concept_id, event_year, n."""
    return read_latest(spark, folder, COUNT_SCHEMA).where("n > 0")
