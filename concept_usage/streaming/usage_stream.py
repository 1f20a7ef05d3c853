"""Yearly usage counts, and the whole report, kept current from fact streams.

Observations and orders arrive as file streams (new Parquet files in a
landing folder).  There is no watermark, because a row entered years after its
observation time must still count in its own year.

Each micro-batch adds its uses to the counts before it and writes the sum as
Parquet into the ``counts`` folder of the checkpoint.  These counts hold one row
per (role, id, year), so they stay vocabulary-sized however long the stream
runs.  Being files rather than streaming state, they take no memory between
micro-batches, and they are split by their size instead of into a fixed number
of partitions, each with its own files and commits.

``foreachBatch`` then writes the counts, or the report made from them, as a new
version named by the micro-batch.  Spark's checkpoint records which files each
micro-batch read.  A micro-batch that is replayed after a restart starts from
the same earlier counts again, so no row is skipped or counted twice.

For the report, each version is made from the counts and the static
dictionary tables, so a concept enters the dictionary section with its first
live use, and changes in the dictionary show in the next version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from concept_usage.operators.usage import usage_roles
from concept_usage.plans.prevalence import report_from_counts
from concept_usage.schema import struct_type, table_schema
from concept_usage.sinks import fs
from concept_usage.sources.tables import SourceTables
from concept_usage.streaming.versions import find_version, write_version

COUNT_KEY = ["event_type", "concept_id", "event_year"]
COUNT_SCHEMA = struct_type(
    (("event_type", "string"), ("concept_id", "bigint"), ("event_year", "int"), ("n", "bigint"))
)

# Superseded versions that a running stream leaves for readers still at work on them.
KEPT_VERSIONS = 5

# Counts kept in the checkpoint: the latest, and those that a replay of the latest micro-batch starts from.
KEPT_COUNTS = 2


def fact_stream(
    spark: SparkSession,
    path: str,
    table: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """A fact table read as a stream of Parquet files arriving under ``path``.

    Only the declared columns are read.  ``file_pattern`` limits the files
    taken (for a folder that holds other tables too).
    """
    reader = spark.readStream.schema(table_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(path)


def _label(batch_id: int) -> str:
    return f"batch-{batch_id:020d}"


def _counts_before(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """The counts of all rows that came before this micro-batch."""
    if batch_id == 0:
        return spark.createDataFrame([], COUNT_SCHEMA)
    path = find_version(spark, store, _label(batch_id - 1))
    if path is None:
        raise ValueError(f"{store} lacks the counts before micro-batch {batch_id}; start anew with a new checkpoint")
    return spark.read.schema(COUNT_SCHEMA).parquet(path)


def _start(
    obs_stream: DataFrame,
    orders_stream: DataFrame,
    folder: str,
    checkpoint: str,
    result: Callable[[DataFrame], DataFrame],
    available_now: bool,
) -> StreamingQuery:
    """Start the stream that writes ``result(all counts so far)`` after every micro-batch."""
    spark = obs_stream.sparkSession
    if find_version(spark, folder) and not fs.exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{folder} holds the results of another stream; a new checkpoint needs a new folder")
    store = f"{checkpoint.rstrip('/')}/counts"
    stored: list[str] = []
    written: list[str] = []

    def write_batch(uses: DataFrame, batch_id: int) -> None:
        # one aggregation over both: tasks combine their own rows first, so few rows are shuffled
        added = _counts_before(spark, store, batch_id).unionByName(uses.withColumn("n", F.lit(1).cast("bigint")))
        counts = added.groupBy(*COUNT_KEY).agg(F.sum("n").alias("n"))
        stored.append(write_version(counts, store, _label(batch_id)))
        counts = spark.read.schema(COUNT_SCHEMA).parquet(stored[-1])
        written.append(write_version(result(counts), folder, _label(batch_id)))
        for paths, kept in ((stored, KEPT_COUNTS), (written, KEPT_VERSIONS)):
            while len(paths) > kept:
                fs.remove_own_folder(spark, paths.pop(0))

    writer = (
        usage_roles(obs_stream, orders_stream)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_usage_counts_stream(
    obs_stream: DataFrame, orders_stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps ``folder`` equal to the counts of all rows so far.

    Read them with ``read_latest(spark, folder, COUNT_SCHEMA)``.  The folder
    belongs to the checkpoint: a new checkpoint needs a new folder.
    """
    return _start(obs_stream, orders_stream, folder, checkpoint, lambda counts: counts, available_now)


def start_report_stream(
    obs_stream: DataFrame,
    orders_stream: DataFrame,
    dictionary: SourceTables,
    folder: str,
    checkpoint: str,
    escape: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps ``folder`` equal to the report over all rows so far.

    ``dictionary`` supplies the static dictionary tables; its fact tables
    are not read.  Read the report with ``read_latest(spark, folder, REPORT_SCHEMA)``.
    """

    def report(counts: DataFrame) -> DataFrame:
        return report_from_counts(dictionary, counts, escape)

    return _start(obs_stream, orders_stream, folder, checkpoint, report, available_now)
