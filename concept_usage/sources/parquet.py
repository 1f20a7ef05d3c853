"""Parquet snapshots of the source tables.

A snapshot folder holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Reads go through
the declared schema, so only the declared columns reach the scan's
``ReadSchema`` and filters on them are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concept_usage.schema import TABLE_NAMES, conform
from concept_usage.sources.tables import SourceTables


def table_path(folder: str, table: str) -> str:
    """Location of one table's snapshot inside ``folder``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_parquet_table(
    spark: SparkSession,
    folder: str,
    table: str,
    with_entry_time: bool = False,
    with_patient: bool = False,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """One source table from a snapshot folder, with its declared schema.

    ``with_entry_time`` keeps a fact table's entry time as well,
    ``with_patient`` its patient id, and ``also`` the further columns it names.
    """
    return conform(spark.read.parquet(table_path(folder, table)), table, with_entry_time, with_patient, also)


def read_raw_parquet_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One source table exactly as stored, with every stored column."""
    return spark.read.parquet(table_path(folder, table))


def read_parquet_tables(spark: SparkSession, folder: str) -> SourceTables:
    """All nine source tables of a snapshot folder, each opened on first use."""
    return SourceTables(**{t: (lambda t=t: read_parquet_table(spark, folder, t)) for t in TABLE_NAMES})
