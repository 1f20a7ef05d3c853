"""Readers for the nine source tables: Parquet snapshots and JDBC."""

from concept_usage.sources.jdbc import (
    jdbc_options,
    jdbc_query_scan,
    jdbc_table_scan,
    read_jdbc_tables,
)
from concept_usage.sources.parquet import read_parquet_table, read_parquet_tables
from concept_usage.sources.tables import SourceTables

__all__ = [
    "SourceTables",
    "jdbc_options",
    "jdbc_query_scan",
    "jdbc_table_scan",
    "read_jdbc_tables",
    "read_parquet_table",
    "read_parquet_tables",
]
