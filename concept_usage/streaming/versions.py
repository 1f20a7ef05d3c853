"""Complete copies of a small result, each in a folder of its own.

Counts and reports are small (bounded by ids x years), so every change
writes the whole result again, as Parquet, into a new folder::

    <folder>/<label>-<unique part>/

Labels sort in the order of the states that they name (a micro-batch, an
entry time).  A version counts once Spark has put its ``_SUCCESS`` file there,
so a write that stops midway changes nothing.  Two writers never share a
folder, and because each version is complete, no writer can lose another's
rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from concept_usage.sinks import fs


def write_version(rows: DataFrame, folder: str, label: str) -> str:
    """Write ``rows`` as a complete version; returns its path."""
    path = f"{folder.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return path


def find_version(spark: SparkSession, folder: str, label: str = "") -> str | None:
    """The path of the last complete version, or of the one with this ``label``."""
    for path in reversed(fs.sub_folders(spark, folder)):
        if fs.base_name(path).startswith(f"{label}-" if label else "") and fs.exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def read_latest(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of the last complete version (none before the first one)."""
    path = find_version(spark, folder)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)
