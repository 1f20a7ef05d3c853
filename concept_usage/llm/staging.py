"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from concept_usage.llm.byte_text import slices
from concept_usage.session import fresh_work_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read again.

    Later steps start from the files, so a lost executor never repeats the work
    before them, and rows keep the values they were given once.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_columns(
    docs: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], added: str, column: str = "text"
) -> DataFrame:
    """``docs`` with columns that ``compute`` makes from Arrow batches of bounded text size.

    ``added`` declares the new columns; columns of the same name are replaced.
    """
    new = StructType.fromDDL(added)
    kept = docs.drop(*new.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            names = [*batch.schema.names, *new.names]
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch)], names)

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *new.fields]))
