"""Double entries: fact rows that repeat an earlier row of the same content.

A form saved twice, or a sync that resends a batch, stores the same
observation or order again under a new row id, seconds after the first.
Both copies are live and both are counted, so use counts of the concepts
involved are inflated.  Listing the repeats lets a report be read with and
without them.

Rows are compared within a window over all their content columns.  That takes
one read and one shuffle, and a window holds only the repeats of one entry:
patient, visit and time are part of the content, so a frequent concept is
spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def double_entries(df: DataFrame, row_id: str, entered: str, voided: str = "voided") -> DataFrame:
    """Rows of ``df`` that repeat an earlier row, whatever was entered in between.

    Every column of ``df`` other than ``row_id`` and ``entered`` is compared
    (NULL equal to NULL).  Earlier means a smaller entry time, then a smaller
    row id; rows without an entry time come first.  Columns: row_id,
    previous_row_id (the last such row before it), seconds_after (entry time
    difference; NULL when either entry time is unknown), voided.
    """
    content = [c for c in df.columns if c not in (row_id, entered)]
    same = Window.partitionBy(*content).orderBy(F.col(entered).asc_nulls_first(), F.col(row_id).asc())
    before = F.lag(F.struct(F.col(row_id).alias("row_id"), F.col(entered).cast("timestamp_ntz").alias("entered")))
    return (
        df.withColumn("_before", before.over(same))
        .filter(F.col("_before").isNotNull())
        .select(
            F.col(row_id).cast("bigint").alias("row_id"),
            F.col("_before.row_id").cast("bigint").alias("previous_row_id"),
            (
                F.timestamp_diff("MICROSECOND", F.col("_before.entered"), F.col(entered).cast("timestamp_ntz"))
                / F.lit(1_000_000.0)
            ).alias("seconds_after"),
            F.col(voided).cast("int").alias("voided"),
        )
    )
