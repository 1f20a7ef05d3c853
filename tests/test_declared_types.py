"""Casting source columns to their declared types, on rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from concept_usage.schema import conform_column


def test_boolean_flags_and_zero_dates(spark):
    rows = spark.sql("select true voided, '0000-00-00 00:00:00' at")
    row = rows.select(conform_column("voided", "int"), conform_column("at", "timestamp_ntz")).first()
    assert (row["voided"], row["at"]) == (1, None)


@pytest.mark.parametrize("value, kind", [("'deleted'", "int"), ("99999999999999999999", "bigint")])
def test_ids_and_flags_that_do_not_fit_fail(spark, value, kind):
    with pytest.raises(PySparkException):
        spark.sql(f"select {value} v").select(conform_column("v", kind)).collect()
