"""Pooling the saved reports of several sites.

Local concept ids mean nothing outside their site, but external codes do.  The
codes of a concept stand in one text of its site's report, written with
separators inside names and codes escaped, so that it can be taken apart again.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concept_usage.plans.export import ExportSettings, read_report_csv
from concept_usage.schema import CONCEPT

#: The separator between tokens: a comma that no backslash escapes, and a space.
BETWEEN_TOKENS = r"(?<!\\), "


def read_site_reports(spark: SparkSession, sites: Mapping[str, ExportSettings]) -> DataFrame:
    """The saved reports of all ``sites`` in one table of text columns, with a column ``site``."""
    reports = [read_report_csv(spark, saved).withColumn("site", F.lit(site)) for site, saved in sites.items()]
    return reduce(DataFrame.unionByName, reports)


def pool_reports(reports: DataFrame) -> DataFrame:
    """How many sites use each external code, and how often.

    ``reports`` holds report rows with escaped mappings and their ``site``.  A
    concept with several codes counts under each; counts of concepts without a
    code go to a NULL mapping.  Columns: mapping (a token as written),
    event_type, sites, n.
    """
    tokens = (
        reports.where((F.col("event_type") == CONCEPT) & (F.col("mappings") != ""))
        .select("site", "concept_id", F.explode(F.split("mappings", BETWEEN_TOKENS)).alias("mapping"))
        .distinct()
    )
    return (
        reports.where(F.col("event_type") != CONCEPT)
        .select("site", "event_type", "concept_id", F.col("n").cast("bigint").alias("n"))
        .join(tokens, ["site", "concept_id"], "left")
        .groupBy("mapping", "event_type")
        .agg(F.count_distinct("site").alias("sites"), F.sum("n").alias("n"))
    )
