"""Observations and orders for use outside the site, with external codes instead of local ids.

Concept ids mean something only within one site.  The export names every
concept by its preferred external code and sets aside the rows that no code
covers, with the reason, so that the dictionary can be mended.

Scale notes.  Facts are read once and written once.  They meet the codes, one
per concept, in broadcast joins as long as the codes are small; their size is
measured first.  Beyond the limit Spark shuffles the facts instead and adaptive
execution splits frequent concepts.  Before writing, rows are gathered by year in
portions of even size, so that the number of files follows the amount of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concept_usage.functions import event_year
from concept_usage.operators.dictionary import exchangeable_codes
from concept_usage.operators.filters import live_rows
from concept_usage.session import stage

#: Codes up to this size are sent whole to every executor.
BROADCAST_BYTES = 128 << 20

COLUMNS = (
    "kind string, row_id bigint, patient_id bigint, event_time timestamp_ntz, source_name string, code string, "
    "answer_source_name string, answer_code string, value_numeric double, problem string"
)

# Folders of the export: rows with all their codes, and rows that lack one.
CODED = "coded"
SET_ASIDE = "set_aside"


def preferred_codes(concept: DataFrame, reference_map: DataFrame, term: DataFrame, source: DataFrame) -> DataFrame:
    """One external code per concept that has any: concept_id, source_name, code.

    The closest kind of link wins (same-as before the others), then the
    terminology with the smaller id, then the smaller code.  ``reference_map``
    must carry ``concept_map_type_id``.
    """
    codes = exchangeable_codes(reference_map, term, source).join(concept.select("concept_id"), "concept_id", "left_semi")
    rank = F.struct("concept_map_type_id", "concept_source_id", "code", "source_name")
    return codes.groupBy("concept_id").agg(F.min(rank).alias("best")).select("concept_id", "best.source_name", "best.code")


def _sent_whole_if_small(codes: DataFrame) -> DataFrame:
    codes = stage(codes)
    size = F.sum(F.octet_length("source_name") + F.octet_length("code") + 64)
    return F.broadcast(codes) if (codes.agg(size).first()[0] or 0) <= BROADCAST_BYTES else codes


def coded_records(obs: DataFrame, orders: DataFrame, codes: DataFrame) -> DataFrame:
    """Live observations and orders with the codes of their question and answer.

    ``obs`` must carry ``person_id`` and ``value_numeric``, ``orders``
    ``patient_id``; ``codes`` has a row per concept (:func:`preferred_codes`).
    ``problem`` is ``no_code`` where the concept has no code,
    ``no_answer_code`` where only the answer has none, and otherwise NULL.
    """
    from_obs = live_rows(obs).select(
        F.lit("obs").alias("kind"),
        F.col("obs_id").alias("row_id"),
        F.col("person_id").alias("patient_id"),
        F.col("obs_datetime").alias("event_time"),
        "concept_id",
        "value_coded",
        "value_numeric",
    )
    from_orders = live_rows(orders).select(
        F.lit("order").alias("kind"),
        F.col("order_id").alias("row_id"),
        "patient_id",
        F.col("date_created").alias("event_time"),
        "concept_id",
    )
    codes = _sent_whole_if_small(codes)
    answers = codes.select(
        F.col("concept_id").alias("value_coded"),
        F.col("source_name").alias("answer_source_name"),
        F.col("code").alias("answer_code"),
    )
    problem = F.when(F.col("code").isNull(), "no_code").when(
        F.col("value_coded").isNotNull() & F.col("answer_code").isNull(), "no_answer_code"
    )
    return (
        from_obs.unionByName(from_orders, allowMissingColumns=True)
        .join(codes, "concept_id", "left")
        .join(answers, "value_coded", "left")
        .withColumn("problem", problem)
        .select(*(c.split()[0] for c in COLUMNS.split(", ")))
    )


def write_coded_records(records: DataFrame, path: str) -> None:
    """Write records as Parquet under ``path``, which must not exist yet.

    ``part=coded`` holds the rows with all their codes and ``part=set_aside``
    the others; both are divided by ``event_year``.
    """
    part = F.when(F.col("problem").isNull(), CODED).otherwise(SET_ASIDE)
    divided = records.withColumns({"part": part, "event_year": event_year("event_time")})
    divided.hint("rebalance", "part", "event_year").write.partitionBy("part", "event_year").parquet(path)


def read_coded_records(spark: SparkSession, path: str, part: str | None = None) -> DataFrame:
    """The records that :func:`write_coded_records` wrote: one part, or both."""
    found = spark.read.schema(f"{COLUMNS}, part string, event_year int").parquet(path)
    return (found if part is None else found.where(F.col("part") == part)).drop("part", "event_year")
