"""Summaries of vocabulary use built on the yearly usage counts.

The counts (event_type, concept_id, event_year, n) are the only input
derived from fact tables; they are bounded by 3 x ids x years, so every
window, join and aggregation here works on vocabulary-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concept_usage.operators.dictionary import used_concepts, valid_links


def usage_totals_by_concept(counts: DataFrame) -> DataFrame:
    """Total use per role and concept over all years, with first and last year.

    Columns: event_type, concept_id, total_n, first_year, last_year,
    years_used (distinct non-NULL years).
    """
    return counts.groupBy("event_type", "concept_id").agg(
        F.sum("n").cast("bigint").alias("total_n"),
        F.min("event_year").alias("first_year"),
        F.max("event_year").alias("last_year"),
        F.count_distinct("event_year").cast("int").alias("years_used"),
    )


def yearly_usage_by_class(counts: DataFrame, concept: DataFrame, concept_class: DataFrame) -> DataFrame:
    """Yearly use per concept class and role.

    Each count is attributed to its concept's class (NULL for unknown or NULL
    ids).  Columns: class_id, class_name, event_type, event_year, n,
    concepts (distinct non-NULL ids counted).
    """
    classes = concept_class.select(F.col("concept_class_id").alias("class_id"), F.col("name").alias("class_name"))
    return (
        counts.join(concept.select("concept_id", "class_id"), "concept_id", "left")
        .join(classes, "class_id", "left")
        .groupBy("class_id", "class_name", "event_type", "event_year")
        .agg(F.sum("n").cast("bigint").alias("n"), F.count_distinct("concept_id").alias("concepts"))
    )


def top_question_concepts_per_year(question_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recorded question concepts of each calendar year, ties kept.

    ``rank`` is 1 + the number of concepts with a larger count that year.
    Spark applies the rank limit inside each task before the shuffle by year,
    so only the per-task leaders move.  Columns: event_year, rank, concept_id, n.
    """
    by_year = Window.partitionBy("event_year").orderBy(F.col("n").desc())
    return (
        question_counts.filter(F.col("event_year").isNotNull())
        .withColumn("rank", F.rank().over(by_year))
        .filter(F.col("rank") <= k)
        .select("event_year", F.col("rank").cast("int").alias("rank"), "concept_id", "n")
    )


def approx_used_concepts_per_year(roles: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct concepts per role and year, from one pass over the uses.

    ``roles`` holds one row per counted use (event_type, concept_id,
    event_year).  Each estimate is a HyperLogLog++ sketch merged across tasks;
    with the default relative standard deviation of 1% the estimate stays
    well within 5% of the exact count.  Columns: event_type, event_year,
    distinct_concepts.
    """
    return roles.groupBy("event_type", "event_year").agg(
        F.approx_count_distinct("concept_id", relative_sd).cast("double").alias("distinct_concepts")
    )


def reference_source_coverage(
    concept: DataFrame, reference_map: DataFrame, term: DataFrame, source: DataFrame, used_ids: DataFrame
) -> DataFrame:
    """Per terminology, the used concepts with at least one valid code in it.

    Columns: concept_source_id, source_name, mapped_concepts, share (of all
    used concepts; 0 when none are used).
    """
    used = used_concepts(concept, used_ids).select("concept_id")
    used_total = used.agg(F.count(F.lit(1))).scalar()
    mapped = (
        valid_links(reference_map, term, source)
        .join(used, "concept_id", "left_semi")
        .groupBy("concept_source_id")
        .agg(F.count_distinct("concept_id").alias("mapped_concepts"))
    )
    mapped_concepts = F.coalesce(F.col("mapped_concepts"), F.lit(0)).cast("bigint")
    return (
        source.select("concept_source_id", F.col("name").alias("source_name"))
        .join(mapped, "concept_source_id", "left")
        .select(
            "concept_source_id",
            "source_name",
            mapped_concepts.alias("mapped_concepts"),
            F.when(used_total > 0, mapped_concepts / used_total).otherwise(F.lit(0.0)).alias("share"),
        )
    )


def used_concept_mappings_long(
    concept: DataFrame, reference_map: DataFrame, term: DataFrame, source: DataFrame, used_ids: DataFrame
) -> DataFrame:
    """External codes of used concepts as rows rather than one folded string.

    One row per used concept, terminology and code among its valid links;
    ``links`` counts the map rows behind it.  Columns: concept_id,
    concept_source_id, source_name, code, links.
    """
    used = used_concepts(concept, used_ids).select("concept_id")
    return (
        valid_links(reference_map, term, source)
        .join(used, "concept_id", "left_semi")
        .groupBy("concept_id", "concept_source_id", "source_name", "code")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def yearly_usage_by_external_code(
    counts: DataFrame, concept: DataFrame, reference_map: DataFrame, term: DataFrame, source: DataFrame
) -> DataFrame:
    """Yearly use per code of each external terminology, to compare use beyond local ids.

    A concept with several codes counts under each, once; uses of ids without
    any code go to a NULL code.  Columns: concept_source_id, source_name,
    code, event_type, event_year, concepts (distinct non-NULL ids), n.
    """
    codes = (
        valid_links(reference_map, term, source)
        .join(concept.select("concept_id"), "concept_id", "left_semi")
        .select("concept_id", "concept_source_id", "source_name", "code")
        .distinct()
    )
    return (
        counts.join(codes, "concept_id", "left")
        .groupBy("concept_source_id", "source_name", "code", "event_type", "event_year")
        .agg(F.count("concept_id").alias("concepts"), F.sum("n").cast("bigint").alias("n"))
    )
