"""Data-quality views of the vocabulary and its use.

Each answers a question a site asks while cleaning its dictionary: which
counted ids get no dictionary row and why, which concepts nobody uses,
which retired concepts are still in use, which map rows are broken,
which concepts have several English names, and whose recorded values
contradict the stated datatype.  Fact tables enter only through
usage counts or the distinct used ids, both partially aggregated before any
shuffle; everything else is vocabulary-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concept_usage.functions import fold_case
from concept_usage.operators.dictionary import english_names, used_concepts, valid_links
from concept_usage.operators.filters import live_rows
from concept_usage.schema import OBS_CONCEPT, OBS_VALUE, ORDER


def counted_ids_without_dictionary(
    used_ids: DataFrame,
    concept: DataFrame,
    concept_name: DataFrame,
    concept_class: DataFrame,
    concept_datatype: DataFrame,
) -> DataFrame:
    """Counted ids that get no dictionary row, with the first reason that applies.

    Reasons, in order: ``unknown_concept`` (not in ``concept``), ``no_class``,
    ``no_datatype``, ``no_english_name``.  Columns: concept_id, reason.
    """
    ids = used_ids.filter(F.col("concept_id").isNotNull()).select("concept_id")
    known = concept.select("concept_id", "class_id", "datatype_id", F.lit(True).alias("_known"))
    classes = concept_class.select(F.col("concept_class_id").alias("class_id"), F.lit(True).alias("_class"))
    datatypes = concept_datatype.select(
        F.col("concept_datatype_id").alias("datatype_id"), F.lit(True).alias("_datatype")
    )
    named = english_names(concept_name).select("concept_id").distinct().withColumn("_named", F.lit(True))
    joined = (
        ids.join(known, "concept_id", "left")
        .join(classes, "class_id", "left")
        .join(datatypes, "datatype_id", "left")
        .join(named, "concept_id", "left")
    )
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_concept"))
        .when(F.col("_class").isNull(), F.lit("no_class"))
        .when(F.col("_datatype").isNull(), F.lit("no_datatype"))
        .when(F.col("_named").isNull(), F.lit("no_english_name"))
    )
    return joined.select("concept_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def unused_concepts(concept: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Concepts that no live observation or order uses: concept_id, class_id, retired, date_created."""
    return concept.join(used_ids.select("concept_id"), "concept_id", "left_anti").select(
        "concept_id", "class_id", "retired", "date_created"
    )


def retired_concepts_in_use(concept: DataFrame, counts: DataFrame) -> DataFrame:
    """Retired concepts still used, with their use per role and last year of use.

    Columns: concept_id, question_n, answer_n, order_n, last_year.
    """

    def role_total(role: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("event_type") == F.lit(role), F.col("n"))), F.lit(0)).cast("bigint")

    per_concept = counts.groupBy("concept_id").agg(
        role_total(OBS_CONCEPT).alias("question_n"),
        role_total(OBS_VALUE).alias("answer_n"),
        role_total(ORDER).alias("order_n"),
        F.max("event_year").alias("last_year"),
    )
    retired = concept.filter(F.col("retired") == 1).select("concept_id")
    return retired.join(per_concept, "concept_id", "inner").select(
        "concept_id", "question_n", "answer_n", "order_n", "last_year"
    )


def dangling_reference_links(
    concept: DataFrame, reference_map: DataFrame, term: DataFrame, source: DataFrame
) -> DataFrame:
    """Map rows with a broken link: concept_id, concept_reference_term_id, problem.

    ``problem`` is the first of ``missing_concept``, ``missing_term`` and
    ``missing_source`` (the term's terminology) that applies.
    """
    concepts = concept.select("concept_id", F.lit(True).alias("_concept"))
    terms = term.select("concept_reference_term_id", "concept_source_id", F.lit(True).alias("_term"))
    sources = source.select("concept_source_id", F.lit(True).alias("_source"))
    joined = (
        reference_map.select("concept_id", "concept_reference_term_id")
        .join(concepts, "concept_id", "left")
        .join(terms, "concept_reference_term_id", "left")
        .join(sources, "concept_source_id", "left")
    )
    problem = (
        F.when(F.col("_concept").isNull(), F.lit("missing_concept"))
        .when(F.col("_term").isNull(), F.lit("missing_term"))
        .when(F.col("_source").isNull(), F.lit("missing_source"))
    )
    return joined.select("concept_id", "concept_reference_term_id", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def multiple_english_names(concept: DataFrame, concept_name: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Used concepts with two or more English name rows.

    Columns: concept_id, distinct_names (equal ignoring case and trailing
    spaces count once), name_rows.
    """
    used = used_concepts(concept, used_ids).select("concept_id")
    return (
        english_names(concept_name)
        .join(used, "concept_id", "left_semi")
        .groupBy("concept_id")
        .agg(
            F.count_distinct(fold_case("name")).alias("distinct_names"),
            F.count(F.lit(1)).alias("name_rows"),
        )
        .filter(F.col("name_rows") >= 2)
    )


def unmapped_used_concepts(
    concept: DataFrame, reference_map: DataFrame, term: DataFrame, source: DataFrame, used_ids: DataFrame
) -> DataFrame:
    """Used concepts with no valid external code: concept_id, map_rows.

    ``map_rows`` counts the concept's map rows of any kind, broken ones and
    repeats included.
    """
    used = used_concepts(concept, used_ids).select("concept_id")
    mapped = valid_links(reference_map, term, source).select("concept_id")
    map_rows = reference_map.groupBy("concept_id").agg(F.count(F.lit(1)).alias("map_rows"))
    return (
        used.join(mapped, "concept_id", "left_anti")
        .join(map_rows, "concept_id", "left")
        .select("concept_id", F.coalesce("map_rows", F.lit(0)).cast("bigint").alias("map_rows"))
    )


def recorded_value_kinds(obs: DataFrame, concept: DataFrame, concept_datatype: DataFrame) -> DataFrame:
    """Kinds of value recorded for each question concept, against its stated datatype.

    Live observations only; ``obs`` must carry all three value columns.  An
    observation counts under each kind of value that it holds.  It conflicts
    when the datatype is Coded, Numeric or Text (ignoring case and trailing
    spaces) and it holds a value of another of these kinds.  Columns:
    concept_id, datatype_name, n, n_coded, n_numeric, n_text, n_empty,
    n_conflicting.
    """
    coded, numeric, text = (F.col(c).isNotNull() for c in ("value_coded", "value_numeric", "value_text"))
    kinds = (
        live_rows(obs)
        .groupBy(F.col("concept_id").cast("bigint").alias("concept_id"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(coded).alias("n_coded"),
            F.count_if(numeric).alias("n_numeric"),
            F.count_if(text).alias("n_text"),
            F.count_if(~(coded | numeric | text)).alias("n_empty"),
            F.count_if(numeric | text).alias("not_coded"),
            F.count_if(coded | text).alias("not_numeric"),
            F.count_if(coded | numeric).alias("not_text"),
        )
    )
    datatypes = concept_datatype.select(
        F.col("concept_datatype_id").alias("datatype_id"), F.col("name").alias("datatype_name")
    )
    stated = fold_case("datatype_name")
    conflicting = (
        F.when(stated == "CODED", F.col("not_coded"))
        .when(stated == "NUMERIC", F.col("not_numeric"))
        .when(stated == "TEXT", F.col("not_text"))
        .otherwise(F.lit(0))
    )
    return (
        kinds.join(concept.select("concept_id", "datatype_id"), "concept_id", "left")
        .join(datatypes, "datatype_id", "left")
        .select(
            "concept_id",
            "datatype_name",
            "n",
            "n_coded",
            "n_numeric",
            "n_text",
            "n_empty",
            conflicting.cast("bigint").alias("n_conflicting"),
        )
    )
