"""The concept prevalence report and its parts.

The report answers: which concepts does this site use, what are their
external codes, and how often was each used per year as a question, a coded
answer or an order?  It stacks four sections in one ten-column layout:

* ``concept`` rows: one per used concept and English name, with class,
  datatype, retired flag, creation time and the folded external codes;
* ``obs_concept``, ``obs_value`` and ``order`` rows: yearly use counts.

Plan shape.  Each fact table is scanned once: :func:`usage_counts` produces
all three count sections, and the set of used concepts is taken from those
same counts (both apply the same ``voided = 0`` filter, and a NULL id never
matches a concept).  The counts are staged in the checkpoint folder
(:func:`concept_usage.session.stage`) because the optimizer would otherwise
prune each of their two readers differently and scan the facts again for
each.  They hold at most 3 x ids x years rows, so staging them is cheap, and
everything after them is vocabulary-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concept_usage.operators.dictionary import described_concepts, used_concepts
from concept_usage.operators.report import count_sections, report_layout, stack_sections
from concept_usage.operators.usage import usage_counts, used_concept_ids
from concept_usage.schema import CONCEPT
from concept_usage.session import stage
from concept_usage.sources.tables import SourceTables


def dictionary_section(tables: SourceTables, used_ids: DataFrame, escape: bool = False) -> DataFrame:
    """``concept`` rows of the report for the concepts whose ids are in ``used_ids``."""
    used = used_concepts(tables.concept, used_ids.select("concept_id").distinct())
    described = described_concepts(
        used,
        tables.concept_name,
        tables.concept_class,
        tables.concept_datatype,
        tables.concept_reference_map,
        tables.concept_reference_term,
        tables.concept_reference_source,
        escape,
    )
    return report_layout(described.withColumnRenamed("retired", "is_retired"), CONCEPT)


def concept_dictionary(tables: SourceTables, escape: bool = False) -> DataFrame:
    """The ``concept`` section alone, in report layout.

    With ``escape`` every ``,`` and ``:`` inside source names and codes is
    preceded by a backslash, so tokens split unambiguously.
    """
    return dictionary_section(tables, used_concept_ids(tables.obs, tables.clinical_orders), escape)


def usage_count_sections(tables: SourceTables) -> DataFrame:
    """The three count sections in report layout, without dictionary rows."""
    return count_sections(usage_counts(tables.obs, tables.clinical_orders))


def report_from_counts(tables: SourceTables, counts: DataFrame, escape: bool = False) -> DataFrame:
    """The report for precomputed usage counts (event_type, concept_id, event_year, n)."""
    return stack_sections(dictionary_section(tables, counts, escape), count_sections(counts))


def prevalence_report(tables: SourceTables, escape: bool = False) -> DataFrame:
    """The whole prevalence report: dictionary rows and the three count sections.

    Runs the fact scans at once (the counts are staged); the returned
    DataFrame reads only staged counts and dictionary tables.
    """
    counts = stage(usage_counts(tables.obs, tables.clinical_orders))
    return report_from_counts(tables, counts, escape)


def mapping_list(tables: SourceTables, escape: bool = False) -> DataFrame:
    """Folded external codes per concept and English name, over the whole vocabulary.

    Every concept with class and datatype rows takes part, used or not.
    Columns: concept_id, english_name, mappings.
    """
    described = described_concepts(
        tables.concept,
        tables.concept_name,
        tables.concept_class,
        tables.concept_datatype,
        tables.concept_reference_map,
        tables.concept_reference_term,
        tables.concept_reference_source,
        escape,
    )
    return described.select("concept_id", "english_name", "mappings")


def report_section_sizes(report: DataFrame) -> DataFrame:
    """Rows, summed counts and NULL mappings per report section.

    Columns: event_type, report_rows, total_n (NULL for ``concept``),
    null_mappings (0 for count sections).
    """
    return report.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum("n").alias("total_n"),
        F.sum(F.when((F.col("event_type") == F.lit(CONCEPT)) & F.col("mappings").isNull(), 1).otherwise(0))
        .cast("bigint")
        .alias("null_mappings"),
    )
