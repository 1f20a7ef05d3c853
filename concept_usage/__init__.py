"""Concept usage: how a clinical vocabulary is used in medical records.

From a site's observations, orders and concept dictionary this package
counts how often each concept is used per calendar year as an observation's
question, as a coded answer and as an order; describes the concepts in use
by English name, class, datatype and external terminology codes; and writes
the combined prevalence report as CSV.  Every step is a Spark DataFrame
operation built from Spark's own functions, so it runs unchanged from a
laptop to a cluster.
"""

from concept_usage.plans.prevalence import (
    concept_dictionary,
    mapping_list,
    prevalence_report,
    report_section_sizes,
    usage_count_sections,
)
from concept_usage.sources import SourceTables, read_jdbc_tables, read_parquet_tables

__all__ = [
    "SourceTables",
    "concept_dictionary",
    "mapping_list",
    "prevalence_report",
    "read_jdbc_tables",
    "read_parquet_tables",
    "report_section_sizes",
    "usage_count_sections",
]
