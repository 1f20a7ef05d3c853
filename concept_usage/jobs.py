"""Ready-to-run jobs over a folder of Parquet snapshots of the source tables.

Each function takes a Spark session and the folder that holds
``<table>.parquet`` for the nine source tables, and returns a DataFrame.
Export jobs write into a fresh folder under the session's checkpoint folder
(shared storage on a cluster) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concept_usage.operators import (
    analytics,
    dictionary,
    double_entries,
    episodes,
    filters,
    gaps,
    hierarchy,
    names,
    panels,
    quality,
    release,
    results,
    same_meaning,
    timeliness,
    usage,
)
from concept_usage.operators.report import count_sections
from concept_usage.plans import coded_records, export, prevalence
from concept_usage.session import fresh_work_dir
from concept_usage.sinks.csv import FOLDER
from concept_usage.sources.parquet import read_parquet_table, read_parquet_tables, read_raw_parquet_table
from concept_usage.schema import TABLE_NAMES
from concept_usage.streaming import upsert

# -- scans -------------------------------------------------------------------


def scan_obs(spark: SparkSession, folder: str) -> DataFrame:
    """Observation facts with the declared schema."""
    return read_parquet_table(spark, folder, "obs")


def scan_clinical_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order facts with the declared schema."""
    return read_parquet_table(spark, folder, "clinical_orders")


def scan_concept(spark: SparkSession, folder: str) -> DataFrame:
    """Concepts with the declared schema."""
    return read_parquet_table(spark, folder, "concept")


def scan_concept_name(spark: SparkSession, folder: str) -> DataFrame:
    """Concept names in every locale and kind."""
    return read_parquet_table(spark, folder, "concept_name")


def scan_concept_class(spark: SparkSession, folder: str) -> DataFrame:
    """The concept class lookup."""
    return read_parquet_table(spark, folder, "concept_class")


def scan_concept_datatype(spark: SparkSession, folder: str) -> DataFrame:
    """The concept datatype lookup."""
    return read_parquet_table(spark, folder, "concept_datatype")


def scan_concept_reference_map(spark: SparkSession, folder: str) -> DataFrame:
    """Links from concepts to external terms."""
    return read_parquet_table(spark, folder, "concept_reference_map")


def scan_concept_reference_term(spark: SparkSession, folder: str) -> DataFrame:
    """External terminology codes."""
    return read_parquet_table(spark, folder, "concept_reference_term")


def scan_concept_reference_source(spark: SparkSession, folder: str) -> DataFrame:
    """External terminologies."""
    return read_parquet_table(spark, folder, "concept_reference_source")


# -- filters and projections ----------------------------------------------------


def live_obs(spark: SparkSession, folder: str) -> DataFrame:
    """Observations that are not deleted."""
    return filters.live_rows(scan_obs(spark, folder))


def live_clinical_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that are not deleted."""
    return filters.live_rows(scan_clinical_orders(spark, folder))


def coded_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Live observations with a coded answer."""
    return filters.coded_answers(scan_obs(spark, folder)).select("obs_id", "concept_id", "value_coded", "obs_datetime")


def english_names(spark: SparkSession, folder: str) -> DataFrame:
    """Live, fully specified English concept names."""
    return filters.english_names(scan_concept_name(spark, folder))


def obs_event_years(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar year of every observation."""
    return usage.obs_event_years(scan_obs(spark, folder))


# -- dictionary ------------------------------------------------------------------


def english_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """English names collapsed when equal ignoring case and trailing spaces."""
    return dictionary.english_name_groups(scan_concept_name(spark, folder))


def concept_name_join(spark: SparkSession, folder: str) -> DataFrame:
    """Concepts paired with each English name."""
    return dictionary.concept_name_join(scan_concept(spark, folder), scan_concept_name(spark, folder))


def concept_class_datatype(spark: SparkSession, folder: str) -> DataFrame:
    """Concepts with class and datatype names."""
    return dictionary.concept_class_datatype(
        scan_concept(spark, folder), scan_concept_class(spark, folder), scan_concept_datatype(spark, folder)
    )


def concept_mapping_links(spark: SparkSession, folder: str) -> DataFrame:
    """Concepts with every external term they map to."""
    t = read_parquet_tables(spark, folder)
    return dictionary.concept_mapping_links(
        t.concept, t.concept_reference_map, t.concept_reference_term, t.concept_reference_source
    )


def mapping_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The ``source:code`` token of every map row."""
    t = read_parquet_tables(spark, folder)
    return dictionary.mapping_tokens(t.concept_reference_map, t.concept_reference_term, t.concept_reference_source)


def escaped_reference_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms with separators escaped in code and source name."""
    t = read_parquet_tables(spark, folder)
    return dictionary.escaped_reference_terms(t.concept_reference_term, t.concept_reference_source)


def mapping_list(spark: SparkSession, folder: str) -> DataFrame:
    """Folded external codes per concept and English name, whole vocabulary."""
    return prevalence.mapping_list(read_parquet_tables(spark, folder))


def used_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Concept rows in use by live observations or orders."""
    t = read_parquet_tables(spark, folder)
    return dictionary.used_concepts(t.concept, usage.used_concept_ids(t.obs, t.clinical_orders))


# -- usage -----------------------------------------------------------------------


def question_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct question concepts of live observations."""
    return usage.question_ids(scan_obs(spark, folder))


def answer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct coded answers of live observations."""
    return usage.answer_ids(scan_obs(spark, folder))


def order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct concepts of live orders."""
    return usage.order_ids(scan_clinical_orders(spark, folder))


def used_concept_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All concept ids in use, each once."""
    return usage.used_concept_ids(scan_obs(spark, folder), scan_clinical_orders(spark, folder))


def question_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly counts of concepts as observation questions."""
    return usage.question_counts(scan_obs(spark, folder))


def answer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly counts of concepts as coded answers."""
    return usage.answer_counts(scan_obs(spark, folder))


def order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly counts of concepts as orders."""
    return usage.order_counts(scan_clinical_orders(spark, folder))


def question_answer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly counts of each coded answer per question."""
    return usage.question_answer_counts(scan_obs(spark, folder))


def top_question_concepts_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most recorded question concepts of each year, ties kept."""
    return analytics.top_question_concepts_per_year(usage.question_counts(scan_obs(spark, folder)))


def approx_used_concepts_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct concepts per role and year."""
    roles = usage.usage_roles(scan_obs(spark, folder), scan_clinical_orders(spark, folder))
    return analytics.approx_used_concepts_per_year(roles)


def usage_totals_by_concept(spark: SparkSession, folder: str) -> DataFrame:
    """Total use per role and concept, with first and last year."""
    counts = usage.usage_counts(scan_obs(spark, folder), scan_clinical_orders(spark, folder))
    return analytics.usage_totals_by_concept(counts)


def yearly_usage_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly use per concept class and role."""
    counts = usage.usage_counts(scan_obs(spark, folder), scan_clinical_orders(spark, folder))
    return analytics.yearly_usage_by_class(counts, scan_concept(spark, folder), scan_concept_class(spark, folder))


def distinct_patients_per_concept_year(spark: SparkSession, folder: str) -> DataFrame:
    """Uses and distinct patients per role, concept and year."""
    obs = read_parquet_table(spark, folder, "obs", with_patient=True)
    orders = read_parquet_table(spark, folder, "clinical_orders", with_patient=True)
    return usage.distinct_patients_per_concept_year(obs, orders)


def shareable_usage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly use counts for release, merged where fewer than ten patients stand behind them."""
    obs = read_parquet_table(spark, folder, "obs", with_patient=True)
    orders = read_parquet_table(spark, folder, "clinical_orders", with_patient=True)
    return release.shareable_usage_counts(obs, orders, scan_concept(spark, folder))


def late_entry_lag_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """How long after the observation time observations are entered, per year."""
    return timeliness.late_entry_lag_by_year(read_parquet_table(spark, folder, "obs", with_entry_time=True))


def recorded_value_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of value recorded per question concept, against its stated datatype."""
    t = read_parquet_tables(spark, folder)
    return quality.recorded_value_kinds(read_raw_parquet_table(spark, folder, "obs"), t.concept, t.concept_datatype)


def yearly_usage_by_external_code(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly use per code of each external terminology."""
    t = read_parquet_tables(spark, folder)
    return analytics.yearly_usage_by_external_code(
        usage.usage_counts(t.obs, t.clinical_orders),
        t.concept,
        t.concept_reference_map,
        t.concept_reference_term,
        t.concept_reference_source,
    )


def duplicate_fact_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Observations and orders that repeat an earlier entry of the same content.

    Columns: table_name, row_id, previous_row_id, seconds_after, voided.
    """
    found = []
    for table, row_id in (("obs", "obs_id"), ("clinical_orders", "order_id")):
        repeats = double_entries.double_entries(read_raw_parquet_table(spark, folder, table), row_id, "date_created")
        found.append(repeats.select(F.lit(table).alias("table_name"), "*"))
    return found[0].unionByName(found[1])


# -- sets, places and visits ---------------------------------------------------------


def concept_set_members(spark: SparkSession, folder: str) -> DataFrame:
    """All members of each set concept, through sets within sets, with their use."""
    return hierarchy.concept_set_members(
        read_parquet_table(spark, folder, "concept", also=("is_set",)),
        read_parquet_table(spark, folder, "concept_set"),
        usage.usage_counts(scan_obs(spark, folder), scan_clinical_orders(spark, folder)),
    )


def yearly_usage_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly use per location, each location including those below it."""
    visit = ("encounter_id",)
    roles = usage.usage_roles(
        read_parquet_table(spark, folder, "obs", also=visit),
        read_parquet_table(spark, folder, "clinical_orders", also=visit),
        keep=visit,
    )
    return hierarchy.yearly_usage_by_location(
        roles, read_parquet_table(spark, folder, "encounter"), read_parquet_table(spark, folder, "location")
    )


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Months without a visit between months with some, per location."""
    visit = ("encounter_id",)
    return gaps.reporting_gaps(
        read_parquet_table(spark, folder, "obs", also=visit),
        read_parquet_table(spark, folder, "clinical_orders", also=visit),
        read_parquet_table(spark, folder, "encounter"),
        read_parquet_table(spark, folder, "location"),
    )


def orders_with_results(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders led to a recorded result, and how soon."""
    members = hierarchy.set_members(
        read_parquet_table(spark, folder, "concept", also=("is_set",)), read_parquet_table(spark, folder, "concept_set")
    )
    return results.orders_with_results(
        read_parquet_table(spark, folder, "obs", also=("person_id",)),
        read_parquet_table(spark, folder, "clinical_orders", also=("patient_id", "date_activated")),
        members,
    )


def measurement_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated recordings of one question for one patient, counted once per episode."""
    return episodes.measurement_episodes(read_parquet_table(spark, folder, "obs", also=("person_id",)))


def concepts_recorded_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of concepts that at least 1% of all visits hold."""
    return panels.concepts_recorded_together(
        read_parquet_table(spark, folder, "obs", also=("encounter_id",)),
        read_parquet_table(spark, folder, "clinical_orders", also=("encounter_id",)),
    )


# -- external codes ---------------------------------------------------------------------


def same_meaning_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Concepts that share external codes, in groups, with their use."""
    t = read_parquet_tables(spark, folder)
    return same_meaning.same_meaning_concepts(
        t.concept,
        read_parquet_table(spark, folder, "concept_reference_map", also=("concept_map_type_id",)),
        t.concept_reference_term,
        t.concept_reference_source,
        usage.usage_counts(t.obs, t.clinical_orders),
    )


def coded_record_export(spark: SparkSession, folder: str) -> DataFrame:
    """All live observations and orders exported with external codes, read back."""
    t = read_parquet_tables(spark, folder)
    codes = coded_records.preferred_codes(
        t.concept,
        read_parquet_table(spark, folder, "concept_reference_map", also=("concept_map_type_id",)),
        t.concept_reference_term,
        t.concept_reference_source,
    )
    records = coded_records.coded_records(
        read_parquet_table(spark, folder, "obs", with_patient=True, also=("value_numeric",)),
        read_parquet_table(spark, folder, "clinical_orders", with_patient=True),
        codes,
    )
    path = fresh_work_dir(spark, "coded-records")
    coded_records.write_coded_records(records, path)
    return coded_records.read_coded_records(spark, path)


# -- names -----------------------------------------------------------------------------


def mapping_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """External codes to suggest for used concepts that have none."""
    t = read_parquet_tables(spark, folder)
    return names.mapping_suggestions(
        t.concept,
        t.concept_name,
        t.concept_reference_map,
        read_parquet_table(spark, folder, "concept_reference_term", also=("name",)),
        t.concept_reference_source,
        usage.used_concept_ids(t.obs, t.clinical_orders),
    )


def misspelt_concept_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of English names that a single typing error turns into each other."""
    t = read_parquet_tables(spark, folder)
    return names.misspelt_concept_names(t.concept, t.concept_name, usage.usage_counts(t.obs, t.clinical_orders))


# -- report ----------------------------------------------------------------------


def concept_prevalence_report(spark: SparkSession, folder: str) -> DataFrame:
    """The prevalence report."""
    return prevalence.prevalence_report(read_parquet_tables(spark, folder))


def concept_prevalence_report_escaped(spark: SparkSession, folder: str) -> DataFrame:
    """The prevalence report with separators escaped in mappings."""
    return prevalence.prevalence_report(read_parquet_tables(spark, folder), escape=True)


def concept_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary section of the report."""
    return prevalence.concept_dictionary(read_parquet_tables(spark, folder))


def concept_dictionary_escaped(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary section with separators escaped in mappings."""
    return prevalence.concept_dictionary(read_parquet_tables(spark, folder), escape=True)


def usage_count_sections(spark: SparkSession, folder: str) -> DataFrame:
    """The three count sections in report layout."""
    return prevalence.usage_count_sections(read_parquet_tables(spark, folder))


def report_section_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and summed counts per report section."""
    return prevalence.report_section_sizes(prevalence.prevalence_report(read_parquet_tables(spark, folder)))


# -- data quality ----------------------------------------------------------------


def counted_ids_without_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Counted ids without a dictionary row, with the reason."""
    t = read_parquet_tables(spark, folder)
    return quality.counted_ids_without_dictionary(
        usage.used_concept_ids(t.obs, t.clinical_orders), t.concept, t.concept_name, t.concept_class, t.concept_datatype
    )


def unused_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Concepts no live observation or order uses."""
    t = read_parquet_tables(spark, folder)
    return quality.unused_concepts(t.concept, usage.used_concept_ids(t.obs, t.clinical_orders))


def retired_concepts_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Retired concepts still in use."""
    t = read_parquet_tables(spark, folder)
    return quality.retired_concepts_in_use(t.concept, usage.usage_counts(t.obs, t.clinical_orders))


def dangling_reference_links(spark: SparkSession, folder: str) -> DataFrame:
    """Map rows with a missing concept, term or terminology."""
    t = read_parquet_tables(spark, folder)
    return quality.dangling_reference_links(
        t.concept, t.concept_reference_map, t.concept_reference_term, t.concept_reference_source
    )


def multiple_english_names(spark: SparkSession, folder: str) -> DataFrame:
    """Used concepts with several or repeated English names."""
    t = read_parquet_tables(spark, folder)
    return quality.multiple_english_names(t.concept, t.concept_name, usage.used_concept_ids(t.obs, t.clinical_orders))


def unmapped_used_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Used concepts without a usable external code."""
    t = read_parquet_tables(spark, folder)
    return quality.unmapped_used_concepts(
        t.concept,
        t.concept_reference_map,
        t.concept_reference_term,
        t.concept_reference_source,
        usage.used_concept_ids(t.obs, t.clinical_orders),
    )


def reference_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Used concepts carrying a code of each terminology."""
    t = read_parquet_tables(spark, folder)
    return analytics.reference_source_coverage(
        t.concept,
        t.concept_reference_map,
        t.concept_reference_term,
        t.concept_reference_source,
        usage.used_concept_ids(t.obs, t.clinical_orders),
    )


def used_concept_mappings_long(spark: SparkSession, folder: str) -> DataFrame:
    """External codes of used concepts as rows."""
    t = read_parquet_tables(spark, folder)
    return analytics.used_concept_mappings_long(
        t.concept,
        t.concept_reference_map,
        t.concept_reference_term,
        t.concept_reference_source,
        usage.used_concept_ids(t.obs, t.clinical_orders),
    )


# -- exports ---------------------------------------------------------------------


def export_and_read_back(spark: SparkSession, folder: str, **arguments: object) -> DataFrame:
    """Run the export into a fresh shared folder and return the rows it wrote.

    ``arguments`` are export settings; the environment and the defaults
    supply the rest, except the output folder.
    """
    settings = export.ExportSettings.resolve({**arguments, "path": fresh_work_dir(spark, "export")})
    export.export_report(lambda: read_parquet_tables(spark, folder), settings)
    return export.read_report_csv(spark, settings)


def concept_prevalence_export(spark: SparkSession, folder: str) -> DataFrame:
    """The report exported as one CSV file (settings from the environment or defaults)."""
    return export_and_read_back(spark, folder)


def concept_prevalence_export_excel(spark: SparkSession, folder: str) -> DataFrame:
    """The report exported in the excel dialect."""
    return export_and_read_back(spark, folder, dialect="excel")


def concept_prevalence_export_excel_tab(spark: SparkSession, folder: str) -> DataFrame:
    """The report exported in the excel-tab dialect."""
    return export_and_read_back(spark, folder, dialect="excel-tab")


def concept_prevalence_export_latin1(spark: SparkSession, folder: str) -> DataFrame:
    """The report exported in Latin-1; fails if a value cannot be encoded."""
    return export_and_read_back(spark, folder, encoding="latin-1")


def concept_prevalence_export_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The report exported as a folder of CSV parts written in parallel."""
    return export_and_read_back(spark, folder, layout=FOLDER)


def table_dump_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Each source table dumped whole to its own CSV file."""
    out = fresh_work_dir(spark, "table-dump")
    frames = {name: read_raw_parquet_table(spark, folder, name) for name in TABLE_NAMES}
    return export.dump_table_frame(spark, export.dump_tables(frames, out))


# -- incremental -------------------------------------------------------------------


def usage_counts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly counts stored from older rows, then refreshed with newer ones.

    The cutoff is the median entry time of all rows, so both the
    initial build and the refresh have rows to count; the refresh ends just
    after the last entry time.  It runs twice; the second run adds nothing.
    """
    obs = read_parquet_table(spark, folder, "obs", with_entry_time=True)
    orders = read_parquet_table(spark, folder, "clinical_orders", with_entry_time=True)
    entered = obs.select("date_created").union(orders.select("date_created"))
    cutoff, last = entered.agg(F.percentile_approx("date_created", 0.5), F.max("date_created")).first()
    if last is None:  # no row has an entry time
        cutoff = last = datetime.datetime(1970, 1, 1)
    end = last + datetime.timedelta(microseconds=1)
    counts = fresh_work_dir(spark, "usage-counts")
    upsert.build_counts(counts, obs, orders, cutoff)
    upsert.add_new_rows(counts, obs, orders, cutoff, end)
    upsert.add_new_rows(counts, obs, orders, cutoff, end)
    return count_sections(upsert.read_counts(spark, counts))
