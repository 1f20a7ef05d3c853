"""The prevalence report and its parts on the hand-made edge-case site."""

from __future__ import annotations

from concept_usage import concept_dictionary, prevalence_report, report_section_sizes, usage_count_sections
from concept_usage.operators import dictionary, quality, usage
from concept_usage.plans.prevalence import mapping_list
from tests.edge_tables import EXPECTED_REPORT, edge_tables
from tests.helpers import bag


def test_report_equals_hand_derived_rows(spark):
    report = prevalence_report(edge_tables(spark))
    assert report.columns == [
        "concept_id", "event_type", "english_name", "mappings", "class_name",
        "datatype_name", "is_retired", "date_created", "event_year", "n",
    ]
    assert bag(report.collect()) == bag(EXPECTED_REPORT)


def test_report_schema_types(spark):
    report = prevalence_report(edge_tables(spark))
    kinds = {f.name: f.dataType.simpleString() for f in report.schema.fields}
    assert kinds == {
        "concept_id": "bigint", "event_type": "string", "english_name": "string", "mappings": "string",
        "class_name": "string", "datatype_name": "string", "is_retired": "int",
        "date_created": "timestamp_ntz", "event_year": "int", "n": "bigint",
    }


def test_escaped_mappings_split_back(spark):
    rows = {r.concept_id: r.mappings for r in concept_dictionary(edge_tables(spark), escape=True).collect()}
    assert rows[2] == "ICD\\:10\\,WHO:B50\\:0\\,x"
    assert rows[1] == "beta:z, CIEL:100, CIEL:20"


def test_dictionary_is_the_concept_section(spark):
    t = edge_tables(spark)
    expected = [r for r in EXPECTED_REPORT if r[1] == "concept"]
    assert bag(concept_dictionary(t).collect()) == bag(expected)


def test_count_sections(spark):
    expected = [r for r in EXPECTED_REPORT if r[1] != "concept"]
    assert bag(usage_count_sections(edge_tables(spark)).collect()) == bag(expected)


def test_section_sizes(spark):
    sizes = {r.event_type: tuple(r)[1:] for r in report_section_sizes(prevalence_report(edge_tables(spark))).collect()}
    assert sizes == {"concept": (7, None, 2), "obs_concept": (5, 6, 0), "obs_value": (4, 4, 0), "order": (4, 5, 0)}


def test_used_ids_keep_one_null(spark):
    t = edge_tables(spark)
    ids = sorted((r.concept_id for r in usage.used_concept_ids(t.obs, t.clinical_orders).collect()), key=lambda v: (v is None, v))
    assert ids == [1, 2, 3, 5, 6, 7, 8, 9, 11, 404, None]


def test_counted_ids_without_dictionary_reasons(spark):
    t = edge_tables(spark)
    got = dict(
        quality.counted_ids_without_dictionary(
            usage.used_concept_ids(t.obs, t.clinical_orders), t.concept, t.concept_name, t.concept_class, t.concept_datatype
        ).collect()
    )
    assert got == {5: "no_english_name", 8: "no_class", 9: "no_datatype", 404: "unknown_concept"}


def test_mapping_list_covers_unused_concepts(spark):
    rows = {(r.concept_id, r.english_name): r.mappings for r in mapping_list(edge_tables(spark)).collect()}
    assert rows[(4, "Voided use")] is None
    assert rows[(10, "Unknown flag")] is None
    assert rows[(6, "Twin")] == "CIEL:100, CIEL:100"


def test_name_groups_ignore_case_and_padding(spark):
    names = spark.createDataFrame(
        [(1, 1, "Fever ", "en", "FULLY_SPECIFIED", 0), (2, 1, "fever", "en ", "fully_specified", 0),
         (3, 1, "Fièvre", "EN", "FULLY_SPECIFIED", 0), (4, 1, "Fever", "en_GB", "FULLY_SPECIFIED", 0)],
        "concept_name_id bigint, concept_id bigint, name string, locale string, concept_name_type string, voided int",
    )
    got = bag(dictionary.english_name_groups(names).collect())
    assert got == bag([(1, "Fever ", 2), (1, "Fièvre", 1)])


def test_dangling_links(spark):
    t = edge_tables(spark)
    got = bag(quality.dangling_reference_links(t.concept, t.concept_reference_map, t.concept_reference_term,
                                               t.concept_reference_source).collect())
    assert got == bag([(1, 5, "missing_source"), (11, 99, "missing_term")])
