"""A hand-made site that exercises every edge of the report.

All rows are made up for the tests.  Concepts: 1 question only, with short,
voided and duplicate-source mappings; 2 answer only, with separators in its
name and codes; 3 order only, retired, unmapped; 4 and 10 used only by
deleted or unflagged rows; 5 with only French, en_GB and untyped names; 6
with the same English name twice; 7 with two different English names and a
repeated map row; 8 and 9 with a missing class or datatype; 11 with an
upper-case locale and a dangling map row; 404 unknown.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from concept_usage.schema import table_schema
from concept_usage.sources.tables import SourceTables

T0 = dt.datetime(2020, 1, 2, 3, 4, 5)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


CONCEPT = [
    (1, 1, 1, 0, T0),
    (2, 2, 2, 0, T0),
    (3, 3, 2, 1, T0),
    (4, 1, 1, 0, T0),
    (5, 1, 1, 0, T0),
    (6, 2, 2, 0, T0),
    (7, 2, 2, 0, T0),
    (8, 99, 1, 0, T0),
    (9, 1, 99, 0, T0),
    (10, 1, 1, 0, T0),
    (11, 1, 1, 0, T0),
]

NAMES = [
    (1, "Visit diagnosis", "en", "FULLY_SPECIFIED", 0),
    (1, "Dx", "en", "SHORT", 0),
    (1, "Old label", "en", "FULLY_SPECIFIED", 1),
    (2, 'Malaria, "severe"', "en", "FULLY_SPECIFIED", 0),
    (3, "Aspirin", "en", "FULLY_SPECIFIED", 0),
    (4, "Voided use", "en", "FULLY_SPECIFIED", 0),
    (5, "Poids", "fr", "FULLY_SPECIFIED", 0),
    (5, "Weight", "en_GB", "FULLY_SPECIFIED", 0),
    (5, "Mass", "en", None, 0),
    (6, "Twin", "en", "FULLY_SPECIFIED", 0),
    (6, "Twin", "en", "FULLY_SPECIFIED", 0),
    (7, "Fever", "en", "FULLY_SPECIFIED", 0),
    (7, "Pyrexia", "en", "FULLY_SPECIFIED", 0),
    (8, "No class", "en", "FULLY_SPECIFIED", 0),
    (9, "No datatype", "en", "FULLY_SPECIFIED", 0),
    (10, "Unknown flag", "en", "FULLY_SPECIFIED", 0),
    (11, "Upper locale", "EN", "FULLY_SPECIFIED", 0),
]

CLASSES = [(1, "Question"), (2, "Diagnosis"), (3, "Drug")]
DATATYPES = [(1, "Coded"), (2, "N/A")]
MAPS = [(1, 1), (1, 2), (1, 4), (1, 5), (1, 6), (2, 3), (6, 1), (7, 2), (7, 2), (11, 99)]
TERMS = [(1, 1, "100"), (2, 2, "z"), (3, 3, "B50:0,x"), (4, 1, "20"), (5, 99, "lost"), (6, 1, None)]
SOURCES = [(1, "CIEL"), (2, "beta"), (3, "ICD:10,WHO")]

OBS = [
    (1, 2, ts("2023-12-31 23:59:59"), 0),
    (1, 2, ts("2024-01-01 00:00:00"), 0),
    (1, None, ts("2024-06-01 00:00:00"), 0),
    (4, 4, ts("2024-06-01 00:00:00"), 1),
    (5, 6, ts("2024-06-01 00:00:00"), 0),
    (8, 7, ts("2024-06-01 00:00:00"), 0),
    (404, None, None, 0),
]

ORDERS = [
    (3, ts("2022-03-01 00:00:00"), 0),
    (3, ts("2022-03-01 00:00:00"), 0),
    (4, ts("2022-03-01 00:00:00"), 1),
    (9, ts("2023-03-01 00:00:00"), 0),
    (10, ts("2023-03-01 00:00:00"), None),
    (11, ts("2023-03-01 00:00:00"), 0),
    (None, ts("2023-03-01 00:00:00"), 0),
]

# The report these tables give, derived by hand: (concept_id, event_type,
# english_name, mappings, class_name, datatype_name, is_retired,
# date_created, event_year, n).
EXPECTED_REPORT = [
    (1, "concept", "Visit diagnosis", "beta:z, CIEL:100, CIEL:20", "Question", "Coded", 0, T0, None, None),
    (2, "concept", 'Malaria, "severe"', "ICD:10,WHO:B50:0,x", "Diagnosis", "N/A", 0, T0, None, None),
    (3, "concept", "Aspirin", None, "Drug", "N/A", 1, T0, None, None),
    (6, "concept", "Twin", "CIEL:100, CIEL:100", "Diagnosis", "N/A", 0, T0, None, None),
    (7, "concept", "Fever", "beta:z, beta:z", "Diagnosis", "N/A", 0, T0, None, None),
    (7, "concept", "Pyrexia", "beta:z, beta:z", "Diagnosis", "N/A", 0, T0, None, None),
    (11, "concept", "Upper locale", None, "Question", "Coded", 0, T0, None, None),
    (1, "obs_concept", None, None, None, None, None, None, 2023, 1),
    (1, "obs_concept", None, None, None, None, None, None, 2024, 2),
    (5, "obs_concept", None, None, None, None, None, None, 2024, 1),
    (8, "obs_concept", None, None, None, None, None, None, 2024, 1),
    (404, "obs_concept", None, None, None, None, None, None, None, 1),
    (2, "obs_value", None, None, None, None, None, None, 2023, 1),
    (2, "obs_value", None, None, None, None, None, None, 2024, 1),
    (6, "obs_value", None, None, None, None, None, None, 2024, 1),
    (7, "obs_value", None, None, None, None, None, None, 2024, 1),
    (3, "order", None, None, None, None, None, None, 2022, 2),
    (9, "order", None, None, None, None, None, None, 2023, 1),
    (11, "order", None, None, None, None, None, None, 2023, 1),
    (None, "order", None, None, None, None, None, None, 2023, 1),
]


def numbered(rows):
    return [(i + 1, *r) for i, r in enumerate(rows)]


def edge_tables(spark: SparkSession, obs=OBS, orders=ORDERS) -> SourceTables:
    """The edge-case site as source tables."""

    def frame(table, rows):
        return spark.createDataFrame(rows, table_schema(table))

    return SourceTables(
        obs=frame("obs", numbered(obs)),
        clinical_orders=frame("clinical_orders", numbered(orders)),
        concept=frame("concept", CONCEPT),
        concept_name=frame("concept_name", numbered(NAMES)),
        concept_class=frame("concept_class", CLASSES),
        concept_datatype=frame("concept_datatype", DATATYPES),
        concept_reference_map=frame("concept_reference_map", MAPS),
        concept_reference_term=frame("concept_reference_term", TERMS),
        concept_reference_source=frame("concept_reference_source", SOURCES),
    )
