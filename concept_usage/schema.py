"""Declared schemas of the nine source tables and of the prevalence report.

Every source is read through :func:`conform`, which selects the declared
columns in declared order and casts them to the declared types.  The casts
are no-ops on Parquet snapshots that already carry the types, so they cost
nothing and do not block column pruning or filter pushdown.  On sources that
return other physical types (a JDBC driver returning BIT(1) flags as
booleans, or dates as text) they normalise the values:

* flags (``voided``, ``retired``) become INT 0/1,
* timestamps become TIMESTAMP_NTZ (wall-clock, no time-zone shift), and a
  value that cannot be represented (a zero date such as ``0000-00-00``)
  becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Source tables: name -> ordered (column, type) pairs.  ``clinical_orders``
# is the table called ``orders`` in the medical-record database.
TABLE_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "obs": (
        ("obs_id", "bigint"),
        ("concept_id", "bigint"),
        ("value_coded", "bigint"),
        ("obs_datetime", "timestamp_ntz"),
        ("voided", "int"),
    ),
    "clinical_orders": (
        ("order_id", "bigint"),
        ("concept_id", "bigint"),
        ("date_created", "timestamp_ntz"),
        ("voided", "int"),
    ),
    "concept": (
        ("concept_id", "bigint"),
        ("class_id", "bigint"),
        ("datatype_id", "bigint"),
        ("retired", "int"),
        ("date_created", "timestamp_ntz"),
    ),
    "concept_name": (
        ("concept_name_id", "bigint"),
        ("concept_id", "bigint"),
        ("name", "string"),
        ("locale", "string"),
        ("concept_name_type", "string"),
        ("voided", "int"),
    ),
    "concept_class": (
        ("concept_class_id", "bigint"),
        ("name", "string"),
    ),
    "concept_datatype": (
        ("concept_datatype_id", "bigint"),
        ("name", "string"),
    ),
    "concept_reference_map": (
        ("concept_id", "bigint"),
        ("concept_reference_term_id", "bigint"),
    ),
    "concept_reference_term": (
        ("concept_reference_term_id", "bigint"),
        ("concept_source_id", "bigint"),
        ("code", "string"),
    ),
    "concept_reference_source": (
        ("concept_source_id", "bigint"),
        ("name", "string"),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_COLUMNS)

# Tables beside the report's nine that some jobs need: the members of set
# concepts, and the visits and places that fact rows belong to.
CONTEXT_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "concept_set": (
        ("concept_set_id", "bigint"),
        ("concept_set", "bigint"),
        ("concept_id", "bigint"),
    ),
    "encounter": (
        ("encounter_id", "bigint"),
        ("location_id", "bigint"),
        ("encounter_datetime", "timestamp_ntz"),
    ),
    "location": (
        ("location_id", "bigint"),
        ("name", "string"),
        ("parent_location", "bigint"),
    ),
}

CONTEXT_TABLES: tuple[str, ...] = tuple(CONTEXT_COLUMNS)

# Columns that only some jobs need; a read names those it wants.
FURTHER_COLUMNS: dict[str, dict[str, str]] = {
    "obs": {"encounter_id": "bigint", "person_id": "bigint", "value_numeric": "double"},
    "clinical_orders": {"encounter_id": "bigint", "patient_id": "bigint", "date_activated": "timestamp_ntz"},
    "concept": {"is_set": "int"},
    "concept_reference_term": {"name": "string"},
    "concept_reference_map": {"concept_map_type_id": "bigint"},
}

# Fact tables grow with clinical activity; the others with the vocabulary.
FACT_TABLES: tuple[str, ...] = ("obs", "clinical_orders")

# Name of each table in the medical-record database, where it differs.
SOURCE_TABLE_NAMES: dict[str, str] = {"clinical_orders": "orders"}

# The ten report columns, in order.  The first section of the report names
# them, so the retired flag is ``is_retired`` in every section.
REPORT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("concept_id", "bigint"),
    ("event_type", "string"),
    ("english_name", "string"),
    ("mappings", "string"),
    ("class_name", "string"),
    ("datatype_name", "string"),
    ("is_retired", "int"),
    ("date_created", "timestamp_ntz"),
    ("event_year", "int"),
    ("n", "bigint"),
)

REPORT_COLUMN_NAMES: tuple[str, ...] = tuple(c for c, _ in REPORT_COLUMNS)

# Section tags of the report.
CONCEPT = "concept"
OBS_CONCEPT = "obs_concept"
OBS_VALUE = "obs_value"
ORDER = "order"


_TYPES: dict[str, T.DataType] = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct_type(columns: tuple[tuple[str, str], ...]) -> T.StructType:
    """A nullable ``StructType`` for ordered (column, type) pairs."""
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in columns])


def table_schema(table: str) -> T.StructType:
    """Declared schema of one source table."""
    return struct_type(TABLE_COLUMNS[table])


REPORT_SCHEMA: T.StructType = struct_type(REPORT_COLUMNS)


def conform_column(name: str, kind: str) -> Column:
    """Cast one source column to its declared type.

    A timestamp that cannot be represented (a zero date) becomes NULL.  An id
    or flag that does not fit its type fails the job: as NULL it would drop
    its row from every count.  A zoned timestamp keeps its wall-clock reading
    in the session time zone, and a boolean flag becomes 0 or 1.  A cast to the type a column already has is removed by
    the optimizer, so nothing here needs the source's schema, and looking
    it up would cost a round trip to the planner per table.
    """
    col = F.col(name)
    if kind.startswith("timestamp"):
        return col.try_cast(kind).alias(name)
    return col.cast(kind).alias(name)


# Entry time of a fact row: when it was recorded, as opposed to when the
# observation was made.  Incremental jobs use it to pick up new rows.
ENTRY_TIME: dict[str, str] = {"obs": "date_created", "clinical_orders": "date_created"}

# The patient a fact row belongs to; the same ids in both fact tables.
PATIENT: dict[str, str] = {"obs": "person_id", "clinical_orders": "patient_id"}


def conform(
    df: DataFrame,
    table: str,
    with_entry_time: bool = False,
    with_patient: bool = False,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` with declared types.

    Extra columns are ignored; a missing declared column is an error.  With
    ``with_entry_time`` a fact table also keeps its entry-time column (as
    TIMESTAMP_NTZ), and with ``with_patient`` its patient id (as BIGINT),
    when they are not declared already.  ``also`` names further columns to
    keep, of those in :data:`FURTHER_COLUMNS`.
    """
    columns = list(TABLE_COLUMNS.get(table) or CONTEXT_COLUMNS[table])
    columns += [(name, FURTHER_COLUMNS[table][name]) for name in also]
    if with_entry_time and ENTRY_TIME[table] not in dict(columns):
        columns.append((ENTRY_TIME[table], "timestamp_ntz"))
    if with_patient and PATIENT[table] not in dict(columns):
        columns.append((PATIENT[table], "bigint"))
    return df.select(*[conform_column(name, kind) for name, kind in columns])
