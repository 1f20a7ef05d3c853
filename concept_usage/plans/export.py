"""The whole export job, and the dump of the source tables.

:func:`export_report` resolves the target, skips the run when the target
exists (before any data is read), computes the prevalence report, writes it
as CSV and logs the number of rows written.  :func:`dump_tables` writes each
source table whole and unchanged to its own CSV file.

Settings come from arguments, else the environment, else defaults
(:class:`ExportSettings`).
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from concept_usage.plans.prevalence import prevalence_report
from concept_usage.schema import REPORT_COLUMN_NAMES, TABLE_NAMES
from concept_usage.sinks import fs
from concept_usage.sinks.csv import FILE, FOLDER, CsvWrite, read_csv_text, target_path, write_csv
from concept_usage.sources.tables import SourceTables

log = logging.getLogger("concept_usage")

_TRUE = ("1", "enable", "on", "true", "y", "yes")


def parse_flag(value: str) -> bool:
    """A yes/no setting from text: ``1``, ``on``, ``true``, ``y``, ``yes`` mean yes."""
    return value.strip().lower() in _TRUE


@dataclass(frozen=True)
class ExportSettings:
    """What the export writes and where.

    Each setting has an environment variable that supplies it when it is not
    passed explicitly: ``OUTPUT_PATH``, ``FILE_NAME``, ``CSV_DIALECT``,
    ``CSV_ENCODING``, ``OVERWRITE`` and ``CSV_LAYOUT``.
    """

    path: str = "."
    file_name: str = "concept-prevalence"
    dialect: str = "unix"
    encoding: str = "utf8"
    overwrite: bool = False
    layout: str = FILE

    ENVIRONMENT = {
        "path": "OUTPUT_PATH",
        "file_name": "FILE_NAME",
        "dialect": "CSV_DIALECT",
        "encoding": "CSV_ENCODING",
        "overwrite": "OVERWRITE",
        "layout": "CSV_LAYOUT",
    }

    @classmethod
    def resolve(
        cls, arguments: Mapping[str, object] | None = None, environ: Mapping[str, str] | None = None
    ) -> "ExportSettings":
        """Settings from ``arguments`` (None means not given), else ``environ``, else defaults."""
        arguments = arguments or {}
        environ = os.environ if environ is None else environ
        values: dict[str, object] = {}
        for f in fields(cls):
            given = arguments.get(f.name)
            if given is not None:
                values[f.name] = given
                continue
            variable = cls.ENVIRONMENT[f.name]
            if variable in environ:
                raw = environ[variable]
                values[f.name] = parse_flag(raw) if f.name == "overwrite" else raw
        if "path" not in values:
            values["path"] = os.getcwd()
        return cls(**values)

    @property
    def target(self) -> str:
        """The file (or folder) the export writes."""
        return target_path(self.path, self.file_name)


def export_report(
    tables: SourceTables | Callable[[], SourceTables],
    settings: ExportSettings,
    escape: bool = False,
) -> CsvWrite:
    """Compute the prevalence report and save it as CSV at ``settings.target``.

    ``tables`` may be a callable that opens the sources, so that a skipped
    run reads nothing.  A run that fails midway leaves no target behind.
    """
    spark = SparkSession.getActiveSession()
    target = settings.target
    if spark is not None and fs.exists(spark, target) and not settings.overwrite:
        log.warning("%s is there already; no data was read", target)
        return CsvWrite(target, 0, True)
    source = tables() if callable(tables) else tables
    report = prevalence_report(source, escape)
    return write_csv(report, target, settings.dialect, settings.encoding, settings.overwrite, settings.layout)


def read_report_csv(spark: SparkSession, settings: ExportSettings) -> DataFrame:
    """The exported report read back, one row per data line, every column as text."""
    return read_csv_text(spark, settings.target, list(REPORT_COLUMN_NAMES), settings.dialect, settings.encoding)


#: The layout of table dumps: parallel parts for the tables that grow with clinical activity.
FACTS_IN_PARTS = {"obs": FOLDER, "clinical_orders": FOLDER}


def dump_tables(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    dialect: str = "unix",
    encoding: str = "utf8",
    overwrite: bool = False,
    layout: str | Mapping[str, str] = FACTS_IN_PARTS,
) -> list[tuple[str, int]]:
    """Write each table whole and unchanged to ``<output_dir>/<table>.csv``.

    Every stored column is written, in table order.  Returns (table name,
    data lines written) per table; an existing file is skipped (0 lines)
    unless ``overwrite`` is set.  ``layout`` is ``"file"`` (one writer per
    table), ``"folder"`` (a folder of parts per table, written in parallel),
    or a mapping from table name to either, the rest as files.  By default
    the fact tables are written as folders, so that no one task writes a
    table that grows with clinical activity.
    """
    written = []
    for name, df in tables.items():
        table_layout = layout if isinstance(layout, str) else layout.get(name, FILE)
        result = write_csv(df, target_path(output_dir, name), dialect, encoding, overwrite, table_layout)
        log.info("%s: %s rows written to %s", name, result.rows, result.target)
        written.append((name, result.rows))
    return written


def dump_table_frame(spark: SparkSession, written: list[tuple[str, int]]) -> DataFrame:
    """The dump's outcome as a DataFrame: table_name, rows."""
    return spark.createDataFrame(written, "table_name string, rows bigint")


__all__ = [
    "FILE",
    "FOLDER",
    "TABLE_NAMES",
    "ExportSettings",
    "dump_table_frame",
    "dump_tables",
    "export_report",
    "parse_flag",
    "read_report_csv",
]
