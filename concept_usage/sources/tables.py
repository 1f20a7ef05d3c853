"""The nine source tables as one value that operators take."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from concept_usage.schema import TABLE_NAMES, conform

TableOrLoader = DataFrame | Callable[[], DataFrame]


class SourceTables:
    """The fact and dictionary tables of one medical-record site.

    Each table is a DataFrame with the declared schema of that table (see
    :mod:`concept_usage.schema`), reached as an attribute (``tables.obs``) or
    by name (``tables["obs"]``).  A table may be given as a zero-argument
    loader instead; it is called on first use and its DataFrame kept, so a
    job that needs four tables never lists or opens the other five.  Any
    Spark source can supply them; :meth:`from_frames` conforms DataFrames
    with other column types or extra columns.
    """

    __slots__ = ("_given", "_loaded")

    def __init__(self, **tables: TableOrLoader) -> None:
        missing = set(TABLE_NAMES) - set(tables)
        unknown = set(tables) - set(TABLE_NAMES)
        if missing or unknown:
            raise TypeError(f"missing tables {sorted(missing)}, unknown tables {sorted(unknown)}")
        self._given = dict(tables)
        self._loaded: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "SourceTables":
        """Conform each DataFrame of ``frames`` (keyed by table name)."""
        return cls(**{name: (lambda name=name: conform(frames[name], name)) for name in TABLE_NAMES})

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in TABLE_NAMES:
            raise AttributeError(table)
        return self[table]

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._loaded:
            given = self._given[table]
            self._loaded[table] = given if isinstance(given, DataFrame) else given()
        return self._loaded[table]

    def items(self) -> list[tuple[str, DataFrame]]:
        """(table name, DataFrame) pairs in declared order."""
        return [(name, self[name]) for name in TABLE_NAMES]
