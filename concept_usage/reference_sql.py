"""Plain SQL statements of what the queries compute, for checking them.

Each ``.sql`` file in a ``sql`` folder beside the code states one query's
result directly over the nine source tables, in DuckDB's dialect.  They are
written independently of the Spark plans, so running both on the same
tables and comparing results checks the plans.  A file may embed another
statement as a subquery by naming it in double braces, as in
``FROM ({{concept_prevalence_report}})``.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("concept_usage.sources", "concept_usage.operators", "concept_usage.plans", "concept_usage.streaming")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _files() -> dict[str, str]:
    found = {}
    for package in _PACKAGES:
        folder = resources.files(package) / "sql"
        if not folder.is_dir():
            continue
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return found


def statement_names() -> list[str]:
    """Names of all statements, sorted."""
    return sorted(_files())


def statement(name: str) -> str:
    """The SQL text of one statement, with embedded statements expanded."""
    files = _files()

    def expand(text: str, depth: int = 0) -> str:
        if depth > 5:
            raise ValueError("statements embed each other too deeply")
        return _INCLUDE.sub(lambda m: expand(files[m.group(1)], depth + 1), text)

    return expand(files[name])
