"""Column expressions shared by the operators; all are Spark built-ins."""

from concept_usage.functions.text import (
    escape_separators,
    fold_case,
    mapping_token,
    name_words,
)
from concept_usage.functions.time import event_year, micros_between, timestamp_text

__all__ = [
    "escape_separators",
    "event_year",
    "fold_case",
    "mapping_token",
    "micros_between",
    "name_words",
    "timestamp_text",
]
