"""Incremental upkeep of the counts and the report: streams and merges."""
