"""Composed jobs: the prevalence report, its export and the table dump."""
