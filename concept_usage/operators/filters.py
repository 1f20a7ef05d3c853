"""Row filters: soft deletion, coded answers and English names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concept_usage.functions import fold_case


def live_rows(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted: ``voided = 0``.

    A NULL or any other flag value drops the row.  The predicate is pushed
    into the scan (Parquet row-group statistics, or the JDBC ``WHERE``).
    """
    return df.filter(F.col("voided") == 0)


def coded_answers(obs: DataFrame) -> DataFrame:
    """Live observations that carry a coded answer (``value_coded`` set)."""
    return live_rows(obs).filter(F.col("value_coded").isNotNull())


def is_english_name() -> F.Column:
    """Predicate of a live, fully specified English concept name.

    Locale and name type compare ignoring case and trailing spaces, so
    ``'EN'`` and ``'en '`` match but ``'en_GB'`` does not; there is no
    fallback to another locale.
    """
    return (
        (F.col("voided") == 0)
        & (fold_case("locale") == F.lit("EN"))
        & (fold_case("concept_name_type") == F.lit("FULLY_SPECIFIED"))
    )


def english_names(concept_name: DataFrame) -> DataFrame:
    """Live, fully specified English names: concept_name_id, concept_id, name."""
    return concept_name.filter(is_english_name()).select("concept_name_id", "concept_id", "name")
