"""The concept dictionary: names, class, datatype and external codes.

All inputs here grow with the vocabulary only (tens of thousands of
concepts at a large site), never with clinical activity.  Joins carry no
broadcast hints: adaptive execution measures each side at run time and
broadcasts it only when it is under ``spark.sql.autoBroadcastJoinThreshold``,
falling back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concept_usage.functions import escape_separators, fold_case, mapping_token
from concept_usage.operators.filters import english_names

# -- names -------------------------------------------------------------------


def english_name_groups(concept_name: DataFrame) -> DataFrame:
    """English names of each concept, equal ones (ignoring case and trailing
    spaces) collapsed: concept_id, english_name, name_rows.

    ``english_name`` is the smallest raw name of the group in binary order;
    ``name_rows`` counts the group's name rows, repeats included.
    """
    return (
        english_names(concept_name)
        .groupBy("concept_id", fold_case("name").alias("_name_key"))
        .agg(F.min("name").alias("english_name"), F.count(F.lit(1)).alias("name_rows"))
        .drop("_name_key")
    )


def concept_name_join(concept: DataFrame, concept_name: DataFrame) -> DataFrame:
    """Each concept paired with each of its English name rows (inner join)."""
    return english_names(concept_name).join(concept, "concept_id", "inner").select(
        "concept_name_id", "concept_id", "name", "class_id", "datatype_id", "retired", "date_created"
    )


# -- class and datatype ------------------------------------------------------


def concept_class_datatype(concept: DataFrame, concept_class: DataFrame, concept_datatype: DataFrame) -> DataFrame:
    """Concepts with their class and datatype names (inner lookups).

    A NULL or dangling ``class_id`` or ``datatype_id`` drops the concept.
    """
    classes = concept_class.select(F.col("concept_class_id").alias("class_id"), F.col("name").alias("class_name"))
    datatypes = concept_datatype.select(
        F.col("concept_datatype_id").alias("datatype_id"), F.col("name").alias("datatype_name")
    )
    return (
        concept.join(classes, "class_id", "inner")
        .join(datatypes, "datatype_id", "inner")
        .select("concept_id", "class_name", "datatype_name", "retired", "date_created")
    )


# -- links to external terminologies ----------------------------------------


def _terms_with_sources(term: DataFrame, source: DataFrame) -> DataFrame:
    sources = source.select("concept_source_id", F.col("name").alias("source_name"))
    return term.select("concept_reference_term_id", "concept_source_id", "code").join(
        sources, "concept_source_id", "left"
    )


def concept_mapping_links(
    concept: DataFrame, reference_map: DataFrame, term: DataFrame, source: DataFrame
) -> DataFrame:
    """Each concept with each of its map rows, term and terminology.

    Unmapped concepts give one row of NULLs; a missing term or source leaves
    NULLs in its columns.  Map rows of ids absent from ``concept`` are not
    returned.
    """
    links = reference_map.select("concept_id", "concept_reference_term_id").join(
        _terms_with_sources(term, source), "concept_reference_term_id", "left"
    )
    return (
        concept.select("concept_id")
        .join(links, "concept_id", "left")
        .select("concept_id", "concept_reference_term_id", "code", "concept_source_id", "source_name")
    )


def mapping_tokens(reference_map: DataFrame, term: DataFrame, source: DataFrame, escape: bool = False) -> DataFrame:
    """The ``source:code`` token of every map row: concept_id, term id, token."""
    links = reference_map.select("concept_id", "concept_reference_term_id").join(
        _terms_with_sources(term, source), "concept_reference_term_id", "left"
    )
    return links.select(
        "concept_id", "concept_reference_term_id", mapping_token("source_name", "code", escape).alias("token")
    )


def escaped_reference_terms(term: DataFrame, source: DataFrame) -> DataFrame:
    """Each term's code and source name with ``,`` and ``:`` escaped."""
    return _terms_with_sources(term, source).select(
        "concept_reference_term_id",
        escape_separators("code").alias("code_escaped"),
        escape_separators("source_name").alias("source_name_escaped"),
    )


def valid_links(
    reference_map: DataFrame, term: DataFrame, source: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Map rows whose term and source exist and whose source name and code are set.

    Columns: concept_id, concept_reference_term_id, concept_source_id,
    source_name, code, and those of ``reference_map`` that ``keep`` names.
    Repeated map rows stay repeated.
    """
    sources = source.filter(F.col("name").isNotNull()).select(
        "concept_source_id", F.col("name").alias("source_name")
    )
    terms = term.filter(F.col("code").isNotNull()).select("concept_reference_term_id", "concept_source_id", "code")
    return (
        reference_map.select("concept_id", "concept_reference_term_id", *keep)
        .join(terms, "concept_reference_term_id", "inner")
        .join(sources, "concept_source_id", "inner")
        .select("concept_id", "concept_reference_term_id", "concept_source_id", "source_name", "code", *keep)
    )


def exchangeable_codes(reference_map: DataFrame, term: DataFrame, source: DataFrame) -> DataFrame:
    """Codes fit to stand for a concept outside the site: valid links whose code isn't blank.

    ``reference_map`` must carry ``concept_map_type_id``, which is returned
    with the columns of :func:`valid_links`.
    """
    return valid_links(reference_map, term, source, keep=("concept_map_type_id",)).where("trim(code) <> ''")


def concept_token_lists(links: DataFrame, escape: bool = False) -> DataFrame:
    """Per concept, its valid-link tokens in report order: concept_id, tokens.

    Tokens sort by source name ignoring case and trailing spaces, then by
    the raw source name, then by code, all unescaped.  Repeated links stay
    repeated.  The list of one concept is bounded by its own map rows.
    """
    entry = F.struct(
        fold_case("source_name").alias("k1"),
        F.col("source_name").alias("k2"),
        F.col("code").alias("k3"),
        mapping_token("source_name", "code", escape).alias("token"),
    )
    return links.groupBy("concept_id").agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["token"]).alias("tokens")
    )


def folded_mappings(tokens: Column, name_rows: Column) -> Column:
    """Join tokens with ``', '``, each repeated once per English-name row.

    A concept whose English name is stored ``k`` times lists every token
    ``k`` times, as a join of name rows with map rows would.  NULL when
    there is no token.
    """
    repeated = F.flatten(F.transform(tokens, lambda t: F.array_repeat(t, name_rows.cast("int"))))
    return F.when(F.size(tokens) > 0, F.array_join(repeated, ", "))


# -- used concepts and the dictionary ---------------------------------------


def used_concepts(concept: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Concept rows whose id is in ``used_ids`` (a semi join; NULL never matches)."""
    return concept.join(used_ids.select("concept_id"), "concept_id", "left_semi")


def described_concepts(
    concept: DataFrame,
    concept_name: DataFrame,
    concept_class: DataFrame,
    concept_datatype: DataFrame,
    reference_map: DataFrame,
    term: DataFrame,
    source: DataFrame,
    escape: bool = False,
) -> DataFrame:
    """One row per concept and English name group, with class, datatype and mappings.

    Columns: concept_id, english_name, mappings, class_name, datatype_name,
    retired, date_created.  Concepts without an English name, class or
    datatype row give no row.  Pass ``concept`` already restricted to the
    concepts of interest.  Tokens are folded per concept over the map rows
    (vocabulary-sized) and joined to the named concepts, rather than joining
    name rows to map rows, which would multiply them.
    """
    described = concept_class_datatype(concept, concept_class, concept_datatype)
    named = described.join(english_name_groups(concept_name), "concept_id", "inner")
    tokens = concept_token_lists(valid_links(reference_map, term, source), escape)
    return named.join(tokens, "concept_id", "left").select(
        "concept_id",
        "english_name",
        folded_mappings(F.col("tokens"), F.col("name_rows")).alias("mappings"),
        "class_name",
        "datatype_name",
        "retired",
        "date_created",
    )
