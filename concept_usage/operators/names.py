"""What concept names tell about concepts: codes to suggest, and likely misspellings.

Both jobs match names with names.  They turn each name into keys that
matching names share and join on these, so no name is compared with all
others.  Names grow with the vocabulary only; the fact tables enter through
the ids in use or the usage counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concept_usage.functions import name_words
from concept_usage.operators.dictionary import used_concepts
from concept_usage.operators.filters import english_names

#: Shorter names are too alike by nature to suspect a typing error.
LEAST_NAME = 5


def mapping_suggestions(
    concept: DataFrame,
    concept_name: DataFrame,
    reference_map: DataFrame,
    term: DataFrame,
    source: DataFrame,
    used_ids: DataFrame,
) -> DataFrame:
    """External codes to suggest for used concepts that have none.

    A term is suggested when its own name agrees with an English name of the
    concept (``same_term_name``), or when other concepts with an agreeing name
    map to it (``concepts`` says how many).  Names agree when they have the
    same words (:func:`concept_usage.functions.name_words`).  ``term`` must
    carry its name.  Only terms with a code and a named source are of use.
    Columns: concept_id, concept_reference_term_id, concept_source_id, code,
    same_term_name, concepts.
    """
    sources = source.where("name is not null").select("concept_source_id")
    usable = term.where("code is not null").join(sources, "concept_source_id", "left_semi")
    links = (
        reference_map.select("concept_id", "concept_reference_term_id")
        .join(usable.select("concept_reference_term_id"), "concept_reference_term_id", "left_semi")
        .distinct()
    )
    named = (
        english_names(concept_name)
        .join(concept.select("concept_id"), "concept_id", "left_semi")
        .select("concept_id", name_words("name").alias("words"))
        .where("words <> ''")
        .distinct()
    )
    unmapped = used_concepts(concept, used_ids).select("concept_id").join(links, "concept_id", "left_anti")
    wanted = named.join(unmapped, "concept_id", "left_semi")
    from_terms = usable.select("concept_reference_term_id", name_words("name").alias("words")).join(wanted, "words")
    alike = named.select(F.col("concept_id").alias("other_id"), "words").join(wanted, "words")
    others = links.withColumnRenamed("concept_id", "other_id")
    from_concepts = alike.select("concept_id", "other_id").join(others, "other_id")
    key = ["concept_id", "concept_reference_term_id"]
    return (
        from_terms.select(*key, F.lit(True).alias("same_term_name"), F.lit(None).cast("bigint").alias("other_id"))
        .unionByName(from_concepts.select(*key, F.lit(False).alias("same_term_name"), "other_id"))
        .groupBy(*key)
        .agg(F.max("same_term_name").alias("same_term_name"), F.count_distinct("other_id").alias("concepts"))
        .join(usable.select("concept_reference_term_id", "concept_source_id", "code"), "concept_reference_term_id")
        .select(*key, "concept_source_id", "code", "same_term_name", "concepts")
    )


def _shortened(name: str) -> F.Column:
    """The hash of a name, and of the name without each one of its characters, with that position."""
    text = F.col(name)
    whole = F.array(F.struct(F.lit(0).alias("without"), F.xxhash64(text).alias("key")))
    return F.concat(
        whole,
        F.transform(
            F.sequence(F.lit(1), F.char_length(text)),
            lambda i: F.struct(
                i.alias("without"),
                F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))).alias("key"),
            ),
        ),
    )


def misspelt_concept_names(concept: DataFrame, concept_name: DataFrame, counts: DataFrame) -> DataFrame:
    """Pairs of English names that a single typing error turns into each other, with their use.

    The error adds, leaves out or replaces one character, or swaps two
    neighbours.  Names are compared in lower case without trailing spaces;
    names whose digits differ are left apart, as in 'stage 1' and 'stage 2'.
    ``counts`` are the yearly usage counts.  Columns: name_a, name_b (in
    code-point order), n_a, n_b (uses of the concepts with that name).

    Two such names become equal when the right character is left out of each
    (or of the longer one only), so names are joined on their shortened forms:
    one row per character of the vocabulary's names, and no pairs but likely ones.
    """
    known = concept.select("concept_id")
    named = (
        english_names(concept_name)
        .join(known, "concept_id", "left_semi")
        .select("concept_id", F.lower(F.rtrim("name")).alias("name"))
        .where(F.char_length("name") >= LEAST_NAME)
        .distinct()
    )
    totals = counts.groupBy("concept_id").agg(F.sum("n").alias("n"))
    uses = (
        named.join(totals, "concept_id", "left")
        .groupBy("name")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))
    )
    forms = uses.select(
        "name",
        "n",
        F.regexp_replace("name", "[^0-9]", "").alias("digits"),
        F.inline(_shortened("name")),
    )
    a, b = (forms.select(*(F.col(c).alias(f"{c}_{side}") for c in forms.columns)) for side in "ab")
    letters = [F.array_sort(F.split(c, "")) for c in ("name_a", "name_b")]
    one_edit = F.levenshtein("name_a", "name_b", 1) == 1
    swapped = (F.abs(F.col("without_a") - F.col("without_b")) == 1) & (letters[0] == letters[1])
    return (
        a.join(b, (F.col("key_a") == F.col("key_b")) & (F.col("digits_a") == F.col("digits_b")))
        .where("name_a < name_b")
        .where(one_edit | (swapped & (F.col("without_a") > 0) & (F.col("without_b") > 0)))
        .select("name_a", "name_b", "n_a", "n_b")
        .distinct()
    )
