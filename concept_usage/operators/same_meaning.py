"""Concepts that stand for the same thing, because they share external codes.

Dictionaries that grew over years hold the same test or diagnosis several
times.  Concepts with a common code belong together, and so do concepts that
a chain of common codes connects.

Scale notes.  The chains are followed over concepts and codes, which grow with
the vocabulary.  Fact rows enter as usage counts, one row per concept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concept_usage.operators.dictionary import exchangeable_codes
from concept_usage.session import stage

#: Type of the links that say a concept and a term mean the same.
SAME_AS = 1


def linked_groups(links: DataFrame) -> DataFrame:
    """Groups of members that share a key, directly or through others: member, group_id.

    ``links`` has the columns ``member`` (a number) and ``key``.  ``group_id``
    is the smallest member of the group.  Members without a key, and keys
    without a member, are left out.

    Members start as groups of their own.  In each step a key passes the
    smallest group among its members to all of them and to the groups they were in, and
    each member then moves on to the group of its group.  Long chains thus
    shorten quickly.  A key with very many members costs one row for each,
    never one for each pair.  Group ids only fall, so an unchanged sum means
    that nothing is left to do.
    """
    links = stage(links.select("member", "key").dropna().distinct())
    groups = links.select("member", F.col("member").alias("group_id")).distinct()
    total = None
    while True:
        now = groups.agg(F.sum(F.col("group_id").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return groups
        total = now
        held = links.join(groups, "member")
        smallest = held.groupBy("key").agg(F.min("group_id").alias("smallest"))
        offers = held.join(smallest, "key").select(
            F.explode(F.array("member", "group_id")).alias("member"), F.col("smallest").alias("group_id")
        )
        moved = offers.groupBy("member").agg(F.min("group_id").alias("via"))
        onward = moved.select(F.col("member").alias("via"), F.col("via").alias("group_id"))
        groups = stage(moved.join(onward, "via").select("member", "group_id"))


def same_meaning_concepts(
    concept: DataFrame, reference_map: DataFrame, term: DataFrame, source: DataFrame, counts: DataFrame
) -> DataFrame:
    """Concepts that share an external code with others, with the use of each and of its group.

    Only same-as links count, and codes are the same when terminology and code
    agree to the letter.  ``reference_map`` must carry
    ``concept_map_type_id``; ``counts`` are the yearly usage counts.  Columns:
    concept_id, group_id (the smallest concept of the group), concepts (in the
    group), n, group_n.
    """
    codes = exchangeable_codes(reference_map.where(F.col("concept_map_type_id") == SAME_AS), term, source)
    known = codes.join(concept.select("concept_id"), "concept_id", "left_semi")
    groups = linked_groups(
        known.select(F.col("concept_id").alias("member"), F.struct("concept_source_id", "code").alias("key"))
    )
    totals = counts.groupBy("concept_id").agg(F.sum("n").alias("n"))
    used = stage(
        groups.withColumnRenamed("member", "concept_id")
        .join(totals, "concept_id", "left")
        .select("concept_id", "group_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )
    whole = used.groupBy("group_id").agg(F.count(F.lit(1)).alias("concepts"), F.sum("n").alias("group_n"))
    return used.join(whole.where("concepts > 1"), "group_id").select(
        "concept_id", "group_id", "concepts", "n", "group_n"
    )
