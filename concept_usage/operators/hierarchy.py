"""Sets within sets and places within places.

Set concepts (panels, groups) name their members, which may be sets
themselves, and locations name the location that they belong to.  Both are
graphs in which a careless entry can close a circle.  :func:`descendants`
walks such a graph one level at a time, for all starting points at once, and
stops when a level adds nothing new.

Scale notes.  These graphs grow with the vocabulary and the number of
places, never with clinical activity.  Fact rows are counted before they are
joined to a hierarchy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concept_usage.session import stage


def descendants(links: DataFrame) -> DataFrame:
    """Everything below each node: ancestor, descendant, depth.

    ``links`` has the columns ``ancestor`` and ``descendant``, one row per
    direct link; repeated and incomplete links don't matter.  ``depth`` is the
    fewest steps between the two.  A node is never its own descendant, even
    where links close a circle.

    Each level is staged, so the work per level is one join of the pairs found
    last with the links, and a circle ends the walk because it leads only to
    known pairs.
    """
    links = stage(
        links.select("ancestor", "descendant").where("ancestor <> descendant").distinct()
    )
    onward = links.select(F.col("ancestor").alias("via"), F.col("descendant").alias("next"))
    found = level = links.withColumn("depth", F.lit(1))
    depth = 1
    while not level.isEmpty():
        depth += 1
        reached = (
            level.join(onward, F.col("descendant") == F.col("via"))
            .where("ancestor <> next")
            .select("ancestor", F.col("next").alias("descendant"))
            .distinct()
        )
        level = stage(reached.join(found, ["ancestor", "descendant"], "left_anti").withColumn("depth", F.lit(depth)))
        found = found.unionByName(level)
    return found


# -- set concepts --------------------------------------------------------------


def set_members(concept: DataFrame, concept_set: DataFrame) -> DataFrame:
    """All members of each set concept, through sets within sets: set_id, member_id, depth.

    Only concepts with ``is_set = 1`` have members; ``concept`` must carry
    that flag.  Members need not be in ``concept``.
    """
    sets = concept.where("is_set = 1").select(F.col("concept_id").alias("ancestor"))
    links = concept_set.select(F.col("concept_set").alias("ancestor"), F.col("concept_id").alias("descendant"))
    found = descendants(links.join(sets, "ancestor", "left_semi"))
    return found.select(F.col("ancestor").alias("set_id"), F.col("descendant").alias("member_id"), "depth")


def concept_set_members(concept: DataFrame, concept_set: DataFrame, counts: DataFrame) -> DataFrame:
    """Members of each set concept with the use of set and member.

    ``counts`` are the yearly usage counts; use is summed over roles and
    years, and 0 for concepts that were never used.  Columns: set_id,
    member_id, depth, set_n, member_n.
    """
    totals = counts.groupBy("concept_id").agg(F.sum("n").alias("n"))
    of_set = totals.select(F.col("concept_id").alias("set_id"), F.col("n").alias("set_n"))
    of_member = totals.select(F.col("concept_id").alias("member_id"), F.col("n").alias("member_n"))
    return (
        set_members(concept, concept_set)
        .join(of_set, "set_id", "left")
        .join(of_member, "member_id", "left")
        .select(
            "set_id",
            "member_id",
            "depth",
            *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("set_n", "member_n")),
        )
    )


# -- locations -------------------------------------------------------------------


def places_within(location: DataFrame) -> DataFrame:
    """Each location with itself and every location below it: location_id, within_id.

    ``within_id`` is the location below.
    """
    below = descendants(
        location.select(F.col("parent_location").alias("ancestor"), F.col("location_id").alias("descendant"))
    )
    # a parent that doesn't exist is no place of its own
    known = location.select(F.col("location_id").alias("ancestor"))
    below = below.join(known, "ancestor", "left_semi")
    return below.select(F.col("ancestor").alias("location_id"), F.col("descendant").alias("within_id")).unionByName(
        location.select("location_id", F.col("location_id").alias("within_id"))
    )


def yearly_usage_by_location(roles: DataFrame, encounter: DataFrame, location: DataFrame) -> DataFrame:
    """Yearly use per location, each location including those below it.

    ``roles`` holds one row per counted use with its ``encounter_id``.  A use
    takes place at the location of its encounter; uses without a known
    encounter or location are gathered under a NULL location.  ``n_own``
    counts uses at the very location, ``n`` also those below it.  Columns:
    location_id, location_name, event_type, concept_id, event_year, n_own, n.

    Uses meet their encounters in one join on the encounter id, after which
    each task combines them per place, so a location that sees a large share
    of all visits costs no more than any other.  Uses without an encounter id
    land in one partition, which adaptive execution splits.  The aggregation
    that adds up each location and those below it also gathers the counts of
    unknown locations, so the counts per place are not shuffled for that alone.
    """
    key = ["event_type", "concept_id", "event_year"]
    visits = encounter.select("encounter_id", "location_id")
    at_place = roles.join(visits, "encounter_id", "left").groupBy("location_id", *key).agg(F.count(F.lit(1)).alias("n"))
    known = location.select("location_id", F.col("location_id").alias("within_id"))
    at_known = at_place.join(known, "location_id", "left").select("within_id", *key, "n")
    own = F.when(F.col("location_id").eqNullSafe(F.col("within_id")), F.col("n")).otherwise(0)
    return (
        at_known.join(places_within(location), "within_id", "left")
        .groupBy("location_id", *key)
        .agg(F.sum(own).cast("bigint").alias("n_own"), F.sum("n").cast("bigint").alias("n"))
        .join(location.select("location_id", F.col("name").alias("location_name")), "location_id", "left")
        .select("location_id", "location_name", *key, "n_own", "n")
    )
