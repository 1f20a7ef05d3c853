"""Sets of concepts that are often recorded at the same visit.

Frequent sets are mined with Spark's FP-growth, which works on groups of
visits in parallel and never writes down a set that is too rare.  Two steps
before it keep the number of sets in check.  Concepts that are too rare on
their own are left out.  Concepts that occur at exactly the same visits are
mined as one: a panel of thirty tests that is always recorded whole would
otherwise have a billion frequent parts.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concept_usage.operators.filters import live_rows
from concept_usage.session import stage

RESULT = "concept_ids array<bigint>, visits bigint, expected_visits double"


def concepts_recorded_together(obs: DataFrame, orders: DataFrame, one_in: int = 100) -> DataFrame:
    """Sets of two or more concepts that at least one in ``one_in`` visits hold.

    ``obs`` and ``orders`` must carry ``encounter_id``.  Questions and orders
    count alike, once per visit.  A set is left out when a further concept
    could be added to it without losing a visit.  Columns: concept_ids
    (ascending), visits, expected_visits (how many there would be if concepts
    were recorded independently).
    """
    spark = obs.sparkSession
    rows = [live_rows(t).select("encounter_id", "concept_id").dropna() for t in (obs, orders)]
    held = stage(rows[0].unionByName(rows[1]).distinct())
    visits = held.select("encounter_id").distinct().count()
    least = -(-visits // one_in)
    # equal counts and checksums of the visits mean equal visits
    checks = [F.bit_xor(F.xxhash64(F.lit(seed), "encounter_id")).alias(f"check_{seed}") for seed in (1, 2)]
    alike = (
        held.groupBy("concept_id")
        .agg(F.count(F.lit(1)).alias("visits"), *checks)
        .where(F.col("visits") >= least)
        .groupBy("visits", "check_1", "check_2")
        .agg(F.array_sort(F.collect_list("concept_id")).alias("members"), F.min("concept_id").alias("item"))
    )
    items = stage(alike.select("item", "members", "visits"))
    baskets = stage(
        held.join(items.select(F.col("item").alias("concept_id")), "concept_id", "left_semi")
        .groupBy("encounter_id")
        .agg(F.collect_list("concept_id").alias("items"))
        .select("items")
    )
    n_baskets = baskets.count()
    if not n_baskets:
        return spark.createDataFrame([], RESULT)
    # half a visit less, so that rounding never asks for one too many
    mined = FPGrowth(minSupport=(least - 0.5) / n_baskets).fit(baskets).freqItemsets
    sets = stage(mined.select(F.array_sort("items").alias("items"), F.col("freq").alias("visits")))
    parts = sets.where(F.size("items") > 1).select(
        F.explode(F.transform("items", lambda x: F.array_remove(F.col("items"), x))).alias("items"), "visits"
    )
    whole = sets.join(parts, ["items", "visits"], "left_anti").withColumn("set_id", F.xxhash64("items"))
    share = F.pow(F.col("item_visits") / visits, F.size("members"))
    return (
        whole.select("set_id", "visits", F.explode("items").alias("item"))
        .join(items.withColumnRenamed("visits", "item_visits"), "item")
        .groupBy("set_id", "visits")
        .agg(
            F.array_sort(F.flatten(F.collect_list("members"))).alias("concept_ids"),
            (F.product(share) * visits).alias("expected_visits"),
        )
        .where(F.size("concept_ids") > 1)
        .select("concept_ids", "visits", "expected_visits")
    )
