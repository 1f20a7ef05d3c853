"""Usage counts that may leave the site, because no small group of patients shows in them.

A count that rests on few patients can give one of them away.  Such counts are
not dropped but merged: over all years, then over the class of the concept,
then over everything of the same role.

Scale notes.  Uses are combined per patient within each task and spread over
concept, year and patient, so a concept that holds a large share of all rows
sits on no single task.  These rows, one per patient and group, are written to
the shared folder and read for every later step.  So the facts are read once,
and no task holds several hash tables of all its patients.  A group that may not be
shown has fewer patients than the limit, so what goes on to the broader levels
is bounded by the number of groups.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concept_usage.operators.usage import obs_roles, order_roles
from concept_usage.session import fresh_work_dir, stage

#: A count is shown when it rests on at least this many patients.
LEAST_PATIENTS = 10

COLUMNS = {
    "level": "string",
    "event_type": "string",
    "concept_id": "bigint",
    "class_id": "bigint",
    "event_year": "int",
    "patients": "bigint",
    "n": "bigint",
}


def _uses_by_patient(obs: DataFrame, orders: DataFrame) -> DataFrame:
    """Counted uses (``n``) per role, concept, year and patient, each combination once."""
    patient = ("patient_id",)
    uses = (
        obs_roles(obs.withColumnRenamed("person_id", "patient_id"), keep=patient)
        .unionByName(order_roles(orders, keep=patient))
        .groupBy("event_type", "concept_id", "event_year", "patient_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    path = fresh_work_dir(uses.sparkSession, "uses-by-patient")
    uses.write.parquet(path)
    return uses.sparkSession.read.schema(uses.schema).parquet(path)


def _shown_and_left(
    uses: DataFrame, level: str, key: list[str], least: int, once: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The groups of ``uses`` with enough patients, and the rows of all other groups.

    ``once`` says that no group has two rows of a patient, so that counting rows is enough.
    """
    patients = F.count("patient_id") if once else F.count_distinct("patient_id")
    groups = uses.groupBy(*key).agg(patients.alias("patients"), F.sum("n").alias("n"))
    few = groups.where(F.col("patients") < least).select(*(F.col(c).alias(f"few_{c}") for c in key))
    left = uses.join(few, reduce(and_, (F.col(c).eqNullSafe(F.col(f"few_{c}")) for c in key)), "left_semi")
    shown = groups.where(F.col("patients") >= least).withColumn("level", F.lit(level))
    absent = {c: F.lit(None) for c in COLUMNS if c not in shown.columns}
    return shown.withColumns(absent).select(*(F.col(c).cast(t).alias(c) for c, t in COLUMNS.items())), left


def shareable_usage_counts(
    obs: DataFrame, orders: DataFrame, concept: DataFrame, least: int = LEAST_PATIENTS
) -> DataFrame:
    """Use per role, concept and year where at least ``least`` patients stand behind it, else merged.

    ``obs`` must carry ``person_id`` and ``orders`` ``patient_id``.  ``level``
    says what a row is counted by: ``year`` (role, concept and year),
    ``concept``, ``class`` or ``rest`` (role alone).  Each use is counted at the
    first level that can show it, and nowhere if none can.  Unknown concepts,
    classes and years form groups of their own.  Columns: level, event_type,
    concept_id, class_id, event_year, patients, n.
    """
    uses = _uses_by_patient(obs, orders)
    by_year, left = _shown_and_left(uses, "year", ["event_type", "concept_id", "event_year"], least, once=True)
    # one job for both, so that what is left is found once
    both = stage(by_year.withColumn("patient_id", F.lit(None).cast("bigint")).unionByName(left, allowMissingColumns=True))
    levels = [both.where("level is not null").select(*COLUMNS)]
    left = (
        both.where("level is null")
        .select("event_type", "concept_id", "patient_id", "n")
        .join(concept.select("concept_id", "class_id"), "concept_id", "left")
    )
    for level, key in (("concept", ["event_type", "concept_id"]), ("class", ["event_type", "class_id"]), ("rest", ["event_type"])):
        shown, left = _shown_and_left(stage(left), level, key, least)
        levels.append(shown)
    return reduce(DataFrame.unionByName, levels)
