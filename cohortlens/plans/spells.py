"""Unbroken stretches of enrollment, and what followed each.

Enrollments shrink to one row per person and semester before anything is put
in order, so the windows see at most a person's semesters, however many rows
a person has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import rules as R
from cohortlens.operators.joins import lookup
from cohortlens.plans.cohort import HOURS_SUM_TYPE
from cohortlens.sources.tables import Warehouse


def attended_semesters(w: Warehouse) -> DataFrame:
    """Per person and semester with an enrollment: its ``position`` in time and the institutions.

    Summer counts as the autumn after it and winter as the spring. Positions
    of successive semesters differ by 1, whatever the term table holds.
    """
    spring = F.col("term").isin("WI", "SP").cast("int")
    semesters = lookup(w.dim_term.select(
        "term_key", R.fold_term_key(F.col("term"), F.col("term_key")).alias("semester_key"),
        (F.col("academic_year") * 2 + spring).alias("position")))
    return (w.fact_enrollments.select("person_key", "term_key", "institution_key")
            .join(semesters, "term_key").groupBy("person_key", "semester_key", "position")
            .agg(F.collect_set("institution_key").alias("institutions")))


def hours_earned_by_term(w: Warehouse) -> DataFrame:
    """Credit hours of completed courses per person and term; exact repeats count once."""
    return (w.fact_course_enrollments.where(F.col("course_completion_flag") == "Y").distinct()
            .groupBy("person_key", "term_key").agg(F.sum("credit_hours").alias("earned")))


def enrollment_spells(w: Warehouse) -> DataFrame:
    """Each person's longest runs of successive semesters, with hours earned until their end.

    ``outcome`` is 'current' for a run that reaches the last semester anyone
    attends, 'left' where no other run follows, 'returned' where the next one
    shares an institution with this one, and 'elsewhere' where it does not.
    """
    attended = attended_semesters(w)
    in_order = Window.partitionBy("person_key").orderBy("position")
    runs = (attended.withColumn("run", F.col("position") - F.row_number().over(in_order))
            .groupBy("person_key", "run")
            .agg(F.min("semester_key").alias("first_semester_key"),
                 F.max("semester_key").alias("last_semester_key"),
                 F.count("position").cast("int").alias("semesters"),
                 F.max("position").alias("last_position"),
                 F.flatten(F.collect_list("institutions")).alias("institutions")))
    by_run = Window.partitionBy("person_key").orderBy("run")
    following = F.lead("institutions").over(by_run)
    latest = attended.select(F.max("position")).scalar()
    spells = runs.select(
        "person_key", F.row_number().over(by_run).alias("spell_no"),
        "first_semester_key", "last_semester_key", "semesters",
        F.when(F.col("last_position") == latest, "current").when(following.isNull(), "left")
        .when(F.arrays_overlap("institutions", following), "returned")
        .otherwise("elsewhere").alias("outcome"))
    earned = hours_earned_by_term(w).withColumnRenamed("person_key", "earner")
    until_end = ((F.col("earner") == F.col("person_key"))
                 & (F.col("term_key") <= F.col("last_semester_key")))
    keys = spells.columns
    return (spells.join(earned, until_end, "left").groupBy(*keys)
            .agg(F.coalesce(F.sum("earned"), F.lit(0)).cast(HOURS_SUM_TYPE).alias("hours_earned"))
            .select(*keys[:-1], "hours_earned", "outcome"))
