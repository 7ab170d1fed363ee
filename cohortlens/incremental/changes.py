"""Finding the entrants whose inputs changed since an earlier run.

A run keeps a fingerprint of each input's rows per key, and the next run
compares: a fact row that came, went or was corrected, a corrected person, a
moved first enrollment, a closed campus or a reclassified course leads to the
persons that it touches, and only those are recomputed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import Warehouse

#: Key column of each fingerprinted input.
KEYS = {
    "fact_enrollments": "person_key", "fact_course_enrollments": "person_key",
    "dim_person": "person_key", "mv_first_enroll": "person_key", "dim_campus": "campus_key",
    "dim_institution": "institution_key", "dim_ipeds_cip": "ipeds_cip_key",
    "dim_course": "course_key", "dim_term": "term_key",
}
FINGERPRINT_SCHEMA = ("key bigint, offered_term int, hei_person_id string, "
                      "rows_hash decimal(38,0), source string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def fingerprints(w: Warehouse) -> DataFrame:
    """One row per key of each input: the sum of its rows' hashes, repeats included.

    Persons are split by ``hei_person_id``, so the table also tells which ids
    a person carried; courses are split by the term they were offered in.
    """
    parts = []
    for source, key in KEYS.items():
        rows = w.table(source)
        # xxhash64 passes over NULLs, so where they stand is hashed as well.
        row_hash = F.xxhash64(*rows.columns, *[F.isnull(c) for c in rows.columns])
        term = F.col("term_key") if source == "dim_course" else F.lit(None)
        person = F.col("hei_person_id") if source == "dim_person" else F.lit(None)
        parts.append(
            rows.select(F.col(key).cast("bigint").alias("key"),
                        term.cast("int").alias("offered_term"),
                        person.cast("string").alias("hei_person_id"),
                        row_hash.cast("decimal(20,0)").alias("row_hash"))
            .groupBy("key", "offered_term", "hei_person_id")
            .agg(F.sum("row_hash").cast("decimal(38,0)").alias("rows_hash"))
            .withColumn("source", F.lit(source)))
    return _union(parts)


def _changed_keys(before: DataFrame, after: DataFrame, source: str) -> DataFrame:
    sides = (before.withColumn("side", F.lit(-1))
             .unionByName(after.withColumn("side", F.lit(1)))
             .where(F.col("source") == source))
    return (sides.groupBy("key", "offered_term", "hei_person_id", "rows_hash")
            .agg(F.sum("side").alias("net")).where("net <> 0")
            .select(F.col("key").alias(KEYS[source]), "offered_term").distinct())


def changed_persons(w: Warehouse, before: DataFrame, after: DataFrame) -> DataFrame:
    """``person_key`` (repeats possible) of everyone whose summary inputs changed.

    ``before`` and ``after`` are ``fingerprints`` of the last run and of ``w``.
    """
    def keys(source: str) -> DataFrame:
        return _changed_keys(before, after, source)

    enrollments, courses = w.fact_enrollments, w.fact_course_enrollments
    subjects = w.dim_course.join(keys("dim_ipeds_cip"), "ipeds_cip_key", "left_semi")
    offerings = _union([
        keys("dim_course").withColumnRenamed("offered_term", "term_key"),
        subjects.select("course_key", "term_key")])
    entry_terms = keys("dim_term").select(
        F.col("term_key").alias("first_inst_enroll_term_key"))
    touched = [
        keys("dim_person"), keys("mv_first_enroll"),
        keys("fact_enrollments"), keys("fact_course_enrollments"),
        enrollments.join(keys("dim_campus"), "campus_key", "left_semi"),
        enrollments.join(keys("dim_institution"), "institution_key", "left_semi"),
        courses.join(offerings, ["course_key", "term_key"], "left_semi"),
        w.mv_first_enroll.join(entry_terms, "first_inst_enroll_term_key", "left_semi"),
    ]
    return _union([rows.select("person_key") for rows in touched])


def entrant_ids(before: DataFrame, after: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct ``hei_person_id`` that ``persons`` carry now or carried at the last run."""
    carried = _union([before, after]).where(F.col("source") == "dim_person")
    return (carried.withColumnRenamed("key", "person_key")
            .join(persons.distinct(), "person_key", "left_semi")
            .select("hei_person_id").where("hei_person_id is not null").distinct())
