"""Merging the keys of persons who were recorded under several.

Person keys that share a person id belong to one person, also through a chain
of shared ids. Only these few keys are compared with each other; all tables
then take the smallest of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.joins import lookup
from cohortlens.plans.person_history import repaired_history
from cohortlens.sources import store
from cohortlens.sources.tables import Warehouse

MERGED = ("dim_person", "mv_first_enroll", "fact_enrollments", "fact_course_enrollments")


def _stored(df: DataFrame) -> DataFrame:
    path = f"{store.output_path(df.sparkSession, 'person_links')}/{uuid.uuid4().hex}"
    store.write_table(df, path)
    return store.read_table_back(df.sparkSession, path, df.schema)


def linked_keys(dim_person: DataFrame) -> DataFrame:
    """``person_key``, ``master_person_key`` and ``linked_keys`` of keys that share a person.

    Each round gives every key the smallest master around it and then that
    master's own, so the reach at least doubles along a chain. Rounds are
    stored and end when no master changes.
    """
    ids = dim_person.select("person_key", "hei_person_id").where("hei_person_id is not null").distinct()
    shared = ids.groupBy("hei_person_id").agg(F.count("person_key").alias("n")).where("n > 1")
    links = _stored(ids.join(shared.drop("n"), "hei_person_id"))
    masters = _stored(links.select("person_key", F.col("person_key").alias("master_person_key")).distinct())
    before, total = None, masters.agg(F.sum(F.col("master_person_key").cast("decimal(38)"))).first()
    while total != before:
        least = (links.join(masters, "person_key").groupBy("hei_person_id")
                 .agg(F.min("master_person_key").alias("near")))
        nearest = links.join(least, "hei_person_id").groupBy("person_key").agg(F.min("near").alias("near"))
        masters = _stored(nearest.join(masters.withColumnRenamed("person_key", "near"), "near")
                          .select("person_key", "master_person_key"))
        before, total = total, masters.agg(
            F.sum(F.col("master_person_key").cast("decimal(38)"))).first()
    sizes = masters.groupBy("master_person_key").agg(F.count("person_key").alias("linked_keys"))
    return masters.join(sizes, "master_person_key").select("person_key", "master_person_key", "linked_keys")


def all_keys(w: Warehouse, linked: DataFrame) -> DataFrame:
    """``linked`` with every other key of the four tables, each its own master."""
    keys = w.dim_person.select("person_key")
    for name in MERGED[1:]:
        keys = keys.unionByName(w.table(name).select("person_key"))
    return keys.distinct().join(lookup(linked), "person_key", "left").select(
        "person_key", F.coalesce("master_person_key", "person_key").alias("master_person_key"),
        F.coalesce("linked_keys", F.lit(1)).cast("long").alias("linked_keys"))


def merged_tables(w: Warehouse, linked: DataFrame) -> dict[str, DataFrame]:
    """The four tables with master keys; rows of keys without links stay as they are.

    Linked persons keep one first enrollment for each institution, the
    earliest, with the earliest known term of all their keys, and their
    versions are repaired into one history.
    """
    masters = lookup(linked.select("person_key", "master_person_key"))

    def with_masters(name: str) -> DataFrame:
        rows = w.table(name)
        return rows.join(masters, "person_key", "left").select(
            F.coalesce("master_person_key", "person_key").alias("person_key"), *rows.columns[1:],
            F.col("master_person_key").isNotNull().alias("linked"))

    tables = {name: with_masters(name) for name in MERGED}
    alone = {name: rows.where("not linked").drop("linked") for name, rows in tables.items()}
    persons, firsts = (tables[name].where("linked").drop("linked") for name in MERGED[:2])
    known = firsts.groupBy("person_key").agg(
        F.min("first_known_enroll_term_key").alias("first_known_enroll_term_key"))
    earliest = F.min(F.struct("first_inst_enroll_term_key", "admission_area_code"))
    firsts = (firsts.groupBy("person_key", "institution_key").agg(earliest.alias("first"))
              .select("person_key", "institution_key", "first.*").join(known, "person_key"))
    return {
        "dim_person": alone["dim_person"].unionByName(repaired_history(persons)),
        "mv_first_enroll": alone["mv_first_enroll"].unionByName(firsts),
        **{name: tables[name].drop("linked") for name in MERGED[2:]},
    }
