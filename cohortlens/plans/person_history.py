"""Rebuilding the person dimension so that each term finds exactly one version.

Overlapping versions multiply cohort rows and gaps drop them. The repair
keeps one version per person and begin term and lets each end where the
next begins; what it leaves out can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = 9999


def kept_versions(persons: DataFrame) -> DataFrame:
    """The valid version to keep per person and begin term, as it stands in ``persons``.

    The one that ends last stays (no end counts as last), then the one with
    the largest remaining values in column order, NULL smallest. A single
    aggregate with map-side maxima finds it, however many copies there are.
    """
    end = F.col("end_term_key")
    valid = F.coalesce(end >= F.col("begin_term_key"), F.lit(True))
    rest = [c for c in persons.columns
            if c not in ("person_key", "begin_term_key", "end_term_key")]
    order = F.struct(end.isNull().alias("open"), end, *rest)
    return (persons.where(valid & (F.col("begin_term_key") <= OPEN_END))
            .groupBy("person_key", "begin_term_key").agg(F.max(order).alias("version"))
            .select("person_key", "begin_term_key", "version.*").select(*persons.columns))


def repaired_history(persons: DataFrame) -> DataFrame:
    """Kept versions, each ending just before the person's next one, the last at 9999."""
    following = F.lead("begin_term_key").over(
        Window.partitionBy("person_key").orderBy("begin_term_key"))
    return kept_versions(persons).withColumn(
        "end_term_key", F.coalesce(following - 1, F.lit(OPEN_END)).cast("int"))


def versions_set_aside(persons: DataFrame) -> DataFrame:
    """Distinct versions that the repaired history leaves out."""
    return persons.subtract(kept_versions(persons))
