"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (the smallest node in it) for all ends of ``links``.

    ``links`` has two columns of longs, ``a`` and ``b``. Neighbours are hooked
    in turn to the smallest larger and smaller node around them until every
    component is a star; each round's links are stored, so a lost executor
    costs one round.
    """
    links = stored(links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_least_neighbour(both), "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        smaller = larger.join(_least_neighbour(larger), "a").select("a", "b", "least")
        links = stored(smaller.select("a", F.col("least").alias("b")).unionByName(
            smaller.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct())
