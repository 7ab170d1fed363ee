"""Proportional stratified interleaving of rows into shards.

Rows are shuffled by a seeded hash within each source, ranked there, and put
in the order of their fractional rank ``(rank - 1/2) / rows of the source``.
Cutting that order into equal pieces gives every shard the mixture of the
whole table, with row counts that differ by one at most.

Both rankings are spread over many tasks: rows fall into even slices of the
shuffled (or fractional) order, slices are counted, and a row's rank is the
count of the slices before its own plus its place within it. A source that
holds most rows is ranked by as many tasks as its size asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranked(rows: DataFrame, group: list[str], place: Column, slices: int,
            order: list[str], rank: str) -> DataFrame:
    """Add the 1-based ``rank`` within ``group``, and the group's ``rank_of`` rows.

    ``place`` is the row's place in the order as a fraction from 0 to 1, and
    ``order`` sorts the rows of one slice consistently with it.
    """
    sliced = rows.withColumn(
        "slice_no", F.least(F.floor(place * slices), F.lit(slices - 1)).cast("long"))
    whole = Window.partitionBy(*group)
    sizes = (sliced.groupBy(*group, "slice_no").agg(F.count(F.lit(1)).alias("slice_rows"))
             .withColumn("rows_before", F.sum("slice_rows").over(
                 whole.orderBy("slice_no").rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn(f"{rank}_of", F.sum("slice_rows").over(whole))
             .select(*[F.col(c).alias(f"size_{c}") for c in [*group, "slice_no"]],
                     F.coalesce("rows_before", F.lit(0)).alias("rows_before"), f"{rank}_of"))
    same = F.lit(True)
    for c in [*group, "slice_no"]:
        same = same & F.col(c).eqNullSafe(F.col(f"size_{c}"))
    within = Window.partitionBy(*group, "slice_no").orderBy(*order)
    return (sliced.join(sizes, same)
            .withColumn(rank, F.col("rows_before") + F.row_number().over(within))
            .drop("slice_no", "rows_before", *[f"size_{c}" for c in [*group, "slice_no"]]))


def interleave(rows: DataFrame, shards: int, seed: int = 17, key: str = "doc_id",
               source: str = "source", slice_rows: int = 10_000) -> DataFrame:
    """Assign each row a ``shard`` (0 to ``shards - 1``) and a gapless ``slot`` from 0 in it.

    Pass the columns that the assignment should carry; a narrow table (keys
    only) keeps the shuffles small. NULL sources form a source of their own.
    Rows that repeat a key are told apart by their other columns; fully equal
    rows are interchangeable. An empty table stays empty. Existing columns
    named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    total = rows.count()
    slices = max(1, -(-total // slice_rows))
    others = [c for c in columns if c not in (key, source)]
    shuffled = rows.select(
        F.struct(*columns).alias("row"), F.col(source).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("draw"),
        F.xxhash64(F.lit(seed + 1), *[F.col(c) for c in (key, *others)]).alias("tie"))
    by_source = _ranked(shuffled, ["stratum"], F.col("draw") / F.lit(2.0 ** 64) + 0.5, slices,
                        ["draw", "tie"], "source_rank")
    # an offset of its own for each source, or all sources of one row would meet in the middle
    offset = F.pmod(F.xxhash64(F.lit(seed + 2), "stratum"), F.lit(1 << 20)) / (1 << 20)
    placed = by_source.withColumn("fraction", (F.col("source_rank") - offset) / F.col("source_rank_of"))
    spread = _ranked(placed.withColumn("everything", F.lit(0)), ["everything"], F.col("fraction"),
                     slices, ["fraction", "stratum", "source_rank"], "position")
    n = max(total, 1)
    return (spread
            .withColumn("shard", F.expr(f"cast((position - 1) * {shards} div {n} as int)"))
            .withColumn("slot", F.expr(
                f"position - 1 - (cast(shard as long) * {n} + {shards - 1}) div {shards}"))
            .select("row.*", "shard", "slot"))


def write_shards(documents: DataFrame, path: str, shards: int, seed: int = 17) -> None:
    """Write ``documents`` in shard folders, each in slot order over one or more files."""
    (interleave(documents, shards, seed).repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
