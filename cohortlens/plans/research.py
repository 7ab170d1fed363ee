"""Student-level extract for outside researchers, coarsened until nobody stands out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HIDDEN = "*"
IDENTIFYING = ["institution_code", "academic_year", "age_range", "race", "appalachian"]
#: Columns in the order in which they are hidden; the academic year always shows.
HIDDEN_IN_TURN = ["race", "appalachian", "age_range", "institution_code"]
OUTCOMES = [
    "first_time", "full_time", "pell_efc_eligible", "college_math_taken", "college_english_taken",
    "dev_math_taken", "dev_english_taken", "college_math_complete", "college_english_complete",
]


def columns_to_hide(summary: DataFrame, smallest: int) -> DataFrame:
    """Per combination of ``IDENTIFYING``, how many of ``HIDDEN_IN_TURN`` have to be hidden.

    NULL where even hiding all leaves fewer than ``smallest`` rows. Only
    counts per combination are compared; they are shuffled once, by year.
    """
    groups = (summary.groupBy(*IDENTIFYING).agg(F.count(F.lit(1)).alias("n"))
              .repartition("academic_year").withColumn("hidden_columns", F.lit(None).cast("int")))
    for hidden in range(len(HIDDEN_IN_TURN) + 1):
        shown = [c for c in IDENTIFYING if c not in HIDDEN_IN_TURN[:hidden]]
        left = F.when(F.col("hidden_columns").isNull(), F.col("n"))
        enough = F.sum(left).over(Window.partitionBy(*shown)) >= smallest
        groups = groups.withColumn("hidden_columns", F.coalesce(
            "hidden_columns", F.when(enough, F.lit(hidden))))
    return groups.drop("n")


def research_extract(summary: DataFrame, smallest: int = 10) -> DataFrame:
    """Summary rows whose identifying values at least ``smallest`` released rows share.

    Rows in smaller groups have race hidden, then Appalachian residence, age
    range and institution, each time only as far as the rows still left need
    it. Rows that remain alone after that are withheld.
    """
    to_hide = columns_to_hide(summary, smallest).where("hidden_columns is not null").alias("g")
    rows = summary.alias("s")
    same = reduce(lambda a, b: a & b, [
        F.col(f"s.{c}").eqNullSafe(F.col(f"g.{c}")) for c in IDENTIFYING])
    shown = [
        F.when(F.col("hidden_columns") > HIDDEN_IN_TURN.index(c), HIDDEN).otherwise(F.col(f"s.{c}"))
        .alias(c) if c in HIDDEN_IN_TURN else F.col(f"s.{c}") for c in IDENTIFYING]
    return rows.join(to_hide, same).select(*shown, "hidden_columns", *OUTCOMES)
