"""Aggregation operators: conditional measures, period numbering, per-entity sums.

``number_periods`` and ``entity_totals`` use window functions over the
entity key instead of an aggregate joined back: when the input is already
hash-partitioned by a prefix of that key (a join on ``person_key``, say),
Spark evaluates them in place, without another shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """One ``count_if`` per named condition; a NULL condition does not count."""
    return [F.count_if(cond).alias(name) for name, cond in conditions.items()]


def number_periods(df: DataFrame, entity: Sequence[str], period: str,
                   name: str = "period_no") -> DataFrame:
    """Number each entity's distinct periods 1, 2, ... in ascending order.

    Periods without rows leave no gap; several rows of one period share its
    number.
    """
    order = Window.partitionBy(*entity).orderBy(F.col(period))
    return df.withColumn(name, F.dense_rank().over(order).cast("int"))


def entity_totals(df: DataFrame, entity: Sequence[str],
                  totals: Mapping[str, Column]) -> DataFrame:
    """Attach per-entity aggregates (``name -> aggregate expression``) to every row."""
    whole = Window.partitionBy(*entity)
    return df.withColumns({name: agg.over(whole) for name, agg in totals.items()})


def sum_where(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; NULL when none do."""
    return F.sum(F.when(cond, value))


def distinct_count_exact(col: str) -> Column:
    return F.countDistinct(F.col(col))
