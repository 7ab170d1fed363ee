"""Reshaping operators: multi-measure pivots and category stacking.

Pivots are written as conditional aggregates over a fixed list of values,
so the output schema is known before any data is read and the aggregation
takes one shuffle with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A pivot measure: builds the aggregate for one pivot cell from "row is in
# this cell" (a boolean Column).
CellMeasure = Callable[[Column], Column]


def count_cell(in_cell: Column) -> Column:
    """Rows in the cell; 0 when none."""
    return F.count_if(in_cell)


def sum_cell(value: str) -> CellMeasure:
    """Sum of ``value`` over the cell's rows; NULL when the cell is empty."""
    return lambda in_cell: F.sum(F.when(in_cell, F.col(value)))


def pivot_measures(df: DataFrame, keys: Sequence[str], pivot_col: str,
                   values: Mapping[object, str],
                   measures: Mapping[str, CellMeasure],
                   name: Callable[[str, str], str] = lambda v, m: f"{v}_{m}") -> DataFrame:
    """Group by ``keys`` and spread ``measures`` over the listed pivot values.

    ``values`` maps each pivot value to the alias used in column names; the
    columns come out value by value, measures in the given order. Rows whose
    pivot value is not listed still form their group.
    """
    aggs = []
    for value, alias in values.items():
        in_cell = F.col(pivot_col) == F.lit(value)
        for measure, build in measures.items():
            aggs.append(build(in_cell).alias(name(alias, measure)))
    return df.groupBy(*keys).agg(*aggs)


def stack_categories(df: DataFrame, ids: Sequence[str],
                     categories: Sequence[tuple[Column, int]],
                     value_name: str = "ctgy", code_name: str = "ctgy_code") -> DataFrame:
    """Emit one row per input row and category: (ids..., value, code).

    A single pass over ``df`` replaces a union of one scan per category;
    NULL category values are kept.
    """
    entries = F.array(*[
        F.struct(value.cast("string").alias(value_name), F.lit(code).cast("int").alias(code_name))
        for value, code in categories
    ])
    return df.select(*ids, F.inline(entries))
