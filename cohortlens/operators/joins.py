"""Join operators the cohort plans are built from.

All of them keep an equality key, so Spark plans hash or sort-merge joins
(or a broadcast when one side is proven small) and evaluates the range part
as a residual condition; none needs a nested-loop join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(dimension: DataFrame) -> DataFrame:
    """A dimension side of a join, left to Spark's size-checked join planning.

    Spark broadcasts a side only when its estimated size (from file
    statistics) is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
    back to a shuffled join otherwise; adaptive execution re-checks with the
    real sizes at run time. A dimension that outgrows the threshold is
    therefore never forced onto every executor.
    """
    return dimension


def join_valid_at(facts: DataFrame, versions: DataFrame, key: str | Sequence[str],
                  at: str, begin: str = "begin_term_key", end: str = "end_term_key",
                  how: str = "inner") -> DataFrame:
    """Attach each version of ``key`` whose inclusive [begin, end] range holds ``at``.

    Overlapping versions give several rows and a gap or a NULL bound gives
    none: versions are never collapsed to a latest one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    joined = facts.join(versions, keys, how)
    valid = (F.col(at) >= F.col(begin)) & (F.col(at) <= F.col(end))
    return joined.where(valid)


def join_followup_window(anchors: DataFrame, events: DataFrame, key: str,
                         start: str, event_time: str, width: int) -> DataFrame:
    """Pair each anchor row with the events of its key in [start, start + width).

    ``anchors`` and ``events`` must share only ``key``; Spark shuffles both
    by it and applies the window bounds as a residual on the equi-join.
    """
    in_window = (F.col(event_time) >= F.col(start)) & (F.col(event_time) < F.col(start) + width)
    return anchors.join(events, key, "inner").where(in_window)


def active_rows(dimension: DataFrame, flag: str = "active_flag", active: str = "A") -> DataFrame:
    """Rows flagged current; repeated current rows are kept, so they multiply joins."""
    return dimension.where(F.col(flag) == active).drop(flag)


def flag_membership(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` occurs in the one-column ``keys``.

    ``keys`` is made distinct first so the left join never multiplies rows;
    this is the join form of ``key IN (subquery)`` that may sit under an OR.
    """
    marks = keys.select(key).distinct().withColumn(flag, F.lit(True))
    return (df.join(lookup(marks), key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Condition equating every listed column with NULLs equal."""
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
