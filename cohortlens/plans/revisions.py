"""Why published gateway figures changed: one input replaced after the other.

The summary is computed with the inputs as they stood at publication, then
again after each group of inputs gives way to today's. What a step changes is
put down to the inputs it replaced, so the steps add up to the whole change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import rules as R


def campus_counts(summary: DataFrame) -> DataFrame:
    """Entrants and gateway completers per campus and entry year."""
    done = R.gateway(F.col("college_math_complete"), F.col("college_english_complete"))
    return summary.groupBy("campus_key", "academic_year").agg(
        F.count(F.lit(1)).alias("entrants"), F.sum(done).alias("completers"))


def revision_causes(published: DataFrame, revised: dict[str, DataFrame]) -> DataFrame:
    """Changes of ``campus_counts`` from the ``published`` summary over the ``revised`` ones.

    ``revised`` maps the name of each step's inputs to the summary after that
    step, in order. Columns are ``<measure>_before``, the change of each step
    and ``<measure>_after``; a campus and year without rows counts 0.
    """
    states = [published, *revised.values()]
    counts = reduce(DataFrame.unionByName, [
        campus_counts(summary).withColumn("state", F.lit(i)) for i, summary in enumerate(states)])
    columns = []
    for measure in ("entrants", "completers"):
        def at(state: int, measure: str = measure):
            return F.sum(F.when(F.col("state") == state, F.col(measure)).otherwise(0))

        columns += [at(0).alias(f"{measure}_before"),
                    *[(at(i) - at(i - 1)).alias(f"{measure}_{name}")
                      for i, name in enumerate(revised, start=1)],
                    at(len(revised)).alias(f"{measure}_after")]
    return counts.groupBy("campus_key", "academic_year").agg(*columns)
