"""Early alert: how likely recent entrants are to complete the gateway courses.

When an entry term ends, advisers want to know who may miss college math or
English in the first year while there is still time to act. The chance is
learned by logistic regression from earlier entrants, whose first year is over,
and uses only what is known at the end of the entry term: that term's courses,
and whether the entrant is new to higher education, older, or entered in spring
or summer. Race, residence and aid are left out on purpose.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.aggregates import sum_where
from cohortlens.plans.cohort import COUNTS, STUDENT_KEY

ENTRANT = [*STUDENT_KEY, "first_inst_enroll_term_key"]


@dataclass(frozen=True)
class AlertModel:
    intercept: float
    weights: dict[str, float]


def entrants(terms: DataFrame) -> DataFrame:
    """One row per entrant with the outcome ``gateway_me`` and what the entry term shows.

    ``terms`` are the rows of ``student_terms``. The outcome counts a student's
    whole first year at a campus; all other columns come from course rows of the
    entry term alone, or from the entry itself.
    """
    entry = F.col("course_term_key") == F.col("first_inst_enroll_term_key")
    done = {c: F.sum(c).alias(f"all_{c}") for c in ("college_math_complete", "college_english_complete")}
    rows = terms.groupBy(*ENTRANT).agg(
        F.max("academic_year").alias("academic_year"),
        F.max("first_inst_enroll_term").alias("entry_term"),
        F.max("first_time").alias("first_time"), F.min("age").alias("age"),
        *[sum_where(entry, F.col(c)).alias(c) for c in COUNTS],
        F.max(F.when(entry, F.col("sch_att"))).alias("attempted"),
        F.max(F.when(entry, F.col("sch_cpl"))).alias("completed"), *done.values())
    student = Window.partitionBy(*STUDENT_KEY)
    passed = [F.sum(f"all_{c}").over(student) > 0 for c in done]
    return rows.withColumn("gateway_me", (passed[0] & passed[1]).cast("int"))


def known_at_term_end() -> dict[str, Column]:
    """What the model sees of an ``entrants`` row, each between 0 and 1."""
    some = {c: F.coalesce(F.col(c) > 0, F.lit(False)) for c in COUNTS}
    math, english = some["college_math_complete"], some["college_english_complete"]
    attempted = F.coalesce(F.col("attempted").cast("double"), F.lit(0.0))
    earned = F.coalesce(F.col("completed").cast("double"), F.lit(0.0))
    flags = {
        "math_complete": math, "english_complete": english, "both_complete": math & english,
        "math_missed": some["college_math_taken"] & ~math,
        "english_missed": some["college_english_taken"] & ~english,
        "developmental_math": some["dev_math_taken"], "developmental_english": some["dev_english_taken"],
        "new_student": F.col("first_time") == "Y", "adult": F.col("age") >= 25,
        "spring_entry": F.col("entry_term").isin("WI", "SP"), "summer_entry": F.col("entry_term") == "SM",
    }
    return {name: F.coalesce(flag, F.lit(False)).cast("double") for name, flag in flags.items()} | {
        # in steps, so that entrants fall into few groups
        "load": F.least(F.floor(attempted / 3), F.lit(5)) / 5,
        "share_earned": F.coalesce(F.round(4 * F.least(F.try_divide(earned, attempted), F.lit(1.0))) / 4, F.lit(0.0)),
    }


def learn(rows: DataFrame) -> AlertModel:
    """Fit on ``entrants`` rows, counted by group first, so that fitting reads few rows.

    Without both outcomes there is nothing to tell apart, and every chance is
    the share of completers, or a half without any rows.
    """
    names = list(known_at_term_end())
    groups = (rows.select("gateway_me", *[c.alias(n) for n, c in known_at_term_end().items()])
              .groupBy("gateway_me", *names).agg(F.count(F.lit(1)).cast("double").alias("n")))
    seen = {r.gateway_me: r.n for r in groups.groupBy("gateway_me").agg(F.sum("n").alias("n")).collect()}
    if len(seen) < 2:
        return AlertModel({0: -20.0, 1: 20.0}[next(iter(seen))] if seen else 0.0, dict.fromkeys(names, 0.0))
    fitted = LogisticRegression(labelCol="gateway_me", weightCol="n", regParam=1e-4).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(groups))
    return AlertModel(fitted.intercept, dict(zip(names, map(float, fitted.coefficients), strict=True)))


def chance(model: AlertModel) -> Column:
    """The model's chance for an ``entrants`` row; never NULL."""
    total = F.lit(model.intercept)
    for name, known in known_at_term_end().items():
        total = total + known * model.weights[name]
    return 1 / (1 + F.exp(-total))


def gateway_early_alert(terms: DataFrame, first_year: int = 2020) -> DataFrame:
    """Score entrants of ``first_year`` and later with a model of all earlier ones."""
    rows = entrants(terms)
    model = learn(rows.filter(F.col("academic_year") < first_year))
    return rows.filter(F.col("academic_year") >= first_year).select(
        *ENTRANT, "gateway_me", chance(model).alias("p_gateway"))
