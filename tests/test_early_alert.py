"""The early alert: what it may know, and how well it ranks later entrants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.plans.cohort import STUDENT_KEY
from cohortlens.plans.early_alert import ENTRANT, chance, entrants, gateway_early_alert, learn


@pytest.fixture(scope="module")
def terms(spark, data_root):
    return jobs.stored_student_terms(spark, f"{data_root}/sf0.01")


def ranking(rows) -> float:
    """Chance that a completer has a higher score than another entrant, ties counting half."""
    won = 0.0
    scores = sorted((r.score, r.gateway_me) for r in rows)
    below = at = 0
    last = None
    for score, outcome in scores:
        if score != last:
            below, at, last = below + at, 0, score
            ties = sum(1 for s, o in scores if s == score and not o)
        at += not outcome
        if outcome:
            won += below + ties / 2
    both = sum(o for _, o in scores) * sum(1 - o for _, o in scores)
    return won / both


def test_ranks_as_well_as_counting_completed_courses(spark, data_root, terms):
    out = jobs.gateway_early_alert(spark, f"{data_root}/sf0.01")
    assert out.columns == [*ENTRANT, "gateway_me", "p_gateway"]
    rows = out.selectExpr("gateway_me", "p_gateway as score").collect()
    assert len(rows) > 500 and all(0 <= r.score <= 1 for r in rows)
    simple = entrants(terms).filter("academic_year >= 2020").selectExpr(
        "gateway_me", "int(college_math_complete > 0) + int(college_english_complete > 0) as n").selectExpr(
        "gateway_me", "coalesce(n, 0) as score").collect()
    assert ranking(rows) > ranking(simple) - 0.01


def test_rows_and_outcomes_follow_the_cohort(spark, small_dir):
    cohort = jobs.entry_cohort(spark, small_dir).filter("academic_year >= 2020")
    out = {tuple(r)[:4]: r.gateway_me for r in jobs.gateway_early_alert(spark, small_dir).collect()}
    assert set(out) == {tuple(r) for r in cohort.select(*ENTRANT).distinct().collect()}
    done = {tuple(r)[:3] for r in jobs.first_year_activity(spark, small_dir).filter(
        "college_math_complete > 0 and college_english_complete > 0").select(*STUDENT_KEY).collect()}
    assert out == {key: int(key[:3] in done) for key in out}


def test_later_terms_change_no_chance(terms):
    model = learn(entrants(terms).filter("academic_year < 2020"))

    def scored(rows):
        return {tuple(r)[:4]: r.p for r in entrants(rows).select(*ENTRANT, chance(model).alias("p")).collect()}

    first = F.col("course_term_key") == F.col("first_inst_enroll_term_key")
    whole, cut = scored(terms), scored(terms.filter(first))
    assert len(cut) > 1000 and cut == {key: whole[key] for key in cut}


def test_nothing_to_learn_from(spark, terms):
    only_late = gateway_early_alert(terms.filter("academic_year >= 2020"))
    assert {r.p_gateway for r in only_late.collect()} == {0.5}
    assert gateway_early_alert(terms.limit(0)).count() == 0
