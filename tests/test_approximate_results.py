"""Results without one exact answer, checked against brute force.

Quantiles must be a value of their group whose rank lies within 1% of the
group size of the exact rank; distinct-student estimates must be within 5%
of the exact count; the all-semesters report must agree with the fixed
report on the sixteen semesters both show.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from cohortlens import jobs
from cohortlens.plans import reports
from helpers import duckdb_over


def _dirs():
    root = os.environ.get("TEST_DATA_DIR", "")
    return [f"{root}/sf0.001", f"{root}/odd", f"{root}/sf0.01"]


IDS = ["sf0.001", "odd", "sf0.01"]


def _present(base_dir):
    if not os.path.isdir(base_dir):
        pytest.skip(f"{base_dir} not present")


def _rank_ok(ordered: list[float], value: float, q: float) -> bool:
    n = len(ordered)
    target = math.ceil(q * n)
    return any(abs(i + 1 - target) <= 0.01 * n
               for i, v in enumerate(ordered) if math.isclose(v, value, abs_tol=1e-9))


@pytest.mark.parametrize("base_dir", _dirs(), ids=IDS)
def test_first_term_quantiles_within_rank_error(spark, base_dir):
    _present(base_dir)
    groups: dict[tuple, list[float]] = defaultdict(list)
    for code, year, hours in (jobs.student_summary(spark, base_dir).filter("ft_sch_att is not null")
                              .selectExpr("institution_code", "academic_year",
                                          "cast(ft_sch_att as double)").collect()):
        groups[(code, year)].append(hours)
    got = jobs.first_term_hours_quantiles(spark, base_dir).collect()
    assert {(r["institution_code"], r["academic_year"]) for r in got} == set(groups)
    for r in got:
        ordered = sorted(groups[(r["institution_code"], r["academic_year"])])
        assert r["entrants"] == len(ordered)
        assert _rank_ok(ordered, r["median_ft_sch_att"], 0.5), r
        assert _rank_ok(ordered, r["p90_ft_sch_att"], 0.9), r


def test_first_term_quantiles_rank_counts_not_rows(spark):
    hours = [1, 2, 2, 3, 5, 8, 8, 9, 9, 9]
    rows = spark.createDataFrame([("A", 2010, h) for h in [*hours, None]] + [("B", None, 4)],
                                 "institution_code string, academic_year int, ft_sch_att int")
    got = reports.first_term_hours_quantiles(
        rows.withColumn("ft_sch_att", rows.ft_sch_att.cast("decimal(15,2)")))
    assert sorted(map(tuple, got.collect())) == [("A", 2010, 10, 5.0, 9.0), ("B", None, 1, 4.0, 4.0)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "percentile" not in plan and "ObjectHashAggregate" not in plan


@pytest.mark.parametrize("base_dir", _dirs(), ids=IDS)
def test_distinct_students_within_five_percent(spark, base_dir):
    _present(base_dir)
    exact = {(k, y): (s, n) for k, y, s, n in duckdb_over(base_dir).execute("""
        SELECT e.institution_key, t.academic_year, COUNT(DISTINCT e.person_key), COUNT(*)
        FROM fact_enrollments e JOIN dim_term t ON t.term_key = e.term_key
        GROUP BY 1, 2""").fetchall()}
    got = jobs.distinct_students_approx(spark, base_dir).collect()
    assert {(r["institution_key"], r["academic_year"]) for r in got} == set(exact)
    for r in got:
        students, rows = exact[(r["institution_key"], r["academic_year"])]
        assert r["enrollment_rows"] == rows
        assert abs(r["students"] - students) <= 0.05 * students, (r, students)


@pytest.mark.parametrize("base_dir", _dirs()[:2], ids=IDS[:2])
def test_all_semesters_report_agrees_with_fixed_report(spark, base_dir):
    _present(base_dir)
    keys = ["campus_name", "first_time", "full_time", "pell_efc_eligible", "ctgy", "ctgy_code"]
    fixed = jobs.gateway_report(spark, base_dir)
    every = jobs.gateway_report_all_semesters(spark, base_dir)
    shared = [c for c in fixed.columns if c not in keys]
    assert set(shared) <= set(every.columns)
    wide = {tuple(r[k] for k in keys): r for r in every.collect()}
    for r in fixed.collect():
        group = tuple(r[k] for k in keys)
        if all(r[c] in (0, None) for c in shared):
            continue
        assert group in wide, group
        assert [r[c] for c in shared] == [wide[group][c] for c in shared], group
