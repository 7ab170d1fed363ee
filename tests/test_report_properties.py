"""Properties every gateway report must have, whatever the data.

* Per campus, segment and semester, the race and the age breakdowns count
  the same students, and the Appalachian breakdown no more.
* Completers never exceed the cohort; a completer cell is NULL exactly
  when its cohort cell is 0.
* The all-institutions report holds, for each code, the one-institution
  report of that code.
* Results do not depend on the number of shuffle partitions or on input order.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from cohortlens import jobs
from cohortlens.plans import cohort
from cohortlens.sources.tables import Warehouse
from helpers import spark_bag

SEGMENT = ["campus_name", "first_time", "full_time", "pell_efc_eligible"]


def _dirs():
    root = os.environ.get("TEST_DATA_DIR", "")
    return [f"{root}/sf0.001", f"{root}/odd"]


def _present(base_dir):
    if not os.path.isdir(base_dir):
        pytest.skip(f"{base_dir} not present")


@pytest.mark.parametrize("base_dir", _dirs(), ids=["sf0.001", "odd"])
def test_category_totals_and_cells(spark, base_dir):
    _present(base_dir)
    report = jobs.gateway_report(spark, base_dir)
    cohorts = [c for c in report.columns if c.endswith("_total_cohort")]
    totals: dict[tuple, dict[int, int]] = defaultdict(lambda: defaultdict(int))
    for r in report.collect():
        for c in cohorts:
            done = r[c.replace("_total_cohort", "_gateway_me")]
            assert (done is None) == (r[c] == 0), (r, c)
            assert done is None or 0 <= done <= r[c], (r, c)
            totals[(*[r[k] for k in SEGMENT], c)][r["ctgy_code"]] += r[c]
    for group, by_code in totals.items():
        assert by_code[1] == by_code[2], group
        assert by_code[3] <= by_code[1], group


@pytest.mark.parametrize("base_dir", _dirs(), ids=["sf0.001", "odd"])
def test_by_institution_matches_each_institution(spark, base_dir):
    _present(base_dir)
    every = jobs.gateway_report_by_institution(spark, base_dir)
    codes = sorted({r["institution_code"] for r in every.select("institution_code").collect()})
    assert codes
    for code in codes[:3] + ["NO-SUCH-CODE"]:
        one = jobs.gateway_report_for_institution(spark, base_dir, code)
        part = every.where(every.institution_code == code).drop("institution_code")
        assert spark_bag(one) == spark_bag(part), code


def test_independent_of_partitioning(spark, data_root):
    base = f"{data_root}/odd"
    _present(base)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            summary = cohort.student_summary(Warehouse.load(spark, base))
            results.append((spark_bag(summary), spark_bag(jobs.gateway_report(spark, base))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_independent_of_input_order(spark, data_root):
    """Shuffled, re-split inputs give the same summary, funnel and completion counts."""
    from pyspark.sql import functions as F

    base = f"{data_root}/odd"
    _present(base)
    w = Warehouse.load(spark, base)
    facts = ("fact_course_enrollments", "fact_enrollments", "mv_first_enroll", "dim_person")
    shuffled = w.replace(**{n: w.table(n).repartition(7).orderBy(F.rand(seed=11)) for n in facts})
    for plan in (cohort.student_summary, cohort.cohort_funnel, cohort.gateway_time_to_completion):
        assert spark_bag(plan(w)) == spark_bag(plan(shuffled)), plan.__name__


def test_breakdowns_of_one_institution(spark, small_dir):
    summary = jobs.stored_student_summary(spark, small_dir)
    entrants = summary.where("institution_code = 'BGSU'").count()
    assert 0 < entrants < summary.count()
    assert jobs.breakdown_race(spark, small_dir, "BGSU").count() == entrants
    assert jobs.breakdown_age(spark, small_dir, "BGSU").count() == entrants
    appalachian = jobs.breakdown_appalachian(spark, small_dir, "BGSU").count()
    assert jobs.report_categories(spark, small_dir, "BGSU").count() == 2 * entrants + appalachian
