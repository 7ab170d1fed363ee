"""The physical plans stay on Spark's native, scalable operators.

No job plans a cartesian product or a nested-loop join (every join keeps an
equality key), none evaluates Python per row or per batch, and a report
scans the stored summary once however many categories it stacks.
"""

from __future__ import annotations

import inspect
import os

import pytest

from cohortlens import jobs
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import Warehouse

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Every job taking (spark, base_dir).
JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "base_dir"])


def _plan(result) -> str:
    """The plan of a job's rows, or those of all tables where a job opens the inputs."""
    tables = [result.table(n) for n in SCHEMAS] if isinstance(result, Warehouse) else [result]
    return "\n".join(df._jdf.queryExecution().executedPlan().toString() for df in tables)


@pytest.fixture(scope="module")
def base(spark, data_root):
    base = f"{data_root}/sf0.001"
    if not os.path.isdir(base):
        pytest.skip(f"{base} not present")
    jobs.person_key_merge(spark, base)  # publishes the tables that with_merged_persons opens
    return base


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_or_python(spark, base, name):
    plan = _plan(getattr(jobs, name)(spark, base))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["gateway_report", "gateway_report_long",
                                  "gateway_report_by_institution", "report_categories"])
def test_report_scans_summary_once(spark, base, name):
    summary_dir = jobs.summary_location(spark, base)
    jobs.stored_student_summary(spark, base)
    plan = _plan(getattr(jobs, name)(spark, base))
    scans = [line for line in plan.splitlines()
             if "FileScan" in line and summary_dir.rstrip("/").split("/")[-1] in line]
    assert len(scans) == 1, plan


@pytest.mark.parametrize("name, table, scans", [
    ("cohort_funnel", "mv_first_enroll", 1),
    ("cohort_funnel", "fact_enrollments", 1),
    ("cohort_funnel", "fact_course_enrollments", 1),
    ("entrants_without_courses", "fact_course_enrollments", 1),
    ("term_retention_curve", "mv_first_enroll", 1),
    ("first_year_persistence", "mv_first_enroll", 1),
])
def test_inputs_read_once(spark, base, name, table, scans):
    plan = _plan(getattr(jobs, name)(spark, base))
    found = [line for line in plan.splitlines()
             if "FileScan" in line and f"/{table}.parquet" in line]
    assert len(found) == scans, plan
