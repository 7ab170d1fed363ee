"""Cohort and student roll-ups agree with their plain SQL statements.

Runs on the smallest generated tables and on the copy with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from cohortlens import jobs
from cohortlens.plans import cohort_sql as S
from helpers import assert_same_bag, duckdb_over

CASES = [
    ("exempt_institutions", jobs.exempt_institutions, S.EXEMPT_INSTITUTIONS_SQL),
    ("cohort_funnel", jobs.cohort_funnel, S.COHORT_FUNNEL_SQL),
]


def _dirs():
    root = os.environ.get("TEST_DATA_DIR", "")
    return [f"{root}/sf0.001", f"{root}/odd"]


@pytest.mark.parametrize("base_dir", _dirs(), ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, base_dir, name, job, sql):
    if not os.path.isdir(base_dir):
        pytest.skip(f"{base_dir} not present")
    assert_same_bag(job(spark, base_dir), duckdb_over(base_dir), sql)
