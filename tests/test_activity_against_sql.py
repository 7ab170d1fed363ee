"""Activity results and input checks agree with their plain SQL statements."""

from __future__ import annotations

import os

import pytest

from cohortlens import jobs
from cohortlens.plans import activity_sql as A
from cohortlens.plans import quality_sql as Q
from helpers import assert_same_bag, duckdb_over

CASES = [
    ("person_equity_flags", jobs.person_equity_flags, A.PERSON_EQUITY_FLAGS_SQL),
    ("entrant_age_bands", jobs.entrant_age_bands, A.ENTRANT_AGE_BANDS_SQL),
    ("first_year_courses", jobs.first_year_courses, A.FIRST_YEAR_COURSES_SQL),
    ("courses_after_entry", jobs.courses_after_entry, A.COURSES_AFTER_ENTRY_SQL),
    ("course_subject_at_term", jobs.course_subject_at_term, A.COURSE_SUBJECT_AT_TERM_SQL),
    ("subject_term_load", jobs.subject_term_load, A.SUBJECT_TERM_LOAD_SQL),
    ("active_campus_enrollments", jobs.active_campus_enrollments,
     A.ACTIVE_CAMPUS_ENROLLMENTS_SQL),
    ("course_hours_complete", jobs.course_hours_complete, A.COURSE_HOURS_COMPLETE_SQL),
    ("course_completion_rates", jobs.course_completion_rates, A.COURSE_COMPLETION_RATES_SQL),
    ("term_headcount", jobs.term_headcount, A.TERM_HEADCOUNT_SQL),
    ("transfer_flows", jobs.transfer_flows, A.TRANSFER_FLOWS_SQL),
    ("first_year_persistence", jobs.first_year_persistence, A.FIRST_YEAR_PERSISTENCE_SQL),
    ("top_courses_by_year", jobs.top_courses_by_year, A.TOP_COURSES_BY_YEAR_SQL),
    ("repeated_course_attempts", jobs.repeated_course_attempts, A.REPEATED_COURSE_ATTEMPTS_SQL),
    ("first_enroll_rebuild", jobs.first_enroll_rebuild, A.FIRST_ENROLL_REBUILD_SQL),
    ("input_quality_counts", jobs.input_quality_counts, Q.INPUT_QUALITY_COUNTS_SQL),
    ("unmatched_course_rows", jobs.unmatched_course_rows, Q.UNMATCHED_COURSE_ROWS_SQL),
    ("course_rows_dedup", jobs.course_rows_dedup, Q.COURSE_ROWS_DEDUP_SQL),
    ("late_loaded_rows", jobs.late_loaded_rows, Q.LATE_LOADED_ROWS_SQL),
    ("person_version_anomalies", jobs.person_version_anomalies, Q.PERSON_VERSION_ANOMALIES_SQL),
    ("subject_version_anomalies", jobs.subject_version_anomalies,
     Q.SUBJECT_VERSION_ANOMALIES_SQL),
    ("campus_active_row_check", jobs.campus_active_row_check, Q.CAMPUS_ACTIVE_ROW_CHECK_SQL),
    ("institution_active_row_check", jobs.institution_active_row_check,
     Q.INSTITUTION_ACTIVE_ROW_CHECK_SQL),
    ("campus_name_collisions", jobs.campus_name_collisions, Q.CAMPUS_NAME_COLLISIONS_SQL),
    ("shared_person_ids", jobs.shared_person_ids, Q.SHARED_PERSON_IDS_SQL),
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
