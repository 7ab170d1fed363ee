"""The cohort rules on a small warehouse built row by row, with worked answers.

Every person below is made up for the test and exercises one rule that is
easy to get wrong:

* P1, autumn entrant: hours of attended terms, a skipped term, a course
  just outside the window, the gateway flags and the Pell vote.
* P2, summer entrant: full-time and part-time at once, unknown Pell (D,
  reported N), birth year 0 (age 19), NULL race, known before entry.
* P3, at an exempt institution with a NULL intention: admitted anyway; a
  NULL birth year (age range NA, report group Over 25); a NULL subsidy
  level counts hours but neither college nor developmental.
* P4: NULL rank, so excluded. P5: no course in the window, so dropped.
* P6: two overlapping person versions, which double the hours.
* P7: two entry rows (Pell Y and N) at a campus with two identical active
  rows: hours double, the vote is Y, the report counts the entrant twice.
* P8: entry term before the earliest reported key, so never a cohort member.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cohortlens.plans import cohort, reports
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import Warehouse

TERMS = {1: "SM", 2: "AU", 3: "WI", 4: "SP"}
LOADED = dt.datetime(2020, 1, 1)


def _terms():
    rows = []
    for year in range(2009, 2013):
        for n, term in TERMS.items():
            key = (year - 1800) * 10 + n
            cal = year - 1 if term in ("SM", "AU") else year
            rows.append((key, term, year, cal, f"{term} {cal}",
                         dt.date(cal, 1, 1), dt.date(cal, 3, 1)))
    return rows


def _course_offerings():
    # course 1 is math (subject 100), 2 English (200), 3 history (300); all offered every term
    return [(course, key, cip, "SUBJ", f"{course}", f"Course {course}")
            for course, cip in ((1, 100), (2, 200), (3, 300))
            for key, *_ in _terms()]


def _h(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def _enrollment(person, term, inst, campus, pell="Y", rank="FR"):
    return (person, term, inst, campus, pell, "UND", "N", rank, _h(12), LOADED)


def _course(person, term, course, level, hours, done):
    return (person, term, course, "01", level, _h(hours), done, "A", LOADED)


def _person(person, begin, end, intention, birth, race, county):
    return (person, f"ID{person}", begin, end, intention, birth, race, county, "F")


TABLES = {
    "dim_term": _terms(),
    "dim_institution": [
        (1, "OSU1", "First University", "4YR", "A", dt.date(2000, 1, 1)),
        (2, "KENT", "Exempt University", "4YR", "A", dt.date(2000, 1, 1)),
    ],
    "dim_campus": [
        (11, "M", "Main", 1, "01", "A"),
        (12, "K", "Kent Main", 2, "02", "A"),
        (13, "D", "Twin", 1, "03", "A"),
        (13, "D", "Twin", 1, "03", "A"),
    ],
    "dim_ipeds_cip": [
        (100, "27.01", 2000, 9999, "Math"),
        (200, "23.01", 2000, 9999, "English"),
        (300, "54.01", 2000, 9999, "History"),
    ],
    "dim_course": _course_offerings(),
    "dim_person": [
        _person(1, 2000, 9999, "05", 1990, "HS", "01"),
        _person(2, 2000, 9999, "04", 0, None, "99"),
        _person(3, 2000, 9999, None, None, "WH", "99"),
        _person(4, 2000, 9999, "05", 1990, "WH", "99"),
        _person(5, 2000, 9999, "05", 1990, "WH", "99"),
        _person(6, 2000, 2110, "06", 1980, "AS", "99"),
        _person(6, 2100, 9999, "06", 1980, "AS", "99"),
        _person(7, 2000, 9999, "07", 1991, "BL", "04"),
        _person(8, 2000, 9999, "07", 1991, "BL", "04"),
    ],
    "mv_first_enroll": [
        (1, 1, 2102, 2102, "UND"),
        (2, 1, 2101, 2091, "UND"),
        (3, 2, 2102, 2102, "UND"),
        (4, 1, 2102, 2102, "UND"),
        (5, 1, 2102, 2102, "UND"),
        (6, 1, 2102, 2102, "UND"),
        (7, 1, 2102, 2102, "UND"),
        (8, 1, 2094, 2094, "UND"),
    ],
    "fact_enrollments": [
        _enrollment(1, 2102, 1, 11),
        _enrollment(2, 2101, 1, 11, pell=None),
        _enrollment(3, 2102, 2, 12),
        _enrollment(4, 2102, 1, 11, rank=None),
        _enrollment(5, 2102, 1, 11),
        _enrollment(6, 2102, 1, 11),
        _enrollment(7, 2102, 1, 13, pell="Y"),
        _enrollment(7, 2102, 1, 13, pell="N"),
        _enrollment(8, 2094, 1, 11),
    ],
    "fact_course_enrollments": [
        _course(1, 2102, 1, "G", 4, "Y"),
        _course(1, 2102, 2, "G", 3, "Y"),
        _course(1, 2102, 3, "G", 6, "N"),
        _course(1, 2104, 3, "G", 3, "Y"),
        _course(1, 2112, 3, "G", 3, "Y"),
        _course(2, 2101, 3, "G", 12, "Y"),
        _course(2, 2102, 3, "G", 6, "Y"),
        _course(3, 2102, 1, "V", 3, "Y"),
        _course(3, 2102, 2, None, 3, "Y"),
        _course(4, 2102, 1, "G", 3, "Y"),
        _course(5, 2115, 1, "G", 3, "Y"),
        _course(6, 2102, 3, "G", 3, "Y"),
        _course(7, 2102, 3, "G", 5, "Y"),
        _course(8, 2094, 1, "G", 3, "Y"),
    ],
}


@pytest.fixture(scope="module")
def warehouse(spark) -> Warehouse:
    return Warehouse({name: spark.createDataFrame(rows, SCHEMAS[name])
                      for name, rows in TABLES.items()})


@pytest.fixture(scope="module")
def summary(warehouse):
    rows = cohort.student_summary(warehouse).collect()
    return {r["hei_person_id"]: r for r in rows}


def test_cohort_membership(summary):
    assert sorted(summary) == ["ID1", "ID2", "ID3", "ID6", "ID7"]


def test_autumn_entrant(summary):
    p = summary["ID1"]
    assert (p["ft_sch_att"], p["ft_sch_cpl"]) == (_h(13), _h(7))
    assert (p["st_sch_att"], p["st_sch_cpl"]) == (_h(3), _h(3))
    assert (p["tt_sch_att"], p["tt_sch_cpl"]) == (None, None)
    assert (p["full_time"], p["part_time"]) == ("Y", "N")
    assert (p["college_math_complete"], p["college_english_complete"]) == ("Y", "Y")
    assert (p["age"], p["age_range"], p["first_time"]) == (20, "20 to 24", "Y")
    assert (p["pell_efc_eligible"], p["appalachian"], p["academic_year"]) == ("Y", "Y", 2010)


def test_summer_entrant(summary):
    p = summary["ID2"]
    assert (p["ft_sch_att"], p["st_sch_att"]) == (_h(12), _h(6))
    assert (p["full_time"], p["part_time"]) == ("Y", "Y")
    assert (p["pell_efc_eligible"], p["first_time"], p["race"]) == ("D", "N", None)
    assert (p["age"], p["age_range"]) == (19, "19 and under")


def test_exempt_institution_and_null_level(summary):
    p = summary["ID3"]
    assert p["institution_code"] == "KENT"
    assert (p["age"], p["age_range"]) == (None, "NA")
    assert p["ft_sch_att"] == _h(6)
    assert (p["dev_math_taken"], p["college_math_taken"]) == ("Y", "N")
    assert (p["college_english_taken"], p["dev_english_taken"]) == ("N", "N")
    assert p["college_english_complete"] == "N"


def test_repeats_multiply(summary):
    assert summary["ID6"]["ft_sch_att"] == _h(6)
    p = summary["ID7"]
    assert p["ft_sch_att"] == _h(10)
    assert p["pell_efc_eligible"] == "Y"


def test_entrants_without_courses(warehouse):
    lost = cohort.entrants_without_courses(warehouse).collect()
    assert [(r["person_key"], r["first_inst_enroll_term_key"]) for r in lost] == [(5, 2102)]


def test_report_cells(warehouse, summary):
    stored = cohort.student_summary(warehouse)
    report = reports.gateway_report(stored, warehouse.dim_term, warehouse.dim_campus)
    rows = {}
    for r in report.collect():
        key = (r["campus_name"], r["first_time"], r["pell_efc_eligible"], r["ctgy_code"], r["ctgy"])
        assert key not in rows, key
        rows[key] = r
    # P1 (first time, Pell Y) and P2 (known before, Pell D reported N) fold onto AU-2009 at Main
    p1 = rows[("Main", "Y", "Y", 2, "Under 25")]
    p2 = rows[("Main", "N", "N", 2, "Under 25")]
    assert (p1["AU_2009_total_cohort"], p1["AU_2009_gateway_me"]) == (1, 1)
    assert (p2["AU_2009_total_cohort"], p2["AU_2009_gateway_me"]) == (1, 0)
    # P7 is counted twice through the repeated active campus row
    assert rows[("Twin", "Y", "Y", 1, "BL")]["AU_2009_total_cohort"] == 2
    assert rows[("Twin", "Y", "Y", 3, "Appalachian")]["AU_2009_total_cohort"] == 2
    # NULL race stays a group; an unknown age reports as Over 25
    assert rows[("Main", "N", "N", 1, None)]["AU_2009_total_cohort"] == 1
    assert rows[("Kent Main", "Y", "Y", 2, "Over 25")]["AU_2009_total_cohort"] == 1
    # an empty cell: count 0, completers NULL
    assert p1["SP_2021_total_cohort"] == 0 and p1["SP_2021_gateway_me"] is None


def test_time_to_gateway(warehouse):
    got = {(r["institution_key"], r["academic_year"], r["terms_to_gateway"]): r["entrants"]
           for r in cohort.gateway_time_to_completion(warehouse).collect()}
    # P1 completes both in its first term; P2, P6 and P7 (its two entry rows
    # are one entry) never do; P3's English course has no level, so it is not
    # college-level; P5 has no course in its window and is not counted.
    assert got == {(1, 2010, 1): 1, (1, 2010, None): 3, (2, 2010, None): 1}


def test_retention_counts_eligible_entries_once(warehouse):
    from cohortlens.plans import activity

    got = {(r["campus_key"], r["first_inst_enroll_term_key"]): (r["entrants"], r["retained_1"])
           for r in activity.term_retention_curve(warehouse).collect()}
    # P4 fails the rank test; P5 is eligible though it has no course; P7's two
    # entry rows are one entrant; nobody has an enrollment row after entry.
    assert got == {(11, 2102): (3, 0), (11, 2101): (1, 0), (12, 2102): (1, 0), (13, 2102): (1, 0)}


def test_identical_entry_rows_weigh_as_copies(spark, warehouse):
    # Two more copies of P1's entry row: every first-year sum triples, as
    # three identical rows would in the row-level cohort.
    extra = spark.createDataFrame([_enrollment(1, 2102, 1, 11)] * 2, SCHEMAS["fact_enrollments"])
    tripled = warehouse.replace(fact_enrollments=warehouse.fact_enrollments.unionByName(extra))
    p = {r["hei_person_id"]: r for r in cohort.student_summary(tripled).collect()}["ID1"]
    assert (p["ft_sch_att"], p["ft_sch_cpl"]) == (_h(39), _h(21))
    assert (p["st_sch_att"], p["st_sch_cpl"]) == (_h(9), _h(9))
    activity = {r["person_key"]: r for r in cohort.first_year_activity(tripled).collect()}[1]
    # four course rows in the window, each voting +3, on three entry rows
    assert activity["pell_score"] == 36
    assert (activity["college_math_taken"], activity["college_english_complete"]) == (3, 3)


def test_funnel_stages(warehouse):
    got = {(r["institution_key"], r["academic_year"]): tuple(r[2:])
           for r in cohort.cohort_funnel(warehouse).select(
               "institution_key", "academic_year", "first_enrollments", "undergraduate",
               "enrolled_at_entry", "person_on_record", "eligible", "with_first_year_course",
               "reported").collect()}
    # P8 enters before the earliest reported term and is never counted; P4's
    # NULL rank fails the entry enrollment; P5 has no course in its window;
    # P3, at the exempt institution, passes without an intention code.
    assert got == {(1, 2010): (6, 6, 5, 5, 5, 4, 4), (2, 2010): (1, 1, 1, 1, 1, 1, 1)}


def test_repeated_first_enrollment_rows_count_twice(spark, warehouse):
    from cohortlens.plans import activity

    # P1's first-enrollment row twice, and one later enrollment term for P6.
    extra = spark.createDataFrame([(1, 1, 2102, 2102, "UND")], SCHEMAS["mv_first_enroll"])
    later = spark.createDataFrame([_enrollment(6, 2104, 1, 11)], SCHEMAS["fact_enrollments"])
    w = warehouse.replace(mv_first_enroll=warehouse.mv_first_enroll.unionByName(extra),
                          fact_enrollments=warehouse.fact_enrollments.unionByName(later))
    after = [(r["course_rows"], r["hours"]) for r in activity.courses_after_entry(w).collect()
             if r["person_key"] == 1]
    # five course rows from 2102 on (19 hours), in a row for each copy of the entry row
    assert after == [(5, _h(19))] * 2
    kept = {(r["institution_key"], r["first_inst_enroll_term_key"]):
            (r["entrants"], r["persisted"]) for r in activity.first_year_persistence(w).collect()}
    # P1 twice, P4, P5, P6 and P7 entered in 2102; only P6 came back
    assert kept[(1, 2102)] == (6, 1)


def test_gateway_course_order(warehouse):
    got = {(r["institution_key"], r["course_order"]): r["entrants"]
           for r in cohort.gateway_course_order(warehouse).collect()}
    # P1 completes math and English in its entry term; P2, P6 and P7 complete
    # neither (history only); P3's courses are developmental or without a
    # level; P5 has no course in its window and is not counted.
    assert got == {(1, "same term"): 1, (1, "neither"): 3, (2, "neither"): 1}


def test_credit_momentum(spark, warehouse):
    # Three copies of P1's entry row make its first-term hours 39 attempted and
    # 21 completed, and its second term 9 and 9: every threshold is met.
    extra = spark.createDataFrame([_enrollment(1, 2102, 1, 11)] * 2, SCHEMAS["fact_enrollments"])
    tripled = warehouse.replace(fact_enrollments=warehouse.fact_enrollments.unionByName(extra))
    got = {(r["institution_code"], r["academic_year"]): tuple(r[2:])
           for r in reports.credit_momentum(cohort.student_summary(tripled)).collect()}
    assert got == {("OSU1", 2010): (4, 1, 1, 1, 1), ("KENT", 2010): (1, 0, 0, 0, 0)}
