"""Transcripts, repaired person history and published rates against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from cohortlens import catalog, jobs
from cohortlens.plans import person_history, reports
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import Warehouse
from helpers import bag, spark_bag

DIRS = ["sf0.001", "odd"]
OPEN = 9999


@pytest.mark.parametrize("name", DIRS)
def test_transcripts_row_by_row(spark, data_root, name):
    base = f"{data_root}/{name}"
    courses = {tuple(r) for r in Warehouse.load(spark, base).fact_course_enrollments.collect()}
    records = defaultdict(list)
    for person, term, _, _, _, hours, done, grade, _ in courses:
        records[person].append((term, float(hours or 0), done == "Y",
                                "FDCBA".find(grade) if grade and hours is not None else -1))

    def average(rows):
        graded = [(hours, points) for _, hours, _, points in rows if points >= 0]
        weight = sum(hours for hours, _ in graded)
        return sum(hours * points for hours, points in graded) / weight if weight else None

    expected = []
    for person, rows in records.items():
        for term in {row[0] for row in rows}:
            now, so_far = [r for r in rows if r[0] == term], [r for r in rows if r[0] <= term]
            expected.append((person, term, sum(r[1] for r in now), sum(r[1] for r in now if r[2]),
                             average(now), sum(r[1] for r in so_far if r[2]), average(so_far)))
    assert spark_bag(jobs.student_transcripts(spark, base))[1] == bag(expected)


@pytest.mark.parametrize("name", DIRS)
def test_repaired_history_finds_one_version_for_each_term(spark, data_root, name):
    persons = Warehouse.load(spark, f"{data_root}/{name}").dim_person
    repaired = person_history.repaired_history(persons)
    versions = defaultdict(list)
    for row in repaired.collect():
        versions[row.person_key].append((row.begin_term_key, row.end_term_key))
    for spans in versions.values():
        spans.sort()
        assert [end + 1 for _, end in spans] == [begin for begin, _ in spans[1:]] + [OPEN + 1]
    kept = spark_bag(person_history.kept_versions(persons))[1]
    aside = spark_bag(person_history.versions_set_aside(persons))[1]
    assert len(kept) == sum(map(len, versions.values()))
    assert bag(kept + aside) == spark_bag(persons.distinct())[1]
    assert spark_bag(person_history.repaired_history(repaired)) == spark_bag(repaired)


def test_which_version_stays(spark):
    # Made-up versions: (begin, end, intention, birth year, race)
    given = [(10, 20, "04", 1990, "WH"), (10, None, None, 1990, "WH"), (10, None, "04", None, "BL"),
             (10, None, "04", None, "BL"), (30, 25, "04", 1990, "WH"), (40, 50, "04", 1990, None),
             (10000, None, "04", 1990, "WH")]
    rows = [(1, "S1", begin, end, code, born, race, None, None)
            for begin, end, code, born, race in given]
    persons = spark.createDataFrame(rows, SCHEMAS["dim_person"])
    assert [tuple(r)[2:7] for r in person_history.repaired_history(persons)
            .orderBy("begin_term_key").collect()] == [
        (10, 39, "04", None, "BL"), (40, 9999, "04", 1990, None)]


def test_masked_groups_cannot_be_worked_out(spark, small_dir):
    summary = jobs.stored_student_summary(spark, small_dir)
    w = Warehouse.load(spark, small_dir)
    smallest = 3
    shown = reports.gateway_public_release(summary, w.dim_term, w.dim_campus, smallest=smallest)
    full = reports.gateway_public_release(summary, w.dim_term, w.dim_campus, smallest=0)
    sizes = {tuple(r)[:4]: r.total_cohort for r in full.collect()}
    breakdowns = defaultdict(list)
    for row in shown.collect():
        key = tuple(row)[:4]
        assert (row.total_cohort, row.gateway_me is None) == (
            (None, True) if row.masked else (sizes[key], False))
        breakdowns[key[:3]].append((sizes[key], key[3] is None, key[3] or "", row.masked))
    assert len(sizes) == sum(map(len, breakdowns.values()))
    for groups in breakdowns.values():
        groups.sort()
        masked = 0
        if groups[0][0] < smallest:
            while masked < len(groups) and (
                    groups[masked][0] < smallest or masked < 2
                    or sum(g[0] for g in groups[:masked]) < smallest):
                masked += 1
        assert [g[3] for g in groups] == [n < masked for n in range(len(groups))]
    assert {row[3] for groups in breakdowns.values() for row in groups} == {True, False}


def test_expected_completers_add_up_within_a_year(spark, small_dir):
    done, expected = defaultdict(int), defaultdict(float)
    for row in jobs.adjusted_gateway_rates(spark, small_dir).collect():
        done[row.academic_year] += row.completers
        expected[row.academic_year] += row.expected_completers
    assert sum(done.values()) > 0
    assert dict(expected) == pytest.approx(dict(done))


def test_rule_scenarios(spark, small_dir):
    rows = jobs.cohort_rule_scenarios(spark, small_dir).collect()
    counts = {(r.institution_code, r.academic_year, r.entrants, r.completers)
              for r in rows if r.scenario == "reference"}
    flags = jobs.summary_flag_counts(spark, small_dir)
    assert counts == {tuple(r) for r in flags.select(
        "institution_code", "academic_year", "entrants", "gateway").collect()}
    entrants, completers = defaultdict(int), defaultdict(int)
    for r in rows:
        entrants[r.scenario] += r.entrants
        completers[r.scenario] += r.completers
    assert entrants["any_intention"] > entrants["reference"]
    assert entrants["two_year_window"] >= entrants["reference"]
    assert completers["two_year_window"] > completers["reference"]


def test_reports_published_by_name(spark, small_dir):
    catalog.register_inputs(spark, small_dir, "named_records")
    for code in ("BGSU", None):
        counts = {r.table_name: r.row_count for r in catalog.publish_reports(
            spark, "named_records", "named_reports", code).collect()}
        summary = spark_bag(spark.table("named_reports.student_summary"))
        report = spark_bag(spark.table("named_reports.gateway_report"))
        assert counts == {"student_summary": len(summary[1]), "gateway_report": len(report[1])}
        assert summary == spark_bag(jobs.stored_student_summary(spark, small_dir))
        assert report == spark_bag(
            jobs.gateway_report_for_institution(spark, small_dir, code) if code
            else jobs.gateway_report(spark, small_dir))
