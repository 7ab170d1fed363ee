"""Enrollment spells, the research extract and causes of revisions against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cohortlens import jobs
from cohortlens.plans import cohort, research, revisions
from cohortlens.sources.tables import Warehouse
from helpers import bag, spark_bag

DIRS = ["sf0.001", "odd"]


@pytest.mark.parametrize("name", DIRS)
def test_spells_row_by_row(spark, data_root, name):
    w = Warehouse.load(spark, f"{data_root}/{name}")
    semester = {t.term_key: t.term_key + (t.term in ("SM", "WI")) for t in w.dim_term.collect()}
    attended, earned = defaultdict(lambda: defaultdict(set)), defaultdict(list)
    for row in w.fact_enrollments.collect():
        if row.term_key in semester:
            attended[row.person_key][semester[row.term_key]].add(row.institution_key)
    for row in {tuple(r): r for r in w.fact_course_enrollments.collect()}.values():
        if row.course_completion_flag == "Y" and row.credit_hours is not None:
            earned[row.person_key].append((row.term_key, row.credit_hours))
    latest = max(key for semesters in attended.values() for key in semesters)

    expected = []
    for person, semesters in attended.items():
        runs = []
        for key in sorted(semesters):
            # keys end in 2 for autumn and in 4 for the spring after it
            if runs and key - runs[-1][-1] == (2 if key % 10 == 4 else 8):
                runs[-1].append(key)
            else:
                runs.append([key])
        places = [set().union(*(semesters[key] for key in run)) for run in runs]
        for i, run in enumerate(runs):
            if run[-1] == latest:
                outcome = "current"
            elif i + 1 == len(runs):
                outcome = "left"
            else:
                outcome = "returned" if places[i] & places[i + 1] else "elsewhere"
            hours = sum(h for term, h in earned[person] if term <= run[-1])
            expected.append((person, i + 1, run[0], run[-1], len(run), float(hours), outcome))
    assert {row[-1] for row in expected} >= {"left", "returned"}
    assert spark_bag(jobs.enrollment_spells(spark, f"{data_root}/{name}"))[1] == bag(expected)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_extract_hides_only_what_small_groups_need(spark, data_root, name):
    summary = jobs.stored_student_summary(spark, f"{data_root}/{name}")
    left, expected = [r.asDict() for r in summary.collect()], []
    for hidden in range(5):
        if hidden:
            for row in left:
                row[["race", "appalachian", "age_range", "institution_code"][hidden - 1]] = "*"
        key = [tuple(row[c] for c in research.IDENTIFYING) for row in left]
        sizes = Counter(key)
        expected += [(*k, hidden, *(row[c] for c in research.OUTCOMES))
                     for k, row in zip(key, left, strict=True) if sizes[k] >= 10]
        left = [row for k, row in zip(key, left, strict=True) if sizes[k] < 10]
    released = research.research_extract(summary)
    assert {row[5] for row in expected} > {0}
    assert spark_bag(released)[1] == bag(expected)


def test_extract_of_no_rows_is_empty(spark, small_dir):
    assert research.research_extract(
        jobs.stored_student_summary(spark, small_dir).where("false")).isEmpty()


def test_causes_add_up_and_match_each_state(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = [r.asDict() for r in jobs.report_revision_causes(spark, base).collect()]
    causes = ["facts", "first_enroll", "person", "campus"]
    for measure in ("entrants", "completers"):
        for row in rows:
            assert row[f"{measure}_before"] + sum(row[f"{measure}_{c}"] for c in causes) \
                == row[f"{measure}_after"]
    for cause in causes:
        assert any(row[f"entrants_{cause}"] for row in rows)

    now = Warehouse.load(spark, base)
    prior = {name: spark.read.parquet(f"{base}/prior_{name}.parquet")
             for name in ("mv_first_enroll", "dim_person", "dim_campus")}
    facts = {name: now.table(name).where("loaded_at < timestamp'2023-07-01 00:00:00 UTC'")
             for name in ("fact_enrollments", "fact_course_enrollments")}

    def counted(summary):
        done = Counter()
        for r in summary.collect():
            both = r.college_math_complete == r.college_english_complete == "Y"
            done[r.campus_key, r.academic_year, "entrants"] += 1
            done[r.campus_key, r.academic_year, "completers"] += both
        return +done

    def shown(*columns):
        return +Counter({(r["campus_key"], r["academic_year"], m): sum(r[f"{m}_{c}"] for c in columns)
                         for r in rows for m in ("entrants", "completers")})

    assert shown("before") == counted(cohort.student_summary(now.replace(**facts, **prior)))
    assert shown("before", "facts") == counted(cohort.student_summary(now.replace(**prior)))
    assert shown("after") == counted(cohort.student_summary(now))


def test_a_campus_without_rows_in_a_state_counts_zero(spark):
    columns = "campus_key long, academic_year int, college_math_complete string, " \
              "college_english_complete string"
    before = spark.createDataFrame([(1, 2020, "Y", "Y"), (1, 2020, "Y", "N")], columns)
    after = spark.createDataFrame([(2, 2020, "Y", "Y")], columns)
    found = revisions.revision_causes(before, {"facts": after})
    assert bag(map(tuple, found.collect())) == [(1, 2020, 2, -2, 0, 1, -1, 0), (2, 2020, 0, 1, 1, 0, 1, 1)]
