"""The cohort, its roll-ups and the template report, worked out row by row in plain Python."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest

from cohortlens import jobs
from cohortlens.config import DEFAULT_RULES
from helpers import bag, spark_bag


def table(base_dir: str, name: str, key: str) -> dict:
    """Rows of a table as dicts, by one column; a NULL key matches nothing."""
    cursor = duckdb.connect().execute(f"SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    names, rows = [d[0] for d in cursor.description], defaultdict(list)
    for row in cursor.fetchall():
        row = dict(zip(names, row, strict=True))
        if row[key] is not None:
            rows[row[key]].append(row)
    return rows


def valid(version: dict, term: int) -> bool:
    begin, end = version["begin_term_key"], version["end_term_key"]
    return begin is not None and end is not None and begin <= term <= end


def cohort(base_dir: str):
    """(enrollment, first enrollment, course row, term, person, subject) for each row of the entry cohort."""
    enrolled = table(base_dir, "fact_enrollments", "person_key")
    taken = table(base_dir, "fact_course_enrollments", "person_key")
    persons = table(base_dir, "dim_person", "person_key")
    offered = table(base_dir, "dim_course", "course_key")
    subjects = table(base_dir, "dim_ipeds_cip", "ipeds_cip_key")
    terms = table(base_dir, "dim_term", "term_key")
    exempt = {r["institution_key"] for rows in table(base_dir, "dim_institution", "institution_key")
              .values() for r in rows if r["institution_code"] in ("BGSU", "CINC", "KENT", "MIAM")}
    for person, firsts in table(base_dir, "mv_first_enroll", "person_key").items():
        for f in firsts:
            start = f["first_inst_enroll_term_key"]
            if start is None or start < 2101 or f["admission_area_code"] != "UND":
                continue
            courses = [(c, s) for c in taken[person] if c["term_key"] is not None
                       and start <= c["term_key"] < start + 10
                       for d in offered[c["course_key"]] if d["term_key"] == c["term_key"]
                       for s in subjects[d["ipeds_cip_key"]] if valid(s, c["term_key"])]
            for e in enrolled[person]:
                if e["term_key"] != start or e["admission_area_code"] != "UND" \
                        or e["special_status"] != "N" or e["student_rank_code"] in (None, "NU"):
                    continue
                for p in persons[person]:
                    if valid(p, start) and (e["institution_key"] in exempt or p["academic_intention_code"]
                                            in ("04", "05", "06", "07", "08")):
                        for t in terms[start]:
                            yield from ((e, f, c, t, p, s) for c, s in courses)


def dirs():
    root = os.environ.get("TEST_DATA_DIR", "")
    return [f"{root}/sf0.001", f"{root}/odd"]


@pytest.mark.parametrize("base_dir", dirs(), ids=["sf0.001", "odd"])
def test_cohort_votes_and_hours(spark, base_dir):
    rows, votes, hours, codes = [], defaultdict(int), defaultdict(lambda: defaultdict(list)), set()
    for e, f, c, t, *_ in cohort(base_dir):
        key = (e["person_key"], e["institution_key"], e["campus_key"])
        rows.append((*key, t["academic_year"], f["first_known_enroll_term_key"], c["term_key"],
                     c["credit_hours"], e["pell_efc_elig_flag"]))
        votes[key] += {"Y": 3, "N": -1}.get(e["pell_efc_elig_flag"], 0)
        hours[key][c["term_key"]].append(c["credit_hours"])
        codes.add((*key, t["term"]))
    assert rows
    columns = ["person_key", "institution_key", "campus_key", "academic_year",
               "first_known_enroll_term_key", "course_term_key", "credit_hours", "pell_efc_eligible"]
    assert spark_bag(jobs.entry_cohort(spark, base_dir).select(*columns))[1] == bag(rows)

    pell = [(*key, n, "Y" if n > 0 else "N" if n < 0 else "D") for key, n in votes.items()]
    assert spark_bag(jobs.pell_status(spark, base_dir).select(
        *columns[:3], "pell_score", "pell_efc_eligible"))[1] == bag(pell)

    status = []
    for *key, code in codes:
        attempted = [sum((h for h in terms if h is not None), Decimal(0))
                     for _, terms in sorted(hours[tuple(key)].items())] + [0, 0]
        first, second = attempted[:2]
        counted = second if code == "SM" else first
        status.append((*key, code, "Y" if first >= 12 or counted >= 12 else "N",
                       "Y" if counted < 12 else "N"))
    assert spark_bag(jobs.full_part_time(spark, base_dir).select(
        *columns[:3], "first_inst_enroll_term", "full_time", "part_time"))[1] == bag(status)


def kinds(c: dict, s: dict) -> list[str]:
    """The course flags that one course row raises."""
    subject = {"Math": "math", "Mathematics and Statistics": "math",
               "English": "english"}.get(s["subsidy_subject_field_desc"])
    if subject is None or c["subsidy_level_code"] is None:
        return []
    level = "dev" if c["subsidy_level_code"] == "V" else "college"
    done = level == "college" and c["course_completion_flag"] == "Y"
    return [f"{level}_{subject}_taken"] + [f"college_{subject}_complete"] * done


def added(values) -> Decimal | None:
    known = [v for v in values if v is not None]
    return sum(known, Decimal(0)) if known else None


FLAGS = ["college_math_taken", "college_english_taken", "dev_math_taken", "dev_english_taken",
         "college_math_complete", "college_english_complete"]


@pytest.mark.parametrize("base_dir", dirs(), ids=["sf0.001", "odd"])
def test_term_detail_and_completions(spark, base_dir):
    rows = list(cohort(base_dir))
    votes, counts = defaultdict(int), defaultdict(lambda: dict.fromkeys(FLAGS, 0))
    hours = defaultdict(lambda: defaultdict(list))
    for e, _, c, _, _, s in rows:
        key = (e["person_key"], e["institution_key"], e["campus_key"])
        votes[key] += {"Y": 3, "N": -1}.get(e["pell_efc_elig_flag"], 0)
        hours[key][c["term_key"]].append(c["credit_hours"])
        counts[key]
        for kind in kinds(c, s):
            counts[key][kind] += 1
    completions = [(*key, n["college_math_complete"], n["college_english_complete"])
                   for key, n in counts.items()]
    assert spark_bag(jobs.window_completions(spark, base_dir))[1] == bag(completions)

    institutions, campuses = (table(base_dir, f"dim_{n}", f"{n}_key") for n in ("institution", "campus"))
    attempted, completed = defaultdict(list), defaultdict(list)
    for e, f, c, t, p, _ in rows:
        key = (e["person_key"], e["institution_key"], e["campus_key"])
        first, second = [added(h) or 0 for _, h in sorted(hours[key].items())][:2] + [0] * (len(hours[key]) < 2)
        summer = t["term"] == "SM"
        age = None if p["birth_yr"] is None else 19 if p["birth_yr"] == 0 else t["academic_year"] - p["birth_yr"]
        earned = c["credit_hours"] if c["course_completion_flag"] == "Y" else Decimal(0)
        for i in institutions[key[1]]:
            for u in campuses[key[2]]:
                if (i["active_flag"], u["active_flag"]) != ("A", "A"):
                    continue
                group = (
                    key[0], p["hei_person_id"], i["institution_code"], key[1], u["campus_code"], key[2],
                    f["first_inst_enroll_term_key"], t["academic_year"],
                    "Y" if f["first_inst_enroll_term_key"] == f["first_known_enroll_term_key"] else "N",
                    p["academic_intention_code"], "Y" if votes[key] > 0 else "N" if votes[key] < 0 else "D", age,
                    "NA" if age is None or age < 0 else "19 and under" if age < 20 else "20 to 24" if age < 25
                    else ">= 25", p["race"], "Y" if p["race"] in ("HS", "BL", "HP", "AI", "MR") else "N",
                    "Y" if p["county_of_residency"] in DEFAULT_RULES.appalachian_counties else "N",
                    "Y" if first >= 12 or summer and second >= 12 else "N",
                    "Y" if (second if summer else first) < 12 else "N", c["term_key"],
                    *["Y" if counts[key][flag] else "N" for flag in FLAGS])
                attempted[group].append(c["credit_hours"])
                completed[group].append(earned)
    expected = [(*group, added(h), added(completed[group])) for group, h in attempted.items()]
    assert expected and spark_bag(jobs.student_term_detail(spark, base_dir))[1] == bag(expected)


@pytest.mark.parametrize("base_dir", dirs(), ids=["sf0.001", "odd"])
def test_template_report(spark, base_dir):
    terms, campuses = table(base_dir, "dim_term", "term_key"), table(base_dir, "dim_campus", "campus_key")
    labels = defaultdict(set)
    for rows in terms.values():
        for t in rows:
            if t["academic_year"] == 2010 or 2015 <= t["academic_year"] <= 2021:
                label = {"SM": "AU", "WI": "SP"}.get(t["term"], t["term"])
                labels[t["term_key"] + (t["term"] in ("SM", "WI"))].add(f"{label}_{t['calendar_year']}")
    cells = defaultdict(lambda: defaultdict(int))
    for r in jobs.stored_student_summary(spark, base_dir).collect():
        for t in terms[r.first_inst_enroll_term_key]:
            for label in labels[t["term_key"] + (t["term"] in ("SM", "WI"))]:
                for u in campuses[r.campus_key]:
                    if u["active_flag"] == "A":
                        group = (u["campus_name"], "F" if r.full_time == "Y" else "P", r.age_range, r.race)
                        cells[group][label] += r.college_math_complete == r.college_english_complete == "Y"
    names, rows = spark_bag(jobs.gateway_template_report(spark, base_dir))
    assert names[4:] == [s.replace("-", "_") for s in DEFAULT_RULES.report_semesters]
    assert any(sum(c.values()) for c in cells.values())
    assert rows == bag((*group, *[cells[group][n] for n in names[4:]]) for group in cells)
