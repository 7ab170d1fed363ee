"""Entry cohort and per-student roll-ups.

A *student key* is (person_key, institution_key, campus_key) of an entry
enrollment; it leaves out the entry term, so two entry terms of one student
at one campus pool their first-year rows.

The summary plan is fused for scale:

1. course rows are matched to the subject their course had in that term
   (small dimensions broadcast after a size check) and pre-aggregated per
   (person, term), so a person's many course rows shrink to a few;
2. eligible entry enrollments (first enrollment x term enrollment x valid
   person version) are joined to those per-term measures on ``person_key``
   within the follow-up window;
3. one aggregation per student key, entrant profile and course term
   carries hours, course counts and the Pell vote; term numbers and
   student-level totals are windows over the student key, which Spark runs
   on the ``person_key`` partitioning of step 2 without a new shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_RULES, CohortRules
from cohortlens.functions import rules as R
from cohortlens.operators.aggregates import entity_totals, number_periods, sum_where
from cohortlens.operators.joins import (
    active_rows,
    lookup,
    flag_membership,
    join_followup_window,
    join_valid_at,
)
from cohortlens.sources.tables import Warehouse

STUDENT_KEY = ["person_key", "institution_key", "campus_key"]

# Entrant attributes that travel with each student key (all fixed by the
# entry row and person version, not by the course rows).
PROFILE = [
    "hei_person_id", "first_inst_enroll_term_key", "first_inst_enroll_term",
    "academic_year", "first_time", "academic_intention_code", "age", "race",
    "under_rep", "appalachian",
]

# Per-(student, term) course measures summed through the plan.
COUNTS = [
    "college_math_taken", "college_english_taken", "dev_math_taken",
    "dev_english_taken", "college_math_complete", "college_english_complete",
]

HOURS_SUM_TYPE = "decimal(15,2)"

SUMMARY_COLUMNS = [
    "hei_person_id", "institution_code", "institution_key", "campus_code", "campus_key",
    "first_time", "pell_efc_eligible", "full_time", "part_time", "age", "age_range",
    "race", "appalachian", "first_inst_enroll_term_key", "academic_year",
    "ft_sch_att", "ft_sch_cpl", "st_sch_att", "st_sch_cpl", "tt_sch_att", "tt_sch_cpl",
    "college_math_taken", "college_english_taken", "dev_math_taken", "dev_english_taken",
    "college_math_complete", "college_english_complete",
]

DETAIL_COLUMNS = [
    "person_key", "hei_person_id", "institution_code", "institution_key", "campus_code",
    "campus_key", "first_inst_enroll_term_key", "academic_year", "first_time",
    "academic_intention_code", "pell_efc_eligible", "age", "age_range", "race",
    "under_rep", "appalachian", "full_time", "part_time", "course_term_key",
    "college_math_taken", "college_english_taken", "dev_math_taken", "dev_english_taken",
    "college_math_complete", "college_english_complete",
]


# --------------------------------------------------------------------------
# Entry enrollments
# --------------------------------------------------------------------------

def exempt_institutions(dim_institution: DataFrame,
                        rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Institution keys with any row, active or not, carrying an exempt code."""
    return (dim_institution
            .where(F.col("institution_code").isin(*rules.exempt_institution_codes))
            .select("institution_key").distinct())


def _first_enrollments(w: Warehouse, rules: CohortRules) -> DataFrame:
    return (w.mv_first_enroll
            .where((F.col("first_inst_enroll_term_key") >= rules.min_entry_term_key)
                   & (F.col("admission_area_code") == rules.admission_area_code))
            .select("person_key",
                    F.col("institution_key").alias("first_enroll_institution_key"),
                    "first_inst_enroll_term_key", "first_known_enroll_term_key"))


def entry_enrollment_condition(rules: CohortRules = DEFAULT_RULES):
    """Whether an enrollment row can open a cohort entry (a NULL test fails)."""
    return ((F.col("admission_area_code") == rules.admission_area_code)
            & (F.col("special_status") == rules.special_status)
            & (F.col("student_rank_code") != rules.excluded_rank_code)
            & (F.col("term_key") >= rules.min_entry_term_key))


def eligible_intention(rules: CohortRules = DEFAULT_RULES):
    """Whether the academic intention admits an entrant; a NULL one only without a list."""
    if rules.eligible_intentions is None:
        return F.lit(True)
    return F.col("academic_intention_code").isin(*rules.eligible_intentions)


def entry_term_enrollments(w: Warehouse, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Enrollment rows that can open a cohort entry, keyed by person and entry term."""
    return (w.fact_enrollments
            .where(entry_enrollment_condition(rules))
            .select("person_key",
                    F.col("term_key").alias("first_inst_enroll_term_key"),
                    "institution_key", "campus_key", "pell_efc_elig_flag"))


def entry_rows(w: Warehouse, rules: CohortRules = DEFAULT_RULES,
               enrollments: DataFrame | None = None) -> DataFrame:
    """Eligible entry enrollments with the person and term attributes they need.

    One row per first enrollment x enrollment in its entry term x person
    version valid then, filtered on admission area, special status, rank and
    the intention test (waived at exempt institutions). Repeats multiply.

    ``enrollments`` replaces the filtered entry-term enrollments (columns as
    ``entry_term_enrollments`` returns them); it may carry a ``copies``
    column standing for that many identical rows.
    """
    terms = lookup(w.dim_term.select(
        F.col("term_key").alias("first_inst_enroll_term_key"),
        F.col("term").alias("first_inst_enroll_term"),
        "academic_year"))
    persons = w.dim_person.select(
        "person_key", "hei_person_id", "begin_term_key", "end_term_key",
        "academic_intention_code", "birth_yr", "race", "county_of_residency")
    if enrollments is None:
        enrollments = entry_term_enrollments(w, rules)
    entries = _first_enrollments(w, rules).join(
        enrollments, ["person_key", "first_inst_enroll_term_key"])
    entries = join_valid_at(entries, persons, "person_key", at="first_inst_enroll_term_key")
    entries = entries.join(terms, "first_inst_enroll_term_key")
    entries = flag_membership(entries, exempt_institutions(w.dim_institution, rules),
                              "institution_key", "exempt_institution")
    return (entries
            .where(eligible_intention(rules)
                   | F.col("exempt_institution"))
            .drop("exempt_institution", "begin_term_key", "end_term_key"))


def with_profile(entries: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Derive the entrant profile columns from raw entry attributes."""
    return entries.withColumns({
        "first_time": R.first_time(F.col("first_inst_enroll_term_key"),
                                   F.col("first_known_enroll_term_key")),
        "age": R.age_at_entry(F.col("academic_year"), F.col("birth_yr"), rules),
        "under_rep": R.under_represented(F.col("race"), rules),
        "appalachian": R.appalachian(F.col("county_of_residency"), rules),
    })


def eligible_entry_enrollments(w: Warehouse, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """The cohort before course rows are attached."""
    return entry_rows(w, rules).select(
        "person_key", "institution_key", "campus_key", "first_inst_enroll_term_key",
        "first_known_enroll_term_key", "pell_efc_elig_flag", "academic_intention_code")


# --------------------------------------------------------------------------
# Course rows
# --------------------------------------------------------------------------

def course_subject_rows(w: Warehouse, courses: DataFrame | None = None,
                        min_term_key: int | None = None) -> DataFrame:
    """Course enrollment rows with the subject valid at the term taken.

    Rows without an offering, or without a subject version covering the
    term, drop; overlapping versions give several rows.
    """
    c = w.fact_course_enrollments if courses is None else courses
    if min_term_key is not None:
        c = c.where(F.col("term_key") >= min_term_key)
    offerings = lookup(w.dim_course.select("course_key", "term_key", "ipeds_cip_key"))
    subjects = lookup(w.dim_ipeds_cip.select(
        "ipeds_cip_key", "begin_term_key", "end_term_key", "subsidy_subject_field_desc"))
    rows = c.join(offerings, ["course_key", "term_key"])
    rows = join_valid_at(rows, subjects, "ipeds_cip_key", at="term_key")
    return rows.drop("begin_term_key", "end_term_key")


def _course_flags(rules: CohortRules) -> dict:
    level = F.col("subsidy_level_code")
    subject = F.col("subsidy_subject_field_desc")
    done = F.col("course_completion_flag") == "Y"
    college, dev = R.is_college(level, rules), R.is_developmental(level, rules)
    math, english = R.is_math(subject, rules), R.is_english(subject, rules)
    return {
        "college_math_taken": college & math,
        "college_english_taken": college & english,
        "dev_math_taken": dev & math,
        "dev_english_taken": dev & english,
        "college_math_complete": college & math & done,
        "college_english_complete": college & english & done,
    }


def course_row_measures(w: Warehouse, rules: CohortRules = DEFAULT_RULES,
                        courses: DataFrame | None = None,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Course rows that can fall in a follow-up window, as additive measures.

    Columns: ``carry`` (course columns passed through), ``person_key``,
    ``course_term_key``, ``course_rows`` (1), ``sch_att``, ``sch_cpl`` and
    the six ``COUNTS`` as 0/1. Summing them per (person, course term) gives
    ``person_term_measures``; a stream can sum them as rows arrive.
    """
    rows = course_subject_rows(w, courses, min_term_key=rules.min_entry_term_key)
    earned = R.hours_complete(F.col("course_completion_flag"), F.col("credit_hours"))
    return rows.select(
        *carry, "person_key", F.col("term_key").alias("course_term_key"),
        F.lit(1).cast("bigint").alias("course_rows"),
        F.col("credit_hours").alias("sch_att"), earned.alias("sch_cpl"),
        *[F.when(cond, 1).otherwise(0).cast("bigint").alias(name)
          for name, cond in _course_flags(rules).items()])


MEASURE_COLUMNS = ["course_rows", "sch_att", "sch_cpl", *COUNTS]


def person_term_measures(w: Warehouse, rules: CohortRules = DEFAULT_RULES,
                         courses: DataFrame | None = None) -> DataFrame:
    """Per (person, course term): row count, hours and gateway course counts.

    Only terms that can fall in some follow-up window are read, so the
    course scan is pruned at the source.
    """
    rows = course_row_measures(w, rules, courses)
    return (rows.groupBy("person_key", "course_term_key")
            .agg(*[F.sum(c).alias(c) for c in MEASURE_COLUMNS]))


# --------------------------------------------------------------------------
# Entry cohort (row level)
# --------------------------------------------------------------------------

def entry_cohort(w: Warehouse, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Every eligible entry enrollment with each of its first-year course rows."""
    entries = with_profile(entry_rows(w, rules), rules)
    courses = (course_subject_rows(w, min_term_key=rules.min_entry_term_key)
               .select("person_key", F.col("term_key").alias("course_term_key"),
                       "subsidy_level_code", "credit_hours", "course_completion_flag",
                       "subsidy_subject_field_desc"))
    cohort = join_followup_window(entries, courses, "person_key",
                                  start="first_inst_enroll_term_key",
                                  event_time="course_term_key", width=rules.window_width)
    return cohort.select(
        "person_key", "hei_person_id", "institution_key", "campus_key", "academic_year",
        "first_inst_enroll_term", "first_inst_enroll_term_key",
        (F.col("first_inst_enroll_term_key") + rules.window_width).cast("int")
        .alias("first_inst_enroll_end"),
        "first_known_enroll_term_key", "course_term_key", "subsidy_level_code",
        "credit_hours",
        R.hours_complete(F.col("course_completion_flag"), F.col("credit_hours"))
        .alias("hours_complete"),
        "course_completion_flag", "subsidy_subject_field_desc", "academic_intention_code",
        "first_time", F.col("pell_efc_elig_flag").alias("pell_efc_eligible"), "age", "race",
        "under_rep", "appalachian")


# --------------------------------------------------------------------------
# Fused student roll-ups
# --------------------------------------------------------------------------

def student_terms(w: Warehouse, rules: CohortRules = DEFAULT_RULES,
                  courses: DataFrame | None = None,
                  entries: DataFrame | None = None,
                  measures: DataFrame | None = None) -> DataFrame:
    """Cohort measures per student key, entrant profile and course term.

    Columns: student key, ``PROFILE``, ``course_term_key``, ``sch_att``,
    ``sch_cpl``, the six ``COUNTS`` and ``pell_score`` (the Pell vote of
    these cohort rows). Summing these rows over any coarser grouping gives
    the same totals as summing the row-level cohort.

    ``entries`` (``entry_rows`` output, optionally with a ``copies``
    weight) and ``measures`` (``person_term_measures`` output) replace the
    ones built from ``w``.
    """
    if entries is None:
        entries = entry_rows(w, rules)
    weight = F.col("copies") if "copies" in entries.columns else F.lit(1)
    # Repeated entry rows multiply every sum; they are collapsed into one
    # row with a ``copies`` weight before the person join (map-side partial
    # counts), so a heavily repeated entrant moves one row, not all copies.
    entries = (with_profile(entries, rules)
               .groupBy(*STUDENT_KEY, *PROFILE, "pell_efc_elig_flag")
               .agg(F.sum(weight).cast("bigint").alias("copies")))
    if measures is None:
        measures = person_term_measures(w, rules, courses)
    cohort = join_followup_window(entries, measures, "person_key",
                                  start="first_inst_enroll_term_key",
                                  event_time="course_term_key", width=rules.window_width)
    copies = F.col("copies")
    pell = R.pell_vote(F.col("pell_efc_elig_flag"), rules) * F.col("course_rows") * copies
    return (cohort.groupBy(*STUDENT_KEY, *PROFILE, "course_term_key")
            .agg(F.sum(F.col("sch_att") * copies).cast(HOURS_SUM_TYPE).alias("sch_att"),
                 F.sum(F.col("sch_cpl") * copies).cast(HOURS_SUM_TYPE).alias("sch_cpl"),
                 *[F.sum(F.col(c) * copies).alias(c) for c in COUNTS],
                 F.sum(pell).cast("bigint").alias("pell_score")))


def with_student_totals(terms: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Attach term numbers and student-level totals to ``student_terms`` rows.

    Adds ``term_no``; the first-, second- and third-term hours
    (``ft_``/``st_``/``tt_sch_att``/``_cpl``, NULL for a missing term);
    ``total_<count>`` for each course count; and ``pell_total``.
    """
    numbered = number_periods(terms, STUDENT_KEY, "course_term_key", "term_no")
    totals = {}
    for prefix, no in (("ft", 1), ("st", 2), ("tt", 3)):
        totals[f"{prefix}_sch_att"] = sum_where(F.col("term_no") == no, F.col("sch_att"))
        totals[f"{prefix}_sch_cpl"] = sum_where(F.col("term_no") == no, F.col("sch_cpl"))
    for c in COUNTS:
        totals[f"total_{c}"] = F.sum(c)
    totals["pell_total"] = F.sum("pell_score")
    out = entity_totals(numbered, STUDENT_KEY, totals)
    return out.withColumns({f"{p}_sch_{m}": F.col(f"{p}_sch_{m}").cast(HOURS_SUM_TYPE)
                            for p in ("ft", "st", "tt") for m in ("att", "cpl")})


def with_student_flags(rolled: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Derive the student classification from ``with_student_totals`` columns."""
    entry_term = F.col("first_inst_enroll_term")
    return rolled.withColumns({
        "pell_efc_eligible": R.pell_status(F.col("pell_total")),
        "age_range": R.age_range(F.col("age")),
        "full_time": R.full_time(entry_term, F.col("ft_sch_att"), F.col("st_sch_att"), rules),
        "part_time": R.part_time(entry_term, F.col("ft_sch_att"), F.col("st_sch_att"), rules),
        **{f"flag_{c}": R.yes_if_positive(F.col(f"total_{c}")) for c in COUNTS},
    })


def _attach_active_codes(df: DataFrame, w: Warehouse) -> DataFrame:
    institutions = lookup(
        active_rows(w.dim_institution).select("institution_key", "institution_code"))
    campuses = lookup(
        active_rows(w.dim_campus).select("campus_key", "campus_code"))
    return df.join(institutions, "institution_key").join(campuses, "campus_key")


def _terms(w: Warehouse, rules: CohortRules, terms: DataFrame | None) -> DataFrame:
    """``terms`` where a caller has stored ``student_terms`` before, else those of ``w``."""
    return student_terms(w, rules) if terms is None else terms


def student_term_detail(w: Warehouse, rules: CohortRules = DEFAULT_RULES,
                        terms: DataFrame | None = None) -> DataFrame:
    """Per student key and course term: profile, classification and hours.

    Repeated active institution or campus rows multiply the hour sums.
    """
    flagged = with_student_flags(with_student_totals(_terms(w, rules, terms), rules), rules)
    flagged = flagged.withColumns({c: F.col(f"flag_{c}") for c in COUNTS})
    detail = _attach_active_codes(flagged, w)
    return (detail.groupBy(*DETAIL_COLUMNS)
            .agg(F.sum("sch_att").cast(HOURS_SUM_TYPE).alias("hours_attempt"),
                 F.sum("sch_cpl").cast(HOURS_SUM_TYPE).alias("hours_complete")))


def student_summary(w: Warehouse, rules: CohortRules = DEFAULT_RULES,
                    terms: DataFrame | None = None) -> DataFrame:
    """One row per distinct entrant, campus and entry-term profile.

    Distinct over the 27 summary columns: rows differing only in person_key,
    intention, under-representation or course term collapse.
    """
    flagged = with_student_flags(with_student_totals(_terms(w, rules, terms), rules), rules)
    flagged = flagged.withColumns({c: F.col(f"flag_{c}") for c in COUNTS})
    return _attach_active_codes(flagged, w).select(*SUMMARY_COLUMNS).distinct()


# --------------------------------------------------------------------------
# Intermediate student roll-ups, one relation each
# --------------------------------------------------------------------------

def term_hours(w: Warehouse, rules: CohortRules = DEFAULT_RULES,
               terms: DataFrame | None = None) -> DataFrame:
    """Hours attempted and completed per student key and course term."""
    return (_terms(w, rules, terms)
            .groupBy(*STUDENT_KEY, "course_term_key")
            .agg(F.sum("sch_att").cast(HOURS_SUM_TYPE).alias("sch_att"),
                 F.sum("sch_cpl").cast(HOURS_SUM_TYPE).alias("sch_cpl")))


def term_numbering(w: Warehouse, rules: CohortRules = DEFAULT_RULES,
                   terms: DataFrame | None = None) -> DataFrame:
    """``term_hours`` with each student's attended terms numbered from 1."""
    numbered = number_periods(term_hours(w, rules, terms), STUDENT_KEY, "course_term_key", "term_no")
    return numbered.select(*STUDENT_KEY, "course_term_key", "term_no", "sch_att", "sch_cpl")


def term_hours_pivot(w: Warehouse, rules: CohortRules = DEFAULT_RULES,
                     terms: DataFrame | None = None) -> DataFrame:
    """Hours of each student's first three attended terms side by side."""
    numbered = number_periods(_terms(w, rules, terms), STUDENT_KEY, "course_term_key", "term_no")
    aggs = []
    for prefix, no in (("ft", 1), ("st", 2), ("tt", 3)):
        for m in ("att", "cpl"):
            aggs.append(sum_where(F.col("term_no") == no, F.col(f"sch_{m}"))
                        .cast(HOURS_SUM_TYPE).alias(f"{prefix}_sch_{m}"))
    return numbered.groupBy(*STUDENT_KEY).agg(*aggs)


def window_completions(w: Warehouse, rules: CohortRules = DEFAULT_RULES,
                       terms: DataFrame | None = None) -> DataFrame:
    """College math and English completions per student key in the window."""
    return (_terms(w, rules, terms).groupBy(*STUDENT_KEY)
            .agg(F.sum("college_math_complete").cast("bigint").alias("college_math_complete_p"),
                 F.sum("college_english_complete").cast("bigint")
                 .alias("college_english_complete_p")))


def first_year_activity(w: Warehouse, rules: CohortRules = DEFAULT_RULES,
                        terms: DataFrame | None = None) -> DataFrame:
    """Pell vote and gateway course counts per student key."""
    return (_terms(w, rules, terms).groupBy(*STUDENT_KEY)
            .agg(F.sum("pell_score").cast("bigint").alias("pell_score"),
                 *[F.sum(c).cast("bigint").alias(c) for c in COUNTS]))


def pell_status(w: Warehouse, rules: CohortRules = DEFAULT_RULES,
                terms: DataFrame | None = None) -> DataFrame:
    """Pell status per student key, as stored and as reported."""
    status = R.pell_status(F.col("pell_score"))
    return first_year_activity(w, rules, terms).select(
        *STUDENT_KEY, "pell_score", status.alias("pell_efc_eligible"),
        R.pell_reported(status).alias("pell_reported"))


def full_part_time(w: Warehouse, rules: CohortRules = DEFAULT_RULES,
                   terms: DataFrame | None = None) -> DataFrame:
    """Full- and part-time status per student key and entry term code."""
    rolled = with_student_totals(_terms(w, rules, terms), rules)
    per_entry = rolled.select(*STUDENT_KEY, "first_inst_enroll_term",
                              "ft_sch_att", "st_sch_att").distinct()
    entry_term = F.col("first_inst_enroll_term")
    return per_entry.withColumns({
        "full_time": R.full_time(entry_term, F.col("ft_sch_att"), F.col("st_sch_att"), rules),
        "part_time": R.part_time(entry_term, F.col("ft_sch_att"), F.col("st_sch_att"), rules),
    })


def entrants_without_courses(w: Warehouse, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Eligible entry enrollments with no course row in their own window.

    One anti-join on the person with the window bounds as its condition,
    against the per-(person, term) course measures: the entries are never
    rolled up with their courses only to be thrown away.
    """
    keys = [*STUDENT_KEY, "first_inst_enroll_term_key"]
    eligible = eligible_entry_enrollments(w, rules).select(*keys).distinct()
    course_terms = person_term_measures(w, rules).select(
        F.col("person_key").alias("course_person"), "course_term_key")
    in_window = ((F.col("course_person") == F.col("person_key"))
                 & (F.col("course_term_key") >= F.col("first_inst_enroll_term_key"))
                 & (F.col("course_term_key")
                    < F.col("first_inst_enroll_term_key") + rules.window_width))
    return eligible.join(course_terms, in_window, "left_anti")


# --------------------------------------------------------------------------
# Where entrants leave the cohort
# --------------------------------------------------------------------------

def cohort_funnel(w: Warehouse, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """First enrollments left after each cohort condition, per institution and entry year.

    A first enrollment is (person, institution of first enrollment, entry
    term) with an entry term from the earliest reported one on. Each stage
    adds one condition to the previous: undergraduate admission; an
    enrollment row in the entry term with undergraduate admission, the
    required special status and an allowed rank; a person version valid at
    the entry term; the intention test or an exempt institution; a course
    row with a subject in the first-year window; and an active institution
    and campus row for the enrollment. The last stage is the set of first
    enrollments that reach the student summary.

    Every input is read once. Entry enrollments are first reduced to
    existence flags per (person, entry term); the first enrollments then
    pick up, in one chain of left joins on the person, whether a valid
    person version (with an eligible intention) exists and whether a course
    term falls in the window. Each join is followed by an aggregate per
    first enrollment that reuses the join's ``person_key`` partitioning, so
    repeated rows never pile up, and one count per stage ends the plan.
    """
    key = ["person_key", "first_enroll_institution_key", "first_inst_enroll_term_key"]
    at_entry = ["person_key", "first_inst_enroll_term_key"]
    terms = lookup(w.dim_term.select(
        F.col("term_key").alias("first_inst_enroll_term_key"), "academic_year"))
    firsts = (w.mv_first_enroll
              .where(F.col("first_inst_enroll_term_key") >= rules.min_entry_term_key)
              .groupBy("person_key", F.col("institution_key").alias("first_enroll_institution_key"),
                       "first_inst_enroll_term_key")
              .agg(F.max(F.col("admission_area_code") == rules.admission_area_code)
                   .alias("undergraduate")))

    # Per (person, entry term): whether an entry enrollment exists, and
    # whether one is at an exempt institution, at an active institution and
    # campus, or both.
    enrolled = entry_term_enrollments(w, rules).select(*at_entry, "institution_key", "campus_key")
    enrolled = flag_membership(enrolled, exempt_institutions(w.dim_institution, rules),
                               "institution_key", "exempt")
    enrolled = flag_membership(enrolled, active_rows(w.dim_institution).select("institution_key"),
                               "institution_key", "institution_active")
    enrolled = flag_membership(enrolled, active_rows(w.dim_campus).select("campus_key"),
                               "campus_key", "campus_active")
    active = F.col("institution_active") & F.col("campus_active")
    enrollment_flags = enrolled.groupBy(*at_entry).agg(
        F.lit(True).alias("enrolled"),
        F.max("exempt").alias("any_exempt"),
        F.max(active).alias("any_active"),
        F.max(active & F.col("exempt")).alias("any_active_exempt"))
    carried = ["undergraduate", "enrolled", "any_exempt", "any_active", "any_active_exempt"]
    chain = firsts.join(enrollment_flags, at_entry, "left")

    # Person versions valid at the entry term: any, and any with an eligible intention.
    versions = w.dim_person.select(F.col("person_key").alias("version_person"),
                                   "begin_term_key", "end_term_key", "academic_intention_code")
    valid = ((F.col("version_person") == F.col("person_key"))
             & (F.col("first_inst_enroll_term_key") >= F.col("begin_term_key"))
             & (F.col("first_inst_enroll_term_key") <= F.col("end_term_key")))
    chain = (chain.join(versions, valid, "left")
             .groupBy(*key, *carried)
             .agg(F.max(F.col("version_person").isNotNull()).alias("on_record"),
                  F.max(eligible_intention(rules))
                  .alias("intention_ok")))
    carried += ["on_record", "intention_ok"]

    # A course term with a subject in the first-year window.
    course_terms = person_term_measures(w, rules).select(
        F.col("person_key").alias("course_person"), "course_term_key")
    in_window = ((F.col("course_person") == F.col("person_key"))
                 & (F.col("course_term_key") >= F.col("first_inst_enroll_term_key"))
                 & (F.col("course_term_key")
                    < F.col("first_inst_enroll_term_key") + rules.window_width))
    chain = (chain.join(course_terms, in_window, "left")
             .groupBy(*key, *carried)
             .agg(F.max(F.col("course_person").isNotNull()).alias("with_course")))

    def flag(name: str):
        return F.coalesce(F.col(name), F.lit(False))

    undergraduate = flag("undergraduate")
    enrolled_at_entry = undergraduate & flag("enrolled")
    person_on_record = enrolled_at_entry & flag("on_record")
    eligible = person_on_record & (flag("intention_ok") | flag("any_exempt"))
    with_course = eligible & flag("with_course")
    reported = with_course & ((flag("any_active") & flag("intention_ok"))
                              | flag("any_active_exempt"))
    stages = {
        "first_enrollments": F.lit(True),
        "undergraduate": undergraduate,
        "enrolled_at_entry": enrolled_at_entry,
        "person_on_record": person_on_record,
        "eligible": eligible,
        "with_first_year_course": with_course,
        "reported": reported,
    }
    return (chain.join(terms, "first_inst_enroll_term_key", "left")
            .groupBy(F.col("first_enroll_institution_key").alias("institution_key"),
                     "academic_year")
            .agg(*[F.count_if(cond).alias(name) for name, cond in stages.items()]))


# --------------------------------------------------------------------------
# How long the gateway courses take
# --------------------------------------------------------------------------

def gateway_time_to_completion(w: Warehouse, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Entries by the attended term in which both gateway courses were complete.

    An entry is a student key with its entry term; repeated entry rows count
    once. Its first-year course terms are numbered 1, 2, ... in time order
    (skipped terms leave no gap), and ``terms_to_gateway`` is the first
    number by which it has completed a college-level math course and a
    college-level English course, NULL when that does not happen in the
    window. Counts are per institution of the student key, entry academic
    year and ``terms_to_gateway``.

    The running completions are windows over each entry's few course terms,
    evaluated on the ``person_key`` partitioning of the follow-up join.
    """
    entry = [*STUDENT_KEY, "first_inst_enroll_term_key", "academic_year"]
    entries = entry_rows(w, rules).select(*entry).distinct()
    measures = person_term_measures(w, rules).select(
        "person_key", "course_term_key", "college_math_complete", "college_english_complete")
    terms = join_followup_window(entries, measures, "person_key",
                                 start="first_inst_enroll_term_key",
                                 event_time="course_term_key", width=rules.window_width)
    in_order = Window.partitionBy(*entry).orderBy("course_term_key")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = terms.withColumns({
        "term_no": F.row_number().over(in_order),
        "math_done": F.sum("college_math_complete").over(so_far),
        "english_done": F.sum("college_english_complete").over(so_far),
    })
    both = (F.col("math_done") > 0) & (F.col("english_done") > 0)
    per_entry = numbered.groupBy(*entry).agg(
        F.min(F.when(both, F.col("term_no"))).cast("int").alias("terms_to_gateway"))
    return (per_entry.groupBy("institution_key", "academic_year", "terms_to_gateway")
            .agg(F.count(F.lit(1)).alias("entrants")))


def gateway_course_order(w: Warehouse, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Which gateway course each entry completed first, per institution and entry year.

    An entry is a student key with its entry term (repeated entry rows count
    once) that has a first-year course. ``math_term_key`` and
    ``english_term_key`` are the first course terms in the window with a
    completed college-level math or English course; ``course_order`` is
    'math first', 'english first', 'same term', 'math only', 'english only'
    or 'neither'. One aggregate per entry on the follow-up join's
    ``person_key`` partitioning, then one count per group.
    """
    entry = [*STUDENT_KEY, "first_inst_enroll_term_key", "academic_year"]
    entries = entry_rows(w, rules).select(*entry).distinct()
    measures = person_term_measures(w, rules).select(
        "person_key", "course_term_key", "college_math_complete", "college_english_complete")
    terms = join_followup_window(entries, measures, "person_key",
                                 start="first_inst_enroll_term_key",
                                 event_time="course_term_key", width=rules.window_width)
    firsts = terms.groupBy(*entry).agg(
        F.min(F.when(F.col("college_math_complete") > 0, F.col("course_term_key")))
        .alias("math_term_key"),
        F.min(F.when(F.col("college_english_complete") > 0, F.col("course_term_key")))
        .alias("english_term_key"))
    math, english = F.col("math_term_key"), F.col("english_term_key")
    order = (F.when(math.isNull() & english.isNull(), F.lit("neither"))
             .when(english.isNull(), F.lit("math only"))
             .when(math.isNull(), F.lit("english only"))
             .when(math < english, F.lit("math first"))
             .when(english < math, F.lit("english first"))
             .otherwise(F.lit("same term")))
    return (firsts.groupBy("institution_key", "academic_year", order.alias("course_order"))
            .agg(F.count(F.lit(1)).alias("entrants")))
