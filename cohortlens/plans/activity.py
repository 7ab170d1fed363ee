"""Enrollment and course activity outside the cohort definition.

Course-level rates, headcounts, transfers, persistence and load. Wherever a
fact is joined on ``person_key`` with a time range, it is first reduced to
one row per (person, term) or (person, institution, term), so a person
holding a large share of the rows cannot overload one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import rules as R
from cohortlens.operators.joins import active_rows, lookup, join_followup_window
from cohortlens.plans.cohort import HOURS_SUM_TYPE, course_subject_rows, entry_rows
from cohortlens.sources.tables import Warehouse


def _terms(w: Warehouse, *columns: str) -> DataFrame:
    return lookup(w.dim_term.select("term_key", *columns))


def course_hours_complete(w: Warehouse) -> DataFrame:
    c = w.fact_course_enrollments
    return c.select("person_key", "term_key", "course_key", "credit_hours",
                    "course_completion_flag",
                    R.hours_complete(F.col("course_completion_flag"), F.col("credit_hours"))
                    .alias("hours_complete"))


def course_subject_at_term(w: Warehouse) -> DataFrame:
    return course_subject_rows(w).select(
        "person_key", "term_key", "course_key", "ipeds_cip_key",
        "subsidy_subject_field_desc", "credit_hours")


def subject_term_load(w: Warehouse) -> DataFrame:
    return (course_subject_rows(w).groupBy("subsidy_subject_field_desc", "term_key")
            .agg(F.count(F.lit(1)).alias("course_rows"),
                 F.sum("credit_hours").cast(HOURS_SUM_TYPE).alias("credit_hours")))


def active_campus_enrollments(w: Warehouse) -> DataFrame:
    campuses = lookup(active_rows(w.dim_campus).select(
        "campus_key", "campus_code", "campus_name"))
    institutions = lookup(active_rows(w.dim_institution).select(
        "institution_key", "institution_code"))
    rows = (w.fact_enrollments.select("person_key", "term_key", "institution_key", "campus_key")
            .join(campuses, "campus_key").join(institutions, "institution_key"))
    return rows.select("person_key", "term_key", "institution_key", "institution_code",
                       "campus_key", "campus_code", "campus_name")


def course_completion_rates(w: Warehouse) -> DataFrame:
    """Attempts and completions per course and academic year.

    Partial aggregation before the shuffle keeps a very popular course from
    sending its rows to one task.
    """
    rows = w.fact_course_enrollments.select("term_key", "course_key", "course_completion_flag")
    return (rows.join(_terms(w, "academic_year"), "term_key")
            .groupBy("course_key", "academic_year")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.col("course_completion_flag") == "Y").alias("completions"))
            .withColumn("completion_rate",
                        (F.col("completions") / F.col("attempts")).cast("double")))


def term_headcount(w: Warehouse) -> DataFrame:
    return (w.fact_enrollments.groupBy("campus_key", "term_key")
            .agg(F.countDistinct("person_key").alias("students"),
                 F.count(F.lit(1)).alias("enrollment_rows")))


def distinct_students_approx(w: Warehouse) -> DataFrame:
    """Distinct students per institution and academic year.

    Counted exactly in one pass: repeats of a student in a group are dropped
    map-side, and the rest are counted by student before they meet by group.
    """
    return (w.fact_enrollments.select("person_key", "term_key", "institution_key")
            .join(_terms(w, "academic_year"), "term_key")
            .groupBy("institution_key", "academic_year")
            .agg(F.countDistinct("person_key").alias("students"),
                 F.count(F.lit(1)).alias("enrollment_rows")))


def top_courses_by_year(w: Warehouse, top: int = 10) -> DataFrame:
    """The ``top`` courses by enrollment rows in each academic year, ties to the smaller key."""
    counts = (w.fact_course_enrollments.select("term_key", "course_key")
              .join(_terms(w, "academic_year"), "term_key")
              .groupBy("academic_year", "course_key")
              .agg(F.count(F.lit(1)).alias("course_rows")))
    rank = F.row_number().over(Window.partitionBy("academic_year")
                               .orderBy(F.col("course_rows").desc(), F.col("course_key")))
    return (counts.withColumn("course_rank", rank.cast("int"))
            .where(F.col("course_rank") <= top)
            .select("academic_year", "course_rank", "course_key", "course_rows"))


def repeated_course_attempts(w: Warehouse) -> DataFrame:
    return (w.fact_course_enrollments.groupBy("person_key", "course_key")
            .agg(F.countDistinct("term_key").alias("terms"),
                 F.count(F.lit(1)).alias("attempts"),
                 F.min("term_key").alias("first_term_key"),
                 F.max("term_key").alias("last_term_key"))
            .where(F.col("terms") >= 2))


def _entries(w: Warehouse) -> DataFrame:
    """Distinct (person, institution, entry term) rows of the first enrollments."""
    return (w.mv_first_enroll
            .select("person_key", "institution_key", "first_inst_enroll_term_key").distinct())


def transfer_flows(w: Warehouse) -> DataFrame:
    """Persons entering institution ``to`` after entering another institution ``from``.

    Each entry row collects the institutions the person entered in strictly
    earlier terms (a window over the person's few entry rows), so no
    self-join is needed.
    """
    earlier = (Window.partitionBy("person_key").orderBy("first_inst_enroll_term_key")
               .rangeBetween(Window.unboundedPreceding, -1))
    flows = (_entries(w)
             .withColumn("from_keys", F.collect_set("institution_key").over(earlier))
             .select("person_key", F.col("institution_key").alias("to_institution_key"),
                     F.explode("from_keys").alias("from_institution_key"))
             .where(F.col("from_institution_key") != F.col("to_institution_key")))
    return (flows.groupBy("from_institution_key", "to_institution_key")
            .agg(F.countDistinct("person_key").alias("persons")))


def first_year_persistence(w: Warehouse, window_width: int = 10) -> DataFrame:
    """Share of first enrollments with another enrolled term there within the window.

    Every first-enrollment row counts, repeats included; repeats are
    collapsed into a ``copies`` weight first. Each first enrollment is then
    left-joined once to the later terms of the same person and institution
    (the window bounds as the join's residual condition) and reduced to one
    "persisted" flag on the join's partitioning.
    """
    entry = ["person_key", "institution_key", "first_inst_enroll_term_key"]
    f = w.mv_first_enroll.groupBy(*entry).agg(F.count(F.lit(1)).alias("copies"))
    later_terms = (w.fact_enrollments
                   .select(F.col("person_key").alias("later_person"),
                           F.col("institution_key").alias("later_institution"), "term_key")
                   .distinct())
    start = F.col("first_inst_enroll_term_key")
    later = ((F.col("later_person") == F.col("person_key"))
             & (F.col("later_institution") == F.col("institution_key"))
             & (F.col("term_key") > start) & (F.col("term_key") < start + window_width))
    marked = (f.join(later_terms, later, "left")
              .groupBy(*entry, "copies")
              .agg(F.max(F.col("later_person").isNotNull()).alias("persisted")))
    return (marked.groupBy("institution_key", "first_inst_enroll_term_key")
            .agg(F.sum("copies").alias("entrants"),
                 F.coalesce(F.sum(F.when(F.col("persisted"), F.col("copies"))), F.lit(0))
                 .alias("persisted"))
            .withColumn("persistence_rate",
                        (F.col("persisted") / F.col("entrants")).cast("double")))


def courses_after_entry(w: Warehouse) -> DataFrame:
    """Course rows and hours each first enrollment's person took from the entry term on."""
    per_term = (w.fact_course_enrollments.groupBy("person_key", "term_key")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("credit_hours").alias("h")))
    # Repeated first-enrollment rows are compared once and returned as often as they stand.
    f = (w.mv_first_enroll
         .groupBy("person_key", "institution_key", "first_inst_enroll_term_key",
                  "first_known_enroll_term_key", "admission_area_code")
         .agg(F.count(F.lit(1)).alias("copies")))
    joined = f.join(per_term, (f.person_key == per_term.person_key)
                    & (per_term.term_key >= f.first_inst_enroll_term_key), "left")
    copies = F.col("copies")
    return (joined.groupBy(f.person_key, f.institution_key, f.first_inst_enroll_term_key,
                           f.first_known_enroll_term_key, f.admission_area_code, copies)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.sum("h").alias("h"))
            .select("person_key", "institution_key", "first_inst_enroll_term_key",
                    F.col("n").cast("bigint").alias("course_rows"),
                    F.col("h").cast(HOURS_SUM_TYPE).alias("hours"),
                    F.explode(F.sequence(F.lit(1), copies)).alias("copy")).drop("copy"))


def first_year_courses(w: Warehouse, window_width: int = 10) -> DataFrame:
    f = w.mv_first_enroll.select("person_key", "institution_key", "first_inst_enroll_term_key")
    c = w.fact_course_enrollments.select("person_key", "term_key", "course_key",
                                         "credit_hours", "course_completion_flag")
    return join_followup_window(f, c, "person_key", "first_inst_enroll_term_key", "term_key",
                                window_width).select(
        "person_key", "institution_key", "first_inst_enroll_term_key", "term_key",
        "course_key", "credit_hours", "course_completion_flag")


def first_enroll_rebuild(w: Warehouse) -> DataFrame:
    """First term per person and institution, and first term known anywhere."""
    firsts = (w.fact_enrollments.groupBy("person_key", "institution_key")
              .agg(F.min("term_key").alias("first_inst_enroll_term_key")))
    anywhere = F.min("first_inst_enroll_term_key").over(Window.partitionBy("person_key"))
    return firsts.withColumn("first_known_enroll_term_key", anywhere.cast("int"))


def entrant_age_bands(w: Warehouse) -> DataFrame:
    """Age at entry for each first enrollment and person version valid at its entry term."""
    f = w.mv_first_enroll.select("person_key", "institution_key", "first_inst_enroll_term_key",
                                 "first_known_enroll_term_key")
    p = w.dim_person.select("person_key", "begin_term_key", "end_term_key", "birth_yr")
    terms = lookup(w.dim_term.select(
        F.col("term_key").alias("first_inst_enroll_term_key"), "academic_year"))
    rows = (f.join(p, "person_key")
            .where((F.col("first_inst_enroll_term_key") >= F.col("begin_term_key"))
                   & (F.col("first_inst_enroll_term_key") <= F.col("end_term_key")))
            .join(terms, "first_inst_enroll_term_key"))
    age = R.age_at_entry(F.col("academic_year"), F.col("birth_yr"))
    return rows.select(
        "person_key", "institution_key", "first_inst_enroll_term_key",
        R.first_time(F.col("first_inst_enroll_term_key"), F.col("first_known_enroll_term_key"))
        .alias("first_time"),
        "academic_year", "birth_yr", age.alias("age"), R.age_range(age).alias("age_range"),
        R.age_group(age).alias("age_group"))


def person_equity_flags(w: Warehouse) -> DataFrame:
    p = w.dim_person
    return p.select("person_key", "begin_term_key", "end_term_key", "race",
                    "county_of_residency",
                    R.under_represented(F.col("race")).alias("under_rep"),
                    R.appalachian(F.col("county_of_residency")).alias("appalachian"))


def term_retention_curve(w: Warehouse, horizon: int = 6) -> DataFrame:
    """Eligible entrants still enrolled at their institution 1 to ``horizon`` terms after entry.

    Entrants are the cohort's eligible entry enrollments (student key and
    entry term; repeated rows count once). ``retained_<k>`` counts those
    with an enrollment row at the same institution in the k-th calendar term
    after the entry term, per campus and entry term.

    Calendar positions come from one window over the term dimension (a
    bounded calendar). Each entrant is left-joined once to its later
    enrollment terms (an equality key on person and institution, the range
    of positions as a residual) and reduced to one row of "enrolled k terms
    later" flags on the join's partitioning; one aggregate counts them.
    """
    positions = w.dim_term.select(
        "term_key", F.row_number().over(Window.orderBy("term_key")).alias("position"))
    entry = ["person_key", "institution_key", "campus_key", "first_inst_enroll_term_key"]
    entries = (entry_rows(w).select(*entry).distinct()
               .join(lookup(positions.withColumnRenamed("term_key", "first_inst_enroll_term_key")
                            .withColumnRenamed("position", "entry_position")),
                     "first_inst_enroll_term_key"))
    enrolled = (w.fact_enrollments.select("person_key", "institution_key", "term_key").distinct()
                .join(lookup(positions), "term_key"))
    enrolled = enrolled.select(F.col("person_key").alias("later_person"),
                               F.col("institution_key").alias("later_institution"), "position")
    step = F.col("position") - F.col("entry_position")
    later = ((F.col("later_person") == F.col("person_key"))
             & (F.col("later_institution") == F.col("institution_key"))
             & (step >= 1) & (step <= horizon))
    flags = (entries.join(enrolled, later, "left")
             .groupBy(*entry)
             .agg(*[F.max(step == k).alias(f"after_{k}") for k in range(1, horizon + 1)]))
    return (flags.groupBy("campus_key", "first_inst_enroll_term_key")
            .agg(F.count(F.lit(1)).alias("entrants"),
                 *[F.count_if(F.col(f"after_{k}")).alias(f"retained_{k}")
                   for k in range(1, horizon + 1)]))


GRADE_POINTS = {"A": 4, "B": 3, "C": 2, "D": 1, "F": 0}


def student_transcripts(w: Warehouse) -> DataFrame:
    """Hours and grade average per person and term, with running totals.

    Exact repeats count once. Averages weigh grade points by credit hours and
    leave out other grades; they are NULL while no weight has been gathered.
    """
    hours = F.col("credit_hours")
    points = F.coalesce(*[F.when(F.col("grade_code") == grade, F.lit(value))
                          for grade, value in GRADE_POINTS.items()])
    earned = F.when(F.col("course_completion_flag") == "Y", hours)
    sums = {"hours_attempted": hours, "hours_earned": earned,
            "points": points * hours, "weight": F.when(points.isNotNull(), hours)}
    terms = (w.fact_course_enrollments.distinct().groupBy("person_key", "term_key")
             .agg(*[F.coalesce(F.sum(value), F.lit(0)).cast(HOURS_SUM_TYPE).alias(name)
                    for name, value in sums.items()]))
    so_far = (Window.partitionBy("person_key").orderBy("term_key")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def average(of):
        weight = of("weight").cast("double")
        return F.when(weight != 0, of("points").cast("double") / weight)

    return terms.select(
        "person_key", "term_key", "hours_attempted", "hours_earned",
        average(F.col).alias("term_gpa"),
        F.sum("hours_earned").over(so_far).cast(HOURS_SUM_TYPE).alias("cum_hours_earned"),
        average(lambda name: F.sum(name).over(so_far)).alias("cum_gpa"))
