"""Runnable jobs: one function per published result, taking (spark, base_dir).

``base_dir`` is the folder holding the warehouse inputs as
``<name>.parquet``. Each job reads the inputs with their declared schemas,
runs its plan and returns a DataFrame; nothing is collected. Jobs that
maintain stored tables write them under the session's workspace (see
``cohortlens.sources.store``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import catalog
from cohortlens.config import DEFAULT_RULES, CohortRules
from cohortlens.plans import (
    activity,
    cohort,
    early_alert,
    person_history,
    person_merge,
    quality,
    reports,
    research,
    revisions,
    spells,
)
from cohortlens.sources import store
from cohortlens.sources.schemas import TABLE_NAMES
from cohortlens.sources.tables import Warehouse, table_path


def _warehouse(spark: SparkSession, base_dir: str) -> Warehouse:
    return Warehouse.load(spark, base_dir)


# --------------------------------------------------------------------------
# Stored student summary
# --------------------------------------------------------------------------

def summary_location(spark: SparkSession, base_dir: str,
                     rules: CohortRules = DEFAULT_RULES) -> str:
    """Where the summary of these inputs and rules is stored.

    The location changes with the rules and with any rewrite of an input,
    so a report never reads a summary built from other data.
    """
    inputs = store.input_signature(spark, [table_path(base_dir, n) for n in TABLE_NAMES])
    return store.output_path(spark, "student_summary", base_dir, rules, inputs)


def build_student_summary(spark: SparkSession, base_dir: str,
                          rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Compute the student summary, publish it partitioned by academic year, read it back."""
    w = _warehouse(spark, base_dir)
    summary = cohort.student_summary(w, rules, stored_student_terms(spark, base_dir, rules))
    with w.sized_tasks():
        folder = store.publish(spark, summary_location(spark, base_dir, rules),
                               lambda new: store.write_summary(summary, new))
    return store.read_summary(spark, folder)


def stored_student_summary(spark: SparkSession, base_dir: str,
                           rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """The stored summary for these inputs, built first if it was never stored."""
    folder = store.published(spark, summary_location(spark, base_dir, rules))
    return store.read_summary(spark, folder) if folder else build_student_summary(spark, base_dir, rules)


def stored_student_terms(spark: SparkSession, base_dir: str,
                         rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """The cohort's measures per student and term, which all student roll-ups start from.

    They are computed once for these inputs and stored in buckets by
    ``person_key``, so that the roll-ups group them without a shuffle.
    """
    paths = [table_path(base_dir, n) for n in TABLE_NAMES]
    buckets = store.partitions_for(spark, paths)
    path = store.output_path(spark, "student_terms", base_dir, rules,
                             store.input_signature(spark, paths), buckets)
    with store.sized_tasks(spark, buckets):
        folder = store.published(spark, path) or store.publish(
            spark, path, lambda new: store.write_bucketed(
                cohort.student_terms(_warehouse(spark, base_dir), rules), new, "person_key", buckets))
    return store.read_bucketed(spark, folder, "person_key", buckets)


def _stored_result(spark: SparkSession, base_dir: str, kind: str, rows: DataFrame) -> DataFrame:
    """Compute a small result of large inputs in tasks of limited size, and read it back."""
    with _warehouse(spark, base_dir).sized_tasks():
        folder = store.publish(spark, store.output_path(spark, kind, base_dir),
                               lambda new: store.write_table(rows, new))
    return store.read_table_back(spark, folder, rows.schema)


def _rolled_up(plan: Callable[..., DataFrame], spark: SparkSession, base_dir: str) -> DataFrame:
    return plan(_warehouse(spark, base_dir), terms=stored_student_terms(spark, base_dir))


# --------------------------------------------------------------------------
# Cohort
# --------------------------------------------------------------------------

def exempt_institutions(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.exempt_institutions(_warehouse(spark, base_dir).dim_institution)


def entry_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.entry_cohort(_warehouse(spark, base_dir))


def eligible_entry_enrollments(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.eligible_entry_enrollments(_warehouse(spark, base_dir))


def term_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rolled_up(cohort.term_hours, spark, base_dir)


def term_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rolled_up(cohort.term_numbering, spark, base_dir)


def term_hours_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rolled_up(cohort.term_hours_pivot, spark, base_dir)


def window_completions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rolled_up(cohort.window_completions, spark, base_dir)


def first_year_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rolled_up(cohort.first_year_activity, spark, base_dir)


def pell_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rolled_up(cohort.pell_status, spark, base_dir)


def full_part_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rolled_up(cohort.full_part_time, spark, base_dir)


def student_term_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rolled_up(cohort.student_term_detail, spark, base_dir)


def student_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_student_summary(spark, base_dir)


def entrants_without_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.entrants_without_courses(_warehouse(spark, base_dir))


def cohort_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.cohort_funnel(_warehouse(spark, base_dir))


def gateway_time_to_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.gateway_time_to_completion(_warehouse(spark, base_dir))


def gateway_course_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.gateway_course_order(_warehouse(spark, base_dir))


def gateway_early_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance to complete the gateway courses, for entrants from academic year 2020 on."""
    return early_alert.gateway_early_alert(stored_student_terms(spark, base_dir), first_year=2020)


# --------------------------------------------------------------------------
# Reports (all read the stored summary)
# --------------------------------------------------------------------------

def _report_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, Warehouse]:
    return stored_student_summary(spark, base_dir), _warehouse(spark, base_dir)


def report_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_calendar(_warehouse(spark, base_dir).dim_term)


def term_fold_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.term_fold_labels(_warehouse(spark, base_dir).dim_term)


def breakdown_race(spark: SparkSession, base_dir: str,
                   institution_code: str | None = None) -> DataFrame:
    summary, w = _report_inputs(spark, base_dir)
    return reports.breakdown_race(summary, w.dim_term, institution_code)


def breakdown_age(spark: SparkSession, base_dir: str,
                  institution_code: str | None = None) -> DataFrame:
    summary, w = _report_inputs(spark, base_dir)
    return reports.breakdown_age(summary, w.dim_term, institution_code)


def breakdown_appalachian(spark: SparkSession, base_dir: str,
                          institution_code: str | None = None) -> DataFrame:
    summary, w = _report_inputs(spark, base_dir)
    return reports.breakdown_appalachian(summary, w.dim_term, institution_code)


def report_categories(spark: SparkSession, base_dir: str,
                      institution_code: str | None = None) -> DataFrame:
    summary, w = _report_inputs(spark, base_dir)
    return reports.report_categories(summary, w.dim_term, institution_code)


def gateway_report(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, w = _report_inputs(spark, base_dir)
    return reports.gateway_report(summary, w.dim_term, w.dim_campus)


def gateway_report_for_institution(spark: SparkSession, base_dir: str,
                                   institution_code: str) -> DataFrame:
    summary, w = _report_inputs(spark, base_dir)
    return reports.gateway_report(summary, w.dim_term, w.dim_campus,
                                  institution_code=institution_code)


def gateway_report_institution(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gateway report of one institution; runs for the first exempt code."""
    return gateway_report_for_institution(spark, base_dir,
                                          DEFAULT_RULES.exempt_institution_codes[0])


def gateway_report_by_institution(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, w = _report_inputs(spark, base_dir)
    return reports.gateway_report_by_institution(summary, w.dim_term, w.dim_campus)


def gateway_template_report(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, w = _report_inputs(spark, base_dir)
    return reports.gateway_template_report(summary, w.dim_term, w.dim_campus)


def gateway_report_long(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, w = _report_inputs(spark, base_dir)
    return reports.gateway_report_long(summary, w.dim_term, w.dim_campus)


def gateway_report_all_semesters(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, w = _report_inputs(spark, base_dir)
    return reports.gateway_report_all_semesters(summary, w.dim_term, w.dim_campus)


def gateway_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.gateway_status(stored_student_summary(spark, base_dir))


def gateway_rate_by_campus_term(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, w = _report_inputs(spark, base_dir)
    return reports.gateway_rate_by_campus_term(summary, w.dim_term, w.dim_campus)


def gateway_trend_by_semester(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, w = _report_inputs(spark, base_dir)
    return reports.gateway_trend_by_semester(summary, w.dim_term)


def gateway_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, w = _report_inputs(spark, base_dir)
    return reports.gateway_rate_by_segment(summary, w.dim_term)


def dev_to_college_progression(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.dev_to_college_progression(stored_student_summary(spark, base_dir))


def summary_flag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.summary_flag_counts(stored_student_summary(spark, base_dir))


def credit_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.credit_momentum(stored_student_summary(spark, base_dir))


def adjusted_gateway_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.adjusted_gateway_rates(stored_student_summary(spark, base_dir))


def gateway_public_release(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, w = _report_inputs(spark, base_dir)
    return reports.gateway_public_release(summary, w.dim_term, w.dim_campus)


RULE_SCENARIOS = {
    "reference": DEFAULT_RULES,
    "two_year_window": replace(DEFAULT_RULES, window_width=20),
    "any_intention": replace(DEFAULT_RULES, eligible_intentions=None),
}


def cohort_rule_scenarios(spark: SparkSession, base_dir: str,
                          scenarios: dict[str, CohortRules] = RULE_SCENARIOS) -> DataFrame:
    """Cohort size and gateway completion under each set of rules, each with its own summary."""
    counts = [reports.gateway_counts(stored_student_summary(spark, base_dir, rules))
              .select(F.lit(name).alias("scenario"), "*") for name, rules in scenarios.items()]
    return reduce(DataFrame.unionByName, counts)


def research_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return research.research_extract(stored_student_summary(spark, base_dir))


def report_revision_causes(spark: SparkSession, base_dir: str,
                           published_at: str = "2023-07-01 00:00:00+00:00") -> DataFrame:
    """What changed the gateway figures published at ``published_at``, input by input.

    ``prior_<name>`` beside the inputs are their copies of that time; fact
    rows loaded since then were not yet known.
    """
    now = _warehouse(spark, base_dir)
    earlier = F.col("loaded_at") < F.lit(published_at).cast("timestamp")
    state = now.replace(
        fact_enrollments=now.fact_enrollments.where(earlier),
        fact_course_enrollments=now.fact_course_enrollments.where(earlier),
        **{name: spark.read.parquet(table_path(base_dir, f"prior_{name}"))
           for name in ("mv_first_enroll", "dim_person", "dim_campus")})
    published, revised = cohort.student_summary(state), {}
    for cause, names in {"facts": ["fact_enrollments", "fact_course_enrollments"],
                         "first_enroll": ["mv_first_enroll"], "person": ["dim_person"]}.items():
        state = state.replace(**{name: now.table(name) for name in names})
        revised[cause] = cohort.student_summary(state)
    revised["campus"] = stored_student_summary(spark, base_dir)
    return _stored_result(spark, base_dir, "revision_causes",
                          revisions.revision_causes(published, revised))


def catalog_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the input files as tables, then publish the summary and the report by name."""
    tag = store.dataset_tag(base_dir)
    catalog.register_inputs(spark, base_dir, f"records_{tag}")
    return catalog.publish_reports(spark, f"records_{tag}", f"reports_{tag}")


def age_range_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.age_range_profile(stored_student_summary(spark, base_dir))


def first_term_hours_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.first_term_hours_quantiles(stored_student_summary(spark, base_dir))


def equity_gap_by_campus(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.equity_gap_by_campus(student_term_detail(spark, base_dir))


# --------------------------------------------------------------------------
# Entry profile and course activity
# --------------------------------------------------------------------------

def person_equity_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.person_equity_flags(_warehouse(spark, base_dir))


def entrant_age_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.entrant_age_bands(_warehouse(spark, base_dir))


def first_year_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.first_year_courses(_warehouse(spark, base_dir))


def courses_after_entry(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.courses_after_entry(_warehouse(spark, base_dir))


def course_subject_at_term(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.course_subject_at_term(_warehouse(spark, base_dir))


def active_campus_enrollments(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.active_campus_enrollments(_warehouse(spark, base_dir))


def course_hours_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.course_hours_complete(_warehouse(spark, base_dir))


def course_completion_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.course_completion_rates(_warehouse(spark, base_dir))


def term_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.term_headcount(_warehouse(spark, base_dir))


def transfer_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.transfer_flows(_warehouse(spark, base_dir))


def term_retention_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.term_retention_curve(_warehouse(spark, base_dir))


def first_year_persistence(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.first_year_persistence(_warehouse(spark, base_dir))


def student_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.student_transcripts(_warehouse(spark, base_dir))


def enrollment_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return spells.enrollment_spells(_warehouse(spark, base_dir))


def subject_term_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.subject_term_load(_warehouse(spark, base_dir))


def distinct_students_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.distinct_students_approx(_warehouse(spark, base_dir))


def top_courses_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.top_courses_by_year(_warehouse(spark, base_dir))


def repeated_course_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.repeated_course_attempts(_warehouse(spark, base_dir))


def first_enroll_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild first enrollments from term enrollments; replaces the stored table."""
    path = store.output_path(spark, "first_enroll", base_dir)
    store.write_table(activity.first_enroll_rebuild(_warehouse(spark, base_dir)), path)
    return spark.read.parquet(path).select(
        "person_key", "institution_key", "first_inst_enroll_term_key",
        "first_known_enroll_term_key")


# --------------------------------------------------------------------------
# Input checks
# --------------------------------------------------------------------------

def input_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_result(spark, base_dir, "input_quality",
                          quality.input_quality_counts(_warehouse(spark, base_dir)))


def unmatched_course_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine course rows that cannot be placed in a subject; returns the stored rows."""
    w = _warehouse(spark, base_dir)
    path = store.output_path(spark, "quarantine_course_rows", base_dir)
    rows = quality.unmatched_course_rows(w)
    store.write_table(rows, path)
    return spark.read.parquet(path).select(*rows.columns)


def course_rows_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the course enrollment table without exact repeats; returns the stored rows."""
    w = _warehouse(spark, base_dir)
    path = store.output_path(spark, "course_rows_dedup", base_dir)
    with w.sized_tasks():
        store.write_table(quality.course_rows_dedup(w), path, partition_by=["term_key"])
    return spark.read.parquet(path).select(*w.fact_course_enrollments.columns)


def late_loaded_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_loaded_rows(_warehouse(spark, base_dir))


def person_version_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.person_version_anomalies(_warehouse(spark, base_dir))


def person_history_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the repaired person history, and beside it the versions set aside."""
    persons = _warehouse(spark, base_dir).dim_person
    path = store.output_path(spark, "person_history", base_dir)
    store.write_table(person_history.repaired_history(persons), f"{path}/repaired")
    store.write_table(person_history.versions_set_aside(persons), f"{path}/set_aside")
    return store.read_table_back(spark, f"{path}/repaired", persons.schema)


def person_key_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the person tables with one key for each person; returns each key's new one.

    ``with_merged_persons`` opens the published tables.
    """
    w = _warehouse(spark, base_dir)
    linked = person_merge.linked_keys(w.dim_person)
    keys = person_merge.all_keys(w, linked)

    def write(folder: str) -> None:
        for name, rows in {**person_merge.merged_tables(w, linked), "person_keys": keys}.items():
            store.write_table(rows, table_path(folder, name))

    folder = store.publish(spark, store.output_path(spark, "merged_persons", base_dir), write)
    return store.read_table_back(spark, table_path(folder, "person_keys"), keys.schema)


def with_merged_persons(spark: SparkSession, base_dir: str) -> Warehouse:
    """The inputs with the person tables that ``person_key_merge`` published last."""
    folder = store.published(spark, store.output_path(spark, "merged_persons", base_dir))
    if folder is None:
        raise ValueError(f"person_key_merge has not run for {base_dir}")
    merged = Warehouse.load(spark, folder)
    return _warehouse(spark, base_dir).replace(
        **{name: merged.table(name) for name in person_merge.MERGED})


def subject_version_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.subject_version_anomalies(_warehouse(spark, base_dir))


def campus_active_row_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.campus_active_row_check(_warehouse(spark, base_dir))


def institution_active_row_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.institution_active_row_check(_warehouse(spark, base_dir))


def campus_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.campus_name_collisions(_warehouse(spark, base_dir))


def shared_person_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.shared_person_ids(_warehouse(spark, base_dir))
