"""Gateway reports over the stored student summary.

Each summary row is labelled with the semester its entry term folds onto
(summer with the following autumn, winter with the spring), expanded into
its report categories (race, age group, Appalachian residence) in a single
pass, joined to the active campus rows and cross-tabulated over the
reported semesters with conditional aggregates: one shuffle, with
map-side partial aggregation, and a schema fixed before any data is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_RULES, CohortRules
from cohortlens.functions import rules as R
from cohortlens.operators.joins import active_rows, lookup
from cohortlens.operators.reshape import count_cell, pivot_measures, stack_categories, sum_cell

REPORT_KEYS = ["campus_name", "first_time", "full_time", "pell_efc_eligible", "ctgy", "ctgy_code"]
CATEGORY_COLUMNS = ["new_term_key", "campus_key", "first_time", "full_time",
                    "pell_efc_eligible", "ctgy", "ctgy_code", "gateway_me"]


def _year_filter(rules: CohortRules):
    year = F.col("academic_year")
    cond = year.isin(*rules.report_years) if rules.report_years else F.lit(False)
    for lo, hi in rules.report_year_ranges:
        cond = cond | year.between(lo, hi)
    return cond


def term_fold_labels(dim_term: DataFrame) -> DataFrame:
    """Every term with the key and label of the semester it reports under."""
    return dim_term.select(
        "term_key", "term",
        R.fold_term_key(F.col("term"), F.col("term_key")).alias("new_term_key"),
        R.semester_label(F.col("term"), F.col("calendar_year")).alias("year_term"))


def report_calendar(dim_term: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Folded term keys and labels of the reported academic years."""
    return (dim_term.where(_year_filter(rules))
            .select(R.fold_term_key(F.col("term"), F.col("term_key")).alias("new_term_key"),
                    R.semester_label(F.col("term"), F.col("calendar_year")).alias("year_term"))
            .distinct())


def _entry_terms(dim_term: DataFrame) -> DataFrame:
    return lookup(dim_term.select(
        F.col("term_key").alias("first_inst_enroll_term_key"), "term"))


def _select_institution(summary: DataFrame, institution_code: str | None) -> DataFrame:
    if institution_code is None:
        return summary
    return summary.where(F.col("institution_code") == institution_code)


def report_rows(summary: DataFrame, dim_term: DataFrame,
                institution_code: str | None = None,
                extra: Sequence[str] = ()) -> DataFrame:
    """Summary rows with folded entry term, reported Pell status and gateway indicator.

    ``extra`` names summary columns carried along in front (for example
    ``institution_code`` to report every institution side by side).
    """
    rows = _select_institution(summary, institution_code).join(
        _entry_terms(dim_term), "first_inst_enroll_term_key")
    return rows.select(
        *extra,
        R.fold_term_key(F.col("term"), F.col("first_inst_enroll_term_key")).alias("new_term_key"),
        "campus_key", "first_time", "full_time",
        R.pell_reported(F.col("pell_efc_eligible")).alias("pell_efc_eligible"),
        "race", "age", "age_range", "appalachian",
        R.gateway(F.col("college_math_complete"), F.col("college_english_complete"))
        .alias("gateway_me"))


_CATEGORY_VALUES = {
    1: lambda: F.col("race"),
    2: lambda: R.age_group(F.col("age")),
    3: lambda: F.when(F.col("appalachian") == "Y", F.lit("Appalachian")),
}


def _breakdown(summary: DataFrame, dim_term: DataFrame, code: int,
               institution_code: str | None) -> DataFrame:
    rows = report_rows(summary, dim_term, institution_code).select(
        *CATEGORY_COLUMNS[:5], _CATEGORY_VALUES[code]().alias("ctgy"),
        F.lit(code).alias("ctgy_code"), "gateway_me")
    return rows.where(F.col("ctgy").isNotNull()) if code == 3 else rows


def breakdown_race(summary: DataFrame, dim_term: DataFrame,
                   institution_code: str | None = None) -> DataFrame:
    """Category 1: race code, NULL kept."""
    return _breakdown(summary, dim_term, 1, institution_code)


def breakdown_age(summary: DataFrame, dim_term: DataFrame,
                  institution_code: str | None = None) -> DataFrame:
    """Category 2: 'Under 25' or 'Over 25' (an unknown age counts as over)."""
    return _breakdown(summary, dim_term, 2, institution_code)


def breakdown_appalachian(summary: DataFrame, dim_term: DataFrame,
                          institution_code: str | None = None) -> DataFrame:
    """Category 3: Appalachian residents only."""
    return _breakdown(summary, dim_term, 3, institution_code)


def report_categories(summary: DataFrame, dim_term: DataFrame,
                      institution_code: str | None = None,
                      extra: Sequence[str] = ()) -> DataFrame:
    """All three breakdowns as one bag, built from a single summary scan."""
    rows = report_rows(summary, dim_term, institution_code, extra)
    stacked = stack_categories(
        rows, [*extra, *CATEGORY_COLUMNS[:5], "gateway_me"],
        [(value(), code) for code, value in _CATEGORY_VALUES.items()])
    stacked = stacked.where((F.col("ctgy_code") != 3) | F.col("ctgy").isNotNull())
    return stacked.select(*extra, *CATEGORY_COLUMNS)


def _active_campus_names(dim_campus: DataFrame) -> DataFrame:
    return lookup(active_rows(dim_campus).select("campus_key", "campus_name"))


def labelled_categories(summary: DataFrame, dim_term: DataFrame, dim_campus: DataFrame,
                        rules: CohortRules = DEFAULT_RULES,
                        institution_code: str | None = None,
                        extra: Sequence[str] = ()) -> DataFrame:
    """Category rows of reported semesters, labelled and named by active campus."""
    return _labelled(report_categories(summary, dim_term, institution_code, extra),
                     dim_term, dim_campus, rules)


def _labelled(rows: DataFrame, dim_term: DataFrame, dim_campus: DataFrame,
              rules: CohortRules) -> DataFrame:
    return (rows.join(lookup(report_calendar(dim_term, rules)), "new_term_key")
            .join(_active_campus_names(dim_campus), "campus_key"))


def semester_columns(rules: CohortRules = DEFAULT_RULES) -> dict[str, str]:
    return {label: R.column_label(label) for label in rules.report_semesters}


def gateway_report(summary: DataFrame, dim_term: DataFrame, dim_campus: DataFrame,
                   rules: CohortRules = DEFAULT_RULES,
                   institution_code: str | None = None) -> DataFrame:
    """Cohort size and gateway completers per campus, segment, category and semester.

    ``<S>_total_cohort`` is 0 and ``<S>_gateway_me`` NULL for a semester
    with no rows in the group.
    """
    rows = labelled_categories(summary, dim_term, dim_campus, rules, institution_code)
    return pivot_measures(
        rows, REPORT_KEYS, "year_term", semester_columns(rules),
        {"total_cohort": count_cell, "gateway_me": sum_cell("gateway_me")})


CELL_KEYS = CATEGORY_COLUMNS[:-1]
CELL_SCHEMA = ("new_term_key int, campus_key bigint, first_time string, full_time string, "
               "pell_efc_eligible string, ctgy string, ctgy_code int, entrants bigint, completers bigint")


def report_cells(summary: DataFrame, dim_term: DataFrame) -> DataFrame:
    """Entrants and gateway completers of every group and entry semester, before any labels.

    Such counts can be added and subtracted, so a report can follow a summary
    that changes without counting it anew.
    """
    return (report_categories(summary, dim_term).groupBy(*CELL_KEYS)
            .agg(F.count(F.lit(1)).alias("entrants"),
                 F.sum("gateway_me").cast("bigint").alias("completers")))


def changed_cells(cells: DataFrame, inserted: DataFrame, removed: DataFrame) -> DataFrame:
    """``cells`` with those of inserted summary rows added and those of removed ones subtracted."""
    taken = removed.withColumns({c: -F.col(c) for c in ("entrants", "completers")})
    return (cells.unionByName(inserted).unionByName(taken).groupBy(*CELL_KEYS)
            .agg(F.sum("entrants").alias("entrants"), F.sum("completers").alias("completers"))
            .where(F.col("entrants") > 0))


def gateway_report_of_cells(cells: DataFrame, dim_term: DataFrame, dim_campus: DataFrame,
                            rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """The gateway report from the counts that ``report_cells`` gives."""
    def entrants(in_cell):
        return F.coalesce(sum_cell("entrants")(in_cell), F.lit(0))

    return pivot_measures(
        _labelled(cells, dim_term, dim_campus, rules), REPORT_KEYS, "year_term",
        semester_columns(rules), {"total_cohort": entrants, "gateway_me": sum_cell("completers")})


def gateway_report_by_institution(summary: DataFrame, dim_term: DataFrame,
                                  dim_campus: DataFrame,
                                  rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """The gateway report of every institution at once, keyed first by institution code.

    Each institution's rows equal the one-institution report for its code;
    one scan and one shuffle replace a report job per institution.
    """
    rows = labelled_categories(summary, dim_term, dim_campus, rules,
                               extra=["institution_code"])
    return pivot_measures(
        rows, ["institution_code", *REPORT_KEYS], "year_term", semester_columns(rules),
        {"total_cohort": count_cell, "gateway_me": sum_cell("gateway_me")})


def gateway_report_long(summary: DataFrame, dim_term: DataFrame, dim_campus: DataFrame,
                        rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """The gateway report with one row per group and semester."""
    rows = labelled_categories(summary, dim_term, dim_campus, rules)
    return (rows.groupBy(*REPORT_KEYS, "year_term")
            .agg(F.count(F.lit(1)).alias("total_cohort"),
                 F.sum("gateway_me").cast("bigint").alias("gateway_me")))


def gateway_report_all_semesters(summary: DataFrame, dim_term: DataFrame,
                                 dim_campus: DataFrame) -> DataFrame:
    """The gateway report with a column pair for every semester of the calendar.

    The semester list is read from the term dimension (a calendar, so its
    size does not grow with the facts) to fix the output columns.
    """
    labels = (term_fold_labels(dim_term).groupBy("year_term")
              .agg(F.min("new_term_key").alias("k")).orderBy("k", "year_term").collect())
    semesters = [r["year_term"] for r in labels if r["year_term"] is not None]
    every_year = CohortRules(report_years=(), report_year_ranges=((-(10 ** 9), 10 ** 9),),
                             report_semesters=tuple(semesters))
    rows = labelled_categories(summary, dim_term, dim_campus, every_year)
    return pivot_measures(
        rows, REPORT_KEYS, "year_term", semester_columns(every_year),
        {"total_cohort": count_cell, "gateway_me": sum_cell("gateway_me")})


def gateway_template_report(summary: DataFrame, dim_term: DataFrame, dim_campus: DataFrame,
                            rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Gateway completers per campus, full/part-time, age range and ethnicity."""
    calendar = lookup(report_calendar(dim_term, rules))
    rows = (summary.join(_entry_terms(dim_term), "first_inst_enroll_term_key")
            .select(R.fold_term_key(F.col("term"), F.col("first_inst_enroll_term_key"))
                    .alias("new_term_key"),
                    "campus_key",
                    F.when(F.col("full_time") == "Y", "F").otherwise("P").alias("ft_pt"),
                    "age_range", F.col("race").alias("ethnicity"),
                    R.gateway(F.col("college_math_complete"), F.col("college_english_complete"))
                    .alias("gateway_me"))
            .join(calendar, "new_term_key")
            .join(_active_campus_names(dim_campus), "campus_key"))
    return pivot_measures(
        rows, ["campus_name", "ft_pt", "age_range", "ethnicity"], "year_term",
        semester_columns(rules), {"": _completers_cell}, name=lambda v, m: v)


def _completers_cell(in_cell):
    """Gateway completers in a pivot cell; 0 when none."""
    return F.count_if(in_cell & (F.col("gateway_me") == 1))


# --------------------------------------------------------------------------
# Rates and profiles over the summary
# --------------------------------------------------------------------------

def _is_yes(column: str):
    return F.col(column) == "Y"


def _gateway_me():
    return R.gateway(F.col("college_math_complete"), F.col("college_english_complete"))


def gateway_status(summary: DataFrame) -> DataFrame:
    return summary.select(
        "hei_person_id", "institution_key", "campus_key", "first_inst_enroll_term_key",
        "college_math_complete", "college_english_complete", _gateway_me().alias("gateway_me"))


def _rate(num: str, den: str):
    return (F.col(num) / F.col(den)).cast("double")


def _labelled_summary(summary: DataFrame, dim_term: DataFrame) -> DataFrame:
    labels = lookup(term_fold_labels(dim_term).select(
        F.col("term_key").alias("first_inst_enroll_term_key"), "year_term"))
    return summary.join(labels, "first_inst_enroll_term_key")


def gateway_rate_by_campus_term(summary: DataFrame, dim_term: DataFrame,
                                dim_campus: DataFrame) -> DataFrame:
    rows = _labelled_summary(summary, dim_term).join(
        _active_campus_names(dim_campus), "campus_key")
    return (rows.groupBy("campus_name", "year_term")
            .agg(F.count(F.lit(1)).alias("entrants"),
                 F.count_if(_gateway_me() == 1).alias("completers"))
            .withColumn("gateway_rate", _rate("completers", "entrants")))


def gateway_trend_by_semester(summary: DataFrame, dim_term: DataFrame) -> DataFrame:
    return (_labelled_summary(summary, dim_term).groupBy("year_term")
            .agg(F.count(F.lit(1)).alias("entrants"),
                 F.count_if(_gateway_me() == 1).alias("completers"))
            .withColumn("gateway_rate", _rate("completers", "entrants")))


def gateway_rate_by_segment(summary: DataFrame, dim_term: DataFrame,
                            rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    calendar = lookup(report_calendar(dim_term, rules))
    rows = breakdown_age(summary, dim_term).join(calendar, "new_term_key")
    return (rows.groupBy("year_term", "first_time", "full_time", "pell_efc_eligible")
            .agg(F.count(F.lit(1)).alias("entrants"),
                 F.sum("gateway_me").cast("bigint").alias("completers"))
            .withColumn("gateway_rate", _rate("completers", "entrants")))


def dev_to_college_progression(summary: DataFrame) -> DataFrame:
    y = _is_yes
    return (summary.groupBy("institution_code", "academic_year")
            .agg(F.count_if(y("dev_math_taken")).alias("dev_math"),
                 F.count_if(y("dev_math_taken") & y("college_math_complete"))
                 .alias("dev_math_to_college"),
                 F.count_if(y("dev_english_taken")).alias("dev_english"),
                 F.count_if(y("dev_english_taken") & y("college_english_complete"))
                 .alias("dev_english_to_college")))


def summary_flag_counts(summary: DataFrame) -> DataFrame:
    y = _is_yes
    return (summary.groupBy("institution_code", "academic_year")
            .agg(F.count(F.lit(1)).alias("entrants"),
                 F.count_if(y("first_time")).alias("first_time_y"),
                 F.count_if(y("full_time")).alias("full_time_y"),
                 F.count_if(y("part_time")).alias("part_time_y"),
                 F.count_if(y("pell_efc_eligible")).alias("pell_y"),
                 F.count_if(F.col("pell_efc_eligible") == "D").alias("pell_d"),
                 F.count_if(y("college_math_complete")).alias("math_complete_y"),
                 F.count_if(y("college_english_complete")).alias("english_complete_y"),
                 F.count_if(_gateway_me() == 1).alias("gateway")))


def credit_momentum(summary: DataFrame, first_term_hours: int = 15,
                    first_year_hours: int = 30) -> DataFrame:
    """Entrants reaching credit-momentum thresholds, per institution and entry year.

    Counts summary rows with at least ``first_term_hours`` attempted in the
    first attended term, and at least ``first_year_hours`` attempted and
    completed over the first three attended terms (a missing term counts as
    0), and how many of the ``first_year_hours`` attempters completed both
    gateway courses. One aggregate over the stored summary.
    """
    def hours(kind: str):
        return sum(F.coalesce(F.col(f"{p}_sch_{kind}"), F.lit(0)) for p in ("ft", "st", "tt"))

    heavy = hours("att") >= first_year_hours
    return (summary.groupBy("institution_code", "academic_year")
            .agg(F.count(F.lit(1)).alias("entrants"),
                 F.count_if(F.coalesce(F.col("ft_sch_att"), F.lit(0)) >= first_term_hours)
                 .alias("first_term_attempted"),
                 F.count_if(heavy).alias("first_year_attempted"),
                 F.count_if(hours("cpl") >= first_year_hours).alias("first_year_completed"),
                 F.count_if(heavy & (_gateway_me() == 1)).alias("gateway_among_attempted")))


def age_range_profile(summary: DataFrame) -> DataFrame:
    return (summary.groupBy("institution_code", "academic_year", "age_range")
            .agg(F.count(F.lit(1)).alias("entrants"),
                 F.count_if(_gateway_me() == 1).alias("completers")))


def first_term_hours_quantiles(summary: DataFrame) -> DataFrame:
    """Median and 90th percentile of first-term hours attempted.

    Rows are counted per group and number of hours before they are ranked, so
    a task holds these counts alone, however many entrants a group has.
    """
    group = ["institution_code", "academic_year"]
    counts = (summary.where(F.col("ft_sch_att").isNotNull())
              .groupBy(*group, "ft_sch_att").agg(F.count(F.lit(1)).alias("n")))
    whole = Window.partitionBy(*group)
    ranked = counts.withColumns({"upto": F.sum("n").over(whole.orderBy("ft_sch_att")),
                                 "entrants": F.sum("n").over(whole)})

    def quantile(tenths: int):
        reached = F.col("upto") * 10 >= F.col("entrants") * tenths
        return F.min(F.when(reached, F.col("ft_sch_att"))).cast("double")

    return (ranked.groupBy(*group)
            .agg(F.sum("n").alias("entrants"), quantile(5).alias("median_ft_sch_att"),
                 quantile(9).alias("p90_ft_sch_att")))


def equity_gap_by_campus(detail: DataFrame) -> DataFrame:
    """Gateway completion of under-represented and other entrants per campus and year.

    Reads student-term detail rows (the summary drops ``under_rep``), reduced
    to one row per entrant, campus, entry term and flag combination.
    """
    entrants = detail.select(
        "hei_person_id", "institution_key", "campus_key", "first_inst_enroll_term_key",
        "under_rep", "college_math_complete", "college_english_complete", "academic_year",
        "campus_code").distinct()
    return (entrants.groupBy("campus_code", "academic_year", "under_rep")
            .agg(F.count(F.lit(1)).alias("entrants"),
                 F.count_if(_gateway_me() == 1).alias("completers"))
            .withColumn("gateway_rate", _rate("completers", "entrants")))


def gateway_counts(summary: DataFrame) -> DataFrame:
    """Entrants, gateway completers and their rate per institution and entry year."""
    return (summary.groupBy("institution_code", "academic_year")
            .agg(F.count(F.lit(1)).alias("entrants"),
                 F.count_if(_gateway_me() == 1).alias("completers"))
            .withColumn("gateway_rate", _rate("completers", "entrants")))


def adjusted_gateway_rates(summary: DataFrame) -> DataFrame:
    """Gateway completers per institution and year beside the number expected.

    An entrant is expected to complete as often as similar entrants of all
    institutions: same entry year, first-time, full-time, age range and
    reported Pell status. Rows are counted per institution and such group
    before the groups are compared, so the window sees only those counts.
    """
    similar = ["academic_year", "first_time", "full_time", "age_range", "pell"]
    counts = (summary.withColumn("pell", R.pell_reported(F.col("pell_efc_eligible")))
              .groupBy("institution_code", *similar)
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(_gateway_me() == 1).alias("done")))
    everywhere = Window.partitionBy(*similar)
    share = F.sum("done").over(everywhere) / F.sum("n").over(everywhere)
    return (counts.withColumn("expected", F.col("n") * share)
            .groupBy("institution_code", "academic_year")
            .agg(F.sum("n").alias("entrants"), F.sum("done").alias("completers"),
                 F.sum("expected").alias("expected_completers"))
            .withColumn("completion_ratio", F.when(
                F.col("expected_completers") != 0,
                F.col("completers") / F.col("expected_completers"))))


def gateway_public_release(summary: DataFrame, dim_term: DataFrame, dim_campus: DataFrame,
                           rules: CohortRules = DEFAULT_RULES, smallest: int = 10) -> DataFrame:
    """Gateway results per campus, semester and category, with small groups masked.

    Where a breakdown has a group of fewer than ``smallest`` entrants, groups
    are masked from the smallest up until no small one shows, at least two are
    masked and together they hold ``smallest`` entrants, so that none can be
    worked out from the breakdown's total.
    """
    rows = stack_categories(
        report_rows(summary, dim_term), ["new_term_key", "campus_key", "gateway_me"],
        [(F.col("race"), 1), (R.age_group(F.col("age")), 2),
         (F.when(F.col("appalachian") == "Y", "Appalachian").otherwise("Other"), 3)])
    breakdown = ["campus_name", "year_term", "ctgy_code"]
    groups = (rows.join(lookup(report_calendar(dim_term, rules)), "new_term_key")
              .join(_active_campus_names(dim_campus).distinct(), "campus_key")
              .groupBy(*breakdown, "ctgy")
              .agg(F.count(F.lit(1)).alias("total_cohort"),
                   F.sum("gateway_me").cast("bigint").alias("gateway_me")))
    whole = Window.partitionBy(*breakdown)
    upwards = whole.orderBy("total_cohort", F.col("ctgy").asc_nulls_last())
    smaller = upwards.rowsBetween(Window.unboundedPreceding, -1)
    masked = ((F.min("total_cohort").over(whole) < smallest)
              & ((F.col("total_cohort") < smallest) | (F.row_number().over(upwards) <= 2)
                 | (F.sum("total_cohort").over(smaller) < smallest)))
    return groups.withColumn("masked", masked).select(
        *breakdown, "ctgy",
        *[F.when(~F.col("masked"), F.col(c)).alias(c) for c in ("total_cohort", "gateway_me")],
        "masked")
