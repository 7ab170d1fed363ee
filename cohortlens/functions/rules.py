"""Classification rules as native column expressions.

Each rule takes Columns (and the rule settings) and returns a Column, so it
runs inside whole-stage code generation on whatever table it is applied to.
Comparisons follow SQL three-valued logic on purpose: a NULL test falls
through to the ``otherwise`` branch, which is how the rules treat unknown
codes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_RULES, CohortRules

HOURS_TYPE = "decimal(5,2)"


def hours_complete(flag: Column, hours: Column) -> Column:
    """Credit hours earned: the hours when the completion flag is 'Y', else 0."""
    return F.when(flag == "Y", hours).otherwise(F.lit(0).cast(HOURS_TYPE)).cast(HOURS_TYPE)


def first_time(first_inst_term: Column, first_known_term: Column) -> Column:
    """'Y' when the first term at the institution is the first term known anywhere."""
    return F.when(first_inst_term == first_known_term, "Y").otherwise("N")


def age_at_entry(academic_year: Column, birth_yr: Column,
                 rules: CohortRules = DEFAULT_RULES) -> Column:
    """Academic year of entry minus birth year; a birth year of 0 means unknown."""
    return (F.when(birth_yr == 0, F.lit(rules.unknown_birth_year_age))
            .otherwise(academic_year - birth_yr).cast("int"))


def under_represented(race: Column, rules: CohortRules = DEFAULT_RULES) -> Column:
    return F.when(race.isin(*rules.under_represented_races), "Y").otherwise("N")


def appalachian(county: Column, rules: CohortRules = DEFAULT_RULES) -> Column:
    return F.when(county.isin(*rules.appalachian_counties), "Y").otherwise("N")


def age_range(age: Column) -> Column:
    return (F.when(age.between(0, 19), "19 and under")
            .when(age.between(20, 24), "20 to 24")
            .when(age >= 25, ">= 25")
            .otherwise("NA"))


def age_group(age: Column) -> Column:
    """Report age category; an unknown age falls into 'Over 25'."""
    return F.when(age < 25, "Under 25").otherwise("Over 25")


def pell_vote(flag: Column, rules: CohortRules = DEFAULT_RULES) -> Column:
    """Weight one row adds to the Pell score of its student."""
    return (F.when(flag == "Y", F.lit(rules.pell_yes_weight))
            .when(flag == "N", F.lit(rules.pell_no_weight))
            .otherwise(F.lit(0)))


def pell_status(score: Column) -> Column:
    """'Y' for a positive vote, 'N' for a negative one, 'D' (undetermined) otherwise."""
    return F.when(score > 0, "Y").when(score < 0, "N").otherwise("D")


def pell_reported(status: Column) -> Column:
    """Reports show an undetermined Pell status as 'N'."""
    return F.when(status == "D", "N").otherwise(status)


def full_time(entry_term: Column, first_term_hours: Column, second_term_hours: Column,
              rules: CohortRules = DEFAULT_RULES) -> Column:
    """Full-time on first-term hours, or second-term hours for a summer entrant."""
    h1 = F.coalesce(first_term_hours, F.lit(0))
    h2 = F.coalesce(second_term_hours, F.lit(0))
    return (F.when(h1 >= rules.full_time_hours, "Y")
            .when((entry_term == "SM") & (h2 >= rules.full_time_hours), "Y")
            .otherwise("N"))


def part_time(entry_term: Column, first_term_hours: Column, second_term_hours: Column,
              rules: CohortRules = DEFAULT_RULES) -> Column:
    """Part-time test; not the complement of ``full_time`` for summer entrants."""
    h1 = F.coalesce(first_term_hours, F.lit(0))
    h2 = F.coalesce(second_term_hours, F.lit(0))
    return (F.when((entry_term != "SM") & (h1 < rules.full_time_hours), "Y")
            .when((entry_term == "SM") & (h2 < rules.full_time_hours), "Y")
            .otherwise("N"))


def yes_if_positive(count: Column) -> Column:
    return F.when(count > 0, "Y").otherwise("N")


def yes_if_any_positive(*counts: Column) -> Column:
    cond = None
    for c in counts:
        cond = (c > 0) if cond is None else (cond | (c > 0))
    return F.when(cond, "Y").otherwise("N")


def fold_term_key(term: Column, term_key: Column) -> Column:
    """Summer reports with the autumn after it and winter with the spring."""
    return F.when(term.isin("SM", "WI"), term_key + 1).otherwise(term_key).cast("int")


def semester_label(term: Column, calendar_year: Column) -> Column:
    """Reporting label such as 'AU-2015' for the semester a term folds onto."""
    season = F.when(term == "SM", "AU").when(term == "WI", "SP").otherwise(term)
    return F.concat(season, F.lit("-"), calendar_year.cast("string"))


def gateway(math_complete: Column, english_complete: Column) -> Column:
    """1 when both college-level math and English were completed, else 0."""
    return F.when((math_complete == "Y") & (english_complete == "Y"), 1).otherwise(0)


def is_college(level: Column, rules: CohortRules = DEFAULT_RULES) -> Column:
    """College-level course: a known subsidy level other than developmental."""
    return level != rules.developmental_level


def is_developmental(level: Column, rules: CohortRules = DEFAULT_RULES) -> Column:
    return level == rules.developmental_level


def is_math(subject: Column, rules: CohortRules = DEFAULT_RULES) -> Column:
    return subject.isin(*rules.math_subjects)


def is_english(subject: Column, rules: CohortRules = DEFAULT_RULES) -> Column:
    return subject.isin(*rules.english_subjects)


def column_label(semester: str) -> str:
    """Column-safe form of a semester label: 'AU-2009' becomes 'AU_2009'."""
    return semester.replace("-", "_")
