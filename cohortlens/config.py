"""Settings of the cohort rules.

Every constant that decides who enters a cohort, how a student is
classified or which semesters a report shows lives here, frozen, so that a
job can be re-run with another policy by passing a modified copy
(``dataclasses.replace(DEFAULT_RULES, window_width=20)``).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CohortRules:
    # Institutions whose entrants skip the academic-intention test.
    exempt_institution_codes: tuple[str, ...] = ("BGSU", "CINC", "KENT", "MIAM")
    # Intention codes that admit an entrant at any other institution; None admits all.
    eligible_intentions: tuple[str, ...] | None = ("04", "05", "06", "07", "08")
    # Earliest entry term key taken into a cohort.
    min_entry_term_key: int = 2101
    # Follow-up window: course terms in [entry, entry + window_width).
    window_width: int = 10
    # Undergraduate admission area, required on first enrollment and enrollment.
    admission_area_code: str = "UND"
    # Special status a cohort enrollment must carry.
    special_status: str = "N"
    # Student rank that excludes an enrollment (a NULL rank also excludes it).
    excluded_rank_code: str = "NU"
    # Age assumed when the birth year is recorded as 0.
    unknown_birth_year_age: int = 19
    # Race codes counted as under-represented.
    under_represented_races: tuple[str, ...] = ("HS", "BL", "HP", "AI", "MR")
    # County-of-residency codes in the Appalachian region, compared as text.
    appalachian_counties: tuple[str, ...] = (
        "01", "04", "05", "07", "08", "10", "13", "15", "16", "27", "30",
        "34", "36", "37", "38", "40", "41", "44", "50", "53", "56", "58",
        "60", "61", "64", "66", "71", "73", "78", "79", "82", "84",
    )
    # Credit hours in a term that make a student full-time.
    full_time_hours: int = 12
    # Subject descriptions that count as math, and as English (exact text).
    math_subjects: tuple[str, ...] = ("Math", "Mathematics and Statistics")
    english_subjects: tuple[str, ...] = ("English",)
    # Subsidy level of developmental (pre-college) courses.
    developmental_level: str = "V"
    # Pell vote weights for an entry row flagged Y and N; anything else adds 0.
    pell_yes_weight: int = 3
    pell_no_weight: int = -1
    # Academic years shown in the gateway report, as single years and ranges.
    report_years: tuple[int, ...] = (2010,)
    report_year_ranges: tuple[tuple[int, int], ...] = ((2015, 2021),)
    # Semester labels of the gateway report columns, in column order.
    report_semesters: tuple[str, ...] = (
        "AU-2009", "SP-2010", "AU-2014", "SP-2015", "AU-2015", "SP-2016",
        "AU-2016", "SP-2017", "AU-2017", "SP-2018", "AU-2018", "SP-2019",
        "AU-2019", "SP-2020", "AU-2020", "SP-2021",
    )


DEFAULT_RULES = CohortRules()
