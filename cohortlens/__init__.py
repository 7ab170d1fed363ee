"""Cohort analytics on Spark: entry cohorts, student roll-ups and gateway reports."""

from cohortlens.config import DEFAULT_RULES, CohortRules

__all__ = ["CohortRules", "DEFAULT_RULES"]
