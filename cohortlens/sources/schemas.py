"""Declared schemas of the nine warehouse inputs.

Jobs never infer types: each input is checked against the schema below when
it is opened, so a renamed column or a changed type fails at read time
instead of silently producing NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_INT = T.IntegerType()
_LONG = T.LongType()
_STR = T.StringType()
_DATE = T.DateType()
_TS = T.TimestampType()
_HOURS = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "dim_term": _schema(
        ("term_key", _INT), ("term", _STR), ("academic_year", _INT),
        ("calendar_year", _INT), ("term_desc", _STR),
        ("term_begin_date", _DATE), ("term_end_date", _DATE),
    ),
    "dim_institution": _schema(
        ("institution_key", _LONG), ("institution_code", _STR),
        ("institution_name", _STR), ("sector", _STR), ("active_flag", _STR),
        ("effective_date", _DATE),
    ),
    "dim_campus": _schema(
        ("campus_key", _LONG), ("campus_code", _STR), ("campus_name", _STR),
        ("institution_key", _LONG), ("county_code", _STR), ("active_flag", _STR),
    ),
    "dim_ipeds_cip": _schema(
        ("ipeds_cip_key", _LONG), ("cip_code", _STR), ("begin_term_key", _INT),
        ("end_term_key", _INT), ("subsidy_subject_field_desc", _STR),
    ),
    "dim_course": _schema(
        ("course_key", _LONG), ("term_key", _INT), ("ipeds_cip_key", _LONG),
        ("subject_code", _STR), ("course_number", _STR), ("course_title", _STR),
    ),
    "dim_person": _schema(
        ("person_key", _LONG), ("hei_person_id", _STR), ("begin_term_key", _INT),
        ("end_term_key", _INT), ("academic_intention_code", _STR),
        ("birth_yr", _INT), ("race", _STR), ("county_of_residency", _STR),
        ("gender_code", _STR),
    ),
    "mv_first_enroll": _schema(
        ("person_key", _LONG), ("institution_key", _LONG),
        ("first_inst_enroll_term_key", _INT), ("first_known_enroll_term_key", _INT),
        ("admission_area_code", _STR),
    ),
    "fact_enrollments": _schema(
        ("person_key", _LONG), ("term_key", _INT), ("institution_key", _LONG),
        ("campus_key", _LONG), ("pell_efc_elig_flag", _STR),
        ("admission_area_code", _STR), ("special_status", _STR),
        ("student_rank_code", _STR), ("enrolled_hours", _HOURS), ("loaded_at", _TS),
    ),
    "fact_course_enrollments": _schema(
        ("person_key", _LONG), ("term_key", _INT), ("course_key", _LONG),
        ("section_code", _STR), ("subsidy_level_code", _STR),
        ("credit_hours", _HOURS), ("course_completion_flag", _STR),
        ("grade_code", _STR), ("loaded_at", _TS),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Join keys of each input; a NULL in any of them keeps the row out of joins.
JOIN_KEYS: dict[str, tuple[str, ...]] = {
    "dim_term": ("term_key",),
    "dim_institution": ("institution_key",),
    "dim_campus": ("campus_key",),
    "dim_ipeds_cip": ("ipeds_cip_key", "begin_term_key", "end_term_key"),
    "dim_course": ("course_key", "term_key", "ipeds_cip_key"),
    "dim_person": ("person_key", "begin_term_key", "end_term_key"),
    "mv_first_enroll": ("person_key", "institution_key"),
    "fact_enrollments": ("person_key", "term_key", "institution_key", "campus_key"),
    "fact_course_enrollments": ("person_key", "term_key", "course_key"),
}
