"""Plain SQL statements of the input checks, for checking the Spark plans."""

from cohortlens.sources.schemas import JOIN_KEYS, TABLE_NAMES


def _table_counts(name: str) -> str:
    missing = " OR ".join(f"{k} IS NULL" for k in JOIN_KEYS[name])
    return (f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,\n"
            f"       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name}))"
            f" AS BIGINT) AS repeated_rows,\n"
            f"       CAST(COUNT(*) FILTER (WHERE {missing}) AS BIGINT) AS null_key_rows\n"
            f"FROM {name}")


INPUT_QUALITY_COUNTS_SQL = "\nUNION ALL\n".join(_table_counts(n) for n in TABLE_NAMES)

UNMATCHED_COURSE_ROWS_SQL = """
SELECT c.*,
       CASE WHEN NOT EXISTS (SELECT 1 FROM dim_course d
                             WHERE d.course_key = c.course_key AND d.term_key = c.term_key)
            THEN 'no_offering' ELSE 'no_subject' END AS reason
FROM fact_course_enrollments c
WHERE NOT EXISTS (
    SELECT 1 FROM dim_course d JOIN dim_ipeds_cip s ON s.ipeds_cip_key = d.ipeds_cip_key
    WHERE d.course_key = c.course_key AND d.term_key = c.term_key
      AND c.term_key BETWEEN s.begin_term_key AND s.end_term_key)
"""

COURSE_ROWS_DEDUP_SQL = "SELECT DISTINCT * FROM fact_course_enrollments"

LATE_LOADED_ROWS_SQL = """
WITH aged AS (
    SELECT c.term_key,
           CAST(date_diff('day', t.term_end_date,
                          CAST(timezone('UTC', c.loaded_at) AS DATE)) AS INTEGER) AS days_late
    FROM fact_course_enrollments c JOIN dim_term t ON t.term_key = c.term_key
)
SELECT term_key, CAST(COUNT(*) AS BIGINT) AS late_rows, MAX(days_late) AS max_days_late
FROM aged WHERE days_late > 30 GROUP BY term_key
"""

_VERSION_CHECK = """
ordered AS (
    SELECT *, LAG(end_term_key) OVER w AS prev_end, ROW_NUMBER() OVER w AS pos
    FROM versions
    WINDOW w AS (PARTITION BY {key} ORDER BY begin_term_key NULLS LAST, end_term_key NULLS LAST)
),
marks AS (
    SELECT {key},
           CASE WHEN pos > 1 AND begin_term_key <= prev_end THEN 1 ELSE 0 END AS overlap,
           CASE WHEN pos > 1 AND EXISTS (SELECT 1 FROM dim_term t
                                          WHERE t.term_key > prev_end
                                            AND t.term_key < begin_term_key)
                THEN 1 ELSE 0 END AS gap,
           CASE WHEN end_term_key IS NULL THEN 1 ELSE 0 END AS null_end
    FROM ordered
),
anomalies AS (
    SELECT {key}, CAST(SUM(overlap) AS BIGINT) AS overlaps, CAST(SUM(gap) AS BIGINT) AS gaps,
           CAST(SUM(null_end) AS BIGINT) AS null_ends
    FROM marks GROUP BY {key}
)
"""

PERSON_VERSION_ANOMALIES_SQL = """
WITH versions AS (SELECT DISTINCT * FROM dim_person),
repeats AS (
    SELECT person_key, CAST(COUNT(*) - COUNT(DISTINCT (person_key, hei_person_id,
           begin_term_key, end_term_key, academic_intention_code, birth_yr, race,
           county_of_residency, gender_code)) AS BIGINT) AS repeated_rows
    FROM dim_person GROUP BY person_key
),
""" + _VERSION_CHECK.format(key="person_key") + """
SELECT r.person_key, r.repeated_rows, a.overlaps, a.gaps, a.null_ends
FROM repeats r JOIN anomalies a USING (person_key)
WHERE r.repeated_rows > 0 OR a.overlaps > 0 OR a.gaps > 0 OR a.null_ends > 0
"""

SUBJECT_VERSION_ANOMALIES_SQL = """
WITH versions AS (SELECT DISTINCT * FROM dim_ipeds_cip),
""" + _VERSION_CHECK.format(key="ipeds_cip_key") + """
SELECT * FROM anomalies a WHERE a.overlaps > 0 OR a.gaps > 0 OR a.null_ends > 0
"""

CAMPUS_ACTIVE_ROW_CHECK_SQL = """
SELECT campus_key, CAST(COUNT(*) FILTER (WHERE active_flag = 'A') AS BIGINT) AS active_rows,
       CAST(COUNT(*) AS BIGINT) AS all_rows
FROM dim_campus GROUP BY campus_key
HAVING COUNT(*) FILTER (WHERE active_flag = 'A') <> 1
"""

INSTITUTION_ACTIVE_ROW_CHECK_SQL = """
SELECT institution_key,
       CAST(COUNT(*) FILTER (WHERE active_flag = 'A') AS BIGINT) AS active_rows,
       CAST(COUNT(*) AS BIGINT) AS all_rows
FROM dim_institution GROUP BY institution_key
HAVING COUNT(*) FILTER (WHERE active_flag = 'A') <> 1
"""

CAMPUS_NAME_COLLISIONS_SQL = """
SELECT campus_name, CAST(COUNT(DISTINCT campus_key) AS BIGINT) AS campus_keys
FROM dim_campus WHERE active_flag = 'A'
GROUP BY campus_name HAVING COUNT(DISTINCT campus_key) > 1
"""

SHARED_PERSON_IDS_SQL = """
SELECT hei_person_id, CAST(COUNT(DISTINCT person_key) AS BIGINT) AS person_keys
FROM dim_person GROUP BY hei_person_id HAVING COUNT(DISTINCT person_key) > 1
"""
