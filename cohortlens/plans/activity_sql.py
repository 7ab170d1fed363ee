"""Plain SQL statements of the activity results, for checking the Spark plans.

DuckDB over the inputs registered as views under their own names; joins
are written on raw rows (no pre-aggregation), unlike the Spark plans.
"""

PERSON_EQUITY_FLAGS_SQL = """
SELECT person_key, begin_term_key, end_term_key, race, county_of_residency,
       CASE WHEN race IN ('HS', 'BL', 'HP', 'AI', 'MR') THEN 'Y' ELSE 'N' END AS under_rep,
       CASE WHEN county_of_residency IN (
            '01', '04', '05', '07', '08', '10', '13', '15', '16', '27', '30', '34',
            '36', '37', '38', '40', '41', '44', '50', '53', '56', '58', '60', '61',
            '64', '66', '71', '73', '78', '79', '82', '84') THEN 'Y' ELSE 'N' END AS appalachian
FROM dim_person
"""

ENTRANT_AGE_BANDS_SQL = """
WITH aged AS (
    SELECT f.person_key, f.institution_key, f.first_inst_enroll_term_key,
           CASE WHEN f.first_inst_enroll_term_key = f.first_known_enroll_term_key
                THEN 'Y' ELSE 'N' END AS first_time,
           t.academic_year, p.birth_yr,
           CAST(CASE WHEN p.birth_yr = 0 THEN 19 ELSE t.academic_year - p.birth_yr END
                AS INTEGER) AS age
    FROM mv_first_enroll f
    JOIN dim_person p ON p.person_key = f.person_key
     AND f.first_inst_enroll_term_key BETWEEN p.begin_term_key AND p.end_term_key
    JOIN dim_term t ON t.term_key = f.first_inst_enroll_term_key
)
SELECT *,
       CASE WHEN age BETWEEN 0 AND 19 THEN '19 and under' WHEN age BETWEEN 20 AND 24
            THEN '20 to 24' WHEN age >= 25 THEN '>= 25' ELSE 'NA' END AS age_range,
       CASE WHEN age < 25 THEN 'Under 25' ELSE 'Over 25' END AS age_group
FROM aged
"""

FIRST_YEAR_COURSES_SQL = """
SELECT f.person_key, f.institution_key, f.first_inst_enroll_term_key, c.term_key,
       c.course_key, c.credit_hours, c.course_completion_flag
FROM mv_first_enroll f
JOIN fact_course_enrollments c ON c.person_key = f.person_key
 AND c.term_key >= f.first_inst_enroll_term_key AND c.term_key < f.first_inst_enroll_term_key + 10
"""

COURSES_AFTER_ENTRY_SQL = """
SELECT f.person_key, f.institution_key, f.first_inst_enroll_term_key,
       CAST(COUNT(c.person_key) AS BIGINT) AS course_rows,
       CAST(SUM(c.credit_hours) AS DECIMAL(15, 2)) AS hours
FROM mv_first_enroll f
LEFT JOIN fact_course_enrollments c
  ON c.person_key = f.person_key AND c.term_key >= f.first_inst_enroll_term_key
GROUP BY f.person_key, f.institution_key, f.first_inst_enroll_term_key,
         f.first_known_enroll_term_key, f.admission_area_code
"""

COURSE_SUBJECT_AT_TERM_SQL = """
SELECT c.person_key, c.term_key, c.course_key, d.ipeds_cip_key, s.subsidy_subject_field_desc,
       c.credit_hours
FROM fact_course_enrollments c
JOIN dim_course d ON d.course_key = c.course_key AND d.term_key = c.term_key
JOIN dim_ipeds_cip s ON s.ipeds_cip_key = d.ipeds_cip_key
 AND c.term_key BETWEEN s.begin_term_key AND s.end_term_key
"""

SUBJECT_TERM_LOAD_SQL = """
SELECT s.subsidy_subject_field_desc, c.term_key, CAST(COUNT(*) AS BIGINT) AS course_rows,
       CAST(SUM(c.credit_hours) AS DECIMAL(15, 2)) AS credit_hours
FROM fact_course_enrollments c
JOIN dim_course d ON d.course_key = c.course_key AND d.term_key = c.term_key
JOIN dim_ipeds_cip s ON s.ipeds_cip_key = d.ipeds_cip_key
 AND c.term_key BETWEEN s.begin_term_key AND s.end_term_key
GROUP BY s.subsidy_subject_field_desc, c.term_key
"""

ACTIVE_CAMPUS_ENROLLMENTS_SQL = """
SELECT e.person_key, e.term_key, e.institution_key, i.institution_code, e.campus_key,
       cp.campus_code, cp.campus_name
FROM fact_enrollments e
JOIN dim_campus cp ON cp.campus_key = e.campus_key AND cp.active_flag = 'A'
JOIN dim_institution i ON i.institution_key = e.institution_key AND i.active_flag = 'A'
"""

COURSE_HOURS_COMPLETE_SQL = """
SELECT person_key, term_key, course_key, credit_hours, course_completion_flag,
       CAST(CASE WHEN course_completion_flag = 'Y' THEN credit_hours ELSE 0 END
            AS DECIMAL(5, 2)) AS hours_complete
FROM fact_course_enrollments
"""

COURSE_COMPLETION_RATES_SQL = """
SELECT c.course_key, t.academic_year, CAST(COUNT(*) AS BIGINT) AS attempts,
       CAST(COUNT(*) FILTER (WHERE c.course_completion_flag = 'Y') AS BIGINT) AS completions,
       CAST(COUNT(*) FILTER (WHERE c.course_completion_flag = 'Y') AS DOUBLE) / COUNT(*)
           AS completion_rate
FROM fact_course_enrollments c JOIN dim_term t ON t.term_key = c.term_key
GROUP BY c.course_key, t.academic_year
"""

TERM_HEADCOUNT_SQL = """
SELECT campus_key, term_key, CAST(COUNT(DISTINCT person_key) AS BIGINT) AS students,
       CAST(COUNT(*) AS BIGINT) AS enrollment_rows
FROM fact_enrollments GROUP BY campus_key, term_key
"""

TRANSFER_FLOWS_SQL = """
SELECT a.institution_key AS from_institution_key, b.institution_key AS to_institution_key,
       CAST(COUNT(DISTINCT a.person_key) AS BIGINT) AS persons
FROM mv_first_enroll a
JOIN mv_first_enroll b ON b.person_key = a.person_key
 AND b.institution_key <> a.institution_key
 AND a.first_inst_enroll_term_key < b.first_inst_enroll_term_key
GROUP BY a.institution_key, b.institution_key
"""

FIRST_YEAR_PERSISTENCE_SQL = """
SELECT f.institution_key, f.first_inst_enroll_term_key, CAST(COUNT(*) AS BIGINT) AS entrants,
       CAST(COUNT(*) FILTER (WHERE EXISTS (
            SELECT 1 FROM fact_enrollments e
            WHERE e.person_key = f.person_key AND e.institution_key = f.institution_key
              AND e.term_key > f.first_inst_enroll_term_key
              AND e.term_key < f.first_inst_enroll_term_key + 10)) AS BIGINT) AS persisted,
       CAST(COUNT(*) FILTER (WHERE EXISTS (
            SELECT 1 FROM fact_enrollments e
            WHERE e.person_key = f.person_key AND e.institution_key = f.institution_key
              AND e.term_key > f.first_inst_enroll_term_key
              AND e.term_key < f.first_inst_enroll_term_key + 10)) AS DOUBLE) / COUNT(*)
           AS persistence_rate
FROM mv_first_enroll f
GROUP BY f.institution_key, f.first_inst_enroll_term_key
"""

TOP_COURSES_BY_YEAR_SQL = """
WITH counted AS (
    SELECT t.academic_year, c.course_key, CAST(COUNT(*) AS BIGINT) AS course_rows
    FROM fact_course_enrollments c JOIN dim_term t ON t.term_key = c.term_key
    GROUP BY t.academic_year, c.course_key
),
ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY academic_year
                                      ORDER BY course_rows DESC, course_key) AS INTEGER)
                  AS course_rank
    FROM counted
)
SELECT academic_year, course_rank, course_key, course_rows FROM ranked WHERE course_rank <= 10
"""

REPEATED_COURSE_ATTEMPTS_SQL = """
SELECT person_key, course_key, CAST(COUNT(DISTINCT term_key) AS BIGINT) AS terms,
       CAST(COUNT(*) AS BIGINT) AS attempts, MIN(term_key) AS first_term_key,
       MAX(term_key) AS last_term_key
FROM fact_course_enrollments
GROUP BY person_key, course_key HAVING COUNT(DISTINCT term_key) >= 2
"""

FIRST_ENROLL_REBUILD_SQL = """
SELECT person_key, institution_key, MIN(term_key) AS first_inst_enroll_term_key,
       MIN(MIN(term_key)) OVER (PARTITION BY person_key) AS first_known_enroll_term_key
FROM fact_enrollments GROUP BY person_key, institution_key
"""

# Eligible entrants per campus and entry term, and how many of them are
# enrolled at the same institution 1 to 6 calendar terms after entry.
