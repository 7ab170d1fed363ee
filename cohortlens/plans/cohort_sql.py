"""Plain SQL statements of the exempt institutions and the cohort funnel, to check the Spark plans."""

EXEMPT_INSTITUTIONS_SQL = """
SELECT DISTINCT institution_key FROM dim_institution
WHERE institution_code IN ('BGSU', 'CINC', 'KENT', 'MIAM')
"""

COHORT_FUNNEL_SQL = """
WITH exempt AS (
    SELECT DISTINCT institution_key FROM dim_institution
    WHERE institution_code IN ('BGSU', 'CINC', 'KENT', 'MIAM')
),
firsts AS (
    SELECT person_key, institution_key AS fe_inst, first_inst_enroll_term_key AS t,
           admission_area_code
    FROM mv_first_enroll WHERE first_inst_enroll_term_key >= 2101
),
undergrad AS (SELECT * FROM firsts WHERE admission_area_code = 'UND'),
enrolled AS (
    SELECT u.person_key, u.fe_inst, u.t, e.institution_key, e.campus_key
    FROM undergrad u
    JOIN fact_enrollments e ON e.person_key = u.person_key AND e.term_key = u.t
    WHERE e.admission_area_code = 'UND' AND e.special_status = 'N'
      AND e.student_rank_code <> 'NU'
),
on_record AS (
    SELECT n.*, p.academic_intention_code
    FROM enrolled n
    JOIN dim_person p ON p.person_key = n.person_key AND n.t BETWEEN p.begin_term_key AND p.end_term_key
),
eligible AS (
    SELECT * FROM on_record
    WHERE academic_intention_code IN ('04', '05', '06', '07', '08')
       OR institution_key IN (SELECT institution_key FROM exempt)
),
with_course AS (
    SELECT * FROM eligible g
    WHERE EXISTS (
        SELECT 1 FROM fact_course_enrollments c
        JOIN dim_course d ON d.course_key = c.course_key AND d.term_key = c.term_key
        JOIN dim_ipeds_cip s
          ON s.ipeds_cip_key = d.ipeds_cip_key AND c.term_key BETWEEN s.begin_term_key AND s.end_term_key
        WHERE c.person_key = g.person_key AND c.term_key >= g.t AND c.term_key < g.t + 10)
),
reported AS (
    SELECT * FROM with_course w
    WHERE EXISTS (SELECT 1 FROM dim_institution i
                  WHERE i.institution_key = w.institution_key AND i.active_flag = 'A')
      AND EXISTS (SELECT 1 FROM dim_campus k
                  WHERE k.campus_key = w.campus_key AND k.active_flag = 'A')
),
stages AS (
    SELECT DISTINCT person_key, fe_inst, t, 'first_enrollments' AS stage FROM firsts
    UNION ALL SELECT DISTINCT person_key, fe_inst, t, 'undergraduate' FROM undergrad
    UNION ALL SELECT DISTINCT person_key, fe_inst, t, 'enrolled_at_entry' FROM enrolled
    UNION ALL SELECT DISTINCT person_key, fe_inst, t, 'person_on_record' FROM on_record
    UNION ALL SELECT DISTINCT person_key, fe_inst, t, 'eligible' FROM eligible
    UNION ALL SELECT DISTINCT person_key, fe_inst, t, 'with_first_year_course' FROM with_course
    UNION ALL SELECT DISTINCT person_key, fe_inst, t, 'reported' FROM reported
)
SELECT s.fe_inst AS institution_key, d.academic_year,
       CAST(COUNT(*) FILTER (WHERE stage = 'first_enrollments') AS BIGINT) AS first_enrollments,
       CAST(COUNT(*) FILTER (WHERE stage = 'undergraduate') AS BIGINT) AS undergraduate,
       CAST(COUNT(*) FILTER (WHERE stage = 'enrolled_at_entry') AS BIGINT) AS enrolled_at_entry,
       CAST(COUNT(*) FILTER (WHERE stage = 'person_on_record') AS BIGINT) AS person_on_record,
       CAST(COUNT(*) FILTER (WHERE stage = 'eligible') AS BIGINT) AS eligible,
       CAST(COUNT(*) FILTER (WHERE stage = 'with_first_year_course') AS BIGINT)
           AS with_first_year_course,
       CAST(COUNT(*) FILTER (WHERE stage = 'reported') AS BIGINT) AS reported
FROM stages s LEFT JOIN dim_term d ON d.term_key = s.t
GROUP BY s.fe_inst, d.academic_year
"""
