"""Plain SQL stating what the streaming jobs hold once their input is drained.

The summary stream and the report stream end equal to the batch student
summary and gateway report, whose statements live beside those plans; the
deduplicating stream ends equal to the distinct course rows. Only the
running term hours have a statement of their own.
"""

# Course rows, hours attempted and hours completed per person and term;
# completed hours with nothing to add read 0, attempted hours stay NULL.
TERM_HOURS_STREAM_SQL = """
SELECT person_key, term_key,
       CAST(COUNT(*) AS BIGINT) AS course_rows,
       CAST(SUM(credit_hours) AS DECIMAL(15,2)) AS hours_attempted,
       CAST(COALESCE(SUM(CASE WHEN course_completion_flag = 'Y' THEN credit_hours END), 0)
            AS DECIMAL(15,2)) AS hours_completed
FROM fact_course_enrollments
GROUP BY person_key, term_key
"""
