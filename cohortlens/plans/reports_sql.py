"""Plain SQL statement of the folded term labels, to check the Spark plan."""

TERM_FOLD_LABELS_SQL = """
SELECT term_key, term,
       CAST(CASE WHEN term IN ('SM', 'WI') THEN term_key + 1 ELSE term_key END AS INTEGER)
           AS new_term_key,
       CASE term WHEN 'SM' THEN 'AU' WHEN 'WI' THEN 'SP' ELSE term END
           || '-' || CAST(calendar_year AS VARCHAR) AS year_term
FROM dim_term
"""
