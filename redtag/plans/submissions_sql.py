"""DuckDB SQL for the expected results of the submission jobs."""

from redtag.plans.reconciliation_sql import matching_ctes
from redtag.plans.shared_sql import COLOURS, expand_template, finite_or_null, scored_sql
from redtag.schema import PROBABILITIES

SUBMISSION_VIOLATIONS_SQL = f"""
WITH {matching_ctes()},
per_file AS (
    SELECT upload_id, count(*) AS n,
           count(*) - count(*) FILTER (predicted_triage IN ('RED', 'YELLOW', 'GREEN', 'BLACK')) AS label,
           {expand_template('count(*) - count(*) FILTER (@_probability BETWEEN 0 AND 1) AS @_range', COLOURS)},
           count(*) FILTER (
               round(abs({expand_template(f"coalesce({finite_or_null('@')}, 0)", PROBABILITIES, ' + ')} - 1), 9) >= 0.01) AS sum
    FROM prediction_rows GROUP BY ALL),
counted AS (
    SELECT * EXCLUDE (n), abs(n - (SELECT count(*) FROM truth t WHERE t.upload_id = f.upload_id)) AS row_count,
           (SELECT count(*) FROM by_position p
            WHERE p.upload_id = f.upload_id AND (patient_id = subject_id) IS NOT TRUE) AS id_order
    FROM per_file f)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (upload_id)) INTO NAME rule_name VALUE violations)
"""

SUBMISSION_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY encounter_id) AS row_place, subject_id AS patient_id, predicted_triage,
       {expand_template('round(@, 6) AS @', PROBABILITIES)}
FROM {scored_sql('test_encounters')}
"""
