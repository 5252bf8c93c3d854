"""DuckDB reference queries for the request and assessment log batch jobs."""

from redtag.plans.shared_sql import REQUESTS, expand_template, finite_or_null
from redtag.schema import PROBABILITIES, TABLES

_NUMBERS, _TEXTS = (
    [
        name
        for name, sql_type in TABLES["assessment_log"].items()
        if sql_type == target_type
    ]
    for target_type in ("double", "string")
)

REQUEST_VALIDATION_SQL = f"""
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE reason WHEN 'gcs_range' THEN ['gcs_total'] ELSE unreadable END AS bad_fields
FROM {REQUESTS}
"""

RECENT_ASSESSMENTS_SQL = f"""
SELECT log_id, assessed_at, subject_id, coalesce(chiefcomplaint, '') AS chiefcomplaint,
       coalesce(description, '') AS description, predicted_triage, {expand_template('@', PROBABILITIES)},
       count(*) OVER () AS total_assessed
FROM assessment_log ORDER BY log_id DESC LIMIT 50
"""

LOG_EXPORT_SQL = f"""
SELECT * EXCLUDE (log_id) REPLACE (
    strftime(assessed_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS assessed_at,
    {expand_template(finite_or_null('@') + ' AS @', _NUMBERS)}, {expand_template("nullif(@, '') AS @", _TEXTS)})
FROM assessment_log
"""
