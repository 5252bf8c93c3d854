"""DuckDB SQL for the expected final results of the streaming jobs, computed in batch over the full tables."""

from redtag.plans.shared_sql import (
    COSTS,
    DECIDED_SCORES,
    FIELD_CASUALTIES,
    FIELD_FEATURES,
    READINGS,
    REQUESTS,
    SUMMARY_AGGREGATES,
    expand_template,
    finite_or_null,
    scored_sql,
    trim,
)
from redtag.schema import EXPECTED_COSTS, PROBABILITIES

_ASSESSED_REQUESTS = scored_sql(f"(FROM {REQUESTS} WHERE reason IS NULL)")

REQUEST_ANSWERS_SQL = f"""
SELECT request_id, received_at, predicted_triage, {expand_template('round(@, 4) AS @', (*PROBABILITIES, *EXPECTED_COSTS))}
FROM {_ASSESSED_REQUESTS}
"""

APPENDED_LOG_SQL = f"""
SELECT 'log' AS origin, log_id AS origin_id, assessed_at, subject_id, heartrate, gcs_total, avpu, chiefcomplaint,
       red_probability
FROM assessment_log
UNION ALL
SELECT 'request', request_id, date_trunc('second', received_at),
       coalesce(nullif(body ->> 'subject_id', ''), nullif(body ->> 'patient_id', ''),
                strftime(received_at AT TIME ZONE 'UTC', 'PAT_%Y%m%d_%H%M%S')),
       {finite_or_null('heartrate')}, gcs_total, body ->> 'avpu', body ->> 'chiefcomplaint', round(red_probability, 4)
FROM {_ASSESSED_REQUESTS}
"""

SCORED_CASUALTIES_SQL = f"""
SELECT casualty_id, patient_id, predicted_triage, {expand_template('round(@, 4) AS @', PROBABILITIES)}
FROM {scored_sql(FIELD_CASUALTIES, FIELD_FEATURES)}
"""

HOURLY_TRIAGE_SQL = f"""
SELECT to_timestamp(floor(epoch(assessed_at) / 3600) * 3600) AS hour_start, predicted_triage,
       count(*) AS n_assessments, avg({finite_or_null('red_probability')}) AS mean_red_probability
FROM assessment_log GROUP BY ALL
"""

PATIENT_VITALS_SQL = f"""
SELECT subject_id, count(*) AS n_vitalsign_readings, max(charted_at) AS last_charted_at, {SUMMARY_AGGREGATES}
FROM {READINGS} GROUP BY ALL
"""

RUNNING_COST_SQL = f"""
SELECT model_name, count(*) AS n_rows, count(*) FILTER (cost = 0) AS correct_count,
       avg((cost = 0)::INT) AS accuracy, sum(cost)::BIGINT AS total_cost,
       count(*) FILTER (actual_triage = 'RED' AND cost > 0) AS missed_red
FROM {DECIDED_SCORES} JOIN {COSTS} USING (actual_triage, predicted_triage) GROUP BY ALL
"""

TRIAGE_BOARD_SQL = f"""
SELECT subject_id, log_id, assessed_at, predicted_triage, {expand_template('@', PROBABILITIES)},
       count(*) OVER (PARTITION BY subject_id) AS n_assessments
FROM (SELECT * REPLACE ({trim('subject_id')} AS subject_id) FROM assessment_log)
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY assessed_at DESC, log_id DESC) = 1
"""
