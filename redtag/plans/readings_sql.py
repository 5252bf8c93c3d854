"""DuckDB reference queries for the bedside reading jobs."""

from redtag.plans.shared_sql import (
    READINGS,
    SUMMARY_AGGREGATES,
    expand_template,
    scored_sql,
)
from redtag.schema import VITAL_SUMMARIES

VITAL_SUMMARY_SQL = f"""
SELECT subject_id, encounter_id, count(*) AS n_vitalsign_readings, {SUMMARY_AGGREGATES}
FROM {READINGS} WHERE encounter_id IS NOT NULL GROUP BY ALL
"""

RETRIAGE_SQL = f"""
WITH fresh AS (
    SELECT encounter_id, count(*) AS n_vitalsign_readings, {SUMMARY_AGGREGATES} FROM {READINGS} GROUP BY ALL),
refreshed AS (
    SELECT t.* REPLACE ({expand_template('coalesce(f.@, t.@) AS @', (*VITAL_SUMMARIES, 'n_vitalsign_readings'))}),
           coalesce(f.n_vitalsign_readings, 0) AS n_readings
    FROM test_encounters t LEFT JOIN fresh f USING (encounter_id))
SELECT encounter_id, n_readings, was.predicted_triage AS triage_before, now.predicted_triage AS triage_after,
       triage_before != triage_after AS changed
FROM {scored_sql('test_encounters')} was JOIN {scored_sql('refreshed')} now USING (encounter_id)
"""
