"""DuckDB reference queries for the cohort jobs."""

from redtag.plans.shared_sql import (
    CLASSES,
    COSTS,
    ENCOUNTERS,
    FIELD_CASUALTIES,
    FIELD_FEATURES,
    LABELLED_TRAIN,
    class_of,
    expand_template,
    null_if_missing,
    finite_or_null,
    scored_sql,
    trim,
)
from redtag.schema import LABEL, NUMERIC_FEATURES, STRING_FEATURES

_RULE_TRIAGED_CASUALTIES = f"""(
    SELECT *, CASE WHEN rr = 0 OR (gcs <= 8 AND rr NOT BETWEEN 6 AND 30 AND pulse = 'no') THEN 'BLACK'
                   WHEN rr > 30 OR pulse = 'no' OR gcs < 13 OR oxygen < 90 THEN 'RED'
                   WHEN walks = 'yes' THEN 'GREEN' ELSE 'YELLOW' END AS predicted_triage
    FROM (SELECT casualty_id, patient_id, {class_of('triage_label')} AS actual_triage,
                 {finite_or_null('respiratory_rate')} AS rr, {finite_or_null('gcs_total')} AS gcs, {finite_or_null('spo2')} AS oxygen,
                 lower({trim('radial_pulse_present')}) AS pulse, lower({trim('ambulatory')}) AS walks
          FROM field_casualties))"""

ENCOUNTERS_AFTER_CSV_SQL = f"""
SELECT * REPLACE ({expand_template(finite_or_null('@') + ' AS @', NUMERIC_FEATURES)},
                  {expand_template(null_if_missing('@') + ' AS @', (*STRING_FEATURES, LABEL))})
FROM train_encounters
"""

ENRICHED_CASUALTIES_SQL = (
    f"SELECT * EXCLUDE (patient_id, actual_triage, gcs_total) FROM {FIELD_CASUALTIES}"
)

START_TRIAGE_SQL = f"SELECT casualty_id, patient_id, predicted_triage AS rule_triage FROM {_RULE_TRIAGED_CASUALTIES}"

START_EVALUATION_SQL = f"""
SELECT actual_triage, predicted_triage AS rule_triage, count(casualty_id) AS n_rows,
       count(casualty_id) * max(cost) AS total_cost
FROM {COSTS} LEFT JOIN {_RULE_TRIAGED_CASUALTIES} USING (actual_triage, predicted_triage) GROUP BY ALL
"""

COHORT_REPORT_SQL = f"""
WITH results AS (
    SELECT dataset AS cohort, {class_of('start_category')} AS actual_triage, predicted_triage FROM {scored_sql(ENCOUNTERS)}
    UNION ALL SELECT 'ground_truth', actual_triage, predicted_triage FROM {scored_sql(FIELD_CASUALTIES, FIELD_FEATURES)}
    UNION ALL SELECT unnest(['train', 'test', 'ground_truth']), NULL, NULL)
SELECT cohort, triage_class, count(*) FILTER (predicted_triage = triage_class) AS n_decided,
       if(cohort = 'test', NULL, count(*) FILTER (actual_triage = triage_class)) AS n_actual,
       if(cohort = 'test', NULL, count(*) FILTER (actual_triage = triage_class AND cost = 0)) AS n_correct,
       if(cohort = 'test', NULL, coalesce(sum(cost) FILTER (actual_triage = triage_class), 0)::BIGINT) AS total_cost
FROM results LEFT JOIN {COSTS} USING (actual_triage, predicted_triage), {CLASSES}
GROUP BY cohort, triage_class
"""

TRIAGE_BASELINES_SQL = f"""
WITH decisions AS (
    SELECT 'model' AS method, actual_triage, predicted_triage FROM {scored_sql(FIELD_CASUALTIES, FIELD_FEATURES)}
    UNION ALL SELECT 'start_rules', actual_triage, predicted_triage FROM {_RULE_TRIAGED_CASUALTIES}
    UNION ALL SELECT 'always_' || lower(triage_class), actual_triage, triage_class FROM {_RULE_TRIAGED_CASUALTIES}, {CLASSES})
SELECT method, count(*) AS n_rows, avg((cost = 0)::INT) AS accuracy,
       coalesce(avg((cost = 0)::INT) FILTER (actual_triage = 'RED'), 0) AS red_recall,
       sum(cost)::BIGINT AS total_cost, avg(cost) AS cost_per_patient
FROM decisions JOIN {COSTS} USING (actual_triage, predicted_triage) GROUP BY ALL
"""

SUBGROUP_COSTS_SQL = f"""
SELECT attribute, nullif(upper({trim('answer')}), '') AS subgroup, count(*) AS n_rows,
       avg((cost = 0)::INT) AS accuracy, avg(cost) AS cost_per_patient,
       count(*) FILTER (actual_triage = 'RED') AS n_red,
       avg((cost = 0)::INT) FILTER (actual_triage = 'RED') AS red_recall
FROM (SELECT unnest(['gender', 'race', 'arrival_transport']) AS attribute,
             unnest([gender, race, arrival_transport]) AS answer, triage_class AS actual_triage, predicted_triage
      FROM {scored_sql(LABELLED_TRAIN)})
JOIN {COSTS} USING (actual_triage, predicted_triage) GROUP BY ALL
"""
