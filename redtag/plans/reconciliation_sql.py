"""DuckDB SQL for the expected results of the reconciliation jobs."""

from redtag.plans.shared_sql import (
    CLASSES,
    COSTS,
    expand_template,
    finite_or_null,
    trim,
)
from redtag.plans.uploads_sql import UPLOAD_CTES
from redtag.schema import PROBABILITIES


def matching_ctes(prediction_rows: str = "prediction_rows") -> str:
    """Build CTEs that normalise predictions and ground truth and join them by ID or row position."""
    row_number_expr = (
        "row_number() OVER (PARTITION BY upload_id ORDER BY row_no) AS row_place"
    )
    return f"""
    sent AS (
        SELECT upload_id, row_no AS prediction_row, {row_number_expr}, nullif({trim('patient_id')}, '') AS patient_id,
               upper({trim('predicted_triage')}) AS predicted_triage, {expand_template(finite_or_null('@') + ' AS @', PROBABILITIES)}
        FROM {prediction_rows}),
    truth AS (
        SELECT upload_id, row_no AS truth_row, {row_number_expr}, nullif({trim('subject_id')}, '') AS subject_id,
               upper({trim('start_category')}) AS actual_triage
        FROM outcome_rows),
    by_id AS (
        SELECT s.*, truth_row, subject_id, actual_triage, 'id' AS matched_by
        FROM sent s JOIN truth t ON s.upload_id = t.upload_id AND patient_id = subject_id),
    by_position AS (
        SELECT s.*, truth_row, subject_id, actual_triage, 'position' AS matched_by
        FROM sent s JOIN truth USING (upload_id, row_place)),
    kept AS (
        SELECT * FROM (FROM by_id UNION ALL FROM by_position ANTI JOIN by_id USING (upload_id))
        JOIN {COSTS} USING (actual_triage, predicted_triage)),
    checks AS (
        SELECT upload_id, if(upload_id IN (SELECT upload_id FROM by_id), 'id', 'position') AS matched_by,
               total_in_predictions, total_in_ground_truth
        FROM (SELECT upload_id, count(*) AS total_in_predictions FROM sent GROUP BY ALL)
        JOIN (SELECT upload_id, count(*) AS total_in_ground_truth FROM truth GROUP BY ALL) USING (upload_id))"""


PAIRS_BY_ID_SQL = f"""
WITH {matching_ctes()}
SELECT upload_id, prediction_row, truth_row, patient_id, predicted_triage, actual_triage FROM by_id
"""

PAIRS_BY_POSITION_SQL = f"""
WITH {matching_ctes()}
SELECT upload_id, row_place, prediction_row, truth_row, predicted_triage, actual_triage FROM by_position
"""

ID_AUDIT_SQL = f"""
WITH {matching_ctes()},
matches AS (
    SELECT upload_id, count(*) AS n, count(DISTINCT prediction_row) AS n_sent, count(DISTINCT truth_row) AS n_known,
           count(DISTINCT patient_id) FILTER (copies > 1) AS n_multiplied
    FROM (SELECT *, count(*) OVER (PARTITION BY upload_id, patient_id) AS copies FROM by_id) GROUP BY ALL)
SELECT upload_id, n_predictions, coalesce(known, 0) AS n_truth, coalesce(n, 0) AS n_pairs,
       n_predictions - coalesce(n_sent, 0) AS unmatched_predictions,
       n_truth - coalesce(n_known, 0) AS unmatched_truth, coalesce(n_multiplied, 0) AS multiplied_ids
FROM (SELECT upload_id, count(*) AS n_predictions FROM sent GROUP BY ALL)
LEFT JOIN (SELECT upload_id, count(*) AS known FROM truth GROUP BY ALL) USING (upload_id)
LEFT JOIN matches USING (upload_id)
"""

CHECKED_PAIRS_SQL = f"""
WITH {matching_ctes()}
SELECT upload_id, prediction_row, truth_row, matched_by, patient_id, predicted_triage, actual_triage,
       cost = 0 AS is_correct, {expand_template('@', PROBABILITIES)}
FROM kept
"""

CHECK_CONFUSION_SQL = f"""
WITH {matching_ctes()}
SELECT *, (sum(n_pairs) OVER (PARTITION BY upload_id, actual_triage))::BIGINT AS actual_total,
       (sum(n_pairs) OVER (PARTITION BY upload_id, predicted_triage))::BIGINT AS predicted_total
FROM (SELECT upload_id, actual_triage, predicted_triage, count(truth_row) AS n_pairs
      FROM (SELECT DISTINCT upload_id FROM kept) JOIN {COSTS} ON true
      LEFT JOIN kept USING (upload_id, actual_triage, predicted_triage) GROUP BY ALL)
"""

CHECK_REPORT_SQL = f"""
WITH {matching_ctes()},
per_class AS (
    SELECT upload_id, triage_class, count(*) FILTER (actual_triage = triage_class) AS support,
           count(*) FILTER (predicted_triage = triage_class) AS n_decided,
           count(*) FILTER (actual_triage = triage_class AND cost = 0) AS n_correct,
           sum(cost) FILTER (actual_triage = triage_class) AS cost
    FROM kept, {CLASSES} GROUP BY ALL)
SELECT checks.*, coalesce(sum(support), 0)::BIGINT AS matched_rows,
       coalesce(sum(n_correct), 0)::BIGINT AS correct_count,
       coalesce(sum(support - n_correct), 0)::BIGINT AS incorrect_count, sum(n_correct) / sum(support) AS accuracy,
       avg(f1) AS macro_f1, sum(f1 * support) / sum(support) AS weighted_f1, sum(cost)::BIGINT AS total_cost
FROM checks
LEFT JOIN (SELECT *, coalesce(2 * n_correct / nullif(support + n_decided, 0), 0) AS f1 FROM per_class) USING (upload_id)
GROUP BY ALL
"""

UNSCORED_UPLOAD_CHECK_SQL = f"""
WITH {UPLOAD_CTES}, {matching_ctes('(SELECT *, line_no AS row_no, checked_id AS patient_id FROM assessed)')}
SELECT upload_id, checks.matched_by, total_in_predictions AS n_records, count(cost) AS matched_rows,
       count(*) FILTER (cost = 0) AS correct_count, coalesce(sum(cost), 0)::BIGINT AS total_cost
FROM checks LEFT JOIN kept USING (upload_id) GROUP BY ALL
"""
