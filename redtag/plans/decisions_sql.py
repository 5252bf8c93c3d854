"""DuckDB reference queries for the decision jobs."""

from redtag.plans.shared_sql import (
    CLASSES,
    COLOURS,
    COSTS,
    DECIDED_SCORES,
    expand_template,
)
from redtag.schema import PROBABILITIES

_PROBABILITY_LIST = f"[{expand_template('@', PROBABILITIES)}]"
_WITH_LIKELIEST = f"""(
    SELECT *, list_position({_PROBABILITY_LIST}, list_max({_PROBABILITY_LIST})) AS top,
           ['RED', 'YELLOW', 'GREEN', 'BLACK'][top] AS likeliest_triage
    FROM {DECIDED_SCORES})"""
_SCORES_WITH_COSTS = f"(SELECT * FROM {DECIDED_SCORES} JOIN {COSTS} USING (actual_triage, predicted_triage))"

EXPECTED_COST_DECISION_SQL = f"""
SELECT score_id, model_name, case_id, {expand_template('@_cost', COLOURS)}, predicted_triage FROM {DECIDED_SCORES}
"""

OVERRULED_CASES_SQL = f"""
SELECT score_id, model_name, case_id, likeliest_triage, predicted_triage,
       round([{expand_template('@_cost', COLOURS)}][top] - lowest, 6) AS expected_saving
FROM {_WITH_LIKELIEST} WHERE likeliest_triage != predicted_triage
"""

DECISION_RULE_SAVINGS_SQL = f"""
WITH price AS (FROM {COSTS})
SELECT model_name, count(*) AS n_rows,
       count(*) FILTER (s.likeliest_triage != s.predicted_triage) AS n_overruled,
       sum(b.cost)::BIGINT AS baseline_cost, sum(d.cost)::BIGINT AS decision_cost,
       sum(b.cost - d.cost)::BIGINT AS saving,
       count(*) FILTER (s.actual_triage = 'RED' AND b.cost > 0) AS baseline_missed_red,
       count(*) FILTER (s.actual_triage = 'RED' AND d.cost > 0) AS decision_missed_red
FROM {_WITH_LIKELIEST} s
JOIN price b ON b.actual_triage = s.actual_triage AND b.predicted_triage = s.likeliest_triage
JOIN price d ON d.actual_triage = s.actual_triage AND d.predicted_triage = s.predicted_triage
GROUP BY model_name
"""

CONFUSION_MATRIX_SQL = f"""
WITH costed AS {_SCORES_WITH_COSTS},
cells AS (
    SELECT model_name, actual_triage, predicted_triage, costs.cost, count(score_id) AS n_rows
    FROM (SELECT DISTINCT model_name FROM costed) JOIN {COSTS} ON true
    LEFT JOIN costed USING (model_name, actual_triage, predicted_triage) GROUP BY ALL)
SELECT model_name, actual_triage, predicted_triage, n_rows,
       100 * n_rows / nullif(sum(n_rows) OVER (PARTITION BY model_name, actual_triage), 0) AS row_pct,
       n_rows * cost AS total_cost
FROM cells
"""

CONFUSION_WIDE_SQL = f"""
SELECT model_name, actual_triage, {expand_template("max(n_rows) FILTER (predicted_triage = upper('@')) AS @_decided", COLOURS)}
FROM ({CONFUSION_MATRIX_SQL}) GROUP BY ALL
"""

PER_CLASS_METRICS_SQL = f"""
SELECT *, coalesce(n_correct / nullif(n_decided, 0), 0) AS precision_score,
       coalesce(n_correct / nullif(support, 0), 0) AS recall_score,
       coalesce(2 * n_correct / nullif(support + n_decided, 0), 0) AS f1_score
FROM (SELECT model_name, triage_class,
             count(*) FILTER (actual_triage = triage_class) AS support,
             count(*) FILTER (predicted_triage = triage_class) AS n_decided,
             count(*) FILTER (actual_triage = triage_class AND cost = 0) AS n_correct
      FROM {_SCORES_WITH_COSTS}, {CLASSES} GROUP BY ALL)
"""

MODEL_COMPARISON_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_cost, model_name) = 1 AS is_best
FROM (SELECT model_name, sum(support)::BIGINT AS n_rows, sum(n_correct)::BIGINT AS correct_count,
             sum(n_correct) / sum(support) AS accuracy, avg(f1_score) AS macro_f1,
             sum(f1_score * support) / sum(support) AS weighted_f1,
             max(recall_score) FILTER (triage_class = 'RED') AS red_recall
      FROM ({PER_CLASS_METRICS_SQL}) GROUP BY ALL)
JOIN (SELECT model_name, sum(cost)::BIGINT AS total_cost FROM {_SCORES_WITH_COSTS} GROUP BY ALL) USING (model_name)
"""

BEST_MODEL_METRICS_SQL = f"""
SELECT triage_class, model_name, {expand_template('round(@_score, 4) AS @_score', ('precision', 'recall', 'f1'))}, support,
       {expand_template('round(@, 4) AS @', ('accuracy', 'macro_f1', 'weighted_f1'))}, total_cost
FROM ({PER_CLASS_METRICS_SQL}) JOIN ({MODEL_COMPARISON_SQL}) USING (model_name) WHERE is_best
"""

PREDICTION_DIAGNOSTICS_SQL = f"""
SELECT model_name, triage_class, count(*) FILTER (predicted_triage = triage_class) AS n_decided,
       100 * avg((predicted_triage = triage_class)::INT) AS decided_pct,
       avg({_PROBABILITY_LIST}[class_index + 1]) AS mean_probability
FROM {DECIDED_SCORES}, {CLASSES} GROUP BY ALL
"""
