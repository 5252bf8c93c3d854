"""DuckDB reference query for the calibration reliability table."""

from redtag.plans.shared_sql import CLASSES, DECIDED_SCORES, expand_template
from redtag.schema import PROBABILITIES

RELIABILITY_SQL = f"""
SELECT model_name, triage_class, least(greatest(floor(stated * 10), 0), 9)::INT AS bin_no, count(*) AS n_rows,
       avg(stated) AS mean_probability, avg((actual_triage = triage_class)::INT) AS observed_share
FROM (SELECT *, [{expand_template('@', PROBABILITIES)}][class_index + 1] AS stated FROM {DECIDED_SCORES}, {CLASSES})
WHERE actual_triage IS NOT NULL GROUP BY ALL
"""
