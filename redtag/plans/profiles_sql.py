"""DuckDB reference queries for the profiling jobs."""

from redtag.plans.shared_sql import (
    CLASSES,
    ENCOUNTERS,
    LABELLED_TRAIN,
    expand_template,
    finite_or_null,
)
from redtag.schema import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, TABLES

_CLEAN_NUMBERS = (
    f"REPLACE ({expand_template(finite_or_null('@') + ' AS @', NUMERIC_FEATURES)})"
)
_QUARTILES = expand_template("quantile_cont(value, 0.@) AS q@", ("25", "50", "75"))


def _column_counts(table: str) -> str:
    def build_counts_query(name: str, sql_type: str) -> str:
        value_expr = finite_or_null(name) if sql_type == "double" else name
        return (
            f"SELECT '{name}' AS column_name, '{sql_type}' AS column_type, count(*) AS n_rows, "
            f"count(DISTINCT {value_expr}) AS n_distinct, count(*) - count({value_expr}) AS n_missing FROM {table}"
        )

    return f"({' UNION ALL '.join(build_counts_query(*column) for column in TABLES[table].items())})"


CLASS_DISTRIBUTION_SQL = f"""
SELECT *, repeat('#', floor(pct / 2)::INT) AS bar
FROM (SELECT triage_class, class_index, count(encounter_id) AS n_rows,
             coalesce(100 * count(encounter_id) / (SELECT nullif(count(*), 0) FROM train_encounters), 0) AS pct
      FROM {CLASSES} LEFT JOIN {LABELLED_TRAIN} USING (triage_class) GROUP BY triage_class, class_index)
"""

NUMERIC_DESCRIBE_SQL = f"""
WITH stacked AS (
    SELECT dataset, unnest([{expand_template("'@'", NUMERIC_FEATURES)}]) AS feature,
           unnest([{expand_template(finite_or_null('@'), NUMERIC_FEATURES)}]) AS value
    FROM (FROM {ENCOUNTERS} UNION ALL BY NAME SELECT unnest(['train', 'test']) AS dataset))
SELECT dataset, feature, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, {_QUARTILES}, max(value) AS max_value
FROM stacked GROUP BY ALL
"""

DUPLICATE_ROWS_SQL = f"""
SELECT dataset, first_encounter_id, subject_id, n_duplicates
FROM (SELECT * EXCLUDE (encounter_id), min(encounter_id) AS first_encounter_id, count(*) - 1 AS n_duplicates
      FROM (SELECT * {_CLEAN_NUMBERS} FROM {ENCOUNTERS}) GROUP BY ALL)
WHERE n_duplicates > 0
"""

INSPECTION_REPORT_SQL = f"""
SELECT 'shape' AS section, 'table' AS item, unnest(['n_rows', 'n_columns', 'duplicate_rows']) AS metric,
       unnest([(SELECT count(*) FROM train_encounters), (SELECT count(*) - 1 FROM (DESCRIBE train_encounters)),
               (SELECT coalesce(sum(n_duplicates), 0) FROM ({DUPLICATE_ROWS_SQL}) WHERE dataset = 'train')]::DOUBLE[]
       ) AS metric_value
UNION ALL
SELECT 'column', column_name, unnest(['n_distinct', 'n_missing', 'missing_pct']),
       unnest([n_distinct + sign(n_missing), n_missing, 100 * n_missing / nullif(n_rows, 0)])
FROM {_column_counts('train_encounters')} WHERE column_name != 'encounter_id'
UNION ALL
SELECT 'class', triage_class, unnest(['n_rows', 'pct']), unnest([n_rows, pct]) FROM ({CLASS_DISTRIBUTION_SQL})
UNION ALL
SELECT 'numeric', feature, unnest(['count', 'mean', 'std', 'min', 'q25', 'q50', 'q75', 'max']),
       unnest([n_values, mean_value, std_value, min_value, q25, q50, q75, max_value])
FROM ({NUMERIC_DESCRIBE_SQL}) WHERE dataset = 'train'
"""

TRAIN_TEST_COMPARISON_SQL = f"""
SELECT column_name, if(coalesce(a.column_type, b.column_type) = 'string', 'text', 'number') AS kind,
       a.n_rows IS NOT NULL AS in_train, b.n_rows IS NOT NULL AS in_test,
       a.n_distinct AS train_distinct, b.n_distinct AS test_distinct,
       a.n_missing AS train_missing, b.n_missing AS test_missing,
       b.n_rows IS NULL AND count(*) FILTER (b.n_rows IS NULL) OVER () = 1 AS is_target
FROM {_column_counts('train_encounters')} a FULL JOIN {_column_counts('test_encounters')} b USING (column_name)
WHERE column_name != 'encounter_id'
"""

MISSING_PROFILE_SQL = f"""
SELECT dataset, column_name, n_missing, 100 * n_missing / n_rows AS missing_pct,
       (row_number() OVER (PARTITION BY dataset ORDER BY n_missing DESC, column_name))::INT AS place
FROM (SELECT 'train' AS dataset, * FROM {_column_counts('train_encounters')}
      UNION ALL SELECT 'test', * FROM {_column_counts('test_encounters')}
      UNION ALL SELECT 'field', * FROM {_column_counts('field_casualties')})
WHERE n_missing > 0
"""

LEAKAGE_SQL = """
SELECT *, shared_subjects > 0 AS has_leakage
FROM (SELECT (SELECT count(DISTINCT subject_id) FROM train_encounters) AS train_subjects,
             (SELECT count(DISTINCT subject_id) FROM test_encounters) AS test_subjects,
             count(DISTINCT subject_id) AS shared_subjects, count(*) AS leaked_test_rows
      FROM test_encounters WHERE subject_id IN (SELECT subject_id FROM train_encounters))
"""

SUBJECT_OVERLAP_SQL = """
SELECT 'train' AS dataset, encounter_id, subject_id, subject_id IN (SELECT subject_id FROM test_encounters) AS in_other
FROM train_encounters
UNION ALL
SELECT 'test', encounter_id, subject_id, subject_id IN (SELECT subject_id FROM train_encounters) FROM test_encounters
"""

FEATURE_CORRELATION_SQL = f"""
WITH names AS (SELECT unnest([{expand_template("'@'", NUMERIC_FEATURES)}]) AS feature),
stacked AS (
    SELECT * FROM (SELECT encounter_id, unnest([{expand_template("'@'", NUMERIC_FEATURES)}]) AS feature,
                          unnest([{expand_template('@', NUMERIC_FEATURES)}]) AS value FROM train_encounters)
    WHERE isfinite(value)),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM stacked a JOIN stacked b USING (encounter_id) GROUP BY ALL)
SELECT feature_a, feature_b, coalesce(n, 0) AS n_rows, correlation
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM names a, names b)
LEFT JOIN pairs USING (feature_a, feature_b)
"""

VITALS_BY_CLASS_SQL = f"""
WITH stacked AS (
    SELECT * FROM (SELECT triage_class, unnest(['resprate', 'heartrate', 'gcs_total', 'o2sat']) AS vital,
                          unnest([resprate, heartrate, gcs_total, o2sat]) AS value FROM {LABELLED_TRAIN})
    WHERE isfinite(value)),
boxes AS (
    SELECT *, q25 - 1.5 * (q75 - q25) AS low, q75 + 1.5 * (q75 - q25) AS high
    FROM (SELECT triage_class, vital, count(*) AS n_values, {_QUARTILES} FROM stacked GROUP BY ALL))
SELECT triage_class, vital, n_values, q25, q50, q75,
       least(q25, min(value) FILTER (value >= low)) AS whisker_low,
       greatest(q75, max(value) FILTER (value <= high)) AS whisker_high,
       count(*) FILTER (value NOT BETWEEN low AND high) AS n_outliers
FROM stacked JOIN boxes USING (triage_class, vital) GROUP BY triage_class, vital, n_values, q25, q50, q75
"""

CATEGORY_VALUE_COUNTS_SQL = f"""
SELECT column_name, category, count(*) AS n_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS place
FROM train_encounters UNPIVOT (category FOR column_name IN ({expand_template('@', (*CATEGORICAL_FEATURES, LABEL))}))
GROUP BY column_name, category
"""

FIRST_VISITS_SQL = f"""
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY encounter_id))::INT AS row_place,
       encounter_id, subject_id, {expand_template(finite_or_null('@') + ' AS @', ('heartrate', 'resprate', 'gcs_total'))},
       avpu, chiefcomplaint, description
FROM {ENCOUNTERS} QUALIFY row_place <= 5
"""
