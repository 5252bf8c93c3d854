"""DuckDB reference queries for the feature jobs."""

from redtag.plans.shared_sql import (
    CLASSES,
    ENCOUNTERS,
    LABELLED_TRAIN,
    class_of,
    expand_template,
    finite_or_null,
)
from redtag.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_NUMBERS = f"""
numbers AS (
    SELECT dataset, encounter_id, unnest([{expand_template("'@'", NUMERIC_FEATURES)}]) AS feature,
           unnest([{expand_template(finite_or_null('@'), NUMERIC_FEATURES)}]) AS value
    FROM {ENCOUNTERS}),
filled_numbers AS (
    SELECT *, coalesce(value, median_value) AS filled FROM numbers
    LEFT JOIN (SELECT feature, median(value) AS median_value FROM numbers WHERE dataset = 'train' GROUP BY ALL)
    USING (feature)),
moments AS (
    SELECT feature, median_value, avg(filled) AS mean_value,
           if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale_value
    FROM filled_numbers WHERE dataset = 'train' GROUP BY ALL),
scaled_numbers AS (
    SELECT dataset, encounter_id, feature, (filled - mean_value) / scale_value AS scaled
    FROM filled_numbers LEFT JOIN moments USING (feature))"""

_CATEGORIES = f"""
answers AS (
    SELECT dataset, encounter_id, unnest([{expand_template("'@'", CATEGORICAL_FEATURES)}]) AS feature,
           unnest([{expand_template('@', CATEGORICAL_FEATURES)}]) AS value
    FROM {ENCOUNTERS}),
categories AS (
    SELECT feature, value AS category, count(*) AS n,
           (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INT AS hot_index
    FROM answers WHERE dataset = 'train' AND value IS NOT NULL GROUP BY feature, value),
modes AS (
    SELECT feature, first(category ORDER BY n DESC, category) AS mode_value, count(*) AS width
    FROM categories GROUP BY ALL),
encoded AS (
    SELECT * FROM (SELECT dataset, encounter_id, feature, coalesce(value, mode_value) AS category, width
                   FROM answers LEFT JOIN modes USING (feature))
    LEFT JOIN categories USING (feature, category))"""

_TERMS = rf"""
words AS (
    SELECT *, lead(word) OVER (PARTITION BY dataset, encounter_id ORDER BY place) AS next_word
    FROM (SELECT dataset, encounter_id, unnest(runs) AS word, generate_subscripts(runs, 1) AS place
          FROM (SELECT *, regexp_extract_all(lower(description), '[\pL\pN_]+') AS runs FROM {ENCOUNTERS}))
    WHERE regexp_full_match(word, '[a-z]{{3,}}') AND word NOT IN (SELECT word FROM stop_words)),
terms AS (
    SELECT dataset, encounter_id, term, n_words, count(*) AS n_occurrences
    FROM (SELECT *, unnest([word, word || ' ' || next_word]) AS term, unnest([1, 2]) AS n_words FROM words)
    WHERE term IS NOT NULL GROUP BY ALL),
vocabulary AS (
    SELECT term, sum(n_occurrences)::BIGINT AS total, count(*) AS n_notes,
           ln((1 + (SELECT count(*) FROM train_encounters)) / (1 + count(*))) + 1 AS idf
    FROM terms WHERE dataset = 'train' GROUP BY term ORDER BY total DESC, term LIMIT 60),
weights AS (
    SELECT dataset, encounter_id, term,
           n_occurrences * idf
               / sqrt(sum((n_occurrences * idf) ** 2) OVER (PARTITION BY dataset, encounter_id)) AS tfidf
    FROM terms JOIN vocabulary USING (term))"""

ENCODED_LABELS_SQL = f"""
SELECT encounter_id, class_index AS label_code, triage_class
FROM train_encounters LEFT JOIN {CLASSES} ON triage_class = {class_of('start_category')}
"""

FITTED_STATISTICS_SQL = f"""
WITH {_NUMBERS}, {_CATEGORIES}
SELECT feature, 'numeric' AS kind, median_value, mean_value, scale_value
FROM (SELECT unnest([{expand_template("'@'", NUMERIC_FEATURES)}]) AS feature) LEFT JOIN moments USING (feature)
UNION ALL BY NAME
SELECT feature, 'categorical' AS kind, mode_value, coalesce(width, 0) AS n_categories
FROM (SELECT unnest([{expand_template("'@'", CATEGORICAL_FEATURES)}]) AS feature) LEFT JOIN modes USING (feature)
"""

MEDIAN_IMPUTED_SQL = f"""
WITH {_NUMBERS}
SELECT dataset, encounter_id, {expand_template("max(filled) FILTER (feature = '@') AS @", NUMERIC_FEATURES)}
FROM filled_numbers GROUP BY ALL
"""

STANDARDISED_NUMBERS_SQL = f"""
WITH {_NUMBERS}
SELECT dataset, encounter_id, {expand_template("max(scaled) FILTER (feature = '@') AS @", NUMERIC_FEATURES)}
FROM scaled_numbers GROUP BY ALL
"""

MODE_IMPUTED_SQL = f"""
WITH {_CATEGORIES}
SELECT dataset, encounter_id, {expand_template("max(category) FILTER (feature = '@') AS @", CATEGORICAL_FEATURES)}
FROM encoded GROUP BY ALL
"""

ONE_HOT_POSITIONS_SQL = f"""
WITH {_CATEGORIES}
SELECT encounter_id, feature, category, coalesce(width, 0)::INT AS n_categories, hot_index
FROM encoded WHERE dataset = 'test'
"""

NOTE_TERMS_SQL = f"WITH {_TERMS} SELECT encounter_id, term, n_words, n_occurrences FROM terms WHERE dataset = 'train'"

NOTE_VOCABULARY_SQL = f"""
WITH {_TERMS}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total AS n_occurrences, n_notes, idf
FROM vocabulary
"""

NOTE_TFIDF_SQL = f"WITH {_TERMS} SELECT * FROM weights"

FEATURE_MATRIX_SQL = f"""
WITH {_NUMBERS}, {_CATEGORIES}, {_TERMS}
SELECT encounter_id, 'num__' || feature AS feature_name, scaled AS feature_value
FROM scaled_numbers WHERE dataset = 'test' AND scaled IS NOT NULL
UNION ALL
SELECT encounter_id, 'cat__' || feature || '_' || category, 1 FROM encoded WHERE dataset = 'test' AND hot_index >= 0
UNION ALL
SELECT encounter_id, 'text__' || term, tfidf FROM weights WHERE dataset = 'test'
"""

CLASS_WEIGHTS_SQL = f"""
SELECT encounter_id, triage_class,
       count(*) OVER () / (count(DISTINCT triage_class) OVER () * count(*) OVER (PARTITION BY triage_class))
           AS sample_weight
FROM {LABELLED_TRAIN}
"""
