"""DuckDB SQL fragments shared by the queries of several jobs.

The queries favour readability over performance, so they use joins, windows and sorts freely. They require
each table to be registered as a view of the same name, and the session time zone to be UTC.
"""

from collections.abc import Iterable

from redtag.schema import NUMERIC_FEATURES, PROBABILITIES, VITAL_SUMMARIES

COLOURS = ("red", "yellow", "green", "black")


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def class_of(label: str) -> str:
    """Return SQL that normalises a label to its triage class, or null if the label is invalid."""
    return f"nullif(regexp_extract(upper({trim(label)}), '^(RED|YELLOW|GREEN|BLACK)$'), '')"


def avpu(expr: str) -> str:
    """Return SQL that maps AVPU level names to one-letter codes. Other values are only trimmed."""
    level_names = "'Alert', 'Voice', 'Pain', 'Unresponsive', 'alert', 'voice', 'pain', 'unresponsive'"
    return f"(CASE WHEN {trim(expr)} IN ({level_names}) THEN upper(left({trim(expr)}, 1)) ELSE {trim(expr)} END)"


def avpu_ordinal_sql(code: str) -> str:
    """Return SQL that maps an AVPU code to its ordinal value."""
    return f"(CASE {code} WHEN 'A' THEN 4 WHEN 'V' THEN 3 WHEN 'P' THEN 2 WHEN 'U' THEN 1 END)::DOUBLE"


def null_if_missing(expr: str) -> str:
    """Return SQL that replaces CSV missing-value markers with null."""
    return f"(CASE WHEN {expr} NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN {expr} END)"


def decided(source: str) -> str:
    """Build a subquery that adds expected costs and the lowest-cost ``predicted_triage`` to ``source``."""
    return f"""(
        SELECT *, CASE WHEN red_cost <= lowest + 1e-9 THEN 'RED' WHEN yellow_cost <= lowest + 1e-9 THEN 'YELLOW'
                       WHEN green_cost <= lowest + 1e-9 THEN 'GREEN' ELSE 'BLACK' END AS predicted_triage
        FROM (SELECT *,
                     2 * yellow_probability + green_probability + 2 * black_probability AS red_cost,
                     5 * red_probability + green_probability + 2 * black_probability AS yellow_cost,
                     10 * red_probability + 3 * yellow_probability + 2 * black_probability AS green_cost,
                     5 * red_probability + 2 * yellow_probability + green_probability AS black_cost,
                     least(red_cost, yellow_cost, green_cost, black_cost) AS lowest
              FROM {source}))"""


def scored_sql(source: str, features: Iterable[str] = NUMERIC_FEATURES) -> str:
    """Build a subquery that scores ``source`` with the linear model and predicts a triage class.

    ``source`` must have a column for each name in ``features``.
    """
    feature_value = (
        f"CASE w.feature {expand_template("WHEN '@' THEN s.@", features, ' ')} END"
    )
    term = f"coalesce({finite_or_null(feature_value)}, w.fill_value) * w.@_weight"
    logits = expand_template(
        f"list_sum(list_transform(model, lambda w: {term})) AS @_sum", COLOURS
    )
    exp_logits = expand_template(
        f"exp(@_sum - greatest({expand_template('@_sum', COLOURS)})) AS @_odds", COLOURS
    )
    probabilities = expand_template(
        f"@_odds / ({expand_template('@_odds', COLOURS, ' + ')}) AS @_probability",
        COLOURS,
    )
    return decided(
        f"""(SELECT *, {probabilities} FROM (SELECT *, {exp_logits} FROM (
                 SELECT s.*, {logits} FROM {source} s, (SELECT list(m) AS model FROM model_weights m))))"""
    )


NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

CLASSES = "(VALUES ('RED', 0), ('YELLOW', 1), ('GREEN', 2), ('BLACK', 3)) classes(triage_class, class_index)"

COSTS = """(VALUES
    ('RED', 'RED', 0), ('RED', 'YELLOW', 5), ('RED', 'GREEN', 10), ('RED', 'BLACK', 5),
    ('YELLOW', 'RED', 2), ('YELLOW', 'YELLOW', 0), ('YELLOW', 'GREEN', 3), ('YELLOW', 'BLACK', 2),
    ('GREEN', 'RED', 1), ('GREEN', 'YELLOW', 1), ('GREEN', 'GREEN', 0), ('GREEN', 'BLACK', 1),
    ('BLACK', 'RED', 2), ('BLACK', 'YELLOW', 2), ('BLACK', 'GREEN', 2), ('BLACK', 'BLACK', 0)
) costs(actual_triage, predicted_triage, cost)"""

ENCOUNTERS = """(SELECT 'train' AS dataset, * FROM train_encounters
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test_encounters)"""

LABELLED_TRAIN = f"""(SELECT * FROM (SELECT *, {class_of('start_category')} AS triage_class FROM train_encounters)
    WHERE triage_class IS NOT NULL)"""

DECIDED_SCORES = decided(
    f"""(SELECT *, {class_of('start_category')} AS actual_triage FROM model_scores
         WHERE {expand_template('isfinite(@)', PROBABILITIES, ' AND ')})"""
)

READINGS = "(SELECT DISTINCT ON (reading_id) * FROM vital_readings)"

SUMMARY_AGGREGATES = ", ".join(
    f"{statistic}({finite_or_null(vital)}) AS {name}"
    for name, (vital, statistic) in VITAL_SUMMARIES.items()
)

FIELD_SUMMARIES = [name for name in VITAL_SUMMARIES if "temperature" not in name]
FIELD_FEATURES = (
    "heartrate",
    "resprate",
    "sbp",
    "o2sat",
    "gcs_total",
    "avpu_ordinal",
    "follows_commands",
    "bp_unobtainable",
    *FIELD_SUMMARIES,
)
FIELD_CASUALTIES = f"""(
    SELECT *, {avpu_ordinal_sql('avpu')} AS avpu_ordinal,
           (avpu IS NOT DISTINCT FROM 'A')::DOUBLE AS follows_commands,
           (sbp IS NULL OR sbp = 0)::DOUBLE AS bp_unobtainable,
           {', '.join(f'{VITAL_SUMMARIES[name][0]} AS {name}' for name in FIELD_SUMMARIES)}
    FROM (SELECT casualty_id, patient_id, {class_of('triage_label')} AS actual_triage, gcs_total,
                 {finite_or_null('pulse_rate')} AS heartrate, {finite_or_null('respiratory_rate')} AS resprate,
                 {finite_or_null('systolic_bp')} AS sbp, {finite_or_null('spo2')} AS o2sat,
                 injury_type AS chiefcomplaint, {avpu('avpu')} AS avpu
          FROM field_casualties))"""

_PARSED_NUMBER = f"CASE WHEN regexp_full_match(body ->> '@', {NUMBER_PATTERN}) THEN (body ->> '@')::DOUBLE END"
_BAD_NUMBER = (
    f"CASE WHEN NOT regexp_full_match(body ->> '@', {NUMBER_PATTERN}) THEN '@' END"
)

REQUESTS = f"""(
    SELECT *, CASE WHEN body IS NULL THEN 'bad_json' WHEN len(unreadable) > 0 THEN 'bad_number'
                   WHEN gcs_total NOT BETWEEN 3 AND 15 THEN 'gcs_range' END AS reason
    FROM (SELECT *, {expand_template(f'{_PARSED_NUMBER} AS @', NUMERIC_FEATURES)},
                 list_sort(list_filter([{expand_template(_BAD_NUMBER, NUMERIC_FEATURES)}], lambda f: f IS NOT NULL)) AS unreadable
          FROM (SELECT DISTINCT request_id, received_at,
                       CASE WHEN NOT json_valid(request_body) THEN NULL
                            WHEN json_type(request_body) = 'OBJECT' THEN request_body END AS body
                FROM triage_requests)))"""
