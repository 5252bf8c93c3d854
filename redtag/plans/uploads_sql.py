"""DuckDB SQL for the expected results of the upload jobs."""

from collections.abc import Sequence

from redtag.operators.uploads import CHECKED_ID_COLUMNS, ID_COLUMNS, LABEL_COLUMNS
from redtag.plans.shared_sql import (
    COSTS,
    NUMBER_PATTERN,
    avpu,
    class_of,
    expand_template,
    null_if_missing,
    avpu_ordinal_sql,
    finite_or_null,
    scored_sql,
    trim,
)
from redtag.schema import (
    ALIASES,
    CLASSES,
    FEATURES,
    NOTE,
    PROBABILITIES,
    STRING_FEATURES,
    VITAL_SUMMARIES,
)

_FIELD = '("([^"]|"")*"|[^",]*)'


def _has_any_column(*names: str) -> str:
    return f"list_has_any(names, [{expand_template("'@'", names)}])"


def _text(names: Sequence[str]) -> str:
    return null_if_missing(
        f"fields[coalesce({expand_template("list_position(names, '@')", names)})]"
    )


def _feature(name: str) -> str:
    raw_value = _text((name, *ALIASES.get(name, ())))
    if name in STRING_FEATURES:
        return avpu(raw_value) if name == "avpu" else raw_value
    return finite_or_null(
        f"try_cast(regexp_extract({trim(raw_value)}, '^' || {NUMBER_PATTERN} || '$') AS DOUBLE)"
    )


_IMPLIED = {name: vital for name, (vital, _) in VITAL_SUMMARIES.items()} | {
    "avpu_ordinal": avpu_ordinal_sql("avpu"),
    "follows_commands": f"CASE WHEN {_has_any_column('avpu')} THEN (avpu IS NOT DISTINCT FROM 'A')::DOUBLE END",
    "bp_unobtainable": f"({_has_any_column('sbp', *ALIASES['sbp'])} AND (sbp IS NULL OR sbp = 0))::DOUBLE",
}

UPLOAD_CTES = f"""
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN list_transform(
                  regexp_extract_all(',' || line_text, ',{_FIELD}', 1),
                  lambda raw: if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)) END AS fields
    FROM upload_lines WHERE line_text != ''),
headers AS (SELECT upload_id, fields AS names FROM parsed WHERE line_no = 0 AND fields IS NOT NULL),
body AS (SELECT * FROM parsed LEFT JOIN headers USING (upload_id) WHERE line_no > 0),
records AS (SELECT * FROM body WHERE len(fields) <= len(names)),
standardised AS (
    SELECT * REPLACE ({', '.join(f'if({_has_any_column(name)}, {name}, {expr}) AS {name}' for name, expr in _IMPLIED.items())})
    FROM (SELECT *, {', '.join(f'{_feature(name)} AS {name}' for name in FEATURES)},
                 {class_of(_text(LABEL_COLUMNS))} AS actual_triage, {_text(CHECKED_ID_COLUMNS)} AS checked_id
          FROM records)),
assessed AS {scored_sql('standardised')}"""

QUARANTINED_LINES_SQL = f"""
WITH {UPLOAD_CTES}
SELECT upload_id, line_no, line_text,
       CASE WHEN names IS NULL THEN 'no_header' WHEN fields IS NULL THEN 'bad_quoting'
            ELSE 'too_many_fields' END AS reason
FROM body ANTI JOIN records USING (upload_id, line_no)
"""

RESOLVED_COLUMNS_SQL = f"WITH {UPLOAD_CTES} " + " UNION ALL ".join(
    f"""SELECT upload_id, '{role}' AS role_name,
               CASE {expand_template("WHEN list_contains(names, '@') THEN '@'", names, ' ')} END AS source_column FROM headers"""
    for role, names in (
        {"id": ID_COLUMNS, "label": LABEL_COLUMNS}
        | {f: (f, *a) for f, a in ALIASES.items()}
    ).items()
)

COLUMN_DIFFERENCES_SQL = f"""
WITH {UPLOAD_CTES},
wanted AS (SELECT upload_id, column_name FROM headers, (DESCRIBE train_encounters)
           WHERE column_name NOT IN ('encounter_id', 'subject_id', 'start_category')),
sent AS (SELECT * FROM (SELECT upload_id, unnest(names) AS column_name FROM headers) WHERE column_name != 'subject_id')
SELECT *, 'only_in_train' AS side FROM (FROM wanted EXCEPT FROM sent)
UNION ALL SELECT *, 'only_in_upload' FROM (FROM sent EXCEPT FROM wanted)
"""

STANDARDISED_RECORDS_SQL = f"""
WITH {UPLOAD_CTES}
SELECT upload_id, line_no, {expand_template('@', (name for name in FEATURES if name != NOTE))} FROM standardised
"""

NOTE_FLAGS_SQL = f"""
WITH {UPLOAD_CTES}
SELECT *, n_described = 0 AS compose_notes, if(n_described = 0, 0, n_records - n_described) AS n_left_blank
FROM (SELECT upload_id, count(*) AS n_records, count(nullif({trim(NOTE)}, '')) AS n_described
      FROM standardised GROUP BY ALL)
"""

DEFAULT_NOTES_SQL = f"""
WITH {UPLOAD_CTES}
SELECT upload_id, line_no,
       CASE WHEN {_has_any_column(NOTE)} THEN 'description' WHEN {_has_any_column('chiefcomplaint')} THEN 'chiefcomplaint'
            ELSE 'none' END AS taken_from,
       coalesce({_text((NOTE, 'chiefcomplaint'))}, '') AS description
FROM records
"""

UPLOAD_PREDICTIONS_SQL = f"""
WITH {UPLOAD_CTES}
SELECT upload_id, line_no,
       if({_has_any_column(*ID_COLUMNS)}, {_text(ID_COLUMNS)},
          printf('PAT_%04d', row_number() OVER (PARTITION BY upload_id ORDER BY line_no))) AS patient_id,
       predicted_triage, {expand_template('round(@, 6) AS @', PROBABILITIES)},
       actual_triage, actual_triage = predicted_triage AS is_correct
FROM assessed
"""

_CELL_COUNTS = ", ".join(
    f"count(*) FILTER (actual_triage = '{actual}' AND predicted_triage = '{predicted}')"
    for actual in CLASSES
    for predicted in CLASSES
)

UPLOAD_SUMMARIES_SQL = f"""
WITH {UPLOAD_CTES}
SELECT upload_id, count(line_no) AS total_patients,
       [{expand_template("count(*) FILTER (predicted_triage = '@')", CLASSES)}] AS predicted_distribution,
       has_actuals, count(actual_triage) AS n_labelled,
       if(has_actuals, [{expand_template("count(*) FILTER (actual_triage = '@')", CLASSES)}], NULL) AS actual_distribution,
       avg((cost = 0)::INT) AS accuracy, sum(cost)::BIGINT AS total_cost,
       if(count(actual_triage) > 0, [{_CELL_COUNTS}], NULL) AS confusion
FROM (SELECT upload_id, {_has_any_column(*LABEL_COLUMNS)} AS has_actuals FROM headers)
LEFT JOIN assessed USING (upload_id) LEFT JOIN {COSTS} USING (actual_triage, predicted_triage)
GROUP BY upload_id, has_actuals
"""
