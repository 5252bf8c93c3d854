"""DuckDB reference queries for the note jobs, using the library's sentence templates."""

from redtag.functions import notes
from redtag.plans.shared_sql import ENCOUNTERS, avpu, finite_or_null, trim


def _case_when(conditions: list[str], rules: notes.Rules, value: str = "NULL") -> str:
    integer_text = f"trunc({value})::HUGEINT::VARCHAR"
    branches = (
        f"WHEN {condition} THEN "
        + (
            f"replace('{template}', '{{n}}', {integer_text})"
            if "{n}" in template
            else f"'{template}'"
        )
        for condition, (_, template) in zip(conditions, rules, strict=True)
    )
    return f"CASE {' '.join(branches)} END"


def _bands(column: str, comparisons: list[str], rules: notes.Rules) -> str:
    return _case_when(
        [f"{finite_or_null(column)} {comparison}" for comparison in comparisons],
        rules,
        column,
    )


def _opening_sentence(complaint_null_markers: str, transport_null_markers: str) -> str:
    complaint = trim("chiefcomplaint")
    transport = trim("arrival_transport")
    return f"""CASE
        WHEN coalesce(lower({complaint}), '') IN ({complaint_null_markers})
            THEN 'Patient presented for emergency triage evaluation.'
        WHEN coalesce(lower({transport}), '') IN ({transport_null_markers}) THEN 'Patient presented with ' || {complaint} || '.'
        ELSE 'Patient arrives via ' || {transport} || ' presenting with ' || {complaint} || '.' END"""


def _consciousness_sentence(code: str) -> str:
    unresponsive = f"{code} = 'U' OR (resprate = 0 AND heartrate = 0)"
    follows_commands = f"{code} = 'A' AND follows_commands = 1"
    return _case_when(
        [
            unresponsive,
            f"{code} = 'P'",
            f"{code} = 'V'",
            follows_commands,
            f"{code} = 'A'",
        ],
        notes.CONSCIOUSNESS_RULES,
    )


_OPENING = _opening_sentence("'', 'nan', 'none'", "'', 'nan', 'none', 'unknown'")
_DATASET_OPENING = _opening_sentence("'', 'nan'", "'', 'nan'")
_BREATHING = _bands(
    "resprate", ["= 0", "> 28", "< 10", "IS NOT NULL"], notes.BREATHING_RULES
)
_PAIN = _bands("pain_score", [">= 7", ">= 4", "> 0"], notes.PAIN_RULES)
_VITALS = f"""'Vitals reveal ' || nullif(concat_ws(', ',
    {_bands('heartrate', ['= 0', '> 115', '< 50', 'IS NOT NULL'], notes.PULSE_RULES)},
    if(bp_unobtainable = 1, '{notes.SHOCK_TEXT}', {_bands('sbp', ['< 85', 'IS NOT NULL'], notes.BLOOD_PRESSURE_RULES)}),
    {_bands('o2sat', ['< 90', 'IS NOT NULL'], notes.OXYGEN_RULES)}), '') || '.'"""

ARRIVAL_AND_CONSCIOUSNESS_SQL = f"""
SELECT encounter_id, {_OPENING} AS opening, {_consciousness_sentence(avpu('avpu'))} AS consciousness FROM test_encounters
"""

BREATHING_AND_PAIN_SQL = f"SELECT encounter_id, {_BREATHING} AS breathing, {_PAIN} AS pain FROM test_encounters"

VITALS_SENTENCE_SQL = f"SELECT encounter_id, {_VITALS} AS vitals FROM test_encounters"

CLINICAL_NOTE_SQL = f"""
SELECT encounter_id, subject_id,
       concat_ws(' ', {_OPENING}, {_consciousness_sentence(avpu('avpu'))}, {_BREATHING}, {_VITALS}, {_PAIN}) AS clinical_note
FROM test_encounters
"""

DATASET_DESCRIPTIONS_SQL = f"""
SELECT dataset, encounter_id, subject_id, {_DATASET_OPENING} AS opening,
       concat_ws(' ', opening, {_consciousness_sentence(trim('avpu'))}, {_BREATHING}, {_VITALS}, {_PAIN}) AS description
FROM {ENCOUNTERS}
"""
