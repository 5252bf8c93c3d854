"""SQL expressions that generate clinical notes from structured patient fields.

Each rule table lists ``(condition, template)`` pairs, and the first matching condition selects
the template. Labels, ids and existing notes are never used as inputs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import Formatter

from redtag.functions.labels import avpu_code
from redtag.functions.sql import case_when, literal
from redtag.functions.values import is_finite, trimmed, format_as_integer

Rules = Sequence[tuple[str, str]]

# Note templates and the clinical thresholds that select them.
OPENING_RULES: Rules = (
    ("{complaint} IS NULL", "Patient presented for emergency triage evaluation."),
    ("{transport} IS NULL", "Patient presented with {complaint}."),
    ("true", "Patient arrives via {transport} presenting with {complaint}."),
)
CONSCIOUSNESS_RULES: Rules = (
    (
        "{level} = 'U' OR (resprate = 0 AND heartrate = 0)",
        "Patient is unresponsive, flaccid, and unable to follow commands with severely depressed neurological status.",
    ),
    (
        "{level} = 'P'",
        "Patient exhibits altered mental status, responds only to painful stimuli, and does not follow verbal commands.",
    ),
    (
        "{level} = 'V'",
        "Patient is lethargic, responding intermittently to verbal stimuli with reduced awareness.",
    ),
    (
        "{level} = 'A' AND follows_commands = 1",
        "Patient is fully alert, oriented, and promptly follows verbal commands.",
    ),
    ("{level} = 'A'", "Patient is alert but displays mild confusion or agitation."),
)
BREATHING_RULES: Rules = (
    (
        "= 0",
        "Patient is apneic with absent spontaneous respirations, requiring immediate airway management.",
    ),
    (
        "> 28",
        "Severe tachypnea noted with rapid labored breathing at {n} breaths/min and respiratory distress.",
    ),
    ("< 10", "Bradypnea and shallow respiratory depression noted at {n} breaths/min."),
    (">= 10", "Spontaneous respirations are regular and unlabored at {n} breaths/min."),
)
PULSE_RULES: Rules = (
    ("= 0", "absent peripheral pulse, pulseless electrical activity or cardiac arrest"),
    ("> 115", "marked tachycardia with heart rate {n} bpm"),
    ("< 50", "marked bradycardia with heart rate {n} bpm"),
    (">= 50", "stable pulse rate of {n} bpm"),
)
SHOCK_TEXT = "hypotensive shock with unobtainable or profoundly low blood pressure"
BLOOD_PRESSURE_RULES: Rules = (
    ("< 85", SHOCK_TEXT),
    (">= 85", "systolic blood pressure measured at {n} mmHg"),
)
OXYGEN_RULES: Rules = (
    ("< 90", "hypoxia with pulse oximetry of {n}% on room air"),
    (">= 90", "adequate oxygen saturation at {n}%"),
)
PAIN_RULES: Rules = (
    (">= 7", "Patient reports severe acute pain rated at {n}/10."),
    (">= 4", "Moderate localized distress with pain score {n}/10."),
    ("> 0", "Mild discomfort with pain score {n}/10."),
)


@dataclass(frozen=True)
class NoteStyle:
    """Note generation settings: the lowercase placeholders treated as null and the AVPU field parser."""

    no_complaint: tuple[str, ...]
    no_transport: tuple[str, ...]
    read_avpu: Callable[[str], str]


# Scoring normalizes its inputs, while notes for stored datasets use the values as recorded.
SCORING_STYLE = NoteStyle(
    ("", "nan", "none"), ("", "nan", "none", "unknown"), avpu_code
)
DATASET_STYLE = NoteStyle(("", "nan"), ("", "nan"), trimmed)


def _render_template(template: str, **values: str) -> str:
    parts = []
    for text, field_name, _, _ in Formatter().parse(template):
        parts += [literal(text), values[field_name]] if field_name else [literal(text)]
    return f"concat({', '.join(parts)})"


def _render_rules(rules: Rules, **values: str) -> str:
    return case_when(
        (condition.format(**values), _render_template(template, **values))
        for condition, template in rules
    )


def _render_measurement(rules: Rules, column: str) -> str:
    """Render a measurement as text. Thresholds use the exact value; the displayed value is truncated toward zero."""
    formatted = format_as_integer(column)
    cases = case_when(
        (f"{column} {condition}", _render_template(template, n=formatted))
        for condition, template in rules
    )
    return f"if({is_finite(column)}, {cases}, NULL)"


def _nullify_placeholders(column: str, placeholders: Sequence[str]) -> str:
    text = trimmed(column)
    return (
        f"if(lower({text}) IN ({', '.join(map(literal, placeholders))}), NULL, {text})"
    )


def opening(style: NoteStyle = SCORING_STYLE) -> str:
    """Build the opening sentence from the arrival transport and chief complaint. The result is never null."""
    return _render_rules(
        OPENING_RULES,
        complaint=_nullify_placeholders("chiefcomplaint", style.no_complaint),
        transport=_nullify_placeholders("arrival_transport", style.no_transport),
    )


def consciousness(style: NoteStyle = SCORING_STYLE) -> str:
    """Build the responsiveness sentence, or null if the level cannot be determined."""
    return _render_rules(CONSCIOUSNESS_RULES, level=style.read_avpu("avpu"))


def breathing() -> str:
    """Build the breathing sentence, or null if the respiratory rate is missing."""
    return _render_measurement(BREATHING_RULES, "resprate")


def vitals() -> str:
    """Build the sentence for pulse, blood pressure and oxygen saturation, or null if all are missing."""
    pressure = f"if(bp_unobtainable = 1, {literal(SHOCK_TEXT)}, {_render_measurement(BLOOD_PRESSURE_RULES, 'sbp')})"
    findings = f"concat_ws(', ', {_render_measurement(PULSE_RULES, 'heartrate')}, {pressure}, {_render_measurement(OXYGEN_RULES, 'o2sat')})"
    has_vitals = " OR ".join(
        ["bp_unobtainable = 1", *map(is_finite, ("heartrate", "sbp", "o2sat"))]
    )
    return f"if({has_vitals}, {_render_template('Vitals reveal {findings}.', findings=findings)}, NULL)"


def pain() -> str:
    """Build the pain sentence, or null if no pain is reported."""
    return _render_measurement(PAIN_RULES, "pain_score")


def build_note(style: NoteStyle = SCORING_STYLE) -> str:
    """Concatenate all applicable sentences with single spaces. The result is never null."""
    return f"concat_ws(' ', {opening(style)}, {consciousness(style)}, {breathing()}, {vitals()}, {pain()})"
