"""Domain definitions: triage classes, misclassification costs, features and table schemas."""

from collections.abc import Iterable, Mapping

SEED = 42

# Triage classes, in the order used for all arrays, matrices and tie-breaking.
CLASSES = ("RED", "YELLOW", "GREEN", "BLACK")

# Misclassification costs: rows are actual classes, columns are predicted classes.
COST_MATRIX = (
    (0, 5, 10, 5),
    (2, 0, 3, 2),
    (1, 1, 0, 1),
    (2, 2, 2, 0),
)

PROBABILITIES = tuple(f"{name.lower()}_probability" for name in CLASSES)
EXPECTED_COSTS = tuple(f"{name.lower()}_cost" for name in CLASSES)

LABEL = "start_category"
IDENTIFIERS = ("encounter_id", "subject_id")

# Maps each summary feature to its source vital sign and aggregate function.
VITAL_SUMMARIES = {
    f"vs_{vital}_{statistic}": (vital, statistic)
    for vital in ("heartrate", "resprate", "sbp", "o2sat")
    for statistic in ("min", "max", "mean")
} | {"vs_temperature_max": ("temperature", "max")}

CHARTED_VITALS = ("temperature", "heartrate", "resprate", "o2sat", "sbp")

# The 38 encounter features, in the column order of the encounter tables.
FEATURES = (
    "gender",
    "race",
    "arrival_transport",
    *CHARTED_VITALS,
    "dbp",
    "bp_unobtainable",
    "pain_score",
    "pain_assessable",
    "gcs_eye",
    "gcs_verbal",
    "gcs_motor",
    "gcs_total",
    "avpu",
    "avpu_ordinal",
    "follows_commands",
    "consciousness_source",
    "chiefcomplaint",
    *VITAL_SUMMARIES,
    "n_vitalsign_readings",
    "n_diagnoses",
    "n_home_meds",
    "description",
)
NOTE = "description"
CATEGORICAL_FEATURES = (
    "gender",
    "race",
    "arrival_transport",
    "avpu",
    "consciousness_source",
    "chiefcomplaint",
)
STRING_FEATURES = (*CATEGORICAL_FEATURES, NOTE)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in STRING_FEATURES)

# Alternative column names used by source systems, in order of precedence.
ALIASES = {
    "heartrate": ("pulse_rate", "pulse", "hr", "heart_rate"),
    "resprate": ("respiratory_rate", "resp_rate", "respiration_rate", "rr"),
    "sbp": ("systolic_bp", "systolic", "sbp_mmhg"),
    "dbp": ("diastolic_bp", "diastolic", "dbp_mmhg"),
    "o2sat": ("spo2", "oxygen_saturation", "o2_sat", "sa_o2"),
    "temperature": ("temperature_f", "temp"),
    "gcs_total": ("gcs", "glasgow_coma_scale"),
    "chiefcomplaint": ("injury_type", "complaint", "reason_for_visit"),
}

# Features in the assessment log, in column order: bedside fields, the note, then history counts.
LOGGED_FEATURES = (
    *FEATURES[: FEATURES.index("chiefcomplaint") + 1],
    NOTE,
    "n_vitalsign_readings",
    "n_diagnoses",
    "n_home_meds",
)
LOG_COLUMNS = (
    "assessed_at",
    "subject_id",
    *LOGGED_FEATURES,
    "predicted_triage",
    *PROBABILITIES,
)


def _typed(sql_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, sql_type)


def _feature_types(names: Iterable[str]) -> dict[str, str]:
    return {name: "string" if name in STRING_FEATURES else "double" for name in names}


_ENCOUNTERS = _typed("bigint", *IDENTIFIERS) | _feature_types(FEATURES)
_FILE_LINES = _typed("bigint", "upload_id", "line_no") | _typed("string", "line_text")

TABLES: dict[str, dict[str, str]] = {
    "train_encounters": _ENCOUNTERS | _typed("string", LABEL),
    "test_encounters": _ENCOUNTERS,
    "vital_readings": (
        _typed("bigint", "reading_id", *IDENTIFIERS)
        | _typed("timestamp", "charted_at")
        | _typed("double", *CHARTED_VITALS)
    ),
    "field_casualties": (
        _typed("bigint", "casualty_id")
        | _typed("string", "patient_id")
        | _typed(
            "double", "age", "respiratory_rate", "pulse_rate", "systolic_bp", "spo2"
        )
        | _typed("double", "gcs_total", "capillary_refill_sec")
        | _typed("string", "gender", "avpu", "respiratory_effort")
        | _typed("string", "radial_pulse_present", "major_hemorrhage", "ambulatory")
        | _typed(
            "string",
            "injury_type",
            "injury_severity",
            "mechanism_of_injury",
            "triage_label",
        )
    ),
    "upload_lines": _FILE_LINES,
    "prediction_lines": _FILE_LINES,
    "outcome_lines": _FILE_LINES,
    "prediction_rows": (
        _typed("bigint", "upload_id", "row_no")
        | _typed("string", "patient_id", "predicted_triage")
        | _typed("double", *PROBABILITIES)
    ),
    "outcome_rows": _typed("bigint", "upload_id", "row_no")
    | _typed("string", "subject_id", LABEL),
    "triage_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "request_body": "string",
    },
    "assessment_log": (
        {"log_id": "bigint", "assessed_at": "timestamp", "subject_id": "string"}
        | _feature_types(LOGGED_FEATURES)
        | _typed("string", "predicted_triage")
        | _typed("double", *PROBABILITIES)
    ),
    "model_scores": (
        {
            "score_id": "bigint",
            "model_name": "string",
            "case_id": "bigint",
            LABEL: "string",
        }
        | _typed("double", *PROBABILITIES)
    ),
    "model_weights": (
        _typed("string", "feature")
        | _typed(
            "double", "fill_value", *(f"{name.lower()}_weight" for name in CLASSES)
        )
    ),
    "stop_words": _typed("string", "word"),
}


def ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
