"""Generators for small test tables of edge-case values.

All patients, notes and requests are synthetic, and many are deliberately malformed.
"""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from math import inf, nan
from random import Random

from redtag.schema import (
    CHARTED_VITALS,
    CLASSES,
    NUMERIC_FEATURES,
    PROBABILITIES,
    TABLES,
)

START_TIME = datetime(2025, 3, 30, 0, 59, 58, tzinfo=UTC)
HOT_SUBJECT_ID = 7
FIELD_COLUMNS = TABLES["field_casualties"]

NULL_AND_NON_FINITE_VALUES = [None, nan, inf, -inf]
NUMBERS = [
    *NULL_AND_NON_FINITE_VALUES,
    0.0,
    -0.0,
    -0.5,
    0.5,
    1.0,
    1.0,
    3.0,
    4.0,
    6.0,
    7.0,
    8.0,
    9.99,
    10.0,
    13.0,
    28.0,
    28.5,
    30.0,
    31.0,
]
NUMBERS += [
    49.9,
    50.0,
    84.9,
    85.0,
    89.9,
    90.0,
    98.6001,
    98.6002,
    98.6003,
    115.0,
    115.5,
    5000.0,
    99999.0,
]
LABELS = [
    *CLASSES,
    *CLASSES,
    "red",
    " Green",
    "\xa0YELLOW\t",
    "black\N{EM SPACE}",
    "R",
    "2",
    "PENDING",
    "",
    None,
]
CATEGORICAL_VALUES = [
    "AMBULANCE",
    "WALK IN",
    " WALK IN\xa0",
    "UNKNOWN",
    "None",
    "nan",
    "NaN",
    "NA",
    "",
    "  ",
    "É",
    "z",
    "Z",
    None,
]
CATEGORICAL_VALUES += [
    "it's ${x}",
    "a\\b",
    "\N{REPLACEMENT CHARACTER}",
    "\N{SLIGHTLY SMILING FACE}",
]
AVPU = [
    "A",
    "V",
    "P",
    "U",
    "Alert",
    " voice ",
    "Pain\t",
    "unresponsive",
    "ALERT",
    "u",
    "",
    None,
]
ANSWERS = ["Yes", "No", " no ", "YES\xa0", "Unknown", "", None]
NOTES = [
    None,
    "",
    " \t",
    "NA",
    "café x-ray SpO2 see_chart",
    'said "no", then \\ left\nthe room\n',
    "#tag, comma",
    "Chest pain and chest pain; CHEST PAIN",
    "pale skin, with weak pulse",
    "боль 胸痛 pale²",
    '"',
    "one\r\ntwo\rthree",
    "the and with",
    "weak pulse " * 700 + "finally",
]
CLASS_PROBABILITIES = [
    (0.5, 0.5, 0.0, 0.0),
    (1.0, 0.0, 0.0, 0.0),
    (0.0, 1.0, 0.0, 0.0),
    (0.0, 0.0, 1.0, 0.0),
    (0.0, 0.0, 0.0, 1.0),
    (0.25, 0.25, 0.25, 0.25),
    (0.2, 0.5, 0.3, 0.0),
    (0.1557, 0.2471, 0.5895, 0.0077),
    (0.0, 0.0, 0.0, 0.0),
    (0.25, 0.25, 0.25, 0.26),
    (0.25, 0.25, 0.25, 0.2401),
    (20.0, 50.0, 25.0, 5.0),
    (-0.1, 0.6, 0.4, 0.1),
    (nan, 0.5, 0.25, 0.25),
    (None, None, None, None),
    (inf, 0.0, 0.0, 0.0),
    (0.01, 0.04, 0.9, 0.05),
]

CSV_HEADERS = [
    ["subject_id", "heartrate", "sbp", "avpu", "description", "start_category"],
    [
        "pulse",
        "pulse_rate",
        "rr",
        "systolic",
        "temp",
        "gcs",
        "avpu",
        "complaint",
        "Actual",
    ],
    [
        "ID",
        "HR",
        "sbp",
        "sbp",
        "ward, bed",
        'the "odd" one',
        "",
        "chiefcomplaint",
        "Target",
        "target",
    ],
    [
        "patient_id",
        "Patient ID",
        "vs_heartrate_max",
        "hr",
        "bp_unobtainable",
        "avpu",
        "follows_commands",
        "avpu_ordinal",
    ],
    ["description", "o2sat", "spo2"],
    ["subject_id"],
]
CSV_FIELD_VALUES = [
    "88",
    "+9",
    "7.",
    ".5",
    "1.2e1",
    " 120\xa0",
    "0",
    "-3",
    "98.6F",
    "120/80",
    "9,5",
    "0x1p3",
    "1e999",
    "Infinity",
    "",
    "NA",
    " NA",
    "None",
    "n/a",
    "Alert",
    " U ",
    "RED",
    "green ",
    "BLACK",
    'say "hi"',
    "back\\",
    " ",
    "1",
    "2",
]
MALFORMED_CSV_LINES = [
    "",
    '"unclosed,1',
    "5'10\",2",
    '"a"b,1',
    ",,,,,,,,,,,,,,",
    " ",
    '""',
    "1,2,",
    '"x",',
]

REQUEST_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '""',
    "[]",
    '[{"heartrate":80}]',
    "{}",
    " {}\n",
    '{"heartrate":80',
    "{'heartrate':80}",
    '{"heartrate":80} trailing',
    '{"heartrate":80}{"sbp":1}',
    '{"a":1},{"b":2}',
    '{"a":1}]',
    '{"a":1},{"_seal":"1"}] x',
    '{"heartrate":"88","sbp":"+9.","o2sat":1e2}',
    '{"sbp":"","heartrate":"98.6F","gcs_total":99}',
    '{"sbp":[118,76]}',
    '{"sbp":{"x":1}}',
    '{"sbp":true}',
    '{"gcs_total":3}',
    '{"gcs_total":15}',
    '{"gcs_total":"2.9"}',
    '{"gcs_total":25}',
    '{"gcs_total":null,"GCS_TOTAL":1,"gcs":1,"device":{"gcs_total":99}}',
    '{"pulse_rate":"fast","avpu":"Alert"}',
    '{"subject_id":0,"patient_id":"B"}',
    '{"subject_id":"","patient_id":12345678901234567890}',
    '{"sbp":"NaN"}',
    '{"subject_id":null,"patient_id":"","chiefcomplaint":""}',
    json.dumps({"subject_id": " x ", "chiefcomplaint": 'é"\n'}),
]


def format_csv_line(fields: list[str]) -> str:
    """Format ``fields`` as a single RFC 4180 record."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_features(rng: Random) -> dict:
    row = {name: rng.choice(NUMBERS) for name in NUMERIC_FEATURES}
    row |= {
        name: rng.choice(CATEGORICAL_VALUES)
        for name in ("gender", "race", "arrival_transport", "chiefcomplaint")
    }
    return row | {
        "avpu": rng.choice(AVPU),
        "description": rng.choice(NOTES),
        "consciousness_source": rng.choice(CATEGORICAL_VALUES),
    }


def _generate_encounters(rng: Random, n_rows: int, **overrides: object) -> list[dict]:
    rows = [
        _generate_features(rng)
        | {"subject_id": rng.choice([HOT_SUBJECT_ID, rng.randrange(60), 2**60 + index])}
        | {"start_category": rng.choice(LABELS)}
        | overrides
        for index in range(n_rows)
    ]
    rows += [rows[0] | {"o2sat": value} for value in NULL_AND_NON_FINITE_VALUES] + [
        rows[1] | {"description": note} for note in ("", None)
    ]
    ids = rng.sample(range(-50, 10**12), len(rows))
    return [row | {"encounter_id": row_id} for row, row_id in zip(rows, ids)]


def _generate_upload_lines(rng: Random) -> list[dict]:
    files = [
        [format_csv_line(header)]
        + [
            format_csv_line(rng.choices(CSV_FIELD_VALUES, k=len(header)))
            for _ in range(40 if "pulse" in header else 12)
        ]
        + MALFORMED_CSV_LINES
        for header in CSV_HEADERS
    ]
    files += [
        ["", "1,2"],
        ['"broken,header', "1"],
        ["hr,Actual"],
        ["description,hr", " ,70", "NA,80"],
    ]
    rows = [
        {"upload_id": upload_id, "line_no": line_no * line_no, "line_text": text}
        for upload_id, lines in enumerate(files, 101)
        for line_no, text in enumerate(lines)
    ]
    rows += [
        {"upload_id": 199, "line_no": 3, "line_text": "1"},
        {"upload_id": 101, "line_no": -1, "line_text": "1"},
    ]
    return rng.sample(rows, len(rows))


def _generate_prediction_and_truth_lines(rng: Random) -> tuple[list[dict], list[dict]]:
    ids = ["1", "1", "1", " 1\t", "2", "88", "a", "A", "01", "", " ", None]
    prediction_specs = {
        1: (ids, 40),
        2: (["x"], 9),
        3: ([None], 15),
        4: (ids, 3),
        6: (["1"], 2),
    }
    ground_truth_specs = {
        1: (ids, 30),
        2: (["y"], 14),
        3: (ids, 6),
        5: (ids, 3),
        6: (["1"], 2),
    }
    ground_truth_specs |= {upload_id: (ids, 20) for upload_id in range(101, 110)}
    predictions = [
        {"upload_id": upload_id, "row_no": row_no}
        | {"patient_id": rng.choice(id_pool), "predicted_triage": rng.choice(LABELS)}
        | dict(zip(PROBABILITIES, rng.choice(CLASS_PROBABILITIES)))
        for upload_id, (id_pool, n_rows) in prediction_specs.items()
        for row_no in rng.sample(range(-5, 2**50), n_rows)
    ]
    ground_truth = [
        {"upload_id": upload_id, "row_no": row_no, "subject_id": rng.choice(id_pool)}
        | {"start_category": "PENDING" if upload_id == 6 else rng.choice(LABELS)}
        for upload_id, (id_pool, n_rows) in ground_truth_specs.items()
        for row_no in rng.sample(range(100), n_rows)
    ]
    return predictions, ground_truth


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table. The output is deterministic for a given seed."""
    rng = Random(seed)
    train = _generate_encounters(
        rng, 90, dbp=nan, n_diagnoses=0.1, consciousness_source=None
    )
    test = _generate_encounters(rng, 60)
    predictions, ground_truth = _generate_prediction_and_truth_lines(rng)
    readings = [
        {
            "reading_id": index,
            "encounter_id": rng.choice(
                [None, -99, *(row["encounter_id"] for row in test[:25])]
            ),
        }
        | {
            "subject_id": rng.choice([HOT_SUBJECT_ID, 8, index]),
            "charted_at": START_TIME - timedelta(hours=rng.randrange(900)),
        }
        | {
            name: rng.choice(NUMBERS + NULL_AND_NON_FINITE_VALUES * 4)
            for name in CHARTED_VITALS
        }
        for index in range(70)
    ]
    requests = [
        {
            "request_id": index,
            "received_at": START_TIME + timedelta(seconds=index * 0.987654),
            "request_body": body,
        }
        for index, body in enumerate([*REQUEST_BODIES, "{}"])
    ]
    casualties = [
        {
            name: rng.choice(NUMBERS if dtype == "double" else ANSWERS)
            for name, dtype in FIELD_COLUMNS.items()
        }
        | {
            "casualty_id": index,
            "avpu": rng.choice(AVPU),
            "triage_label": rng.choice(LABELS),
        }
        for index in range(150)
    ]
    assessment_log = [
        _generate_features(rng)
        | {
            "log_id": log_id,
            "assessed_at": START_TIME
            + timedelta(seconds=rng.choice([0, 1, 2, 2, -86400 * 90])),
        }
        | {"subject_id": rng.choice(["7", "7", " 7\xa0", "a", "A", "", "NA"])}
        | {"predicted_triage": rng.choice(LABELS[:-1])}
        | dict(
            zip(
                PROBABILITIES,
                rng.choice(
                    [probs for probs in CLASS_PROBABILITIES if None not in probs]
                ),
            )
        )
        for log_id in rng.sample(range(1000), 70)
    ]
    scores = [
        {
            "score_id": index,
            "model_name": "b",
            "case_id": index // 2,
            "start_category": rng.choice(LABELS),
        }
        | dict(zip(PROBABILITIES, rng.choice(CLASS_PROBABILITIES)))
        for index in range(90)
    ]
    tied_model_scores = [
        row | {"score_id": row["score_id"] + 100, "model_name": "a"} for row in scores
    ]
    null_scores = [
        {"score_id": 300, "model_name": "void", "case_id": 1, "start_category": "RED"}
    ]
    single_class_scores = [
        {
            "score_id": index,
            "model_name": "only_red",
            "case_id": 1,
            "start_category": "RED",
        }
        | dict(zip(PROBABILITIES, (0.0, 0.0, 1.0, 0.0)))
        for index in range(400, 430)
    ]
    weights = [
        {"feature": name, "fill_value": rng.uniform(0.5, 9)}
        | {
            f"{class_name.lower()}_weight": rng.uniform(-0.02, 0.02)
            for class_name in CLASSES
        }
        for name in (*NUMERIC_FEATURES, "intercept")
    ]
    return {
        "train_encounters": train,
        "test_encounters": test,
        "vital_readings": readings + readings[:5] + [readings[9]] * 30,
        "field_casualties": casualties,
        "upload_lines": _generate_upload_lines(rng),
        "prediction_rows": predictions,
        "outcome_rows": ground_truth,
        "triage_requests": requests + requests[5:12] * 2,
        "assessment_log": assessment_log,
        "model_scores": scores + tied_model_scores + null_scores + single_class_scores,
        "model_weights": weights,
        "stop_words": [{"word": word} for word in ("the", "and", "with", "a", "it's")],
    }
