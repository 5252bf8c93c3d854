"""Tests against hand-calculated results on small synthetic datasets.

Expected note text and column aliases are duplicated here rather than imported from the code under test.
"""

import math

import pytest

from redtag.plans import calibration, notes, profiles, readings, uploads
from tests.support import collect_sorted_tuples, write_tables

NAN = float("nan")

# Predicts RED if the heart rate is above 100 and GREEN otherwise, in both cases with probability close to 1.
WEIGHTS = [
    {
        "feature": feature,
        "fill_value": 1.0,
        "red_weight": red_weight,
        "green_weight": 0.0,
    }
    | dict.fromkeys(["yellow_weight", "black_weight"], other_weight)
    for feature, red_weight, other_weight in (
        ("heartrate", 1.0, 0.0),
        ("intercept", -100.0, -99.0),
    )
]


def add_row_ids(id_column, rows):
    return [{id_column: row_id} | row for row_id, row in enumerate(rows)]


def test_vitals_by_class_computes_box_plot_statistics(spark, tmp_path):
    rows = [
        {"start_category": "RED", "heartrate": pulse}
        for pulse in (10, 60, 70, 80, 90, 200, NAN, None)
    ]
    data_dir = write_tables(
        tmp_path,
        train_encounters=add_row_ids("encounter_id", [*rows, {"heartrate": 1}]),
    )
    # The 1.5 * IQR outlier bounds are 62.5 - 37.5 and 87.5 + 37.5.
    assert collect_sorted_tuples(profiles.vitals_by_class(spark, data_dir)) == [
        ("RED", "heartrate", 6, 62.5, 75, 87.5, 60, 90, 2)
    ]


def test_vital_summary_deduplicates_readings(spark, tmp_path):
    vitals = [
        {"heartrate": 0, "temperature": 99},
        {"heartrate": 90, "sbp": NAN},
        {"heartrate": 30},
        {},
    ]
    rows = add_row_ids(
        "reading_id", [{"subject_id": 5, "encounter_id": 7} | row for row in vitals]
    )
    data_dir = write_tables(
        tmp_path,
        vital_readings=[*rows, rows[1], {"reading_id": 9, "subject_id": 5, "sbp": 1}],
    )
    assert collect_sorted_tuples(readings.vital_summary(spark, data_dir)) == [
        (5, 7, 4, 0, 90, 40, *[None] * 9, 99)
    ]


def test_subject_overlap_does_not_duplicate_encounters(spark, tmp_path):
    subject_ids = {"train_encounters": (1, 1, 2), "test_encounters": (1, 1, 3)}
    tables = {
        name: add_row_ids("encounter_id", [{"subject_id": n} for n in ids])
        for name, ids in subject_ids.items()
    }
    assert collect_sorted_tuples(
        profiles.subject_overlap(spark, write_tables(tmp_path, **tables))
    ) == [
        ("test", 0, 1, True),
        ("test", 1, 1, True),
        ("test", 2, 3, False),
        ("train", 0, 1, True),
        ("train", 1, 1, True),
        ("train", 2, 2, False),
    ]


def test_calibration_reliability_aggregates_by_probability_bin(spark, tmp_path):
    base_row = {
        "model_name": "m",
        "case_id": 1,
        "yellow_probability": 0.0,
        "black_probability": 0.0,
    }
    cases = [
        ("RED", 1.0),
        ("GREEN", 0.9375),
        ("RED", 0.25),
        ("GREEN", 0.25),
        ("GREEN", 0.25),
        ("PENDING", 0.5),
    ]
    scores = [
        base_row
        | {"start_category": label, "red_probability": p, "green_probability": 1 - p}
        for label, p in cases
    ]
    bins_df = calibration.calibration_reliability(
        spark, write_tables(tmp_path, model_scores=add_row_ids("score_id", scores))
    )
    assert collect_sorted_tuples(
        bins_df.filter("triage_class = 'RED'"),
        "bin_no",
        "n_rows",
        "mean_probability",
        "observed_share",
    ) == [
        (2, 3, 0.25, 1 / 3),
        (9, 2, 0.96875, 0.5),
    ]


UNRESPONSIVE_NOTE = "Patient is unresponsive, flaccid, and unable to follow commands with severely depressed neurological status."
SHOCK_NOTE = "Vitals reveal hypotensive shock with unobtainable or profoundly low blood pressure."
NOTE_SENTENCE_CASES = {
    (notes.note_arrival_consciousness, "opening"): [
        (
            {"chiefcomplaint": " FALL", "arrival_transport": "CAR "},
            "Patient arrives via CAR presenting with FALL.",
        ),
        (
            {"chiefcomplaint": "FALL", "arrival_transport": "Unknown"},
            "Patient presented with FALL.",
        ),
        (
            {"chiefcomplaint": "None", "arrival_transport": "CAR"},
            "Patient presented for emergency triage evaluation.",
        ),
    ],
    (notes.note_arrival_consciousness, "consciousness"): [
        ({"avpu": "unresponsive"}, UNRESPONSIVE_NOTE),
        ({"avpu": "A", "resprate": 0, "heartrate": 0}, UNRESPONSIVE_NOTE),
        (
            {"avpu": "Pain", "resprate": 0},
            "Patient exhibits altered mental status, responds only to painful stimuli, and does not follow verbal "
            "commands.",
        ),
        (
            {"avpu": "V"},
            "Patient is lethargic, responding intermittently to verbal stimuli with reduced awareness.",
        ),
        (
            {"avpu": "Alert", "follows_commands": 1},
            "Patient is fully alert, oriented, and promptly follows verbal commands.",
        ),
        ({"avpu": "A"}, "Patient is alert but displays mild confusion or agitation."),
        ({"avpu": "ALERT"}, None),
    ],
    (notes.note_breathing_pain, "breathing"): [
        (
            {"resprate": 0},
            "Patient is apneic with absent spontaneous respirations, requiring immediate airway management.",
        ),
        (
            {"resprate": 28.5},
            "Severe tachypnea noted with rapid labored breathing at 28 breaths/min and respiratory distress.",
        ),
        (
            {"resprate": 28},
            "Spontaneous respirations are regular and unlabored at 28 breaths/min.",
        ),
        (
            {"resprate": 10},
            "Spontaneous respirations are regular and unlabored at 10 breaths/min.",
        ),
        (
            {"resprate": 9.9},
            "Bradypnea and shallow respiratory depression noted at 9 breaths/min.",
        ),
        ({"resprate": NAN}, None),
    ],
    (notes.note_breathing_pain, "pain"): [
        ({"pain_score": 7}, "Patient reports severe acute pain rated at 7/10."),
        ({"pain_score": 6.9}, "Moderate localized distress with pain score 6/10."),
        ({"pain_score": 4}, "Moderate localized distress with pain score 4/10."),
        ({"pain_score": 3.9}, "Mild discomfort with pain score 3/10."),
        ({"pain_score": 0.5}, "Mild discomfort with pain score 0/10."),
        ({"pain_score": 0}, None),
    ],
    (notes.note_vitals, "vitals"): [
        (
            {"heartrate": 0},
            "Vitals reveal absent peripheral pulse, pulseless electrical activity or cardiac arrest.",
        ),
        (
            {"heartrate": 115.5},
            "Vitals reveal marked tachycardia with heart rate 115 bpm.",
        ),
        ({"heartrate": 115}, "Vitals reveal stable pulse rate of 115 bpm."),
        (
            {"heartrate": 49.9},
            "Vitals reveal marked bradycardia with heart rate 49 bpm.",
        ),
        ({"sbp": 84.9}, SHOCK_NOTE),
        ({"sbp": 120, "bp_unobtainable": 1}, SHOCK_NOTE),
        (
            {"o2sat": 89.9},
            "Vitals reveal hypoxia with pulse oximetry of 89% on room air.",
        ),
        (
            {"heartrate": 50, "sbp": 85, "o2sat": 90},
            "Vitals reveal stable pulse rate of 50 bpm, systolic blood pressure measured at 85 mmHg, adequate oxygen "
            "saturation at 90%.",
        ),
        ({}, None),
    ],
}


@pytest.mark.parametrize(
    ("job", "column"),
    NOTE_SENTENCE_CASES,
    ids=[column for _, column in NOTE_SENTENCE_CASES],
)
def test_note_sentences_at_each_threshold(spark, tmp_path, job, column):
    encounters, expected_sentences = zip(*NOTE_SENTENCE_CASES[job, column])
    data_dir = write_tables(
        tmp_path, test_encounters=add_row_ids("encounter_id", encounters)
    )
    assert collect_sorted_tuples(job(spark, data_dir), "encounter_id", column) == list(
        enumerate(expected_sentences)
    )


COLUMN_PREFERENCES = {
    "id": "subject_id,Patient ID,patient_id",
    "label": "start_category,actual_triage,Actual Outcome,Actual Triage,triage_label,actual,Actual,target,Target",
    "heartrate": "heartrate,pulse_rate,pulse,hr,heart_rate",
    "resprate": "resprate,respiratory_rate,resp_rate,respiration_rate,rr",
    "sbp": "sbp,systolic_bp,systolic,sbp_mmhg",
    "dbp": "dbp,diastolic_bp,diastolic,dbp_mmhg",
    "o2sat": "o2sat,spo2,oxygen_saturation,o2_sat,sa_o2",
    "temperature": "temperature,temperature_f,temp",
    "gcs_total": "gcs_total,gcs,glasgow_coma_scale",
    "chiefcomplaint": "chiefcomplaint,injury_type,complaint,reason_for_visit",
}


def test_upload_resolve_columns_selects_highest_priority_alias(spark, tmp_path):
    cases = [
        (role, alias_csv.split(",")[i:])
        for role, alias_csv in COLUMN_PREFERENCES.items()
        for i in range(alias_csv.count(",") + 1)
    ]
    header_rows = add_row_ids(
        "upload_id",
        [
            {"line_no": 0, "line_text": ",".join(reversed(aliases))}
            for _, aliases in cases
        ],
    )
    resolved_df = uploads.upload_resolve_columns(
        spark, write_tables(tmp_path, upload_lines=header_rows)
    ).dropna()
    assert collect_sorted_tuples(resolved_df) == [
        (upload_id, role, aliases[0]) for upload_id, (role, aliases) in enumerate(cases)
    ]
