"""Tests for the scalar SQL expression helpers, using synthetic edge-case values."""

import csv
from datetime import UTC, datetime
from math import inf, nan
from random import Random

import pytest

from redtag.functions import labels, notes, values
from redtag.functions.csv_lines import parse_csv_fields
from redtag.functions.sql import literal
from redtag.operators.frames import local_table
from redtag.operators.standardise import standardise
from tests.awkward_tables import format_csv_line


def evaluate_expression(spark, expression, inputs, sql_type="string"):
    """Evaluate ``expression`` with each input value as column ``x`` and return the results."""
    return [
        row[0]
        for row in local_table(spark, zip(inputs), f"x {sql_type}")
        .selectExpr(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "a\\b\\",
        "${spark.app.name}",
        "\n\té",
        -0.1,
        1e-300,
        inf,
        7,
        [["a"], ["b"]],
    ],
)
def test_literals_round_trip(spark, value):
    assert evaluate_expression(spark, literal(value), [""]) == [value]


def test_trimmed_strips_only_leading_and_trailing_unicode_whitespace(spark):
    texts = ["\xa0a b\t", "\N{IDEOGRAPHIC SPACE}\x85", "\N{ZERO WIDTH SPACE}a", None]
    assert evaluate_expression(spark, values.trimmed("x"), texts) == [
        "a b",
        "",
        "\N{ZERO WIDTH SPACE}a",
        None,
    ]


def test_parse_number_accepts_only_decimal_notation(spark):
    valid_cases = {
        "88": 88.0,
        "+9": 9.0,
        "7.": 7.0,
        ".5": 0.5,
        "1.2e1": 12.0,
        "\xa0-3 ": -3.0,
    }
    invalid_inputs = [
        "98.6F",
        "1d",
        "120/80",
        "9,5",
        "0x1p3",
        "NaN",
        "Infinity",
        ".",
        "e5",
        "1 2",
        "٣",
        "",
        None,
    ]
    assert evaluate_expression(spark, values.parse_number("x"), valid_cases) == list(
        valid_cases.values()
    )
    assert evaluate_expression(spark, values.parse_number("x"), invalid_inputs) == [
        None
    ] * len(invalid_inputs)


def test_format_as_integer_truncates_toward_zero_at_any_magnitude(spark):
    formatted = evaluate_expression(
        spark, values.format_as_integer("x"), [-3.7, -0.5, 28.99, 1e20], "double"
    )
    assert formatted == ["-3", "0", "28", "1" + "0" * 20]


def test_format_utc_and_start_of_period_ignore_session_time_zone(cramped):
    timestamps = [
        datetime(2025, 3, 30, 1, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    ]
    hour_expr = values.format_utc(
        values.start_of_period("x", 3600), "yyyy-MM-dd HH:mm:ss"
    )
    assert evaluate_expression(
        cramped, values.format_utc("x", "HH:mm:ss"), timestamps, "timestamp"
    ) == ["01:59:59", "23:59:59"]
    assert evaluate_expression(cramped, hour_expr, timestamps, "timestamp") == [
        "2025-03-30 01:00:00",
        "1969-12-31 23:00:00",
    ]


def test_labels_encode_in_class_order_and_round_trip(spark):
    raw_labels = ["RED", " yellow", "Green\xa0", "BLACK", "R", "2", "", None]
    code_expr = labels.class_code(labels.triage_class("x"))
    assert evaluate_expression(spark, code_expr, raw_labels) == [
        0,
        1,
        2,
        3,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, labels.class_name(code_expr), raw_labels)[:5] == [
        "RED",
        "YELLOW",
        "GREEN",
        "BLACK",
        None,
    ]


def test_parse_csv_fields_matches_standard_library(spark):
    rng = Random(3)
    lines = [
        format_csv_line(
            [
                "".join(rng.choices('a", \\é', k=rng.randrange(5)))
                for _ in range(rng.randrange(1, 6))
            ]
        )
        for _ in range(400)
    ]
    assert evaluate_expression(spark, parse_csv_fields("x"), lines) == list(
        csv.reader(lines)
    )


def test_parse_csv_fields_rejects_malformed_quoting_and_handles_long_lines(spark):
    assert (
        evaluate_expression(
            spark, parse_csv_fields("x"), ['"open', 'a"b', '"a"b', '"a" ,b', '"a\\"b"']
        )
        == [None] * 5
    )
    fields = ['"' * 50_000, *["a,b"] * 50_000]
    assert evaluate_expression(
        spark, parse_csv_fields("x"), [format_csv_line(fields)]
    ) == [fields]


def test_build_note_matches_documented_text(spark):
    # Synthetic patients.
    patients_df = local_table(
        spark,
        [
            ("AMBULANCE", " CHEST PAIN ", "Pain", 36.9, 130.0, 84.9, 82.0, 7.0),
            ("UNKNOWN", "None", "?", nan, None, None, None, None),
        ],
        "arrival_transport string, complaint string, avpu string, rr double, pulse double, "
        "systolic double, spo2 double, pain_score double",
    )
    full_note, missing_data_note = (
        row[0]
        for row in standardise(patients_df).selectExpr(notes.build_note()).collect()
    )
    assert full_note == (
        "Patient arrives via AMBULANCE presenting with CHEST PAIN. Patient exhibits altered mental status, "
        "responds only to painful stimuli, and does not follow verbal commands. Severe tachypnea noted with rapid "
        "labored breathing at 36 breaths/min and respiratory distress. Vitals reveal marked tachycardia with heart "
        "rate 130 bpm, hypotensive shock with unobtainable or profoundly low blood pressure, hypoxia with pulse "
        "oximetry of 82% on room air. Patient reports severe acute pain rated at 7/10."
    )
    assert (
        missing_data_note
        == f"Patient presented for emergency triage evaluation. Vitals reveal {notes.SHOCK_TEXT}."
    )
