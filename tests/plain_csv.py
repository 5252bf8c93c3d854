"""Pure-Python, line-by-line reference implementation of raw CSV parsing and prediction evaluation."""

import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

CLASSES = ("RED", "YELLOW", "GREEN", "BLACK")
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_FIELD_PATTERN = r'"(?:[^"]|"")*+"|[^",]*'
_RECORD_PATTERN = re.compile(rf"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*")
_PREDICTION_COLUMN_ALIASES = (
    ("Patient ID", "subject_id", "patient_id", "PatientID", "id", "ID"),
    (
        "Predicted Triage",
        "predicted_triage",
        "prediction",
        "Prediction",
        "predicted",
        "Predicted",
    ),
)
_TRUTH_COLUMN_ALIASES = (
    ("subject_id", "Patient ID", "patient_id", "PatientID", "id", "ID"),
    (
        "start_category",
        "triage_label",
        "Actual Outcome",
        "actual_triage",
        "Actual",
        "actual",
    )
    + ("target", "Target", "label", "Label"),
)


def read_upload_lines(data_dir: str, table: str) -> dict[int, list[tuple[int, str]]]:
    """Return each upload's (line number, text) pairs in line order, keyed by upload ID."""
    lines_by_upload = defaultdict(list)
    for row in (
        pq.read_table(Path(data_dir, f"{table}.parquet")).sort_by("line_no").to_pylist()
    ):
        lines_by_upload[row["upload_id"]].append((row["line_no"], row["line_text"]))
    return dict(lines_by_upload)


def entries(lines: list[tuple[int, str]]) -> list[tuple[int, int, str]]:
    """Group lines into CSV records and return each record's first line number, last line number and text."""
    line_numbers, texts = map(list, zip(*lines))
    texts[0] = texts[0].removeprefix("\N{BYTE ORDER MARK}")
    records, first = [], 0
    while first < len(texts):
        candidate_ends = (
            last
            for last in range(first, len(texts))
            if last == first or '"' in texts[last]
        )
        last = next(
            (
                last
                for last in candidate_ends
                if _RECORD_PATTERN.fullmatch("\n".join(texts[first : last + 1]))
            ),
            first,
        )
        if texts[first]:
            records.append(
                (
                    line_numbers[first],
                    line_numbers[last],
                    "\n".join(texts[first : last + 1]),
                )
            )
        first = last + 1
    return records


def _parse_fields(text: str) -> list[str] | None:
    raw_fields = (
        re.findall(rf"({_FIELD_PATTERN}),", text + ",")
        if _RECORD_PATTERN.fullmatch(text)
        else None
    )
    return raw_fields and [
        field[1:-1].replace('""', '"') if field.startswith('"') else field
        for field in raw_fields
    ]


def parse_csv_lines(
    lines: list[tuple[int, str]],
) -> tuple[list[str], list[tuple[int, int, dict | None]]]:
    """Return the column names and each data record's line range and non-null fields (None if malformed)."""
    header, *records = entries(lines) or [(0, 0, '"')]
    columns, rows = _parse_fields(header[2]) or [], []
    for first, last, text in records:
        fields = _parse_fields(text)
        values = (
            fields
            and len(fields) <= len(columns)
            and dict(reversed(list(zip(columns, fields))))
        )
        rows.append(
            (
                first,
                last,
                (
                    {k: v for k, v in values.items() if v not in NULL_TOKENS}
                    if values
                    else None
                ),
            )
        )
    return columns, rows


def _parse_label_file(lines, column_aliases):
    columns, rows = parse_csv_lines(lines)
    id_col, label_col = (
        next((name for name in aliases if name in columns), None)
        for aliases in column_aliases
    )
    values = [fields or {} for *_, fields in rows]
    normalized_rows = [
        (row.get(id_col, "").strip(), row.get(label_col, "").strip().upper())
        for row in values
    ]
    return label_col, normalized_rows, sum(fields is None for *_, fields in rows)


def evaluate_predictions(prediction_lines, truth_lines) -> tuple:
    """Return the status, match method, prediction and truth row counts, malformed row count and confusion counts."""
    if not (prediction_lines and truth_lines):
        return "unpaired", *[None] * 5
    prediction_col, pred_rows, n_malformed_pred = _parse_label_file(
        prediction_lines, _PREDICTION_COLUMN_ALIASES
    )
    truth_col, truth_rows, n_malformed_truth = _parse_label_file(
        truth_lines, _TRUTH_COLUMN_ALIASES
    )
    id_matches = [
        (actual, predicted)
        for pred_id, predicted in pred_rows
        for truth_id, actual in truth_rows
        if pred_id and pred_id == truth_id
    ]
    pairs = id_matches or [
        (actual, predicted)
        for (_, predicted), (_, actual) in zip(pred_rows, truth_rows)
    ]
    confusion = [
        pairs.count((actual, predicted)) for actual in CLASSES for predicted in CLASSES
    ]
    checks = {
        "no_prediction_column": prediction_col,
        "no_truth_column": truth_col,
        "no_valid_pairs": any(confusion),
    }
    if status := next(
        (status for status, passed in checks.items() if not passed), None
    ):
        return status, *[None] * 5
    return (
        "ok",
        "id" if id_matches else "position",
        len(pred_rows),
        len(truth_rows),
        n_malformed_pred + n_malformed_truth,
        confusion,
    )
