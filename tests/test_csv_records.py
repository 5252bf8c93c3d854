"""Tests for CSV records that span lines and partitions, and for reconciling predictions with ground truth."""

import csv
from random import Random

import pytest

from redtag.errors import InvalidInputError
from redtag.operators.csv_records import csv_entries
from redtag.operators.frames import local_table
from redtag.plans import reconciliation, uploads
from redtag.sources.csv_files import read_csv
from redtag.sources.storage import read_published
from tests import plain_csv
from tests.support import read_published_json_lines, collect_sorted_tuples


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_csv_entries_match_reference_parser_regardless_of_partitioning(
    request, session
):
    # Synthetic files built from quoting edge cases, with non-contiguous line numbers.
    rng = Random(9)
    fragments = [
        '"',
        '"',
        '"',
        '""',
        ",",
        '","',
        "a",
        "",
        "",
        "\r",
        "\N{BYTE ORDER MARK}",
    ]
    files = {
        upload_id: [
            (
                line_no,
                "".join(rng.choices(fragments, k=rng.randrange(1, 2 + upload_id % 4))),
            )
            for line_no in sorted(rng.sample(range(-9, 50), rng.randrange(1, 40)))
        ]
        for upload_id in range(400)
    }
    rows = [(upload_id, *line) for upload_id, lines in files.items() for line in lines]
    lines_df = local_table(
        request.getfixturevalue(session),
        rows,
        "upload_id long, line_no long, line_text string",
    )
    expected = [
        (upload_id, *entry, index == 0)
        for upload_id, lines in files.items()
        for index, entry in enumerate(plain_csv.entries(lines))
    ]
    assert (
        collect_sorted_tuples(
            csv_entries(lines_df),
            "upload_id",
            "line_no",
            "last_line_no",
            "line_text",
            "is_header",
        )
        == expected
    )


def test_check_files_matches_reference_implementation(spark, medium_dir):
    predictions, ground_truth = (
        plain_csv.read_upload_lines(medium_dir, table)
        for table in ("prediction_lines", "outcome_lines")
    )
    expected = [
        (
            upload_id,
            *plain_csv.evaluate_predictions(
                predictions.get(upload_id), ground_truth.get(upload_id)
            ),
        )
        for upload_id in sorted(predictions | ground_truth)
    ]
    columns = "upload_id status matched_by total_in_predictions total_in_ground_truth unreadable_rows confusion"
    assert (
        collect_sorted_tuples(
            reconciliation.check_files(spark, medium_dir), *columns.split()
        )
        == expected
    )
    assert len({row[1] for row in expected}) >= 4


def test_multiline_predict_returns_one_result_with_note_per_valid_row(
    spark, medium_dir, out
):
    expected = []
    for upload_id, lines in sorted(
        plain_csv.read_upload_lines(medium_dir, "outcome_lines").items()
    ):
        columns, rows = plain_csv.parse_csv_lines(lines)
        id_column = next(
            (
                name
                for name in ("subject_id", "Patient ID", "patient_id")
                if name in columns
            ),
            None,
        )
        for position, (first_line_no, last_line_no, fields) in enumerate(
            (row for row in rows if row[2] is not None), 1
        ):
            patient_id = fields.get(id_column) if id_column else f"PAT_{position:04d}"
            expected.append(
                (
                    upload_id,
                    first_line_no,
                    last_line_no,
                    patient_id,
                    fields.get("description"),
                )
            )
    results_df = uploads.upload_multiline_predict(spark, medium_dir, out)
    assert collect_sorted_tuples(results_df, *results_df.columns[:5]) == expected
    reports = read_published_json_lines(spark, f"{out}/upload_reports")
    assert sum(report["total_patients"] for report in reports) == len(expected)


def test_empty_line_tables_produce_empty_results(spark, tmp_path, small_dir):
    for name in ("prediction_lines", "outcome_lines", "model_weights"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        df.limit(99 * (name == "model_weights")).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert reconciliation.check_files(spark, str(tmp_path)).isEmpty()
    assert uploads.upload_multiline_predict(spark, str(tmp_path)).isEmpty()


def test_failed_checks_report_errors_and_malformed_line_preserves_row_positions(
    spark, tmp_path, out
):
    # Synthetic files, one of them deliberately corrupted.
    files = {
        "sent/1.csv": 'prediction\nRED\n"GREEN\nBLACK\nYELLOW\n',
        "known/1.csv": "label\nRED\nGREEN\nBLACK\nYELLOW\n",
        "sent/2.csv": "prediction\nRED\n",
        "sent/3/part-0.csv": "prediction\nRED\n",
        "sent/3/part-1.csv": "prediction\nRED\n",
        "known/3.csv": "ward,outcome\n7,RED\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    checks_df = reconciliation.check_csv_files(
        spark, str(tmp_path / "sent"), str(tmp_path / "known"), out
    )
    assert collect_sorted_tuples(
        checks_df, "upload_id", "status", "matched_rows", "unreadable_rows", "accuracy"
    ) == [
        (1, "ok", 3, 1, 1.0),
        (2, "unpaired", None, None, None),
        (3, "no_truth_column", None, None, None),
    ]
    errors = {
        report["upload_id"]: report["error"]
        for report in read_published_json_lines(spark, f"{out}/check_reports")
    }
    assert (
        errors[1] is None
        and "No truth file" in errors[2]
        and errors[3].endswith("Found: ward, outcome")
    )
    assert collect_sorted_tuples(read_published(spark, f"{out}/quarantine")) == [
        ("predictions", 1, 2, '"GREEN', "bad_quoting")
    ]


@pytest.mark.parametrize(
    ("second", "message"),
    [("b,a\n1,2\n", "header of .* differs"), ("a,b\n1,2,3\n", "Line 4")],
)
def test_read_csv_rejects_mismatched_header_or_malformed_row(
    spark, tmp_path, second, message
):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text(second)
    with pytest.raises(InvalidInputError, match=message):
        read_csv(spark, str(tmp_path))
