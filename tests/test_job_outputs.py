"""Tests for the side outputs and failure modes of the batch jobs.

The CSV files written here contain synthetic test data.
"""

import pytest

from redtag.errors import DataQualityError, MissingInputError
from redtag.plans import assessments, notes, profiles, readings, reconciliation, uploads
from redtag.sources.documents import load_document
from redtag.sources.storage import get_current_version_dir, read_published
from redtag.sources.tables import read_table, read_test, read_train
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    read_published_json_lines,
    collect_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [
        uploads.upload_batch_predict,
        reconciliation.check_unscored_upload,
    ],
)
def test_scoring_jobs_raise_when_model_is_missing(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="model is absent"):
        job(spark, str(tmp_path))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="train_encounters is absent"):
        profiles.dataset_inspection_report(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "message"),
    [
        (profiles.leakage_check, r"share \d+ patients"),
    ],
)
def test_strict_checks_raise_data_quality_error_with_details(
    spark, awkward_dir, job, message
):
    with pytest.raises(DataQualityError, match=message):
        job(spark, awkward_dir, strict=True)


def test_inspection_report_includes_column_roles_and_rounds_to_two_decimals(
    spark, awkward_dir, out
):
    profiles.dataset_inspection_report(spark, awkward_dir, out)
    document = load_document(spark, f"{out}/inspection")
    roles = {column["role"] for column in document["columns"]}
    assert roles == {"identifier", "numeric", "categorical", "text", "target"}
    mean = document["figures"]["numeric"]["heartrate"]["mean"]
    assert (
        mean == round(mean, 2)
        and document["figures"]["shape"]["table"]["duplicate_rows"] >= 3
    )


def test_train_test_compare_reports_shapes_first_rows_and_target(
    spark, awkward_dir, out
):
    profiles.train_test_compare(spark, awkward_dir, out)
    document = load_document(spark, f"{out}/comparison")
    assert document["target"] == "start_category"
    assert (document["train"]["n_rows"], document["test"]["n_columns"]) == (96, 39)
    assert len(document["test"]["first_rows"]) == 3
    assert ("PENDING",) in collect_sorted_tuples(
        read_published(spark, f"{out}/target_counts"), "category"
    )


def test_add_descriptions_preserves_other_columns_and_is_idempotent(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path / "data",
        train_encounters=generate_edge_case_tables()["train_encounters"],
    )
    copy_dir = str(tmp_path / "training")
    descriptions_df = notes.dataset_add_descriptions(spark, data_dir, out, copy_dir)
    assert collect_sorted_tuples(descriptions_df.select("dataset").distinct()) == [
        ("train",)
    ]
    enriched_df = read_train(spark, out)
    assert_same_rows(
        enriched_df.drop("description"), read_train(spark, data_dir).drop("description")
    )
    assert_same_rows(read_train(spark, copy_dir), enriched_df)
    notes.dataset_add_descriptions(spark, out, out)
    assert_same_rows(read_train(spark, out), enriched_df)


def test_retriage_from_readings_is_idempotent(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables())
    assert (
        readings.retriage_from_readings(spark, data_dir, data_dir)
        .filter("changed")
        .count()
        > 0
    )
    refreshed_df = read_test(spark, data_dir)
    assert (
        readings.retriage_from_readings(spark, data_dir, data_dir)
        .filter("changed")
        .count()
        == 0
    )
    assert_same_rows(read_test(spark, data_dir), refreshed_df)


def test_accepted_requests_are_typed_and_rejected_requests_keep_raw_body(
    spark, awkward_dir, out
):
    assessments.request_validate(spark, awkward_dir, out)
    version_dir = get_current_version_dir(spark, f"{out}/requests")
    assert (88.0, 9.0, 100.0) in collect_sorted_tuples(
        spark.read.parquet(f"{version_dir}/accepted=true"), "heartrate", "sbp", "o2sat"
    )
    rejected = collect_sorted_tuples(
        spark.read.parquet(f"{version_dir}/accepted=false"), "request_body", "reason"
    )
    assert ('{"gcs_total":25}', "gcs_range") in rejected and (
        '{"heartrate":80} trailing',
        "bad_json",
    ) in rejected


def test_every_line_is_either_a_record_or_quarantined(spark, awkward_dir, out):
    quarantined_df = uploads.upload_quarantine(spark, awkward_dir, out)
    records_df = spark.read.parquet(
        f"{get_current_version_dir(spark, f'{out}/vetted_lines')}/status=record"
    )
    lines_df = read_table(spark, awkward_dir, "upload_lines").filter(
        "line_no > 0 AND line_text != ''"
    )
    assert_same_rows(records_df.union(quarantined_df).drop("reason"), lines_df)


def test_batch_predict_parses_each_file_with_its_own_header(
    spark, small_dir, tmp_path, out
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text(
        'pulse,rr,complaint,Actual\n0,0,CRASH,black\n"broken\n72,16,RASH,\n'
    )
    (input_dir / "2.csv").write_text("description,subject_id\ntyped by staff,A7\n,A8\n")
    uploads.upload_batch_predict(spark, small_dir, out, str(input_dir))
    first, second = uploads.upload_results(spark, out, 1).collect()
    assert (first.patient_id, first.actual_triage) == ("PAT_0001", "BLACK")
    assert (second.patient_id, second.is_correct) == ("PAT_0002", None)
    assert first.description.startswith(
        "Patient presented with CRASH. Patient is unresponsive"
    )
    preserved_notes = collect_sorted_tuples(
        uploads.upload_results(spark, out, 2), "patient_id", "description"
    )
    assert preserved_notes == [("A7", "typed by staff"), ("A8", None)]
    assert collect_sorted_tuples(read_published(spark, f"{out}/quarantine")) == [
        (1, 2, '"broken', "bad_quoting")
    ]
    assert collect_sorted_tuples(read_published(spark, f"{out}/upload_files")) == [
        (1, "1.csv"),
        (2, "2.csv"),
    ]


def test_batch_report_writes_nested_report_per_upload(spark, awkward_dir, out):
    summaries = {
        row.upload_id: row
        for row in uploads.upload_batch_report(spark, awkward_dir, out).collect()
    }
    reports = {
        report["upload_id"]: report
        for report in read_published_json_lines(spark, f"{out}/upload_reports")
    }
    assert reports.keys() == summaries.keys()
    assert reports[102]["accuracy"] == round(summaries[102].accuracy, 4)
    assert [
        n for row in reports[102]["confusion_matrix"].values() for n in row.values()
    ] == summaries[102].confusion
    assert reports[106]["actual_distribution"] is None


def test_check_with_no_valid_pairs_fails_without_affecting_other_uploads(
    spark, awkward_dir, out
):
    checks_df = reconciliation.check_predictions_report(spark, awkward_dir, out)
    reports = {
        report["upload_id"]: report
        for report in read_published_json_lines(spark, f"{out}/check_reports")
    }
    statuses = {upload_id: report["status"] for upload_id, report in reports.items()}
    assert statuses == {1: "checked", 2: "checked", 3: "checked", 6: "failed"}
    assert sum(reports[1]["actual_distribution"].values()) == reports[1]["matched_rows"]
    assert read_published(spark, f"{out}/checked_pairs").count() == sum(
        row.matched_rows for row in checks_df.collect()
    )


def test_check_csv_files_resolves_column_aliases(spark, tmp_path, out):
    (tmp_path / "mine.csv").write_text(
        "Prediction,PatientID,RED Probability\ngreen, 1,0.1\nRED,2,0.9\nRED,9,0.5\n"
    )
    (tmp_path / "true.csv").write_text("id,Label\n2,red\n1,RED\n")
    paths = str(tmp_path / "mine.csv"), str(tmp_path / "true.csv")
    report = reconciliation.check_csv_files(spark, *paths, out).first()
    assert (
        report.matched_by,
        report.matched_rows,
        report.accuracy,
        report.total_cost,
    ) == ("id", 2, 0.5, 10)
    pairs_df = read_published(spark, f"{out}/checked_pairs")
    assert collect_sorted_tuples(pairs_df, "patient_id", "red_probability") == [
        ("1", 0.1),
        ("2", 0.9),
    ]


def test_file_without_predictions_is_scored_before_reconciliation(
    spark, small_dir, tmp_path, out
):
    (tmp_path / "mine.csv").write_text("hr\n70\n80\n90\n")
    (tmp_path / "true.csv").write_text("triage_label\nGREEN\nRED\n")
    paths = str(tmp_path / "mine.csv"), str(tmp_path / "true.csv")
    report = reconciliation.check_csv_files(spark, *paths, out, small_dir).first()
    assert (report.matched_by, report.total_in_predictions, report.matched_rows) == (
        "position",
        3,
        2,
    )
