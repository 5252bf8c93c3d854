"""Publishing results, and reading and writing CSV files."""

import csv
from random import Random
from types import SimpleNamespace

import pytest

from redtag.errors import InvalidInputError, MissingInputError
from redtag.operators.frames import local_table
from redtag.plans import assessments
from redtag.schema import LOG_COLUMNS
from redtag.sources import storage
from redtag.sources.csv_files import publish_csv, read_csv, read_uploaded_files
from redtag.sources.tables import read_table
from tests.support import list_published_files, collect_sorted_tuples


def csv_rows(file):
    with file.open(newline="", encoding="utf-8") as handle:
        return list(csv.reader(handle))


def test_failed_write_keeps_previous_version_current(spark, out):
    storage.publish_table(spark.range(3), out)
    with pytest.raises(RuntimeError), storage.publishing(spark, out) as version_dir:
        spark.range(99).write.parquet(version_dir)
        raise RuntimeError("stopped before the version was complete")
    assert storage.read_published(spark, out).count() == 3
    storage.publish_table(storage.read_published(spark, out).filter("id > 0"), out)
    assert collect_sorted_tuples(storage.read_published(spark, out)) == [(1,), (2,)]


def test_publishing_preserves_existing_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not ours")
    first_version_df = storage.publish_table(spark.range(1), str(tmp_path))
    storage.publish_table(spark.range(2), str(tmp_path))
    assert (tmp_path / "keep.txt").exists() and first_version_df.count() == 1


def test_checkpoints_and_outputs_use_configured_directory(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(storage.CHECKPOINT_DIR_KEY, str(tmp_path))
    assert storage.checkpoint_to_shared_dir(session.range(5)).count() == 5
    assert list(tmp_path.glob("*/rdd-*"))
    assert storage.resolve_output_dir(session, None).startswith(str(tmp_path))


def test_cluster_without_shared_directory_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_csv_round_trip_preserves_special_characters(spark, out):
    # Random strings built from characters that need special handling in CSV.
    rng = Random(4)
    rows = [
        tuple(
            "".join(rng.choices("a\", \\\n\r\t#é\xa0'", k=rng.randrange(1, 6)))
            for _ in range(3)
        )
        for _ in range(1500)
    ]
    version_dir = publish_csv(
        local_table(spark, rows, "a string, b string, c string"), out
    )
    assert sorted(map(tuple, read_csv(spark, version_dir).collect())) == sorted(rows)
    assert sorted(
        tuple(row)
        for file in list_published_files(spark, out)
        for row in csv_rows(file)[1:]
    ) == sorted(rows)


def test_log_export_preserves_append_order_across_files(cramped, awkward_dir, out):
    assessments.assessment_log_export(cramped, awkward_dir, out)
    rows_by_file = [
        csv_rows(file) for file in list_published_files(cramped, f"{out}/log_export")
    ]
    assert len(rows_by_file) > 1 and all(
        rows[0] == ["timestamp", *LOG_COLUMNS[1:]] for rows in rows_by_file
    )
    log_entries = collect_sorted_tuples(
        read_table(cramped, awkward_dir, "assessment_log"),
        "log_id",
        "subject_id",
        "predicted_triage",
    )
    assert [(row[1], row[27]) for rows in rows_by_file for row in rows[1:]] == [
        entry[1:] for entry in log_entries
    ]


def test_missing_log_replaces_previous_export_with_header_only_csv(
    spark, awkward_dir, tmp_path, out
):
    assessments.assessment_log_export(spark, awkward_dir, out)
    assert assessments.assessment_log_export(spark, str(tmp_path), out).count() == 0
    [[header]] = map(csv_rows, list_published_files(spark, f"{out}/log_export"))
    assert len(header) == 32 and header[0] == "timestamp"


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    lines = ["" if line_no % 7 == 3 else f"line {line_no}" for line_no in range(400)]
    (tmp_path / "12.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "ward.csv").write_text("\N{BYTE ORDER MARK}a\r\nb", newline="")
    lines_df = read_uploaded_files(session, str(tmp_path))
    assert collect_sorted_tuples(
        lines_df.filter("upload_id = 12"), "line_no", "line_text"
    ) == list(enumerate(lines))
    assert collect_sorted_tuples(
        lines_df.filter("file_name = 'ward.csv'"), "line_no", "line_text"
    ) == [(0, "a"), (1, "b")]
    (tmp_path / "012.csv").write_text("x\n")
    with pytest.raises(InvalidInputError, match="share an upload id"):
        read_uploaded_files(spark, str(tmp_path))
