"""Serving requests with a trained model, and appending to and compacting the request log."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from redtag.plans import models
from redtag.sources.appended_tables import AppendOnlyTable
from redtag.sources.storage import Version
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def model_dir(spark, small_dir, tmp_path_factory):
    return models.ensure_model(spark, small_dir, str(tmp_path_factory.mktemp("model")))


def make_request(request_id, **body):
    """Build a synthetic request record with a JSON body."""
    body_json = json.dumps({"subject_id": f"new {request_id}", "heartrate": 88} | body)
    return {
        "request_id": request_id,
        "received_at": datetime(2025, 4, 1, tzinfo=UTC),
        "request_body": body_json,
    }


def numbers(spark, table_dir):
    return AppendOnlyTable(spark, table_dir, "id bigint", "id")


def test_appends_use_tiered_merges_to_limit_segment_count(spark, out, monkeypatch):
    monkeypatch.setattr("redtag.sources.appended_tables.MERGE_FAN_IN", 3)
    table = numbers(spark, out)
    for batch_id in range(1, 15):
        assert table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert [segment[:2] for segment in table.segments()] == [
        (14, 14),
        (13, 13),
        (10, 12),
        (1, 9),
    ]
    assert (
        collect_sorted_tuples(table.read()) == [(n,) for n in range(1, 15)]
        and len(list(Path(out).iterdir())) == 7
    )


def test_compaction_tolerates_failures_replays_and_concurrent_appends(
    spark, out, monkeypatch
):
    table = numbers(spark, out)
    original_complete = Version.complete
    for batch_id in (1, 2, 3):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Version, "complete", lambda version: 1 / 0)
        table.compact()
    assert collect_sorted_tuples(table.read()) == [(1,), (2,), (3,)]

    def complete_after_concurrent_append(version):
        monkeypatch.setattr(Version, "complete", original_complete)
        table.append(spark.range(4, 5), 4)
        original_complete(version)

    monkeypatch.setattr(Version, "complete", complete_after_concurrent_append)
    table.compact()
    assert not table.append(spark.range(2, 3), 2)
    assert [segment[:2] for segment in table.segments()] == [(4, 4), (1, 3)]
    table.compact()
    segments = table.segments()
    table.compact()
    assert table.segments() == segments and collect_sorted_tuples(table.read()) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_compaction_deletes_only_directories_written_by_same_instance(spark, out):
    numbers(spark, out).append(spark.range(8), 1)
    [existing_dir], table = Path(out).iterdir(), numbers(spark, out)
    table.append(spark.range(8, 9), 2)
    table.compact()
    assert table.superseded() == [str(existing_dir)] and table.read().count() == 9
