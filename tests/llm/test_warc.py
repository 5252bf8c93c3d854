"""Tests for writing and reading WARC archives in seekable Zstandard bundles."""

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from redtag.errors import InvalidInputError, MissingInputError
from redtag.llm import queries, queries_sql
from redtag.llm.seekable import SeekableReader, SeekableWriter
from redtag.llm.warc import Archive, Layout
from redtag.llm.warc_records import RecordIdentity, format_record, parse_record
from redtag.operators.frames import local_table
from tests.llm.support import (
    collect_multiset,
    prose,
    run_corpus_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né😀\x00"
PAGES = [
    *((n, f"http://example.com/{n}", prose(n, 300)) for n in range(100, 160)),
    *((n, "http://example.com/moved", "<p>gone</p>") for n in range(200, 230)),
    (1, None, None),
    (2, "http://example.com/a b\r\nWARC-Type: é", ""),
    (3, "", WARC_LIKE_PAYLOAD),
    (3, "", WARC_LIKE_PAYLOAD),
    (None, None, WARC_LIKE_PAYLOAD),
    (None, None, "only a page without an id has this"),
    (4, "http://example.com/long", prose(4, 300_000)),
]


@pytest.fixture(scope="module")
def archive(cramped, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "crawl of 50% é")
    pages_df = add_conflicting_columns(local_table(cramped, PAGES, SCHEMA))
    layout = Layout(frame_bytes=8_000, bundle_bytes=6_000)
    Archive.write(
        pages_df,
        path,
        captured_at=datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC),
        layout=layout,
    )
    return Archive.open(cramped, path)


def test_round_trip_restores_all_pages_and_deduplicates_payloads(archive):
    records = archive.read().collect()
    payloads = {
        record.record_id: record.payload
        for record in records
        if record.record_type == "response"
    }
    restored = [
        (record.page_id, payloads[record.refers_to_record or record.record_id])
        for record in records
    ]
    assert sorted(restored, key=repr) == sorted(
        ((page_id, (html or "").encode()) for page_id, _, html in PAGES), key=repr
    )
    assert len(payloads) == len({html or "" for *_, html in PAGES})
    assert len({record.record_id for record in records}) == len(PAGES)
    for record, (_, payload) in zip(records, restored):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (record.payload_bytes, record.payload_digest) == (len(payload), digest)
    revisits = {
        (record.page_id, record.refers_to)
        for record in records
        if record.record_type == "revisit"
    }
    assert revisits == {(2, 1), (3, 3), (None, 3), *((n, 200) for n in range(201, 230))}


def test_reads_individual_records_by_id(archive):
    record_ids_df = archive.index.filter("page_id IN (1, 2)").select("record_id")
    assert collect_multiset(archive.read(record_ids_df), "page_id", "url") == {
        (1, "about:blank"): 1,
        (2, "http://example.com/a%20b%0D%0AWARC-Type:%20%C3%A9"): 1,
    }


def test_bundles_are_valid_zstandard_files_with_seek_table(archive):
    entries = archive.index.collect()
    assert (
        len({entry.bundle for entry in entries}) > 4
        and max(entry.frame for entry in entries) > 0
    )
    for entry in entries:
        data = Path(archive.folder, "bundles", entry.bundle).read_bytes()
        n_frames, _, magic = struct.unpack("<IBI", data[-9:])
        frame_sizes = [
            decompressed_size
            for _, decompressed_size in struct.iter_unpack(
                "<II", data[-9 - 8 * n_frames : -9]
            )
        ]
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        record = decompressed[sum(frame_sizes[: entry.frame]) + entry.offset :][
            : entry.length
        ]
        assert magic == 0x8F92EAB1 and len(decompressed) == sum(frame_sizes)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert (
            f"WARC-Record-ID: <{entry.record_id}>\r\nWARC-Date: 2024-05-06T07:08:09Z".encode()
            in record
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, out):
    pages_df = local_table(
        spark, [(1, "u", "éa"), (2, "u", "éa"), (3, "u", "ab"), (4, "u", "ab")], SCHEMA
    )
    records_df = Archive.write(pages_df, out, min_revisit_bytes=3).read()
    assert set(collect_multiset(records_df, "page_id", "refers_to")) == {
        (1, None),
        (2, 1),
        (3, None),
        (4, None),
    }


def test_duplicate_rows_are_distributed_across_write_tasks(cramped, out):
    pages_df = local_table(
        cramped,
        [(7, "u", "same")] * 41 + [(7, None, "same")] + [(8, "u", "x")] * 9,
        SCHEMA,
    )
    written_archive = Archive.write(pages_df, out, min_revisit_bytes=2)
    assert collect_multiset(
        written_archive.read(),
        "page_id",
        "url",
        "record_type",
        "payload_bytes",
        "refers_to",
    ) == {
        (7, "about:blank", "response", 4, None): 1,
        (7, "u", "revisit", 4, 7): 41,
        (8, "u", "response", 1, None): 9,
    }
    assert len(collect_multiset(written_archive.index, "record_id")) == 51
    assert (
        max(
            collect_multiset(
                written_archive.index.filter("page_id = 7"), "bundle"
            ).values()
        )
        < 21
    )


def test_record_ids_are_independent_of_input_order_and_partitioning(
    spark, archive, out
):
    rewritten_archive = Archive.write(
        local_table(spark, PAGES[::-1], SCHEMA).repartition(5), out
    )
    columns = "record_id", "page_id", "url", "refers_to_record"
    assert collect_multiset(rewritten_archive.read(), *columns) == collect_multiset(
        archive.read(), *columns
    )


def test_read_ignores_orphan_files_from_failed_tasks(spark, out):
    written_archive = Archive.write(local_table(spark, PAGES[:5], SCHEMA), out)
    Path(written_archive.folder, "bundles", "half-written.warc.zst").write_bytes(
        b"\x28\xb5\x2f\xfd"
    )
    assert written_archive.read().count() == 5


def test_missing_archive_raises_and_empty_archive_has_no_records(spark, out):
    with pytest.raises(MissingInputError):
        Archive.open(spark, out)
    assert Archive.write(local_table(spark, [], SCHEMA), out).read().collect() == []


def test_corruption_is_detected_and_other_frames_remain_readable():
    file = io.BytesIO()
    writer = SeekableWriter(file, frame_bytes=10, level=3)
    assert [
        writer.append(record) for record in (b"first", b"and second", b"third")
    ] == [(0, 0), (0, 5), (1, 0)]
    writer.finish()
    size = file.tell()
    file.getbuffer()[12] ^= 1
    assert SeekableReader(file, size).frame(1) == b"third"
    with pytest.raises(zstandard.ZstdError):
        SeekableReader(file, size).frame(0)
    with pytest.raises(InvalidInputError):
        SeekableReader(file, size - 1)
    with pytest.raises(InvalidInputError):
        parse_record(
            format_record(RecordIdentity("urn:x", 1), "u", "now", b"payload").replace(
                b"payload", b"paylord"
            )
        )


def test_archive_round_trip_report_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(queries_sql.ARCHIVED_RECORDS_SQL, medium_dir)
    assert_same_rows(queries.archive_round_trip(spark, medium_dir), expected)
