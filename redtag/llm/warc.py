"""Archive web pages as WARC records in seekable Zstandard bundles, with random-access reads.

An archive is a directory of ``.warc.zst`` bundles and a Parquet index that maps each record ID to its
bundle, frame and offset within that frame. Reading a record decompresses only that frame.

Revisit records are written from digests alone, so no task receives every copy of a heavily duplicated page.

Tasks write bundles directly to any file system PyArrow supports. Each task attempt uses new file names and
Spark commits the index rows of only one attempt, so the index never references a failed attempt's output.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from redtag.errors import MissingInputError
from redtag.llm.intermediates import checkpoint_compacted
from redtag.llm.seekable import SeekableReader, SeekableWriter
from redtag.llm.warc_records import (
    RECORD_SCHEMA,
    RecordIdentity,
    PayloadReference,
    format_record,
    parse_record,
)
from redtag.llm.workers import Batches, map_batches
from redtag.session import max_task_rows
from redtag.sources.storage import (
    checkpoint_to_shared_dir,
    get_current_version_dir,
    get_qualified_uri,
    publishing,
)

_INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"
_BYTES_PER_READER = 128 << 20


@dataclass(frozen=True)
class Layout:
    """Bundle size and compression settings. Smaller frames speed up point lookups; larger ones compress better."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 256 << 20
    level: int = 3


def _rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _with_payload_keys(pages_df: DataFrame) -> DataFrame:
    """Select ``payload``, its hash as ``content``, and a ``page`` struct that sorts the preferred response first."""
    page_id = F.col("page_id").cast("long")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.col("url").cast("string").alias("url")
    page = F.struct(page_id.isNull().alias("has_no_id"), page_id.alias("page_id"), url)
    return pages_df.select(
        page.alias("page"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )


def _original_records(keyed_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Deduplicate revisit-eligible payloads to one response each. A task shuffles each distinct payload only once."""
    copy_number = F.row_number().over(Window.partitionBy("content").orderBy("page"))
    return (
        keyed_df.where(F.length("payload") >= min_revisit_bytes)
        .withColumn("copy", copy_number)
        .where("copy = 1")
    )


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Number the duplicate rows of a checkpointed DataFrame, starting at 1.

    To avoid skew, duplicates are counted and then regenerated in ranges distributed across tasks.
    """
    range_size = max_task_rows(df.sparkSession)
    ranges_df = (
        df.groupBy(*df.columns)
        .count()
        .withColumn("first", F.expr(f"explode(sequence(1, count, {range_size}))"))
    )
    repartitioned_df = ranges_df.repartition(
        1 + df.count() // range_size, *ranges_df.columns
    )
    return repartitioned_df.selectExpr(
        *df.columns,
        f"explode(sequence(first, least(first + {range_size - 1}, count))) AS copy",
    )


def _revisit_and_small_records(
    keyed_df: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Return revisit rows (an ``original`` reference and no payload) and pages too small to deduplicate."""
    size = F.length("payload")
    metadata_cols = size.alias("payload_bytes"), F.unhex(F.sha1("payload")).alias(
        "sha1"
    )
    small_payload = F.when(size < min_revisit_bytes, F.col("payload")).alias("payload")
    metadata_df = checkpoint_to_shared_dir(
        keyed_df.select("page", "content", small_payload, *metadata_cols)
    )
    by_content = metadata_df.where("payload IS NULL").groupBy("content")
    counts_df = by_content.agg(F.min("page").alias("original"), F.count("*").alias("n"))
    duplicates_df = checkpoint_compacted(counts_df.where("n > 1").drop("n"))
    # Checkpoint before grouping so Spark can split the skewed join partition of a heavily duplicated payload.
    candidates_df = checkpoint_compacted(
        metadata_df.join(duplicates_df, "content", "left").where(
            "original IS NOT NULL OR payload IS NOT NULL"
        )
    )
    return _with_copy_numbers(candidates_df).where("copy > 1 OR NOT page <=> original")


def _build_record_identity(
    page: dict, content_hash: bytes, copy_number: int = 1
) -> RecordIdentity:
    name = json.dumps([page["page_id"], page["url"], content_hash.hex(), copy_number])
    return RecordIdentity(uuid.uuid5(uuid.NAMESPACE_URL, name).urn, page["page_id"])


def _serialize_row(row: dict, date: str) -> tuple[RecordIdentity, bytes]:
    identity = _build_record_identity(row["page"], row["content"], row["copy"])
    body = row["payload"]
    if row["original"]:
        body = PayloadReference(
            _build_record_identity(row["original"], row["content"]),
            row["payload_bytes"],
            row["sha1"],
        )
    return identity, format_record(identity, row["page"]["url"], date, body)


def _write_bundles(
    batches: Batches, folder_uri: str, date: str, layout: Layout, schema: pa.Schema
) -> Batches:
    file_system, folder = FileSystem.from_uri(folder_uri)
    pages = _rows(batches)
    for first_page in pages:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        index_entries = []
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            f"{folder}/{bundle}", compression=None
        ) as file:
            writer = SeekableWriter(file, layout.frame_bytes, layout.level)
            for page in chain([first_page], pages):
                identity, record = _serialize_row(page, date)
                index_entries.append(
                    (*identity, bundle, *writer.append(record), len(record))
                )
                if writer.stored_bytes >= layout.bundle_bytes:
                    break
            writer.finish()
        yield pa.record_batch(list(zip(*index_entries)), schema)


def _read_records(batches: Batches, folder_uri: str, schema: pa.Schema) -> Batches:
    file_system, folder = FileSystem.from_uri(folder_uri)
    for bundle, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
        with file_system.open_input_file(f"{folder}/{bundle}") as file:
            reader = SeekableReader(file, file.size())
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame, byte_ranges = reader.frame(frame_index), map(
                    itemgetter("offset", "length"), frame_entries
                )
                records = [
                    parse_record(frame[offset : offset + length])
                    for offset, length in byte_ranges
                ]
                yield pa.record_batch(list(zip(*records)), schema)


@dataclass(frozen=True)
class Archive:
    """A fully written version of a WARC archive."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages_df: DataFrame,
        path: str,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        layout: Layout = Layout(),
    ) -> "Archive":
        """Publish one record per row of ``page_id``, ``url`` and ``html``; other columns are ignored.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest ID becomes
        the response record and the rest, including duplicate rows, become revisit records. Null IDs sort last.
        Null HTML is written as an empty payload. Whitespace and non-ASCII characters in URLs are percent-encoded,
        and a missing URL defaults to ``about:blank``. Empty input produces an archive with no bundles.
        """
        spark = pages_df.sparkSession
        keyed_df = _with_payload_keys(pages_df)
        revisit_and_small_df = _revisit_and_small_records(keyed_df, min_revisit_bytes)
        records_df = _original_records(keyed_df, min_revisit_bytes).unionByName(
            revisit_and_small_df, allowMissingColumns=True
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))
        with publishing(spark, path) as folder:
            uri = get_qualified_uri(spark, f"{folder}/bundles")
            index_df = map_batches(
                records_df,
                lambda batches: _write_bundles(batches, uri, date, layout, schema),
                _INDEX_SCHEMA,
            )
            index_df.write.parquet(f"{folder}/index")
        return cls(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Archive":
        """Open the latest archive version published at ``path``."""
        folder = get_current_version_dir(spark, path)
        if folder is None:
            raise MissingInputError(f"No archive has been published at {path}.")
        return cls(spark, folder)

    @property
    def index(self) -> DataFrame:
        """The record index: ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all records, or only those matching the ``record_id`` or ``page_id`` values in ``keys_df``.

        The output columns are the fields of ``Record``. Every payload is validated against its digest.
        """
        index_df = (
            self.index
            if keys_df is None
            else checkpoint_compacted(
                self.index.join(keys_df, keys_df.columns, "left_semi")
            )
        )
        # Index rows are tiny, so size partitions by the records they point to.
        n_bytes = index_df.agg(F.sum("length")).first()[0] or 0
        n_partitions = max(
            self.spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_READER
        )
        sorted_df = index_df.repartition(
            n_partitions, "bundle", "frame"
        ).sortWithinPartitions("bundle", "frame", "offset")
        uri = get_qualified_uri(self.spark, f"{self.folder}/bundles")
        schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
        return map_batches(
            sorted_df,
            lambda batches: _read_records(batches, uri, schema),
            RECORD_SCHEMA,
        )
