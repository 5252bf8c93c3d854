"""An append-only table with sequence-numbered appends and incremental compaction.

The table consists of *segments*: version directories that each hold a range of appends ending at their version
number. A merged segment atomically replaces the segments it covers when it is marked complete, so every row
stays readable exactly once after an interruption at any point. Appends made in the meantime follow that segment.
"""

import logging
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from redtag.operators.frames import local_table
from redtag.sources.storage import (
    COMPLETE_MARKER,
    Version,
    exists,
    read_text,
    stored_bytes,
    list_version_dirs,
    write_text,
)

# Number of segments in one compaction tier that are merged into a single segment of the next. Each row is
# rewritten once per tier, and a million appends leave at most 75 segments to read.
MERGE_FAN_IN = 16
COMPACTED_FILE_BYTES = 128 << 20

_FIRST_APPEND_FILE = "_FIRST_APPEND"

logger = logging.getLogger(__name__)


class Segment(NamedTuple):
    """A directory holding the appends with sequence numbers ``first`` to ``last``, inclusive."""

    first: int
    last: int
    folder: str


class AppendOnlyTable:
    """A single-writer, append-only table. ``key`` uniquely identifies a row and is the sort key of merged files.

    An instance deletes only the replaced segments that it wrote itself; ``superseded`` lists any that remain.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._key = key
        self._written: dict[str, Version] = {}

    def segments(self) -> list[Segment]:
        """Return the active segments, newest first, without opening directories covered by a newer segment."""
        active: list[Segment] = []
        for last, versions in groupby(
            list_version_dirs(self._spark, self._path), itemgetter(0)
        ):
            if not active or last < active[-1].first:
                committed = (
                    folder
                    for _, folder in versions
                    if exists(self._spark, f"{folder}/{COMPLETE_MARKER}")
                )
                active += sorted(
                    Segment(self._first_append(folder), last, folder)
                    for folder in committed
                )[:1]
        return active

    def superseded(self) -> list[str]:
        """Return the obsolete version directories that are no longer read."""
        active = self.segments()
        candidates = {
            folder
            for last, folder in list_version_dirs(self._spark, self._path)
            if active and last <= active[0].last
        }
        return sorted(candidates - {segment.folder for segment in active})

    def read(self) -> DataFrame:
        """Read the active segments, returning each appended row exactly once."""
        return self._read(self.segments())

    def follow(self, files_per_batch: int) -> DataFrame:
        """Read the table as a stream, deduplicating by key because compaction rewrites rows into new files."""
        options = {"maxFilesPerTrigger": files_per_batch, "ignoreMissingFiles": True}
        stream = (
            self._spark.readStream.schema(self._schema)
            .options(**options)
            .parquet(f"{self._path}/v*")
        )
        return stream.dropDuplicates([self._key])

    def append(self, df: DataFrame, sequence_no: int) -> bool:
        """Append ``df`` under an increasing sequence number and return whether it was written.

        A sequence number at or below the last committed one is treated as a replay and skipped.
        """
        active = self.segments()
        if active and sequence_no <= active[0].last:
            return False
        active.insert(
            0, self._write(df.select(*self._schema.names), sequence_no, sequence_no)
        )
        span = 1
        while sequence_no and sequence_no % (span * MERGE_FAN_IN) == 0:
            span *= MERGE_FAN_IN
        if (
            len(
                to_merge := [
                    segment for segment in active if segment.first > sequence_no - span
                ]
            )
            > 1
        ):
            # Segments replaced by this merge are retained until the next one so that in-flight reads can finish.
            self._remove_replaced()
            self._merge(to_merge)
        return True

    def compact(self) -> None:
        """Compact the table into as few files as the target file size allows."""
        active = self.segments()
        if len(active) > 1 or len(self._read(active).inputFiles()) > self._files_needed(
            active
        ):
            self._merge(active)
        self._remove_replaced()
        if stale_dirs := self.superseded():
            logger.info(
                "%d folders of other runs are no longer read and may be removed: %s",
                len(stale_dirs),
                stale_dirs,
            )

    def _first_append(self, folder: str) -> int:
        return int(read_text(self._spark, f"{folder}/{_FIRST_APPEND_FILE}"))

    def _read(self, segments: list[Segment]) -> DataFrame:
        if not segments:
            return local_table(self._spark, [], self._schema.toDDL())
        return self._spark.read.schema(self._schema).parquet(
            *(segment.folder for segment in segments)
        )

    def _files_needed(self, segments: list[Segment]) -> int:
        return (
            1
            + sum(stored_bytes(self._spark, segment.folder) for segment in segments)
            // COMPACTED_FILE_BYTES
        )

    def _merge(self, segments: list[Segment]) -> None:
        repartitioned = self._read(segments).repartitionByRange(
            self._files_needed(segments), self._key
        )
        # A merged segment must cover a wider range than any it replaces, so start one earlier for a single segment.
        first = segments[-1].first - (len(segments) == 1)
        self._write(
            repartitioned.sortWithinPartitions(self._key), first, segments[0].last
        )

    def _write(self, df: DataFrame, first: int, last: int) -> Segment:
        version = Version(self._spark, self._path, last)
        df.write.parquet(version.folder)
        write_text(self._spark, f"{version.folder}/{_FIRST_APPEND_FILE}", str(first))
        version.complete()
        self._written[version.folder] = version
        return Segment(first, last, version.folder)

    def _remove_replaced(self) -> None:
        for folder in self._written.keys() & self.superseded():
            self._written.pop(folder).discard()
