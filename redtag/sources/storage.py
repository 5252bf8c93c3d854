"""Helpers for Hadoop-compatible file systems and atomic, versioned publishing.

A result is *published* by writing it to a new version directory under its path and then adding a
completion marker. Readers use the latest complete version, so a failed job leaves the previous result
readable and a job can read the result it is about to replace. Nothing is renamed or overwritten, which
also makes the protocol suitable for object stores.
"""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from redtag.errors import MissingInputError
from redtag.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
COMPLETE_MARKER = "_COMPLETE"

_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{8}")

logger = logging.getLogger(__name__)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_file_statuses(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """List the path, size and modification time of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    file_iterator = fs.listFiles(hadoop_path, True)
    statuses = []
    while file_iterator.hasNext():
        status = file_iterator.next()
        statuses.append(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
        )
    return sorted(statuses)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that is unambiguous across nodes and libraries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, contents: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(contents)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors (``spark.checkpoint.dir``) and ensure checkpoints use it.

    If none is configured, local sessions fall back to a temporary directory and other sessions raise.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise MissingInputError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="redtag-")
    fs, hadoop_path = _resolve_hadoop_path(spark, shared_dir)
    if not f"{sc.getCheckpointDir()}/".startswith(
        f"{fs.makeQualified(hadoop_path).toString()}/"
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/redtag-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def list_version_dirs(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Return (number, directory) for every version, complete or not, latest first, using one listing call."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, names))
    return sorted(
        ((int(match[1]), f"{path}/{match[0]}") for match in matches), reverse=True
    )


def iter_complete_versions(spark: SparkSession, path: str) -> Iterator[tuple[int, str]]:
    """Yield (number, directory) for each complete version, latest first."""
    for number, version_dir in list_version_dirs(spark, path):
        if exists(spark, f"{version_dir}/{COMPLETE_MARKER}"):
            yield number, version_dir


def get_current_version_dir(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest complete version, or None if there is none."""
    return next(
        (version_dir for _, version_dir in iter_complete_versions(spark, path)), None
    )


class Version:
    """A version directory created by the current run. A run can only discard its own versions."""

    def __init__(self, spark: SparkSession, path: str, number: int):
        self._spark = spark
        self.number = number
        self.folder = f"{path}/v{number:08d}-{uuid.uuid4().hex[:8]}"

    def complete(self) -> None:
        """Write the completion marker, making the version visible to readers."""
        write_text(self._spark, f"{self.folder}/{COMPLETE_MARKER}", "")

    def discard(self) -> None:
        """Delete the version directory and its contents."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.folder)
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version directory and commit it as the current version of ``path`` if the block succeeds."""
    latest_number = max(
        (number for number, _ in list_version_dirs(spark, path)), default=0
    )
    version = Version(spark, path, latest_number + 1)
    yield version.folder
    version.complete()
    logger.info("Published %s", version.folder)


def publish_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Publish ``df`` as Parquet and return a DataFrame backed by the written files."""
    spark = df.sparkSession
    with publishing(spark, path) as version_dir:
        df.write.parquet(version_dir, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(version_dir)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published Parquet table."""
    version_dir = get_current_version_dir(spark, path)
    if version_dir is None:
        raise MissingInputError(f"Nothing has been published at {path}.")
    return spark.read.parquet(version_dir)
