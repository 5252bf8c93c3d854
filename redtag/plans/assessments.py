"""Batch jobs for single-patient requests and the assessment log."""

from pyspark.sql import DataFrame, SparkSession

from redtag.operators.frames import with_columns
from redtag.operators.ordering import first_rows, with_row_number
from redtag.operators.requests import validate_requests
from redtag.schema import NOTE, PROBABILITIES
from redtag.sources.appended_tables import AppendOnlyTable
from redtag.sources.assessment_log import appended_entries, export_log, read_log
from redtag.sources.storage import resolve_output_dir, publish_table
from redtag.sources.tables import read_spread

__all__ = [
    "request_validate",
    "recent_assessments",
    "assessment_log_export",
    "compact_log",
]

RECENT_ENTRIES = 50


def request_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and validate requests, partitioning the output by ``accepted``.

    A single pass writes typed features to ``accepted=true``, and the body and reason to ``accepted=false``.
    """
    requests = read_spread(spark, data_dir, "triage_requests").distinct()
    path = f"{resolve_output_dir(spark, output_dir)}/requests"
    published = publish_table(
        validate_requests(requests), path, partition_by="accepted"
    )
    return published.selectExpr("request_id", "accepted", "reason", "bad_fields")


def recent_assessments(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Return the latest 50 assessment log entries along with the total entry count."""
    log = read_log(spark, data_dir, log_dir)
    latest = first_rows(log, "log_id", RECENT_ENTRIES, from_end=True).selectExpr(
        "log_id",
        "assessed_at",
        "subject_id",
        *(f"coalesce({name}, '') AS {name}" for name in ("chiefcomplaint", NOTE)),
        "predicted_triage",
        *PROBABILITIES,
    )
    return latest.withColumn("total_assessed", log.selectExpr("count(*)").scalar())


def assessment_log_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Export the assessment log as CSV in append order; an empty or missing log yields a header-only file."""
    return export_log(
        read_log(spark, data_dir, log_dir),
        f"{resolve_output_dir(spark, output_dir)}/log_export",
    )


def compact_and_read(log: AppendOnlyTable) -> DataFrame:
    """Compact a log and return its entries with row numbers (``row_place``) and before/after file counts."""
    files_before = len(log.read().inputFiles())
    log.compact()
    entries = log.read().drop("request_id")
    numbered = with_row_number(entries, ["log_id"], name="row_place")
    return with_columns(
        numbered,
        files_before=f"{files_before}L",
        files_after=f"{len(entries.inputFiles())}L",
    )


def compact_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Compact an assessment log into fewer files without changing the data visible to readers.

    Safe to interrupt, rerun, or run concurrently with streaming appends. Directories written by other runs
    are no longer read afterwards; their paths are logged and cleanup is left to their owner.
    """
    return compact_and_read(appended_entries(spark, log_dir))
