"""Read and write small JSON documents such as metrics, fitted parameters and job reports."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from redtag.operators.frames import local_table
from redtag.sources.storage import (
    get_current_version_dir,
    publishing,
    read_text,
    write_text,
)

DOCUMENT_FILE = "document.json"


def records(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a summary to the driver as a list of dicts. The input must be of bounded size."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write ``document`` to a new JSON file."""
    write_text(
        spark,
        path,
        json.dumps(document, indent=2, ensure_ascii=False, default=str) + "\n",
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file into Python objects."""
    return json.loads(read_text(spark, path))


def publish_document(spark: SparkSession, path: str, document: Any) -> None:
    """Publish ``document`` as a single JSON file."""
    with publishing(spark, path) as version_dir:
        write_json(spark, f"{version_dir}/{DOCUMENT_FILE}", document)


def load_document(spark: SparkSession, path: str) -> Any:
    """Load the current document as Python objects, or return None if nothing has been published."""
    version_dir = get_current_version_dir(spark, path)
    return (
        None
        if version_dir is None
        else read_json(spark, f"{version_dir}/{DOCUMENT_FILE}")
    )


def read_document(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the current document as one row, or one row per array element. Return no rows if it is missing."""
    version_dir = get_current_version_dir(spark, path)
    if version_dir is None:
        return local_table(spark, [], schema)
    return spark.read.json(
        f"{version_dir}/{DOCUMENT_FILE}", schema, multiLine=True, mode="FAILFAST"
    )


def publish_json_lines(reports_df: DataFrame, path: str) -> None:
    """Publish one JSON document per row. Use this when the number of reports grows with the data."""
    with publishing(reports_df.sparkSession, path) as version_dir:
        reports_df.write.json(version_dir, ignoreNullFields=False)


def build_nested_report(report_df: DataFrame, decimals: int) -> dict[str, Any]:
    """Convert a long-format report to a nested dict keyed by section, item and metric."""
    document: dict[str, Any] = {}
    for section, item, metric, value in sorted(
        report_df.collect(), key=lambda row: row[:3]
    ):
        rounded_value = None if value is None else round(value, decimals)
        document.setdefault(section, {}).setdefault(item, {})[metric] = rounded_value
    return document
