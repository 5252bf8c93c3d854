"""The append-only log of assessments."""

import logging

from pyspark.sql import DataFrame, SparkSession

from redtag.functions.values import format_utc
from redtag.operators.frames import with_columns, local_table, project, union_all
from redtag.operators.ordering import with_row_number
from redtag.schema import LOG_COLUMNS, TABLES, ddl
from redtag.sources.appended_tables import AppendOnlyTable
from redtag.sources.csv_files import publish_csv, read_csv
from redtag.sources.storage import checkpoint_to_shared_dir
from redtag.sources.tables import locate_table, read_table

TABLE = "assessment_log"

_APPENDED_COLUMNS = TABLES[TABLE] | {"request_id": "bigint"}

logger = logging.getLogger(__name__)


def appended_entries(spark: SparkSession, log_dir: str) -> AppendOnlyTable:
    """Return the append-only table that streaming jobs write log entries to."""
    return AppendOnlyTable(spark, log_dir, ddl(_APPENDED_COLUMNS), "log_id")


def read_log(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Return the union of the log table in ``data_dir`` and the entries appended in ``log_dir``.

    Either source may be absent. ``request_id`` is null for rows from the log table.
    """
    dfs = []
    if locate_table(spark, data_dir, TABLE):
        dfs.append(
            with_columns(read_table(spark, data_dir, TABLE), request_id="bigint(NULL)")
        )
    if log_dir:
        dfs.append(appended_entries(spark, log_dir).read())
    return union_all(dfs) if dfs else local_table(spark, [], ddl(_APPENDED_COLUMNS))


def export_log(log: DataFrame, path: str) -> DataFrame:
    """Publish the log as CSV in append order and read it back as a DataFrame."""
    time_col, *other_cols = LOG_COLUMNS
    export_df = log.orderBy("log_id").selectExpr(
        f"{format_utc(time_col, 'yyyy-MM-dd HH:mm:ss')} AS timestamp", *other_cols
    )
    raw_df = read_csv(log.sparkSession, publish_csv(export_df, path))
    typed_df = project(
        raw_df,
        **{name: f"cast({name} AS {sql_type})" for name, sql_type in export_df.dtypes},
    )
    return typed_df.withColumnRenamed("timestamp", time_col)


class LogAppender:
    """A ``foreachBatch`` sink that assigns sequential log IDs and appends each micro-batch exactly once."""

    def __init__(self, spark: SparkSession, data_dir: str, log_dir: str):
        self._stored = appended_entries(spark, log_dir)
        log = read_log(spark, data_dir, log_dir)
        if not locate_table(spark, data_dir, TABLE):
            self._stored.append(log.limit(0), 0)
        self.total_rows, self._last_id = log.selectExpr(
            "count(*)", "coalesce(max(log_id), 0)"
        ).collect()[0]

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialise the batch even on a replay, because computing it restores the streaming state.
        batch_df = checkpoint_to_shared_dir(batch_df)
        row_count = batch_df.count()
        numbered_df = with_row_number(
            batch_df, ["assessed_at", "request_id"], largest_group=row_count
        )
        if self._stored.append(
            with_columns(numbered_df, log_id=f"place + {self._last_id}"), batch_id + 1
        ):
            self._last_id += row_count
            self.total_rows += row_count
            logger.info(
                "Appended %d assessments; the log now holds %d.",
                row_count,
                self.total_rows,
            )
