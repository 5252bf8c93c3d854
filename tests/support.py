"""Test helpers for building small tables and comparing results."""

import io
import json
import math
from collections.abc import Sequence
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from redtag.schema import TABLES
from redtag.sources.storage import get_current_version_dir

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(data_dir: Path, n_files: int = 1, **tables: Sequence[dict]) -> str:
    """Append rows to the named tables in ``data_dir`` as new Parquet files; omitted columns are null."""
    for name, rows in tables.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[sql_type])
            for column, sql_type in TABLES[name].items()
        )
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        n_existing_files = len(list(table_dir.iterdir()))
        for index in range(n_files):
            part = pa.Table.from_pylist(list(rows[index::n_files]), schema)
            pq.write_table(part, table_dir / f"{n_existing_files + index:04d}.parquet")
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} are not {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(a, b)
        }
        assert (
            not mismatches
        ), f"In the row starting {actual_row[:3]}, found and wanted: {mismatches}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted by those columns."""
    selected_df = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_published_files(spark: SparkSession, path: str) -> list[Path]:
    """List the data files of a published result, sorted by name."""
    return sorted(Path(get_current_version_dir(spark, path)).glob("part-*"))


def read_published_json_lines(spark: SparkSession, path: str) -> list[dict]:
    """Read the records of a published JSON Lines result."""
    return [
        json.loads(line)
        for file in list_published_files(spark, path)
        for line in file.read_text().splitlines()
    ]
