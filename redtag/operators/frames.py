"""Helpers for building DataFrames from SQL expression strings."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from redtag.functions.sql import array, literal, quoted
from redtag.functions.values import finite


def alias_expressions(columns: Mapping[str, str]) -> list[str]:
    """Return an ``expression AS name`` string for each entry."""
    return [f"{expression} AS {quoted(name)}" for name, expression in columns.items()]


def project(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` expressions followed by the aliased expressions in ``columns``."""
    return df.selectExpr(*kept, *alias_expressions(columns))


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Append columns, dropping existing ones with the same name. All expressions are evaluated against the input."""
    replaced_cols = ", ".join(quoted(name) for name in df.columns if name in columns)
    return project(
        df, f"* EXCEPT ({replaced_cols})" if replaced_cols else "*", **columns
    )


def aggregate(df: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by the ``keys`` columns and compute the named aggregates."""
    return df.groupBy(*keys).agg(*map(F.expr, alias_expressions(columns)))


def collect_scalar(df: DataFrame, aggregate_expression: str) -> Any:
    """Compute a single aggregate over all rows and collect its value to the driver."""
    return df.selectExpr(aggregate_expression).collect()[0][0]


def missing_as_null_expressions(df: DataFrame) -> dict[str, str]:
    """Map each column to an expression that is null exactly where its value is missing (null or non-finite)."""
    return {
        name: finite(quoted(name)) if sql_type in ("double", "float") else quoted(name)
        for name, sql_type in df.dtypes
    }


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], kept: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``slot`` (the index in ``columns``) and ``value`` (null if non-finite).

    Grouping by the integer index is cheaper than grouping by name; ``slot_name`` restores the name.
    """
    unpivoted_df = df.selectExpr(
        *kept, f"posexplode({array(map(quoted, columns))}) AS (slot, value)"
    )
    return project(unpivoted_df, *kept, "slot", value=finite("value"))


def slot_name(columns: Sequence[str]) -> str:
    """Return a SQL expression that maps the ``slot`` index back to its column name."""
    return f"{literal(columns)}[slot]"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    combined_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df


def tagged_union(
    tag_col: str, dfs: Mapping[str, DataFrame] | Mapping[int, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column that holds each DataFrame's key in ``dfs``."""
    return union_all(
        df.selectExpr(f"{literal(key)} AS {tag_col}", "*") for key, df in dfs.items()
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Arrow passes them directly to the JVM, so no Python worker starts."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
