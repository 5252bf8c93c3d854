"""Helpers for adding result columns to a DataFrame with arbitrary column names and possibly duplicate ids."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """Build a join key that handles null or duplicate ``doc_id``. Rows with the same id and text share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a column name that is not used by any of the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = "_working"
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is used in a higher-order function."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _unpack_struct(df: DataFrame, struct_col: str, fields: list[str]) -> DataFrame:
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a column, replacing any existing column of the same name."""
    struct_col = unused_column_name(df)
    with_struct = df.withColumn(struct_col, struct)
    return _unpack_struct(
        with_struct, struct_col, with_struct.schema[struct_col].dataType.names
    )


def join_on_row_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results``, which must be unique on ``row_key``, to the documents and add its other columns."""
    key = unused_column_name(docs)
    keyed = docs.withColumn(key, row_key())
    struct_col = unused_column_name(keyed, results)
    joined = keyed.join(
        results.select(F.col("row_key").alias(key), F.struct("*").alias(struct_col)),
        key,
        how,
    ).drop(key)
    return _unpack_struct(
        joined,
        struct_col,
        [column for column in results.columns if column != "row_key"],
    )
