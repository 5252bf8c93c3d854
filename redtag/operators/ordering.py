"""Top-N selection and row numbering that avoid processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redtag.functions.sql import quoted
from redtag.operators.frames import aggregate, with_columns, collect_scalar
from redtag.operators.joins import Lookup
from redtag.session import max_task_rows
from redtag.sources.storage import checkpoint_to_shared_dir


def first_rows(
    df: DataFrame, id_column: str, n_rows: int, from_end: bool = False
) -> DataFrame:
    """Return the ``n_rows`` rows with the smallest values of a unique ID, or the largest if ``from_end``.

    The cutoff is computed from the ID column alone and pushed down into a second scan, so the other
    columns are read only from the few row groups that contain matching rows.
    """
    order = F.desc(id_column) if from_end else F.asc(id_column)
    ids_df = df.select(id_column).orderBy(order).limit(n_rows)
    cutoff = ids_df.select(F.min(id_column) if from_end else F.max(id_column)).scalar()
    return (
        df.filter(
            F.col(id_column) >= cutoff if from_end else F.col(id_column) <= cutoff
        )
        .orderBy(order)
        .limit(n_rows)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "place",
    largest_group: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per group. ``partition_by`` must have no nulls and ``order_by`` no ties.

    Group sizes are computed first, unless ``largest_group`` is given. If every group fits in one task, a
    plain window is used. Otherwise groups are split into ordered buckets and numbered with cumulative offsets.
    Buckets come from integer division when ordering by a line or row number, or else from range partitioning.
    If ``df`` is expensive to compute, pass a cheaper DataFrame with the same keys as ``keys_from`` for counting.
    """
    max_rows = max_task_rows(df.sparkSession)
    keys_df = df if keys_from is None else keys_from
    if (
        _max_group_size(keys_df, partition_by)
        if largest_group is None
        else largest_group
    ) <= max_rows:
        return df.withColumn(name, _row_number(partition_by, order_by))

    sort_key, *other_sort_keys = order_by
    if (
        not other_sort_keys
        and isinstance(sort_key, str)
        and dict(df.dtypes)[sort_key] == "bigint"
    ):
        bucket_expr = f"{sort_key} div {max_rows}"
        bucket_keys = [*partition_by, "_piece"]
        sizes_df = checkpoint_to_shared_dir(
            aggregate(
                with_columns(keys_df, _piece=bucket_expr), bucket_keys, _size="count(*)"
            )
        )
        # Very sparse sort keys produce almost one bucket per row, in which case range partitioning performs better.
        if _max_group_size(sizes_df, partition_by) <= max_rows:
            offset_lookup = Lookup.of(
                sizes_df.select(
                    *bucket_keys, _rows_before(partition_by, ["_piece"]).alias("_shift")
                )
            )
            joined_df = offset_lookup.attach_to(
                with_columns(df, _piece=bucket_expr), bucket_keys
            )
            row_number = F.col("_shift") + _row_number(bucket_keys, order_by)
            return joined_df.select(*map(quoted, df.columns), row_number.alias(name))

    sorted_df = df.repartitionByRange(*partition_by, *order_by).sortWithinPartitions(
        *partition_by, *order_by
    )
    return number_presorted_rows(
        with_columns(sorted_df, _piece="spark_partition_id()"),
        ["_piece"],
        partition_by,
        name,
    ).drop("_piece")


def number_presorted_rows(
    df: DataFrame, bucket_columns: Sequence[str], partition_by: Sequence[str], name: str
) -> DataFrame:
    """Add row numbers to data that is already in ordered buckets, such as file splits or sorted ranges.

    Each bucket must be a contiguous run of rows in one partition, and ``bucket_columns`` must define the
    order of buckets within a group. The window processes only one row per bucket. The input is
    checkpointed first because recomputing it may change the bucket boundaries.
    """
    indexed_df = checkpoint_to_shared_dir(
        with_columns(df, _position="monotonically_increasing_id()")
    )
    bucket_keys = [*partition_by, *bucket_columns]
    sizes_df = aggregate(
        indexed_df, bucket_keys, _first="min(_position)", _size="count(*)"
    )
    offsets_df = sizes_df.select(
        *bucket_keys,
        (_rows_before(partition_by, bucket_columns) + 1 - F.col("_first")).alias(
            "_shift"
        ),
    )
    joined_df = Lookup.of(offsets_df).attach_to(indexed_df, bucket_keys)
    return joined_df.selectExpr(
        *map(quoted, df.columns), f"_position + _shift AS {name}"
    )


def _max_group_size(df: DataFrame, partition_by: Sequence[str]) -> int:
    return collect_scalar(df.groupBy(*partition_by).count(), "coalesce(max(count), 0)")


def _row_number(
    partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy(*partition_by).orderBy(*order_by))
        .cast("bigint")
    )


def _rows_before(partition_by: Sequence[str], bucket_columns: Sequence[str]) -> Column:
    return F.sum("_size").over(
        Window.partitionBy(*partition_by).orderBy(*bucket_columns)
    ) - F.col("_size")
