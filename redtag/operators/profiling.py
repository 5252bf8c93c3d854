"""Data profiling: missing and distinct counts, duplicates, statistics, class balance and train/test overlap."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.errors import InvalidInputError
from redtag.functions.labels import triage_class
from redtag.functions.sql import array, inline, literal, quoted, struct
from redtag.functions.values import ratio_or_zero
from redtag.operators.distributions import QUARTILES, summarise
from redtag.operators.frames import (
    aggregate,
    with_columns,
    local_table,
    missing_as_null_expressions,
    project,
    slot_name,
    unpivot_numeric_columns,
    tagged_union,
    union_all,
)
from redtag.operators.joins import Lookup
from redtag.operators.metrics import explode_classes
from redtag.operators.ordering import with_row_number
from redtag.schema import (
    CATEGORICAL_FEATURES,
    CLASSES,
    IDENTIFIERS,
    LABEL,
    NOTE,
    NUMERIC_FEATURES,
)
from redtag.sources.storage import checkpoint_to_shared_dir

# 2^14 HyperLogLog registers give a relative standard error of 0.8%.
SKETCH_PRECISION = 14
SKETCHES_PER_BUNDLE = 1000
# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

COLUMN_ROLES = {
    **dict.fromkeys(IDENTIFIERS, "identifier"),
    **dict.fromkeys(NUMERIC_FEATURES, "numeric"),
    **dict.fromkeys(CATEGORICAL_FEATURES, "categorical"),
    NOTE: "text",
    LABEL: "target",
}


def _with_column_names(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each ``slot`` index with its column name. Columns with no statistics (empty input) get nulls."""
    columns_df = local_table(
        stats_df.sparkSession, enumerate(columns), "slot int, column_name string"
    )
    return columns_df.join(F.broadcast(stats_df), "slot", "left").drop("slot")


def column_roles(df: DataFrame) -> list[dict[str, str]]:
    """Return each column's name, type and role in the model."""
    return [
        {"column": name, "type": sql_type, "role": COLUMN_ROLES.get(name, "unused")}
        for name, sql_type in df.dtypes
    ]


def infer_target(
    train_columns: Sequence[str], test_columns: Sequence[str]
) -> str | None:
    """Return the column found only in the training table, or None if there is not exactly one."""
    train_only = set(train_columns) - set(test_columns)
    return train_only.pop() if len(train_only) == 1 else None


def require_same_features(
    train_columns: Sequence[str], test_columns: Sequence[str]
) -> None:
    """Raise ``InvalidInputError`` if the feature columns differ, listing those unique to each table."""
    train, test = (
        set(columns) - {*IDENTIFIERS, LABEL}
        for columns in (train_columns, test_columns)
    )
    if train != test:
        raise InvalidInputError(
            f"The feature columns differ. Only in train: {sorted(train - test)}. "
            f"Only in test: {sorted(test - train)}."
        )


def missing_counts(df: DataFrame) -> DataFrame:
    """Compute ``n_missing`` per column and the table's ``n_rows`` in a single aggregation."""
    non_null_counts = array(
        f"count({expr})" for expr in missing_as_null_expressions(df).values()
    )
    totals_df = project(df, n_rows="count(*)", present=non_null_counts)
    return project(
        totals_df.selectExpr("n_rows", "posexplode(present) AS (slot, n_present)"),
        "n_rows",
        column_name=slot_name(df.columns),
        n_missing="n_rows - n_present",
    )


def distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact ``n_distinct`` (excluding missing values), ``n_missing`` and ``n_rows`` per dataset and column.

    Columns of the same type are unpivoted together, so each column is read once and keeps its type.
    Equal values are aggregated map-side before the only large shuffle.
    """
    columns = [
        (dataset, *column) for dataset, df in tables.items() for column in df.dtypes
    ]
    value_columns = {
        sql_type: f"value_{i}"
        for i, sql_type in enumerate(dict.fromkeys(c[2] for c in columns))
    }
    unpivoted_dfs = []
    for dataset, df in tables.items():
        value_exprs = missing_as_null_expressions(df)
        for sql_type, value_column in value_columns.items():
            indices = [
                i
                for i, (source, _, dtype) in enumerate(columns)
                if (source, dtype) == (dataset, sql_type)
            ]
            if indices:
                unpivoted_df = df.selectExpr(
                    f"posexplode({array(value_exprs[columns[i][1]] for i in indices)})"
                )
                unpivoted_dfs.append(
                    project(
                        unpivoted_df,
                        slot=f"{literal(indices)}[pos]",
                        **{value_column: "col"},
                    )
                )

    value_counts_df = (
        union_all(unpivoted_dfs).groupBy("slot", *value_columns.values()).count()
    )
    is_missing = " AND ".join(
        f"{value_column} IS NULL" for value_column in value_columns.values()
    )
    agg_exprs = {
        "n_distinct": f"count_if(NOT ({is_missing}))",
        "n_missing": f"sum(if({is_missing}, count, 0))",
        "n_rows": "sum(count)",
    }
    columns_df = local_table(
        value_counts_df.sparkSession,
        [(i, *column) for i, column in enumerate(columns)],
        "slot int, dataset string, column_name string, column_type string",
    )
    counts_df = columns_df.join(
        F.broadcast(aggregate(value_counts_df, ["slot"], **agg_exprs)), "slot", "left"
    )
    return counts_df.fillna(0, list(agg_exprs)).drop("slot")


def estimated_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute exact ``n_present`` and ``approx_distinct`` per column, shuffling only HyperLogLog sketches.

    Partial sketches are merged in two stages so that no single task has to merge all of a column's sketches.
    """
    hash_exprs = {
        f"hash_{i}": f"if({expr} IS NULL, NULL, xxhash64({expr}))"
        for i, expr in enumerate(missing_as_null_expressions(df).values())
    }
    partial_sketches_df = aggregate(
        project(
            df, bundle=f"spark_partition_id() div {SKETCHES_PER_BUNDLE}", **hash_exprs
        ),
        ["bundle"],
        parts=array(
            struct(
                {
                    "n": f"count({name})",
                    "sketch": f"hll_sketch_agg({name}, {SKETCH_PRECISION})",
                }
            )
            for name in hash_exprs
        ),
    )
    merged_df = aggregate(
        partial_sketches_df.selectExpr("posexplode(parts) AS (slot, part)"),
        ["slot"],
        n_present="sum(part.n)",
        approx_distinct="least(hll_sketch_estimate(hll_union_agg(part.sketch)), sum(part.n))",
    )
    return _with_column_names(merged_df, df.columns).fillna(0)


def find_duplicate_groups(df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per group of duplicates, ignoring ``id_column``, with ``first_id`` and ``n_copies``.

    Row hashes are counted first, and only rows with a duplicate hash are compared in full.
    """
    value_exprs = {
        name: expr
        for name, expr in missing_as_null_expressions(df).items()
        if name != id_column
    }
    columns = [quoted(name) for name in value_exprs]
    hashed_df = with_columns(
        project(df, id_column, **value_exprs),
        _row_hash=f"xxhash64({', '.join(columns)})",
    )
    duplicate_hashes = Lookup.of(
        hashed_df.groupBy("_row_hash").count().filter("count > 1").drop("count")
    )
    candidates_df = duplicate_hashes.attach_to(hashed_df, ["_row_hash"], "inner")
    return aggregate(
        candidates_df, columns, first_id=f"min({id_column})", n_copies="count(*)"
    ).filter("n_copies > 1")


def shape(df: DataFrame, id_column: str) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_columns`` and ``duplicate_rows``, ignoring ``id_column``."""
    return project(
        union_all(
            [
                project(df, n_all="count(*)"),
                find_duplicate_groups(df, id_column).select("n_copies"),
            ]
        ),
        n_rows="sum(n_all)",
        n_columns=str(len(df.columns) - 1),
        duplicate_rows="coalesce(sum(n_copies - 1), 0)",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    return _with_column_names(
        summarise(unpivot_numeric_columns(df, columns), ["slot"]), columns
    ).selectExpr(
        "column_name AS feature",
        "coalesce(n_values, 0) AS n_values",
        "mean_value",
        "if(n_values > 1, sqrt(squared_error / (n_values - 1)), NULL) AS std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def estimated_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max of each numeric column in one pass."""
    stats_df = aggregate(
        unpivot_numeric_columns(df, columns),
        ["slot"],
        n="count(value)",
        low="min(value)",
        high="max(value)",
        quartiles=f"percentile_approx(value, {literal(list(QUARTILES.values()))}, {RANK_ACCURACY})",
    )
    return project(
        _with_column_names(stats_df, columns),
        "column_name",
        n_values="coalesce(n, 0)",
        min_value="low",
        **{name: f"quartiles[{i}]" for i, name in enumerate(QUARTILES)},
        max_value="high",
    )


def box_plots(df: DataFrame, group_column: str, columns: Sequence[str]) -> DataFrame:
    """Compute each column's quartiles, Tukey whiskers and outlier count by a low-cardinality ``group_column``."""
    group_keys = [group_column, "slot"]
    values_df = unpivot_numeric_columns(df, columns, [group_column]).filter(
        "value IS NOT NULL"
    )
    quartiles_df = summarise(values_df, group_keys).select(*group_keys, *QUARTILES)
    within_lower_fence = "value >= q25 - 1.5D * (q75 - q25)"
    within_upper_fence = "value <= q75 + 1.5D * (q75 - q25)"
    stats_df = aggregate(
        values_df.join(F.broadcast(quartiles_df), group_keys),
        group_keys,
        n_values="count(*)",
        **{name: f"max({name})" for name in QUARTILES},
        whisker_low=f"min(if({within_lower_fence}, least(value, q25), q25))",
        whisker_high=f"max(if({within_upper_fence}, greatest(value, q75), q75))",
        n_outliers=f"count_if(NOT ({within_lower_fence} AND {within_upper_fence}))",
    )
    return stats_df.selectExpr(
        group_column,
        f"{slot_name(columns)} AS column_name",
        f"* EXCEPT ({group_column}, slot)",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` for each ``column_name`` and non-null ``category``, matching values exactly."""
    values_expr = array(f"string({quoted(name)})" for name in columns)
    unpivoted_df = df.selectExpr(
        f"posexplode({values_expr}) AS (slot, category)"
    ).filter("category IS NOT NULL")
    counts_df = aggregate(unpivoted_df, ["slot", "category"], n_rows="count(*)")
    return counts_df.selectExpr(
        f"{slot_name(columns)} AS column_name", "category", "n_rows"
    )


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with each category's rank in its column as ``place``, most frequent first."""
    return with_row_number(
        checkpoint_to_shared_dir(value_counts(df, columns)),
        [F.desc("n_rows"), "category"],
        ["column_name"],
    )


def class_shares(df: DataFrame, label_column: str) -> DataFrame:
    """Return each class's row count and percentage. The denominator includes unlabelled rows."""
    label_counts_df = aggregate(df, [label_column], n="count(*)")
    class_counts = array(
        f"coalesce(sum(if(name = {literal(name)}, n, 0)), 0)" for name in CLASSES
    )
    totals_df = project(
        project(label_counts_df, "n", name=triage_class(label_column)),
        n_all="sum(n)",
        counts=class_counts,
    )
    return project(
        explode_classes(totals_df),
        "triage_class",
        class_index="code",
        n_rows="counts[code]",
        pct=ratio_or_zero("100D * counts[code]", "n_all"),
    )


def subject_visits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Count each patient's rows in the training and test tables as ``n_train`` and ``n_test``."""
    combined_df = tagged_union(
        "dataset",
        {"train": train_df.select("subject_id"), "test": test_df.select("subject_id")},
    )
    return aggregate(
        combined_df,
        ["subject_id"],
        n_train="count_if(dataset = 'train')",
        n_test="count_if(dataset = 'test')",
    )


def report_section(
    table: DataFrame,
    section: str,
    item_expr: str,
    *metrics: str,
    **derived_metrics: str,
) -> DataFrame:
    """Unpivot a table's metrics into the long report format: section, item, metric and metric_value."""
    metric_exprs = {name: name for name in metrics} | derived_metrics
    return table.selectExpr(
        f"{literal(section)} AS section",
        f"{item_expr} AS item",
        inline(
            {"metric": literal(name), "metric_value": f"double({expr})"}
            for name, expr in metric_exprs.items()
        ),
    )


def inspect_encounters(encounters_df: DataFrame) -> DataFrame:
    """Build a report of an encounter table's shape, per-column counts, class distribution and numeric statistics."""
    numeric_columns = [
        name for name in NUMERIC_FEATURES if name in encounters_df.columns
    ]
    sections = [
        report_section(
            shape(encounters_df, "encounter_id"),
            "shape",
            "'table'",
            "n_rows",
            "n_columns",
            "duplicate_rows",
        ),
        report_section(
            distinct_counts({"table": encounters_df.drop("encounter_id")}),
            "column",
            "column_name",
            "n_missing",
            n_distinct="n_distinct + if(n_missing > 0, 1, 0)",
            missing_pct="try_divide(100D * n_missing, n_rows)",
        ),
    ]
    if LABEL in encounters_df.columns:
        sections.append(
            report_section(
                class_shares(encounters_df, LABEL),
                "class",
                "triage_class",
                "n_rows",
                "pct",
            )
        )
    if numeric_columns:
        stat_columns = {name: f"{name}_value" for name in ("mean", "std", "min", "max")}
        stats_df = describe(encounters_df, numeric_columns)
        sections.append(
            report_section(
                stats_df,
                "numeric",
                "feature",
                *QUARTILES,
                count="n_values",
                **stat_columns,
            )
        )
    return union_all(sections)
