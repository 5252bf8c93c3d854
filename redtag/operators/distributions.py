"""Compute exact moments and quantiles of large groups without sorting or collecting their values.

Values are aggregated into histogram bins on the map side. Cumulative bin counts locate the bin containing each
target rank. If that bin's minimum equals its maximum, it gives the exact order statistic; otherwise it is
subdivided in another pass. A task only ever holds a group's bins, never all of its values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.functions.sql import literal
from redtag.operators.frames import aggregate, with_columns, project, union_all
from redtag.sources.storage import checkpoint_to_shared_dir

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Clinical measurements have few decimal places and small magnitudes, so one pass is usually enough.
_INITIAL_BIN = (
    "if(value IS NULL, NULL, floor(least(greatest(value, -4096D), 4096D) * 128))"
)
_REFINED_BIN = "floor((value - span_low) / (span_high - span_low) * 65536)"
_BIN_AGGREGATES = {"n": "count(value)", "low": "min(value)", "high": "max(value)"}
_GROUP_STAT_COLUMNS = (
    "n_rows",
    "n_values",
    "mean_value",
    "squared_error",
    "min_value",
    "max_value",
)


def summarise(
    values_df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute summary statistics of the ``value`` column, grouped by ``keys``.

    Values must be finite or null. Keys must be non-null and of bounded cardinality.

    Returns ``n_rows``, ``n_values`` (non-null count), ``mean_value``, ``squared_error`` (sum of squared deviations
    from the mean), ``min_value``, ``max_value`` and one column per quantile. Quantile q is linearly interpolated
    at the zero-based sorted position ``q * (n_values - 1)``.
    """
    positions = {
        name: f"({literal(q)} * (n_values - 1))" for name, q in quantiles.items()
    }
    is_target_bin = " OR ".join(
        f"({_bin_contains_rank(f'floor({pos})')}) OR ({_bin_contains_rank(f'ceil({pos})')})"
        for pos in positions.values()
    )
    pass_dfs = [
        checkpoint_to_shared_dir(
            _compute_initial_bins(values_df, keys).filter(
                f"n_values = 0 OR {is_target_bin}"
            )
        )
    ]
    while not (unresolved_df := pass_dfs[-1].filter("low < high")).isEmpty():
        pass_dfs.append(
            checkpoint_to_shared_dir(
                _refine_bins(values_df, keys, unresolved_df).filter(is_target_bin)
            )
        )

    agg_exprs = {name: f"max({name})" for name in _GROUP_STAT_COLUMNS}
    for name, pos in positions.items():
        lower = _value_at(f"floor({pos})")
        upper = _value_at(f"ceil({pos})")
        agg_exprs[name] = f"{lower} + ({upper} - {lower}) * max({pos} - floor({pos}))"
    return aggregate(union_all(pass_dfs), keys, **agg_exprs)


def _bin_contains_rank(rank: str) -> str:
    return f"{rank} >= rows_before AND {rank} < rows_before + n"


def _value_at(rank: str) -> str:
    return f"max(if(low = high AND {_bin_contains_rank(rank)}, low, NULL))"


def _compute_initial_bins(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    bins_df = aggregate(
        with_columns(values_df, bin=_INITIAL_BIN),
        [*keys, "bin"],
        **_BIN_AGGREGATES,
        bin_rows="count(*)",
        bin_mean="avg(value)",
        bin_variance="var_pop(value)",
    )
    window_spec = f"PARTITION BY {', '.join(keys)}"
    stats_df = with_columns(
        bins_df,
        rows_before=f"sum(n) OVER ({window_spec} ORDER BY bin ROWS UNBOUNDED PRECEDING) - n",
        n_rows=f"sum(bin_rows) OVER ({window_spec})",
        n_values=f"sum(n) OVER ({window_spec})",
        value_sum=f"sum(n * bin_mean) OVER ({window_spec})",
        min_value=f"min(low) OVER ({window_spec})",
        max_value=f"max(high) OVER ({window_spec})",
    )
    # Give constant groups an exact mean and zero variance, avoiding floating-point summation error.
    with_mean_df = with_columns(
        stats_df,
        mean_value="if(min_value = max_value, min_value, try_divide(value_sum, n_values))",
    )
    sum_of_squares = (
        f"sum(n * (bin_variance + pow(bin_mean - mean_value, 2))) OVER ({window_spec})"
    )
    return with_columns(
        with_mean_df, squared_error=f"if(min_value = max_value, 0D, {sum_of_squares})"
    )


def _refine_bins(
    values_df: DataFrame, keys: Sequence[str], unresolved_df: DataFrame
) -> DataFrame:
    # At most two bins per group and quantile are unresolved, so the broadcast size is bounded.
    spans_df = project(
        unresolved_df,
        *keys,
        "n_values",
        span_low="low",
        span_high="high",
        span_start="rows_before",
    )
    in_range_df = values_df.join(F.broadcast(spans_df), list(keys)).filter(
        "value >= span_low AND value <= span_high"
    )
    bins_df = aggregate(
        with_columns(in_range_df, bin=_REFINED_BIN),
        [*spans_df.columns, "bin"],
        **_BIN_AGGREGATES,
    )
    window_spec = f"PARTITION BY {', '.join(keys)}, span_low ORDER BY bin ROWS UNBOUNDED PRECEDING"
    return with_columns(
        bins_df, rows_before=f"span_start + sum(n) OVER ({window_spec}) - n"
    )
