"""Label filtering, balanced class weights, stratified sampling and fold assignment."""

from collections.abc import Mapping
from math import sqrt
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.functions.labels import triage_class
from redtag.functions.sql import map_lookup
from redtag.operators.frames import with_columns, project
from redtag.schema import LABEL, SEED

OUTER_FOLDS = 5
INNER_FOLDS = 3

Class = TypeVar("Class")


def filter_labelled(encounters_df: DataFrame) -> DataFrame:
    """Keep rows whose label maps to a triage class, adding that class as ``actual_triage``."""
    return with_columns(encounters_df, actual_triage=triage_class(LABEL)).filter(
        "actual_triage IS NOT NULL"
    )


def compute_class_weights(counts: Mapping[Class, int]) -> dict[Class, float]:
    """Return per-class row weights that balance the classes and keep the total weight equal to the row count."""
    return {
        label: sum(counts.values()) / (len(counts) * count)
        for label, count in counts.items()
    }


def stratified_sample(
    df: DataFrame, counts: Mapping[str, int], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled rows given the class counts, or return all rows if within the limit.

    Each class gets one row plus a proportional share of the rest. Rows are selected by a hash of
    ``encounter_id``, so the sample is independent of storage order.
    """
    if sum(counts.values()) <= max_rows:
        return df
    quotas = {
        label: 1 + max(0, max_rows - len(counts)) * count // sum(counts.values())
        for label, count in counts.items()
    }
    # Downsample to slightly above the quota first, to bound the size of each class's window partition.
    fractions = {
        label: (quota + 6 * sqrt(quota) + 20) / counts[label]
        for label, quota in quotas.items()
    }
    uniform_expr = (
        f"shiftrightunsigned(xxhash64(encounter_id, {SEED}), 11) / pow(2, 53)"
    )
    sampled_df = df.filter(f"{uniform_expr} < {map_lookup('actual_triage', fractions)}")
    ranked_df = with_columns(
        sampled_df,
        _rank=f"row_number() OVER (PARTITION BY actual_triage ORDER BY {uniform_expr}, encounter_id)",
    )
    return ranked_df.filter(f"_rank <= {map_lookup('actual_triage', quotas)}").drop(
        "_rank"
    )


def with_stratified_index(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``turn``, a zero-based index of the labelled rows, ordered by class and randomised within each class.

    ``turn % k`` gives k stratified folds whose sizes differ by at most one, per class and overall. Ordering
    uses a seeded hash of ``encounter_id``, so it is independent of storage order. Rows are ranked within hash
    buckets and offset using a bounded table of bucket sizes, so no task has to hold an entire class.
    """
    # Use a few buckets per shuffle partition. Buckets are the hash's leading bits, so their count does not affect the index.
    bucket_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2
    )
    hash_expr = f"xxhash64({seed}, encounter_id)"
    bucketed_df = with_columns(
        df, _draw=hash_expr, _bucket=f"shiftright({hash_expr}, {64 - bucket_bits})"
    )
    bucket_keys = ["actual_triage", "_bucket"]
    offsets_df = project(
        bucketed_df.groupBy(*bucket_keys).count(),
        *bucket_keys,
        _start=f"sum(count) OVER (ORDER BY {', '.join(bucket_keys)}) - count",
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY _draw, encounter_id)"
    indexed_df = with_columns(
        bucketed_df.join(F.broadcast(offsets_df), bucket_keys),
        turn=f"_start + {rank_expr} - 1",
    )
    return indexed_df.drop("_draw", "_bucket", "_start")


def exclude_fold(indexed_df: DataFrame, fold: int, n_folds: int) -> DataFrame:
    """Drop one fold and renumber ``turn`` contiguously so that the remaining rows can be split into folds again."""
    gaps_before = f"(turn + {n_folds - 1 - fold}) div {n_folds}"
    return with_columns(
        indexed_df.filter(f"turn % {n_folds} != {fold}"), turn=f"turn - {gaps_before}"
    )
