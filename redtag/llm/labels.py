"""Label cleaning, holdout splitting and bounded sampling for classifier training."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.llm.intermediates import checkpoint_compacted

_SAMPLING_BUCKETS = 1 << 48


def is_held_out() -> Column:
    """Flag the deterministic 20% of documents held out for evaluation; false when ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for each document labelled 0 or 1 but not both; other rows are ignored."""
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = int_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample at most ``max_rows`` rows by ``doc_id`` hash, so partitioning and retries do not affect the result."""
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_SAMPLING_BUCKETS))
    # Pre-filter so that each task does not send its own ``max_rows`` rows to the global limit.
    oversample_fraction = (max_rows + 6 * math.sqrt(max_rows) + 20) / n_rows
    return (
        df.filter(bucket < _SAMPLING_BUCKETS * oversample_fraction)
        .orderBy(bucket)
        .limit(max_rows)
    )


def sample_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` valid labels for ``docs``; the limit makes the result safe to broadcast."""
    matched_labels = checkpoint_compacted(
        get_valid_labels(labels, label_col).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
    )
    return F.broadcast(bounded_sample(matched_labels, max_rows))
