"""Checkpoint shuffle outputs, which are often far smaller than the corpus their partition count was sized for."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from redtag.operators.joins import Lookup
from redtag.sources.storage import checkpoint_to_shared_dir

ROWS_PER_FILE = 50_000

_ADAPTIVE_CACHING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def checkpoint_compacted(
    df: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compute ``df`` at full parallelism, then coalesce it based on its row count and checkpoint it.

    A plain checkpoint writes one file per partition, even for empty ones. The intermediate cache retains its
    lineage, so partitions lost with an executor are recomputed.
    """
    conf = df.sparkSession.conf
    original_value = conf.get(_ADAPTIVE_CACHING)
    # Without this, AQE would neither coalesce nor split the output partitions of a cached plan.
    conf.set(_ADAPTIVE_CACHING, "true")
    try:
        cached = df.persist(StorageLevel.DISK_ONLY)
        return checkpoint_to_shared_dir(
            cached.coalesce(1 + cached.count() // rows_per_file)
        )
    finally:
        df.unpersist()
        conf.set(_ADAPTIVE_CACHING, original_value)


def build_lookup(df: DataFrame) -> Lookup:
    """Checkpoint a shuffle output and wrap it in a ``Lookup`` of known size."""
    return Lookup.of(checkpoint_compacted(df))
