"""Reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from redtag.sources.tables import require_table


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` Parquet table using its stored schema."""
    return spark.read.parquet(require_table(spark, data_dir, name))
