"""Locate and read named tables in a data directory.

A table called ``name`` resolves, in order of precedence, to a result published at ``name``, the Parquet file or
directory ``name.parquet``, or the CSV file or directory ``name.csv``. One job's output directory can therefore
be used as the next job's data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from redtag.errors import MissingInputError
from redtag.operators.frames import project, tagged_union
from redtag.schema import TABLES, ddl
from redtag.sources.csv_files import read_csv, cast_string_columns
from redtag.sources.storage import get_current_version_dir, exists, stored_bytes

ENCOUNTER_TABLES = {"train": "train_encounters", "test": "test_encounters"}

# Surrogate keys that only reflect file order. They are generated on load if a CSV file lacks them.
_ROW_ID_COLUMNS = ("encounter_id", "casualty_id", "log_id", "score_id")

_MIN_BYTES_PER_PARTITION = 128 << 10


def locate_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of a table, or None if it is not in ``data_dir``."""
    candidates = (f"{data_dir}/{name}.{extension}" for extension in ("parquet", "csv"))
    return get_current_version_dir(spark, f"{data_dir}/{name}") or next(
        (p for p in candidates if exists(spark, p)), None
    )


def require_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table, raising ``MissingInputError`` if it does not exist."""
    path = locate_table(spark, data_dir, name)
    if path is None:
        raise MissingInputError(
            f"The table {name} is absent: {data_dir} holds neither {name}.parquet nor {name}.csv."
        )
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, filling missing columns with null."""
    path = require_table(spark, data_dir, name)
    if path.endswith(".csv"):
        return conform_to_schema(load_csv_table(spark, path, name), name)
    return spark.read.schema(ddl(TABLES[name])).parquet(path)


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions for expensive per-row work, such as parsing or tokenizing text.

    Spark sizes input splits for cheap scans, so a table of a few megabytes would use only one core.
    Such a table is repartitioned across the cores; one that already has enough splits is returned unchanged.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    if n_splits >= parallelism:
        return df
    target_partitions = min(
        parallelism,
        stored_bytes(spark, require_table(spark, data_dir, name))
        // _MIN_BYTES_PER_PARTITION,
    )
    return (
        df.repartition(target_partitions, *df.columns[:2])
        if target_partitions > 2 * n_splits
        else df
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns of table ``name``, filling missing columns with null."""
    source_columns = set(df.columns)
    return project(
        df,
        **{
            c: f"cast({c if c in source_columns else 'NULL'} AS {t})"
            for c, t in TABLES[name].items()
        },
    )


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its source columns, without conforming it to the declared schema."""
    path = require_table(spark, data_dir, name)
    return (
        load_csv_table(spark, path, name)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )


def load_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files with the column types of table ``name``, generating row IDs if the ID column is missing."""
    column_types = TABLES[name]
    row_id_col = next(iter(column_types))
    raw_df = read_csv(
        spark, path, row_id_col if row_id_col in _ROW_ID_COLUMNS else None
    )
    if "assessed_at" in column_types:
        raw_df = raw_df.withColumnRenamed("timestamp", "assessed_at")
    return cast_string_columns(raw_df, column_types)


def read_train(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the labelled training encounters."""
    return (read_spread if spread else read_table)(
        spark, data_dir, ENCOUNTER_TABLES["train"]
    )


def read_test(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the test encounters to be scored."""
    return (read_spread if spread else read_table)(
        spark, data_dir, ENCOUNTER_TABLES["test"]
    )


def read_encounters(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Union the train and test encounters, with a ``dataset`` column identifying the source."""
    tables = {
        "train": read_train(spark, data_dir, spread),
        "test": read_test(spark, data_dir, spread),
    }
    return tagged_union("dataset", tables)
