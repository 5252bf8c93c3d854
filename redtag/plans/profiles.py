"""Jobs that profile the input tables before model training."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from redtag.errors import DataQualityError
from redtag.functions.sql import literal
from redtag.functions.values import finite
from redtag.learning.folds import filter_labelled
from redtag.operators import profiling
from redtag.operators.correlation import correlation_matrix
from redtag.operators.frames import (
    aggregate,
    with_columns,
    missing_as_null_expressions,
    project,
    tagged_union,
)
from redtag.operators.joins import Lookup
from redtag.operators.ordering import first_rows
from redtag.operators.vitals import deduplicate_readings
from redtag.schema import (
    CATEGORICAL_FEATURES,
    CHARTED_VITALS,
    IDENTIFIERS,
    LABEL,
    NUMERIC_FEATURES,
)
from redtag.session import run_concurrently, map_concurrently
from redtag.sources.documents import build_nested_report, publish_document, records
from redtag.sources.storage import (
    checkpoint_to_shared_dir,
    resolve_output_dir,
    publish_table,
)
from redtag.sources.tables import (
    ENCOUNTER_TABLES,
    read_raw_table,
    read_encounters,
    read_table,
    read_test,
    read_train,
)

__all__ = [
    "dataset_inspection_report",
    "train_test_compare",
    "leakage_check",
    "subject_overlap",
    "class_distribution",
    "missing_profile",
    "duplicate_rows",
    "numeric_describe",
    "feature_correlation",
    "vitals_by_class",
    "category_value_counts",
    "dataset_preview",
    "approx_distinct_profile",
    "approx_numeric_quartiles",
]

BOX_PLOT_VITALS = ("resprate", "heartrate", "gcs_total", "o2sat")
PREVIEW_ROWS = 5
COMPARED_ROWS = 3


def _read_raw_tables(
    spark: SparkSession, data_dir: str, names: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read each table with its stored columns and return the DataFrames under the keys of ``names``."""
    return dict(
        zip(
            names,
            map_concurrently(
                spark,
                lambda name: read_raw_table(spark, data_dir, name),
                names.values(),
            ),
        )
    )


def dataset_inspection_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the training table: shape, distinct and missing values, class distribution and numeric statistics.

    Also writes a JSON report with the statistics rounded to two decimals and each column's type and role.
    """
    train_df = read_raw_table(spark, data_dir, ENCOUNTER_TABLES["train"])
    report_df = checkpoint_to_shared_dir(profiling.inspect_encounters(train_df))
    document = {
        "columns": profiling.column_roles(train_df),
        "figures": build_nested_report(report_df, decimals=2),
    }
    publish_document(
        spark, f"{resolve_output_dir(spark, output_dir)}/inspection", document
    )
    return report_df


def train_test_compare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the train and test tables column by column and infer the target.

    Also writes each table's shape and first rows, and the value counts of the inferred target.
    """
    out = resolve_output_dir(spark, output_dir)
    tables = _read_raw_tables(spark, data_dir, ENCOUNTER_TABLES)
    target = profiling.infer_target(tables["train"].columns, tables["test"].columns)

    def summarise_table(df: DataFrame) -> dict:
        head_df = project(
            first_rows(df, "encounter_id", COMPARED_ROWS),
            **missing_as_null_expressions(df),
        )
        return records(profiling.shape(df, "encounter_id"))[0] | {
            "first_rows": records(head_df)
        }

    summaries, _ = run_concurrently(
        spark,
        lambda: dict(
            zip(tables, map_concurrently(spark, summarise_table, tables.values()))
        ),
        lambda: target
        and publish_table(
            profiling.value_counts(tables["train"], [target]), f"{out}/target_counts"
        ),
    )
    publish_document(spark, f"{out}/comparison", {"target": target, **summaries})

    counts_df = profiling.distinct_counts(
        {name: df.drop("encounter_id") for name, df in tables.items()}
    )
    return aggregate(
        counts_df,
        ["column_name"],
        kind="if(bool_or(column_type = 'string'), 'text', 'number')",
        **{f"in_{name}": f"bool_or(dataset = '{name}')" for name in tables},
        **{
            f"{name}_{metric}": f"max(if(dataset = '{name}', n_{metric}, NULL))"
            for metric in ("distinct", "missing")
            for name in tables
        },
        is_target=f"column_name <=> {literal(target)}",
    )


def leakage_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the patients who appear in both the train and test tables; if ``strict``, raise on any overlap."""
    visit_counts_df = profiling.subject_visits(
        read_train(spark, data_dir), read_test(spark, data_dir)
    )
    shared_count_expr = "count_if(n_train > 0 AND n_test > 0)"
    report_df = project(
        visit_counts_df,
        train_subjects="count_if(n_train > 0)",
        test_subjects="count_if(n_test > 0)",
        shared_subjects=shared_count_expr,
        leaked_test_rows="coalesce(sum(if(n_train > 0, n_test, 0)), 0)",
        has_leakage=f"{shared_count_expr} > 0",
    )
    if strict:
        report_df = checkpoint_to_shared_dir(report_df)
        if n_shared := report_df.first().shared_subjects:
            raise DataQualityError(
                f"Leakage: train and test share {n_shared} patients."
            )
    return report_df


def subject_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each train or test visit's patient also appears in the other split."""
    visit_counts_df = profiling.subject_visits(
        read_train(spark, data_dir), read_test(spark, data_dir)
    )
    overlap_lookup = Lookup.of(
        project(
            visit_counts_df.filter("n_train > 0 AND n_test > 0"),
            "subject_id",
            is_shared="true",
        )
    )
    flagged_df = overlap_lookup.attach_to(
        read_encounters(spark, data_dir).select("dataset", *IDENTIFIERS), ["subject_id"]
    )
    return project(
        flagged_df, "dataset", *IDENTIFIERS, in_other="is_shared IS NOT NULL"
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training class counts and percentages, with a text bar of one ``#`` per two percent."""
    return with_columns(
        profiling.class_shares(read_train(spark, data_dir), LABEL),
        bar="repeat('#', int(pct / 2))",
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the train, test and field cohorts by missing value count."""
    cohorts = _read_raw_tables(
        spark, data_dir, ENCOUNTER_TABLES | {"field": "field_casualties"}
    )
    counts_df = tagged_union(
        "dataset", {key: profiling.missing_counts(df) for key, df in cohorts.items()}
    )
    return project(
        counts_df.filter("n_missing > 0"),
        "dataset",
        "column_name",
        "n_missing",
        missing_pct="100D * n_missing / n_rows",
        place="row_number() OVER (PARTITION BY dataset ORDER BY n_missing DESC, column_name)",
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and count duplicate visits within the train or test table, excluding each first occurrence."""
    visits_df = tagged_union(
        "dataset", _read_raw_tables(spark, data_dir, ENCOUNTER_TABLES)
    )
    return project(
        profiling.find_duplicate_groups(visits_df, "encounter_id"),
        "dataset",
        first_encounter_id="first_id",
        subject_id="subject_id",
        n_duplicates="n_copies - 1",
    )


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for every numeric feature in train and test."""
    summary_dfs = map_concurrently(
        spark,
        lambda name: profiling.describe(
            read_table(spark, data_dir, name), NUMERIC_FEATURES
        ),
        ENCOUNTER_TABLES.values(),
    )
    return tagged_union("dataset", dict(zip(ENCOUNTER_TABLES, summary_dfs)))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric training features using pairwise complete rows."""
    return correlation_matrix(read_train(spark, data_dir), NUMERIC_FEATURES)


def vitals_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for the key vitals per triage class."""
    stats_df = profiling.box_plots(
        filter_labelled(read_train(spark, data_dir)), "actual_triage", BOX_PLOT_VITALS
    )
    return stats_df.withColumnsRenamed(
        {"actual_triage": "triage_class", "column_name": "vital"}
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of every categorical training feature and of the raw label."""
    return profiling.ranked_value_counts(
        read_train(spark, data_dir), [*CATEGORICAL_FEATURES, LABEL]
    )


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five visits of the train and test tables in file order (by ``encounter_id``)."""

    def preview_table(name: str) -> DataFrame:
        return first_rows(
            read_table(spark, data_dir, name), "encounter_id", PREVIEW_ROWS
        ).selectExpr(
            "row_number() OVER (ORDER BY encounter_id) AS row_place",
            *IDENTIFIERS,
            *(
                f"{finite(vital)} AS {vital}"
                for vital in ("heartrate", "resprate", "gcs_total")
            ),
            "avpu",
            "chiefcomplaint",
            "description",
        )

    return tagged_union(
        "dataset", {key: preview_table(name) for key, name in ENCOUNTER_TABLES.items()}
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for every column of the training visits and bedside readings."""
    tables = _read_raw_tables(
        spark,
        data_dir,
        {name: name for name in (ENCOUNTER_TABLES["train"], "vital_readings")},
    )
    return tagged_union(
        "table_name",
        {key: profiling.estimated_distinct_counts(df) for key, df in tables.items()},
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vital's quartiles over deduplicated bedside readings, with a relative rank error of 1/2000."""
    readings_df = deduplicate_readings(read_table(spark, data_dir, "vital_readings"))
    return profiling.estimated_quartiles(readings_df, CHARTED_VITALS).withColumnRenamed(
        "column_name", "vital"
    )
