"""Jobs that aggregate bedside readings per visit and use them to update triage predictions."""

from pyspark.sql import DataFrame, SparkSession

from redtag.functions.sql import struct
from redtag.operators.decisions import with_decision
from redtag.operators.frames import with_columns, project
from redtag.operators.vitals import (
    REFRESHED_FEATURES,
    deduplicate_readings,
    refresh_visits,
    summarise_readings,
)
from redtag.plans.inputs import load_scorer
from redtag.sources.storage import (
    checkpoint_to_shared_dir,
    resolve_output_dir,
    publish_table,
)
from redtag.sources.tables import ENCOUNTER_TABLES, read_table, read_test

__all__ = ["vital_summary", "retriage_from_readings"]


def vital_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw bedside readings and aggregate them into the model's per-visit vital features."""
    readings_df = deduplicate_readings(
        read_table(spark, data_dir, "vital_readings").filter("encounter_id IS NOT NULL")
    )
    return summarise_readings(readings_df, ["subject_id", "encounter_id"])


def retriage_from_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Refresh the test visits with their later readings, rescore them and flag changes in triage class.

    Also writes a copy of the visits with the refreshed features. The refresh is idempotent.
    """
    scorer = load_scorer(spark, data_dir, model_dir)
    visits_df = read_test(spark, data_dir)
    with_originals_df = with_columns(
        visits_df, as_filed=struct({name: name for name in REFRESHED_FEATURES})
    )
    refreshed_df = checkpoint_to_shared_dir(
        refresh_visits(with_originals_df, read_table(spark, data_dir, "vital_readings"))
    )
    publish_table(
        refreshed_df.selectExpr(*visits_df.columns),
        f"{resolve_output_dir(spark, output_dir)}/{ENCOUNTER_TABLES['test']}",
    )

    rescored_df = with_decision(scorer.score(refreshed_df))
    restored_df = with_columns(
        rescored_df,
        triage_after="predicted_triage",
        **{name: f"as_filed.{name}" for name in REFRESHED_FEATURES},
    )
    return project(
        with_decision(scorer.score(restored_df)),
        "encounter_id",
        "n_readings",
        triage_before="predicted_triage",
        triage_after="triage_after",
        changed="predicted_triage != triage_after",
    )
