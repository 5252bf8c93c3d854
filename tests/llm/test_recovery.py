"""Tests that multi-stage jobs return the same rows when all executor state is lost between stages."""

import pytest
from pyspark.sql import SparkSession

from redtag.llm import queries
from tests.llm.support import collect_multiset


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs().keys():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job",
    [
        queries.repeated_lines,
        queries.archive_round_trip,
        queries.near_duplicates,
        queries.quality_verdicts,
    ],
)
def test_executor_loss_before_each_checkpoint_does_not_change_results(
    cramped, small_dir, monkeypatch, job
):
    expected = collect_multiset(job(cramped, small_dir))
    dataframe_cls = type(cramped.range(0))
    checkpoint_calls = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_after_executor_loss(df):
        simulate_executor_loss(cramped)
        checkpoint_calls.append(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_after_executor_loss)
    result_df = job(cramped, small_dir)
    simulate_executor_loss(cramped)
    assert checkpoint_calls and collect_multiset(result_df) == expected
