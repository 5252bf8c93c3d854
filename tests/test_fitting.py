"""Tests for MLlib training inputs: full-size hyperparameters, bounded sampling and deterministic partitioning."""

from random import Random
from threading import Barrier

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from redtag.learning.candidates import (
    GradientBoostingLearner,
    RandomForestLearner,
    LogisticLearner,
    EnsembleConfig,
)
from redtag.learning.folds import filter_labelled, stratified_sample
from redtag.learning.model import TriageModel
from redtag.learning.training import TrainingSet
from redtag.plans import models
from redtag.schema import CLASSES, PROBABILITIES
from redtag.sources.tables import read_test, read_train
from tests.support import collect_sorted_tuples, write_tables


class FitIntercepted(Exception):
    """Carries the learners that a job was about to fit."""


def test_stratified_sample_preserves_class_proportions_and_rare_classes(spark):
    label_expr = "CASE WHEN id < 6000 THEN 'YELLOW' WHEN id < 9000 THEN 'GREEN' WHEN id < 9999 THEN 'RED' ELSE 'BLACK' END"
    class_counts = {"YELLOW": 6000, "GREEN": 3000, "RED": 999, "BLACK": 1}
    columns = "id AS encounter_id", f"{label_expr} AS actual_triage"
    single_partition_df, multi_partition_df = (
        spark.range(10_000, numPartitions=n).selectExpr(*columns) for n in (1, 6)
    )
    sample_df = stratified_sample(single_partition_df, class_counts, 204)
    sample_counts = dict(sample_df.groupBy("actual_triage").count().collect())
    assert sample_counts == {"YELLOW": 121, "GREEN": 61, "RED": 20, "BLACK": 1}
    assert collect_sorted_tuples(sample_df) == collect_sorted_tuples(
        stratified_sample(multi_partition_df, class_counts, 204)
    )
    assert (
        stratified_sample(single_partition_df, class_counts, 10_000)
        is single_partition_df
    )


def test_max_fit_rows_limits_training_but_scores_every_row(spark, medium_dir, caplog):
    scored_df = models.model_logistic(spark, medium_dir, max_fit_rows=120)
    n_visits = (
        read_train(spark, medium_dir).count() + read_test(spark, medium_dir).count()
    )
    assert (
        scored_df.dropna().count() == n_visits
        and "Fitting on at most 120 of the" in caplog.text
    )
    assert (
        models.fit_model(
            spark, medium_dir, LogisticLearner(), 40
        ).preparation.categories.widths["chiefcomplaint"]
        <= 40
    )


def test_seeded_multi_task_forest_is_deterministic_across_file_layouts(
    spark, large_dir, tmp_path
):
    visits_df = read_train(spark, large_dir).filter("encounter_id % 3 = 0")
    results = []
    for n_files in (1, 7):
        visits_df.repartition(n_files).write.parquet(
            f"{tmp_path}/{n_files}/train_encounters.parquet"
        )
        training_set = TrainingSet(
            filter_labelled(read_train(spark, f"{tmp_path}/{n_files}")), ["the"]
        )
        forest = training_set.fit(RandomForestLearner(EnsembleConfig(trees=6)))
        assert training_set.n_tasks == 2
        results.append(
            collect_sorted_tuples(
                forest.score(read_test(spark, large_dir)),
                "encounter_id",
                *PROBABILITIES,
            )
        )
    assert results[0] == results[1]


@pytest.fixture(scope="module")
def ward(spark, tmp_path_factory):
    # Synthetic visits whose chief complaint strongly predicts the class.
    rng = Random(9)
    visits = [
        {
            "encounter_id": i,
            "sbp": float(rng.randrange(9)),
            "gender": rng.choice("FMX"),
            "race": "UNKNOWN",
        }
        | {
            "chiefcomplaint": f"complaint {complaint_id}",
            "description": rng.choice(["pale", "calm", "faint"]),
        }
        | {
            "start_category": (
                CLASSES[complaint_id % 4] if rng.random() < 0.8 else rng.choice(CLASSES)
            )
        }
        for i, complaint_id in enumerate(rng.choices(range(7), range(3, 10), k=650))
    ]
    return filter_labelled(
        read_train(
            spark,
            write_tables(tmp_path_factory.mktemp("ward"), train_encounters=visits),
        )
    )


@pytest.fixture(scope="module")
def widely_spread(ward):
    """Return a training set of the ``ward`` visits, partitioned into the maximum number of fit tasks."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("redtag.learning.training.ROWS_PER_FIT_TASK", 50)
        return TrainingSet(ward, [])


@pytest.mark.parametrize(
    ("learner", "estimator", "n_fits"),
    [
        (RandomForestLearner(), RandomForestClassifier, 6),
        (GradientBoostingLearner(), GBTClassifier, 4),
    ],
    ids=["forest", "boosting"],
)
def test_large_tree_fits_run_concurrently_on_few_partitions(
    spark, widely_spread, monkeypatch, learner, estimator, n_fits
):
    barrier = Barrier(min(2, spark.sparkContext.defaultParallelism), timeout=30)

    def count_partitions(_, df):
        barrier.wait()
        return df.rdd.getNumPartitions()

    monkeypatch.setattr(estimator, "fit", count_partitions)
    assert widely_spread.n_tasks == 13
    assert widely_spread.fit(learner).members[0].parts == [2] * n_fits


def test_boosting_scores_match_for_paired_and_one_hot_encodings(
    spark, ward, widely_spread, out
):
    learner = GradientBoostingLearner(
        EnsembleConfig(boosting_steps=3, boosting_depth=2)
    )
    one_hot_model = TrainingSet(ward, []).fit(learner)
    paired_model = widely_spread.fit(learner)
    assert [
        model.members[0].parts[0].numFeatures for model in (one_hot_model, paired_model)
    ] == [15, 11]
    paired_model.save(spark, out)
    expected = collect_sorted_tuples(
        one_hot_model.score(ward), "encounter_id", *PROBABILITIES
    )
    ensemble_model = TriageModel(
        paired_model.name,
        paired_model.preparation,
        [*paired_model.members, *one_hot_model.members],
    )
    for model in (TriageModel.load(spark, out), ensemble_model):
        np.testing.assert_allclose(
            collect_sorted_tuples(model.score(ward), "encounter_id", *PROBABILITIES),
            expected,
            atol=1e-9,
        )
