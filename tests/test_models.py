"""Classifiers: held-out accuracy, optimality, persistence and edge-case training sets."""

from random import Random

import numpy as np
import pytest

from redtag.errors import InvalidInputError, MissingInputError
from redtag.learning.candidates import (
    GradientBoostingLearner,
    RandomForestLearner,
    LogisticLearner,
    EnsembleConfig,
)
from redtag.learning.folds import filter_labelled
from redtag.learning.model import TriageModel
from redtag.learning.training import TrainingSet, prepare_cv_rows, predict_out_of_fold
from redtag.plans import models
from redtag.plans.shared_sql import LABELLED_TRAIN
from redtag.schema import CLASSES, NUMERIC_FEATURES, PROBABILITIES
from redtag.session import map_concurrently
from redtag.sources.tables import read_test, read_train
from tests.support import assert_same_rows, run_sql, write_tables

SMALL_MODEL_SIZES = EnsembleConfig(
    trees=12, tree_depth=8, boosting_steps=4, learning_rate=0.5, boosting_depth=4
)


def collect_validated_probabilities(scored_df):
    """Return a pandas DataFrame and its probability matrix, asserting that each row is a valid distribution."""
    pdf = scored_df.toPandas()
    probabilities = pdf[list(PROBABILITIES)].to_numpy()
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1, atol=1e-9)
    return pdf, probabilities


@pytest.fixture(scope="module")
def unseen(spark, large_dir):
    """Return held-out encounters absent from the medium table, enough that sampling noise cannot mask bias."""
    return filter_labelled(read_train(spark, large_dir).where("encounter_id > 20000"))


@pytest.fixture(scope="module")
def fitted(spark, medium_dir):
    training = TrainingSet(
        prepare_cv_rows(read_train(spark, medium_dir)), ["the", "and"]
    )
    fit_args = [
        (learner, calibrated)
        for learner in (
            LogisticLearner(),
            RandomForestLearner(SMALL_MODEL_SIZES),
            GradientBoostingLearner(SMALL_MODEL_SIZES),
        )
        for calibrated in (False, True)
    ]
    fitted_models = map_concurrently(spark, lambda args: training.fit(*args), fit_args)
    return {
        (learner.name, calibrated): model
        for (learner, calibrated), model in zip(fit_args, fitted_models)
    }


@pytest.mark.parametrize("calibrated", [False, True], ids=["plain", "calibrated"])
@pytest.mark.parametrize("name", ["logistic", "forest", "boosting"])
def test_every_learner_is_accurate_on_held_out_encounters(
    fitted, unseen, name, calibrated
):
    pdf, probabilities = collect_validated_probabilities(
        fitted[name, calibrated].score(unseen)
    )
    actual = pdf.actual_triage.map(CLASSES.index).to_numpy()
    assert (probabilities.argmax(axis=1) == actual).mean() >= 0.8
    if calibrated:
        np.testing.assert_allclose(
            probabilities.mean(axis=0), np.bincount(actual) / len(actual), atol=0.04
        )


@pytest.mark.parametrize("name", ["forest", "boosting"])
def test_save_replaces_previous_model_and_preserves_scores(
    spark, fitted, awkward_dir, out, name
):
    fitted["logistic", False].save(spark, out)
    fitted[name, True].save(spark, out)
    loaded_model = TriageModel.load(spark, out)
    test_df = read_test(spark, awkward_dir)
    assert (loaded_model.name, loaded_model.class_order) == (name, list(CLASSES))
    assert_same_rows(loaded_model.score(test_df), fitted[name, True].score(test_df))


def test_extreme_and_missing_values_get_valid_probabilities(spark, fitted, awkward_dir):
    pdf, _ = collect_validated_probabilities(
        fitted["logistic", True].score(read_test(spark, awkward_dir))
    )
    assert len(pdf) == 66


def test_load_raises_without_saved_model(spark, out):
    with pytest.raises(MissingInputError, match="No model is saved"):
        TriageModel.load(spark, out)


@pytest.mark.parametrize(
    "labels",
    [["BLACK"] * 6, ["GREEN"] * 8 + ["RED"]],
    ids=["one_class", "one_rare_class"],
)
def test_class_absent_from_training_gets_zero_probability(spark, tmp_path, labels):
    encounters = [
        {"encounter_id": i, "sbp": float(i), "start_category": label}
        for i, label in enumerate(labels)
    ]
    train_df = read_train(spark, write_tables(tmp_path, train_encounters=encounters))
    _, probabilities = collect_validated_probabilities(
        TrainingSet(prepare_cv_rows(train_df), [])
        .fit(LogisticLearner(), calibrated=True)
        .score(train_df)
    )
    assert list(probabilities.max(axis=0) > 0) == [name in labels for name in CLASSES]


def test_training_raises_without_labelled_rows(spark, empty_dir):
    with pytest.raises(InvalidInputError, match="no labelled rows"):
        models.model_logistic(spark, empty_dir)


def test_out_of_fold_predictions_have_no_label_leakage(spark, tmp_path):
    # Labels are random and categories are unique per row, so any leakage would let the model memorise the labels.
    rng = Random(6)
    encounters = [
        {"encounter_id": i, "start_category": rng.choice(CLASSES)}
        | dict.fromkeys(["race", "avpu", "chiefcomplaint"], f"only {i}")
        for i in range(120)
    ]
    cv_df = prepare_cv_rows(
        read_train(spark, write_tables(tmp_path, train_encounters=encounters))
    )

    def compute_accuracy(scored_df):
        pdf, probabilities = collect_validated_probabilities(scored_df)
        assert sorted(pdf.encounter_id) == list(range(120))
        return (
            probabilities.argmax(axis=1) == pdf.actual_triage.map(CLASSES.index)
        ).mean()

    assert (
        compute_accuracy(TrainingSet(cv_df, []).fit(LogisticLearner()).score(cv_df))
        == 1
    )
    assert (
        compute_accuracy(predict_out_of_fold(cv_df, [LogisticLearner()], [], n_folds=3))
        < 0.45
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_published_coefficients_minimise_objective(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train_pdf = run_sql(f"FROM {LABELLED_TRAIN}", data_dir).to_pandas()
    features = train_pdf[list(NUMERIC_FEATURES)].replace([np.inf, -np.inf], np.nan)
    features = features.loc[:, features.nunique() > 1]
    imputed = features.fillna(features.median())
    scaled = ((imputed - imputed.mean()) / imputed.std(ddof=0)).reindex(
        columns=NUMERIC_FEATURES, fill_value=0
    )
    x = np.c_[scaled, np.ones(len(train_pdf))]
    y = np.eye(4)[train_pdf.triage_class.map(CLASSES.index)]
    weights = y @ (len(y) / (4 * y.sum(axis=0)))
    penalty_mask = np.r_[np.ones(31), 0]

    result_pdf = models.logistic_coefficients(spark, data_dir).toPandas()
    coefficients = result_pdf.pivot(
        index="triage_class", columns="feature", values="coefficient"
    )
    theta = coefficients.loc[list(CLASSES), [*NUMERIC_FEATURES, "intercept"]].to_numpy()
    log_p = x @ theta.T - np.logaddexp.reduce(x @ theta.T, axis=1, keepdims=True)
    objective = (
        -(weights * (y * log_p).sum(axis=1)).sum()
        + np.square(theta * penalty_mask).sum() / 2
    )

    p = np.exp(log_p)
    gradient = ((weights[:, None] * (p - y)).T @ x + theta * penalty_mask).ravel()
    hessian = np.block(
        [
            [(x.T * weights * p[:, i] * ((i == j) - p[:, j])) @ x for j in range(4)]
            for i in range(4)
        ]
    )
    optimality_gap = (
        gradient
        @ np.linalg.pinv(hessian + np.diag(np.tile(penalty_mask, 4)))
        @ gradient
        / 2
    )
    assert result_pdf.objective.tolist() == pytest.approx([objective] * 128, rel=1e-9)
    assert optimality_gap <= 1e-8 * objective
    assert theta[:, -1].sum() == pytest.approx(0, abs=1e-9)


def test_importances_identify_predictive_features(spark, tmp_path, out):
    # Synthetic encounters in which one term and one vital fully determine the label.
    rng = Random(7)
    encounters = [
        {
            "encounter_id": i,
            "sbp": 60.0 * (1 + i % 2),
            "dbp": rng.random(),
            "gender": rng.choice("FM"),
        }
        | {
            "description": "patient " + ("bleeding" if i % 4 < 2 else "x"),
            "start_category": CLASSES[i % 4],
        }
        for i in range(200)
    ]
    data_dir = write_tables(tmp_path, train_encounters=encounters, stop_words=[])
    config = EnsembleConfig(trees=60, tree_depth=4)
    assert models.saved_word_importances(spark, out).count() == 0
    word_importances = (
        models.word_importance(spark, data_dir, out, config).orderBy("place").toPandas()
    )
    assert set(word_importances.term) == {"patient", "bleeding", "patient bleeding"}
    assert (
        word_importances.importance.is_monotonic_decreasing
        and 0.3 < word_importances.importance.sum() < 0.7
    )
    top_features = (
        models.feature_importance_top(spark, data_dir, config)
        .orderBy("kind", "place")
        .toPandas()
    )
    assert top_features.feature_name[0] == "sbp" and "gender_F" in set(
        top_features.feature_name
    )
    assert top_features.importance.sum() == pytest.approx(1)
