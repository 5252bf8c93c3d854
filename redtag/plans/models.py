"""Jobs that train a single model type and inspect its predictions, coefficients and feature importances."""

import logging

from pyspark.sql import DataFrame, SparkSession

from redtag.functions.sql import array, literal
from redtag.learning.candidates import (
    EVALUATION_CONFIG,
    MAX_FIT_ROWS,
    PRODUCTION_CONFIG,
    GradientBoostingLearner,
    RandomForestLearner,
    Learner,
    LogisticLearner,
    EnsembleConfig,
)
from redtag.learning.explain import (
    feature_importances,
    fit_numeric_logistic,
    word_importances,
)
from redtag.learning.folds import filter_labelled
from redtag.learning.model import TriageModel
from redtag.learning.training import TrainingSet, prepare_cv_rows, predict_out_of_fold
from redtag.operators import metrics
from redtag.operators.decisions import with_decision
from redtag.operators.frames import with_columns, local_table, project
from redtag.operators.scoring import INTERCEPT
from redtag.plans.cohorts import score_cohort
from redtag.plans.inputs import load_stop_words
from redtag.schema import NOTE, NUMERIC_FEATURES, PROBABILITIES
from redtag.sources.documents import publish_document, read_document
from redtag.sources.storage import (
    get_current_version_dir,
    resolve_output_dir,
    publish_table,
)
from redtag.sources.tables import read_encounters, read_test, read_train

__all__ = [
    "model_logistic",
    "model_forest",
    "model_boosting",
    "calibrated_classifier",
    "oof_predictions",
    "train_diagnostics",
    "model_save_reload",
    "field_cohort_model_score",
    "logistic_coefficients",
    "saved_word_importances",
    "word_importance",
    "feature_importance_top",
]

TOP_WORDS = 20
TOP_FEATURES = 10

logger = logging.getLogger(__name__)


def fit_model(
    spark: SparkSession,
    data_dir: str,
    learner: Learner,
    max_fit_rows: int | None = MAX_FIT_ROWS,
    calibrated: bool = False,
) -> TriageModel:
    """Fit the feature preprocessing and one learner on the labelled training rows."""
    train_df = read_train(spark, data_dir)
    labelled_df = prepare_cv_rows(train_df) if calibrated else filter_labelled(train_df)
    return TrainingSet(labelled_df, load_stop_words(spark, data_dir), max_fit_rows).fit(
        learner, calibrated
    )


def ensure_model(spark: SparkSession, data_dir: str, out: str) -> str:
    """Return the path of the model saved in ``out``, training and saving a logistic model if none exists."""
    path = f"{out}/model"
    if get_current_version_dir(spark, path) is None:
        logger.warning(
            "No model is saved at %s; training a logistic one, which no comparison has selected.",
            path,
        )
        fit_model(spark, data_dir, LogisticLearner(balanced=False)).save(spark, path)
    return path


def _predict_probabilities(
    spark: SparkSession, data_dir: str, model: TriageModel
) -> DataFrame:
    scored_df = model.score(read_encounters(spark, data_dir, spread=True))
    return scored_df.selectExpr("dataset", "encounter_id", *PROBABILITIES)


def model_logistic(
    spark: SparkSession, data_dir: str, max_fit_rows: int = MAX_FIT_ROWS
) -> DataFrame:
    """Train a class-balanced logistic classifier and return class probabilities for train and test."""
    return _predict_probabilities(
        spark, data_dir, fit_model(spark, data_dir, LogisticLearner(), max_fit_rows)
    )


def model_forest(
    spark: SparkSession, data_dir: str, sizes: EnsembleConfig = PRODUCTION_CONFIG
) -> DataFrame:
    """Train a class-balanced random forest and return class probabilities for train and test."""
    return _predict_probabilities(
        spark,
        data_dir,
        fit_model(spark, data_dir, RandomForestLearner(sizes), sizes.max_fit_rows),
    )


def model_boosting(
    spark: SparkSession, data_dir: str, sizes: EnsembleConfig = PRODUCTION_CONFIG
) -> DataFrame:
    """Train gradient-boosted trees for the four classes and return probabilities for train and test."""
    return _predict_probabilities(
        spark,
        data_dir,
        fit_model(spark, data_dir, GradientBoostingLearner(sizes), sizes.max_fit_rows),
    )


def calibrated_classifier(
    spark: SparkSession, data_dir: str, max_fit_rows: int = MAX_FIT_ROWS
) -> DataFrame:
    """Train the logistic classifier with cross-fitted sigmoid calibration and score train and test."""
    return _predict_probabilities(
        spark,
        data_dir,
        fit_model(spark, data_dir, LogisticLearner(), max_fit_rows, calibrated=True),
    )


def oof_predictions(
    spark: SparkSession, data_dir: str, max_fit_rows: int = MAX_FIT_ROWS
) -> DataFrame:
    """Return the out-of-fold probabilities and predicted class for each labelled training row."""
    cv_df = prepare_cv_rows(read_train(spark, data_dir))
    stop_words = load_stop_words(spark, data_dir)
    predictions_df = predict_out_of_fold(
        cv_df, [LogisticLearner(balanced=False)], stop_words, max_fit_rows=max_fit_rows
    )
    return predictions_df.selectExpr(
        "encounter_id", "actual_triage", "fold_no", *PROBABILITIES, "predicted_triage"
    )


def train_diagnostics(
    spark: SparkSession, data_dir: str, max_fit_rows: int = MAX_FIT_ROWS
) -> DataFrame:
    """Compare the calibrated model's in-sample predictions and probabilities with the class distribution."""
    model = fit_model(spark, data_dir, LogisticLearner(), max_fit_rows, calibrated=True)
    return training_diagnostics(model, filter_labelled(read_train(spark, data_dir)))


def training_diagnostics(model: TriageModel, labelled_df: DataFrame) -> DataFrame:
    """Return the actual count and share, predicted count and mean probability for each class."""
    return metrics.diagnostics(with_decision(model.score(labelled_df))).selectExpr(
        "triage_class",
        "n_actual",
        "n_actual / n_scored AS actual_share",
        "n_decided",
        "mean_probability",
    )


def model_save_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Save and reload a fitted model, and report whether its test probabilities are unchanged."""
    path = f"{resolve_output_dir(spark, output_dir)}/model"
    fitted_model = fit_model(spark, data_dir, LogisticLearner(), max_fit_rows)
    fitted_model.save(spark, path)
    loaded_model = TriageModel.load(spark, path)
    baseline_df = with_columns(
        fitted_model.score(read_test(spark, data_dir)), before=array(PROBABILITIES)
    )
    return loaded_model.score(baseline_df).selectExpr(
        "encounter_id",
        f"{literal(loaded_model.name)} AS model_name",
        f"{literal(loaded_model.class_order)} AS class_order",
        *PROBABILITIES,
        " AND ".join(
            f"abs({name} - before[{i}]) <= 1e-9" for i, name in enumerate(PROBABILITIES)
        )
        + " AS unchanged",
    )


def field_cohort_model_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train on hospital visits and score the field casualties using column aliases and generated notes."""
    model = fit_model(spark, data_dir, LogisticLearner(balanced=False), max_fit_rows)
    results_df = score_cohort(spark, data_dir, "ground_truth", model)
    return publish_table(
        results_df, f"{resolve_output_dir(spark, output_dir)}/ground_truth_results"
    ).drop(NOTE)


def logistic_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a class-balanced logistic model on the numeric features and return its standardised coefficients.

    Also writes the convergence status, iteration count and objective value.
    """
    fit = fit_numeric_logistic(filter_labelled(read_train(spark, data_dir)))
    fit_summary = {
        "converged": fit.converged,
        "iterations": fit.iterations,
        "objective": fit.objective,
    }
    publish_document(
        spark, f"{resolve_output_dir(spark, output_dir)}/logistic_fit", fit_summary
    )
    rows = [
        (class_name, feature, float(value), fit.objective)
        for class_name, coefficients, intercept in zip(
            fit.classes, fit.coefficients, fit.intercepts
        )
        for feature, value in zip(
            (*NUMERIC_FEATURES, INTERCEPT), (*coefficients, intercept)
        )
    ]
    return local_table(
        spark,
        rows,
        "triage_class string, feature string, coefficient double, objective double",
    )


def publish_word_importances(
    spark: SparkSession, forest: TriageModel, out: str
) -> None:
    """Write a forest's word importances as a single JSON list and log the top terms."""
    importances = word_importances(forest)
    publish_document(spark, f"{out}/word_importances", importances)
    top_terms = ", ".join(
        f"{entry['word']} ({entry['importance']:.5f})"
        for entry in importances[:TOP_WORDS]
    )
    logger.info("Most important note terms: %s", top_terms)


def saved_word_importances(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read and rank the word importances saved in ``output_dir``; return an empty DataFrame if none exist."""
    words_df = read_document(
        spark, f"{output_dir}/word_importances", "word string, importance double"
    )
    return words_df.selectExpr(
        "word AS term",
        "importance",
        "row_number() OVER (ORDER BY importance DESC, word) AS place",
    )


def word_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: EnsembleConfig = PRODUCTION_CONFIG,
) -> DataFrame:
    """Rank note terms by importance across the calibrated model's three per-fold forests and save them."""
    out = resolve_output_dir(spark, output_dir)
    training_set = TrainingSet(
        prepare_cv_rows(read_train(spark, data_dir)),
        load_stop_words(spark, data_dir),
        sizes.max_fit_rows,
    )
    publish_word_importances(
        spark, training_set.fit_per_fold(RandomForestLearner(sizes)), out
    )
    return saved_word_importances(spark, out)


def top_features(forest: TriageModel) -> DataFrame:
    """Return a forest's top ten physiological features and top ten note terms by importance."""
    importances_df = with_columns(
        feature_importances(forest), kind="if(block = 'text', 'text', 'physiological')"
    )
    ranked_df = project(
        importances_df,
        "kind",
        place="row_number() OVER (PARTITION BY kind ORDER BY importance DESC, name)",
        feature_name="name",
        importance="importance",
    )
    return ranked_df.filter(f"place <= {TOP_FEATURES}")


def feature_importance_top(
    spark: SparkSession, data_dir: str, sizes: EnsembleConfig = EVALUATION_CONFIG
) -> DataFrame:
    """Train an unweighted random forest and return its most important physiological features and note terms."""
    return top_features(
        fit_model(
            spark,
            data_dir,
            RandomForestLearner(sizes, balanced=False),
            sizes.max_fit_rows,
        )
    )
