"""Measure how well stored probabilities are calibrated and how much calibration improves them.

The expected-cost decision rule multiplies probabilities by costs, so it relies on good calibration.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.functions.labels import class_code, class_name
from redtag.functions.sql import array, total
from redtag.learning.calibration import fit_sigmoids, logistic
from redtag.learning.folds import filter_labelled
from redtag.operators.decisions import HAS_PROBABILITIES, with_decision
from redtag.operators.frames import aggregate, with_columns, local_table
from redtag.operators.metrics import CODES, decision_cost
from redtag.schema import CLASSES, PROBABILITIES, SEED
from redtag.sources.tables import read_table

__all__ = ["sigmoid_calibration_fit", "calibration_reliability", "calibration_effect"]

RELIABILITY_BINS = 10


def _load_labelled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_scores = read_table(spark, data_dir, "model_scores").filter(HAS_PROBABILITIES)
    return with_columns(
        filter_labelled(valid_scores), actual_code=class_code("actual_triage")
    )


def _one_vs_rest(cases: DataFrame, *keys: str) -> DataFrame:
    by_class = cases.selectExpr(
        *keys, "actual_code", f"posexplode({array(PROBABILITIES)}) AS (code, score)"
    )
    return with_columns(by_class, positive="actual_code = code")


def sigmoid_calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibration curve for each model and class from its held-out probabilities."""
    curves = fit_sigmoids(
        _one_vs_rest(_load_labelled_cases(spark, data_dir), "model_name"),
        ["model_name", "code"],
    )
    return local_table(
        spark,
        [(model, CLASSES[code], *curve) for (model, code), curve in curves.items()],
        "model_name string, triage_class string, n_positive bigint, n_negative bigint, slope double, intercept double",
    )


def calibration_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted probability with observed frequency in ten bins per model and class."""
    binned = with_columns(
        _one_vs_rest(_load_labelled_cases(spark, data_dir), "model_name"),
        triage_class=class_name("code"),
        bin_no=f"int(least(greatest(score * {RELIABILITY_BINS}, 0), {RELIABILITY_BINS - 1}))",
    )
    return aggregate(
        binned,
        ["model_name", "triage_class", "bin_no"],
        n_rows="count(*)",
        mean_probability="avg(score)",
        observed_share="avg(int(positive))",
    )


def calibration_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how calibration changes each model's Brier score, decisions and misclassification cost.

    Cases are hashed into two folds, and each fold is calibrated with the curves fitted on the other. A
    model with cases in only one fold keeps its original probabilities.
    """
    cases = with_columns(
        _load_labelled_cases(spark, data_dir), half=f"xxhash64({SEED}, case_id) < 0"
    )
    curves = fit_sigmoids(
        _one_vs_rest(cases, "model_name", "half"), ["model_name", "half", "code"]
    )
    out_of_fold_curves = local_table(
        spark,
        [
            (model, not fold, [curves[model, fold, code]._asdict() for code in CODES])
            for model, fold in {key[:2] for key in curves}
        ],
        "model_name string, half boolean, curves array<struct<slope: double, intercept: double>>",
    )
    brier = total(
        f"pow({name} - int(actual_code = {code}), 2)"
        for code, name in enumerate(PROBABILITIES)
    )
    sigmoid_scores = {
        f"mass_{code}": logistic(
            f"curves[{code}].slope * {name} + curves[{code}].intercept"
        )
        for code, name in enumerate(PROBABILITIES)
    }
    joined = with_decision(cases).join(
        F.broadcast(out_of_fold_curves), ["model_name", "half"], "left"
    )
    baseline = with_columns(
        joined, triage_before="predicted_triage", brier_before=brier, **sigmoid_scores
    )
    calibrated_probs = {
        name: f"if(curves IS NULL, {name}, {score_col} / {total(sigmoid_scores)})"
        for name, score_col in zip(PROBABILITIES, sigmoid_scores)
    }
    return aggregate(
        with_decision(with_columns(baseline, **calibrated_probs)),
        ["model_name"],
        n_rows="count(*)",
        n_changed="count_if(predicted_triage != triage_before)",
        brier_before="avg(brier_before)",
        brier_after=f"avg({brier})",
        cost_before=f"sum({decision_cost('actual_triage', 'triage_before')})",
        cost_after=f"sum({decision_cost('actual_triage', 'predicted_triage')})",
    )
