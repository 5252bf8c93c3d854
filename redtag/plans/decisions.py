"""Make triage decisions from stored class probabilities and evaluate the models that produced them."""

from pyspark.sql import DataFrame, SparkSession

from redtag.functions.labels import class_code, triage_class
from redtag.functions.sql import array
from redtag.functions.values import round_half_even
from redtag.learning.folds import filter_labelled
from redtag.operators import metrics
from redtag.operators.decisions import (
    HAS_PROBABILITIES,
    cost_matrix_document,
    with_decision,
    with_likeliest,
)
from redtag.operators.frames import aggregate, with_columns, project
from redtag.schema import CLASSES, EXPECTED_COSTS, LABEL
from redtag.sources.documents import publish_document, read_document, records
from redtag.sources.storage import resolve_output_dir, publish_table
from redtag.sources.tables import read_table

__all__ = [
    "expected_cost_decision",
    "argmax_vs_cost",
    "decision_rule_savings",
    "confusion_matrix",
    "confusion_wide",
    "per_class_metrics",
    "model_comparison",
    "saved_metrics",
    "best_model_metrics_json",
    "prediction_diagnostics",
]

_SCORE_KEY = ("score_id", "model_name", "case_id")


def _load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores").filter(HAS_PROBABILITIES)


def _confusion_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.aggregate_confusion(
        with_decision(filter_labelled(_load_valid_scores(spark, data_dir))),
        ["model_name"],
    )


def expected_cost_decision(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the expected cost of every decision for each scored case and choose the minimum.

    Also writes the cases excluded for missing probabilities and the cost matrix that was applied.
    """
    output_path = resolve_output_dir(spark, output_dir)
    scores = read_table(spark, data_dir, "model_scores")
    publish_table(
        scores.filter(f"({HAS_PROBABILITIES}) IS NOT TRUE"),
        f"{output_path}/undecided_scores",
    )
    publish_document(spark, f"{output_path}/cost_matrix", cost_matrix_document())
    return with_decision(scores.filter(HAS_PROBABILITIES)).selectExpr(
        *_SCORE_KEY, *EXPECTED_COSTS, "predicted_triage"
    )


def argmax_vs_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cases where the minimum-cost decision differs from the argmax class, with the expected saving."""
    predictions = with_likeliest(with_decision(_load_valid_scores(spark, data_dir)))
    argmax_cost, decision_cost = (
        f"{array(EXPECTED_COSTS)}[{class_code(name)}]"
        for name in ("likeliest_triage", "predicted_triage")
    )
    return project(
        predictions.filter("likeliest_triage != predicted_triage"),
        *_SCORE_KEY,
        "likeliest_triage",
        "predicted_triage",
        expected_saving=round_half_even(
            f"greatest({argmax_cost} - {decision_cost}, 0D)", 6
        ),
    )


def decision_rule_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's misclassification cost and RED false negatives with the argmax baseline."""
    predictions = with_likeliest(
        with_decision(filter_labelled(_load_valid_scores(spark, data_dir)))
    )
    baseline_cost, decision_cost = (
        f"sum({metrics.decision_cost('actual_triage', name)})"
        for name in ("likeliest_triage", "predicted_triage")
    )
    return aggregate(
        predictions,
        ["model_name"],
        n_rows="count(*)",
        n_overruled="count_if(likeliest_triage != predicted_triage)",
        baseline_cost=baseline_cost,
        decision_cost=decision_cost,
        saving=f"{baseline_cost} - {decision_cost}",
        baseline_missed_red="count_if(actual_triage = 'RED' AND likeliest_triage != 'RED')",
        decision_missed_red="count_if(actual_triage = 'RED' AND predicted_triage != 'RED')",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's confusion matrix with row percentages and the total cost per cell."""
    return metrics.explode_confusion_cells(
        _confusion_per_model(spark, data_dir), ["model_name"]
    ).selectExpr(
        "model_name",
        "actual_triage",
        "predicted_triage",
        "n_rows",
        "try_divide(100D * n_rows, actual_total) AS row_pct",
        "total_cost",
    )


def confusion_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each model's confusion matrix to one row per actual class and one column per predicted class."""
    counts = {
        f"{name.lower()}_decided": f"decisions[{code}]"
        for code, name in enumerate(CLASSES)
    }
    rows = metrics.explode_confusion_rows(
        _confusion_per_model(spark, data_dir), "actual_triage"
    )
    return project(rows, "model_name", "actual_triage", **counts)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per model and class."""
    return metrics.explode_class_metrics(
        metrics.with_scores(_confusion_per_model(spark, data_dir)), ["model_name"]
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models by accuracy, F1, RED recall and total cost, and flag the lowest-cost model."""
    scores = metrics.with_scores(_confusion_per_model(spark, data_dir)).selectExpr(
        "model_name",
        "n_rows",
        "correct_count",
        "accuracy",
        "macro_f1",
        "weighted_f1",
        "red_recall",
        "total_cost",
    )
    return metrics.with_best_model_flag(scores, "model_name", "is_best")


def saved_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the metrics saved in ``output_dir`` as one row per class, or no rows if none are saved."""
    document = read_document(spark, f"{output_dir}/metrics", metrics.METRICS_SCHEMA)
    return document.selectExpr(
        "*", "explode(per_class) AS (triage_class, figures)"
    ).selectExpr(
        "triage_class",
        "model AS model_name",
        *(f"figures.{name} AS {name}_score" for name in ("precision", "recall", "f1")),
        "figures.support",
        "accuracy",
        "macro_f1",
        "weighted_f1",
        "total_cost",
    )


def best_model_metrics_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lowest-cost model's metrics as one nested JSON document and read them back."""
    output_path = resolve_output_dir(spark, output_dir)
    best_metrics = (
        metrics.with_scores(_confusion_per_model(spark, data_dir))
        .orderBy("total_cost", "model_name")
        .limit(1)
    )
    publish_document(
        spark,
        f"{output_path}/metrics",
        next(iter(records(metrics.metric_documents(best_metrics))), {}),
    )
    return saved_metrics(spark, output_path)


def prediction_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's predicted class distribution and mean probability per class."""
    predictions = with_columns(
        with_decision(_load_valid_scores(spark, data_dir)),
        actual_triage=triage_class(LABEL),
    )
    return metrics.diagnostics(predictions, ["model_name"]).selectExpr(
        "model_name",
        "triage_class",
        "n_decided",
        "100D * n_decided / n_scored AS decided_pct",
        "mean_probability",
    )
