"""Jobs that reconcile prediction files with their ground truth."""

from pyspark.sql import DataFrame, SparkSession

from redtag.functions.sql import case_when, literal
from redtag.functions.values import parse_number, round_half_even
from redtag.operators import metrics
from redtag.operators.csv_records import csv_entries, file_names, single_line_entries
from redtag.operators.frames import (
    aggregate,
    with_columns,
    project,
    tagged_union,
    union_all,
)
from redtag.operators.reconcile import (
    Reconciliation,
    audit_ids,
    clean_predictions,
    clean_truth,
    pair_by_id,
    pair_by_position,
)
from redtag.operators.scoring import Scorer
from redtag.operators.uploads import (
    LINE_KEY,
    Uploads,
    field,
    has_column,
    headers,
    unreadable,
)
from redtag.plans.inputs import load_scorer
from redtag.schema import LABEL, PROBABILITIES
from redtag.session import run_concurrently
from redtag.sources.csv_files import read_uploaded_files
from redtag.sources.documents import publish_json_lines
from redtag.sources.storage import (
    checkpoint_to_shared_dir,
    resolve_output_dir,
    publish_table,
)
from redtag.sources.tables import read_spread, read_table

__all__ = [
    "reconcile_by_id",
    "reconcile_by_position",
    "reconcile_id_audit",
    "check_row_results",
    "check_confusion",
    "check_predictions_report",
    "check_unscored_upload",
    "check_files",
    "check_csv_files",
]

_RATIOS = ("accuracy", "macro_f1", "weighted_f1")
_REPORT_FIELDS = {
    "total_in_predictions": "n_predictions",
    "total_in_ground_truth": "n_truth",
    "matched_rows": "n_rows",
    "correct_count": "correct_count",
    "incorrect_count": "n_rows - correct_count",
    **{name: name for name in _RATIOS},
    "total_cost": "if(n_rows > 0, total_cost, NULL)",
}
_NO_VALID_PAIRS = "'No matched pair has a triage class on both sides.'"

# Failure rules for raw file checks, as (status, condition, error message). The first matching rule applies.
_FAILURES = (
    ("unpaired", "sent IS NULL", "'No prediction file belongs to this truth file.'"),
    ("unpaired", "known IS NULL", "'No truth file belongs to this prediction file.'"),
    (
        "no_prediction_column",
        "NOT sent.has_labels",
        "concat('The prediction file has no prediction column. Found: ', concat_ws(', ', sent.names))",
    ),
    (
        "no_truth_column",
        "NOT known.has_labels",
        "concat('The truth file has no label column. Found: ', concat_ws(', ', known.names))",
    ),
    ("no_valid_pairs", "n_rows IS NULL", _NO_VALID_PAIRS),
)


def _load_predictions_and_truth(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        clean_predictions(read_table(spark, data_dir, "prediction_rows")),
        clean_truth(read_table(spark, data_dir, "outcome_rows")),
    )


def _scored_records(
    uploads: Uploads, scorer: Scorer, condition: str = "true"
) -> DataFrame:
    """Score uploaded records and checkpoint the predictions so matching does not parse and score them again."""
    scored_df = uploads.assessed(scorer, condition, patient_id=field("checked_id"))
    return checkpoint_to_shared_dir(
        scored_df.selectExpr(
            "upload_id",
            "line_no AS row_no",
            "patient_id",
            "predicted_triage",
            *PROBABILITIES,
        )
    )


def _score_checks(
    predictions: DataFrame, truth: DataFrame, output_dir: str
) -> DataFrame:
    """Write the matched pairs and return metrics for each upload that has both prediction and truth rows."""
    reconciliation = Reconciliation(predictions, truth)
    pairs_df = publish_table(reconciliation.pairs(), f"{output_dir}/checked_pairs")
    return metrics.with_scores(
        checkpoint_to_shared_dir(reconciliation.tallies(pairs_df))
    )


def _publish_reports(
    metrics_df: DataFrame, output_dir: str, **extra_columns: str
) -> None:
    reports_df = project(
        metrics_df,
        "upload_id",
        "matched_by",
        **extra_columns,
        **_REPORT_FIELDS | {name: round_half_even(name, 4) for name in _RATIOS},
        predicted_distribution=metrics.by_class_name("decided"),
        actual_distribution=metrics.by_class_name("supports"),
        confusion_matrix=metrics.nested_confusion(),
    )
    publish_json_lines(reports_df, f"{output_dir}/check_reports")


def _run_checks(predictions: DataFrame, truth: DataFrame, output_dir: str) -> DataFrame:
    """Write the matched pairs and a JSON report per check, and return each check's metrics."""
    metrics_df = _score_checks(predictions, truth, output_dir)
    error_expr = f"if(n_rows > 0, NULL, {_NO_VALID_PAIRS})"
    _publish_reports(
        metrics_df,
        output_dir,
        status="if(n_rows > 0, 'checked', 'failed')",
        error=error_expr,
    )
    return project(metrics_df, "upload_id", "matched_by", **_REPORT_FIELDS)


def reconcile_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions to ground truth on patient id, keeping all many-to-many matches for duplicate ids."""
    return pair_by_id(*_load_predictions_and_truth(spark, data_dir)).selectExpr(
        "upload_id",
        "prediction_row",
        "truth_row",
        "patient_id",
        "predicted_triage",
        "actual_triage",
    )


def reconcile_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions to ground truth on row position, ignoring patient ids."""
    predictions, truth = _load_predictions_and_truth(spark, data_dir)
    return pair_by_position(
        predictions.drop("patient_id", *PROBABILITIES), truth.drop("patient_id")
    ).selectExpr(
        "upload_id",
        "row_place",
        "prediction_row",
        "truth_row",
        "predicted_triage",
        "actual_triage",
    )


def reconcile_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit patient id as a join key per file, reporting unmatched rows and duplicate ids that cause fan-out."""
    return (
        audit_ids(*_load_predictions_and_truth(spark, data_dir))
        .filter("n_predictions > 0")
        .drop("most_repeats", "confusion")
    )


def check_row_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every checked prediction with its true class, matching by id with a fallback to row position."""
    return Reconciliation(*_load_predictions_and_truth(spark, data_dir)).pairs()


def check_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checked file's confusion matrix with the actual and predicted class totals."""
    counts_df = (
        Reconciliation(*_load_predictions_and_truth(spark, data_dir))
        .tallies()
        .filter("array_max(confusion) > 0")
    )
    return (
        metrics.explode_confusion_cells(counts_df, ["upload_id"])
        .withColumnRenamed("n_rows", "n_pairs")
        .drop("total_cost")
    )


def check_predictions_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each prediction file against its ground truth and report accuracy, F1 and cost.

    Also writes the matched pairs and a JSON report per check. A check without a valid pair is reported as
    failed and does not stop the others.
    """
    return _run_checks(
        *_load_predictions_and_truth(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )


def check_unscored_upload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score uploaded patient files that contain no predictions, then check them against their ground truth."""
    scorer = load_scorer(spark, data_dir, model_dir)
    truth = clean_truth(read_table(spark, data_dir, "outcome_rows"))
    uploads = Uploads(
        single_line_entries(read_spread(spark, data_dir, "upload_lines")),
        truth.select("upload_id"),
    )
    predictions = clean_predictions(_scored_records(uploads, scorer))
    return _run_checks(
        predictions, truth, resolve_output_dir(spark, output_dir)
    ).selectExpr(
        "upload_id",
        "matched_by",
        "total_in_predictions AS n_records",
        "matched_rows",
        "correct_count",
        "coalesce(total_cost, 0) AS total_cost",
    )


class _ParsedCheckFiles:
    """Prediction or truth files, parsed once into ``rows``. Malformed rows are kept with null field values."""

    def __init__(self, lines: DataFrame, **values: str):
        self._lines = lines
        self._entries = csv_entries(lines)
        self.uploads = Uploads(self._entries)
        parsed_or_raw_exprs = {
            "fields": "if(reason IS NULL, fields, NULL)",
            "line_text": "if(reason IS NULL, NULL, line_text)",
        }
        parsed_df = with_columns(self.uploads.vetted_lines(), **parsed_or_raw_exprs)
        self.rows = checkpoint_to_shared_dir(
            project(
                parsed_df, *LINE_KEY, "line_text", "reason", row_no="line_no", **values
            )
        )

    def overview(self, name: str, has_labels: str) -> DataFrame:
        """Return a struct per file with ``file_name``, header ``names``, ``has_labels`` and ``n_unreadable``."""
        files_df = file_names(self._lines)
        for metadata_df in (
            headers(self._entries),
            project(self.uploads.layouts, "upload_id", has_labels=has_labels),
            aggregate(self.rows, ["upload_id"], n_unreadable="count(reason)"),
        ):
            files_df = files_df.join(metadata_df, "upload_id", "left")
        return project(
            files_df.fillna({"has_labels": False, "n_unreadable": 0}),
            "upload_id",
            **{name: "struct(*)"},
        )


def _check_lines(
    prediction_lines: DataFrame,
    truth_lines: DataFrame,
    output_dir: str,
    scorer: Scorer | None,
) -> DataFrame:
    """Check raw files, writing the matched pairs, quarantined rows and JSON reports with any failure reason."""
    prediction_exprs = {
        "patient_id": field("checked_id"),
        "predicted_triage": field("prediction"),
    }
    prediction_files, truth_files = run_concurrently(
        truth_lines.sparkSession,
        lambda: _ParsedCheckFiles(
            prediction_lines,
            **prediction_exprs,
            **{p: parse_number(field(p)) for p in PROBABILITIES},
        ),
        lambda: _ParsedCheckFiles(
            truth_lines, subject_id=field("truth_id"), **{LABEL: field("truth_label")}
        ),
    )
    predictions, has_predictions = prediction_files.rows, has_column("prediction")
    if scorer:
        scored_df = _scored_records(
            prediction_files.uploads, scorer, f"NOT {has_predictions}"
        )
        predictions = checkpoint_to_shared_dir(
            union_all(
                [
                    scored_df,
                    predictions.join(scored_df, ["upload_id", "row_no"], "anti"),
                ]
            )
        )
        has_predictions = "true"
    malformed_df = tagged_union(
        "side",
        {
            "predictions": unreadable(prediction_files.rows),
            "truth": unreadable(truth_files.rows),
        },
    )
    truth_metadata_df = truth_files.overview("known", has_column("truth_label"))
    files_df = prediction_files.overview("sent", has_predictions).join(
        truth_metadata_df, "upload_id", "full"
    )
    metrics_df, _ = run_concurrently(
        files_df.sparkSession,
        lambda: _score_checks(
            clean_predictions(predictions), clean_truth(truth_files.rows), output_dir
        ),
        lambda: publish_table(malformed_df, f"{output_dir}/quarantine"),
    )
    checks_df = with_columns(
        files_df.join(metrics_df.filter("n_rows > 0"), "upload_id", "left"),
        status=case_when(
            ((condition, literal(status)) for status, condition, _ in _FAILURES), "'ok'"
        ),
        error=case_when((condition, message) for _, condition, message in _FAILURES),
        unreadable_rows="if(n_rows > 0, sent.n_unreadable + known.n_unreadable, NULL)",
    )
    checks_df = checkpoint_to_shared_dir(checks_df)
    status_columns = {name: name for name in ("status", "error", "unreadable_rows")}
    _publish_reports(
        checks_df,
        output_dir,
        predictions_file="sent.file_name",
        truth_file="known.file_name",
        **status_columns,
    )
    return with_columns(checks_df, **_REPORT_FIELDS).selectExpr(
        "upload_id",
        "status",
        "matched_by",
        "total_in_predictions",
        "total_in_ground_truth",
        "unreadable_rows",
        "matched_rows",
        "correct_count",
        *_RATIOS,
        "total_cost",
        "confusion",
    )


def check_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the raw files in ``prediction_lines`` against those in ``outcome_lines``, resolving columns by name.

    Returns one row per upload, with a ``status`` of ``ok`` or the failure reason. Rows are matched by id with
    a fallback to row position, in which case malformed rows still occupy their position.
    """
    lines = (
        read_table(spark, data_dir, name)
        for name in ("prediction_lines", "outcome_lines")
    )
    return _check_lines(*lines, resolve_output_dir(spark, output_dir), scorer=None)


def check_csv_files(
    spark: SparkSession,
    predictions_path: str,
    truth_path: str,
    output_dir: str | None = None,
    data_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Check a prediction CSV file against a truth CSV file, or two directories of files paired by name.

    Uses the same rules as ``check_files`` and treats a directory of part files as one file. Given a model, or a
    data directory with linear weights, files without a prediction column are scored first.
    """
    scorer = load_scorer(spark, data_dir, model_dir) if data_dir or model_dir else None
    lines = (
        read_uploaded_files(spark, path) for path in (predictions_path, truth_path)
    )
    return _check_lines(*lines, resolve_output_dir(spark, output_dir), scorer)
