"""Evaluation metrics derived from one confusion matrix per group.

``aggregate_confusion`` is the only step that reads patient rows. It aggregates map-side into sixteen
counters, so groups can be of any size. Accuracy, F1 and cost are projections of those counters.
"""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame

from redtag.functions.labels import class_code, class_name
from redtag.functions.sql import array, with_pushdown_barrier, literal, struct, total
from redtag.functions.values import ratio_or_zero, round_half_even
from redtag.operators.frames import aggregate, with_columns, project
from redtag.schema import CLASSES, COST_MATRIX, PROBABILITIES

N_CLASSES = len(CLASSES)
CODES = range(N_CLASSES)
CELLS = list(product(CODES, CODES))

_CLASS_METRICS_TYPE = (
    "struct<precision: double, recall: double, f1: double, support: bigint>"
)
METRICS_SCHEMA = (
    "model string, accuracy double, macro_f1 double, weighted_f1 double, total_cost bigint, "
    f"per_class map<string, {_CLASS_METRICS_TYPE}>"
)


def _cell(actual: int | str, predicted: int | str) -> str:
    return f"confusion[{actual} * {N_CLASSES} + {predicted}]"


def _per_class(build_expr: Callable[[int], str]) -> str:
    return array(map(build_expr, CODES))


def decision_cost(actual: str, predicted: str) -> str:
    """Return a SQL expression for the cost of a predicted class given the actual class."""
    return f"{literal(COST_MATRIX)}[{class_code(actual)}][{class_code(predicted)}]"


def aggregate_confusion(
    df: DataFrame, group_keys: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Count ``predicted_triage`` against ``actual_triage`` per group, and compute any ``extra_aggs``.

    ``confusion`` holds sixteen counts, ordered by actual and then predicted class, for rows with a valid
    actual label. ``all_decided`` holds the four predicted class counts for all rows, labelled or not.
    """
    actual_code = f"coalesce({class_code('actual_triage')}, {N_CLASSES})"
    encoded_df = with_columns(
        df,
        _cell=with_pushdown_barrier(
            f"{actual_code} * {N_CLASSES} + {class_code('predicted_triage')}"
        ),
    )
    return aggregate(
        encoded_df,
        group_keys,
        confusion=array(f"count_if(_cell = {cell})" for cell in range(len(CELLS))),
        all_decided=_per_class(lambda code: f"count_if(_cell % {N_CLASSES} = {code})"),
        **extra_aggs,
    )


def with_totals(confusion_df: DataFrame) -> DataFrame:
    """Add counts, cost and accuracy. ``supports`` and ``decided`` are the matrix's row and column totals."""
    totals_df = with_columns(
        confusion_df,
        supports=_per_class(
            lambda actual: total(_cell(actual, code) for code in CODES)
        ),
        decided=_per_class(
            lambda predicted: total(_cell(code, predicted) for code in CODES)
        ),
        n_rows=total(_cell(*cell) for cell in CELLS),
        correct_count=total(_cell(code, code) for code in CODES),
        total_cost=total(
            f"{COST_MATRIX[i][j]} * {_cell(i, j)}"
            for i, j in CELLS
            if COST_MATRIX[i][j]
        ),
    )
    return with_columns(totals_df, accuracy="try_divide(correct_count, n_rows)")


def with_scores(confusion_df: DataFrame) -> DataFrame:
    """Add totals, per-class precision, recall and F1 (0 where undefined), and macro and weighted F1."""
    metrics_df = with_columns(
        with_totals(confusion_df),
        precisions=_per_class(lambda c: ratio_or_zero(_cell(c, c), f"decided[{c}]")),
        recalls=_per_class(lambda c: ratio_or_zero(_cell(c, c), f"supports[{c}]")),
        f1_scores=_per_class(
            lambda c: ratio_or_zero(
                f"2 * {_cell(c, c)}", f"supports[{c}] + decided[{c}]"
            )
        ),
    )
    return with_columns(
        metrics_df,
        red_recall=f"recalls[{CLASSES.index('RED')}]",
        macro_f1=f"if(n_rows > 0, {total(f'f1_scores[{c}]' for c in CODES)} / {N_CLASSES}, NULL)",
        weighted_f1=f"try_divide({total(f'f1_scores[{c}] * supports[{c}]' for c in CODES)}, n_rows)",
    )


def with_best_model_flag(
    metrics_df: DataFrame, tie_breaker: str, flag_column: str
) -> DataFrame:
    """Flag the model with the lowest ``total_cost``, then ``tie_breaker`` expression. For small inputs only."""
    return with_columns(
        metrics_df,
        **{flag_column: f"row_number() OVER (ORDER BY total_cost, {tie_breaker}) = 1"},
    )


def explode_classes(df: DataFrame, class_column: str = "triage_class") -> DataFrame:
    """Explode each row into one row per class, adding the class name and its ``code``."""
    return df.selectExpr(
        "*", f"posexplode({literal(CLASSES)}) AS (code, {class_column})"
    )


def explode_class_metrics(
    metrics_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode the output of ``with_scores`` into one row per group and class."""
    return project(
        explode_classes(metrics_df),
        *passthrough_columns,
        "triage_class",
        support="supports[code]",
        n_decided="decided[code]",
        n_correct=_cell("code", "code"),
        precision_score="precisions[code]",
        recall_score="recalls[code]",
        f1_score="f1_scores[code]",
    )


def explode_confusion_rows(confusion_df: DataFrame, class_column: str) -> DataFrame:
    """Explode each matrix into one row per actual class, with its ``decisions``, correct count and cost."""
    per_class_df = with_columns(
        explode_classes(confusion_df, class_column),
        decisions=f"slice(confusion, code * {N_CLASSES} + 1, {N_CLASSES})",
    )
    return with_columns(
        per_class_df,
        n_actual=total(f"decisions[{code}]" for code in CODES),
        n_correct="decisions[code]",
        total_cost=total(
            f"decisions[{code}] * {literal(COST_MATRIX)}[code][{code}]"
            for code in CODES
        ),
    )


def explode_confusion_cells(
    confusion_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode each matrix into one row per cell, with its count, cost, and row and column totals."""
    actual = f"int(cell div {N_CLASSES})"
    predicted = f"cell % {N_CLASSES}"
    return project(
        with_totals(confusion_df).selectExpr(
            *passthrough_columns,
            "supports",
            "decided",
            "posexplode(confusion) AS (cell, n)",
        ),
        *passthrough_columns,
        actual_triage=class_name(actual),
        predicted_triage=class_name(predicted),
        n_rows="n",
        actual_total=f"supports[{actual}]",
        predicted_total=f"decided[{predicted}]",
        total_cost=f"n * {literal(COST_MATRIX)}[{actual}][{predicted}]",
    )


def diagnostics(predictions_df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return the actual count, predicted count and mean probability for each group and class."""
    mean_probabilities = array(f"avg({name})" for name in PROBABILITIES)
    return project(
        explode_confusion_rows(
            aggregate_confusion(
                predictions_df,
                group_keys,
                n_scored="count(*)",
                means=mean_probabilities,
            ),
            "triage_class",
        ),
        *group_keys,
        "triage_class",
        "n_scored",
        "n_actual",
        n_decided="all_decided[code]",
        mean_probability="means[code]",
    )


def by_class_name(counts: str) -> str:
    """Return SQL that converts an array in class order to a struct keyed by class name, preserving nulls."""
    fields = {name: f"{counts}[{code}]" for code, name in enumerate(CLASSES)}
    return f"if({counts} IS NULL, NULL, {struct(fields)})"


def nested_confusion() -> str:
    """Return SQL that nests ``confusion`` by actual and then predicted class name, preserving nulls."""
    matrix = {
        actual: struct({predicted: _cell(i, j) for j, predicted in enumerate(CLASSES)})
        for i, actual in enumerate(CLASSES)
    }
    return f"if(confusion IS NULL, NULL, {struct(matrix)})"


def metric_documents(metrics_df: DataFrame) -> DataFrame:
    """Convert each model's metrics to the nested output schema, rounding ratios to four decimals."""

    def build_class_metrics(code: int) -> str:
        ratio_columns = {
            "precision": "precisions",
            "recall": "recalls",
            "f1": "f1_scores",
        }
        rounded_exprs = {
            name: round_half_even(f"{source}[{code}]", 4)
            for name, source in ratio_columns.items()
        }
        return struct(rounded_exprs | {"support": f"supports[{code}]"})

    return project(
        metrics_df,
        model="model_name",
        **{
            name: round_half_even(name, 4)
            for name in ("accuracy", "macro_f1", "weighted_f1")
        },
        total_cost="total_cost",
        per_class=struct(
            {name: build_class_metrics(code) for code, name in enumerate(CLASSES)}
        ),
        confusion_matrix=nested_confusion(),
    )


def batch_summaries(
    confusion_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Summarise each scored file or cohort. ``has_actuals`` indicates whether it has a label column."""
    return project(
        with_totals(confusion_df),
        *passthrough_columns,
        total_patients=total(f"all_decided[{code}]" for code in CODES),
        predicted_distribution="all_decided",
        has_actuals="has_actuals",
        n_labelled="n_rows",
        actual_distribution="if(has_actuals, supports, NULL)",
        **{
            name: f"if(n_rows > 0, {name}, NULL)"
            for name in ("accuracy", "total_cost", "confusion")
        },
    )


def batch_documents(summaries_df: DataFrame) -> DataFrame:
    """Format ``batch_summaries`` for output, nesting counts by class name and rounding accuracy to four decimals."""
    return with_columns(
        summaries_df,
        accuracy=round_half_even("accuracy", 4),
        **{
            name: by_class_name(name)
            for name in ("predicted_distribution", "actual_distribution")
        },
        confusion_matrix=nested_confusion(),
    ).drop("confusion")
