"""L2-regularised softmax regression on a small number of dense features, using Newton's method.

First-order methods need hundreds of passes over highly correlated features such as vital signs, and more as the
row count grows, because the penalty becomes relatively weaker. With few features the exact Hessian is small enough
to aggregate in every pass, and Newton steps are insensitive to feature correlation.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from redtag.operators.frames import aggregate

# Relative increases in the objective below this threshold are treated as floating-point summation error.
_EPSILON = 1e-12


class SoftmaxFit(NamedTuple):
    """Per-label coefficients and intercepts, with the final objective value and iteration count."""

    coefficients: np.ndarray
    intercepts: np.ndarray
    objective: float
    iterations: int


def _aggregate_loss_derivatives(
    df: DataFrame, params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the weighted loss, gradient and Hessian at ``params`` in a single pass."""
    n_classes, n_cols = params.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        gradient = np.zeros_like(params)
        hessian = np.zeros((n_classes, n_cols, n_classes, n_cols))
        for batch in batches:
            labels, weights, *features = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            x = np.array([*features, np.ones(len(labels))])
            one_hot = labels == np.arange(n_classes)[:, None]
            logits = params @ x
            log_probs = logits - np.logaddexp.reduce(logits)
            probs = np.exp(log_probs)
            loss -= np.sum(weights * one_hot * log_probs)
            gradient += (weights * (probs - one_hot)) @ x.T
            for a, b in zip(*np.triu_indices(n_classes, 1)):
                scaled = x * np.sqrt(weights * probs[a] * probs[b])
                block = scaled @ scaled.T
                hessian[[a, b], :, [a, b]] += block
                hessian[[a, b], :, [b, a]] -= block
        sums = np.r_[loss, gradient.ravel(), hessian.ravel()]
        yield pa.record_batch([np.arange(len(sums)), sums], ["slot", "value"])

    totals_df = aggregate(
        df.mapInArrow(aggregate_partition, "slot bigint, value double"),
        ["slot"],
        value="sum(value)",
    )
    loss, gradient, hessian = np.split(
        totals_df.toArrow().sort_by("slot")["value"].to_numpy(), [1, 1 + params.size]
    )
    return loss.item(), gradient, hessian.reshape(params.size, params.size)


def minimize_newton(
    evaluate: Callable[[np.ndarray], tuple[float, np.ndarray, float]],
    n_params: int,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, float, int]:
    """Run damped Newton iterations from zero and return the best parameters, objective value and iteration count.

    ``evaluate`` maps parameters to their objective value, the Newton step to subtract and its predicted decrease.
    """
    params = np.zeros(n_params)
    iterations = 0
    converged = False
    objective, step, decrease = evaluate(params)
    while not converged and iterations < max_iterations:
        iterations += 1
        trial_objective, trial_step, trial_decrease = evaluate(params - step)
        if trial_objective <= objective * (1 + _EPSILON):
            converged = decrease <= tolerance * objective
            params = params - step
            objective = trial_objective
            step = trial_step
            decrease = trial_decrease
        else:
            step = step / 2
    return params, objective, iterations


def fit_softmax(
    df: DataFrame,
    feature_cols: Sequence[str],
    n_classes: int,
    tolerance: float,
    max_iterations: int,
) -> SoftmaxFit:
    """Minimise the total loss over rows with ``label`` and ``weight``, plus half the coefficients' squared L2 norm.

    Each iteration scans all rows. Stops after a step whose predicted relative decrease is within ``tolerance``.
    """
    df, shape = df.select("label", "weight", *feature_cols), (
        n_classes,
        len(feature_cols) + 1,
    )
    penalty_mask = np.tile(np.r_[np.ones(len(feature_cols)), 0], n_classes)
    # The loss is invariant to a common intercept shift; adding curvature in that direction makes the step unique.
    penalty_hessian = np.diag(penalty_mask) + np.outer(
        1 - penalty_mask, 1 - penalty_mask
    )

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray, float]:
        loss, gradient, hessian = _aggregate_loss_derivatives(df, params.reshape(shape))
        gradient = gradient + penalty_mask * params
        step = np.linalg.solve(hessian + penalty_hessian, gradient)
        return (
            loss + float(penalty_mask @ np.square(params)) / 2,
            step,
            float(gradient @ step) / 2,
        )

    solution, objective, iterations = minimize_newton(
        evaluate, len(penalty_mask), tolerance, max_iterations
    )
    coefficients = solution.reshape(shape)[:, :-1]
    intercepts = solution.reshape(shape)[:, -1]
    return SoftmaxFit(
        coefficients, intercepts - intercepts.mean(), objective, iterations
    )
