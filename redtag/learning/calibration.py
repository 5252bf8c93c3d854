"""Sigmoid calibration (Platt, 1999) of many score columns at once.

Each curve is a logistic regression on one score. Newton steps for all curves are batched into one Spark
aggregation per iteration. Each fit is warm-started from the optimum for a coarse histogram of the scores,
so two or three passes over the data suffice.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.errors import DataQualityError, InvalidInputError
from redtag.functions.sql import array
from redtag.operators.frames import aggregate, with_columns, local_table
from redtag.schema import ddl

MAX_STEPS = 100

# Limits both the histograms collected to the driver and the broadcast table, which has one row per curve.
MAX_BINS = 500_000

# Newton's method converges quadratically, so the error is negligible after a step this small.
_STEP_TOLERANCE = 1e-5
# At most 1,025 bins, with the highest resolution in the range of probabilities and small margins.
_SCORE_BIN = "floor(least(greatest(asinh(score), -8D), 8D) * 64)"
_TRIAL_COLUMNS = dict.fromkeys(
    ("centre", "reach", "if_positive", "if_negative", "a", "b"), "double"
)


class Sigmoid(NamedTuple):
    """A fitted curve, ``1 / (1 + exp(-(slope * score + intercept)))``, and its training class counts."""

    n_positive: int
    n_negative: int
    slope: float
    intercept: float


def logistic(log_odds: str) -> str:
    """Return SQL that converts log-odds to a probability, kept above zero so that it can be normalised."""
    return f"1 / (1 + exp(-greatest({log_odds}, -700D)))"


class _NewtonSolver:
    """A damped Newton solver. The caller supplies the loss and its derivatives at each ``trial`` point."""

    def __init__(self, start: Sequence[float]):
        self.trial = self._best = np.array(start, dtype=float)
        self._best_loss = np.inf
        self._steps = 0
        self.done = False

    def advance(self, loss_stats: Sequence[float]) -> None:
        loss, grad_a, grad_b, hess_aa, hess_ab, hess_bb = loss_stats
        self._steps += 1
        if self._steps > MAX_STEPS:
            raise DataQualityError(
                f"A calibration curve did not converge in {MAX_STEPS} steps."
            )
        if loss > self._best_loss * (1 + 1e-12):
            self.trial = (self.trial + self._best) / 2
            return
        self._best, self._best_loss = self.trial, loss
        step = np.linalg.lstsq(
            [[hess_aa, hess_ab], [hess_ab, hess_bb]], [grad_a, grad_b], rcond=None
        )[0]
        self.trial = self._best - step
        self.done = bool(
            np.all(np.abs(step) <= _STEP_TOLERANCE * (1 + np.abs(self._best)))
        )


class _SigmoidFitter:
    """Fits one group's sigmoid on scores that are mean-centred and scaled by their range."""

    def __init__(self, bins: pd.DataFrame):
        weights = bins["n"].to_numpy()
        is_positive = bins["positive"].to_numpy()
        self._counts = int(weights[is_positive].sum()), int(weights[~is_positive].sum())
        self._targets = (self._counts[0] + 1) / (self._counts[0] + 2), 1 / (
            self._counts[1] + 2
        )
        self._centre = float(np.average(bins["mean"], weights=weights))
        self._reach = float(bins["high"].max() - bins["low"].min())

        targets = np.where(is_positive, *self._targets)
        prior = np.average(targets, weights=weights)
        self.search = _NewtonSolver([0.0, np.log(prior / (1 - prior))])
        if self._reach == 0 or 0 in self._counts:
            self._reach, self.search.done = 1.0, True
            return
        x = (bins["mean"].to_numpy() - self._centre) / self._reach
        while not self.search.done:
            z = self.search.trial[0] * x + self.search.trial[1]
            probabilities = np.exp(-np.logaddexp(0, -z))
            error = probabilities - targets
            curvature = probabilities * (1 - probabilities)
            terms = [
                np.logaddexp(0, z) - targets * z,
                error * x,
                error,
                curvature * x * x,
                curvature * x,
                curvature,
            ]
            self.search.advance(np.array(terms) @ weights)
        self.search = _NewtonSolver(self.search.trial)

    def trial_row(self) -> tuple[float, ...]:
        return (self._centre, self._reach, *self._targets, *self.search.trial.tolist())

    def sigmoid(self) -> Sigmoid:
        a, b = self.search.trial.tolist()
        return Sigmoid(
            *self._counts, a / self._reach, b - a * self._centre / self._reach
        )


def fit_sigmoids(scores_df: DataFrame, keys: Sequence[str]) -> dict[tuple, Sigmoid]:
    """Fit one sigmoid per group from finite ``score`` and boolean ``positive``, for a bounded number of groups.

    Targets are smoothed using the class counts, which keeps the optimum finite even for separable scores.
    """
    histogram_df = aggregate(
        with_columns(scores_df, bin=_SCORE_BIN),
        [*keys, "positive", "bin"],
        n="count(*)",
        mean="avg(score)",
        low="min(score)",
        high="max(score)",
    )
    all_bins = histogram_df.limit(MAX_BINS + 1).toArrow()
    if all_bins.num_rows > MAX_BINS:
        raise InvalidInputError(
            "Too many models to calibrate in one go; pass a few hundred at a time."
        )
    fitters = {
        key: _SigmoidFitter(bins)
        for key, bins in all_bins.to_pandas().groupby(list(keys))
    }
    schema = ddl({name: dict(scores_df.dtypes)[name] for name in keys} | _TRIAL_COLUMNS)
    while trials := [
        (*key, *fitter.trial_row())
        for key, fitter in fitters.items()
        if not fitter.search.done
    ]:
        for *key, loss_stats in _aggregate_loss_derivatives(
            scores_df, local_table(scores_df.sparkSession, trials, schema), keys
        ).collect():
            fitters[tuple(key)].search.advance(loss_stats)
    return {key: fitter.sigmoid() for key, fitter in fitters.items()}


def _aggregate_loss_derivatives(
    scores_df: DataFrame, trials_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each group's loss, gradient and Hessian at its trial point."""
    df = scores_df.join(F.broadcast(trials_df), list(keys))
    df = with_columns(
        df,
        x="(score - centre) / reach",
        target="if(positive, if_positive, if_negative)",
    )
    df = with_columns(with_columns(df, z="a * x + b"), fitted="1 / (1 + exp(-z))")
    loss = "greatest(z, 0D) + log1p(exp(-abs(z))) - target * z"
    error = "(fitted - target)"
    curvature = "fitted * (1 - fitted)"
    terms = [
        loss,
        f"{error} * x",
        error,
        f"{curvature} * x * x",
        f"{curvature} * x",
        curvature,
    ]
    return aggregate(df, keys, sums=array(f"sum({term})" for term in terms))
