"""Small logistic regression models, fitted on a bounded sample and scored at scale as Spark expressions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from redtag.functions.sql import literal

_MAX_STEPS = 50
# Keeps the intercept finite when a sample is empty or has only one class.
_INTERCEPT_RIDGE = 0.01


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Predicts log-odds as a weighted sum of features plus an intercept."""

    weights: np.ndarray
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        return features @ self.weights + self.intercept

    def margin(self, features: Column | str) -> Column:
        """Return the log-odds expression for a feature array column."""
        terms = F.zip_with(
            features,
            F.expr(literal(self.weights.tolist())),
            lambda value, weight: value * weight,
        )
        return F.aggregate(
            terms, F.lit(float(self.intercept)), lambda acc, term: acc + term
        )


def probability(margin: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-margin))


def log_losses(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the per-sample log loss from log-odds and labels."""
    return np.logaddexp(0, margins) - labels * margins


def as_matrix(features: pa.ChunkedArray, n_features: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a 2D NumPy array."""
    return features.combine_chunks().flatten().to_numpy().reshape(-1, n_features)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    prior: LinearModel,
    sample_weights: np.ndarray | float = 1.0,
) -> LinearModel:
    """Fit a logistic regression with Newton's method and L2 regularization towards ``prior``.

    An empty sample returns the coefficients of ``prior``.
    """
    design = np.column_stack([features, np.ones(len(features))])
    prior_coefs = np.append(prior.weights, prior.intercept)
    penalty = np.append(np.full(len(prior.weights), ridge), _INTERCEPT_RIDGE)

    def compute_loss(coefs: np.ndarray) -> float:
        return (
            np.sum(sample_weights * log_losses(design @ coefs, labels))
            + penalty @ (coefs - prior_coefs) ** 2 / 2
        )

    coefs = prior_coefs
    for _ in range(_MAX_STEPS):
        probs = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        gradient = design.T @ (sample_weights * (probs - labels)) + penalty * (
            coefs - prior_coefs
        )
        weighted_design = (
            design * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < 1e-6:
            break
        current_loss = compute_loss(coefs)
        while compute_loss(coefs - step) > current_loss:
            step /= 2
        coefs = coefs - step
    return LinearModel(coefs[:-1], float(coefs[-1]))
