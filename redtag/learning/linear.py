"""Logistic regression for large tables, minimising MLlib's objective on full feature vectors with Newton's method.

Gradient methods need hundreds of passes over the data. Each row has only one category per feature, so the exact
Hessian is cheap to aggregate and about a dozen passes suffice. Task output scales with model size, not row count.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, combinations_with_replacement
from threading import Semaphore

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.learning.binning import get_vector_entries, to_value_columns
from redtag.learning.softmax import minimize_newton
from redtag.llm.workers import Batches, make_arrow_udf, map_batches
from redtag.operators.frames import aggregate
from redtag.schema import ddl
from redtag.sources.documents import read_json, write_json

# The Hessian grows quadratically with vector size. At this size it takes about 100 MB for four classes.
MAX_NEWTON_WIDTH = 1200

# Limits how many concurrent fits hold a full Hessian in memory at once.
_SOLVER_SEMAPHORE = Semaphore(2)


def _split(
    entries: pa.StructArray, blocks: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split feature vectors into dense and one-hot parts.

    Return the numeric, term and intercept slots, their values per row, and each categorical feature's active
    slot per row (-1 if none).
    """
    n_numeric, *widths, n_terms = blocks
    columns = to_value_columns(entries, blocks)
    starts = np.cumsum([n_numeric, *widths])
    numeric, categories, terms = np.split(columns, [n_numeric, n_numeric + len(widths)])
    values = np.ascontiguousarray(np.vstack([numeric, terms, np.ones(len(entries))]).T)
    one_hot_slots = np.where(
        categories > 0, categories.astype(np.intp) - 1 + starts[:-1, None], -1
    )
    return (
        np.r_[:n_numeric, starts[-1] : starts[-1] + n_terms + 1],
        values,
        one_hot_slots,
    )


def _compute_margins(
    point: np.ndarray, slots: np.ndarray, values: np.ndarray, one_hot_slots: np.ndarray
) -> np.ndarray:
    """Return margins by row and label. ``point`` holds coefficients by slot and label, with the intercepts last."""
    return values @ point[slots] + np.pad(point, [(0, 1), (0, 0)]).take(
        one_hot_slots, axis=0
    ).sum(axis=0)


def _compute_partition_sums(
    point: np.ndarray, blocks: Sequence[int], batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's loss, gradient and upper-triangular Hessian as indexed rows, one column per label pair."""
    (width, n_labels), pairs = point.shape, np.triu_indices(point.shape[1], 1)
    sums = np.zeros((len(pairs[0]), 1 + point.size + width * width))
    gradient = sums[0, 1 : 1 + point.size].reshape(point.shape)
    hessian = sums[:, 1 + point.size :]
    for batch in batches:
        slots, values, one_hot_slots = _split(batch["entries"], blocks)
        weights = batch["weight"].to_numpy()[:, None]
        y_true = batch["label"].to_numpy()[:, None] == np.arange(n_labels)
        margins = _compute_margins(point, slots, values, one_hot_slots)
        log_probs = margins - np.logaddexp.reduce(margins, axis=1, keepdims=True)
        probs = np.exp(log_probs)
        residuals = weights * (probs - y_true)
        hessian_weights = weights * probs[:, pairs[0]] * probs[:, pairs[1]]
        sums[0, 0] -= np.sum(weights * y_true * log_probs)
        gradient[slots] += values.T @ residuals
        for pair_hessian, pair_weights in zip(hessian, hessian_weights.T):
            scaled = values * np.sqrt(pair_weights)[:, None]
            pair_hessian[slots[:, None] * width + slots] += np.triu(scaled.T @ scaled)
        for feature_slots in one_hot_slots:
            order = np.argsort(feature_slots, kind="stable")[
                np.count_nonzero(feature_slots < 0) :
            ]
            active_slots, starts = np.unique(feature_slots[order], return_index=True)
            gradient[active_slots] += np.add.reduceat(residuals[order], starts)
            flat_indices = np.minimum.outer(
                active_slots, slots
            ) * width + np.maximum.outer(active_slots, slots)
            for indices, rows in zip(flat_indices, np.split(order, starts[1:])):
                hessian[:, indices] += hessian_weights.take(
                    rows, axis=0
                ).T @ values.take(rows, axis=0)
        for slots_a, slots_b in combinations_with_replacement(one_hot_slots, 2):
            both_active = np.flatnonzero((slots_a >= 0) & (slots_b >= 0))
            flat_indices = slots_a[both_active] * width + slots_b[both_active]
            for pair_hessian, pair_weights in zip(
                hessian, hessian_weights[both_active].T
            ):
                np.add.at(pair_hessian, flat_indices, pair_weights)
    nonzero = np.flatnonzero(sums.any(axis=0))
    yield pa.record_batch(
        [nonzero, *sums[:, nonzero]], ["line", *_sum_column_names(n_labels)]
    )


def _sum_column_names(n_labels: int) -> list[str]:
    return [f"sum_{a}_{b}" for a, b in combinations(range(n_labels), 2)]


class LinearModel(Model):
    """A linear model that outputs softmax margins as ``rawPrediction``.

    ``point`` is the coefficient matrix, with one row per slot and a final row of intercepts.
    """

    def __init__(
        self, blocks: Sequence[int], point: Sequence[Sequence[float]], iterations: int
    ):
        super().__init__()
        self.blocks = list(blocks)
        self.point = np.asarray(point)
        self.iterations = iterations

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        blocks: Sequence[int],
        n_labels: int,
        tolerance: float,
        max_iterations: int,
    ) -> "LinearModel":
        """Fit on feature vectors with ``label`` and ``weight`` columns.

        Minimises the total weighted log loss plus an L2 penalty of half the sum of squared coefficients.
        """
        df, width, names = (
            df.select(get_vector_entries(), "label", "weight"),
            sum(blocks) + 1,
            _sum_column_names(n_labels),
        )
        schema = ddl({"line": "bigint"} | dict.fromkeys(names, "double"))
        # Each slot's coefficients sum to zero at the optimum, so optimise over label contrasts.
        contrasts = np.linalg.qr(np.ones((n_labels, 1)), "complete")[0][:, 1:]
        couplings = np.array(
            [np.outer(a - b, a - b) for a, b in combinations(contrasts, 2)]
        )
        l2_mask = np.r_[np.ones(width - 1), 0].repeat(n_labels - 1)

        def compute_newton_step(params: np.ndarray) -> tuple[float, np.ndarray, float]:
            point = params.reshape(width, -1) @ contrasts.T
            partials_df = map_batches(
                df, partial(_compute_partition_sums, point, blocks), schema
            )
            totals = aggregate(
                partials_df, ["line"], **{name: f"sum({name})" for name in names}
            ).toArrow()
            indices = totals["line"].to_numpy()
            sums = np.column_stack([totals[name].to_numpy() for name in names])
            loss_and_gradient = np.zeros(1 + point.size)
            is_hessian = indices > point.size
            loss_and_gradient[indices[~is_hessian]] = sums[~is_hessian, 0]
            gradient = (
                loss_and_gradient[1:].reshape(point.shape) @ contrasts
            ).ravel() + l2_mask * params
            rows, cols = np.divmod(indices[is_hessian] - len(loss_and_gradient), width)
            with _SOLVER_SEMAPHORE:
                hessian = np.zeros((width, n_labels - 1) * 2)
                hessian[rows, :, cols] = hessian[cols, :, rows] = np.tensordot(
                    sums[is_hessian], couplings, 1
                )
                hessian = hessian.reshape(len(params), -1)
                hessian[np.diag_indices(len(params))] += l2_mask
                step = np.linalg.solve(hessian, gradient)
            return (
                loss_and_gradient[0] + float(l2_mask @ np.square(params)) / 2,
                step,
                float(gradient @ step) / 2,
            )

        solution, _, iterations = minimize_newton(
            compute_newton_step, len(l2_mask), tolerance, max_iterations
        )
        return cls(blocks, solution.reshape(width, -1) @ contrasts.T, iterations)

    def _transform(self, df: DataFrame) -> DataFrame:
        blocks, point = self.blocks, self.point

        def predict(entries: pa.StructArray) -> pa.Array:
            margins = _compute_margins(point, *_split(entries, blocks))
            return pa.ListArray.from_arrays(
                np.arange(len(margins) + 1) * margins.shape[1], margins.ravel()
            )

        margins = make_arrow_udf(df.sparkSession, predict, "array<double>")(
            get_vector_entries()
        )
        return df.withColumn("rawPrediction", array_to_vector(margins))

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the model as JSON to a new directory."""
        payload = {
            "blocks": self.blocks,
            "point": self.point.tolist(),
            "iterations": self.iterations,
        }
        write_json(spark, f"{directory}/linear.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "LinearModel":
        """Load a model written by ``save``."""
        return cls(**read_json(spark, f"{directory}/linear.json"))
