"""Semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and the other its page metadata. In each round, both score all
unlabelled documents, and a sample of each one's confident predictions becomes pseudo-labels for the other. A
labelled calibration split is used to calibrate both and to reject refits that increase the loss. The
calibrated views are then combined as independent evidence.

The texts are read once to build a feature table. Only the bounded samples used to fit the models are
collected to the driver.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.llm.labels import bounded_sample, is_held_out, sample_labels
from redtag.llm.logistic import (
    LinearModel,
    as_matrix,
    fit_logistic,
    log_losses,
    probability,
)
from redtag.llm.quality_views import build_quality_views
from redtag.sources.storage import checkpoint_to_shared_dir

VIEWS = ("content", "metadata")

_CALIBRATION_ONE_IN = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training uses at most ``max_fit_rows`` labelled documents, plus up to ``pseudo_labels`` per round and view.

    A pseudo-label requires a calibrated probability of at least ``confidence``. The total weight of the
    pseudo-labels never exceeds that of the real labels.
    """

    exchanges: int = 3
    confidence: float = 0.9
    pseudo_labels: int = 2_000
    max_fit_rows: int = 20_000
    ridge: float = 0.3


class _Examples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray


class _ViewClassifier:
    """Calibrated classifier for one view, with its training data and accepted pseudo-labels."""

    def __init__(
        self,
        train: _Examples,
        calibration: _Examples,
        prior_log_odds: float,
        ridge: float,
    ):
        self._fitting = train
        self._calibration = calibration
        self._base_odds = prior_log_odds
        self._ridge = ridge
        self._lessons: list[_Examples] = []
        self.model, self._loss = self._fit([])

    def _fit(self, pseudo_batches: list[_Examples]) -> tuple[LinearModel, float]:
        features, labels = map(np.concatenate, zip(self._fitting, *pseudo_batches))
        n_real = len(self._fitting.labels)
        row_weights = np.where(
            np.arange(len(labels)) < n_real,
            1.0,
            min(1.0, n_real / max(1, len(labels) - n_real)),
        )
        raw_model = fit_logistic(
            features,
            labels,
            self._ridge,
            LinearModel(np.zeros(features.shape[1])),
            row_weights,
        )
        # Platt scaling, regularised towards leaving the log-odds unchanged.
        evidence = (
            raw_model.margins(self._calibration.features)[:, None] - self._base_odds
        )
        calibrator = fit_logistic(
            evidence,
            self._calibration.labels,
            1.0,
            LinearModel(np.ones(1), self._base_odds),
        )
        slope = calibrator.weights[0]
        model = LinearModel(
            slope * raw_model.weights,
            slope * (raw_model.intercept - self._base_odds) + calibrator.intercept,
        )
        return (
            model,
            log_losses(calibrator.margins(evidence), self._calibration.labels).sum(),
        )

    @property
    def n_pseudo_labels(self) -> int:
        return sum(len(batch.labels) for batch in self._lessons)

    def learn(self, pseudo_batch: _Examples) -> None:
        model, loss = self._fit([*self._lessons, pseudo_batch])
        if loss <= self._loss:
            self.model, self._loss = model, loss
            self._lessons.append(pseudo_batch)


@dataclass(frozen=True)
class QualityModel:
    """Per-view calibrated classifiers and accepted pseudo-label counts, with the prior log-odds of good quality."""

    classifiers: dict[str, LinearModel]
    n_pseudo_labels: dict[str, int]
    base_odds: float

    def score(self, views: DataFrame) -> DataFrame:
        """Return ``doc_id``, each view's probability of good quality, and the combined ``score``."""
        margins = views.select(
            "doc_id",
            *(self.classifiers[view].margin(view).alias(view) for view in VIEWS),
        )
        # Each view's log-odds include the prior, which must be counted only once.
        combined = probability(sum(map(F.col, VIEWS)) - self.base_odds).alias("score")
        return margins.select(
            "doc_id",
            *(probability(F.col(view)).alias(f"{view}_score") for view in VIEWS),
            combined,
        )


def _select_pseudo_labels(
    unlabelled: DataFrame, view: str, teacher: LinearModel, confidence: float
) -> DataFrame:
    min_margin = math.log(confidence / (1 - confidence))
    confident = unlabelled.withColumn("margin", teacher.margin(view)).filter(
        F.abs("margin") >= min_margin
    )
    return confident.withColumn("label", (F.col("margin") > 0).cast("int")).drop(view)


def cotrain(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Fit on a materialized table of ``doc_id`` and both feature arrays, using non-holdout ``labels.quality``."""
    feature_dims = views.select(*map(F.size, VIEWS)).first() or (1, 1)
    sampled_labels = sample_labels(
        views, labels.filter(~is_held_out()), "quality", config.max_fit_rows
    )
    is_calibration = (F.pmod(F.hash("doc_id"), F.lit(_CALIBRATION_ONE_IN)) == 0).alias(
        "calibrates"
    )
    deduplicated = (
        views.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(F.struct(*VIEWS)).alias("views"))
    )
    sample = (
        deduplicated.select("doc_id", "label", "views.*", is_calibration)
        .toArrow()
        .sort_by("doc_id")
    )
    targets = sample["label"].to_numpy()
    calibration_mask = sample["calibrates"].to_numpy()
    prior_log_odds = math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))

    learners = {}
    for view, dim in zip(VIEWS, feature_dims):
        features = as_matrix(sample[view], dim)
        splits = (
            _Examples(features[mask], targets[mask])
            for mask in (~calibration_mask, calibration_mask)
        )
        learners[view] = _ViewClassifier(*splits, prior_log_odds, config.ridge)

    unlabelled = views.join(sampled_labels, "doc_id", "left_anti")
    for round_idx in range(config.exchanges):
        candidates = {
            view: _select_pseudo_labels(
                unlabelled, view, learners[view].model, config.confidence
            )
            for view in VIEWS
        }
        for student, teacher, dim in zip(VIEWS, reversed(VIEWS), feature_dims):
            pseudo_batch = (
                bounded_sample(candidates[teacher], config.pseudo_labels, round_idx + 1)
                .toArrow()
                .sort_by("doc_id")
            )
            learners[student].learn(
                _Examples(
                    as_matrix(pseudo_batch[student], dim),
                    pseudo_batch["label"].to_numpy(),
                )
            )
    n_pseudo_labels = {
        view: learner.n_pseudo_labels for view, learner in learners.items()
    }
    return QualityModel(
        {view: learner.model for view, learner in learners.items()},
        n_pseudo_labels,
        prior_log_odds,
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return only ``doc_id``, ``content_score``, ``metadata_score`` and ``score`` for every row.

    Rows with null values are still scored, and duplicate rows get identical scores. Without usable labels,
    all scores are 0.5.
    """
    views = checkpoint_to_shared_dir(build_quality_views(docs))
    return cotrain(views, labels, config).score(views)
