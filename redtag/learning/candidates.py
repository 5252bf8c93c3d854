"""Candidate learners for model selection, and their hyperparameters.

A learner configures one or more MLlib estimators for a DataFrame with ``features``, ``label`` and ``weight``,
and specifies how the raw outputs of the fitted models are combined into class scores.
"""

import logging
from dataclasses import dataclass
from enum import StrEnum
from importlib import import_module
from typing import ClassVar, Protocol

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from redtag.operators.frames import with_columns
from redtag.schema import SEED

MAX_ITERATIONS = 2000
MIN_LEAF_ROWS = 2

# Default row limit for jobs that fit only a logistic model. Jobs that train trees use all labelled rows.
MAX_FIT_ROWS = 100_000

# A forest is trained as several sub-forests. MLlib serialises all active nodes of a fit with every task, so a
# few smaller fits in parallel finish much sooner than one large fit.
TREES_PER_SUBFOREST = 50

Fit = tuple[Estimator, DataFrame]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EnsembleConfig:
    """Tree ensemble hyperparameters and an optional training row limit. MLlib caps tree depth at 30."""

    trees: int = 300
    tree_depth: int = 30
    boosting_steps: int = 300
    learning_rate: float = 0.08
    boosting_depth: int = 5
    max_fit_rows: int | None = None


PRODUCTION_CONFIG = EnsembleConfig()
EVALUATION_CONFIG = EnsembleConfig(trees=200, boosting_steps=200, learning_rate=0.1)


class ScoreAggregation(StrEnum):
    """Strategy for combining the raw outputs of a learner's models into one score per class."""

    SOFTMAX = "softmax"
    VOTES = "votes"
    ONE_AGAINST_REST = "one_against_rest"


class Learner(Protocol):
    """A candidate algorithm with its hyperparameters."""

    name: str
    balanced: bool
    combination: ScoreAggregation

    def fits(self, train_df: DataFrame, n_classes: int, n_rows: int) -> list[Fit]:
        """Return (estimator, data) pairs. Expects labels 0 to ``n_classes - 1`` and weights summing to ``n_rows``."""


@dataclass(frozen=True)
class LogisticLearner:
    """Multinomial logistic regression that minimises the total loss plus half the coefficients' squared L2 norm."""

    balanced: bool = True
    tolerance: float = 1e-6

    name: ClassVar[str] = "logistic"
    combination: ClassVar[ScoreAggregation] = ScoreAggregation.SOFTMAX

    def fits(self, train_df: DataFrame, n_classes: int, n_rows: int) -> list[Fit]:
        # MLlib averages the loss, so divide the penalty by the total weight to get the same optimum.
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=1 / n_rows,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=self.tolerance,
        )
        return [(estimator, train_df)]


@dataclass(frozen=True)
class RandomForestLearner:
    """A random forest of bootstrapped trees that consider sqrt(n_features) features at each split."""

    sizes: EnsembleConfig = PRODUCTION_CONFIG
    balanced: bool = True

    name: ClassVar[str] = "forest"
    combination: ClassVar[ScoreAggregation] = ScoreAggregation.VOTES

    def fits(self, train_df: DataFrame, n_classes: int, n_rows: int) -> list[Fit]:
        def build_subforest(first_tree: int) -> Estimator:
            # MLlib adds the partition index to the seed, so sub-forest seeds must be far apart.
            return RandomForestClassifier(
                numTrees=min(TREES_PER_SUBFOREST, self.sizes.trees - first_tree),
                maxDepth=self.sizes.tree_depth,
                minInstancesPerNode=MIN_LEAF_ROWS,
                featureSubsetStrategy="sqrt",
                weightCol="weight",
                seed=SEED + (first_tree << 32),
                cacheNodeIds=True,
                checkpointInterval=4,
            )

        return [
            (build_subforest(first_tree), train_df)
            for first_tree in range(0, self.sizes.trees, TREES_PER_SUBFOREST)
        ]


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Gradient-boosted trees, trained one-vs-rest because MLlib's GBT supports only binary classification."""

    sizes: EnsembleConfig = PRODUCTION_CONFIG
    balanced: bool = False

    name: ClassVar[str] = "boosting"
    combination: ClassVar[ScoreAggregation] = ScoreAggregation.ONE_AGAINST_REST

    def fits(self, train_df: DataFrame, n_classes: int, n_rows: int) -> list[Fit]:
        def build_one_vs_rest_fit(label: int) -> Fit:
            estimator = GBTClassifier(
                maxIter=self.sizes.boosting_steps,
                stepSize=self.sizes.learning_rate,
                maxDepth=self.sizes.boosting_depth,
                weightCol="weight",
                seed=SEED,
            )
            return estimator, with_columns(train_df, label=f"double(label = {label})")

        return [build_one_vs_rest_fit(label) for label in range(n_classes)]


@dataclass(frozen=True)
class XGBoostLearner:
    """XGBoost's distributed Spark estimator. Requires the optional XGBoost package."""

    sizes: EnsembleConfig = PRODUCTION_CONFIG
    balanced: bool = False

    name: ClassVar[str] = "xgboost"
    module: ClassVar[str] = "xgboost.spark"
    combination: ClassVar[ScoreAggregation] = ScoreAggregation.SOFTMAX

    def fits(self, train_df: DataFrame, n_classes: int, n_rows: int) -> list[Fit]:
        estimator = import_module(self.module).SparkXGBClassifier(
            n_estimators=self.sizes.boosting_steps,
            learning_rate=self.sizes.learning_rate,
            max_depth=self.sizes.boosting_depth,
            weight_col="weight",
            random_state=SEED,
            num_workers=min(
                train_df.rdd.getNumPartitions(),
                train_df.sparkSession.sparkContext.defaultParallelism,
            ),
        )
        return [(estimator, train_df)]


@dataclass(frozen=True)
class LightGBMLearner:
    """LightGBM's distributed Spark estimator. Requires the optional SynapseML package."""

    sizes: EnsembleConfig = PRODUCTION_CONFIG
    balanced: bool = True

    name: ClassVar[str] = "lightgbm"
    module: ClassVar[str] = "synapse.ml.lightgbm"
    combination: ClassVar[ScoreAggregation] = ScoreAggregation.SOFTMAX

    def fits(self, train_df: DataFrame, n_classes: int, n_rows: int) -> list[Fit]:
        estimator = import_module(self.module).LightGBMClassifier(
            objective="multiclass",
            numIterations=self.sizes.boosting_steps,
            learningRate=self.sizes.learning_rate,
            maxDepth=self.sizes.boosting_depth,
            weightCol="weight",
            seed=SEED,
        )
        return [(estimator, train_df)]


OPTIONAL_LEARNER_NAMES = (XGBoostLearner.name, LightGBMLearner.name)


def get_installed_learners(config: EnsembleConfig, balanced: bool) -> list[Learner]:
    """Return the optional boosted-tree learners that can be imported, skipping the others with a warning."""
    learners = []
    for learner in (XGBoostLearner(config), LightGBMLearner(config, balanced)):
        try:
            import_module(learner.module)
        except ImportError:
            logger.warning(
                "Skipping the %s candidate: %s is not installed.",
                learner.name,
                learner.module,
            )
        else:
            learners.append(learner)
    return learners


def candidates(config: EnsembleConfig, balanced: bool) -> list[Learner]:
    """Return all available learners in tie-breaking order. MLlib's boosting never uses class weights."""
    return [
        LogisticLearner(balanced),
        RandomForestLearner(config, balanced),
        GradientBoostingLearner(config),
        *get_installed_learners(config, balanced),
    ]
