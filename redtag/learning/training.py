"""Model training on preprocessed features, with optional calibration and cross-validation."""

import logging
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from itertools import batched, chain
from math import ceil
from threading import Lock, Semaphore

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.errors import InvalidInputError
from redtag.functions.labels import class_code
from redtag.functions.sql import array, literal, map_lookup
from redtag.learning.binning import BinnedRows, split_blocks
from redtag.learning.boosting import BoostingTrainer
from redtag.learning.calibration import fit_sigmoids
from redtag.learning.candidates import (
    MAX_FIT_ROWS,
    MAX_ITERATIONS,
    MIN_LEAF_ROWS,
    TREES_PER_SUBFOREST,
    GradientBoostingLearner,
    Fit,
    RandomForestLearner,
    Learner,
    LogisticLearner,
)
from redtag.learning.folds import (
    INNER_FOLDS,
    OUTER_FOLDS,
    compute_class_weights,
    filter_labelled,
    stratified_sample,
    with_stratified_index,
    exclude_fold,
)
from redtag.learning.forest import ForestTrainer
from redtag.learning.linear import MAX_NEWTON_WIDTH, LinearModel
from redtag.learning.model import Classifier, TriageModel, with_mean_probabilities
from redtag.learning.preparation import (
    FEATURES_COLUMN,
    Preparation,
    with_paired_categories,
)
from redtag.learning.trees import TreeEnsemble
from redtag.operators.decisions import with_decision
from redtag.operators.frames import project, tagged_union
from redtag.operators.metrics import (
    aggregate_confusion,
    with_best_model_flag,
    with_scores,
)
from redtag.schema import PROBABILITIES
from redtag.session import map_concurrently
from redtag.sources.storage import checkpoint_to_shared_dir

MAX_CONCURRENT_FITS = 16

# Each training task returns statistics as large as the model, so prefer a few large partitions.
ROWS_PER_FIT_TASK = 8_000

# Trees need even larger partitions: at each level, every task sends a histogram per active node, even if it has
# no rows for that node. Training sub-forests or per-class models concurrently keeps the cores busy instead.
ROWS_PER_TREE_TASK = {
    RandomForestLearner.name: 50_000,
    GradientBoostingLearner.name: 35_000,
}

# Above this row count, MLlib trees are too slow and too large, so the binned tree trainers are used instead.
MAX_MLLIB_TREE_ROWS = 100_000
# The threshold is lower when fitting one model per fold.
MAX_MLLIB_FOLD_ROWS = 10_000
# Cross-validation uses the binned trainers for all trees if boosting needs more tree levels per class than this.
MAX_MLLIB_BOOSTING_LEVELS = 100

# Above this row count, a few expensive Newton passes are faster than the hundreds MLlib's logistic solver needs.
MAX_MLLIB_LOGISTIC_ROWS = 100_000
ROWS_PER_NEWTON_TASK = 60_000

# Each scoring task decompresses every binned tree, which costs more than scoring a few thousand rows.
ROWS_PER_SCORING_TASK = 40_000

logger = logging.getLogger(__name__)


def prepare_cv_rows(encounters_df: DataFrame) -> DataFrame:
    """Add the stratified index ``turn`` to the labelled rows and checkpoint them for reuse across fits."""
    return checkpoint_to_shared_dir(
        with_stratified_index(filter_labelled(encounters_df))
    )


def _num_fit_partitions(n_rows: int) -> int:
    return max(1, ceil(n_rows / ROWS_PER_FIT_TASK))


def _coalesce_for_scoring(df: DataFrame, n_rows: int) -> DataFrame:
    return df.coalesce(max(2, ceil(n_rows / ROWS_PER_SCORING_TASK)))


def _repartition_by_id(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition and sort by ID, then checkpoint. Seeded MLlib fits are only reproducible with a fixed row layout."""
    return checkpoint_to_shared_dir(
        df.repartition(n_partitions, "encounter_id").sortWithinPartitions(
            "encounter_id"
        )
    )


class _FitLimiter:
    """Limits concurrent fits to the number needed to keep the cores busy.

    Each running fit caches its own copy of the data, so fits that are large enough to saturate the cluster
    run one at a time.
    """

    def __init__(self, spark: SparkSession):
        self._most_tasks = 2 * spark.sparkContext.defaultParallelism
        self._tasks = Semaphore(self._most_tasks)
        self._fits = Semaphore(MAX_CONCURRENT_FITS)
        self._turn = Lock()

    @contextmanager
    def held(self, n_tasks: int) -> Iterator[None]:
        """Block until permits for a fit with ``n_tasks`` tasks are acquired, and release them on exit."""
        n_tasks = min(n_tasks, self._most_tasks)
        with self._fits:
            with self._turn:
                for _ in range(n_tasks):
                    self._tasks.acquire()
            try:
                yield
            finally:
                self._tasks.release(n_tasks)


class TrainingSet:
    """Feature vectors for labelled rows, with preprocessing fitted on those rows only.

    Inputs larger than ``max_fit_rows`` are downsampled with stratification (None disables this). The limit applies
    to training only, never to scoring. Calibration needs folds, so it requires a ``turn`` column.
    ``always_binned`` uses the binned tree trainers regardless of row count, which runs far fewer jobs than MLlib.
    """

    def __init__(
        self,
        df: DataFrame,
        stop_words: Sequence[str],
        max_fit_rows: int | None = MAX_FIT_ROWS,
        limiter: _FitLimiter | None = None,
        always_binned: bool = False,
    ):
        counts = dict(df.groupBy("actual_triage").count().collect())
        if max_fit_rows is None:
            max_fit_rows = sum(counts.values())
        self.n_rows = min(sum(counts.values()), max_fit_rows)
        self.n_tasks = _num_fit_partitions(self.n_rows)
        if sum(counts.values()) > max_fit_rows:
            logger.warning(
                "Fitting on at most %d of the %d labelled rows.",
                max_fit_rows,
                sum(counts.values()),
            )
        df = _repartition_by_id(
            stratified_sample(df, counts, max_fit_rows), self.n_tasks
        )
        self.preparation = Preparation.fit(df, stop_words)
        if not self.preparation.width:
            raise InvalidInputError(
                "There are no labelled rows with feature values to train on."
            )
        fold_expr = f"int(turn % {INNER_FOLDS})" if "turn" in df.columns else "0"
        prepared_df = self.preparation.transform(df)
        features_df = project(
            prepared_df,
            "encounter_id",
            FEATURES_COLUMN,
            fold=fold_expr,
            code=class_code("actual_triage"),
        )
        self._vectors = _repartition_by_id(features_df, self.n_tasks)
        self._sizes = self._vectors.groupBy("fold", "code").count().collect()
        self._shares_cluster = limiter is not None
        self._always_binned = always_binned
        self._permits = limiter or _FitLimiter(df.sparkSession)
        self._packed: dict[str, DataFrame] = {}
        self._binned: BinnedRows | None = None
        self._packing = Lock()

    def fit(self, learner: Learner, calibrated: bool = False) -> TriageModel:
        """Fit on all rows or, if ``calibrated``, once per inner fold with sigmoid calibration on the held-out fold."""
        if not calibrated:
            return TriageModel(learner.name, self.preparation, [self._fit(learner)])
        model = self.fit_per_fold(learner)
        return replace(model, members=self._calibrate(model.members))

    def fit_per_fold(self, learner: Learner) -> TriageModel:
        """Fit an uncalibrated ensemble in which each member holds out one inner fold."""
        if len({row.fold for row in self._sizes}) < INNER_FOLDS:
            raise InvalidInputError(
                f"Cross-fitting needs labelled rows in each of {INNER_FOLDS} folds."
            )
        folds = range(INNER_FOLDS)
        codes, *other_codes = (sorted(self._counts(fold)) for fold in folds)
        same_classes = len(codes) > 1 and all(
            fold_codes == codes for fold_codes in other_codes
        )
        if (
            same_classes
            and isinstance(learner, GradientBoostingLearner)
            and self._grows_on_bins(learner, per_fold=True)
        ):
            members = [
                Classifier(learner.combination, codes, [model])
                for model in self._boost(learner, codes, folds)
            ]
        else:
            members = map_concurrently(
                self._vectors.sparkSession, partial(self._fit, learner), folds
            )
        return TriageModel(learner.name, self.preparation, members)

    def _counts(self, held_out: int | None) -> Counter[int]:
        """Count rows per class code, excluding the ``held_out`` fold."""
        counts: Counter[int] = Counter()
        for fold, code, n_rows in self._sizes:
            if fold != held_out:
                counts[code] += n_rows
        return counts

    def _fit(self, learner: Learner, held_out: int | None = None) -> Classifier:
        counts = self._counts(held_out)
        codes = sorted(counts)
        if len(codes) == 1:
            return Classifier(learner.combination, codes, [])
        use_bins = self._grows_on_bins(learner, per_fold=held_out is not None)
        if use_bins and isinstance(learner, RandomForestLearner):
            return Classifier(
                learner.combination,
                codes,
                [self._grow_forest(learner, counts, held_out)],
            )
        if use_bins:
            return Classifier(
                learner.combination, codes, self._boost(learner, codes, [held_out])
            )
        # MLlib requires contiguous labels, and a rare class may be missing from a fold.
        label_expr = map_lookup(
            "code", {code: float(label) for label, code in enumerate(codes)}
        )
        weight_expr = (
            map_lookup("code", compute_class_weights(counts))
            if learner.balanced
            else "1D"
        )
        n_tasks = self._tasks_for(learner)
        features_df = self._vectors
        paired_blocks = ()
        if n_tasks < self.n_tasks:
            # Boosting scans all features of every row per level. Forests sample features, so theirs must stay unpaired.
            paired_blocks = (
                self.preparation.blocks
                if learner.name == GradientBoostingLearner.name
                else ()
            )
            features_df = self._packed_for(learner, n_tasks, paired_blocks)
        train_df = (
            features_df
            if held_out is None
            else features_df.filter(f"fold != {held_out}")
        ).select(
            FEATURES_COLUMN,
            F.expr(label_expr).alias(
                "label",
                metadata={"ml_attr": {"type": "nominal", "num_vals": len(codes)}},
            ),
            F.expr(f"{weight_expr} AS weight"),
        )
        has_few_features = self.preparation.width <= MAX_NEWTON_WIDTH
        if (
            self.n_rows > MAX_MLLIB_LOGISTIC_ROWS
            and has_few_features
            and isinstance(learner, LogisticLearner)
        ):
            return Classifier(
                learner.combination, codes, [self._solve(learner, train_df, len(codes))]
            )
        fit_specs = learner.fits(train_df, len(codes), counts.total())
        models = map_concurrently(
            train_df.sparkSession, partial(self._run, n_tasks), fit_specs
        )
        return Classifier(
            learner.combination, codes, models, paired_blocks=paired_blocks
        )

    def _solve(
        self, learner: LogisticLearner, train_df: DataFrame, n_labels: int
    ) -> LinearModel:
        n_tasks = max(2, ceil(self.n_rows / ROWS_PER_NEWTON_TASK))
        blocks = self.preparation.blocks
        with self._permits.held(n_tasks):
            return LinearModel.fit(
                train_df.coalesce(n_tasks),
                blocks,
                n_labels,
                learner.tolerance,
                MAX_ITERATIONS,
            )

    def _grows_on_bins(self, learner: Learner, per_fold: bool) -> bool:
        is_large = self.n_rows > MAX_MLLIB_TREE_ROWS or (
            per_fold and self.n_rows > MAX_MLLIB_FOLD_ROWS
        )
        supports_bins = isinstance(learner, RandomForestLearner) or (
            isinstance(learner, GradientBoostingLearner) and not learner.balanced
        )
        return supports_bins and (is_large or self._always_binned)

    def _binned_rows(self) -> BinnedRows:
        """Return the binned feature vectors, computed once and shared by all tree fits."""
        with self._packing:
            self._binned = self._binned or BinnedRows.of(
                self._vectors, self.preparation.blocks, self.n_rows
            )
            return self._binned

    def _grow_forest(
        self, learner: RandomForestLearner, counts: Counter[int], held_out: int | None
    ) -> TreeEnsemble:
        bins, blocks = self._binned_rows()
        weights = (
            compute_class_weights(counts)
            if learner.balanced
            else dict.fromkeys(counts, 1.0)
        )
        trainer = ForestTrainer(
            bins, weights, learner.sizes.tree_depth, MIN_LEAF_ROWS, held_out
        )

        def fit_subforest(tree_ids: Sequence[int]) -> list:
            with self._permits.held(blocks.getNumPartitions()):
                return trainer.grow(blocks, tree_ids)

        tree_id_batches = batched(range(learner.sizes.trees), TREES_PER_SUBFOREST)
        trees, gains = zip(
            *chain(
                *map_concurrently(
                    self._vectors.sparkSession, fit_subforest, tree_id_batches
                )
            )
        )
        importances = sum(tree_gains / (tree_gains.sum() or 1) for tree_gains in gains)
        return TreeEnsemble(bins, trees, importances / (importances.sum() or 1))

    def _boost(
        self,
        learner: GradientBoostingLearner,
        codes: Sequence[int],
        held_out: Sequence[int | None],
    ) -> list[TreeEnsemble]:
        bins, blocks = self._binned_rows()
        if not self._shares_cluster:
            # With no other folds running concurrently, use one task per core. This does not change the fitted trees.
            blocks = split_blocks(
                blocks, blocks.context.defaultParallelism // blocks.getNumPartitions()
            )
        with self._permits.held(blocks.getNumPartitions()):
            trees_per_fold = BoostingTrainer(bins, codes, learner.sizes).grow_without(
                blocks, held_out
            )
        return [TreeEnsemble(bins, trees, []) for trees in trees_per_fold]

    def _tasks_for(self, learner: Learner) -> int:
        """Return the task count for one fit. Data with multiple partitions is never reduced to a single one."""
        if learner.name not in ROWS_PER_TREE_TASK:
            return self.n_tasks
        n_rows = sum(row["count"] for row in self._sizes)
        return min(
            self.n_tasks, max(2, ceil(n_rows / ROWS_PER_TREE_TASK[learner.name]))
        )

    def _packed_for(
        self, learner: Learner, n_partitions: int, paired_blocks: Sequence[int]
    ) -> DataFrame:
        """Return the feature vectors in fewer partitions, checkpointed once per learner."""
        with self._packing:
            if learner.name not in self._packed:
                features_df = (
                    with_paired_categories(self._vectors, paired_blocks)
                    if paired_blocks
                    else self._vectors
                )
                self._packed[learner.name] = _repartition_by_id(
                    features_df, n_partitions
                )
            return self._packed[learner.name]

    def _run(self, n_tasks: int, fit_spec: Fit) -> Model:
        estimator, train_df = fit_spec
        with self._permits.held(n_tasks):
            return estimator.fit(train_df)

    def _calibrate(self, members: Sequence[Classifier]) -> list[Classifier]:
        def score_held_out_fold(fold: int) -> DataFrame:
            fold_df = self._vectors.filter(f"fold = {fold}")
            if members[fold].binned:
                fold_df = _coalesce_for_scoring(fold_df, self.n_rows // INNER_FOLDS)
            scored_df = members[fold].with_scores(fold_df, "scores")
            exploded_df = scored_df.selectExpr(
                "code", "posexplode(scores) AS (label, score)"
            )
            return project(
                exploded_df,
                "label",
                "score",
                positive=f"code = {literal(members[fold].codes)}[label]",
            )

        score_dfs = map_concurrently(
            self._vectors.sparkSession, score_held_out_fold, range(INNER_FOLDS)
        )
        sigmoids = fit_sigmoids(
            checkpoint_to_shared_dir(tagged_union("fold", dict(enumerate(score_dfs)))),
            ["fold", "label"],
        )
        return [
            replace(
                member,
                sigmoids=[sigmoids[fold, label] for label in range(len(member.codes))],
            )
            for fold, member in enumerate(members)
        ]


def _requires_many_jobs(learners: Iterable[Learner]) -> bool:
    """Return whether MLlib cross-validation would be slow at any data size, given one job per class and tree level."""
    boosting_sizes = (
        learner.sizes
        for learner in learners
        if isinstance(learner, GradientBoostingLearner)
    )
    return any(
        sizes.boosting_steps * sizes.boosting_depth > MAX_MLLIB_BOOSTING_LEVELS
        for sizes in boosting_sizes
    )


def predict_out_of_fold(
    cv_df: DataFrame,
    learners: Sequence[Learner],
    stop_words: Sequence[str],
    calibrated: bool = False,
    n_folds: int = OUTER_FOLDS,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Return each row's probabilities and decision per ``model_name``, from models trained without its ``fold_no``.

    Preprocessing is refitted for each fold and shared across learners.
    """
    spark = cv_df.sparkSession
    limiter = _FitLimiter(spark)
    always_binned = _requires_many_jobs(learners)

    def predict_fold(fold: int) -> DataFrame:
        train_set = TrainingSet(
            exclude_fold(cv_df, fold, n_folds),
            stop_words,
            max_fit_rows,
            limiter,
            always_binned,
        )
        prepared_df = train_set.preparation.transform(
            cv_df.filter(f"turn % {n_folds} = {fold}")
        )
        held_out_df = prepared_df.selectExpr(
            "encounter_id", "actual_triage", FEATURES_COLUMN
        )
        if len(learners) > 1:
            held_out_df = checkpoint_to_shared_dir(held_out_df)

        def fit_and_predict(learner: Learner) -> tuple[str, DataFrame]:
            df = held_out_df
            members = train_set.fit(learner, calibrated).members
            # Only coalesce checkpointed data; otherwise preprocessing would also run with reduced parallelism.
            if len(learners) > 1 and any(member.binned for member in members):
                df = _coalesce_for_scoring(df, df.count())
            scored_df = with_mean_probabilities(df, members)
            return learner.name, checkpoint_to_shared_dir(
                scored_df.selectExpr("encounter_id", "actual_triage", *PROBABILITIES)
            )

        return tagged_union(
            "model_name", dict(map_concurrently(spark, fit_and_predict, learners))
        )

    fold_dfs = map_concurrently(spark, predict_fold, range(n_folds))
    return with_decision(tagged_union("fold_no", dict(enumerate(fold_dfs))))


class ModelComparison:
    """Compares learners by cross-validating them on the same folds.

    ``scores`` has one row of metrics and ``mean_probabilities`` per learner, over all labelled rows. ``is_best``
    flags the ``winner``: the learner with the lowest total cost, with ties broken by input order.
    """

    def __init__(
        self,
        encounters_df: DataFrame,
        learners: Sequence[Learner],
        stop_words: Sequence[str],
        calibrated: bool,
        max_fit_rows: int | None = MAX_FIT_ROWS,
    ):
        self._learners = {learner.name: learner for learner in learners}
        self._stop_words = stop_words
        self._calibrated = calibrated
        self._max_fit_rows = max_fit_rows
        self.rows = prepare_cv_rows(encounters_df)
        predictions_df = predict_out_of_fold(
            self.rows, learners, stop_words, calibrated, max_fit_rows=max_fit_rows
        )
        confusion_df = aggregate_confusion(
            predictions_df,
            ["model_name"],
            mean_probabilities=array(f"avg({name})" for name in PROBABILITIES),
        )
        tiebreaker = f"array_position({literal(list(self._learners))}, model_name)"
        self.scores = checkpoint_to_shared_dir(
            with_best_model_flag(with_scores(confusion_df), tiebreaker, "is_best")
        )
        self.winner: str = self.scores.filter("is_best").first().model_name

    def refit(self, *names: str) -> dict[str, TriageModel]:
        """Refit the named learners on all labelled rows with shared preprocessing."""
        always_binned = _requires_many_jobs(self._learners.values())
        train_set = TrainingSet(
            self.rows, self._stop_words, self._max_fit_rows, always_binned=always_binned
        )
        learners = [self._learners[name] for name in dict.fromkeys(names)]
        models = map_concurrently(
            self.rows.sparkSession,
            partial(train_set.fit, calibrated=self._calibrated),
            learners,
        )
        return {model.name: model for model in models}
