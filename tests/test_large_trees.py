"""Tree training on binned features: all rows are used, and the trees match a brute-force reference."""

from itertools import pairwise
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from redtag.learning.binning import Bins, Block, split_blocks
from redtag.learning.boosting import BoostingTrainer
from redtag.learning.candidates import (
    EVALUATION_CONFIG,
    PRODUCTION_CONFIG,
    GradientBoostingLearner,
    RandomForestLearner,
    EnsembleConfig,
)
from redtag.learning.forest import ForestTrainer
from redtag.learning.model import TriageModel
from redtag.learning.training import (
    TrainingSet,
    _requires_many_jobs,
    prepare_cv_rows,
    predict_out_of_fold,
)
from redtag.learning.trees import TreeEnsemble
from redtag.llm.workers import prepare_workers
from redtag.operators.frames import with_columns
from redtag.schema import CLASSES, PROBABILITIES
from redtag.sources.storage import checkpoint_to_shared_dir
from redtag.sources.tables import read_train
from tests.support import collect_sorted_tuples, write_tables

N_ENCOUNTERS = 900


def chances(model, encounters_df):
    return np.array(
        collect_sorted_tuples(
            model.score(encounters_df), "encounter_id", *PROBABILITIES
        )
    )[:, 1:]


@pytest.fixture(scope="module")
def ward(spark, tmp_path_factory):
    # Synthetic encounters: one vital and one term mostly determine the label, and complaint codes exceed one byte.
    rng = Random(11)
    encounters = [
        {
            "encounter_id": i,
            "sbp": float(rng.randrange(6) + 5 * (i % 2)),
            "dbp": float(rng.randrange(20)),
        }
        | {
            "gender": rng.choice(["F", "M", None]),
            "chiefcomplaint": f"complaint {rng.randrange(300)}",
        }
        | {"description": "patient " + ("bleeding" if i % 4 < 2 else "x")}
        | {
            "start_category": (
                CLASSES[i % 4] if rng.random() < 0.9 else rng.choice(CLASSES)
            )
        }
        for i in range(N_ENCOUNTERS)
    ]
    return prepare_cv_rows(
        read_train(
            spark,
            write_tables(tmp_path_factory.mktemp("ward"), train_encounters=encounters),
        )
    )


@pytest.fixture(scope="module")
def training(ward):
    return TrainingSet(ward, [], PRODUCTION_CONFIG.max_fit_rows)


@pytest.fixture
def large(training, monkeypatch):
    """Return the training set, forced to use the binned tree trainers meant for large datasets."""
    monkeypatch.setattr("redtag.learning.training.MAX_MLLIB_TREE_ROWS", 0)
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    return training


@pytest.fixture(scope="module")
def coded(spark):
    """Return synthetic bin codes for three numeric features, a five-category feature and a term; one class is absent."""
    prepare_workers(spark)
    rng = np.random.default_rng(12)
    n_codes = [7, 3, 32, 6, 4]
    codes = rng.integers(n_codes, size=(3000, 5)).astype(np.uint8)
    classes = np.array([0, 1, 3], np.int8)[
        (codes[:, 0] // 3 + (codes[:, 3] == 2) + (rng.random(3000) < 0.2)) % 3
    ]
    bins = Bins([3, 5, 1], [np.arange(n - 1) + 0.5 for n in n_codes])
    return bins, Block(
        codes.T.copy(),
        rng.integers(-(2**62), 2**62, 3000),
        np.arange(3000) % 3,
        classes,
    )


def make_skewed_partitions(spark, block):
    """Split the block into an RDD of five partitions, one of which holds most of the rows."""
    bounds = pairwise([0, 1, 60, 200, 500, 3000])
    blocks = [
        Block(*(values[..., start:end].copy() for values in block))
        for start, end in bounds
    ]
    return spark.sparkContext.parallelize(blocks, len(blocks))


def fit_reference_tree(trainer, block, tree_id):
    """Fit a tree by exhaustive split search and return per-row class votes and per-slot gains."""
    bag = trainer._bootstrap([tree_id], block)[1][tree_id]
    sample_counts = np.zeros(len(block.classes))
    sample_counts[bag.rows] = bag.tags % 16
    assert not sample_counts[
        block.folds == trainer.held_out
    ].any() and sample_counts.sum() == pytest.approx(2000, abs=150)
    weights = np.array(
        [
            sample_counts * (block.classes == code) * weight
            for code, weight in trainer.class_weights.items()
        ]
    )
    slots = [
        *block.codes[:3],
        *(block.codes[3] == code for code in range(1, 6)),
        block.codes[4],
    ]
    votes = np.zeros(weights.T.shape)
    gains = np.zeros(len(slots))
    node_masks = [sample_counts >= 0]

    def compute_impurity(mask):
        return (weights @ mask).sum() - np.square(weights @ mask).sum() / (
            weights @ mask
        ).sum()

    for depth in range(trainer.max_depth):
        child_masks = []
        for mask, sampled_slots in zip(
            node_masks, trainer._drawn_slots(tree_id, depth, np.arange(len(node_masks)))
        ):
            assert len(set(sampled_slots)) == 3
            candidates = [
                (slot, mask & (slots[slot] > threshold))
                for slot in sampled_slots
                for threshold in range(32)
            ]
            candidates = [
                (
                    compute_impurity(mask)
                    - compute_impurity(right)
                    - compute_impurity(mask & ~right),
                    slot,
                    right,
                )
                for slot, right in candidates
                if min(sample_counts @ right, sample_counts @ (mask & ~right)) >= 2
            ]
            gain, slot, right = max(
                candidates,
                key=lambda candidate: round(candidate[0], 9),
                default=(0, 0, None),
            )
            if gain > 1e-9:
                gains[slot] += gain
                child_masks += [mask & ~right, right]
        for mask in (*node_masks, *child_masks):
            votes[mask] = weights @ mask / (weights @ mask).sum()
        node_masks = [
            mask
            for mask in child_masks
            if compute_impurity(mask) > 1e-9 and sample_counts @ mask >= 4
        ]
    return votes, gains


def test_tree_jobs_fit_all_labelled_rows_by_default():
    assert (
        PRODUCTION_CONFIG.max_fit_rows is None
        and EVALUATION_CONFIG.max_fit_rows is None
    )


def test_distributed_forest_matches_brute_force_reference(spark, coded):
    bins, block = coded
    trainer = ForestTrainer(
        bins,
        {0: 0.7131, 1: 1.3377, 3: 2.9173},
        max_depth=6,
        min_leaf_rows=2,
        held_out=1,
    )
    for tree_id, (tree, gains) in enumerate(
        trainer.grow(make_skewed_partitions(spark, block), range(4))
    ):
        expected_votes, expected_gains = fit_reference_tree(trainer, block, tree_id)
        np.testing.assert_allclose(
            tree.outputs(bins, block.codes), expected_votes, atol=1e-6
        )
        np.testing.assert_allclose(gains, expected_gains, atol=1e-9)


def test_task_emits_only_sampled_slot_counts_and_node_totals(coded):
    bins, block = coded
    trainer = ForestTrainer(
        bins, dict.fromkeys([0, 1, 3], 1.0), max_depth=3, min_leaf_rows=2
    )
    _, bags = state = trainer._bootstrap(range(20), block)
    for tree_id, (index_deltas, sample_counts) in trainer._count(0, state):
        _, cells = trainer._nodes_and_cells(np.cumsum(index_deltas, dtype=np.int64))
        is_total = cells == bins.n_cells
        assert (
            sample_counts[is_total].sum() == (bags[tree_id].tags % 16).sum()
            and bins.first_cell[3] not in cells
        )
        assert set(bins.slot[cells[~is_total]]) == set(
            trainer._drawn_slots(tree_id, 0, np.arange(1))[0]
        )


def test_forest_histograms_are_independent_of_node_batch_size(coded, monkeypatch):
    bins, block = coded
    trainer = ForestTrainer(
        bins, dict.fromkeys([0, 1, 3], 1.0), max_depth=9, min_leaf_rows=2
    )
    state = trainer._bootstrap(range(5), block)
    for depth in range(3):
        levels = trainer._choose(depth, trainer._count(depth, state))
        routes = {
            tree_id: (level.splits, level.is_open) for tree_id, level, _ in levels
        }
        state = trainer._descend(SimpleNamespace(value=routes), state)
    single_batch_counts = list(trainer._count(3, state))
    monkeypatch.setattr("redtag.learning.forest._CELLS_PER_STEP", 2 * bins.n_cells)
    assert max(len(bag.nodes) for bag in state[1].values()) > 2
    np.testing.assert_equal(list(trainer._count(3, state)), single_batch_counts)


def test_per_fold_forests_switch_to_binned_trainer_at_lower_row_count(
    training, monkeypatch
):
    monkeypatch.setattr(
        "redtag.learning.training.MAX_MLLIB_FOLD_ROWS", N_ENCOUNTERS - 1
    )
    learner = RandomForestLearner(EnsembleConfig(trees=2, tree_depth=2))
    assert all(member.binned for member in training.fit_per_fold(learner).members)
    assert not training.fit(learner).members[0].binned


def test_binned_forest_trains_on_all_rows_and_survives_save_and_load(
    spark, ward, large, out
):
    forest = large.fit(RandomForestLearner(EnsembleConfig(trees=60, tree_depth=8)))
    assert (
        large._binned_rows().blocks.map(lambda block: len(block.classes)).sum()
        == N_ENCOUNTERS
    )
    assert forest.members[0].parts[0].getNumTrees == 60
    probabilities = chances(forest, ward)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1, atol=1e-9)
    assert (probabilities.argmax(axis=1) == np.arange(N_ENCOUNTERS) % 4).mean() >= 0.8
    forest.save(spark, out)
    np.testing.assert_array_equal(
        chances(TriageModel.load(spark, out), ward), probabilities
    )


def test_binned_boosting_matches_mllib_probabilities_after_save_and_load(
    spark, ward, monkeypatch, out
):
    # Rare complaints produce many splits with equal gain, and rounding error breaks those ties in MLlib.
    ward = with_columns(
        ward, chiefcomplaint="string(crc32(binary(chiefcomplaint)) % 3)"
    )
    training = TrainingSet(ward, [])

    def fit_with_held_out_fold():
        learner = GradientBoostingLearner(
            EnsembleConfig(boosting_steps=4, learning_rate=0.3, boosting_depth=3)
        )
        return TriageModel(
            learner.name, training.preparation, [training._fit(learner, held_out=2)]
        )

    # Splits that divide the training rows identically are interchangeable, so compare only those rows.
    train_df = ward.where("turn % 3 != 2")
    expected = chances(fit_with_held_out_fold(), train_df)
    monkeypatch.setattr("redtag.learning.training.MAX_MLLIB_TREE_ROWS", 0)
    monkeypatch.setattr("redtag.learning.boosting._STEPS_PER_LINEAGE", 2)
    monkeypatch.setattr(GBTClassifier, "fit", None)
    fit_with_held_out_fold().save(spark, out)
    np.testing.assert_allclose(
        chances(TriageModel.load(spark, out), train_df), expected, atol=1e-5
    )


def test_boosted_trees_are_independent_of_partitioning(spark, coded):
    bins, block = coded
    trainer = BoostingTrainer(
        bins, [0, 1, 3], EnsembleConfig(boosting_steps=2, boosting_depth=3)
    )
    trees = trainer.grow(spark.sparkContext.parallelize([block], 1))
    assert (
        len(trees) == 6
        and trainer.grow(split_blocks(make_skewed_partitions(spark, block), 2)) == trees
    )


def test_boosting_folds_jointly_matches_boosting_them_separately(
    spark, coded, monkeypatch
):
    bins, block = coded
    trainer = BoostingTrainer(
        bins, [0, 1, 3], EnsembleConfig(boosting_steps=3, boosting_depth=3)
    )
    train_blocks = [
        Block(*(values[..., block.folds != fold] for values in block))
        for fold in range(3)
    ]
    expected = [
        trainer.grow(spark.sparkContext.parallelize([train_block], 1))
        for train_block in train_blocks
    ]
    monkeypatch.setattr("redtag.learning.boosting._STEPS_PER_LINEAGE", 2)
    assert (
        trainer.grow_without(
            split_blocks(make_skewed_partitions(spark, block), 2), range(3)
        )
        == expected
        and expected[0] != expected[1]
    )


def test_per_fold_boosting_runs_one_job_per_level_for_all_folds(large, monkeypatch):
    jobs, original_tree_reduce = [], RDD.treeReduce
    monkeypatch.setattr(
        RDD,
        "treeReduce",
        lambda rdd, func: jobs.append(func) or original_tree_reduce(rdd, func),
    )
    model = large.fit_per_fold(
        GradientBoostingLearner(EnsembleConfig(boosting_steps=2, boosting_depth=2))
    )
    assert (
        len(jobs) == 4
        and [member.parts[0].getNumTrees for member in model.members] == [8] * 3
    )


def test_forest_cleans_shuffle_dependencies_for_each_level(spark, coded, monkeypatch):
    (bins, block), cleaned_rdd_ids = coded, []
    monkeypatch.setattr(
        RDD, "cleanShuffleDependencies", lambda rdd: cleaned_rdd_ids.append(rdd.id())
    )
    ForestTrainer(
        bins, dict.fromkeys([0, 1, 3], 1.0), max_depth=3, min_leaf_rows=2
    ).grow(make_skewed_partitions(spark, block), [0])
    assert len(set(cleaned_rdd_ids)) == 3


def test_forest_persists_rows_deserialized_between_levels(spark, coded, monkeypatch):
    (bins, block), storage_levels = coded, []
    monkeypatch.setattr(
        RDD, "persist", lambda rdd, level: storage_levels.append(level) or rdd
    )
    ForestTrainer(
        bins, dict.fromkeys([0, 1, 3], 1.0), max_depth=2, min_leaf_rows=2
    ).grow(make_skewed_partitions(spark, block), [0])
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 2


@pytest.mark.parametrize("learner", [RandomForestLearner, GradientBoostingLearner])
def test_binned_tree_models_are_calibrated_on_held_out_folds(ward, large, learner):
    model = large.fit(
        learner(
            EnsembleConfig(trees=50, tree_depth=5, boosting_steps=1, boosting_depth=2)
        ),
        calibrated=True,
    )
    assert all(member.binned for member in model.members)
    assert [
        member.sigmoids[0].n_positive + member.sigmoids[0].n_negative
        for member in model.members
    ] == [300] * 3
    probabilities = chances(model, ward)
    assert (probabilities.argmax(axis=1) == np.arange(N_ENCOUNTERS) % 4).mean() >= 0.8
    np.testing.assert_allclose(probabilities.mean(axis=0), 0.25, atol=0.04)


def test_binned_tree_models_are_cross_validated_on_all_rows(ward, large, caplog):
    config = EnsembleConfig(trees=50, tree_depth=5, boosting_steps=1, boosting_depth=2)
    predictions_df = predict_out_of_fold(
        ward,
        [RandomForestLearner(config), GradientBoostingLearner(config)],
        [],
        n_folds=2,
        max_fit_rows=config.max_fit_rows,
    )
    by_model = dict(list(predictions_df.toPandas().groupby("model_name")))
    assert (
        set(by_model) == {"forest", "boosting"}
        and "Fitting on at most" not in caplog.text
    )
    for pdf in by_model.values():
        assert sorted(pdf.encounter_id) == list(range(N_ENCOUNTERS))
        assert (
            pdf[list(PROBABILITIES)].to_numpy().argmax(axis=1) == pdf.encounter_id % 4
        ).mean() >= 0.7


def test_boosting_with_many_levels_uses_binned_cross_validation_on_small_data(
    ward, monkeypatch
):
    assert all(
        _requires_many_jobs([GradientBoostingLearner(config)])
        for config in (PRODUCTION_CONFIG, EVALUATION_CONFIG)
    )
    monkeypatch.setattr("redtag.learning.training.MAX_MLLIB_BOOSTING_LEVELS", 3)
    monkeypatch.setattr(GBTClassifier, "fit", None)
    pdf = predict_out_of_fold(
        ward,
        [GradientBoostingLearner(EnsembleConfig(boosting_steps=2, boosting_depth=2))],
        [],
        n_folds=2,
    ).toPandas()
    assert sorted(pdf.encounter_id) == list(range(N_ENCOUNTERS))
    assert (
        pdf[list(PROBABILITIES)].to_numpy().argmax(axis=1) == pdf.encounter_id % 4
    ).mean() >= 0.8


@pytest.fixture
def scoring_tasks(monkeypatch):
    """Force the binned tree trainers and record the input partition count of each scoring call."""
    partition_counts = []
    original_transform = TreeEnsemble._transform

    def spy_transform(model, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_transform(model, df)

    monkeypatch.setattr(TreeEnsemble, "_transform", spy_transform)
    monkeypatch.setattr("redtag.learning.training.MAX_MLLIB_TREE_ROWS", 0)
    monkeypatch.setattr("redtag.learning.training.ROWS_PER_FIT_TASK", 150)
    return partition_counts


def test_calibration_sizes_scoring_partitions_by_row_count(
    ward, scoring_tasks, monkeypatch
):
    training = TrainingSet(ward, [])
    members = training.fit(
        RandomForestLearner(EnsembleConfig(trees=10, tree_depth=3)), calibrated=True
    ).members
    assert scoring_tasks == [2] * 3
    monkeypatch.setattr("redtag.learning.training.ROWS_PER_SCORING_TASK", 50)
    recalibrated = training._calibrate(members)
    assert scoring_tasks[3:] == [6] * 3
    np.testing.assert_allclose(
        *(
            [member.sigmoids for member in ensemble]
            for ensemble in (members, recalibrated)
        ),
        rtol=1e-9,
    )


def test_candidates_score_every_held_out_row_in_few_partitions(ward, scoring_tasks):
    config = EnsembleConfig(trees=2, tree_depth=1, boosting_steps=1, boosting_depth=1)
    predictions_df = predict_out_of_fold(
        checkpoint_to_shared_dir(ward.repartition(5)),
        [RandomForestLearner(config), GradientBoostingLearner(config)],
        [],
        n_folds=2,
    )
    assert scoring_tasks == [2] * 4
    expected = [
        (name, encounter_id)
        for name in ("boosting", "forest")
        for encounter_id in range(N_ENCOUNTERS)
    ]
    assert (
        sorted(collect_sorted_tuples(predictions_df, "model_name", "encounter_id"))
        == expected
    )
