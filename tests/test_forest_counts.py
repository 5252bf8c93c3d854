"""Tests for the forest trainer's per-task histogram counts and how often it persists its state RDD."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import RDD

from redtag.learning.binning import Bins, Block
from redtag.learning.forest import ForestTrainer
from redtag.llm.workers import prepare_workers

CLASS_WEIGHTS = dict.fromkeys(range(4), 1.0)


def make_encoded_rows(block_widths, n_rows):
    """Generate bins and a block of random feature codes and classes. Numeric and term features have five bins each."""
    rng = np.random.default_rng(3)
    n_codes = (
        [5] * block_widths[0]
        + [n + 1 for n in block_widths[1:-1]]
        + [5] * block_widths[-1]
    )
    bins = Bins(block_widths, [np.arange(n - 1) + 0.5 for n in n_codes])
    codes = np.array([rng.integers(n, size=n_rows) for n in n_codes], bins.code_type)
    classes = rng.integers(4, size=n_rows, dtype=np.int8)
    return bins, Block(
        codes, rng.integers(2**62, size=n_rows), np.arange(n_rows) % 3, classes
    )


def reference_counts(trainer, codes, bag, tree, depth):
    bins, counts = trainer.bins, Counter()
    sampled_slots = dict(
        zip(bag.nodes, trainer._drawn_slots(tree, depth, bag.nodes).tolist())
    )
    for node, row, tag in zip(bag.nodes.repeat(bag.sizes), bag.rows, bag.tags.tolist()):
        counts[node, bins.n_cells, tag // 16] += tag % 16
        for code, cell in zip(codes[:, row], bins.first_cell + codes[:, row]):
            if bins.slot[cell] in sampled_slots[node] and (
                code or not bins.is_category[cell]
            ):
                counts[node, cell, tag // 16] += tag % 16
    return counts


@pytest.mark.parametrize(
    "blocks", [[4, 3, 40, 90, 254, 6], [2, 700, 2, 0], [0, 30, 200, 0], [6, 3]], ids=str
)
def test_common_and_rare_category_counts_match_row_by_row_reference(blocks):
    bins, rows = make_encoded_rows(blocks, 1500)
    trainer = ForestTrainer(bins, CLASS_WEIGHTS, max_depth=9, min_leaf_rows=2)
    state = trainer._bootstrap(range(3), rows)
    for depth in range(6):
        counts = list(trainer._count(depth, state))
        assert counts
        for tree, (key_deltas, sample_counts) in counts:
            keys = np.cumsum(key_deltas, dtype=np.int64)
            actual = dict(
                zip(zip(*trainer._nodes_and_cells(keys), keys % 4), sample_counts)
            )
            assert actual == reference_counts(
                trainer, rows.codes, state[1][tree], tree, depth
            )
        levels = trainer._choose(depth, counts)
        routes = {
            tree: (level.splits, level.is_open)
            for tree, level, _ in levels
            if level.is_open.any()
        }
        state = trainer._descend(SimpleNamespace(value=routes), state)


def test_deep_forest_persists_state_at_few_levels_without_changing_trees(
    spark, monkeypatch
):
    prepare_workers(spark)
    (bins, rows), persisted_rdds, original_persist = (
        make_encoded_rows([4, 3, 90, 6], 1500),
        [],
        RDD.persist,
    )
    # The first partition contains only a held-out row.
    partition_blocks = [
        Block(*(values[..., row_slice].copy() for values in rows))
        for row_slice in (slice(1), slice(1, None))
    ]
    blocks_rdd = spark.sparkContext.parallelize(partition_blocks, 2)
    trainer = ForestTrainer(
        bins, CLASS_WEIGHTS, max_depth=9, min_leaf_rows=2, held_out=0
    )
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, storage_level: persisted_rdds.append(rdd)
        or original_persist(rdd, storage_level),
    )
    trees = trainer.grow(blocks_rdd, range(3))
    assert len(persisted_rdds) == 3 and not any(rdd.is_cached for rdd in persisted_rdds)
    assert persisted_rdds[0].map(lambda state: len(state[0].classes)).collect() == [
        0,
        1000,
    ]
    monkeypatch.setattr("redtag.learning.forest._LEVELS_PER_COPY", 1)
    np.testing.assert_equal(trainer.grow(blocks_rdd, range(3)), trees)
