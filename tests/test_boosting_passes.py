"""Tests for the block state sent to workers in each boosting pass."""

import pickle
from types import SimpleNamespace

import numpy as np
import pytest

from redtag.learning.binning import Bins, Block
from redtag.learning.boosting import _update_margins, _init_block_state
from redtag.learning.trees import LEAF, Tree

N_ROWS = 40_000


@pytest.mark.parametrize("depth", [0, 3, 8])
def test_block_state_stores_only_bundled_codes_and_training_row_margins(depth):
    # Use synthetic bin codes and trees with random splits and leaf values.
    rng = np.random.default_rng(5)
    n_codes = [32, 7, 5, 301] + [3] * 60
    bins = Bins([2, 4, 300, 60], [np.arange(n - 1) + 0.5 for n in n_codes])
    codes = np.array([rng.integers(n, size=N_ROWS) for n in n_codes], bins.code_type)
    block = Block(
        codes, np.arange(N_ROWS), np.arange(N_ROWS) % 3, rng.integers(4, size=N_ROWS)
    )
    trees = [
        Tree.pack(
            [rng.integers(bins.n_cells, size=2**depth - 1), np.full(2**depth, LEAF)],
            [rng.random((2**depth, 4))],
        )
        for _ in range(24)
    ]
    broadcast_bins = SimpleNamespace(value=bins)
    state = _update_margins(
        broadcast_bins,
        SimpleNamespace(value=trees),
        _init_block_state(broadcast_bins, range(4), range(3), block),
    )

    assert len(state.margins) == 12 and len(pickle.dumps(state)) < 100 * N_ROWS
    for model_index, margins in enumerate(state.margins):
        expected = sum(
            tree.outputs(bins, codes)[:, model_index % 4].astype(float)
            for tree in trees[model_index::12]
        )
        np.testing.assert_array_equal(
            margins, expected[block.folds != model_index // 4]
        )
