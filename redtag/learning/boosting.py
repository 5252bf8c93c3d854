"""Gradient boosting for large tables. Trains MLlib's model for all classes and folds in one job per tree level.

Each class is trained one-vs-rest with logistic loss. The first tree fits the labels 1 and -1, later trees fit
the negative gradient, and each leaf predicts its mean target. Tasks build histograms only for the smaller child
of a split; its sibling's is derived by subtraction from the parent. Task results scale with tree size, not row count.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast

from redtag.learning.binning import DESERIALIZED_STORAGE_LEVEL, Bins, Block, at
from redtag.learning.candidates import EnsembleConfig
from redtag.learning.trees import LEAF, Tree, find_leaf_indices
from redtag.llm.workers import settle_worker

# Targets lie in [-4, 4] and are quantised to multiples of 2 ** -19, so sums are exact in any order.
# Capping the rows per sum leaves the high bits of an int64 free for the count, so one pass accumulates both.
_TARGET_SCALE = 2.0**19
_ROWS_PER_SUM = 2**19
_SUM_BITS = 42

# Sized so that bundle histograms and per-batch arrays fit in the CPU cache.
_CODES_PER_BUNDLE = 1024
_ROWS_PER_STEP = 1024

# Recompute margins from scratch at this interval to keep the RDD lineage short without checkpointing.
_STEPS_PER_LINEAGE = 40


class _FeatureBundles(NamedTuple):
    """Adjacent columns encoded as one code per observed combination, so each row is aggregated once per bundle.

    ``codes`` has shape (rows, bundles). Each histogram cell in ``cells`` sums the segment of ``sources`` that
    begins at its offset in ``starts``. ``owners`` maps each column to its bundle.
    """

    codes: np.ndarray
    sources: np.ndarray
    starts: np.ndarray
    cells: np.ndarray
    owners: np.ndarray

    def unbundled(self, bins: Bins, trees: Iterable[np.ndarray]) -> np.ndarray:
        """Return bin codes of shape (columns, rows), decoding only the columns that the trees split on."""
        splits = np.concatenate(list(trees))
        codes = np.zeros((len(self.owners), len(self.codes)), bins.code_type)
        split_columns = np.unique(bins.column[splits[splits != LEAF]])
        cells = self.cells.repeat(np.diff(self.starts, append=len(self.sources)))
        bounds = cells.searchsorted(np.append(bins.first_cell, bins.n_cells))
        bin_lookup = np.zeros(int(self.sources.max()) + 1, bins.code_type)
        for bundle in np.unique(self.owners[split_columns]):
            bundle_codes = self.codes[:, bundle].astype(np.intp)
            for column in split_columns[self.owners[split_columns] == bundle]:
                segment = slice(*bounds[column : column + 2])
                bin_lookup[self.sources[segment]] = (
                    cells[segment] - bins.first_cell[column]
                )
                codes[column] = at(bin_lookup, bundle_codes)
        return codes


class _BlockState(NamedTuple):
    """A block's feature bundles, holdout mask per fit, signs per label, and training margins per fit and label.

    Sending this to a worker on every pass can cost more than the aggregation, so it holds no redundant data.
    """

    bundles: _FeatureBundles
    left_out: np.ndarray
    signs: np.ndarray
    margins: list[np.ndarray] | None = None

    def by_tree(self) -> list[np.ndarray]:
        """Return the training row indices for each tree in a boosting step."""
        return [
            rows for rows in map(np.flatnonzero, ~self.left_out) for _ in self.signs
        ]


class _HistogramRequest(NamedTuple):
    """A partially built tree's splits and the nodes that need histograms."""

    splits: np.ndarray
    nodes: np.ndarray


def _make_slices(n_rows: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


def _group_columns(codes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of adjacent columns with low joint cardinality, along with each row's combined code."""
    max_codes = min(_CODES_PER_BUNDLE, codes.shape[1] // 32)
    start = 0
    bundle_codes = np.unique(codes[0], return_inverse=True)[1]
    for column, bin_codes in enumerate(codes[1:], 1):
        distinct, merged_codes = np.unique(
            bundle_codes * (int(bin_codes.max()) + 1) + bin_codes, return_inverse=True
        )
        if len(distinct) > max_codes:
            yield slice(start, column), bundle_codes
            start = column
            merged_codes = np.unique(bin_codes, return_inverse=True)[1]
        bundle_codes = merged_codes
    yield slice(start, len(codes)), bundle_codes


def _bundle_features(bins: Bins, codes: np.ndarray) -> _FeatureBundles:
    bundles = []
    sources = []
    cells = []
    n_codes = 0
    bundle_ids = np.zeros(len(codes), np.intp)
    for columns, bundle_codes in _group_columns(codes):
        example_rows = np.empty(bundle_codes.max() + 1, np.intp)
        example_rows[bundle_codes], bundle_ids[columns] = np.arange(
            len(bundle_codes)
        ), len(bundles)
        bundles.append((bundle_codes + n_codes).astype(np.int32))
        cells.append(
            (codes[columns, example_rows] + bins.first_cell[columns, None]).ravel()
        )
        sources.append(
            np.tile(
                np.arange(len(example_rows)) + n_codes, columns.stop - columns.start
            )
        )
        n_codes += len(example_rows)
    order, code_type = np.argsort(
        cells := np.concatenate(cells), kind="stable"
    ), np.min_scalar_type(n_codes)
    cells, starts = np.unique(cells[order], return_index=True)
    sources = np.concatenate(sources)[order]
    return _FeatureBundles(
        np.column_stack(bundles).astype(code_type),
        sources.astype(code_type),
        starts,
        cells,
        bundle_ids,
    )


def _init_block_state(
    bins: Broadcast, codes: Sequence[int], held_out: Sequence[int | None], block: Block
) -> _BlockState:
    signs = np.where(block.classes == np.array(codes)[:, None], 1, -1).astype(np.int8)
    holdout_masks = np.array([block.folds == fold for fold in held_out])
    return _BlockState(_bundle_features(bins.value, block.codes), holdout_masks, signs)


def _update_margins(
    bins: Broadcast, trees: Broadcast, rows: _BlockState
) -> _BlockState:
    train_indices = rows.by_tree()
    unpacked = [tree.unpack() for tree in trees.value]
    codes = rows.bundles.unbundled(bins.value, (splits for splits, _ in unpacked))
    margins = list(
        rows.margins or (np.zeros(len(indices)) for indices in train_indices)
    )
    for i, (splits, outputs) in enumerate(unpacked):
        tree_id = i % len(train_indices)
        label = i % len(rows.signs)
        leaf_indices = at(
            find_leaf_indices(bins.value, codes, splits), train_indices[tree_id]
        )
        margins[tree_id] = margins[tree_id] + at(
            outputs[:, label].astype(float), leaf_indices
        )
    return rows._replace(margins=margins)


def _targets(
    fitted: _BlockState, tree_id: int, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a tree's fixed-point targets for ``rows``, given their ``positions`` among its training rows."""
    signs = at(fitted.signs[tree_id % len(fitted.signs)], rows)
    residuals = (
        signs
        if fitted.margins is None
        else 2 * (signs - np.tanh(at(fitted.margins[tree_id], positions)))
    )
    return np.rint(residuals * _TARGET_SCALE).astype(np.int64)


def _compute_histograms(
    shipped: Broadcast, requests: Sequence[_HistogramRequest], fitted: _BlockState
) -> np.ndarray:
    """Compute row counts and target sums per requested node and cell, given one request per tree in a step."""
    settle_worker()
    bins = shipped.value
    bundles = fitted.bundles
    sources = fitted.bundles.sources.astype(np.intp)
    histograms = np.zeros(
        (2, sum(len(request.nodes) for request in requests), bins.n_cells)
    )
    packed = np.empty(sources.max() + 1, np.int64)
    node_histograms = iter(histograms.transpose(1, 0, 2))
    codes = bundles.unbundled(bins, (request.splits for request in requests))
    for tree_id, ((splits, nodes), train_indices) in enumerate(
        zip(requests, fitted.by_tree())
    ):
        leaf_indices = at(find_leaf_indices(bins, codes, splits), train_indices)
        for node, node_histogram in zip(nodes.tolist(), node_histograms):
            node_positions = np.flatnonzero(leaf_indices == node)
            for positions in (
                node_positions[batch]
                for batch in _make_slices(len(node_positions), _ROWS_PER_SUM)
            ):
                rows = at(train_indices, positions)
                values, packed[:] = (
                    _targets(fitted, tree_id, rows, positions) + 2**_SUM_BITS,
                    0,
                )
                for batch in _make_slices(len(rows), _ROWS_PER_STEP):
                    keys = bundles.codes.take(rows[batch], axis=0).astype(np.intp)
                    np.add.at(packed, keys.ravel(), values[batch].repeat(keys.shape[1]))
                packed_by_cell = np.add.reduceat(at(packed, sources), bundles.starts)
                counts = (packed_by_cell + 2 ** (_SUM_BITS - 1)) >> _SUM_BITS
                node_histogram[0][bundles.cells] += counts
                node_histogram[1][bundles.cells] += packed_by_cell - (
                    counts << _SUM_BITS
                )
    return histograms


@dataclass(frozen=True)
class BoostingTrainer:
    """Trains one-vs-rest gradient-boosted trees for the classes in ``codes``."""

    bins: Bins
    codes: Sequence[int]
    sizes: EnsembleConfig

    def grow(self, blocks: RDD) -> list[Tree]:
        """Train one tree per label at each step. Leaves hold one output per label, 0 for all but the tree's own."""
        return self.grow_without(blocks, [None])[0]

    def grow_without(
        self, blocks: RDD, held_out: Sequence[int | None]
    ) -> list[list[Tree]]:
        """Train one ensemble per held-out fold on the remaining rows, sharing each pass over the data."""
        broadcast = blocks.context.broadcast
        trees = []
        trees_per_step = len(held_out) * len(self.codes)
        bins = broadcast(self.bins)
        non_empty = blocks.filter(lambda block: len(block.classes))
        initial = non_empty.map(
            partial(_init_block_state, bins, self.codes, held_out)
        ).persist(DESERIALIZED_STORAGE_LEVEL)
        state = initial
        previous = initial
        broadcasts = [bins]
        for step in range(self.sizes.boosting_steps):
            if step:
                recompute = step % _STEPS_PER_LINEAGE == 0
                broadcasts.append(
                    broadcast(trees[:] if recompute else trees[-trees_per_step:])
                )
                previous = state
                state = (initial if recompute else state).map(
                    partial(_update_margins, bins, broadcasts[-1])
                )
                state.persist(DESERIALIZED_STORAGE_LEVEL)
            trees += self._next_trees(
                state, bins, trees_per_step, self.sizes.learning_rate if step else 1.0
            )
            if previous is not initial:
                previous.unpersist()
        for cached_rdd in {initial, state}:
            cached_rdd.unpersist()
        for broadcast_var in broadcasts:
            broadcast_var.destroy()
        tree_groups = list(batched(trees, len(self.codes)))
        return [
            list(chain(*tree_groups[fit_index :: len(held_out)]))
            for fit_index in range(len(held_out))
        ]

    def _next_trees(
        self, state: RDD, bins: Broadcast, n_trees: int, learning_rate: float
    ) -> list[Tree]:
        def concat_levels() -> Iterator[np.ndarray]:
            return map(
                np.hstack,
                zip(*levels, (tree_ids, np.full(len(tree_ids), LEAF), totals)),
            )

        def aggregate_histograms(node_mask: np.ndarray) -> np.ndarray:
            all_tree_ids, splits, _ = concat_levels()
            node_mask = np.append(
                np.zeros(len(splits) - len(node_mask), bool), node_mask
            )
            tree_masks = (all_tree_ids == tree_id for tree_id in range(n_trees))
            requests = [
                _HistogramRequest(splits[mask], np.flatnonzero(node_mask[mask]))
                for mask in tree_masks
            ]
            return state.map(partial(_compute_histograms, bins, requests)).treeReduce(
                np.add
            )

        levels, tree_ids, totals = [], np.arange(n_trees), np.zeros((2, n_trees))
        histograms = aggregate_histograms(np.ones(n_trees, bool))
        totals = histograms[:, :, self.bins.column == 0].sum(axis=2)
        for depth in range(self.sizes.boosting_depth):
            splits, left, right = self._best_splits(histograms, totals)
            if not (is_split := splits != LEAF).any():
                break
            levels.append((tree_ids, splits, totals))
            tree_ids, totals = tree_ids[is_split].repeat(2), np.stack(
                [left[:, is_split], right[:, is_split]], 2
            ).reshape(2, -1)
            if depth + 1 < self.sizes.boosting_depth:
                right_is_smaller = (right[0] < left[0])[is_split]
                is_smaller = np.column_stack(
                    [~right_is_smaller, right_is_smaller]
                ).ravel()
                smaller = aggregate_histograms(is_smaller)
                parents = histograms[:, is_split]
                histograms = np.empty((2, len(tree_ids), self.bins.n_cells))
                histograms[:, is_smaller], histograms[:, ~is_smaller] = (
                    smaller,
                    parents - smaller,
                )

        tree_ids, splits, (counts, target_sums) = concat_levels()
        labels = tree_ids % len(self.codes)
        outputs = (
            np.eye(len(self.codes))[labels]
            * (learning_rate * target_sums / counts / _TARGET_SCALE)[:, None]
        )
        tree_masks = (tree_ids == tree_id for tree_id in range(n_trees))
        return [
            Tree.pack([splits[mask]], [outputs[mask & (splits == LEAF)]])
            for mask in tree_masks
        ]

    def _best_splits(
        self, histograms: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best split by squared error (``LEAF`` if no gain) and its left and right totals."""
        bins = self.bins
        cumulative = np.cumsum(histograms, axis=2, dtype=np.int64)
        last_cell = np.append(bins.first_cell[1:], bins.n_cells)[bins.column] - 1
        right = np.where(
            bins.is_category,
            histograms,
            cumulative.take(last_cell, axis=2) - cumulative,
        )
        left = totals[:, :, None] - right
        gains = np.square(left[1] * right[0] - right[1] * left[0]) / np.maximum(
            left[0] * right[0], 1
        )
        gains[:, bins.first_cell[bins.is_category[bins.first_cell]]] = 0
        nodes = np.arange(len(gains))
        best = gains.argmax(axis=1)
        return (
            np.where(gains[nodes, best] > 0, best, LEAF),
            left[:, nodes, best],
            right[:, nodes, best],
        )
