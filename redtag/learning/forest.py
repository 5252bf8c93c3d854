"""Level-wise random forest training for large tables, using sparse class histograms.

In MLlib, every task sends a dense histogram for every active node. The node count of a deep tree is proportional
to the row count, so network traffic grows quadratically with table size. Here each task emits only its nonzero
counts, which are shuffled by tree. Executors select the splits, so the driver never collects histograms.

A slot is an index into the feature vector, and a cell is a histogram bin index that is unique across features.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil, e, factorial, sqrt
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast

from redtag.learning.binning import DESERIALIZED_STORAGE_LEVEL, Bins, Block, at
from redtag.learning.trees import LEAF, Tree
from redtag.llm.workers import settle_worker
from redtag.schema import CLASSES, SEED

_CLASS_BITS = (len(CLASSES) - 1).bit_length()
_DRAW_BITS = 4
_COMMON_CATEGORIES = 64
_POISSON_CDF = np.cumsum([1 / (e * factorial(k)) for k in range(2**_DRAW_BITS - 1)])
# Nodes are processed in batches to cap the node-by-cell lookup table at this size.
_CELLS_PER_STEP = 2**23
# Recomputing node assignments for a few levels is cheaper than a round trip through Spark's cache at every level.
_LEVELS_PER_COPY = 4
# A gain below this fraction of a node's weight is floating-point error.
_EPSILON = 1e-12


class _BootstrapSample(NamedTuple):
    """The rows sampled from one block for one tree that have not yet reached a leaf.

    Each tag packs a row's class code and sample count. Rows are stored in contiguous runs, one per entry of
    ``nodes``, with run lengths in ``sizes``.
    """

    rows: np.ndarray
    tags: np.ndarray
    nodes: np.ndarray
    sizes: np.ndarray


class _TreeLevel(NamedTuple):
    """One tree level: each active node's split, which children stay active, and the votes of the new leaves."""

    splits: np.ndarray
    is_open: np.ndarray
    unsplit_votes: np.ndarray
    closed_votes: np.ndarray


class _Categories(NamedTuple):
    """An index of a block's categories, for matching a row against all of its node's sampled features at once.

    ``cell_bits`` assigns a bit to each ``common`` cell, and ``row_bits`` is each row's bitmask of those cells.
    ``rare`` holds one of the row's other cells. If there are more, ``several`` flags the row and ``further`` holds
    the rest. Cell 0 means no category.
    """

    common: np.ndarray
    cell_bits: np.ndarray
    row_bits: np.ndarray
    rare: np.ndarray
    several: np.ndarray
    further: np.ndarray

    @classmethod
    def of(cls, bins: Bins, codes: np.ndarray) -> "_Categories":
        columns = np.flatnonzero(bins.is_category[bins.first_cell])
        offsets = bins.first_cell[columns, None].astype(
            np.min_scalar_type(bins.n_cells)
        )
        cells = (codes[columns] + offsets) * (codes[columns] > 0)
        counts = np.bincount(cells.ravel())[1:]
        common = (
            np.argsort(-counts)[: min(_COMMON_CATEGORIES, np.count_nonzero(counts))] + 1
        )
        cell_bits = np.zeros(bins.n_cells + 1, np.uint64)
        row_bits = np.zeros(codes.shape[1], np.uint64)
        cell_bits[common] = 1 << np.arange(len(common), dtype=np.uint64)
        for column in cells:
            row_bits |= (bits := at(cell_bits, column))
            column *= bits == 0
        rare = cells.max(axis=0, initial=0)
        cells *= cells != rare
        return cls(common, cell_bits, row_bits, rare, cells.any(axis=0), cells)

    def matches(
        self, rows: np.ndarray, cells: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``rows`` and the flattened ``cells`` where a row has a category its node sampled.

        Rows are grouped into runs of length ``sizes``, one run per row of ``cells``.
        """
        n_cells = len(self.cell_bits)
        n_sampled = cells.shape[1]
        lookup = np.zeros((len(cells), n_cells), np.min_scalar_type(n_sampled))
        np.put_along_axis(
            lookup, cells, np.arange(1, n_sampled + 1, dtype=lookup.dtype), axis=1
        )
        lookup[:, 0] = 0
        keys = np.arange(0, lookup.size, n_cells).repeat(sizes)
        keys += at(self.rare, rows)
        row_idx = np.flatnonzero(at(lookup, keys) > 0)
        multi_idx = np.flatnonzero(at(self.several, rows))
        extra = self.further.take(at(rows, multi_idx), axis=1)
        nonzero = np.flatnonzero(extra > 0)
        pairs = [
            (row_idx, at(self.rare, at(rows, row_idx))),
            (multi_idx.take(nonzero, mode="wrap"), at(extra, nonzero)),
        ]

        overlap = at(self.cell_bits, cells).sum(axis=1).repeat(sizes)
        overlap &= at(self.row_bits, rows)
        overlap = at(overlap, row_idx := np.flatnonzero(overlap > 0))
        while len(row_idx):
            lowest_bit = overlap & -overlap
            pairs.append((row_idx, at(self.common, np.frexp(lowest_bit)[1] - 1)))
            overlap ^= lowest_bit
            remaining = np.flatnonzero(overlap > 0)
            row_idx = at(row_idx, remaining)
            overlap = at(overlap, remaining)

        row_idx, row_cells = map(np.concatenate, zip(*pairs))
        run_ids = at(keys, row_idx) // n_cells
        positions = at(lookup, run_ids * n_cells + row_cells)
        matched = np.flatnonzero(positions > 0)
        return at(row_idx, matched), at(run_ids * n_sampled + positions, matched) - 1


_State = tuple[Block, dict[int, _BootstrapSample]]
_Counts = tuple[np.ndarray, np.ndarray]


def _splitmix64(values: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Hash values with SplitMix64. Hash-based sampling is deterministic across tasks and retries."""
    x = (
        values.astype(np.uint64)
        + (np.atleast_1d(salt) + SEED).astype(np.uint64) * 0x9E3779B97F4A7C15
    )
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB
    return x ^ (x >> 31)


def _find_run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])[
            : len(sorted_keys)
        ]
    )


def _find_runs(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal keys, and the run ID of each key."""
    starts = _find_run_starts(sorted_keys)
    return starts, np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(sorted_keys))
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    indices = (starts - np.cumsum(sizes) + sizes).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> _Counts:
    order = np.argsort(keys, kind="stable")
    ends = np.append(_find_run_starts(keys := at(keys, order))[1:], len(keys)) - 1
    return keys[ends], np.diff(
        np.cumsum(at(counts, order), dtype=np.int64)[ends], prepend=0
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return (weights / weights.sum(axis=0)).T.astype(np.float32)


def _build_tree(levels: Sequence[_TreeLevel]) -> Tree:
    splits = []
    leaves = []
    is_open = np.array([True])
    closed_votes = levels[0].closed_votes[:0]
    for level in levels:
        cells = np.full(len(is_open), LEAF)
        votes = np.zeros((len(is_open), closed_votes.shape[1]), np.float32)
        cells[is_open], votes[~is_open] = level.splits, closed_votes
        votes[is_open & (cells == LEAF)] = level.unsplit_votes
        splits.append(cells)
        leaves.append(votes[cells == LEAF])
        is_open = level.is_open
        closed_votes = level.closed_votes
    return Tree.pack([*splits, np.full(len(is_open), LEAF)], [*leaves, closed_votes])


@dataclass(frozen=True)
class ForestTrainer:
    """Trains class-weighted Gini trees on Poisson bootstrap samples, excluding the ``held_out`` fold."""

    bins: Bins
    class_weights: dict[int, float]
    max_depth: int
    min_leaf_rows: int
    held_out: int | None = None

    def grow(
        self, blocks: RDD, tree_ids: Sequence[int]
    ) -> list[tuple[Tree, np.ndarray]]:
        """Train the given trees and return each with its impurity decrease per slot.

        All trees are trained together, with one Spark job per level.
        """
        levels = {tree: [] for tree in tree_ids}
        gains = {tree: np.zeros(self.bins.width) for tree in tree_ids}
        state = blocks.map(self._fitted_rows).map(partial(self._bootstrap, tree_ids))
        cached = []
        broadcasts = []
        for depth in range(max(1, self.max_depth)):
            if depth == 0 or (depth - 1) % _LEVELS_PER_COPY == 0:
                cached.append(state.persist(DESERIALIZED_STORAGE_LEVEL))
            histograms = state.flatMap(partial(self._count, depth))
            by_tree = histograms.partitionBy(
                min(len(tree_ids), blocks.getNumPartitions()), int
            )
            tree_splits = {}
            for tree, level, level_gains in by_tree.mapPartitions(
                partial(self._choose, depth)
            ).collect():
                levels[tree].append(level)
                gains[tree] += level_gains
                if level.is_open.any():
                    tree_splits[tree] = level.splits, level.is_open
            by_tree.cleanShuffleDependencies()
            if len(cached) > 1:
                cached.pop(0).unpersist()
            if not tree_splits:
                break
            broadcasts.append(blocks.context.broadcast(tree_splits))
            state = state.map(partial(self._descend, broadcasts[-1]))
        cached.pop().unpersist()
        for broadcast in broadcasts:
            broadcast.destroy()
        return [(_build_tree(levels.pop(tree)), gains[tree]) for tree in tree_ids]

    def _fitted_rows(self, block: Block) -> Block:
        return Block(
            *(
                values.compress(block.folds != self.held_out, axis=-1)
                for values in block
            )
        )

    def _bootstrap(self, tree_ids: Sequence[int], block: Block) -> _State:
        samples = {}
        for tree in tree_ids:
            counts = np.searchsorted(
                _POISSON_CDF, _splitmix64(block.hashes, tree) / 2.0**64
            )
            rows = np.flatnonzero((counts > 0) & (block.folds != self.held_out))
            tags = block.classes[rows] << _DRAW_BITS | counts[rows]
            samples[tree] = _BootstrapSample(
                _downcast(rows), _downcast(tags), np.array([0]), np.array([len(rows)])
            )
        return block, samples

    def _descend(self, tree_splits: Broadcast, state: _State) -> _State:
        (block, samples), updated = state, {}
        for tree, (splits, is_open) in tree_splits.value.items():
            rows, tags, nodes, sizes = samples[tree]
            children = np.full((len(splits), 2), LEAF)
            children[splits != LEAF] = np.where(
                is_open, np.cumsum(is_open) - 1, LEAF
            ).reshape(-1, 2)
            children, right = children[nodes].T, self.bins.sides_of_runs(
                block.codes, rows, splits[nodes], sizes
            )
            # Placing all left branches before all right branches keeps each child's rows contiguous without a sort.
            active = [
                np.flatnonzero(mask & (ids != LEAF).repeat(sizes))
                for mask, ids in zip((~right, right), children)
            ]
            bounds, order = np.append(0, np.cumsum(sizes)), np.concatenate(active)
            sizes = np.diff([indices.searchsorted(bounds) for indices in active])
            updated[tree] = _BootstrapSample(
                at(rows, order), at(tags, order), children[sizes > 0], sizes[sizes > 0]
            )
        return block, updated

    def _drawn_slots(self, tree: int, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Return ceil(sqrt(width)) sorted slots per node, sampled without replacement using Floyd's algorithm."""
        limits = np.arange(
            self.bins.width - ceil(sqrt(self.bins.width)), self.bins.width
        )[:, None]
        hashes = _splitmix64(_splitmix64(_splitmix64(nodes, tree), depth), limits) >> 32
        slots = (hashes * (limits + 1).astype(np.uint64) >> 32).astype(np.int32)
        for i in range(1, len(slots)):
            slots[i, (slots[:i] == slots[i]).any(axis=0)] = limits[i, 0]
        return np.sort(np.ascontiguousarray(slots.T))

    def _count(self, depth: int, state: _State) -> Iterator[tuple[int, _Counts]]:
        """Yield each tree's sample counts by node, cell and class, covering only each node's sampled slots.

        Node totals are stored in an extra cell after the last one. Keys are delta-encoded.
        """
        settle_worker()
        (block, samples), batch_size = state, max(
            1, _CELLS_PER_STEP // self.bins.n_cells
        )
        categories = _Categories.of(self.bins, block.codes)
        for tree, sample in samples.items():
            if not len(sample.rows):
                continue
            batches = np.split(
                np.argsort(sample.nodes),
                range(batch_size, len(sample.nodes), batch_size),
            )
            slots = self._drawn_slots(tree, depth, sample.nodes)
            partials = [
                self._count_runs(block.codes, categories, sample, runs, slots[runs])
                for runs in batches
            ]
            keys, counts = map(np.concatenate, zip(*partials))
            yield tree, (_downcast(np.diff(keys, prepend=0)), _downcast(counts))

    def _count_runs(
        self,
        codes: np.ndarray,
        categories: _Categories,
        sample: _BootstrapSample,
        runs: np.ndarray,
        slots: np.ndarray,
    ) -> _Counts:
        """Build one histogram for a batch of nodes, allocating space only for their sampled slots."""
        bins = self.bins
        slots = np.column_stack([slots, np.full(len(runs), self.bins.width)])
        cells = at(bins.slot_first_cell, slots)
        widths = at(bins.slot_n_cells, slots).ravel()
        offsets = np.cumsum(widths) - widths
        base_keys = offsets << _CLASS_BITS
        histogram = np.zeros(widths.sum() << _CLASS_BITS, np.int32)

        # Sort nodes by descending number of continuous (numeric or term) slots, so each pass reads a prefix of the rows.
        is_category = at(bins.is_category, cells)
        is_continuous = ~is_category
        is_category[:, -1] = is_continuous[:, -1] = False
        continuous = np.flatnonzero(is_continuous)
        n_continuous = is_continuous.sum(axis=1)
        order = np.argsort(-n_continuous)
        sizes = sample.sizes[runs[order]]
        starts = (np.cumsum(n_continuous) - n_continuous)[order]
        sample_idx = _concat_ranges(
            (np.cumsum(sample.sizes) - sample.sizes)[runs[order]], sizes
        )
        rows = at(sample.rows, sample_idx).astype(np.intp)
        tags = at(sample.tags, sample_idx)
        classes = tags >> _DRAW_BITS
        counts = (tags & (2**_DRAW_BITS - 1)).astype(histogram.dtype)

        for i in range(n_continuous.max()):
            slot_idx = continuous[starts[: np.count_nonzero(n_continuous > i)] + i]
            code_idx = (bins.slot_column[at(slots, slot_idx)] * codes.shape[1]).repeat(
                sizes[: len(slot_idx)]
            )
            code_idx += rows[: len(code_idx)]
            keys = base_keys[slot_idx].repeat(sizes[: len(slot_idx)])
            keys += at(codes, code_idx) * 2**_CLASS_BITS + classes[: len(keys)]
            np.add.at(histogram, keys, counts[: len(keys)])

        # The cells of any continuous slot sum to the node total, so only nodes without one need to count their rows.
        slot_idx = continuous[starts[: np.count_nonzero(n_continuous)]]
        total_idx = offsets.reshape(slots.shape)[order, -1]
        by_cell = histogram.reshape(-1, 2**_CLASS_BITS)
        remaining = slice(sizes[: len(slot_idx)].sum(), None)
        cell_counts = by_cell.take(
            _concat_ranges(offsets[slot_idx], widths[slot_idx]), axis=0
        )
        by_cell[total_idx[: len(slot_idx)]] = np.add.reduceat(
            cell_counts, np.cumsum(widths[slot_idx]) - widths[slot_idx]
        )
        keys = (total_idx[len(slot_idx) :] << _CLASS_BITS).repeat(
            sizes[len(slot_idx) :]
        )
        np.add.at(histogram, keys + classes[remaining], counts[remaining])

        hits, slot_idx = categories.matches(rows, (cells * is_category)[order], sizes)
        np.add.at(
            histogram,
            at(base_keys.reshape(slots.shape)[order], slot_idx) + at(classes, hits),
            at(counts, hits),
        )

        hits = np.flatnonzero(histogram > 0)
        key_offsets = (
            (sample.nodes[runs, None] << bins.n_cells.bit_length() | cells).ravel()
            - offsets
        ) << _CLASS_BITS
        return hits + at(key_offsets.repeat(widths), hits >> _CLASS_BITS), at(
            histogram, hits
        )

    def _nodes_and_cells(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cell_bits = self.bins.n_cells.bit_length()
        return keys >> (_CLASS_BITS + cell_bits), (keys >> _CLASS_BITS) & (
            2**cell_bits - 1
        )

    def _choose(
        self, depth: int, records: Iterable[tuple[int, _Counts]]
    ) -> Iterator[tuple[int, _TreeLevel, np.ndarray]]:
        partials_by_tree: dict[int, list[_Counts]] = {}
        for tree, (key_deltas, counts) in records:
            partials = partials_by_tree.setdefault(tree, [])
            partials.append((np.cumsum(key_deltas, dtype=np.int64), counts))
            # Merge once pending entries exceed twice the merged size, to bound memory and amortise the merge cost.
            if sum(len(keys) for keys, _ in partials[1:]) > 2 * len(partials[0][0]):
                partials[:] = [_sum_by_key(*map(np.concatenate, zip(*partials)))]
        for tree, partials in partials_by_tree.items():
            yield tree, *self._best_splits(
                depth, *_sum_by_key(*map(np.concatenate, zip(*partials)))
            )

    def _best_splits(
        self, depth: int, keys: np.ndarray, sample_counts: np.ndarray
    ) -> tuple[_TreeLevel, np.ndarray]:
        bins = self.bins
        class_codes = sorted(self.class_weights)
        weights = np.array([self.class_weights[code] for code in class_codes])[:, None]
        cell_starts, cell_idx = _find_runs(keys >> _CLASS_BITS)
        counts = np.zeros((len(CLASSES), len(cell_starts)))
        counts[keys & (2**_CLASS_BITS - 1), cell_idx] = sample_counts
        counts, (nodes, cells) = counts[class_codes], self._nodes_and_cells(
            keys[cell_starts]
        )
        # Treat the node total as a category shared by all rows, in its own column. It is never chosen as a split.
        columns = np.append(bins.column, len(bins.edges))[cells]
        is_category = np.append(bins.is_category, True)[cells]

        run_starts, run_ids = _find_runs(nodes * (len(bins.edges) + 1) + columns)
        totals = counts[:, cells == bins.n_cells]
        cumulative = np.cumsum(counts, axis=1)
        counts_above = (
            cumulative.take(
                (np.append(run_starts[1:], len(cells)) - 1)[run_ids], axis=1
            )
            - cumulative
        )
        right = np.where(is_category, counts, counts_above)
        left = totals.take(nodes, axis=1) - right

        def gini_score(class_counts: np.ndarray) -> np.ndarray:
            weighted = class_counts * weights
            return np.square(weighted).sum(axis=0) / np.maximum(
                weighted.sum(axis=0), _EPSILON
            )

        is_valid = (
            np.minimum(left.sum(axis=0), right.sum(axis=0)) >= self.min_leaf_rows
        ) & (depth < self.max_depth)
        gains = is_valid * (
            gini_score(left) + gini_score(right) - gini_score(totals)[nodes]
        )
        max_gain_idx = np.flatnonzero(
            gains == np.maximum.reduceat(gains, _find_run_starts(nodes))[nodes]
        )
        best = max_gain_idx[_find_run_starts(nodes[max_gain_idx])]
        is_split = gains[best] > _EPSILON * (totals * weights).sum(axis=0)
        splits = np.where(is_split, cells[best], LEAF).astype(np.int32)
        best = best[is_split]

        children = np.stack([left[:, best], right[:, best]], axis=2).reshape(
            len(class_codes), -1
        )
        is_open = (np.count_nonzero(children, axis=0) > 1) & (
            children.sum(axis=0) >= 2 * self.min_leaf_rows
        )
        is_open &= depth + 1 < self.max_depth
        votes = _normalize_weights(totals[:, ~is_split] * weights), _normalize_weights(
            children[:, ~is_open] * weights
        )
        return _TreeLevel(splits, is_open, *votes), np.bincount(
            bins.slot[cells[best]], gains[best], bins.width
        )
