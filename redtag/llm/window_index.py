"""The build side of a prefix-filtered set similarity join between benchmark windows and documents.

A window is represented as a set of (shingle, offset) pairs. A passage that contains ``k`` of a window's ``n``
shingles must contain at least two of any ``n - k + 2`` of them, so only the ``n - k + 2`` rarest are indexed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from redtag.llm.arrays import (
    HashIndex,
    chunk_by_size,
    expand_ranges,
    lengths_to_offsets,
    find_parent_indices,
    run_offsets,
)
from redtag.llm.words import TokenizedTexts

_PROBE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class OverlapConfig:
    """Matching criteria for detecting benchmark text in documents.

    Each item is split into sliding windows of ``window_words`` words; a shorter item is a single window. A window
    matches a passage of the same length that has at least the ``containment`` fraction of its shingles at the same
    offsets. A containment of 1 requires an exact word match; lower values allow word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0


class _Windows:
    """Distinct windows of a single length, as rows of token IDs, mapped to the items that contain them."""

    def __init__(
        self,
        words: TokenizedTexts,
        numbers: np.ndarray,
        starts: np.ndarray,
        length: int,
        config: OverlapConfig,
    ):
        self.length = length
        self.width = min(length, config.shingle_words)
        self._n_shingles = length - self.width + 1
        self._needed = max(1, math.ceil(config.containment * self._n_shingles - 1e-9))
        self._prefix_length = min(self._n_shingles, self._n_shingles - self._needed + 2)

        window_tokens = sliding_window_view(numbers, length)[starts]
        _, first_indices, window_ids = np.unique(
            window_tokens, axis=0, return_index=True, return_inverse=True
        )
        self._numbers = numbers
        self._starts = starts[first_indices]
        self._items = find_parent_indices(words.offsets, starts)[
            np.argsort(window_ids, kind="stable")
        ].astype(np.int32)
        self._item_offsets = lengths_to_offsets(np.bincount(window_ids))
        self._prefix_offsets = np.empty(0, np.int32)
        self._prefixes = HashIndex(np.empty(0, np.uint64))

    def index_prefixes(self, shingles: np.ndarray, rarity_ranks: np.ndarray) -> None:
        """Index each window's rarest shingles, given the shingle hash and rarity rank at each word position."""
        window_ranks = sliding_window_view(rarity_ranks, self._n_shingles)[self._starts]
        offsets = np.argsort(window_ranks, axis=1, kind="stable")[
            :, : self._prefix_length
        ]
        self._prefix_offsets = offsets.ravel().astype(np.int32)
        self._prefixes = HashIndex(shingles[self._starts[:, None] + offsets].ravel())

    def candidates(
        self, words: TokenizedTexts, shingles: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (passage starts, window IDs) that pass the prefix, length and positional filters."""
        for batch_start in range(0, len(shingles), _PROBE_BATCH_SIZE):
            positions, entries = self._prefixes.join(
                shingles[
                    batch_start : batch_start + _PROBE_BATCH_SIZE + self._n_shingles
                ]
            )
            text_indices = find_parent_indices(words.offsets, batch_start + positions)
            starts = batch_start + positions - self._prefix_offsets[entries]
            # The shingle's offset determines where the window starts, and the whole window must fit within the text.
            in_bounds = (starts >= words.offsets[text_indices]) & (
                starts + self.length <= words.offsets[text_indices + 1]
            )
            in_bounds &= (starts >= batch_start) & (
                starts < batch_start + _PROBE_BATCH_SIZE
            )
            pair_keys = (
                starts[in_bounds] * len(self._starts)
                + entries[in_bounds] // self._prefix_length
            )
            pair_keys, match_counts = np.unique(pair_keys, return_counts=True)
            # Upper bound on the overlap: assume every shingle outside the prefix also matches.
            is_candidate = (
                match_counts + self._n_shingles - self._prefix_length >= self._needed
            )
            if is_candidate.any():
                yield np.divmod(pair_keys[is_candidate], len(self._starts))

    def contained(self, window_ids: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """Return whether each passage (a row of token IDs) meets the containment threshold for its window."""
        token_matches = (
            passages
            == sliding_window_view(self._numbers, self.length)[self._starts[window_ids]]
        )
        return (
            sliding_window_view(token_matches, self.width, axis=1)
            .all(axis=2)
            .sum(axis=1)
            >= self._needed
        )

    def items(self, window_ids: np.ndarray) -> set[int]:
        """Return the indices of the items that contain any of the given windows."""
        starts = self._item_offsets[window_ids]
        ends = self._item_offsets[window_ids + 1]
        item_indices = set()
        for chunk in chunk_by_size(ends - starts, _PROBE_BATCH_SIZE):
            item_indices.update(
                self._items[expand_ranges(starts[chunk], ends[chunk])[1]].tolist()
            )
        return item_indices


class WindowIndex:
    """An index of benchmark item windows. Searches return no matches until ``order_by_rarity`` has been called."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], config: OverlapConfig
    ):
        words = TokenizedTexts(texts)
        self._item_ids = item_ids
        self._texts = texts
        self._vocabulary: dict[bytes, int] = {}
        tokens = words.spelled(slice(None))
        token_ids = np.array(
            [
                self._vocabulary.setdefault(word, len(self._vocabulary))
                for word in tokens
            ],
            np.int32,
        )
        lengths = np.minimum(np.diff(words.offsets), config.window_words)
        self._by_length = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            _, starts = expand_ranges(
                words.offsets[:-1][lengths == length],
                words.offsets[1:][lengths == length] - length + 1,
            )
            self._by_length.append(_Windows(words, token_ids, starts, length, config))
        self.widths = {windows.width for windows in self._by_length}

    def shingles(self) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of all items."""
        return np.unique(
            np.concatenate(
                [
                    np.empty(0, np.uint64),
                    *map(TokenizedTexts(self._texts).shingles, self.widths),
                ]
            )
        )

    def order_by_rarity(self, corpus_counts: np.ndarray) -> None:
        """Build the prefix indexes, given the corpus frequency of each hash in ``shingles()``.

        Ties are broken in favour of shingles shared by fewer windows.
        """
        words = TokenizedTexts(self._texts)
        unique_shingles = self.shingles()
        for windows in self._by_length:
            shingles = words.shingles(windows.width)
            shingle_indices = np.searchsorted(unique_shingles, shingles)
            order = np.lexsort(
                [
                    np.bincount(shingle_indices, minlength=len(unique_shingles)),
                    corpus_counts,
                ]
            )
            windows.index_prefixes(
                shingles, np.argsort(order).astype(np.int32)[shingle_indices]
            )

    def _numbered(self, words: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
        """Look up the benchmark token IDs of the words at ``positions``; out-of-vocabulary words map to -1."""
        unique_positions, inverse = np.unique(positions, return_inverse=True)
        return np.array(
            [
                self._vocabulary.get(word, -1)
                for word in words.spelled(unique_positions)
            ],
            np.int32,
        )[inverse]

    def search(
        self, texts: list[bytes]
    ) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
        """Return the word count, matched word spans and matched item IDs for each text."""
        words = TokenizedTexts(texts)
        items_by_text = [set() for _ in texts]
        shingles = {width: words.shingles(width) for width in self.widths}
        is_hit = np.zeros(len(words), bool)
        for group in self._by_length:
            for starts, window_ids in group.candidates(words, shingles[group.width]):
                positions = starts[:, None] + np.arange(group.length)
                is_match = group.contained(window_ids, self._numbered(words, positions))
                is_hit[positions[is_match]] = True
                text_indices = find_parent_indices(words.offsets, starts[is_match])
                window_ids = window_ids[is_match]
                boundaries = run_offsets(text_indices)
                for start, end in zip(boundaries, boundaries[1:]):
                    items_by_text[text_indices[start]] |= group.items(
                        np.unique(window_ids[start:end])
                    )
        item_ids = [
            sorted({self._item_ids[item] for item in matched_items} - {None})
            for matched_items in items_by_text
        ]
        return list(
            zip(
                np.diff(words.offsets).tolist(),
                _runs_by_text(is_hit, words.offsets),
                item_ids,
            )
        )


def _runs_by_text(mask: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int]]]:
    positions = np.flatnonzero(mask)
    text_indices = find_parent_indices(offsets, positions)
    boundaries = run_offsets(text_indices, positions - np.arange(len(positions)))
    local_positions = (positions - offsets[text_indices]).tolist()
    runs = [[] for _ in offsets[1:]]
    for start, end in zip(boundaries, boundaries[1:]):
        runs[text_indices[start]].append(
            (local_positions[start], local_positions[end - 1] + 1)
        )
    return runs
