"""NumPy helpers for ragged arrays: variable-length lists stored contiguously in one flat array."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    if not isinstance(lengths, np.ndarray):
        lengths = np.fromiter(lengths, np.int64)
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each position in the flat array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def chunk_by_size(sizes: Iterable[int] | np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def as_lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class HashIndex:
    """The build side of a task-local join on uniformly distributed 64-bit hashes. Duplicate keys are allowed."""

    def __init__(self, hashes: np.ndarray):
        self._rows = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._rows]
        # Most probes miss, so a lookup table of hash prefixes rejects them without a binary search.
        prefix_bits = min(24, len(hashes).bit_length() + 6)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def join(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe-side and build-side indices of all matching pairs, in probe order."""
        candidates = np.flatnonzero(
            self._occupied[(probes >> self._shift).view(np.int64)]
        )
        starts, ends = (
            np.searchsorted(self._sorted, probes[candidates], side=side)
            for side in ("left", "right")
        )
        candidate_indices, positions = expand_ranges(starts, ends)
        return candidates[candidate_indices], self._rows[positions]
