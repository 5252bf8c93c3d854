"""Cluster 64-bit fingerprints by Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``k`` bits, some
segment starts a chain whose first ``l`` segments contain at most ``l * k / m`` differing bits, for every ``l``.

This gives two filters. First, such a chain has ``m - k`` identical segments in one of a few patterns, so
fingerprints only share a bucket if they match on all segments of a pattern. Second, a pair within a bucket is
pruned as soon as a chain prefix exceeds its distance threshold. The remaining pairs get the full Hamming check.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.llm.arrays import chunk_by_size, expand_ranges, run_offsets
from redtag.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    to_edge_batch,
    to_star_edges,
)
from redtag.llm.intermediates import checkpoint_compacted, build_lookup
from redtag.llm.workers import Batches, map_batches, rebatch_by_key
from redtag.operators.joins import Lookup

TILE_ROWS = 512

_CELL_COLUMNS = ("chain", "key", "low_tile", "high_tile")
_SAMPLES_PER_TILE = 16
_MATRIX_ROWS = 64
_ROWS_PER_CHUNK = 1 << 16
_PAIRS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class RingConfig:
    """Pigeonring search parameters.

    ``n_segments`` affects performance but not results: more segments produce more buckets with longer keys.
    """

    max_distance: int
    n_segments: int

    def __post_init__(self):
        if not 0 <= self.max_distance < self.n_segments <= 64:
            raise ValueError(
                "A ring needs more segments than differing bits, and at most 64."
            )

    def budget(self, length: int) -> int:
        """Return the Hamming distance threshold for a chain of ``length`` segments."""
        return length * self.max_distance // self.n_segments

    def _bits(self, start: int, offsets: range | tuple[int, ...]) -> int:
        boundaries = [
            64 * segment // self.n_segments for segment in range(self.n_segments + 1)
        ]
        segment_masks = [
            (1 << end) - (1 << first) for first, end in pairwise(boundaries)
        ]
        return sum(
            segment_masks[(start + offset) % self.n_segments] for offset in offsets
        )

    def _patterns(
        self, equal_segments: tuple[int, ...] = (), length: int = 0
    ) -> Iterator[tuple[int, ...]]:
        """Yield every placement of a chain's first ``m - k`` identical segments that its thresholds allow."""
        if len(equal_segments) == self.n_segments - self.max_distance:
            yield equal_segments
            return
        yield from self._patterns((*equal_segments, length), length + 1)
        if length + 1 - len(equal_segments) <= self.budget(length + 1):
            yield from self._patterns(equal_segments, length + 1)

    @cached_property
    def _chains(self) -> list[tuple[int, tuple[int, ...]]]:
        return [
            (start, pattern)
            for start in range(self.n_segments)
            for pattern in self._patterns()
        ]

    @cached_property
    def key_masks(self) -> np.ndarray:
        """The bucket key bitmask for each chain, i.e. each (start, pattern) pair."""
        return np.array([self._bits(*chain) for chain in self._chains], np.uint64)

    @cached_property
    def _prefix_masks(self) -> dict[int, np.ndarray]:
        """Per-chain prefix bitmasks keyed by length, using only the longest prefix for each threshold."""
        lengths = [
            length
            for length in range(2, self.n_segments)
            if self.budget(length) < self.budget(length + 1)
        ]
        return {
            n: np.array(
                [self._bits(start, range(n)) for start, _ in self._chains], np.uint64
            )
            for n in lengths
        }

    def viable(self, diff_bits: np.ndarray, chains: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs whose differing bits are within every prefix threshold of their chain."""
        indices = np.arange(len(diff_bits))
        for length, masks in self._prefix_masks.items():
            indices = indices[
                np.bitwise_count(diff_bits[indices] & masks[chains[indices]])
                <= self.budget(length)
            ]
        return indices

    def longest_chain_holds(
        self, left: np.ndarray, right: np.ndarray, chain: int
    ) -> np.ndarray:
        """Return a left-by-right mask of the pairs within the threshold on the chain's first ``m - 1`` segments."""
        length = self.n_segments - 1
        mask = np.uint64(self._bits(self._chains[chain][0], range(length)))
        return np.bitwise_count((left & mask)[:, None] ^ (right & mask)) <= self.budget(
            length
        )


def _find_run_ends(*columns: np.ndarray) -> np.ndarray:
    offsets = run_offsets(*columns)
    return np.repeat(offsets[1:], np.diff(offsets))


def _iter_candidate_pairs(
    rows: dict[str, np.ndarray], ring: RingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of candidate row index pairs, within a cell's single tile or across its two tiles.

    Rows must be sorted by cell and tile. Small cells are batched together. Each large cell is compared as a
    matrix, yielding only the pairs within the threshold of the longest chain.
    """
    cells = [rows[name] for name in _CELL_COLUMNS]
    fingerprints = rows["fingerprint"].view(np.uint64)
    has_one_tile = rows["low_tile"] == rows["high_tile"]
    next_rows = np.arange(1, len(fingerprints) + 1)
    right_starts = np.where(
        has_one_tile, next_rows, _find_run_ends(*cells, rows["tile"])
    )
    cell_ends = _find_run_ends(*cells)
    offsets = run_offsets(*cells)
    for start in offsets[:-1][np.diff(offsets) >= _MATRIX_ROWS].tolist():
        right_start = right_starts[start]
        end = cell_ends[start]
        left_values = fingerprints[start:end][right_starts[start:end] < end]
        left, right = np.nonzero(
            ring.longest_chain_holds(
                left_values, fingerprints[right_start:end], rows["chain"][start]
            )
        )
        in_order = start + left < right_start + right
        yield start + left[in_order], right_start + right[in_order]
        right_starts[start:end] = end
    for chunk in chunk_by_size(cell_ends - right_starts, _PAIRS_PER_CHUNK):
        left, right = expand_ranges(right_starts[chunk], cell_ends[chunk])
        yield chunk.start + left, right


def _build_cell_edges(table: pa.Table, ring: RingConfig) -> np.ndarray:
    """Find the near-duplicate pairs in each cell and reduce them to star edges with the same connectivity."""
    rows = {name: table[name].to_numpy() for name in table.column_names}
    fingerprints = rows["fingerprint"]
    edges = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for left, right in _iter_candidate_pairs(rows, ring):
        diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        candidates = ring.viable(diff_bits, rows["chain"][left])
        matches = candidates[
            np.bitwise_count(diff_bits[candidates]) <= ring.max_distance
        ]
        edges.append(
            np.stack([fingerprints[left[matches]], fingerprints[right[matches]]])
        )
        if (n_pending := n_pending + len(matches)) > _PAIRS_PER_CHUNK:
            edges = [to_star_edges(np.hstack(edges))]
            n_pending = 0
    return to_star_edges(np.hstack(edges))


def _key(ring: RingConfig) -> Column:
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in ring.key_masks.view(np.int64).tolist())
    )
    return F.col("fingerprint").bitwiseAND(masks[F.col("chain")])


def _assign_buckets(fingerprints: DataFrame, ring: RingConfig) -> DataFrame:
    chains = F.explode(F.sequence(F.lit(0), F.lit(len(ring.key_masks) - 1)))
    return fingerprints.withColumn("chain", chains).withColumn(
        "bucket", F.xxhash64("chain", _key(ring))
    )


def _find_skewed_buckets(
    fingerprints: DataFrame, ring: RingConfig, tile_rows: int
) -> Lookup:
    """Return a lookup of ``n_tiles`` for buckets that need more than one tile.

    Bucket sizes are estimated from a sample, which is safe because the tile count does not affect the result.
    """
    downsample_factor = max(1, tile_rows // _SAMPLES_PER_TILE)
    sample = fingerprints.filter(
        F.pmod(F.hash("fingerprint"), F.lit(downsample_factor)) == 0
    )
    sizes = (
        _assign_buckets(sample, ring)
        .groupBy("bucket")
        .agg(F.ceil(F.count("*") * downsample_factor / tile_rows).alias("n_tiles"))
    )
    return build_lookup(sizes.filter("n_tiles > 1"))


def _find_edges(tiled: DataFrame, ring: RingConfig) -> DataFrame:
    """Find near-duplicate edges by comparing each row's ``tile`` with its ``other_tile`` in the same bucket.

    Candidate pairs stay local to each task, which emits at most one edge per input row.
    """
    # Recompute these columns after the shuffle, because including them would double the shuffle size.
    cell_exprs = [
        F.col("chain"),
        _key(ring),
        F.least("tile", "other_tile"),
        F.greatest("tile", "other_tile"),
    ]
    partitioned = tiled.select(
        "fingerprint", "chain", "tile", "other_tile"
    ).repartition(F.xxhash64(*cell_exprs))
    cells = partitioned.withColumns(
        dict(zip(_CELL_COLUMNS, cell_exprs), cell_hash=F.xxhash64(*cell_exprs))
    ).drop("other_tile")

    def process_partition(batches: Batches) -> Batches:
        for rows in rebatch_by_key(batches, "cell_hash", _ROWS_PER_CHUNK):
            yield to_edge_batch(_build_cell_edges(rows, ring))

    return map_batches(
        cells.sortWithinPartitions("cell_hash", *_CELL_COLUMNS, "tile"),
        process_partition,
        EDGE_SCHEMA,
    )


def _retile_buckets(members: DataFrame, tile_rows: int) -> DataFrame:
    """Reassign tiles so that every pair in a bucket is compared unless both rows are in its largest component."""
    sizes = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count, root)).root AS largest"),
            F.expr(f"ceil(max(count) / {tile_rows}) AS n_core_tiles"),
            F.expr(f"ceil((sum(count) - max(count)) / {tile_rows}) AS n_stray_tiles"),
        )
    )
    hash_expr = "xxhash64(fingerprint)"
    is_core = "root = largest"
    return (
        build_lookup(sizes.filter("n_stray_tiles > 0"))
        .attach_to(members, ["bucket"], "inner")
        .selectExpr(
            "fingerprint",
            "chain",
            f"if({is_core}, n_stray_tiles + pmod({hash_expr}, n_core_tiles), pmod({hash_expr}, n_stray_tiles)) AS tile",
            f"explode(sequence(0, n_stray_tiles + if({is_core}, 0, n_core_tiles) - 1)) AS other_tile",
        )
    )


def find_near_duplicate_components(
    fingerprints: DataFrame, ring: RingConfig, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the ``connected_components`` of all fingerprint pairs within ``ring.max_distance``.

    The input must be a materialized table of distinct ``fingerprint`` values.

    Skewed buckets, e.g. from many near-duplicates, are split into tiles of about ``tile_rows`` rows. The first
    pass compares rows only within their tile, which takes linear time and connects most of a large cluster.
    The second compares rows outside a skewed bucket's largest component with all other rows in that bucket.
    Any pair that is skipped is already in the same component.
    """
    skewed_buckets = _find_skewed_buckets(fingerprints, ring, tile_rows)
    tile = F.pmod(F.xxhash64("fingerprint", "chain"), F.coalesce("n_tiles", F.lit(1)))
    bucketed = skewed_buckets.attach_to(_assign_buckets(fingerprints, ring), ["bucket"])
    roots = connected_components(
        _find_edges(bucketed.withColumns({"tile": tile, "other_tile": tile}), ring)
    )
    if skewed_buckets.table.isEmpty():
        return roots
    with_roots = fingerprints.join(roots, F.col("fingerprint") == F.col("node"), "left")
    with_roots = with_roots.select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )
    members = checkpoint_compacted(
        skewed_buckets.attach_to(_assign_buckets(with_roots, ring), ["bucket"], "inner")
    )
    return connected_components(
        roots.union(_find_edges(_retile_buckets(members, tile_rows), ring))
    )
