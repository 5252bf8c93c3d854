"""Bin feature vectors into small integer codes and cache them in row blocks for iterative tree training."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.learning.preparation import FEATURES_COLUMN
from redtag.llm.workers import Batches, map_batches

# Matches the default ``maxBins`` of MLlib's tree models.
MAX_BINS = 32
ROWS_PER_BLOCK = 150_000

# Blocks reach the JVM as bytes. A serialized storage level would compress them and decompress them on every pass.
DESERIALIZED_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_QUANTILES_PER_TASK = 128

# Split high-cardinality categorical features across columns so each code fits in a byte, as long as this saves space.
_CATEGORIES_PER_BYTE = 254
_MAX_BYTE_CATEGORIES = 20_000


def at(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather from the flattened ``values`` using ``take``, NumPy's fastest option. ``indices`` must be in bounds."""
    return values.take(indices, mode="clip")


def get_vector_entries() -> Column:
    """Extract the stored indices (slots) and values of each sparse or dense feature vector as a struct."""
    vector = F.unwrap_udt(FEATURES_COLUMN)
    slots = F.coalesce(
        vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    )
    return F.struct(slots.alias("slots"), vector["values"].alias("values")).alias(
        "entries"
    )


def _map_slots_to_columns(blocks: Sequence[int]) -> np.ndarray:
    n_numeric, *widths, n_terms = blocks
    return np.repeat(
        np.arange(n_numeric + len(widths) + n_terms),
        [1] * n_numeric + widths + [1] * n_terms,
    )


def to_value_columns(entries: pa.StructArray, blocks: Sequence[int]) -> np.ndarray:
    """Build a dense (column, row) matrix, collapsing each one-hot feature to a 1-based category index (0 if none)."""
    slots, values = (
        entries.field(name).flatten().to_numpy() for name in ("slots", "values")
    )
    rows = np.repeat(
        np.arange(len(entries)), entries.field("slots").value_lengths().to_numpy()
    )
    n_numeric, *widths, n_terms = blocks
    factors = np.concatenate(
        [
            np.ones(n_numeric),
            *(np.arange(1, width + 1) for width in widths),
            np.ones(n_terms),
        ]
    )
    columns = np.zeros((n_numeric + len(widths) + n_terms, len(entries)))
    # Dense vectors store zeros for inactive categories. Drop them so they do not overwrite the active category.
    slots, rows, values = (array[values != 0] for array in (slots, rows, values))
    columns[_map_slots_to_columns(blocks)[slots], rows] = values * factors[slots]
    return columns


class Bins:
    """Per-column bins for the feature layout in ``blocks``. A value's bin code is the number of ``edges`` below it.

    A *cell* is a global bin index across all columns. Each cell also identifies a split: rows go to the right
    child if their code is greater than the cell's code or, for categorical columns, equal to it.
    """

    def __init__(self, blocks: Sequence[int], edges: Sequence[Sequence[float]]):
        self.blocks = list(blocks)
        self.edges = list(map(np.asarray, edges))
        self.width = sum(blocks)
        n_codes = np.array([len(column_edges) + 1 for column_edges in edges])
        self.n_cells = int(n_codes.sum())
        self.first_cell = np.cumsum(n_codes) - n_codes
        self.code_type = np.min_scalar_type(n_codes.max())
        self.slot_column = _map_slots_to_columns(blocks)
        self.column = np.repeat(np.arange(len(edges)), n_codes)
        code = np.arange(self.n_cells) - self.first_cell[self.column]
        self.is_category = (self.column >= blocks[0]) & (
            self.column < len(edges) - blocks[-1]
        )
        self.slot = np.searchsorted(
            self.slot_column, self.column
        ) + self.is_category * np.maximum(code - 1, 0)
        # Append a sentinel slot with one sentinel cell. Missing-category cells do not belong to any slot.
        slot_cells = np.append(
            np.flatnonzero(~self.is_category | (code > 0)), self.n_cells
        )
        self.slot_n_cells = np.bincount(np.append(self.slot, self.width)[slot_cells])
        self.slot_first_cell = slot_cells[
            np.cumsum(self.slot_n_cells) - self.slot_n_cells
        ]
        self._lowest = np.where(self.is_category, code, code + 1).astype(self.code_type)
        self._span = np.where(
            self.is_category, 1, n_codes[self.column] - code - 1
        ).astype(self.code_type)

    @classmethod
    def fit(cls, features_df: DataFrame, blocks: Sequence[int]) -> "Bins":
        """Compute bin edges: midpoints for low-cardinality columns, otherwise quantiles merged across partitions."""
        n_numeric, *widths, n_terms = blocks
        if sum(widths) <= _MAX_BYTE_CATEGORIES:
            widths = [
                len(chunk)
                for width in widths
                for chunk in batched(range(width), _CATEGORIES_PER_BYTE)
            ]
        blocks = [n_numeric, *widths, n_terms]
        edges = {
            column: np.arange(width) + 0.5
            for column, width in enumerate(widths, n_numeric)
        }

        def summarize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            matrices = [
                to_value_columns(batch[0], blocks)
                for batch in batches
                if batch.num_rows
            ]
            for column, values in enumerate(
                np.sort(np.hstack(matrices)) if matrices else ()
            ):
                if column not in edges:
                    indices = (
                        (np.arange(_QUANTILES_PER_TASK) + 0.5)
                        * len(values)
                        / _QUANTILES_PER_TASK
                    ).astype(int)
                    summary = (
                        [column],
                        [np.unique(values)[: MAX_BINS + 1]],
                        [values[indices]],
                    )
                    yield pa.record_batch(
                        list(summary), ["place", "lowest", "quantiles"]
                    )

        def merge_summaries(summaries: pa.Table) -> pa.Table:
            lowest, quantiles = (
                np.concatenate(summaries[name].to_numpy())
                for name in ("lowest", "quantiles")
            )
            distinct = np.unique(lowest)
            column_edges = distinct[:-1] / 2 + distinct[1:] / 2
            if len(distinct) > MAX_BINS:
                column_edges = np.unique(
                    np.quantile(
                        quantiles, np.arange(1, MAX_BINS) / MAX_BINS, method="lower"
                    )
                )
                if len(column_edges) < MAX_BINS - 1 and distinct[0] < column_edges[0]:
                    column_edges = np.r_[
                        np.nextafter(column_edges[0], -np.inf), column_edges
                    ]
            return pa.table({"place": summaries["place"][:1], "edges": [column_edges]})

        schema = "place bigint, lowest array<double>, quantiles array<double>"
        summary_df = map_batches(
            features_df.select(get_vector_entries()), summarize_partition, schema
        )
        edge_rows = (
            summary_df.groupBy("place")
            .applyInArrow(merge_summaries, "place bigint, edges array<double>")
            .collect()
        )
        return cls(
            blocks,
            [
                column_edges
                for _, column_edges in sorted((edges | dict(edge_rows)).items())
            ],
        )

    def encode(self, entries: pa.StructArray) -> np.ndarray:
        """Encode vector entries as a (column, row) matrix of bin codes."""
        return np.array(
            list(
                map(np.searchsorted, self.edges, to_value_columns(entries, self.blocks))
            ),
            self.code_type,
        )

    def goes_right(self, codes: np.ndarray, split: int) -> np.ndarray:
        """Return a boolean mask of the rows routed to the right child by the given split cell."""
        column = codes[self.column[split]]
        lower_bound = self._lowest[split]
        return (
            column == lower_bound if self.is_category[split] else column >= lower_bound
        )

    def sides(
        self, codes: np.ndarray, splits: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that maps row and node indices to a right-child mask, given each node's split cell."""
        offsets = self.column[splits] * codes.shape[1]
        lower_bounds = self._lowest[splits]
        spans = self._span[splits]
        # Codes are unsigned, so any code below the lower bound wraps around to a large value and fails the check.
        return lambda rows, nodes: at(codes, at(offsets, nodes) + rows) - at(
            lower_bounds, nodes
        ) < at(spans, nodes)

    def sides_of_runs(
        self, codes: np.ndarray, rows: np.ndarray, splits: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return a right-child mask for rows in contiguous runs of the given ``sizes``, with one split cell per run."""
        flat_indices = (self.column[splits] * codes.shape[1]).repeat(sizes)
        flat_indices += rows
        return at(codes, flat_indices) - self._lowest[splits].repeat(
            sizes
        ) < self._span[splits].repeat(sizes)


class Block(NamedTuple):
    """A batch of training rows: a (column, row) matrix of bin codes, plus each row's id hash, fold and class."""

    codes: np.ndarray
    hashes: np.ndarray
    folds: np.ndarray
    classes: np.ndarray


def split_blocks(blocks: RDD, n_chunks: int) -> RDD:
    """Split each block into ``n_chunks`` chunks and repartition to one chunk per partition."""
    if n_chunks < 2:
        return blocks

    def split_partition(
        partition_id: int, partition: Iterable[Block]
    ) -> Iterator[tuple[int, Block]]:
        for block in partition:
            chunks = map(
                Block, *(np.array_split(values, n_chunks, axis=-1) for values in block)
            )
            yield from enumerate(chunks, partition_id * n_chunks)

    return (
        blocks.mapPartitionsWithIndex(split_partition)
        .partitionBy(blocks.getNumPartitions() * n_chunks, int)
        .values()
    )


class BinnedRows(NamedTuple):
    """A binned training set, stored as one ``Block`` per partition."""

    bins: Bins
    blocks: RDD

    @classmethod
    def of(
        cls, features_df: DataFrame, blocks: Sequence[int], n_rows: int
    ) -> "BinnedRows":
        """Bin and persist feature vectors. Requires ``encounter_id``, ``fold`` and class ``code`` columns."""
        bins = Bins.fit(features_df, blocks)
        n_blocks = max(2, ceil(n_rows / ROWS_PER_BLOCK))

        def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                partition_ids, entries, *metadata_columns = batch.columns
                chunk = Block(
                    bins.encode(entries),
                    *(column.to_numpy() for column in metadata_columns),
                )
                yield pa.record_batch(
                    [partition_ids[:1], [pickle.dumps(chunk)]], ["task", "piece"]
                )

        def concat_chunks(
            serialized_chunks: Iterable[tuple[int, bytes]],
        ) -> Iterator[Block]:
            if chunks := [pickle.loads(payload) for _, payload in serialized_chunks]:
                yield Block(*map(np.hstack, zip(*chunks)))

        byte_columns = (F.col(name).cast("tinyint") for name in ("fold", "code"))
        df = features_df.select(
            F.spark_partition_id(),
            get_vector_entries(),
            F.xxhash64("encounter_id"),
            *byte_columns,
        )
        chunks_rdd = map_batches(
            df, encode_batches, "task int, piece binary"
        ).rdd.partitionBy(n_blocks, int)
        return cls(
            bins,
            chunks_rdd.mapPartitions(concat_chunks).persist(DESERIALIZED_STORAGE_LEVEL),
        )
