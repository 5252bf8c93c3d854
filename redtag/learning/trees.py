"""Decision trees over binned features, compressed and broadcast once to each executor."""

import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.learning.binning import Bins, at, get_vector_entries
from redtag.llm.workers import prepare_workers, run_with_read_ahead
from redtag.operators.frames import local_table
from redtag.sources.documents import read_json, write_json

LEAF = -1

# Chunk size at which the rows' bin codes fit in the CPU cache.
_ROWS_PER_STEP = 5000
# Up to this many nodes, evaluating each split on a whole column is faster than per-row traversal.
_SMALL_TREE_NODES = 127
# Each tree is decompressed once per this many Arrow batches.
_BATCHES_PER_TRAVERSAL = 10
_TREES_SCHEMA = "place int, splits binary, leaves binary"


class Tree(NamedTuple):
    """A compressed tree: each node's split index (or ``LEAF``) and the leaf outputs, both in breadth-first order."""

    splits: bytes
    leaves: bytes

    @classmethod
    def pack(cls, splits: Sequence[np.ndarray], leaves: Sequence[np.ndarray]) -> "Tree":
        """Concatenate and compress the per-level arrays."""
        arrays = np.concatenate(splits).astype("<i4"), np.concatenate(leaves).astype(
            "<f4"
        )
        return cls(*(zlib.compress(values.tobytes(), 1) for values in arrays))

    def unpack(self) -> tuple[np.ndarray, np.ndarray]:
        """Decompress into per-node splits and outputs. Outputs are only valid for leaf nodes."""
        splits = np.frombuffer(zlib.decompress(self.splits), "<i4").astype(np.intp)
        n_leaves = np.cumsum(splits == LEAF)
        leaves = np.frombuffer(zlib.decompress(self.leaves), "<f4").reshape(
            n_leaves[-1], -1
        )
        return splits, leaves.take(n_leaves - 1, axis=0)

    def outputs(self, bins: Bins, codes: np.ndarray) -> np.ndarray:
        """Return the leaf outputs for each sample in ``codes``."""
        splits, outputs = self.unpack()
        return outputs.take(find_leaf_indices(bins, codes, splits), axis=0)


def find_leaf_indices(bins: Bins, codes: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Traverse the tree defined by ``splits`` and return the leaf's node index for each sample in ``codes``."""
    if len(splits) <= _SMALL_TREE_NODES:
        leaf_indices = np.zeros(codes.shape[1], np.uint8)
        for rank, node in enumerate(np.flatnonzero(splits != LEAF).tolist()):
            child_offsets = bins.goes_right(codes, splits[node]).view(np.uint8) + (
                2 * rank + 1 - node
            )
            leaf_indices += child_offsets * (leaf_indices == node).view(np.uint8)
        return leaf_indices
    n_internal = np.cumsum(splits != LEAF)
    depth = 0
    n_nodes = 1
    while n_nodes < len(splits):
        depth = depth + 1
        n_nodes = 2 * n_internal[n_nodes - 1] + 1
    # Both child pointers of a leaf point to the leaf itself, so every row takes the same number of steps.
    children = np.where(
        splits == LEAF, np.arange(n_nodes), [2 * n_internal - 1, 2 * n_internal]
    ).T.copy()
    goes_right = bins.sides(codes, splits)
    leaf_indices = np.zeros(codes.shape[1], np.intp)
    for start in range(0, len(leaf_indices), _ROWS_PER_STEP):
        rows = np.arange(start, min(start + _ROWS_PER_STEP, len(leaf_indices)))
        nodes = np.zeros_like(rows)
        for _ in range(depth):
            nodes = at(children, nodes + nodes + goes_right(rows, nodes))
        leaf_indices[rows] = nodes
    return leaf_indices


def _sum_tree_outputs(
    shipped: Broadcast, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    bins, trees = shipped.value
    for batch_group in batched(batches, _BATCHES_PER_TRAVERSAL):
        codes = np.hstack(list(map(bins.encode, batch_group)))
        sums = trees[0].outputs(bins, codes).astype(float)
        for tree in trees[1:]:
            sums += tree.outputs(bins, codes)
        for batch_sums in np.split(sums, np.cumsum(list(map(len, batch_group)))[:-1]):
            yield pa.ListArray.from_arrays(
                np.arange(len(batch_sums) + 1) * sums.shape[1], batch_sums.ravel()
            )


class TreeEnsemble(Model):
    """An ensemble that sums its trees' outputs into ``rawPrediction``. Attribute names match MLlib's tree models."""

    def __init__(self, bins: Bins, trees: Sequence[Tree], importances: Sequence[float]):
        super().__init__()
        self.bins, self.trees = bins, trees
        self.getNumTrees = len(trees)
        self.featureImportances = Vectors.dense(importances)
        self._shipped: Broadcast | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        prepare_workers(spark)
        broadcast_model = self._shipped = self._shipped or spark.sparkContext.broadcast(
            (self.bins, self.trees)
        )

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return run_with_read_ahead(
                partial(_sum_tree_outputs, broadcast_model), batches
            )

        sums = F.arrow_udf(predict, "array<double>").asNondeterministic()(
            get_vector_entries()
        )
        return df.withColumn("rawPrediction", array_to_vector(sums))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees as Parquet and the metadata as JSON to a new directory."""
        rows = [(index, *tree) for index, tree in enumerate(self.trees)]
        local_table(spark, rows, _TREES_SCHEMA).write.parquet(f"{path}/trees")
        bins = {
            "blocks": self.bins.blocks,
            "edges": [edges.tolist() for edges in self.bins.edges],
        }
        write_json(
            spark,
            f"{path}/ensemble.json",
            {"bins": bins, "importances": self.featureImportances.tolist()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        """Load an ensemble written by ``save``."""
        metadata = read_json(spark, f"{path}/ensemble.json")
        rows = sorted(
            spark.read.schema(_TREES_SCHEMA).parquet(f"{path}/trees").toLocalIterator()
        )
        return cls(
            Bins(**metadata["bins"]),
            [Tree(*map(bytes, row[1:])) for row in rows],
            metadata["importances"],
        )
