"""Distributed connected components, computed without collecting the graph to the driver.

Edges always point from a ``node`` to a smaller ``anchor``. Two steps alternate until each component is a star
around its smallest node: each task contracts its local edges, and every edge is redirected to its anchor's
anchor. These are the small-star and large-star steps of Kiveris et al. (2014), with a stronger small-star
step, so the number of iterations grows with the logarithm of a component's size rather than with its diameter.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.llm.intermediates import checkpoint_compacted
from redtag.llm.workers import Batches, map_batches, rebatch_by_key
from redtag.session import max_task_rows

EDGE_SCHEMA = "node long, anchor long"


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a graph to one edge from each non-root node to the smallest node in its component.

    Input and output are arrays of shape ``(2, n_edges)``.
    """
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def to_edge_batch(edges: np.ndarray) -> pa.RecordBatch:
    """Convert the output of ``to_star_edges`` to a record batch matching ``EDGE_SCHEMA``."""
    return pa.record_batch({"node": edges[0], "anchor": edges[1]})


def _contract_edges(edges: DataFrame) -> DataFrame:
    batch_size = max_task_rows(edges.sparkSession)

    def contract_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "node", batch_size):
            yield to_edge_batch(
                to_star_edges(
                    np.stack([batch["node"].to_numpy(), batch["anchor"].to_numpy()])
                )
            )

    # Deduplicate first to avoid skew: many tasks may emit the same edge, and all copies would go to one partition.
    return map_batches(
        edges.distinct().repartition("node").sortWithinPartitions("node"),
        contract_partition,
        EDGE_SCHEMA,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node in its component as ``root``.

    Only the anchor key can be heavily skewed. It is used as a join key only between checkpointed tables,
    where Spark can split skewed partitions.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("anchor"),
    )
    while True:
        edges = checkpoint_compacted(_contract_edges(edges))
        node_roots = checkpoint_compacted(
            edges.groupBy("node").agg(
                F.min("anchor").alias("root"), F.max("anchor").alias("rival")
            )
        )
        anchor_roots = node_roots.select(F.col("node").alias("anchor"), "root")
        if (
            node_roots.filter("root != rival").isEmpty()
            and edges.join(anchor_roots, "anchor").isEmpty()
        ):
            roots = node_roots.select(F.col("root").alias("node"), "root").distinct()
            return node_roots.select("node", "root").union(roots)
        edges = edges.join(anchor_roots, "anchor", "left").select(
            "node", F.coalesce("root", "anchor").alias("anchor")
        )
