"""Distributed connected components for graphs that do not fit on one machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagescope.llm.batches import Batches
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.sources.workspace import checkpoint

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each non-root ``node`` of a two-column integer edge list to ``root``, the smallest node in its component.

    Edges point from the larger node to the smaller. Each iteration contracts partitions of about
    ``block_links`` edges into star graphs and then applies pointer jumping, so a chain of n nodes takes
    O(log n) iterations. Edges are partitioned by *source* node to avoid skew: a node's out-degree never
    exceeds the larger of its initial out-degree and the partition count, and the incoming edges of a root
    with a high in-degree are spread across all partitions.
    """
    src_col, dst_col = edges.columns
    edges = checkpoint(
        edges.select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
    )
    partitions = max(1, math.ceil(edges.count() / block_links))
    while True:
        stars = checkpoint(
            edges.repartition(partitions, "node").mapInArrow(
                _contract_edges, "node long, root long"
            )
        )
        root_updates = checkpoint(
            stars.union(stars.selectExpr("root", "null"))
            .groupBy("node")
            .agg(
                F.min("root").alias("onward"),
                F.expr("min(root) < max(root) or count(root) < count(*) as open"),
            )
            .filter("open and onward is not null")
            .selectExpr("node as root", "onward")
        )
        if root_updates.isEmpty():
            return checkpoint(stars.distinct())
        edges = skew_safe_join(stars, root_updates, ["root"], "left").selectExpr(
            "node", "coalesce(onward, root) as root"
        )


def _contract_edges(batches: Batches) -> Batches:
    """Replace a partition's edges with one edge from each non-root node to the smallest node in its local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root_mask = parent != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[non_root_mask], "root": nodes[parent[non_root_mask]]}
    )
