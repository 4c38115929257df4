"""Executor-side part of ``find_shortest_routes``: computes shortest routes for many graph blocks at once.

Edges are relaxed one topological level at a time, using a few array operations across all blocks in a batch.
The number of levels is the length of the batch's longest path, regardless of its number of nodes and logs.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Ship this module with the tasks, so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Origins are tracked in bitmaps of this many consecutive ids. Each id range (a lane) is propagated separately.
LANE_WIDTH = 8192
MAX_NODES_PER_BLOCK = 8192

ROUTE_SCHEMA = pa.schema(
    {
        "log_id": pa.string(),
        "node": pa.int64(),
        "lane": pa.int64(),
        "distance": pa.int64(),
        "origin": pa.int64(),
        "origin_bits": pa.binary(),
    }
)

# Limits memory use, since every edge being relaxed needs its own bitmap.
_EDGE_BATCH_SIZE = 16_384
_UNKNOWN_DISTANCE = np.iinfo(np.int64).max


def settle_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the shortest route to each node per lane, from start rows and edges sorted by ``log_id`` and ``block``.

    Rows with a non-null ``source`` are edges. All others are start rows and have the columns of ``ROUTE_SCHEMA``.
    """
    buffered = []
    for batch in filter(len, batches):
        blocks = _block_numbers(batch)
        # Buffer the last block, since it may continue in the next batch.
        if last_block_start := int(np.searchsorted(blocks, blocks[-1])):
            yield from _relax_block_edges(
                pa.concat_batches([*buffered, batch[:last_block_start]])
            )
            buffered = []
        buffered.append(batch[last_block_start:])
    if buffered:
        yield from _relax_block_edges(pa.concat_batches(buffered))


def _relax_block_edges(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    node, source, length, lane, distance, origin = (
        batch[name].fill_null(0).to_numpy()
        for name in ("node", "source", "length", "lane", "distance", "origin")
    )
    is_edge = batch["source"].is_valid().to_numpy(zero_copy_only=False)
    stride = 2 * MAX_NODES_PER_BLOCK
    endpoints = (
        _block_numbers(batch) * stride
        + np.stack([node, np.where(is_edge, source, node)]) % stride
    )
    _, first_row, node_idx = np.unique(
        endpoints.ravel(), return_index=True, return_inverse=True
    )
    dst, src = node_idx.reshape(2, -1)
    edges = np.flatnonzero(is_edge)
    edge_batches = [
        edges[edge_batch]
        for edge_batch in _topological_edge_batches(
            src[edges], dst[edges], len(first_row)
        )
    ]

    for lane_id in np.unique(lane[~is_edge]):
        start_rows = np.flatnonzero(~is_edge & (lane == lane_id))
        bits = _initial_origin_bits(
            origin[start_rows], batch["origin_bits"].take(start_rows)
        )
        routes = _BestRoutes(len(first_row), bits.shape[1])
        routes.offer(dst[start_rows], distance[start_rows], origin[start_rows], bits)
        for edge_batch in edge_batches:
            if len(edge_batch := edge_batch[routes.reached[src[edge_batch]]]):
                routes.follow(src[edge_batch], dst[edge_batch], length[edge_batch])
        reached = np.flatnonzero(routes.reached)
        key_columns = batch.select(["log_id", "node"]).take(first_row[reached]).columns
        route_columns = [
            np.full(len(reached), lane_id),
            routes.distance[reached],
            routes.origin[reached],
            _serialize_bitmaps(routes.bits[reached]),
        ]
        yield pa.record_batch([*key_columns, *route_columns], ROUTE_SCHEMA)


class _BestRoutes:
    """Tracks, per node index, the shortest route found so far and a bitmap of all origins that reach the node."""

    def __init__(self, num_nodes: int, words: int):
        self.reached = np.zeros(num_nodes, bool)
        self.distance, self.origin = np.full((2, num_nodes), _UNKNOWN_DISTANCE)
        self.bits = np.zeros((num_nodes, words), "<u8")

    def offer(
        self,
        nodes: np.ndarray,
        distance: np.ndarray,
        origin: np.ndarray,
        bits: np.ndarray,
    ) -> None:
        self.origin[nodes[distance < self.distance[nodes]]] = _UNKNOWN_DISTANCE
        np.minimum.at(self.distance, nodes, distance)
        is_shortest = distance == self.distance[nodes]
        np.minimum.at(self.origin, nodes[is_shortest], origin[is_shortest])
        np.bitwise_or.at(self.bits, nodes, bits)
        self.reached[nodes] = True

    def follow(self, src: np.ndarray, dst: np.ndarray, lengths: np.ndarray) -> None:
        src_distance = self.distance[src]
        new_distance = src_distance + lengths
        if ((new_distance < src_distance) != (lengths < 0)).any():
            raise OverflowError("the length of a route doesn't fit 64 bits")
        self.offer(dst, new_distance, self.origin[src], self.bits[src])


def _block_numbers(batch: pa.RecordBatch) -> np.ndarray:
    log_codes = batch["log_id"].dictionary_encode().indices.to_numpy()
    blocks = batch["block"].to_numpy()
    return np.append(0, np.cumsum((np.diff(log_codes) != 0) | (np.diff(blocks) != 0)))


def _topological_edge_batches(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> Iterator[np.ndarray]:
    """Yield batches of edge indices in topological order: a node's incoming edges all precede its outgoing edges."""
    edges_by_src = np.argsort(src)
    out_degree = np.bincount(src, minlength=num_nodes)
    end_offsets = np.cumsum(out_degree)
    in_degree = np.bincount(dst, minlength=num_nodes)
    frontier = np.flatnonzero(in_degree == 0)
    while num_edges := (counts := out_degree[frontier]).sum():
        level_edges = edges_by_src[
            np.repeat(end_offsets[frontier] - counts.cumsum(), counts)
            + np.arange(num_edges)
        ]
        for start in range(0, num_edges, _EDGE_BATCH_SIZE):
            yield level_edges[start : start + _EDGE_BATCH_SIZE]
        successors = dst[level_edges]
        np.subtract.at(in_degree, successors, 1)
        frontier = np.unique(successors[in_degree[successors] == 0])


def _initial_origin_bits(origins: np.ndarray, upstream_bitmaps: pa.Array) -> np.ndarray:
    """Return a row of 64-bit words per start row: its bitmap from earlier blocks, or else only its own origin bit."""
    word, bit = np.divmod(origins % LANE_WIDTH, 64)
    has_bitmap = upstream_bitmaps.is_valid().to_numpy(zero_copy_only=False)
    bits = np.zeros(
        (len(origins), LANE_WIDTH // 64 if has_bitmap.any() else word.max() + 1), "<u8"
    )
    bits[np.arange(len(origins)), word] = np.uint64(1) << bit.astype(np.uint64)
    if has_bitmap.any():
        # Spark pads all merged bitmaps to the same length.
        merged = np.frombuffer(
            b"".join(upstream_bitmaps.drop_null().to_pylist()), "<u8"
        ).reshape(has_bitmap.sum(), -1)
        bits[has_bitmap] = merged[:, : bits.shape[1]]
    return bits


def _serialize_bitmaps(bits: np.ndarray) -> pa.Array:
    """Serialize each row of 64-bit words to a binary value, trimming trailing zero words."""
    keep_mask = np.logical_or.accumulate(bits[:, ::-1] != 0, axis=1)[:, ::-1]
    offsets = np.append(0, np.cumsum(8 * keep_mask.sum(axis=1))).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bits),
        [None, pa.py_buffer(offsets), pa.py_buffer(bits[keep_mask])],
    )
