"""Exact top-k inner product search, pruned using the means and standard deviations of vector segments.

Over a segment of n components, the squared distance between two vectors is at least
n * ((difference of means)^2 + (difference of standard deviations)^2); see Hwang, Han and Ahn, "A Fast Nearest
Neighbor Search Algorithm by Nonlinear Embedding" (2012). Since 2<q, x> = |q|^2 + |x|^2 - |q - x|^2, a lower
bound on the distance gives an upper bound on the score. Finer segments give tighter bounds, and only pairs
that are not pruned by any bound are scored exactly.

Edge cases: a row is dropped if its id, its vector or any component is null, or if its squared norm would
overflow a long. Shorter vectors are zero-padded. Ties are broken by the smaller id. Rows with the same id
are ranked separately as candidates, and share one ranking as queries. Empty input produces an empty
result. Extra columns are dropped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stagescope.llm.batches import expand_run_lengths
from stagescope.operators.ordered import top_per_group
from stagescope.sources.workspace import materialize_to_parquet

QUERY_BLOCK = 16_384
CANDIDATE_BLOCK = 32_768
# Segment lengths, from coarse to fine.
SEGMENT_LENGTHS = (16, 4, 2)

_QUERY_TILE, _CANDIDATE_TILE = 128, 2048
# If more than this fraction of a tile is unpruned, one matrix product is faster than gathering the pairs.
_DENSE_SHARE = 1 / 32
# Upper bounds are raised by this fraction of the squared norms, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_NO_SCORE = np.iinfo(np.int64).min
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is not finite or would overflow a long."""

    def quantize_component(component: Column) -> Column:
        scaled = scale * component.cast("double")
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` candidates, excluding its own id: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``. Each is partitioned into blocks of roughly the
    given row count, and a task searches one candidate block for one query block. Nothing is broadcast.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries.select("vec_id", "vector").distinct())
    candidates = _prepare_vectors(candidates)
    num_query_blocks = max(1, math.ceil(queries.count() / query_block))
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = max(
        math.ceil(cores / num_query_blocks),
        math.ceil(candidates.count() / candidate_block),
    )

    def group_by_cell(df: DataFrame, query_sql: str, candidate_sql: str) -> GroupedData:
        replicated = df.withColumn("across", F.explode(F.expr(query_sql))).withColumn(
            "down", F.explode(F.expr(candidate_sql))
        )
        keyed = replicated.selectExpr(
            "vec_id", "vector", f"across * {num_candidate_blocks} + down as cell"
        )
        return keyed.repartitionById(
            num_query_blocks * num_candidate_blocks, F.col("cell")
        ).groupBy("cell")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return search_block(query_table, candidate_table, k)

    def hashed_block_sql(num_blocks: int) -> str:
        return f"array(pmod(hash(row), {num_blocks}))"

    def all_blocks_sql(num_blocks: int) -> str:
        return f"sequence(0, {num_blocks - 1})"

    hits = (
        group_by_cell(
            queries,
            hashed_block_sql(num_query_blocks),
            all_blocks_sql(num_candidate_blocks),
        )
        .cogroup(
            group_by_cell(
                candidates,
                all_blocks_sql(num_query_blocks),
                hashed_block_sql(num_candidate_blocks),
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def search_block(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` hits in one candidate block for each query in a query block."""
    if not len(query_table) or not len(candidate_table):
        return _HITS_SCHEMA.empty_table()
    max_length = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (query_table, candidate_table)
    )
    width = SEGMENT_LENGTHS[0] * max(1, math.ceil(max_length / SEGMENT_LENGTHS[0]))
    queries, candidate_table = _Vectors.of(query_table, width), candidate_table.sort_by(
        "vec_id"
    )
    best_scores, best_ids = np.full((2, len(query_table), k), _NO_SCORE)
    for tile in _growing_tiles(len(candidate_table), k):
        candidates = _Vectors.of(candidate_table[tile], width)
        for start in range(0, len(query_table), _QUERY_TILE):
            rows = slice(start, start + _QUERY_TILE)
            # Candidates are sorted by ascending id, so a later one must strictly exceed the k-th score.
            query_idx, candidate_idx, scores = _find_pairs_above_threshold(
                queries.part(rows), candidates, best_scores[rows, -1]
            )
            _merge(
                best_scores[rows],
                best_ids[rows],
                query_idx,
                scores,
                candidates.ids[candidate_idx],
            )
    query_idx, rank = np.nonzero(best_scores != _NO_SCORE)
    return pa.table(
        [
            queries.ids[query_idx],
            best_ids[query_idx, rank],
            best_scores[query_idx, rank],
        ],
        schema=_HITS_SCHEMA,
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and add a row id, so that even identical rows are distributed across blocks."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & (squared_norm < 2.0**63 * (1 - _ROUNDING_TOLERANCE))
    )
    columns = (
        "bigint(vec_id)",
        "cast(vector as array<long>)",
        "monotonically_increasing_id() as row",
    )
    return materialize_to_parquet(valid_vectors.selectExpr(*columns))


@dataclass(frozen=True)
class _Vectors:
    """A batch of vectors with precomputed statistics for pruning.

    For each resolution, ``summaries`` holds every segment's mean and standard deviation, scaled by the square
    root of the segment length. A summary has the same norm as its vector, and two summaries are at most as far
    apart as their vectors. The inner product of two summaries is therefore an upper bound on the score.
    """

    ids: np.ndarray
    values: np.ndarray
    squared_norms: np.ndarray
    summaries: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, width: int) -> "_Vectors":
        vectors = table["vector"].combine_chunks()
        values = np.zeros((len(table), width), np.int64)
        values[expand_run_lengths(vectors.value_lengths().to_numpy())] = (
            vectors.flatten().to_numpy()
        )
        summaries = []
        for length in SEGMENT_LENGTHS:
            segments = values.reshape(len(table), -1, length)
            summaries.append(
                math.sqrt(length)
                * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            )
        return cls(
            table["vec_id"].to_numpy(),
            values,
            np.square(values, dtype=float).sum(axis=1),
            summaries,
        )

    def part(self, rows: slice) -> "_Vectors":
        return _Vectors(
            self.ids[rows],
            self.values[rows],
            self.squared_norms[rows],
            [s[rows] for s in self.summaries],
        )


def _growing_tiles(num_rows: int, k: int) -> Iterator[slice]:
    """Yield tiles that double in size, so that good pruning thresholds are known before many pairs are compared."""
    start = 0
    while start < num_rows:
        stop = start + min(max(start, 4 * k), _CANDIDATE_TILE)
        yield slice(start, stop)
        start = stop


def _find_pairs_above_threshold(
    queries: _Vectors, candidates: _Vectors, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query indices, candidate indices and scores of the pairs that exceed their query's threshold."""
    max_squared_norm = candidates.squared_norms.max()
    cutoffs = thresholds - _ROUNDING_TOLERANCE * (
        queries.squared_norms + max_squared_norm
    )
    unpruned = queries.ids[:, None] != candidates.ids
    for query_stats, candidate_stats in zip(queries.summaries, candidates.summaries):
        if np.count_nonzero(unpruned) > _DENSE_SHARE * unpruned.size:
            unpruned &= query_stats @ candidate_stats.T > cutoffs[:, None]
        else:
            query_idx, candidate_idx = np.nonzero(unpruned)
            unpruned[query_idx, candidate_idx] = (
                np.einsum(
                    "ij,ij->i", query_stats[query_idx], candidate_stats[candidate_idx]
                )
                > cutoffs[query_idx]
            )
    query_idx, candidate_idx = np.nonzero(unpruned)
    scores = np.empty(len(query_idx), np.int64)
    for start in range(0, len(query_idx), _CANDIDATE_TILE):
        chunk = slice(start, start + _CANDIDATE_TILE)
        scores[chunk] = np.einsum(
            "ij,ij->i",
            queries.values[query_idx[chunk]],
            candidates.values[candidate_idx[chunk]],
        )
    above_threshold = scores > thresholds[query_idx]
    return (
        query_idx[above_threshold],
        candidate_idx[above_threshold],
        scores[above_threshold],
    )


def _merge(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    query_idx: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge new hits into the top-k arrays in place. Each query's hits must be sorted by ascending id."""
    num_queries, k = best_scores.shape
    query_idx = np.concatenate([np.repeat(np.arange(num_queries), k), query_idx])
    scores = np.concatenate([best_scores.ravel(), scores])
    ids = np.concatenate([best_ids.ravel(), ids])
    order = np.lexsort((~scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    best_scores[:], best_ids[:] = scores[top_idx], ids[top_idx]
