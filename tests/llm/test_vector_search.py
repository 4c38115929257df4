import random
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from stagescope.llm import vector_search
from stagescope.llm.queries import nearest_embeddings
from stagescope.llm.vector_search import search_block, top_k_by_inner_product
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows, get_expected_rows, values

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_search(queries, candidates, k):
    hits = []
    for query_id, query in queries:
        scored = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return hits


def make_vector_table(rows):
    return pa.table(
        list(zip(*rows)),
        schema=pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())}),
    )


def test_sample_results_match_brute_force(spark, large_sample):
    assert_same_rows(
        nearest_embeddings(spark, large_sample),
        get_expected_rows(large_sample, "nearest_embeddings"),
    )


def test_top_k_across_blocks_with_ties_and_hot_vector(spark):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-2, 2) for _ in range(6)] if vec_id % 3 else [2] * 6)
        for vec_id in range(300)
    ]
    top_k_df = top_k_by_inner_product(
        table(spark, VECTOR_SCHEMA, rows[::7]),
        table(spark, VECTOR_SCHEMA, rows),
        5,
        15,
        70,
    )
    assert values(top_k_df) == reference_search(rows[::7], rows, 5)


@pytest.mark.parametrize("scale", [1, 10**6])
def test_search_prunes_most_smooth_vectors_and_stays_exact(monkeypatch, scale):
    random_walks = (
        np.random.default_rng(1).integers(-9, 10, (5000, 50)).cumsum(axis=1) * scale + 1
    )
    rows = list(enumerate(random_walks.tolist()))
    scored_counts = []
    original_einsum = np.einsum

    def einsum_spy(subscripts, left, right):
        scored_counts.append(len(left) if left.dtype == np.int64 else 0)
        return original_einsum(subscripts, left, right)

    monkeypatch.setattr(vector_search.np, "einsum", einsum_spy)
    actual = search_block(
        make_vector_table(rows[:10]), make_vector_table(rows), 3
    ).to_pylist()
    assert [tuple(hit.values()) for hit in actual] == [
        (hit[0], *hit[2:]) for hit in reference_search(rows[:10], rows, 3)
    ]
    assert 0 < sum(scored_counts) < 0.02 * 10 * len(rows)


def test_handles_edge_case_vectors(spark, tmp_path):
    rows = [
        *[(0, [1.0, -0.001])] * 2,
        *[(1, [0.5])] * 2,
        (2, []),
        (50, None),
        (100, [1.0, None]),
        (3, [float("nan"), 1.0]),
        (4, [float("-inf"), 1.0]),
        (5, [3e38, 1.0]),
        (None, [1.0, 1.0]),
        (6, [0.0, 1.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, "vec_id long, embedding array<float>", rows)
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(0, 1, 1, 32768), (0, 2, 1, 32768), (0, 3, 2, 0), (0, 4, 6, -256)]
    assert values(nearest_embeddings(spark, str(tmp_path))) == expected
