import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from stagescope.llm.bins import best_fit_decreasing, pack_bins
from stagescope.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from stagescope.llm.queries import BYTE_VOCABULARY, packed_pieces
from stagescope.llm.rows import stored_order
from stagescope.llm.tokenizer import resolve_tokenizer_path
from stagescope.sources.workspace import materialize_to_parquet
from tests.llm.support import (
    make_document,
    documents,
    token_ids_to_bytes,
    make_edge_case_documents,
    reference_token_ids,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, values


def reference_chunks(doc_id, text, capacity):
    token_ids = [*reference_token_ids(BYTE_VOCABULARY, text), 0]
    boundaries = [
        0,
        *range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity),
    ]
    spans = enumerate(zip(boundaries, boundaries[1:]))
    return [
        (doc_id, index, start, end - start, token_ids_to_bytes(token_ids[start:end]))
        for index, (start, end) in spans
    ]


def check_contiguous_and_get_fills(chunks):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    return list(sequence_lengths.values())


def test_sample_packing_is_lossless_and_near_optimal(spark, sample):
    actual = collect_rows(packed_pieces(spark, sample))
    expected = [
        chunk
        for row in read_sample_rows(sample)
        for chunk in reference_chunks(row["doc_id"], row["text"], 2048)
    ]
    assert sorted(tuple(row.values())[:5] for row in actual) == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    ]
    sequence_lengths = check_contiguous_and_get_fills(actual)
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= 2 + sum(sequence_lengths) / 2048
    )


def test_sharded_packing_preserves_token_ids_of_edge_case_rows(spark):
    rows = [
        *make_edge_case_documents(),
        make_document(1, " a" * 255),
        make_document(2, " a" * 256),
    ]
    chunks_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        0,
        256,
    )
    packed_df = materialize_to_parquet(pack_pieces(chunks_df, 256, shard_pieces=200))
    actual = collect_rows(packed_df)
    expected = [chunk for row in rows for chunk in reference_chunks(*row[:2], 256)]
    assert Counter(
        values(packed_df, "doc_id", "piece", "start", "length", "ids")
    ) == Counter(expected)
    assert {row["a.b"] for row in actual} == {"mine"}
    assert max(check_contiguous_and_get_fills(actual)) == 256
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in actual
    )


@pytest.mark.parametrize("rows_per_file", [100, 30])
def test_sequences_preserve_table_write_order(spark, output, rows_per_file):
    # Make later files larger so scan order differs from write order: Spark reads the largest files first.
    ordered_df = spark.range(0, 600, 1, 6).selectExpr(
        "-id as doc_id", "0 as piece", "6L as length", "repeat(id, id) as x"
    )
    ordered_df.write.option("maxRecordsPerFile", rows_per_file).parquet(output)
    for chunks_df in (spark.read.parquet(output), ordered_df):
        packed_df = pack_pieces(
            chunks_df.withColumn("place", stored_order(chunks_df)),
            10,
            shard_pieces=70,
            order=["place"],
        )
        assert [
            doc_id for _, doc_id in values(packed_df, "sequence_id", "doc_id")
        ] == list(range(0, -600, -1))


def test_chunks_with_equal_sort_keys_are_distributed_across_shards(spark):
    chunks_df = spark.range(1200).selectExpr(
        "7L as doc_id", "0 as piece", "5L as length", "int(id >= 1000) as row"
    )
    packed_df = pack_pieces(chunks_df, 10, shard_pieces=100, order=["row"])
    assignments = values(packed_df, "sequence_id", "row")
    assert [sort_key for _, sort_key in assignments] == [0] * 1000 + [1] * 200
    assert (
        max(Counter(sequence_id >> 32 for sequence_id, _ in assignments).values()) < 200
    )


def test_swaps_use_fewer_bins_than_best_fit_decreasing():
    sizes = [4, 4, 3, 3, 3, 3]
    assert len(best_fit_decreasing(sizes, 10)) == 3
    assert [
        sorted(sizes[index] for index in indices) for indices in pack_bins(sizes, 10)
    ] == [[3, 3, 4]] * 2


@pytest.mark.parametrize("seed", range(20))
def test_bin_packing_reaches_lower_bound_or_local_optimum(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1 + seed, 60) for _ in range(80)]
    bins = pack_bins(sizes, 100)
    sizes_by_bin = [[sizes[index] for index in indices] for indices in bins]
    assert (
        sorted(sum(bins, [])) == list(range(80)) and max(map(sum, sizes_by_bin)) <= 100
    )

    def get_subset_sums(item_sizes):
        return {
            sum(subset)
            for count in range(3)
            for subset in combinations(item_sizes, count)
        }

    assert len(bins) == -(-sum(sizes) // 100) or not any(
        max(sum(target_bin), sum(source_bin))
        < sum(target_bin) + added_size - removed_size
        <= 100
        for target_bin, source_bin in permutations(sizes_by_bin, 2)
        for added_size in get_subset_sums(source_bin)
        for removed_size in get_subset_sums(target_bin)
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            table(
                spark, "doc_id long, piece int, length long", [(1, 0, 10), (2, 0, 11)]
            ),
            10,
        )
