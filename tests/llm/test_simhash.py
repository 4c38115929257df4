import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from stagescope.llm.components import connected_components
from stagescope.llm.queries import simhash_groups
from stagescope.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import values

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints), 2)
    return {
        (left, right)
        for left, right in pairs
        if ((left ^ right) & UINT64_MASK).bit_count() <= max_distance
    }


def reference_duplicate_groups(rows):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    roots = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_doc_ids.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_sample_groups_match_brute_force(spark, sample):
    expected = reference_duplicate_groups(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(sample)]
    )
    assert any(doc_id != group for doc_id, _, group in expected)
    assert values(simhash_groups(spark, sample)) == [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    ]


def test_assigns_groups_to_edge_case_rows(spark):
    actual = values(
        find_near_duplicate_groups(
            with_conflicting_columns(documents(spark, make_edge_case_documents()))
        )
    )
    actual_unsigned = [
        (doc_id, fingerprint & UINT64_MASK, group)
        for doc_id, fingerprint, group in actual
    ]
    assert Counter(actual_unsigned) == Counter(
        reference_duplicate_groups(make_edge_case_documents())
    )


@pytest.mark.parametrize(
    "distance, bucket_size", [(0, 256), (2, 256), (2, 4), (3, 16), (4, 256)]
)
def test_finds_all_hamming_pairs_with_skewed_buckets(spark, distance, bucket_size):
    rng = random.Random(distance)
    flippable_bits = [0, 1, 2, 3, 5, 9, 17, 31, 32, 40, 62, 63]
    fingerprints = {
        (
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 5)))
        )
        - (1 << 63)
        for centre in (0, UINT64_MASK, rng.getrandbits(64))
        for _ in range(150)
    }
    pairs_df = find_hamming_pairs(
        table(spark, "fingerprint long", zip(fingerprints)), distance, bucket_size
    )
    assert {
        tuple(sorted(pair)) for pair in values(pairs_df)
    } == find_pairs_within_distance(fingerprints, distance)


def test_finds_pairs_between_hot_bucket_and_adjacent_singleton(spark, as_if_huge):
    fingerprints = {0, *((1 << 40) | (1 << bit) for bit in range(32))}
    pairs_df = find_hamming_pairs(
        table(spark, "fingerprint long", zip(fingerprints)), bucket_size=20
    )
    assert {
        tuple(sorted(pair)) for pair in values(pairs_df)
    } == find_pairs_within_distance(fingerprints, 2)


def test_connected_components_span_blocks(spark):
    rng = random.Random(1)
    path = rng.sample(range(100, 200), 40)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(300, 340)],
        (1, 2),
        (2, 1),
        (5, 5),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table(spark, "one long, other long", edges), block_links=25
    )
    assert values(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_deduplication_keeps_one_row_per_group(spark, as_if_huge):
    original = generate_text(1, 3000)
    near_duplicate = f"{original.upper()} end"
    assert (
        reference_fingerprint(original) ^ reference_fingerprint(near_duplicate)
    ).bit_count() == 2
    duplicates = [make_document(doc_id, original) for doc_id in range(10, 50)]
    rows = [
        *make_edge_case_documents(),
        *duplicates,
        make_document(7, near_duplicate),
        make_document(None, original),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected_ids = [
        -5,
        7,
        1000,
        1003,
        1004,
        1005,
        1006,
        1007,
        1100,
        1102,
        1103,
        1103,
        None,
    ]
    assert values(deduplicated_df, "doc_id", "row_key", "place_in_group") == [
        (doc_id, "mine", "mine") for doc_id in expected_ids
    ]


def test_rejects_excessive_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_hamming_pairs(table(spark, "fingerprint long", []), 9)
