"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).

Edge cases: a null or blank text has fingerprint zero and is matched like any other. Texts are never
truncated. Duplicate rows and rows with a duplicate or null ``doc_id`` each get a result based on their own
text. Empty input produces an empty result, and extra columns are not modified.
"""

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stagescope.llm.batches import make_arrow_udf
from stagescope.llm.components import connected_components
from stagescope.llm.rows import content_hash, fetch_rows_by_key
from stagescope.operators.hot_groups import skew_safe_join, unique_column_name
from stagescope.sources.workspace import checkpoint, materialize_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BUCKET_SIZE = 256

# Above this distance, the Hamming balls of a 32-bit segment become expensive to enumerate.
_LARGEST_DISTANCE = 5
_BUCKET = ["free_at", "bucket"]
_VOTES_PER_SUM = np.iinfo(np.uint16).max


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the 64-bit SimHash of a text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are word n-grams,
    ASCII-lowercased and joined by spaces. A text with fewer than ``shingle_words`` words is a single shingle.
    """
    return make_arrow_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def find_near_duplicate_groups(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints are connected when they differ in at most ``max_distance`` bits. ``component_id`` is the
    minimum ``doc_id`` in the connected component, and is null only if every ``doc_id`` in it is null.
    """
    members_df = _assign_duplicate_groups(documents_df, shingle_words, max_distance)
    min_ids_df = checkpoint(
        members_df.groupBy("group")
        .agg(F.min("doc_id").alias("smallest"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return skew_safe_join(
        members_df, min_ids_df.drop("size"), ["group"], "left"
    ).selectExpr("doc_id", "fingerprint", "coalesce(smallest, doc_id) as component_id")


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ``doc_id``, nulls last."""
    members_df = _assign_duplicate_groups(documents_df, shingle_words, max_distance)
    key_col = unique_column_name("row_key", documents_df)
    first_row_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))["row_key"]
    selected_keys_df = checkpoint(
        members_df.groupBy("group").agg(first_row_key.alias(key_col)).select(key_col)
    )
    keyed_df = documents_df.withColumn(key_col, content_hash("doc_id", "text"))
    return fetch_rows_by_key(
        keyed_df, selected_keys_df, key_col, members_df.select("row_key")
    ).drop(key_col)


def find_hamming_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return (``fingerprint``, ``neighbour``) pairs of distinct fingerprints within ``max_distance`` bits.

    Each half of a fingerprint is the key of one hash table. A matching pair is within half the Hamming distance
    in at least one half, so probing a small Hamming ball around each half finds every pair, some of them twice.

    A bucket with more than ``bucket_size`` entries is not scanned. Instead, its entries are recursively
    reindexed by the halves of the bits in which they can still differ. No lookup fetches more than
    ``bucket_size`` entries, and no pair is missed.
    """
    if not 0 <= max_distance <= _LARGEST_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {_LARGEST_DISTANCE}")
    if bucket_size < 2:
        raise ValueError("bucket_size must be at least 2")
    # A bucket key masks out `width` free bits starting at `free_at`. Initially all 64 bits are free.
    entries_df = fingerprints_df.selectExpr("fingerprint as neighbour", "0 as free_at")
    probes_df = fingerprints_df.selectExpr(
        "fingerprint", "fingerprint as target", "0 as free_at"
    )
    width, candidate_dfs = 64, []
    while True:
        width //= 2
        entries_df = entries_df.withColumn(
            "free_at", F.expr(f"explode(array(free_at, free_at + {width}))")
        )
        entries_df = entries_df.withColumn("bucket", _bucket_key("neighbour", width))
        probes_df = _expand_probes(probes_df, width, max_distance).withColumn(
            "bucket", _bucket_key("target", width)
        )
        oversized_buckets_df = checkpoint(
            entries_df.groupBy(*_BUCKET)
            .count()
            .filter(F.col("count") > bucket_size)
            .drop("count")
        )
        if oversized_buckets_df.isEmpty():
            break
        # All fingerprints in an oversized bucket probe the same few adjacent buckets, so the join is salted.
        small_bucket_entries_df = skew_safe_join(
            entries_df, oversized_buckets_df, _BUCKET, "left_anti"
        )
        candidate_dfs.append(
            skew_safe_join(probes_df, small_bucket_entries_df, _BUCKET, fits=False)
        )
        entries_df = checkpoint(
            skew_safe_join(entries_df, oversized_buckets_df, _BUCKET, "left_semi")
        )
        probes_df = checkpoint(
            skew_safe_join(probes_df, oversized_buckets_df, _BUCKET, "left_semi")
        )
    candidate_dfs.append(probes_df.join(entries_df.hint("merge"), _BUCKET))
    distance_filter = f"bit_count(fingerprint ^ neighbour) between 1 and {max_distance}"
    symmetry_filter = "target != fingerprint or neighbour < fingerprint"
    return (
        reduce(DataFrame.unionByName, candidate_dfs)
        .filter(distance_filter)
        .filter(symmetry_filter)
        .select("fingerprint", "neighbour")
    )


def _assign_duplicate_groups(
    documents_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``fingerprint`` and ``group``.

    Fingerprints are deduplicated before the search.
    """
    hashed_df = materialize_to_parquet(
        documents_df.select(
            "doc_id",
            content_hash("doc_id", "text").alias("row_key"),
            simhash_fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    edges_df = find_hamming_pairs(
        checkpoint(hashed_df.select("fingerprint").distinct()), max_distance
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    joined_df = skew_safe_join(hashed_df, components_df, ["fingerprint"], "left")
    return joined_df.withColumn("group", F.coalesce("root", "fingerprint")).drop("root")


def _bucket_key(column: str, width: int) -> Column:
    return F.expr(f"{column} & ~shiftleft({(1 << width) - 1}L, free_at)")


def _expand_probes(probes_df: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Expand each probe by fixing half of its free bits to every value that can still produce a match.

    With a remaining distance of d, either the low half differs in at most d // 2 bits or the high half in at
    most (d - 1) // 2. To avoid searching a pair in both directions, the first flip must lower the probe's value.
    """
    flip_literals = [
        f"({sum(1 << bit for bit in bit_positions)}L, {half * width}, {2 * num_flips + half})"
        for half in (0, 1)
        for num_flips in range((max_distance - half) // 2 + 1)
        for bit_positions in combinations(range(width), num_flips)
    ]
    return (
        probes_df.selectExpr(
            "*",
            f"inline(array({', '.join(flip_literals)})) as (flips, half_at, needed)",
        )
        .withColumn("flipped", F.expr("target ^ shiftleft(flips, free_at + half_at)"))
        .filter(f"bit_count(fingerprint ^ target) + needed <= {max_distance}")
        .filter("target != fingerprint or flipped <= fingerprint")
        .selectExpr(
            "fingerprint",
            "flipped as target",
            f"free_at + {width} - half_at as free_at",
        )
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(
        pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    ):
        if words := text.split():
            shingles = map(
                b" ".join,
                zip(
                    *[
                        words[offset:]
                        for offset in range(min(shingle_words, len(words)))
                    ]
                ),
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
            )
            bit_counts = np.zeros(64, np.int64)
            for start in range(0, len(hashes), _VOTES_PER_SUM):
                bits = np.unpackbits(
                    hashes[start : start + _VOTES_PER_SUM].view(np.uint8)
                )
                bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
            fingerprint_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view("<i8"))
