"""Estimate join key statistics using sketches whose size is independent of key cardinality."""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# Partial sketches are first merged into this many groups, so no single task receives one from every split.
_MERGE_GROUPS = 64

# Retaining 2 ** 15 hashes gives distinct counts with a standard error of about 0.6 percent.
_THETA_LG_NOM_ENTRIES = 15


def find_frequent_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters in one pass: all keys with at least ``min_share`` of the rows with a non-null key.

    Keys below half of ``min_share`` are never returned. A frequent-items sketch with ``m`` counters has
    an error of at most ``3.5 / m`` of the row count, regardless of row order. The sketch is sized to keep
    that error within ``min_share / 8``, and the estimates are filtered at ``0.75 * min_share``.
    """
    counters = math.ceil(28 / min_share)
    partial_sketches = _group_for_merge(df.select(key).dropna()).agg(
        F.expr(f"approx_top_k_accumulate({key}, {counters}) as sketch"),
        F.expr("count(*) as keyed_rows"),
    )
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {counters}) as sketch"),
            F.expr("sum(keyed_rows) as keyed_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
            "keyed_rows",
        )
        .filter(F.col("count") >= F.col("keyed_rows") * (0.75 * min_share))
        .selectExpr(f"item as {key}", "count as estimated_rows", "keyed_rows")
    )


def estimate_key_overlap(
    facts: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    """Return one row of theta sketch distinct counts: ``fact_keys``, ``dim_keys`` and ``shared_keys``."""
    return (
        _group_for_merge(_union_join_keys(facts, dimension, join_key))
        .agg(
            F.theta_sketch_agg(
                F.expr("if(is_fact, key, null)"), _THETA_LG_NOM_ENTRIES
            ).alias("facts"),
            F.theta_sketch_agg(
                F.expr("if(is_fact, null, key)"), _THETA_LG_NOM_ENTRIES
            ).alias("dims"),
        )
        .agg(
            *[
                F.theta_union_agg(side, _THETA_LG_NOM_ENTRIES).alias(side)
                for side in ("facts", "dims")
            ]
        )
        .select(
            F.theta_sketch_estimate("facts").alias("fact_keys"),
            F.theta_sketch_estimate("dims").alias("dim_keys"),
            F.theta_sketch_estimate(F.theta_intersection("facts", "dims")).alias(
                "shared_keys"
            ),
        )
    )


def estimate_joined_rows(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    tolerance: float = 0.1,
    counters: int = 1 << 16,
) -> int:
    """Estimate the inner join's row count to within ``tolerance * max(join rows, fact rows / 10)``.

    Uses a count sketch per table: each key adds its row count, with a pseudo-random sign, to one of
    ``counters`` buckets. The inner product of the two sketches is an unbiased estimate (Cormode and
    Garofalakis, 2005). Frequent keys would dominate the error, so they get dedicated counters. The
    counters also bound the variance; if it is too high, the sketch is rebuilt with more counters.
    """
    frequent_keys = find_frequent_keys(facts, join_key, 0.001).union(
        find_frequent_keys(dimension, join_key, 0.001)
    )
    # Safe to collect: at most 2,000 keys per table can reach half of that share.
    is_frequent = F.col("key").isin([row[join_key] for row in frequent_keys.collect()])
    signed_keys = _union_join_keys(facts, dimension, join_key).withColumns(
        {
            "frequent_key": F.when(is_frequent, F.col("key")),
            "sign": F.expr("if(xxhash64(1, key) < 0, -1, 1)"),
        }
    )
    while True:
        sketch_stats = (
            signed_keys.groupBy(
                "frequent_key", F.expr(f"pmod(xxhash64(2, key), {counters}L)")
            )
            .agg(
                F.expr("double(sum(if(is_fact, sign, 0))) as facts"),
                F.expr("double(sum(if(is_fact, 0, sign))) as dims"),
                F.expr("count_if(is_fact) as fact_rows"),
            )
            .selectExpr(
                "sum(facts * dims) as estimate",
                "sum(facts * facts) filter (where frequent_key is null) as fact_moment",
                "sum(dims * dims) filter (where frequent_key is null) as dim_moment",
                "sum(fact_rows) as fact_rows",
            )
            .fillna(0)
            .first()
        )
        max_error = max(
            tolerance * sketch_stats.estimate,
            tolerance * sketch_stats.fact_rows / 10,
            1,
        )
        # Size the sketch so that six standard deviations fit within the maximum error.
        required_counters = math.ceil(
            2
            * sketch_stats.fact_moment
            * sketch_stats.dim_moment
            * (6 / max_error) ** 2
        )
        if counters >= min(required_counters, 1 << 62):
            return max(0, round(sketch_stats.estimate))
        counters = min(2 * required_counters, 1 << 62)


def _union_join_keys(
    facts: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    return (
        facts.selectExpr(f"{join_key} as key", "true as is_fact")
        .union(dimension.selectExpr(join_key, "false"))
        .dropna()
    )


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "merge_group"
    )
