"""Join a large, skewed fact table to a dimension table that is too large to broadcast."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagescope.operators.hot_groups import (
    with_scaled_input_splits,
    require_left_preserving,
    row_hash,
    unique_column_name,
)

SALT_BUCKETS = 16

# A key is hot when it accounts for at least 1 / HOT_KEY_SHARES of the rows with a non-null key.
HOT_KEY_SHARES = 32


def find_hot_keys(
    df: DataFrame, key: str, shares: int = HOT_KEY_SHARES
) -> dict[Any, int]:
    """Return the hot keys and their row counts, most frequent first. At most ``shares`` keys can be hot."""
    keys_df = df.select(F.col(key).alias("key")).filter("key is not null")
    row_count = keys_df.count()
    hot_keys_df = with_scaled_input_splits(
        keys_df.groupBy("key").count().filter(F.col("count") * shares >= row_count),
        row_count,
    )
    return dict(hot_keys_df.orderBy(F.desc("count"), "key").take(shares))


def is_hot(key: str, hot_keys: Sequence[Any]) -> Column:
    return F.coalesce(F.col(key).isin(list(hot_keys)), F.lit(False))


def salt_bucket(
    key: str, hot_keys: Sequence[Any], buckets: int, spread_by: Column
) -> Column:
    """Return a fact row's non-negative salt bucket: ``spread_by`` modulo ``buckets`` for hot keys, otherwise 0."""
    _check_buckets(buckets)
    return F.coalesce(
        F.when(is_hot(key, hot_keys), F.pmod(spread_by, F.lit(buckets))), F.lit(0)
    ).cast("int")


def replicate_hot_rows(
    dim_df: DataFrame,
    key: str,
    hot_keys: Sequence[Any],
    buckets: int = SALT_BUCKETS,
    salt_col: str = "salt",
) -> DataFrame:
    """Replicate hot-key rows once per salt bucket and assign salt 0 to all other rows, in a single scan."""
    _check_buckets(buckets)
    last_bucket = F.when(is_hot(key, hot_keys), buckets - 1).otherwise(0)
    return dim_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), last_bucket)))


def merge_join(
    fact_df: DataFrame, dim_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a sort-merge join. All rows for a key go to one task unless AQE splits the skewed partition."""
    return fact_df.join(dim_df.hint("merge"), key, how)


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    hot_keys: Sequence[Any],
    *,
    dimension_key: str | None = None,
    buckets: int = SALT_BUCKETS,
    spread_by: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join with each hot key salted across ``buckets`` tasks, returning the same rows as an unsalted join.

    A hot fact row's bucket is derived from the integer column ``spread_by``, or by default from a hash of
    the row, so it is deterministic across task retries.
    """
    require_left_preserving(how)
    dimension_key = dimension_key or key
    salt_col = unique_column_name("salt", fact_df, dim_df)
    salt_source = F.col(spread_by) if spread_by else row_hash(fact_df)
    # An outer join must preserve fact rows with a null key. They never match, so they can take any salt.
    bucket = F.when(F.isnull(key), F.hash(salt_source)).otherwise(
        salt_bucket(key, hot_keys, buckets, salt_source)
    )
    left_df = fact_df.withColumn(salt_col, bucket)
    right_df = replicate_hot_rows(
        dim_df, dimension_key, hot_keys, buckets, salt_col
    ).hint("merge")
    join_condition = (
        [key, salt_col]
        if key == dimension_key
        else [
            left_df[key] == right_df[dimension_key],
            left_df[salt_col] == right_df[salt_col],
        ]
    )
    return left_df.join(right_df, join_condition, how).drop(salt_col)


def hash_partition(key: str, num_partitions: int) -> Column:
    """Return the partition id assigned to a key when hash partitioning into ``num_partitions``."""
    return F.pmod(F.hash(key), F.lit(num_partitions))


def key_overlap(fact_df: DataFrame, dim_df: DataFrame, *keys: str) -> DataFrame:
    """Count ``fact_rows`` and ``dim_rows`` for every key in either table, including null, in a single shuffle."""
    tagged_keys_df = fact_df.selectExpr(*keys, "true as is_fact").union(
        dim_df.selectExpr(*keys, "false")
    )
    return tagged_keys_df.groupBy(*keys).agg(
        F.expr("count_if(is_fact) as fact_rows"),
        F.expr("count_if(not is_fact) as dim_rows"),
    )


def estimate_join(fact_df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    """Summarize an inner join's dropped rows, fan-out and output size in one row, without running the join."""
    has_key = f"{key} is not null"
    metrics = {
        "fact_rows": "sum(fact_rows)",
        "dim_rows": "sum(dim_rows)",
        "null_key_facts": f"sum(fact_rows) filter (where {key} is null)",
        "unmatched_facts": f"sum(fact_rows) filter (where {has_key} and dim_rows = 0)",
        "repeated_dim_keys": f"count_if({has_key} and dim_rows > 1)",
        "unused_dim_keys": f"count_if({has_key} and fact_rows = 0)",
        "joined_rows": f"sum(if({has_key}, fact_rows * dim_rows, 0))",
        "largest_key_rows": f"max(if({has_key}, fact_rows * dim_rows, 0))",
    }
    agg_exprs = [
        F.expr(f"coalesce({metric}, 0) as {name}") for name, metric in metrics.items()
    ]
    return key_overlap(fact_df, dim_df, key).agg(*agg_exprs)


def estimate_shuffle(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    spread_by: str,
    hot_keys: Sequence[Any],
    partition_counts: Sequence[int],
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Estimate the rows an inner join would shuffle in total and to its largest task, with and without salting.

    Returns one row per ``run_mode`` and number of ``partitions``. Only counts per key and bucket are shuffled.
    """
    salted_fact_df = fact_df.select(
        key, salt_bucket(key, hot_keys, buckets, F.col(spread_by)).alias("salt")
    )
    counts_df = key_overlap(
        salted_fact_df,
        replicate_hot_rows(dim_df.select(key), key, hot_keys, buckets),
        key,
        "salt",
    )
    partitioning_expr = f"""
        stack(2,
            'baseline', hash({key}), fact_rows + if(salt = 0, dim_rows, 0),
            'salted', hash({key}, salt), fact_rows + dim_rows
        ) as (run_mode, route, routed_rows)"""
    return (
        counts_df.filter(F.isnotnull(key))
        .selectExpr(partitioning_expr)
        .withColumn("partitions", F.explode(F.lit(sorted(set(partition_counts)))))
        .groupBy("run_mode", "partitions", F.pmod("route", "partitions"))
        .agg(F.expr("sum(routed_rows) as task_rows"))
        .groupBy("run_mode", "partitions")
        .agg(
            F.expr("sum(task_rows) as shuffled_rows"),
            F.expr("max(task_rows) as largest_task_rows"),
        )
    )


def _check_buckets(buckets: int) -> None:
    if buckets < 1:
        raise ValueError(f"buckets must be at least 1, not {buckets}")
