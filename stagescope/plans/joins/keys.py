"""Analyze join key distributions to predict size and skew before running a join."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagescope.functions.numbers import safe_divide, vs_uniform
from stagescope.operators.joins import (
    HOT_KEY_SHARES,
    SALT_BUCKETS,
    find_hot_keys,
    estimate_join,
    estimate_shuffle,
    hash_partition,
    key_overlap,
)
from stagescope.operators.rules import DEFAULT_THRESHOLDS, Thresholds, has_record_skew
from stagescope.operators.sketches import (
    estimate_key_overlap,
    estimate_joined_rows,
    find_frequent_keys,
)
from stagescope.plans.joins.modes import read_join_tables
from stagescope.sources.sinks import write_table
from stagescope.sources.tables import read_table
from stagescope.sources.workspace import checkpoint, resolve_output_dir

log = logging.getLogger(__name__)


def join_key_profile(
    spark: SparkSession, data_dir: str, *, top: int = 100, shares: int = HOT_KEY_SHARES
) -> DataFrame:
    """Return the ``top`` most frequent join keys with their share of fact rows and their output row counts."""
    facts, dims = read_join_tables(spark, data_dir)
    non_null_count = facts.filter("join_key is not null").count()
    frequency_order = [F.desc("fact_rows"), "join_key"]
    # The unpartitioned window is applied after the limit, so it processes at most ``top`` rows.
    rank_window = Window.orderBy(*frequency_order)
    return (
        key_overlap(facts, dims, "join_key")
        .filter("join_key is not null and fact_rows > 0")
        .orderBy(*frequency_order)
        .limit(top)
        .select(
            "join_key",
            F.row_number().over(rank_window).alias("key_rank"),
            "fact_rows",
            (F.col("fact_rows") / non_null_count).alias("fact_share"),
            (F.sum("fact_rows").over(rank_window) / non_null_count).alias(
                "cumulative_share"
            ),
            "dim_rows",
            F.expr("fact_rows * dim_rows as joined_rows"),
            (F.col("fact_rows") * shares >= non_null_count).alias("is_hot"),
        )
    )


def join_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join's exact row count, unmatched fact rows and keys that cause fan-out."""
    return estimate_join(*read_join_tables(spark, data_dir), "join_key")


def shuffle_balance_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    partition_counts: Sequence[int] = (32, 200, 1000),
    buckets: int = SALT_BUCKETS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Predict the record skew that the join's event log would show, with and without salting its hot keys.

    Shows whether more partitions would help and whether there are enough salt buckets, without running the join.
    """
    facts, dims = read_join_tables(spark, data_dir)
    hot_keys = list(find_hot_keys(facts, "join_key"))
    records_share = safe_divide("largest_task_rows", "shuffled_rows")
    return (
        estimate_shuffle(
            facts, dims, "join_key", "fact_id", hot_keys, partition_counts, buckets
        )
        .withColumns(
            {
                "records_share": records_share,
                "records_vs_uniform": vs_uniform(records_share, "partitions"),
            }
        )
        .withColumn("uneven", has_record_skew(thresholds))
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find keys with at least ``share`` of the fact rows in a single pass, without counting every key."""
    return find_frequent_keys(
        read_table(spark, data_dir, "join_facts"), "join_key", share
    )


def approx_join_size(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.1
) -> DataFrame:
    """Use sketches to estimate each side's key cardinality, the key overlap and the join's row count."""
    facts, dims = read_join_tables(spark, data_dir)
    joined_rows = estimate_joined_rows(facts, dims, "join_key", tolerance)
    return estimate_key_overlap(facts, dims, "join_key").withColumn(
        "joined_rows", F.lit(joined_rows).cast("bigint")
    )


def copartition_join_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    partitions: int = 32,
) -> DataFrame:
    """Write ``facts`` and ``dims`` co-partitioned by join key, and return each key's partition and row counts.

    Matching partitions can then be joined one at a time. Also writes ``partition_sizes``, which compares
    each partition's row count with a uniform distribution.
    """
    if partitions < 1:
        raise ValueError(f"partitions must be at least 1, not {partitions}")
    output = resolve_output_dir(spark, output_dir, "copartition_join_tables")

    def write_partitioned(df: DataFrame, table_name: str) -> DataFrame:
        # Rebalancing coalesces small partitions into fewer files and splits a hot partition across several tasks.
        partitioned = df.withColumn(
            "partition_id", hash_partition("join_key", partitions)
        )
        return write_table(
            partitioned.hint("rebalance", "partition_id"),
            f"{output}/{table_name}",
            ["partition_id"],
        )

    facts, dims = read_join_tables(spark, data_dir)
    key_distribution = checkpoint(
        key_overlap(
            write_partitioned(facts, "facts"),
            write_partitioned(dims, "dims"),
            "join_key",
            "partition_id",
        )
    )

    partition_totals = key_distribution.groupBy("partition_id").agg(
        F.expr("count(*) as key_count"),
        F.expr("sum(fact_rows) as fact_rows"),
        F.expr("sum(dim_rows) as dim_rows"),
    )
    row_count = F.expr("fact_rows + dim_rows")
    avg_partition_rows = key_distribution.agg(F.sum(row_count) / partitions).first()[0]
    partition_sizes = write_table(
        spark.range(partitions, numPartitions=1)
        .selectExpr("int(id) as partition_id")
        .join(partition_totals, "partition_id", "left")
        .fillna(0)
        .withColumn("vs_uniform", safe_divide(row_count, F.lit(avg_partition_rows))),
        f"{output}/partition_sizes",
    )
    largest = partition_sizes.orderBy(F.desc("vs_uniform")).first()
    log.info(
        "partition %d is the largest, at %.2f times an even share",
        largest.partition_id,
        largest.vs_uniform,
    )
    return key_distribution
