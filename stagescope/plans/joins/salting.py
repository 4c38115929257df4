"""Join salting with automatic hot key detection."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.model import JOIN_RESULT_COLUMNS
from stagescope.operators.joins import (
    HOT_KEY_SHARES,
    SALT_BUCKETS,
    find_hot_keys,
    is_hot,
    replicate_hot_rows,
    salt_bucket,
    salted_join,
)
from stagescope.plans.joins.modes import read_join_tables
from stagescope.sources.sinks import write_table
from stagescope.sources.tables import read_table, create_local_dataframe
from stagescope.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)


def _build_hot_key_table(spark: SparkSession, hot_keys: dict[int, int]) -> DataFrame:
    records = [
        {"join_key": key, "key_rows": row_count} for key, row_count in hot_keys.items()
    ]
    return create_local_dataframe(spark, records, "join_key bigint, key_rows bigint")


def salted_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = SALT_BUCKETS,
    shares: int = HOT_KEY_SHARES,
) -> DataFrame:
    """Prepare the dimension table for salted joins by replicating hot key rows once per salt bucket."""
    facts, dims = read_join_tables(spark, data_dir)
    return replicate_hot_rows(
        dims, "join_key", list(find_hot_keys(facts, "join_key", shares)), buckets
    )


def salt_bucket_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = SALT_BUCKETS,
    shares: int = HOT_KEY_SHARES,
) -> DataFrame:
    """Report how evenly salting by fact id distributes each hot key. Patterned ids can leave buckets empty."""
    facts = read_table(spark, data_dir, "join_facts")
    hot_keys = find_hot_keys(facts, "join_key", shares)
    bucket_counts = (
        facts.filter(F.col("join_key").isin(*hot_keys))
        .groupBy(
            "join_key",
            salt_bucket("join_key", list(hot_keys), buckets, F.col("fact_id")).alias(
                "salt"
            ),
        )
        .agg(F.expr("count(*) as fact_rows"))
    )
    return (
        replicate_hot_rows(
            _build_hot_key_table(spark, hot_keys), "join_key", list(hot_keys), buckets
        )
        .join(bucket_counts, ["join_key", "salt"], "left")
        .fillna({"fact_rows": 0})
        .selectExpr(
            "join_key",
            "salt",
            "fact_rows",
            f"{buckets} * fact_rows / key_rows as vs_uniform",
        )
    )


def auto_salted_outer_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = SALT_BUCKETS,
    shares: int = HOT_KEY_SHARES,
) -> DataFrame:
    """Detect hot keys and run a salted left outer join of the fact table to the dimension table.

    Writes ``result``, and ``hot_keys`` with the detected keys and their row counts.
    """
    output = resolve_output_dir(spark, output_dir, "auto_salted_outer_join")
    facts, dims = read_join_tables(spark, data_dir)
    hot_keys = find_hot_keys(facts, "join_key", shares)
    log.info("hot keys and their rows: %s", hot_keys or "none")
    write_table(_build_hot_key_table(spark, hot_keys), f"{output}/hot_keys")

    flagged_dims = dims.withColumn("matched", F.lit(True))
    joined = salted_join(
        facts,
        flagged_dims,
        "join_key",
        list(hot_keys),
        buckets=buckets,
        spread_by="fact_id",
        how="left",
    )
    result = joined.select(
        *JOIN_RESULT_COLUMNS,
        F.isnotnull("matched").alias("is_matched"),
        is_hot("join_key", list(hot_keys)).alias("is_hot"),
    )
    return write_table(result, f"{output}/result")
