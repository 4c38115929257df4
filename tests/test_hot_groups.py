"""Tests that compare the skew-safe operators with their standard equivalents."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stagescope.operators import hot_groups
from stagescope.operators.hot_groups import (
    find_hot_groups,
    fits_broadcast,
    many_to_many_join,
    skew_safe_join,
)
from stagescope.operators.ordered import (
    with_previous_values,
    with_rank,
    with_running_total,
)
from stagescope.operators.quantiles import aggregate_with_quantiles
from stagescope.session import MAX_BROADCAST_BYTES, scoped_settings
from stagescope.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, collect_rows, values


@pytest.fixture(scope="module")
def groups() -> dict[str, list]:
    rng = Random(5)
    return {
        "single": [4],
        "small": [3, None, 1, 2, 8],
        "barely hot": rng.sample(range(100), 13),
        "wide range": [rng.getrandbits(50) for _ in range(20_000)],
        "heavy tail": [int(rng.paretovariate(0.7)) for _ in range(5001)],
        "gap in the middle": [1] * 500 + [10**12] * 500,
        "all equal": [7] * 300,
        "mostly null": [None] * 900 + list(range(400)),
        "all null": [None] * 50,
        **{f"size {size}": rng.sample(range(10**6), size) for size in range(135, 175)},
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    records = [
        {"key": key, "place": 3 * index - 40, "value": value}
        for key, group_values in groups.items()
        for index, value in enumerate(group_values)
    ]
    return (
        create_local_dataframe(spark, records, "key string, place bigint, value bigint")
        .repartition(7)
        .checkpoint()
    )


def check_quantiles(df, groups):
    quantiles = {"least": 0.0, "median": 0.5, "p95": 0.95, "most": 1.0}
    result = aggregate_with_quantiles(
        df, ["key"], "value", quantiles, [F.count("*").alias("size")]
    )
    actual = {
        key: aggregates
        for key, *aggregates in values(result, "key", "size", *quantiles)
    }
    for key, group_values in groups.items():
        non_null = [value for value in group_values if value is not None]
        expected = [
            pytest.approx(np.quantile(non_null, q), rel=1e-12) if non_null else None
            for q in quantiles.values()
        ]
        assert actual[key] == [len(group_values), *expected], key


def test_quantiles_without_hot_groups(rows, groups):
    assert find_hot_groups(rows, ["key"]) is None
    check_quantiles(rows, groups)


def test_quantiles_with_hot_groups(rows, groups, as_if_huge):
    assert dict(values(find_hot_groups(rows, ["key"]).sizes))["wide range"] == 20_000
    check_quantiles(rows, groups)


def test_results_unchanged_when_hot_groups_exceed_broadcast_limit(
    spark, rows, groups, sides, as_if_huge
):
    with scoped_settings(spark, {MAX_BROADCAST_BYTES: "0"}):
        check_quantiles(rows, groups)
        joined = skew_safe_join(*sides, ["key"], "left")
        assert_same_rows(joined, collect_rows(sides[0].join(sides[1], "key", "left")))
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
        group_min = F.min("value").over(Window.partitionBy("key"))
        shifted = hot_groups.subtract_group_minimum(rows, ["key"], ["value"])
        assert values(shifted) == values(
            rows.withColumn("value", F.col("value") - group_min)
        )


def test_find_hot_groups_does_not_limit_group_count(spark, as_if_huge):
    df = spark.range(13 * 25_000 + 12).selectExpr("id div 13 as key")
    non_hot, hot = find_hot_groups(df, ["key"]).split(df)
    assert (non_hot.count(), hot.count()) == (12, 13 * 25_000)


def test_running_total(rows, as_if_huge):
    rows = rows.dropna().withColumn("value", F.col("value") % 11 - 5)
    expected = rows.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key").orderBy("place"))
    )
    assert values(
        with_running_total(rows, ["key"], ["place"], F.col("value"), "total")
    ) == values(expected)


def test_rank(rows):
    rows = rows.dropna().select("value", "key", "place")
    expected = rows.withColumn("rank", F.rank().over(Window.orderBy(F.desc("value"))))
    with scoped_settings(
        rows.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert values(with_rank(rows, "value", "rank")) == values(expected)


def test_previous_values_span_small_range_partitions(spark, rows):
    rows = rows.dropna().filter("key in ('single', 'small', 'barely hot')")
    previous_values = F.collect_list("value").over(
        Window.partitionBy("key").orderBy("place").rowsBetween(-5, -1)
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = with_previous_values(rows, ["key"], ["place"], "value", 5, "earlier")
        assert values(actual) == values(rows.withColumn("earlier", previous_values))


@pytest.fixture(scope="module")
def sides(spark):
    skewed_key_expr = (
        "case id % 6 when 0 then id % 50 when 1 then null else 7 end as key"
    )
    left = spark.range(3000).selectExpr("id as salt", skewed_key_expr)
    right = spark.range(40).selectExpr("nullif(id % 30, 9) as key", "id as buckets")
    return left, right


@pytest.mark.parametrize("how", hot_groups.LEFT_PRESERVING_JOINS)
def test_skew_safe_join_matches_standard_join(sides, as_if_huge, how):
    left, right = sides
    assert_same_rows(
        skew_safe_join(left, right, ["key"], how),
        collect_rows(left.join(right, "key", how)),
    )


def test_skew_safe_join_distributes_hot_and_null_keys_across_partitions(
    spark, sides, as_if_huge
):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        row_counts = values(
            skew_safe_join(*sides, ["key"], "left")
            .groupBy(F.spark_partition_id())
            .count(),
            "count",
        )
    assert max(row_counts)[0] < 0.3 * sum(count for (count,) in row_counts)


def test_many_to_many_join_salts_larger_side_of_each_key(spark, as_if_huge):
    left = spark.range(420).selectExpr(
        "id as a", "case when id < 400 then 1 when id < 402 then 2 else id end as key"
    )
    right = spark.range(410).selectExpr(
        "id as b", "case when id < 400 then 2 when id < 402 then 1 else id end as key"
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = many_to_many_join(left, right, ["key"])
        assert_same_rows(joined, collect_rows(left.join(right, "key")))
        assert (
            max(values(joined.groupBy("key", F.spark_partition_id()).count(), "count"))[
                0
            ]
            < 300
        )


def test_skew_safe_join_rejects_full_outer_join(sides):
    with pytest.raises(ValueError, match="how must be"):
        skew_safe_join(*sides, ["key"], "full")


def test_broadcast_limit_counts_bytes_not_rows(spark):
    with scoped_settings(spark, {MAX_BROADCAST_BYTES: "5000"}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(spark.range(1000))
        assert not fits_broadcast(
            spark.range(1).selectExpr("repeat('x', 6000) as text")
        )
        assert not fits_broadcast(
            spark.range(1).selectExpr("array_repeat(0L, 1000) as numbers")
        )


def test_hot_key_with_identical_rows_is_split_across_salt_buckets(spark, as_if_huge):
    duplicates = spark.range(0, 1600, numPartitions=16).selectExpr(
        "'hot' as key", "7 as value"
    )
    bucket_counts = (
        find_hot_groups(duplicates, ["key"])
        .spread(duplicates, "salt")
        .groupBy("salt")
        .count()
    )
    assert max(values(bucket_counts, "count")) <= (400,)
    lookup = create_local_dataframe(
        spark, [{"key": "hot", "name": "found"}], "key string, name string"
    )
    assert (
        values(skew_safe_join(duplicates, lookup, ["key"]))
        == [("hot", 7, "found")] * 1600
    )
