from collections import Counter

import pytest
from pyspark.sql import functions as F

from stagescope.llm.rows import (
    balanced_sample,
    content_hash,
    fetch_rows_by_key,
    skew_safe_sort,
    with_prefix_sums,
)
from stagescope.session import scoped_settings
from tests.llm.support import table
from tests.support import values


@pytest.fixture
def uncoalesced(spark):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def alike(spark):
    return spark.range(0, 800, numPartitions=8).selectExpr(
        "'same' as key", "'words' as text"
    )


def max_partition_rows(df):
    return max(Counter(values(df.select(F.spark_partition_id()))).values())


def test_prefix_sums_accumulate_across_range_partitions(spark, uncoalesced):
    prefix_sums = values(
        with_prefix_sums(
            spark.range(100), ["id"], {"sum": F.col("id"), "rows": F.lit(1)}
        )
    )
    assert prefix_sums == [
        (row_id, sum(range(row_id)), row_id) for row_id in range(100)
    ]


def test_prefix_sums_and_sort_distribute_identical_keys_across_partitions(
    alike, uncoalesced
):
    prefix_sums_df = with_prefix_sums(alike, ["key"], {"rows": F.lit(1)})
    assert values(prefix_sums_df, "rows") == list(zip(range(800)))
    assert max_partition_rows(prefix_sums_df) <= 200
    assert max_partition_rows(skew_safe_sort(alike, ["key"])) <= 200


def test_fetch_rows_by_key_distributes_hot_key_across_partitions(
    spark, alike, uncoalesced, as_if_huge
):
    requests_df = spark.range(1200).selectExpr("'same' as key", "id as position")
    fetched_df = fetch_rows_by_key(alike, requests_df, "key", alike.select("key"))
    assert values(fetched_df) == [
        ("same", "words", position) for position in range(1200)
    ]
    assert max_partition_rows(fetched_df) <= 400


def test_content_hash_distinguishes_null_positions(spark):
    df = table(
        spark,
        "one string, other string",
        [("a", None), (None, "a"), (None, None), ("", ""), ("", None)],
    )
    assert len(set(values(df.select(content_hash("one", "other"))))) == 5


def test_balanced_sample_respects_limits_and_balances_rare_label(spark):
    rows = [
        (f"{index:010}", "rare" if index < 100 else "common") for index in range(3000)
    ]
    examples_df = table(
        spark, "text string, label string", [*rows, *rows, ("x" * 2000, "huge")]
    )
    sample = balanced_sample(examples_df, "label", 500, 1000)
    assert len(sample) == len(sample["text"].unique()) == 100
    assert 35 < Counter(sample["label"].to_pylist())["rare"] < 65
    smaller_sample = balanced_sample(examples_df.repartition(7), "label", 20, 1000)
    assert 19 <= len(smaller_sample) <= 20 and set(
        smaller_sample["text"].to_pylist()
    ) < set(sample["text"].to_pylist())
