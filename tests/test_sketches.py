"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import math
from collections import Counter

import pytest

from stagescope import jobs
from stagescope.operators.sketches import estimate_joined_rows, find_frequent_keys
from stagescope.plain_sql import build_sql
from tests.support import run_duckdb_query, collect_rows, values


@pytest.fixture(params=["large_sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def check_quantiles(row: dict, sorted_durations: list[int], error: float) -> None:
    count = len(sorted_durations)
    assert row["task_count"] == count
    assert (row["p95_task_ms"] is None) == (count < 20)
    for column, quantile in [("median_task_ms", 0.5), ("p95_task_ms", 0.95)][
        : 1 + (count >= 20)
    ]:
        min_rank = math.floor((quantile - error) * count)
        max_rank = math.ceil((quantile + error) * count)
        assert row[column] in sorted_durations[max(min_rank, 1) - 1 : max_rank]


def test_stage_quantiles(spark, data_dir):
    sql = f"select log_id, stage_id, list_sort(list(duration_ms)) as times from ({build_sql('tasks')}) group by all"
    exact = {
        (row["log_id"], row["stage_id"]): row["times"]
        for row in run_duckdb_query(data_dir, sql)
    }
    estimates = collect_rows(jobs.approx_stage_quantiles(spark, data_dir))
    assert len(estimates) == len(exact)
    for row in estimates:
        durations = exact[row["log_id"], row["stage_id"]]
        check_quantiles(row, durations, error=0.01)
        assert row["max_task_ms"] == durations[-1]


def test_weekly_host_summary(spark, data_dir):
    sql = f"""
        select host_name, date_trunc('week', launched_at)::date as week_start,
            list_sort(list(duration_ms)) as times, count(distinct log_id) as logs
        from ({build_sql("tasks")})
        where host_name is not null and launched_at is not null
        group by all"""
    exact = {
        (row["host_name"], row["week_start"]): row
        for row in run_duckdb_query(data_dir, sql)
    }
    estimates = collect_rows(jobs.approx_weekly_host_summary(spark, data_dir))
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row["host_name"], row["week_start"]]
        check_quantiles(row, expected["times"], error=0.03)
        assert abs(row["log_count"] - expected["logs"]) <= max(
            2, 0.1 * expected["logs"]
        )


def count_join_keys(data_dir: str, table: str) -> Counter:
    return Counter(
        row["join_key"]
        for row in run_duckdb_query(
            data_dir, f"from {table} where join_key is not null"
        )
    )


def test_hot_keys(spark, data_dir):
    exact = count_join_keys(data_dir, "join_facts")
    total = exact.total()
    hot_keys = values(jobs.approx_hot_keys(spark, data_dir))
    assert {key for key, count in exact.items() if count >= 0.01 * total} <= {
        key for key, _, _ in hot_keys
    }
    for key, estimated_rows, keyed_rows in hot_keys:
        assert keyed_rows == total
        assert exact[key] >= 0.005 * total >= abs(estimated_rows - exact[key])


@pytest.mark.parametrize("barely_hot", ["id < 3000", "id >= 297000", "id % 100 = 0"])
def test_detects_hot_key_at_threshold_regardless_of_row_order(spark, barely_hot):
    df = spark.range(300_000, numPartitions=70).selectExpr(
        f"if({barely_hot}, -1, id) as key"
    )
    assert values(find_frequent_keys(df, "key")) == [
        (-1, pytest.approx(3000, abs=1500), 300_000)
    ]


def test_join_size(spark, data_dir):
    fact_counts = count_join_keys(data_dir, "join_facts")
    dim_counts = count_join_keys(data_dir, "join_dims")
    [estimate] = collect_rows(jobs.approx_join_size(spark, data_dir))
    assert estimate == {
        "fact_keys": pytest.approx(len(fact_counts), rel=0.05),
        "dim_keys": pytest.approx(len(dim_counts), rel=0.05),
        "shared_keys": pytest.approx(
            len(fact_counts & dim_counts),
            abs=0.1 * max(len(fact_counts), len(dim_counts)),
        ),
        "joined_rows": pytest.approx(
            sum(count * dim_counts[key] for key, count in fact_counts.items()), rel=0.1
        ),
    }


def test_widens_undersized_sketch_when_key_overlap_is_small(spark):
    fact_df = spark.range(200_000).selectExpr("id div 10 as key")
    dim_df = spark.range(19_990, 150_000).selectExpr("id as key")
    assert estimate_joined_rows(fact_df, dim_df, "key", counters=64) == pytest.approx(
        100, abs=2000
    )
