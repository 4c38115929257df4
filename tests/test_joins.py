"""Tests for the skewed join and its mitigations."""

from collections import Counter
from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path

import pytest

from stagescope import jobs
from stagescope.errors import ResultMismatchError
from stagescope.operators.joins import (
    find_hot_keys,
    estimate_shuffle,
    merge_join,
    salted_join,
)
from stagescope.plans.archive.analysis import analyze_event_logs
from stagescope.plans.joins import comparison, modes
from stagescope.plans.joins.modes import JoinTuning, run_workload
from stagescope.sources.workload import SkewedWorkload
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    read_json_output,
    run_duckdb_query,
    collect_rows,
    values,
)


@pytest.mark.parametrize(
    ("hot_keys", "buckets", "spread_by", "how"),
    [
        ([], 16, "fact_id", "inner"),
        ([0], 1, "fact_id", "inner"),
        ([0, 7, -1, 999, None], 5, "fact_id", "left"),
        ([0, 7, 7], 64, None, "inner"),
        ([7, -1], 3, "fact_value", "left_semi"),
        ([7, -1], 3, None, "left_anti"),
    ],
)
def test_salted_join_matches_standard_join(
    spark, awkward, hot_keys, buckets, spread_by, how
):
    facts, dims = modes.read_join_tables(spark, awkward)
    salted = salted_join(
        facts, dims, "join_key", hot_keys, buckets=buckets, spread_by=spread_by, how=how
    )
    assert_same_rows(salted, collect_rows(facts.join(dims, "join_key", how)))


def test_salted_join_handles_string_keys_and_existing_salt_column(spark):
    orders = spark.createDataFrame(
        [("x", 1), ("x", 1), ("y", 2), (None, 3)], "item string, salt int"
    )
    items = spark.createDataFrame(
        [("x", "first"), ("x", "second"), ("z", "unused")], "code string, label string"
    )
    joined = salted_join(orders, items, "item", ["x"], dimension_key="code")
    assert_same_rows(
        joined, collect_rows(orders.join(items, orders.item == items.code))
    )


def test_salted_join_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="buckets"):
        salted_join(spark.range(1), spark.range(1), "id", [0], buckets=0)
    with pytest.raises(ValueError, match="how must be"):
        salted_join(spark.range(1), spark.range(1), "id", [0], how="right")


def test_hot_key_threshold_is_inclusive(spark):
    keys = spark.range(80).selectExpr(
        "case when id < 2 then -1 when id < 64 then id end as key"
    )
    assert find_hot_keys(keys, "key") == {-1: 2}


def test_merge_join_does_not_broadcast_small_dimension(spark):
    plan = (
        merge_join(spark.range(1000), spark.range(2), "id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(("threshold_bytes", "divided"), [(10_000, 1), (1 << 30, 0)])
def test_aqe_mode_reports_split_partitions_and_restores_config(
    spark, output, threshold_bytes, divided
):
    original_conf = spark.conf.getAll
    tuning = JoinTuning(skew_threshold_bytes=threshold_bytes)
    run_workload(
        spark, SkewedWorkload.of_size(100_000), output, "aqe", tuning
    ).write_notes()
    [notes] = read_json_output(f"{output}/aqe/notes")
    assert notes["divided_partitions"] == divided
    assert notes["settings"][
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    ] == str(threshold_bytes)
    assert spark.conf.getAll == original_conf


def test_baseline_is_idempotent_and_records_disabled_mitigations(
    spark, small_sample, output
):
    for _ in range(2):
        result = jobs.baseline_skewed_join(spark, small_sample, output)
    assert_same_rows(result, get_expected_rows(small_sample, "baseline_skewed_join"))
    [notes] = read_json_output(f"{output}/baseline/notes")
    assert notes["settings"]["spark.sql.adaptive.enabled"] == "false"
    assert notes["settings"]["spark.sql.autoBroadcastJoinThreshold"] == "-1"


def test_baseline_raises_on_row_count_mismatch(spark, small_sample, monkeypatch):
    monkeypatch.setattr(
        modes, "merge_join", lambda *args: merge_join(*args).filter("join_key != 0")
    )
    with pytest.raises(ResultMismatchError, match="rows instead of"):
        jobs.baseline_skewed_join(spark, small_sample)


def test_all_modes_return_same_results(spark, awkward, output):
    [totals] = run_duckdb_query(
        awkward,
        "select count(*), sum(fact_value), sum(dim_value) from join_facts natural join join_dims",
    )
    summary = jobs.compare_join_mitigations(spark, awkward, output)
    assert values(summary.drop("wall_time_seconds")) == [
        (mode, *totals.values(), 0, 0, True) for mode in ("aqe", "baseline", "salted")
    ]
    assert [
        row["wall_time_seconds"] > 0 for row in read_json_output(f"{output}/summary")
    ] == [True] * 3


def test_mismatch_reports_mode_and_direction_and_clears_summary(
    spark, small_sample, output, monkeypatch
):
    def run_join_with_duplicate_row(facts, dims, mode, *args):
        run = modes.run_join(facts, dims, mode, *args)
        return (
            replace(run, result=run.result.union(run.result.limit(1)))
            if mode == "salted"
            else run
        )

    jobs.compare_join_mitigations(spark, small_sample, output)
    monkeypatch.setattr(comparison, "run_join", run_join_with_duplicate_row)
    with pytest.raises(
        ResultMismatchError, match="salted has rows that the baseline lacks"
    ):
        jobs.compare_join_mitigations(spark, small_sample, output)
    assert read_json_output(f"{output}/summary") == []


def test_single_mode_skips_other_modes_and_equality_check(spark, small_sample, output):
    summary = jobs.compare_join_mitigations(spark, small_sample, output, mode="salted")
    assert values(summary, "run_mode", "left_only", "results_equal") == [
        ("salted", None, None)
    ]
    assert [path.name for path in Path(output).iterdir()] == ["salted"]


def test_rejects_unknown_mode(spark, small_sample):
    with pytest.raises(ValueError, match="unknown mode 'broadcast'"):
        jobs.compare_join_mitigations(spark, small_sample, mode="broadcast")


def test_real_event_logs_show_both_mitigations_reduce_skew(spark, output):
    profile = {
        row["run_mode"]: row
        for row in collect_rows(comparison.profile_generated_joins(spark, output))
    }
    baseline, aqe, salted = (profile[mode] for mode in modes.MODES)
    assert all(
        row["row_count"] == 1_000_000 and row["results_equal"]
        for row in profile.values()
    )
    assert (
        baseline["stage_status"],
        baseline["task_count"],
        baseline["data_uneven"],
    ) == ("completed", 32, True)
    assert round(baseline["records_share"], 3) == 0.736
    assert baseline["records_vs_uniform"] > baseline["shuffle_vs_uniform"] > 15
    assert aqe["task_count"] > 32 and aqe["largest_task_vs_baseline"] < 0.35
    assert (
        salted["largest_task_vs_baseline"] < 0.35 and salted["skew_effect"] == "reduced"
    )
    assert all(
        Path(row["event_log"]).exists() for row in read_json_output(f"{output}/profile")
    )

    workload = SkewedWorkload()
    forecast = estimate_shuffle(
        workload.facts(spark),
        workload.dimension(spark),
        "join_key",
        "fact_id",
        [0],
        [32],
    )
    assert values(forecast, "run_mode", "largest_task_rows") == [
        ("baseline", baseline["largest_records"]),
        ("salted", salted["largest_records"]),
    ]


def test_detects_data_skew_in_recorded_event_log(spark):
    findings = analyze_event_logs(
        spark, str(Path(__file__).with_name("recorded_skewed_join.jsonl"))
    )
    assert values(findings, "code", "stage_status", "task_count") == [
        ("DATA_SKEW", "completed", 32)
    ]


def test_profile_reports_no_evidence_for_corrupt_or_missing_log(
    spark, small_sample, monkeypatch
):
    original_recorded_events = comparison.recorded_events

    def fake_recorded_events(session, log_dir):
        if log_dir.endswith("baseline"):
            return original_recorded_events(session, log_dir)
        if log_dir.endswith("aqe"):
            Path(log_dir).mkdir(parents=True)
            Path(log_dir, "app").write_text("damage made up for the test\n{}\n")
        return nullcontext()

    monkeypatch.setattr(comparison, "recorded_events", fake_recorded_events)
    profile = jobs.profile_join_mitigations(spark, small_sample)
    assert values(profile, "run_mode", "task_count", "skew_effect") == [
        ("aqe", None, "no_evidence"),
        ("baseline", 32, "control"),
        ("salted", None, "no_evidence"),
    ]


def test_profile_preserves_input_partitioning(spark, large_sample, tmp_path):
    facts, dims = modes.read_join_tables(spark, large_sample)
    facts.repartition(4).write.parquet(f"{tmp_path}/join_facts.parquet")
    dims.write.parquet(f"{tmp_path}/join_dims.parquet")
    assert values(
        jobs.profile_join_mitigations(spark, str(tmp_path)),
        "run_mode",
        "input_splits",
        "skew_effect",
    ) == [
        ("aqe", 4, "removed"),
        ("baseline", 4, "control"),
        ("salted", 4, "removed"),
    ]
    profile = jobs.profile_join_mitigations(spark, large_sample)
    assert values(profile, "run_mode", "input_splits", "skew_effect") == [
        ("aqe", 1, "remains"),
        ("baseline", 1, "control"),
        ("salted", 1, "removed"),
    ]
    forecast = jobs.shuffle_balance_forecast(spark, large_sample, partition_counts=[32])
    measured = profile.filter("run_mode != 'aqe'")
    assert values(forecast, "run_mode", "records_vs_uniform") == values(
        measured, "run_mode", "records_vs_uniform"
    )


def test_copartitioning_preserves_rows_and_colocates_and_balances_keys(
    spark, sample, output
):
    assignments = jobs.copartition_join_tables(spark, sample, output)
    sql = """
        select join_key, count(*) filter (is_fact) as fact_rows, count(*) filter (not is_fact) as dim_rows
        from (select join_key, true as is_fact from join_facts union all select join_key, false from join_dims)
        group by join_key"""
    assert_same_rows(assignments.drop("partition_id"), run_duckdb_query(sample, sql))
    key_counts = Counter(
        partition for (partition,) in values(assignments, "partition_id")
    )
    assert sorted(key_counts) == list(range(32))
    assert (
        key_counts.total() / 64 <= min(key_counts.values())
        and max(key_counts.values()) <= key_counts.total() / 16
    )
    assert len(list(Path(output, "facts").glob("partition_id=*"))) == 32
    partition_sizes = spark.read.parquet(f"{output}/partition_sizes")
    assert dict(values(partition_sizes, "partition_id", "key_count")) == key_counts
    assert max(values(partition_sizes, "vs_uniform"))[0] > 2.5


def test_workload_sizes_are_configurable_and_validated(spark, small_sample):
    totals = jobs.generated_skew_join(
        spark, small_sample, fact_rows=10, hot_rows=4, dim_rows=3, mode="baseline"
    )
    assert values(totals) == [(0, 6, 21, 0), (1, 2, 11, 1), (2, 2, 13, 2)]
    with pytest.raises(ValueError):
        SkewedWorkload(fact_rows=1, hot_rows=2)
