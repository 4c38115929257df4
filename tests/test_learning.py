"""Tests that evaluate the ML jobs on held-out data and on synthetic data with known patterns."""

import math
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest

from stagescope import jobs
from stagescope.plain_sql import build_sql
from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_expected_rows,
    run_duckdb_query,
    collect_rows,
    run,
    stage,
    task,
    values,
)


def test_classifier_is_accurate_on_held_out_stages(spark, large_sample, output):
    predictions = collect_rows(jobs.stage_cause_classifier(spark, large_sample, output))
    test_rows = [row for row in predictions if row["data_split"] == "test"]
    assert len(test_rows) >= 200
    assert (
        np.mean(
            [row["predicted_verdict"] == row["reviewed_verdict"] for row in test_rows]
        )
        >= 0.8
    )
    accuracy = dict(
        values(spark.read.parquet(f"{output}/accuracy"), "reviewed_verdict", "accuracy")
    )
    assert len(accuracy) == 5 and accuracy["slow_host"] >= 0.6
    assert Path(output, "model", "metadata").exists()


def test_held_out_labels_do_not_leak_into_classifier(spark, awkward, tables):
    tasks = run_duckdb_query(awkward, "from task_records")
    reviews = run_duckdb_query(awkward, "from stage_reviews")
    modified = [
        (
            {**row, "verdict": row["verdict"] and "gc"}
            if row["review_id"] % 5 == 0
            else row
        )
        for row in reviews
    ]
    original = jobs.stage_cause_classifier(spark, awkward)
    relabelled = jobs.stage_cause_classifier(
        spark, tables(task_records=tasks[::-1], stage_reviews=modified)
    )
    assert_same_rows(
        relabelled.drop("reviewed_verdict"),
        collect_rows(original.drop("reviewed_verdict")),
    )

    sql = f"""
        select log_id, stage_id, verdict as reviewed_verdict,
            case when verdict is null then 'unlabelled' when review_id % 5 = 0 then 'test' else 'train' end
                as data_split
        from ({build_sql("stage_signals")}) left join ({build_sql("stage_labels")}) using (log_id, stage_id)
        where task_count >= 2"""
    assert_same_rows(
        original.drop("predicted_verdict", "confidence"), run_duckdb_query(awkward, sql)
    )
    assert all(0 <= confidence <= 1 for (confidence,) in values(original, "confidence"))


@pytest.mark.parametrize(("review_id", "answer"), [(1, "slow_host"), (5, "healthy")])
def test_classifier_handles_zero_or_one_training_label(
    spark, tables, review_id, answer
):
    review = {
        "review_id": review_id,
        "log_id": "app",
        "stage_id": 0,
        "reviewed_at": timestamp_at(),
        "verdict": "slow_host",
    }
    data_dir = tables(
        task_records=[task(i, 0, stage_id=i // 2) for i in range(4)],
        stage_reviews=[review],
    )
    assert (
        values(jobs.stage_cause_classifier(spark, data_dir), "predicted_verdict")
        == [(answer,)] * 2
    )


def test_duration_model_outperforms_constant_baseline_on_held_out_tasks(
    spark, sample, output
):
    tasks = jobs.task_duration_model(spark, sample, output).toPandas()
    train = tasks[tasks.data_split == "train"]
    test = tasks[tasks.data_split == "test"]
    model_error, constant_error = (
        np.abs(np.log1p(prediction) - np.log1p(test.duration_ms)).mean()
        for prediction in (test.expected_ms, train.duration_ms.median())
    )
    assert model_error <= 0.4 * constant_error
    reported_metrics = values(spark.read.parquet(f"{output}/evaluation"))
    assert reported_metrics == [
        pytest.approx((len(test), model_error, constant_error), rel=1e-3)
    ]


def test_held_out_durations_do_not_leak_into_duration_model(spark, awkward, tables):
    timing_overrides = {
        "duration_ms": 5,
        "executor_run_time_ms": 5,
        "jvm_gc_time_ms": 5,
    }
    modified = [
        {
            **row,
            "launched_at": None,
            **(timing_overrides if row["task_id"] % 5 == 0 else {}),
        }
        for row in run_duckdb_query(awkward, "from task_records")
    ]
    before, after = (
        values(
            jobs.task_duration_model(spark, data_dir),
            "log_id",
            "stage_id",
            "task_id",
            "expected_ms",
        )
        for data_dir in (awkward, tables(task_records=modified))
    )
    assert len(before) == len(get_expected_rows(awkward, "tasks"))
    assert all(0 <= row[-1] < math.inf for row in before)
    assert [row[-1] for row in after] == pytest.approx([row[-1] for row in before])


@pytest.mark.parametrize(("task_ids", "expected_ms"), [((0, 5), 0), ((0, 1), 1000)])
def test_duration_model_handles_zero_or_one_training_task(
    spark, tables, task_ids, expected_ms
):
    predictions = values(
        jobs.task_duration_model(spark, tables(task_records=map(task, task_ids))),
        "expected_ms",
    )
    assert predictions == [(pytest.approx(expected_ms),)] * 2


@pytest.mark.parametrize("data", ["small_sample", "sample"])
def test_clustering_converges_with_low_within_cluster_variance(
    spark, request, output, data
):
    stages = jobs.stage_profile_clusters(
        spark, request.getfixturevalue(data), output
    ).toPandas()
    features = stages.filter(like="_feature").to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[stages.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == stages.cluster_id).mean() >= 0.95
    assert ((features - centroids[stages.cluster_id]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()
    cluster_sizes = values(
        spark.read.parquet(f"{output}/clusters"), "cluster_id", "stage_count"
    )
    assert dict(cluster_sizes) == Counter(stages.cluster_id) and len(cluster_sizes) == 5


@pytest.mark.parametrize("kinds", [1, 2])
def test_fewer_distinct_stages_than_clusters(spark, tables, kinds):
    tasks = [
        task(i, stage_id=i // 2, jvm_gc_time_ms=100 * (i // 2 % kinds))
        for i in range(12)
    ]
    clusters = values(
        jobs.stage_profile_clusters(spark, tables(task_records=tasks)),
        "gc_feature",
        "cluster_id",
    )
    assert len(set(clusters)) == len({cluster for _, cluster in clusters}) == kinds


def test_anomaly_scores_flag_uniformly_slow_and_oversized_stages_missed_by_rules(
    spark, tables
):
    rng = Random(2)
    scale_factors = {f"usual-{i}": (1, 1) for i in range(30)}
    scale_factors |= {"slow": (6, 1), "oversized": (1, 40), "new": (9, 9)}
    tasks = [
        task(
            task_id,
            int(rng.uniform(900, 1100) * time_scale),
            log_id=log_id,
            input_bytes=10**6 * size_scale,
            input_records=500,
        )
        for log_id, (time_scale, size_scale) in scale_factors.items()
        for task_id in range(8)
    ]
    stages = [
        stage(0, "first run" if log_id == "new" else "nightly scan", log_id=log_id)
        for log_id in scale_factors
    ]
    scores = jobs.stage_anomaly_scores(
        spark, tables(task_records=tasks, stage_records=stages)
    )
    missed = dict(values(scores.where("missed_by_rules"), "log_id", "top_measure"))
    assert missed.keys() == {"oversized", "slow"}
    assert missed["oversized"] == "bytes_read" and missed["slow"] in (
        "median_task_ms",
        "ms_per_million_records",
    )
    assert values(
        scores.where("log_id = 'new'"), "learned_from", "anomaly_score", "is_anomaly"
    ) == [(0, None, False)]


def test_extreme_straggler_observed_value_is_not_clipped(spark, tables):
    max_durations = {f"run {i}": 10 for i in range(8)} | {"stuck": 5000}
    tasks = [
        task(i, ms, log_id=log_id)
        for log_id, max_ms in max_durations.items()
        for i, ms in enumerate([10, 10, max_ms])
    ]
    data_dir = tables(
        task_records=tasks,
        stage_records=[stage(0, log_id=log_id) for log_id in max_durations],
    )
    anomalies = values(
        jobs.stage_anomaly_scores(spark, data_dir).where("is_anomaly"),
        "top_measure",
        "observed_value",
    )
    assert anomalies == [("longest_task_excess", pytest.approx(499))]


def test_anomaly_scores_are_finite_on_edge_cases(spark, awkward):
    scores = values(
        jobs.stage_anomaly_scores(spark, awkward).where("learned_from > 0"),
        "anomaly_score",
    )
    assert scores and all(0 <= score < math.inf for (score,) in scores)


def make_skewed_tasks(log_id: str, hot_bytes: int) -> list[dict]:
    uniform_tasks = [
        task(task_id, log_id=log_id, shuffle_read_bytes=100) for task_id in range(1, 20)
    ]
    return [*uniform_tasks, task(0, 9000, log_id=log_id, shuffle_read_bytes=hot_bytes)]


def test_recommends_historically_fastest_mitigation_for_skew_severity(
    spark, tables, output
):
    # In this synthetic history, AQE is fastest for mild skew and salting is fastest for severe skew.
    scenarios = {"mild": (400, 50.0, 90.0), "severe": (90_000, 80.0, 25.0)}
    tasks = [
        row
        for severity, (hot_bytes, _, _) in scenarios.items()
        for row in make_skewed_tasks(severity, hot_bytes)
    ]
    runs = []
    for experiment_id, severity in enumerate(list(scenarios) * 100):
        for mode, seconds in zip(
            ("baseline", "aqe", "salted"), (100.0, *scenarios[severity][1:])
        ):
            runs.append(
                run(
                    len(runs),
                    mode,
                    experiment_id=experiment_id,
                    log_id=severity,
                    wall_time_seconds=seconds,
                )
            )
    runs += [
        run(-1 - i, experiment_id=None, log_id=severity, wall_time_seconds=100.0)
        for i, severity in enumerate(scenarios)
    ]
    recommendations = jobs.recommend_mitigation(
        spark, tables(job_runs=runs, task_records=tasks), output
    )
    assert values(
        recommendations.where("run_id < 0"),
        "run_id",
        "recommended_mode",
        "expected_speedup",
    ) == [
        (-2, "salted", pytest.approx(4, rel=0.15)),
        (-1, "aqe", pytest.approx(2, rel=0.15)),
    ]
    errors = values(
        spark.read.parquet(f"{output}/evaluation"), "model_error", "constant_error"
    )
    assert len(errors) == 2 and all(
        model_error < 0.5 * constant_error for model_error, constant_error in errors
    )


def test_recommendation_defaults_to_aqe_without_history(spark, tables):
    data_dir = tables(
        job_runs=[run(1, log_id="app")], task_records=make_skewed_tasks("app", 9000)
    )
    recommendations = jobs.recommend_mitigation(spark, data_dir)
    assert values(
        recommendations, "recommended_mode", "expected_speedup", "learned_from"
    ) == [("aqe", None, 0)]


def test_expected_speedups_are_finite_on_edge_cases(spark, awkward):
    speedups = values(jobs.recommend_mitigation(spark, awkward), "expected_speedup")
    assert speedups and all(0 < speedup < math.inf for (speedup,) in speedups)
