"""Tests for the experiment run jobs, using hand-calculated expected results for two experiments."""

import pytest

from stagescope import jobs
from stagescope.model import JOIN_RESULT_COLUMNS
from tests.support import run, stage, task, values, write_tables

# Maps each log ID to its tasks as (duration_ms, shuffle_read_bytes).
LOGS = {
    "skewed": [(100, 10), (100, 10), (100, 10), (300, 50)],
    "even": [(100, 40), (100, 40)],
}


def make_run_settings(*settings):
    return {
        "run_settings": [
            {"setting_name": name, "setting_value": value} for name, value in settings
        ]
    }


def make_experiment_run(run_id, mode, log_id, seconds, result_saved, **columns):
    base_columns = {
        "log_id": log_id,
        "wall_time_seconds": seconds,
        "result_saved": result_saved,
    }
    return run(
        run_id, mode, experiment_id=1 if run_id <= 5 else 2, **base_columns, **columns
    )


# The first baseline in experiment 1 has no saved result, so results are verified against the second baseline.
RUNS = [
    make_experiment_run(
        1,
        "baseline",
        "skewed",
        10,
        False,
        input_rows=100,
        **make_run_settings(("x", "1"))
    ),
    make_experiment_run(
        2,
        "baseline",
        "skewed",
        12,
        True,
        input_rows=300,
        **make_run_settings(("x", "9"), ("x", "2"), (None, "3"))
    ),
    make_experiment_run(
        3,
        "aqe",
        "even",
        5,
        True,
        input_rows=100,
        parent_run_id=2,
        **make_run_settings(("x", " 2"), ("y", "ON "))
    ),
    make_experiment_run(
        4, "salted", "even", None, False, parent_run_id=3, **make_run_settings()
    ),
    make_experiment_run(5, "aqe", None, 20, False, parent_run_id=3),
    make_experiment_run(6, "baseline", "skewed", 8, True, input_rows=100),
    make_experiment_run(7, "salted", "even", 4, True, input_rows=0),
    make_experiment_run(8, "aqe", "even", 8, True, input_rows=50),
    make_experiment_run(9, "aqe", "skewed", 16, False, input_rows=100),
]
SAVED_RESULT_ROWS = [
    (2, 1, 1, 1, 1),
    (3, 1, 1, 1, 1),
    (3, 1, 1, 1, 1),
    (6, 1, None, 5, 5),
    (7, 1, 0, 5, 5),
    (8, 1, None, 5, 5),
]

EXPECTED_RESULTS = {
    "experiment_conclusions": [
        (
            3,
            1,
            1,
            "nightly",
            "aqe",
            3.0,
            1.0,
            2.0,
            "fixed",
            "result_unchecked,several_settings_changed",
        ),
        (
            4,
            1,
            1,
            "nightly",
            "salted",
            3.0,
            1.0,
            None,
            "balanced_untimed",
            "not_timed,result_unchecked",
        ),
        (5, 1, 1, "nightly", "aqe", 3.0, None, 0.5, "no_evidence", "result_unchecked"),
        (7, 2, 6, "nightly", "salted", 3.0, 1.0, 2.0, "result_changed", ""),
        (8, 2, 6, "nightly", "aqe", 3.0, 1.0, 1.0, "balanced_without_gain", ""),
        (9, 2, 6, "nightly", "aqe", 3.0, 3.0, 0.5, "skew_remains", "result_unchecked"),
    ],
    "repeat_run_stability": [
        (1, "baseline", 2, 3.0, 3.0, 0.625, 0.625, 0.0, 0.0, True, 2, True),
        (2, "aqe", 2, 1.0, 3.0, 0.5, 0.625, 0.0, 0.0, False, 1, False),
    ],
    "mitigation_scorecard": [
        ("nightly", "aqe", 4, 4, 2, 0.75, 2, 1),
        ("nightly", "salted", 2, 2, 2, 2.0, 1, 1),
    ],
    "run_setting_changes": [
        (3, "y", 2, None, "on", 1, False),
        (4, "x", 3, "2", None, 2, True),
        (4, "y", 3, "on", None, 2, True),
    ],
    "result_differences": [
        (3, 2, 1, 1, 1, 1, 1, 2),
        (7, 6, 1, 0, 5, 5, 0, 1),
        (7, 6, 1, None, 5, 5, 1, 0),
    ],
    "stage_regressions": [
        (1, "join", "nightly", "baseline", 6.0, 0, None, False),
        (2, "join", "nightly", "baseline", 2.0, 1, 6.0, False),
        (3, "join", "nightly", "aqe", 2.0, 0, None, False),
        (6, "join", "nightly", "baseline", 6.0, 2, 4.0, False),
        (8, "join", "nightly", "aqe", 4.0, 1, 2.0, False),
        (9, "join", "nightly", "aqe", 6.0, 2, 3.0, True),
    ],
}


@pytest.fixture(scope="module")
def experiments(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("experiments"),
        job_runs=RUNS,
        run_results=[
            dict(zip(["run_id", *JOIN_RESULT_COLUMNS], row))
            for row in SAVED_RESULT_ROWS
        ],
        stage_records=[stage(0, "join", log_id=log_id) for log_id in LOGS],
        task_records=[
            task(task_id, duration, log_id=log_id, shuffle_read_bytes=shuffle_bytes)
            for log_id, tasks in LOGS.items()
            for task_id, (duration, shuffle_bytes) in enumerate(tasks)
        ],
    )


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, experiments, job):
    assert values(getattr(jobs, job)(spark, experiments)) == EXPECTED_RESULTS[job]


def test_run_comparison_has_no_ratio_for_zero_baseline_or_missing_metrics(
    spark, experiments
):
    comparison_df = jobs.run_comparison(spark, experiments)
    assert comparison_df.count() == 6 * 7
    assert values(
        comparison_df.filter("run_id = 3"),
        "metric_name",
        "baseline_value",
        "run_value",
        "ratio",
    ) == [
        ("jvm_gc_time_ms", 0, 0, None),
        ("max_task_ms", 300, 100, 1 / 3),
        ("max_to_median", 3, 1, 1 / 3),
        ("median_task_ms", 100, 100, 1),
        ("shuffle_read_bytes", 80, 80, 1),
        ("spill_bytes", 0, 0, None),
        ("wall_time_seconds", 10, 5, 0.5),
    ]
    assert values(comparison_df.filter("run_id = 5 and run_value is not null")) == [
        (5, "wall_time_seconds", 1, 1, "aqe", 10, 20, 2, "DATA_SKEW", "")
    ]
