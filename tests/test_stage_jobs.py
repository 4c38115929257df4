"""Tests for jobs that read exported stages, using hand-calculated expected results for a small dataset."""

from datetime import date
from itertools import product

import pytest

from stagescope import jobs
from tests.support import timestamp_at, stage, task, values, write_tables

SKEW, GC = "DATA_SKEW", "GC_PRESSURE"

# Stage a/1 is exactly at both skew thresholds, and its slow task is duplicated. Stage a/2 has tied tasks and
# the same total shuffle bytes as a/1. Stage b/1 has record count skew in a task other than its slowest.
TASKS = [
    task(
        0,
        100,
        log_id="a",
        stage_id=1,
        shuffle_read_bytes=10,
        host_name="h1",
        launched_at=timestamp_at(microseconds=999),
    ),
    task(
        1,
        100,
        log_id="a",
        stage_id=1,
        shuffle_read_bytes=10,
        host_name="h1",
        launched_at=timestamp_at(),
    ),
    task(
        2,
        100,
        log_id="a",
        stage_id=1,
        shuffle_read_bytes=10,
        host_name="h2",
        launched_at=timestamp_at(milliseconds=100),
    ),
    *[
        task(
            3,
            300,
            log_id="a",
            stage_id=1,
            shuffle_read_bytes=50,
            host_name="h2",
            launched_at=timestamp_at(seconds=0.1),
        )
    ]
    * 2,
    task(
        0,
        64,
        log_id="a",
        stage_id=2,
        shuffle_read_bytes=40,
        shuffle_read_records=1,
        jvm_gc_time_ms=16,
    ),
    task(
        1,
        64,
        log_id="a",
        stage_id=2,
        shuffle_read_bytes=40,
        shuffle_read_records=5,
        host_name="h1",
    ),
    task(
        0,
        0,
        log_id="a",
        stage_id=3,
        shuffle_read_bytes=999,
        input_bytes=8,
        shuffle_write_bytes=4,
        host_name="h3",
    ),
    task(0, 100, log_id="b", stage_id=1, host_name="h1"),
    task(1, 100, log_id="b", stage_id=1, host_name="h1", shuffle_read_records=9),
    task(2, 300, log_id="b", stage_id=1, host_name="H1"),
]


def make_timed_stage(stage_id, name, day, elapsed_ms, log_id="a"):
    timestamps = {
        "submitted_at": timestamp_at(days=day),
        "completed_at": timestamp_at(days=day, milliseconds=elapsed_ms),
    }
    return stage(stage_id, name, log_id=log_id, **timestamps)


def make_review_row(review_id, log_id, day, verdict):
    return {
        "review_id": review_id,
        "log_id": log_id,
        "stage_id": 1,
        "reviewed_at": timestamp_at(days=day),
        "verdict": verdict,
    }


INPUT_TABLES = {
    "task_records": TASKS,
    "stage_records": [
        make_timed_stage(1, "join", 0, 400),
        make_timed_stage(2, "Join", 6.99, 400),
        make_timed_stage(3, "scan", 7, -5),
        make_timed_stage(4, "empty", 7, 200.9),
        stage(5, log_id="a"),
        *[make_timed_stage(1, "join", 7, 0, "b")] * 2,
    ],
    "threshold_profiles": [
        {
            "profile_name": "strict",
            "max_to_median_ratio": 3.5,
            "gc_share_threshold": 0.25,
        },
        {
            "profile_name": "loose",
            "max_to_median_ratio": 1,
            "shuffle_vs_uniform_ratio": 1,
        },
    ],
    "stage_reviews": [
        make_review_row(0, "a", 0, "skew"),
        make_review_row(1, "a", 1, None),
        make_review_row(3, "b", 0, "gc"),
        make_review_row(2, "b", 0, "skew"),
    ],
}

EXPECTED_RESULTS = {
    "heaviest_shuffle_stage": [("a", 1, 4, 80, 0, 0, 100.0, 300, 3.0, SKEW)],
    "straggler_alignment": [
        ("a", 1, 3, 3, None, True, True),
        ("a", 2, 0, 0, 1, True, False),
        ("b", 1, 2, None, 1, False, True),
    ],
    "diagnose_with_profiles": [
        ("loose", "a", 1, SKEW, "kept"),
        ("loose", "a", 2, SKEW, "added"),
        ("loose", "a", 2, GC, "kept"),
        ("loose", "b", 1, SKEW, "kept"),
        ("strict", "a", 1, SKEW, "dropped"),
        ("strict", "a", 2, GC, "kept"),
        ("strict", "b", 1, SKEW, "dropped"),
    ],
    "slowest_stages": [
        ("a", 1, 1, "join", 400, 0.4, SKEW),
        ("a", 2, 2, "Join", 400, 0.4, GC),
        ("a", 3, 4, "empty", 200, 0.2, ""),
        ("b", 1, 1, "join", 0, 0.0, SKEW),
    ],
    "application_summary": [
        ("a", 3, 7, 728, 8, 0, 1159, 4, 0, 0.5, 16 / 728, 2, 200.0),
        ("b", 1, 3, 500, 0, 0, 0, 0, 0, 0.0, 0.0, 1, 200.0),
    ],
    "task_duration_histogram": [
        ("a", 1, 64, 3, 300, 30, 0, 0.75),
        ("a", 1, 256, 1, 300, 50, 0, 1.0),
        ("a", 2, 64, 2, 128, 80, 6, 1.0),
        ("a", 3, 0, 1, 0, 999, 0, 1.0),
        ("b", 1, 64, 2, 200, 0, 9, 2 / 3),
        ("b", 1, 256, 1, 300, 0, 0, 1.0),
    ],
    "stage_tail_time": [("a", 1, 4, 400, 400, 200, 2)],
    "slow_host_ranking": [
        ("H1", 1, 1, 1, 1, 1.0, 1),
        ("h1", 5, 2, 0, 0, 0.0, 2),
        ("h2", 2, 1, 1, 0, 0.0, 2),
    ],
    "finding_overlap": [
        (SKEW, 2, 2, 1100, 2 / 3, 1100 / 1228),
        (GC, 1, 1, 128, 1 / 3, 128 / 1228),
    ],
    "recurring_stage_findings": [("join", SKEW, 2, 2, 2, 1.0, "a", 1)],
    "daily_finding_trend": [
        (date(2026, 3, 2), 1, 1, 0, 0, 1.0),
        (date(2026, 3, 8), 1, 0, 1, 0, 0.5),
        (date(2026, 3, 9), 1, 1, 0, 0, 0.5),
    ],
    "calibrate_skew_thresholds": [
        (
            duration_ratio,
            shuffle_ratio,
            *(
                (1, 1, 0, 2 / 3)
                if duration_ratio <= 3 and shuffle_ratio <= 2.5
                else (0, 0, 1, 0.0)
            ),
            (duration_ratio, shuffle_ratio) == (3, 2.5),
        )
        for duration_ratio, shuffle_ratio in product(
            [1.5, 2, 3, 4, 6], [1.5, 2, 2.5, 4, 6]
        )
    ],
}


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("fleet"), **INPUT_TABLES)


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, fleet, job):
    assert values(getattr(jobs, job)(spark, fleet)) == EXPECTED_RESULTS[job]


def test_small_input_stages_require_ten_input_tasks_and_majority_of_small_reads(
    spark, tables
):
    threshold = 1 << 20
    input_sizes = {
        1: [threshold - 1] * 6 + [threshold] * 4 + [0],
        2: [1] * 5 + [threshold] * 5,
        3: [1] * 9 + [0],
    }
    tasks = [
        task(task_id, 7, stage_id=stage_id, input_bytes=size, input_records=2)
        for stage_id in input_sizes
        for task_id, size in enumerate(input_sizes[stage_id])
    ]
    result_df = jobs.small_input_stages(spark, tables(task_records=tasks))
    assert values(result_df) == [
        ("app", 1, 10, 6, 10 * threshold - 6, 20, threshold - 1, 42)
    ]


def test_large_and_small_stages_are_each_stored_as_one_row(spark, tables, output):
    tasks = [
        task(task_id, stage_id=task_count)
        for task_count in (6, 60_000)
        for task_id in range(task_count)
    ]
    jobs.stage_task_lists(spark, tables(task_records=tasks, stage_records=[]), output)
    stages_df = spark.read.parquet(f"{output}/stages").selectExpr(
        "stage_id", "task_count", "size(tasks)"
    )
    assert values(stages_df) == [(6, 6, 6), (60_000, 60_000, 60_000)]


def test_stage_is_measured_and_diagnosed_when_totals_overflow_bigint(spark, tables):
    max_long = 2**63 - 1
    skewed_task = task(
        0,
        9000,
        shuffle_read_bytes=max_long,
        spill_memory_bytes=max_long,
        spill_disk_bytes=max_long,
    )
    data_dir = tables(
        task_records=[
            skewed_task,
            *(
                task(task_id, shuffle_read_bytes=1, input_bytes=1)
                for task_id in (1, 2, 3)
            ),
        ]
    )
    assert values(
        jobs.heaviest_shuffle_stage(spark, data_dir), "shuffle_read_bytes", "codes"
    ) == [(None, "DATA_SKEW,SPILL_PRESSURE")]
    assert values(
        jobs.stage_memory_pressure(spark, data_dir), "read_bytes", "spill_share"
    ) == [(None, 2.0)]


def test_avoidable_shuffle_requires_exactly_one_small_and_one_large_parent(
    spark, tables
):
    shuffle_write_bytes = {0: 10 << 20, 1: (10 << 20) + 1, 2: 0}
    parents = {5: [0, 1, 1, 5], 6: [0, 1, 2], 7: [1, 2], 8: [1, 3], 9: [0, 1]}
    tasks = [
        task(0, stage_id=stage_id, shuffle_write_bytes=size)
        for stage_id, size in shuffle_write_bytes.items()
    ]
    tasks += [
        task(0, stage_id=stage_id, shuffle_read_bytes=int(stage_id < 9))
        for stage_id in parents
    ]
    links = [
        {"log_id": "app", "stage_id": stage_id, "parent_stage_id": parent_id}
        for stage_id in parents
        for parent_id in parents[stage_id]
    ]
    result_df = jobs.avoidable_shuffle_joins(
        spark, tables(task_records=tasks, stage_links=links)
    )
    assert values(result_df) == [
        ("app", 5, 0, 10 << 20, 1, (10 << 20) + 1, 1000, 4, False)
    ]
