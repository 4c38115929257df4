"""Tests that compare the event log audit jobs with hand-computed results. The corrupt log line is synthetic."""

from datetime import timedelta

import pytest

from stagescope import jobs
from tests.support import (
    LAUNCH_TIME_MS,
    BASE_TIME,
    completed,
    log_files,
    log_lines,
    run,
    skewed_stage_events,
    stage_submitted_event,
    task,
    task_end_event,
    values,
    write_tables,
)

STAGE_NAME = "join at job.py:7"


def settings(aqe_enabled, broadcast_threshold):
    properties = {
        "spark.sql.adaptive.enabled": aqe_enabled,
        "spark.sql.autoBroadcastJoinThreshold": broadcast_threshold,
    }
    return {"Event": "SparkListenerEnvironmentUpdate", "Spark Properties": properties}


def sql_plan_event(event_type, physical_plan):
    return {
        "Event": f"ui.SparkListenerSQL{event_type}",
        "executionId": 0,
        "physicalPlanDescription": physical_plan,
    }


LOGS = {
    "retried": [
        {"Event": "SparkListenerLogStart", "Spark Version": "4.0.0"},
        {"Event": "SparkListenerLogStart", "Spark Version": "later"},
        settings("true", "10MB"),
        settings(" FALSE ", "-1"),
        sql_plan_event("ExecutionStart", "SortMergeJoin xJoin2 Joined"),
        sql_plan_event(
            "AdaptiveExecutionUpdate",
            "SortMergeJoin(skew=true) BroadcastHashJoin SortMergeJoin",
        ),
        sql_plan_event("AdaptiveExecutionUpdate", None),
        stage_submitted_event(),
        task_end_event(1, 0),
        completed(failure="lost"),
        stage_submitted_event(attempt=1),
        task_end_event(2, 0, stage_attempt=1, duration=200),
        task_end_event(
            3, 0, stage_attempt=1, attempt=1, duration=300, info={"Speculative": True}
        ),
        task_end_event(
            4,
            1,
            stage_attempt=1,
            duration=400,
            reason="TaskKilled",
            info={"Killed": True, "Failed": True},
        ),
        task_end_event(5, 1, stage_attempt=2, duration=500, reason="success"),
        task_end_event(-1, 2, duration=600),
        completed(attempt=1),
        completed(9),
    ],
    "corrupt": ["not json", settings("true", "-1"), stage_submitted_event()],
    "blank": [""],
    "waiting": [stage_submitted_event()],
    "scan": [
        settings("false", None),
        task_end_event(1, remote_bytes=0),
        task_end_event(2, remote_bytes=0),
    ],
    "even": [task_end_event(1), task_end_event(2)],
}
RUN_MODE_LOG_PAIRS = [
    ("baseline", "retried"),
    ("aqe", "retried"),
    ("aqe", "corrupt"),
    ("baseline", None),
    ("salted", "scan"),
]

LOGGED_FIELDS = ["Launch Time", "Finish Time", "Executor Run Time"]
ABSENT_FIELDS = [
    "JVM GC Time",
    "Memory Bytes Spilled",
    "Disk Bytes Spilled",
    "Total Records Read",
    "Bytes Read",
]

EXPECTED_RESULTS = {
    "stage_attempt_history": [
        ("even", 0, 0, "stage-0", "incomplete", 2, 0, None, True, True),
        ("retried", 0, 0, STAGE_NAME, "failed", 1, 2, "lost", True, False),
        ("retried", 0, 1, STAGE_NAME, "completed", 1, 2, None, True, True),
        ("retried", 9, 0, "stage-9", "completed", 0, 1, None, False, False),
        ("scan", 0, 0, "stage-0", "incomplete", 2, 0, None, True, True),
        ("waiting", 0, 0, STAGE_NAME, "incomplete", 0, 1, None, True, True),
    ],
    "task_attempt_outcomes": [
        ("even", "used", "Success", 2, 0, 2000),
        ("retried", "discarded_attempt", "Success", 1, 0, 1000),
        ("retried", "failed", "success", 1, 0, 500),
        ("retried", "invalid_ids", "Success", 1, 0, 600),
        ("retried", "killed", "TaskKilled", 1, 0, 400),
        ("retried", "superseded", "Success", 1, 0, 200),
        ("retried", "used", "Success", 1, 1, 300),
        ("scan", "used", "Success", 2, 0, 2000),
    ],
    "metric_coverage_by_version": sorted(
        [("4.0.0", field, 3, 0, 0) for field in [*LOGGED_FIELDS, "Remote Bytes Read"]]
        + [("4.0.0", field, 3, 3, 0) for field in ABSENT_FIELDS]
        + [("unknown", field, 4, 0, 0) for field in LOGGED_FIELDS]
        + [("unknown", field, 4, 4, 0) for field in ABSENT_FIELDS]
        + [("unknown", "Remote Bytes Read", 4, 0, 2)]
    ),
    "no_signal_triage": [
        ("blank", "no_stages", 0, 0, None),
        ("corrupt", "corrupt_log", 0, 0, None),
        ("even", "below_thresholds", 1, 2, 1.0),
        ("retried", "single_task_stages", 1, 1, None),
        ("scan", "no_shuffle", 1, 2, 1.0),
        ("waiting", "no_successful_tasks", 1, 0, None),
    ],
    "run_control_audit": [
        (1, "baseline", "false", "-1", "controlled"),
        (2, "aqe", "false", "-1", "adaptive_wrong"),
        (3, "aqe", "true", "-1", "controlled"),
        (4, "baseline", None, None, "not_logged"),
        (5, "salted", "false", None, "broadcast_allowed"),
    ],
    "logged_join_check": [
        (
            "retried",
            0,
            2,
            "SortMergeJoin,xJoin",
            "BroadcastHashJoin,SortMergeJoin",
            True,
            True,
        )
    ],
    "run_log_check": [
        (1, "lines", "retried", 1, "ok"),
        (2, "lines", "retried", 1, "ok"),
        (3, "lines", "corrupt", 1, "ok"),
        (4, "lines", None, 0, "no_log"),
        (5, "lines", "scan", 1, "ok"),
        (6, "files", None, 2, "many_logs"),
        (7, "records", None, 0, "no_log"),
        (None, "files", "run-7/a", 1, "unclaimed"),
        *[
            (None, "lines", log_id, 1, "unclaimed")
            for log_id in ("blank", "even", "waiting")
        ],
        (None, "records", "app", 1, "unclaimed"),
    ],
}


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    runs = [
        run(run_id, mode, capture="lines", log_id=log_id)
        for run_id, (mode, log_id) in enumerate(RUN_MODE_LOG_PAIRS, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("fleet"),
        log_lines=[
            line
            for log_id, events in LOGS.items()
            for line in log_lines(log_id, events)
        ]
        * 2,
        log_files=log_files(dict.fromkeys(["run-6/a", "run-6/b.lz4", "run-7/a"], b"")),
        job_runs=[*runs, run(6, capture="files"), run(7, log_id="even")],
        task_records=[task(1)],
    )


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, fleet, job):
    assert values(getattr(jobs, job)(spark, fleet)) == EXPECTED_RESULTS[job]


def task_attempt_end_event(
    task_id, stage_id, start_s, end_s, *, copy=False, reason="Success", stage_attempt=0
):
    task_info = {
        "Launch Time": LAUNCH_TIME_MS + 1000 * start_s,
        "Finish Time": LAUNCH_TIME_MS + 1000 * end_s,
        "Speculative": copy,
    }
    ids = {"stage_id": stage_id, "stage_attempt": stage_attempt, "attempt": int(copy)}
    return task_end_event(
        task_id,
        7,
        **ids,
        duration=1000 * (end_s - start_s),
        reason=reason,
        info=task_info,
    )


def test_speculation_credits_earliest_success_and_counts_other_concurrent_attempts_as_waste(
    spark, tables
):
    speculation_loses = [
        task_attempt_end_event(11, 1, 6, 14, copy=True),
        task_attempt_end_event(10, 1, 0, 10),
    ]
    speculation_wins = [
        task_attempt_end_event(20, 2, 0, 5, reason="Lost"),
        task_attempt_end_event(21, 2, 5, 95, reason="Killed"),
        task_attempt_end_event(22, 2, 80, 94, copy=True),
    ]
    retried_skewed_stage = [
        *skewed_stage_events(3),
        task_attempt_end_event(30, 3, 4, 9, copy=True, reason="Killed"),
        task_attempt_end_event(31, 3, 20, 21, copy=True, stage_attempt=1),
        completed(3, 1),
    ]
    result = jobs.speculation_payoff(
        spark,
        tables(
            log_lines=log_lines(
                "app", speculation_loses + speculation_wins + retried_skewed_stage
            )
        ),
    )
    assert values(result.drop("log_id", "stage_name")) == [
        (1, 0, False, 1, 0, 8000, False),
        (2, 0, False, 1, 1, 90_000, False),
        (3, 0, True, 1, 0, 5000, True),
        (3, 1, False, 1, 1, 0, False),
    ]


def test_export_preserves_submission_only_fields_and_quarantines_duplicate_task_id(
    spark, tables, output
):
    start_event = stage_submitted_event(2)
    end_event = completed(2)
    start_event["Stage Info"] |= {
        "Submission Time": LAUNCH_TIME_MS,
        "Parent IDs": [0, 1],
    }
    end_event["Stage Info"] |= {"Completion Time": LAUNCH_TIME_MS + 5000}
    data_dir = tables(
        log_lines=log_lines(
            "app",
            [
                start_event,
                task_end_event(4, 1, stage_id=2),
                task_end_event(4, 0, stage_id=2),
                end_event,
            ],
        )
    )
    stages = jobs.export_log_records(spark, data_dir, output)
    assert values(stages, "submitted_at", "completed_at") == [
        (BASE_TIME, BASE_TIME + timedelta(seconds=5))
    ]
    assert values(spark.read.parquet(f"{output}/stage_links.parquet")) == [
        ("app", 2, 0),
        ("app", 2, 1),
    ]
    assert values(spark.read.parquet(f"{output}/task_records.parquet"), "task_id") == [
        (4,)
    ]
    assert values(
        spark.read.parquet(f"{output}/quarantined_tasks"), "task_id", "task_index"
    ) == [(4, 1)]
