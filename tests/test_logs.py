"""Tests for parsing shipped log lines into tasks, stages and findings. The malformed lines are synthetic."""

import json
import logging

import pyarrow.parquet as pq
import pytest

from stagescope import jobs
from stagescope.errors import BadLogError
from stagescope.model import LINE_KEY
from stagescope.operators.logs import DecodedLogs
from stagescope.operators.rules import Thresholds
from stagescope.plans.archive.analysis import analyze_event_logs
from stagescope.plans.logs.excerpts import to_rolling_logs
from stagescope.plans.logs.incremental import FindingsStore
from stagescope.sources.tables import SCHEMAS, create_local_dataframe
from tests.support import (
    LAUNCH_TIME_MS,
    assert_same_rows,
    timestamp_at,
    completed,
    get_expected_rows,
    log_lines,
    collect_rows,
    skewed_stage_events,
    stage_submitted_event,
    task_end_event,
    task_start_event,
    values,
)

TRUNCATED_LINE = '{"Event": "SparkListenerTaskEnd", "Stage'

# Each case is a single-stage log: (events, (expected stage attempt, status, task IDs)).
RETRY_CASES = {
    "a completed retry replaces a failed attempt": (
        [
            task_end_event(10, 0),
            task_end_event(11, 0, attempt=1),
            completed(failure="lost"),
        ]
        + [task_end_event(12, 0, stage_attempt=1), completed(attempt=1)],
        (1, "completed", [12]),
    ),
    "a completed attempt beats a newer running one": (
        [
            task_end_event(1),
            completed(),
            stage_submitted_event(attempt=1),
            task_end_event(2, stage_attempt=1),
        ],
        (0, "completed", [1]),
    ),
    "a running attempt without tasks beats a failed one with tasks": (
        [
            task_end_event(1),
            completed(failure="lost"),
            stage_submitted_event(attempt=1),
        ],
        (1, "incomplete", []),
    ),
    "a completed attempt without tasks is passed over": (
        [task_end_event(1), completed(failure="lost"), completed(attempt=1)],
        (0, "failed", [1]),
    ),
    "a stage with only empty finished attempts disappears": (
        [stage_submitted_event(), completed()],
        None,
    ),
    "a stage seen only in failed tasks does not exist": (
        [task_end_event(1, reason="ExceptionFailure")],
        None,
    ),
    "a killed application keeps its running stage": (
        [stage_submitted_event(), task_end_event(1), TRUNCATED_LINE],
        (0, "incomplete", [1]),
    ),
    "a resubmission reopens the attempt": (
        [task_end_event(1), completed(), stage_submitted_event()],
        (0, "incomplete", [1]),
    ),
    "an empty failure reason is no failure": (
        [task_end_event(1), completed(failure="")],
        (0, "completed", [1]),
    ),
    "the highest task attempt wins": (
        [task_end_event(2, 0, attempt=1), task_end_event(1, 0)],
        (0, "incomplete", [2]),
    ),
    "the later line wins between equal attempts": (
        [task_end_event(2, 0), task_end_event(1, 0)],
        (0, "incomplete", [1]),
    ),
    "a later failure never hides a success": (
        [
            task_end_event(1, 0),
            task_end_event(2, 0, attempt=1, info={"Failed": True}),
            task_end_event(3, 0, info={"Killed": True}),
        ],
        (0, "incomplete", [1]),
    ),
    "tasks with negative ids are dropped": (
        [task_end_event(1), task_end_event(-1, 2), task_end_event(3, -1)],
        (0, "incomplete", [1]),
    ),
}


def create_log_lines_df(spark, lines):
    return create_local_dataframe(spark, lines, SCHEMAS["log_lines"])


@pytest.fixture(scope="module")
def retry_outcomes(spark):
    lines = [
        line
        for name, (events, _) in RETRY_CASES.items()
        for line in log_lines(name, events)
    ]
    logs = DecodedLogs.from_lines(create_log_lines_df(spark, lines))
    tasks = values(logs.tasks_of(logs.stages()), "log_id", "task_id")
    return {
        name: (
            attempt,
            status,
            [task_id for log_id, task_id in tasks if log_id == name],
        )
        for name, attempt, status in values(
            logs.stages(), "log_id", "stage_attempt_id", "stage_status"
        )
    }


@pytest.mark.parametrize("case", RETRY_CASES)
def test_retry_resolution(retry_outcomes, case):
    assert retry_outcomes.get(case) == RETRY_CASES[case][1]


def test_parses_task_metrics_and_applies_defaults(spark):
    events = [
        task_start_event(0),
        task_end_event(
            0,
            remote_bytes=1200,
            local_bytes=800,
            metrics={"Input Metrics": {"Bytes Read": 2_500_050_000}},
        ),
        task_end_event(1, duration=-5),
        task_end_event(2, info={"Finish Time": 0}),
        task_end_event(3, info={"Launch Time": None}),
        {**task_end_event(4), "Task Metrics": None},
    ]
    logs = DecodedLogs.from_lines(create_log_lines_df(spark, log_lines("app", events)))
    assert values(
        logs.tasks(), "task_id", "duration_ms", "shuffle_read_bytes", "input_bytes"
    ) == [
        (0, 1000, 2000, 2_500_050_000),
        (1, 0, 100, 0),
        (2, 0, 100, 0),
        (3, LAUNCH_TIME_MS + 1000, 100, 0),
        (4, 1000, 0, 0),
    ]
    assert values(logs.stages(), "stage_name", "stage_status") == [
        ("stage-0", "incomplete")
    ]


def test_overflow_in_one_log_does_not_fail_other_logs(spark, tables):
    max_long = 2**63 - 1
    info = {"Launch Time": -max_long, "Finish Time": max_long}
    metrics = {"Memory Bytes Spilled": max_long, "Disk Bytes Spilled": 1}
    overflow_events = [
        task_end_event(
            i, remote_bytes=max_long, local_bytes=i // 2, info=info, metrics=metrics
        )
        for i in range(3)
    ]
    data_dir = tables(
        log_lines=log_lines("absurd", overflow_events)
        + log_lines("sound", skewed_stage_events())
    )
    findings = values(jobs.analyze_shipped_logs(spark, data_dir), "log_id", "code")
    assert findings == [("absurd", "SPILL_PRESSURE"), ("sound", "DATA_SKEW")]


def test_rolling_files_are_ordered_numerically(spark, tables):
    lines = log_lines("app", [task_end_event(2, 0)], "events_10_app") + log_lines(
        "app", [task_end_event(1, 0)], "events_2_app"
    )
    assert values(jobs.ingest_log_tasks(spark, tables(log_lines=lines)), "task_id") == [
        (2,)
    ]


@pytest.fixture
def damaged_fleet(tables):
    return tables(
        log_lines=log_lines("sound", skewed_stage_events())
        + log_lines("killed", [*skewed_stage_events(), TRUNCATED_LINE, "", " "])
        + log_lines(
            "broken", ["", *skewed_stage_events(), TRUNCATED_LINE], "events_1_broken"
        )
        * 2
        + log_lines("broken", [completed()], "events_2_broken")
    )


def test_integrity_check_spans_rolling_files_and_writes_bad_lines(
    spark, damaged_fleet, output
):
    assert values(jobs.log_integrity(spark, damaged_fleet, output)) == [
        ("broken", 13, 1, 1, 12, "corrupt"),
        ("killed", 13, 2, 1, 11, "truncated"),
        ("sound", 10, 0, 0, None, "ok"),
    ]
    assert values(
        spark.read.parquet(f"{output}/bad_lines"),
        "file_name",
        "line_number",
        "line_text",
    ) == [
        ("events_1_broken", 12, TRUNCATED_LINE),
        ("killed", 11, TRUNCATED_LINE),
    ]


def test_quarantines_corrupt_logs_and_analyzes_truncated_logs_with_warning(
    spark, damaged_fleet, output, caplog
):
    with caplog.at_level(logging.WARNING, "stagescope"):
        findings_df = jobs.analyze_shipped_logs(spark, damaged_fleet, output)
    assert values(findings_df, "log_id", "code") == [
        ("killed", "DATA_SKEW"),
        ("sound", "DATA_SKEW"),
    ]
    assert values(
        spark.read.parquet(f"{output}/quarantine"), "log_id", "line_number"
    ) == [("broken", 12)]
    assert values(
        spark.read.parquet(f"{output}/warnings"), "log_id", "line_number"
    ) == [("killed", 11)]
    assert "killed: warning: the last line, 11, is cut off" in caplog.text
    for finding in collect_rows(spark.read.parquet(f"{output}/findings")):
        assert "shuffle bytes" in finding["explanation"]
        assert json.loads(finding["evidence"])["max_to_median"] == 9.0


@pytest.mark.parametrize("job", [jobs.analyze_shipped_logs, jobs.log_integrity])
def test_strict_mode_error_reports_corrupt_log_and_line(spark, damaged_fleet, job):
    with pytest.raises(BadLogError, match="broken.*corrupt at line 12"):
        job(spark, damaged_fleet, strict=True)


def test_strict_mode_accepts_truncated_log(spark, tables):
    data_dir = tables(
        log_lines=log_lines("killed", [stage_submitted_event(), TRUNCATED_LINE])
    )
    assert values(jobs.log_integrity(spark, data_dir, strict=True), "verdict") == [
        ("truncated",)
    ]


def test_rerun_overwrites_only_reingested_logs(spark, tables, output):
    first_batch = [
        line
        for name in ("kept", "shrunk", "spoiled")
        for line in log_lines(name, [task_end_event(1), task_end_event(2)])
    ]
    second_batch = log_lines("shrunk", [task_end_event(1)]) + log_lines(
        "spoiled", [TRUNCATED_LINE, task_end_event(1)]
    )
    jobs.ingest_log_stages(spark, tables(log_lines=first_batch), output)
    stages_df = jobs.ingest_log_stages(spark, tables(log_lines=second_batch), output)
    assert values(stages_df, "log_id", "task_count") == [("kept", 2), ("shrunk", 1)]
    tasks_df = spark.read.parquet(f"{output}/stage_tasks")
    assert values(tasks_df, "log_id", "task_id") == [
        ("kept", 1),
        ("kept", 2),
        ("shrunk", 1),
    ]


def test_reruns_leave_no_duplicates_in_parquet_and_preserve_other_loads(
    spark, tables, output
):
    for log_ids in (["other"], ["a", "b"], ["a"], ["a"]):
        lines = [
            line
            for log_id in log_ids
            for line in log_lines(log_id, [task_end_event(1)])
        ]
        jobs.ingest_log_tasks(spark, tables(log_lines=lines), output)
    arrow_table = pq.read_table(f"{output}/tasks", columns=["log_id", "load"]).sort_by(
        "log_id"
    )
    assert arrow_table.to_pydict() == {"log_id": ["a", "b", "other"], "load": [3, 3, 0]}


def test_accepts_deeply_nested_json_and_very_long_numbers(spark, tables):
    nested_json = (
        '{"Event":"Plan","tree":'
        + '{"children":[' * 3000
        + "]}" * 3000
        + ',"size":'
        + "9" * 5000
        + "}"
    )
    data_dir = tables(log_lines=log_lines("app", [nested_json, *skewed_stage_events()]))
    assert values(jobs.analyze_shipped_logs(spark, data_dir, strict=True), "code") == [
        ("DATA_SKEW",)
    ]


def test_reports_location_and_reason_for_bad_lines(spark, tables, output):
    lines = (
        log_lines("killed", [stage_submitted_event(), TRUNCATED_LINE])
        + log_lines("broken", ["", "{}{}"], "events_2_x") * 2
    )
    lines += log_lines(
        "broken", ["[]", stage_submitted_event()], "events_10_x"
    ) + log_lines("sound", [stage_submitted_event()])
    bad_lines_df = jobs.bad_line_reasons(spark, tables(log_lines=lines), output)
    assert values(bad_lines_df.drop("message")) == [
        ("broken", "events_10_x", 1, 3, "not_object", "error"),
        ("broken", "events_2_x", 2, 2, "glued", "error"),
        ("killed", "killed", 2, 2, "cut_off", "warning"),
    ]
    assert len(set(values(bad_lines_df, "message"))) == 3
    assert values(
        spark.read.parquet(f"{output}/quarantine"), "line_number", "detail"
    ) == [(2, "events_2_x: glued")]


def test_analyze_one_stage_records_thresholds_and_logs_missing_the_stage(
    spark, tables, output
):
    data_dir = tables(
        log_lines=log_lines("has", skewed_stage_events(5) + skewed_stage_events(6))
        + log_lines("lacks", skewed_stage_events(6))
    )
    findings_df = jobs.analyze_one_stage(
        spark,
        data_dir,
        output,
        stage_id=5,
        thresholds=Thresholds(max_to_median_ratio=8.5),
    )
    assert values(findings_df, "log_id", "stage_id", "code") == [
        ("has", 5, "DATA_SKEW")
    ]
    assert values(spark.read.parquet(f"{output}/stage_not_found")) == [("lacks",)]
    [(evidence,)] = values(spark.read.parquet(f"{output}/findings"), "evidence")
    assert json.loads(evidence)["threshold_max_to_median"] == 8.5


def test_excerpts_reproduce_original_stage_findings(spark, sample, tables, output):
    jobs.extract_stage_evidence(
        spark,
        tables(log_lines=log_lines("from/an earlier run.gz", skewed_stage_events())),
        output,
    )
    extracted_stages = set(
        values(jobs.extract_stage_evidence(spark, sample, output), "log_id", "stage_id")
    )
    columns = [
        "stage_id",
        "code",
        "finding_order",
        "stage_name",
        "stage_status",
        "task_count",
    ]
    expected = [
        {
            "log_path": f"eventlog_v2_{row['log_id']}",
            **{column: row[column] for column in columns},
        }
        for row in get_expected_rows(sample, "analyze_shipped_logs")
        if (row["log_id"], row["stage_id"]) in extracted_stages
    ]
    assert expected
    assert_same_rows(
        analyze_event_logs(spark, f"{output}/excerpts/_logs").filter("code != 'NONE'"),
        expected,
    )


def test_long_excerpt_rolls_over_into_multiple_files(spark):
    rows = [("a.gz", number, f"line {number}") for number in (25, 3, 1)]
    lines_df = spark.createDataFrame(
        rows, "log_id string, line_number bigint, line_text string"
    )
    assert values(to_rolling_logs(lines_df, lines_per_file=2)) == [
        ("eventlog_v2_a%2Egz/appstatus_a%2Egz", b""),
        ("eventlog_v2_a%2Egz/events_1_a%2Egz", b"line 1\nline 3\n"),
        ("eventlog_v2_a%2Egz/events_2_a%2Egz", b"line 25\n"),
    ]


def test_spark_event_log_reader_accepts_excerpt_at_stored_path(spark, tables, output):
    jobs.extract_stage_evidence(
        spark,
        tables(log_lines=log_lines("long" * 99, [""] * 2500 + skewed_stage_events())),
        output,
    )
    [(path,)] = set(values(spark.read.parquet(f"{output}/excerpts"), "excerpt_path"))
    log_dir = spark._jvm.org.apache.hadoop.fs.Path(f"{output}/excerpts/{path}")
    reader_factory = spark._jvm.org.apache.spark.deploy.history.EventLogFileReader
    reader = reader_factory.apply(
        log_dir.getFileSystem(spark._jsc.hadoopConfiguration()), log_dir
    ).get()
    assert reader.completed() and reader.listEventLogFiles().size() == 1


def test_exported_records_produce_same_findings_as_source_logs(spark, sample, output):
    jobs.export_log_records(spark, sample, output)
    findings_df = jobs.diagnose_stages(spark, output).drop("finding_rank")
    expected = [
        {column: row[column] for column in findings_df.columns}
        for row in get_expected_rows(sample, "analyze_shipped_logs")
    ]
    assert_same_rows(findings_df, expected)
    assert jobs.stage_critical_path(spark, output).filter("path_stages > 1").count() > 0


class TestIncrementalLoads:
    def test_late_arriving_lines_add_retract_and_invalidate_findings(
        self, spark, output
    ):
        balancing_events = [
            task_end_event(task_id, duration=9000, remote_bytes=5000)
            for task_id in range(10, 20)
        ]
        logs = {
            "raised": (log_lines("raised", skewed_stage_events()), 8),
            "withdrawn": (
                log_lines("withdrawn", skewed_stage_events() + balancing_events),
                10,
            ),
            "spoiled": (
                log_lines(
                    "spoiled", [*skewed_stage_events(), TRUNCATED_LINE, completed()]
                ),
                11,
            ),
            "untouched": (log_lines("untouched", skewed_stage_events()), 10),
        }
        first_batch = [
            line for lines, split_index in logs.values() for line in lines[:split_index]
        ]
        second_batch = [
            line for lines, split_index in logs.values() for line in lines[split_index:]
        ] + first_batch[:3]
        store = FindingsStore(spark, output)
        store.apply(create_log_lines_df(spark, first_batch), "first")
        assert values(store.findings.read(), "log_id") == [
            ("spoiled",),
            ("untouched",),
            ("withdrawn",),
        ]
        for _ in range(2):
            store.apply(create_log_lines_df(spark, second_batch * 2), "second")
        assert values(store.findings.read(), "log_id") == [("raised",), ("untouched",)]
        assert len(values(store.lines.read(), *LINE_KEY)) == sum(
            len(lines) for lines, _ in logs.values()
        )
        recomputed_df = spark.read.parquet(f"{output}/findings/since=1/batch=1")
        assert ("untouched",) not in values(recomputed_df, "log_id")

    def test_failed_load_is_not_visible_until_recovered(
        self, spark, output, monkeypatch
    ):
        def raise_connection_error(*_):
            raise ConnectionError

        store = FindingsStore(spark, output)
        store.apply(
            create_log_lines_df(spark, log_lines("a", skewed_stage_events())), "first"
        )
        monkeypatch.setattr(store.findings, "replace", raise_connection_error)
        with pytest.raises(ConnectionError):
            store.apply(
                create_log_lines_df(spark, log_lines("b", skewed_stage_events())),
                "second",
            )

        resumed_store = FindingsStore(spark, output)
        assert resumed_store.finished_loads() == {"first"}
        assert values(resumed_store.findings.read(), "log_id") == [("a",)]
        resumed_store.apply(
            create_log_lines_df(spark, log_lines("c", skewed_stage_events())), "third"
        )
        assert values(resumed_store.findings.read(), "log_id") == [
            ("a",),
            ("b",),
            ("c",),
        ]

    def test_rerun_skips_loaded_weeks_unless_they_have_new_lines(
        self, spark, tables, output
    ):
        initial_lines = log_lines("a", skewed_stage_events()) + log_lines(
            "b", skewed_stage_events(), received_at=timestamp_at(days=7)
        )
        new_lines = log_lines(
            "c", skewed_stage_events(), received_at=timestamp_at(days=13)
        )
        jobs.incremental_diagnosis_refresh(
            spark, tables(log_lines=initial_lines), output
        )
        findings_df = jobs.incremental_diagnosis_refresh(
            spark, tables(log_lines=initial_lines + new_lines), output
        )
        assert values(findings_df, "log_id") == [("a",), ("b",), ("c",)]
        assert values(FindingsStore(spark, output).loads.read()) == [
            ("week of 2026-03-02, 10 lines",),
            ("week of 2026-03-09, 10 lines",),
            ("week of 2026-03-09, 20 lines",),
        ]
