"""Test that larger tables produce more tasks rather than larger tasks, using Spark event log metrics."""

import pyarrow.parquet as pq
import pytest

from stagescope import jobs
from stagescope.operators.joins import find_hot_keys
from stagescope.operators.logs import DecodedLogs
from stagescope.plans.joins.comparison import verify_runs
from stagescope.plans.joins.modes import MODES, read_join_tables, run_join
from stagescope.session import ROWS_PER_TASK, scoped_settings
from stagescope.sources.archive import Archive
from stagescope.sources.recording import recorded_events
from stagescope.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_expected_rows,
    collect_rows,
    stage,
    task,
    write_tables,
)

ROWS = 3000
TARGET_ROWS_PER_TASK = 250
# Allow headroom because hash partitioning doesn't distribute rows evenly.
MAX_TASK_ROWS = 3 * TARGET_ROWS_PER_TASK
LARGE_ROW_COUNT = 18_000
# An input split targets 8x the rows per task, but is sized in bytes and ends on a row group boundary.
MAX_SPLIT_ROWS = 12 * TARGET_ROWS_PER_TASK


@pytest.fixture
def measured(spark, tmp_path):
    """Provide a function that runs a job and returns its rows and the max shuffle records read by any task."""

    def run_and_measure(job, data_dir):
        with scoped_settings(
            spark, {ROWS_PER_TASK: str(TARGET_ROWS_PER_TASK)}
        ), recorded_events(spark, str(tmp_path)):
            rows = collect_rows(job(spark, data_dir))
        tasks_df = DecodedLogs.from_archive(
            Archive.open(spark, str(tmp_path), depth=1)
        ).tasks()
        return rows, tasks_df.selectExpr("max(shuffle_read_records)").first()[0]

    return run_and_measure


@pytest.fixture(scope="module")
def join_input(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("join"),
        join_facts=[
            {"fact_id": fact_id, "join_key": fact_id % 300, "fact_value": 2}
            for fact_id in range(ROWS)
        ],
        join_dims=[{"join_key": key, "dim_value": 3} for key in range(300)],
    )


def test_join_comparison_limits_task_size(measured, join_input):
    rows, max_records_read = measured(jobs.compare_join_mitigations, join_input)
    totals = [
        (
            row["row_count"],
            row["fact_value_sum"],
            row["dim_value_sum"],
            row["results_equal"],
        )
        for row in rows
    ]
    assert totals == [(ROWS, 2 * ROWS, 3 * ROWS, True)] * 3
    assert max_records_read <= MAX_TASK_ROWS


def test_join_profiling_limits_task_size(measured, join_input):
    rows, max_records_read = measured(jobs.profile_join_mitigations, join_input)
    assert [
        (row["row_count"], row["results_equal"], row["task_count"]) for row in rows
    ] == [(ROWS, True, 32)] * 3
    assert max_records_read <= MAX_TASK_ROWS


@pytest.fixture(scope="module")
def fleet(tmp_path_factory) -> str:
    """Write 10 applications, one per day, each with the same 10 stages of 30 tasks (first task skewed)."""
    stages = [
        (f"app-{day}", day, stage_id) for day in range(10) for stage_id in range(10)
    ]
    return write_tables(
        tmp_path_factory.mktemp("fleet"),
        stage_records=[
            stage(
                stage_id,
                f"step {stage_id}",
                log_id=log_id,
                submitted_at=timestamp_at(days=day),
            )
            for log_id, day, stage_id in stages
        ],
        task_records=[
            task(
                task_id,
                size,
                log_id=log_id,
                stage_id=stage_id,
                shuffle_read_bytes=size,
                launched_at=timestamp_at(days=day),
            )
            for log_id, day, stage_id in stages
            for task_id, size in enumerate([900] + [100] * 29)
        ],
    )


def test_anomaly_scoring_limits_task_size(measured, fleet):
    rows, max_records_read = measured(jobs.stage_anomaly_scores, fleet)
    assert [(row["learned_from"], row["anomaly_score"]) for row in rows] == [
        (10, pytest.approx(0))
    ] * 100
    assert max_records_read <= MAX_TASK_ROWS


def test_stage_tail_time_limits_task_size(measured, fleet):
    rows, max_records_read = measured(jobs.stage_tail_time, fleet)
    assert_same_rows(rows, get_expected_rows(fleet, "stage_tail_time"))
    assert [row["solo_ms"] for row in rows] == [800] * 100
    assert max_records_read <= MAX_TASK_ROWS


def test_recurring_findings_limits_task_size(measured, fleet):
    rows, max_records_read = measured(jobs.recurring_stage_findings, fleet)
    assert_same_rows(rows, get_expected_rows(fleet, "recurring_stage_findings"))
    assert [row["flagged_logs"] for row in rows] == [10] * 10
    assert max_records_read <= MAX_TASK_ROWS


def test_daily_trend_limits_task_size(measured, fleet):
    rows, max_records_read = measured(jobs.daily_finding_trend, fleet)
    assert_same_rows(rows, get_expected_rows(fleet, "daily_finding_trend"))
    assert [row["skew_stages"] for row in rows] == [10] * 10
    assert max_records_read <= MAX_TASK_ROWS


@pytest.fixture
def buffered(spark, tmp_path):
    """Provide a function that runs a job and returns its rows and the max shuffle records written by any task."""

    def run_and_measure(job, data_dir):
        # Spark uses openCostInBytes as the minimum split size, and the default is larger than these tables.
        settings = {
            ROWS_PER_TASK: str(TARGET_ROWS_PER_TASK),
            "spark.sql.files.openCostInBytes": "1",
        }
        with scoped_settings(spark, settings), recorded_events(spark, str(tmp_path)):
            rows = collect_rows(job(spark, data_dir))
        assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
        lines_df = Archive.open(spark, str(tmp_path), depth=1).lines()
        records_written_expr = (
            """regexp_extract(line_text, '"Shuffle Records Written":([0-9]+)')"""
        )
        return (
            rows,
            lines_df.selectExpr(
                f"max(try_cast({records_written_expr} as bigint))"
            ).first()[0],
        )

    return run_and_measure


def rewrite_with_small_row_groups(data_dir: str, table: str) -> str:
    path = f"{data_dir}/{table}.parquet"
    pq.write_table(
        pq.read_table(path),
        path,
        row_group_size=TARGET_ROWS_PER_TASK,
        use_dictionary=False,
        compression="none",
    )
    return data_dir


@pytest.fixture(scope="module")
def large_fleet(tmp_path_factory) -> str:
    """Write 60 applications, one per day, each with the same 10 stages of 30 tasks (first task skewed)."""
    stages = [
        (f"app-{day}", day, stage_id) for day in range(60) for stage_id in range(10)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("large_fleet"),
        stage_records=[
            stage(
                stage_id,
                f"step {stage_id}",
                log_id=log_id,
                submitted_at=timestamp_at(days=day),
            )
            for log_id, day, stage_id in stages
        ],
        task_records=[
            task(
                task_id,
                size,
                log_id=log_id,
                stage_id=stage_id,
                shuffle_read_bytes=size,
                launched_at=timestamp_at(days=day),
            )
            for log_id, day, stage_id in stages
            for task_id, size in enumerate([900] + [100] * 29)
        ],
    )
    return rewrite_with_small_row_groups(data_dir, "task_records")


def test_stage_tail_time_limits_split_size(buffered, large_fleet):
    rows, max_records_written = buffered(jobs.stage_tail_time, large_fleet)
    assert_same_rows(rows, get_expected_rows(large_fleet, "stage_tail_time"))
    assert sum(row["timed_tasks"] for row in rows) == LARGE_ROW_COUNT
    assert max_records_written <= MAX_SPLIT_ROWS


def test_hot_key_join_verification_limits_split_size(spark, buffered, tables, output):
    data_dir = tables(
        join_facts=[
            {"fact_id": fact_id, "join_key": 0, "fact_value": 2}
            for fact_id in range(LARGE_ROW_COUNT)
        ],
        join_dims=[{"join_key": 0, "dim_value": 3}],
    )
    with scoped_settings(spark, {ROWS_PER_TASK: str(TARGET_ROWS_PER_TASK)}):
        runs = [
            run_join(*read_join_tables(spark, data_dir), mode, output) for mode in MODES
        ]
    rows, max_records_written = buffered(lambda *_: verify_runs(runs), data_dir)
    assert [(row["row_count"], row["results_equal"]) for row in rows] == [
        (LARGE_ROW_COUNT, True)
    ] * 3
    assert max_records_written <= MAX_SPLIT_ROWS


def test_find_hot_keys_limits_split_size(buffered, tables):
    facts = [
        {"fact_id": fact_id, "join_key": fact_id if fact_id % 10 else 0}
        for fact_id in range(LARGE_ROW_COUNT)
    ]

    def get_hot_key_counts(spark, data_dir):
        hot_key_counts = find_hot_keys(
            read_table(spark, data_dir, "join_facts"), "join_key"
        )
        return spark.createDataFrame(
            list(hot_key_counts.items()), "key bigint, rows bigint"
        )

    rows, max_records_written = buffered(
        get_hot_key_counts,
        rewrite_with_small_row_groups(tables(join_facts=facts), "join_facts"),
    )
    assert rows == [{"key": 0, "rows": LARGE_ROW_COUNT // 10}]
    assert max_records_written <= MAX_SPLIT_ROWS


def test_recurring_findings_limits_split_size(buffered, large_fleet):
    rows, max_records_written = buffered(jobs.recurring_stage_findings, large_fleet)
    assert_same_rows(rows, get_expected_rows(large_fleet, "recurring_stage_findings"))
    assert [row["flagged_logs"] for row in rows] == [60] * 10
    assert max_records_written <= MAX_SPLIT_ROWS


@pytest.mark.parametrize(
    "job", [jobs.daily_finding_trend, jobs.recurring_stage_findings]
)
def test_stage_records_join_limits_task_size(spark, measured, tables, job):
    stages = [
        (f"app-{day}", day, stage_id)
        for day in range(20)
        for stage_id in range(ROWS // 20)
    ]
    data_dir = tables(
        stage_records=[
            stage(
                stage_id,
                f"step {stage_id % 2}",
                log_id=log_id,
                submitted_at=timestamp_at(days=day),
            )
            for log_id, day, stage_id in stages
        ],
        task_records=[
            task(
                task_id, size, log_id=log_id, stage_id=stage_id, shuffle_read_bytes=size
            )
            for log_id, _, stage_id in stages[::25]
            for task_id, size in enumerate([900] + [100] * 29)
        ],
    )
    rows, max_records_read = measured(job, data_dir)
    assert rows
    assert_same_rows(rows, get_expected_rows(data_dir, job.__name__))
    assert max_records_read <= MAX_TASK_ROWS
    assert (
        "Broadcast"
        not in job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    )
