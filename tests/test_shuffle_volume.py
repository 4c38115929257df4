"""Tests that per-stage jobs shuffle each task row about once, even with edge-case rows. All records are synthetic."""

import random

import pytest

from stagescope import jobs
from stagescope.model import STAGE_KEY, TASK_KEY, TASK_METRICS
from stagescope.session import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    ROWS_PER_TASK,
    scoped_settings,
)
from stagescope.sources.archive import Archive
from stagescope.sources.recording import recorded_events
from stagescope.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    collect_rows,
    stage,
    task,
    values,
    write_tables,
)

TASK_METRIC_COLUMNS = ["duration_ms", "shuffle_read_bytes", "shuffle_read_records"]
HOT_ROWS = 2000
# Disable partition coalescing and automatic broadcast joins to simulate a large table.
LARGE_INPUT_CONF = {
    MAX_GROUP_ROWS: "200",
    ROWS_PER_TASK: "600",
    "spark.sql.shuffle.partitions": "100",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
CONF_BY_SCENARIO = {
    "ordinary": {},
    "hot": {MAX_GROUP_ROWS: "3"},
    "hot without broadcasts": {MAX_GROUP_ROWS: "3", MAX_BROADCAST_BYTES: "0"},
}


@pytest.fixture(scope="module", params=[100, HOT_ROWS], ids=["even", "one hot stage"])
def fleet(request, tmp_path_factory) -> str:
    """Write one stage with ``request.param`` tasks and 119 with 100 each, appending a duplicate of every 100th task."""
    rng = random.Random(1)
    tasks = [
        task(
            task_id,
            stage_id=stage_id,
            **{name: rng.randrange(1 << 19, 1 << 21) for name in TASK_METRICS},
        )
        for stage_id, task_count in enumerate([request.param] + [100] * 119)
        for task_id in range(task_count)
    ]
    return write_tables(
        tmp_path_factory.mktemp("fleet"),
        task_records=tasks + tasks[::100],
        stage_records=map(stage, range(120)),
    )


@pytest.fixture
def shuffled(spark, fleet, tmp_path_factory):
    """Provide a function that runs a job on ``fleet`` and returns (rows, shuffle ratio, max records read by a task).

    The ratio is the job's shuffle write bytes relative to a single shuffle of the task key and ``metrics`` columns.
    """

    def profile_job(job):
        event_log_dir = str(tmp_path_factory.mktemp("events"))
        with scoped_settings(spark, LARGE_INPUT_CONF), recorded_events(
            spark, event_log_dir
        ):
            rows = collect_rows(job(spark, fleet))
        bytes_written_expr, records_read_expr = [
            f"""try_cast(regexp_extract(line_text, '"{counter}":([0-9]+)') as bigint)"""
            for counter in ("Shuffle Bytes Written", "Total Records Read")
        ]
        lines_df = Archive.open(spark, event_log_dir, depth=1).lines()
        return (
            rows,
            *lines_df.selectExpr(
                f"sum({bytes_written_expr})", f"max({records_read_expr})"
            ).first(),
        )

    def measure_shuffle(job, metrics):
        tasks_df = read_table(spark, fleet, "task_records").select(*TASK_KEY, *metrics)
        _, baseline_bytes, _ = profile_job(lambda *_: tasks_df.repartition(*STAGE_KEY))
        rows, shuffle_bytes, max_records_read = profile_job(job)
        return rows, shuffle_bytes / baseline_bytes, max_records_read

    return measure_shuffle


@pytest.fixture(params=CONF_BY_SCENARIO)
def any_limits(request, spark):
    with scoped_settings(spark, CONF_BY_SCENARIO[request.param]):
        yield


@pytest.fixture(scope="module")
def odd_rows(tmp_path_factory) -> str:
    """Write edge cases: null and extreme IDs, duplicates, null metrics, an empty stage and orphaned tasks."""
    task_specs = [
        (2**63 - 1, 7, 3),
        (None, 1, None),
        (-1, 5, 2),
        (None, 1, None),
        (-1, 5, 2),
    ]
    tasks = [
        task(
            task_id,
            duration,
            log_id=log_id,
            stage_id=stage_id,
            shuffle_read_bytes=shuffle_bytes,
        )
        for task_id, duration, shuffle_bytes in task_specs
        for log_id, stage_id in [("app", 0), ("", 0), (None, 0), ("app", None)]
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd_rows"),
        task_records=tasks + [task(4, 0, stage_id=1)] * 3,
        stage_records=[
            stage(0, "wide"),
            stage(0, "wide"),
            stage(2, "idle"),
            stage(0, "lost", log_id=None),
        ],
    )


def test_task_lists_shuffle_each_task_about_once(shuffled, fleet):
    rows, shuffle_ratio, max_records_read = shuffled(
        jobs.stage_task_lists, TASK_METRICS
    )
    assert_same_rows(rows, get_expected_rows(fleet, "stage_task_lists"))
    assert shuffle_ratio < 1.5
    assert max_records_read < HOT_ROWS


def test_task_lists_handle_edge_case_rows(spark, odd_rows, any_limits):
    expected_tasks = (3, [None, -1, 2**63 - 1], [1, 5, 7])
    assert values(jobs.stage_task_lists(spark, odd_rows)) == [
        ("", 0, 0, "stage-0", "incomplete", *expected_tasks),
        ("app", 0, 0, "wide", "completed", *expected_tasks),
        ("app", 1, 0, "stage-1", "incomplete", 1, [4], [0]),
        ("app", 2, 0, "idle", "completed", 0, [], []),
        ("app", None, 0, None, "incomplete", *expected_tasks),
        (None, 0, 0, "lost", "completed", 0, [], []),
        (None, 0, 0, "stage-0", "incomplete", *expected_tasks),
    ]


def test_duration_data_fit_shuffles_each_task_about_once(shuffled, fleet):
    rows, shuffle_ratio, max_records_read = shuffled(
        jobs.duration_data_fit, TASK_METRIC_COLUMNS
    )
    assert_same_rows(rows, get_expected_rows(fleet, "duration_data_fit"))
    assert shuffle_ratio < 1.5
    assert max_records_read < HOT_ROWS


def test_duration_data_fit_handles_edge_case_rows(spark, odd_rows, any_limits):
    expected_fit = ("bytes", 3, pytest.approx(2), pytest.approx(1))
    stage_keys = [("", 0), ("app", 0), ("app", None), (None, 0)]
    assert values(jobs.duration_data_fit(spark, odd_rows)) == [
        (*key, *expected_fit) for key in stage_keys
    ]
