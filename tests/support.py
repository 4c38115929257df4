"""Test data builders and result comparison helpers. All logs and records built here are synthetic."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stagescope.plain_sql import build_sql
from stagescope.session import MAX_GROUP_ROWS, MAX_SPLIT_BYTES
from stagescope.sources.tables import SCHEMAS

BASE_TIME = datetime(2026, 3, 2, tzinfo=timezone.utc)
LAUNCH_TIME_MS = 1_772_409_600_000

# Low limits make small tables exercise the code paths for skewed groups, large files and non-broadcast joins.
LOW_LIMITS_CONF = {
    MAX_GROUP_ROWS: "12",
    MAX_SPLIT_BYTES: "3000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def timestamp_at(**offset) -> datetime:
    return BASE_TIME + timedelta(**offset)


def arrow_schema(table: str) -> pa.Schema:
    columns = (
        SCHEMAS[table]
        .replace(" timestamp", " timestamptz")
        .replace("array<struct<", "struct(")
    )
    with duckdb.connect() as conn:
        conn.execute("set timezone = 'UTC'")
        conn.execute(
            f"create table shape ({columns.replace('>>', ')[]').replace(':', '')})"
        )
        return conn.table("shape").to_arrow_table().schema


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    for table, rows in tables.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("set timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table().to_pylist()


def get_expected_rows(data_dir: str, name: str) -> list[dict]:
    return run_duckdb_query(data_dir, build_sql(name))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, selecting only ``columns`` if given."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def read_text_output(output_dir: str) -> str:
    return "".join(
        part.read_text(encoding="utf-8")
        for part in sorted(Path(output_dir).glob("part-*"))
    )


def read_json_output(output_dir: str) -> list[dict]:
    return [
        json.loads(line) for line in read_text_output(output_dir).split("\n") if line
    ]


def assert_same_rows(
    actual: DataFrame | Sequence[Mapping], expected: Sequence[Mapping]
) -> None:
    """Assert equal columns and rows (any row order, counting duplicates), comparing doubles to nine digits."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    sorted_rows = [
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: Iterable) -> list:
    def round_if_float(value):
        return float(f"{value:.7g}") if isinstance(value, float) else value

    return [
        (
            (2,)
            if value is None
            else (1,) if value != value else (0, round_if_float(value))
        )
        for value in row
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def task(
    task_id: int,
    duration: int = 1000,
    *,
    log_id: str = "app",
    stage_id: int = 0,
    **columns,
) -> dict:
    """Build a ``task_records`` row. Unspecified metrics are null."""
    ids = {"log_id": log_id, "stage_id": stage_id, "task_id": task_id}
    return {**ids, "duration_ms": duration, "executor_run_time_ms": duration, **columns}


def stage(
    stage_id: int, name: str = "count at job.py:1", *, log_id: str = "app", **columns
) -> dict:
    """Build a ``stage_records`` row."""
    ids = {"log_id": log_id, "stage_id": stage_id, "stage_attempt_id": 0}
    return {**ids, "stage_name": name, "stage_status": "completed", **columns}


def run(run_id: int, mode: str = "baseline", **columns) -> dict:
    """Build a ``job_runs`` row."""
    defaults = {
        "experiment_id": 1,
        "workload": "nightly",
        "capture": "records",
        "result_saved": True,
    }
    return {
        "run_id": run_id,
        "run_mode": mode,
        "started_at": BASE_TIME,
        **defaults,
        **columns,
    }


def task_end_event(
    task_id: int,
    index: int | None = None,
    *,
    stage_id: int = 0,
    stage_attempt: int = 0,
    attempt: int = 0,
    duration: int = 1000,
    remote_bytes: int = 100,
    local_bytes: int = 0,
    reason: str = "Success",
    info: Mapping | None = None,
    metrics: Mapping | None = None,
) -> dict:
    return {
        "Event": "SparkListenerTaskEnd",
        "Stage ID": stage_id,
        "Stage Attempt ID": stage_attempt,
        "Task End Reason": {"Reason": reason},
        "Task Info": {
            "Task ID": task_id,
            "Index": task_id if index is None else index,
            "Attempt": attempt,
            "Host": "worker-1.invalid",
            "Launch Time": LAUNCH_TIME_MS,
            "Finish Time": LAUNCH_TIME_MS + duration,
            **(info or {}),
        },
        "Task Metrics": {
            "Executor Run Time": duration,
            "Shuffle Read Metrics": {
                "Remote Bytes Read": remote_bytes,
                "Local Bytes Read": local_bytes,
            },
            **(metrics or {}),
        },
    }


def task_start_event(
    task_id: int, launch_ms: int = LAUNCH_TIME_MS, *, stage_id: int = 0
) -> dict:
    info = {
        "Task ID": task_id,
        "Host": "worker-1.invalid",
        "Launch Time": launch_ms,
        "Finish Time": 0,
    }
    return {"Event": "SparkListenerTaskStart", "Stage ID": stage_id, "Task Info": info}


def stage_submitted_event(
    stage_id: int = 0, attempt: int = 0, name: str | None = "join at job.py:7"
) -> dict:
    info = {"Stage ID": stage_id, "Stage Attempt ID": attempt, "Stage Name": name}
    return {"Event": "SparkListenerStageSubmitted", "Stage Info": info}


def completed(stage_id: int = 0, attempt: int = 0, failure: str | None = None) -> dict:
    info = {
        "Stage ID": stage_id,
        "Stage Attempt ID": attempt,
        "Stage Name": "ignored",
        "Failure Reason": failure,
    }
    return {"Event": "SparkListenerStageCompleted", "Stage Info": info}


def skewed_stage_events(stage_id: int = 0) -> list[dict]:
    """Build events for a completed stage where one of eight tasks accounts for most of the data and run time."""
    normal_tasks = [task_end_event(task_id, stage_id=stage_id) for task_id in range(7)]
    skewed_task = task_end_event(7, stage_id=stage_id, duration=9000, remote_bytes=5000)
    return [
        stage_submitted_event(stage_id),
        *normal_tasks,
        skewed_task,
        completed(stage_id),
    ]


def serialize_event(event: dict | str) -> str:
    return event if isinstance(event, str) else json.dumps(event)


def log_lines(
    log_id: str | int,
    events: Iterable[dict | str],
    file_name: str | None = None,
    **columns,
) -> list[dict]:
    """Build ``log_lines`` rows for one file, or ``cluster_log_lines`` rows if ``log_id`` is numeric."""
    file_metadata = {
        "log_id": log_id,
        "file_name": file_name or str(log_id),
        "received_at": BASE_TIME,
        **columns,
    }
    return [
        {**file_metadata, "line_no": line_no, "line_text": serialize_event(event)}
        for line_no, event in enumerate(events, 1)
    ]


def encode_event_log(events: Iterable[dict | str], line_ending: str = "\n") -> bytes:
    return "".join(serialize_event(event) + line_ending for event in events).encode()


def log_files(files: Mapping[str, bytes]) -> list[dict]:
    """Build ``log_files`` rows with modification times one minute apart. Paths must start with ``run-<id>/``."""
    return [
        {
            "file_path": path,
            "run_id": int(path.split("/")[0][4:]),
            "modified_at": timestamp_at(minutes=index),
            "file_bytes": data,
        }
        for index, (path, data) in enumerate(files.items())
    ]
