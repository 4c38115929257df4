"""Resolve retries by selecting one attempt per task and per stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagescope.functions.text import stage_name_or_default
from stagescope.model import (
    LINE_KEY,
    LOG_ORDER,
    STAGE_KEY,
    STAGE_ATTEMPT_KEY,
    TASK_KEY,
    TASK_METRICS,
    TASK_INDEX_KEY,
)
from stagescope.operators.events import IS_STAGE_EVENT, STAGE_SUBMITTED, TASK_END
from stagescope.operators.ordered import first_per_group

HAS_VALID_IDS = "((stage_id >= 0 and task_id >= 0 and task_index >= 0) is true)"
WAS_KILLED = "(killed is true)"
HAS_FAILED = "(failed is true or end_reason is distinct from 'Success')"
IS_SUCCESS = f"event_kind = '{TASK_END}' and {HAS_VALID_IDS} and not {WAS_KILLED} and not {HAS_FAILED}"

TASK_COLUMNS = [*TASK_INDEX_KEY, "task_id", "attempt", *TASK_METRICS]

# Prefer a task's highest successful attempt; if it was logged twice, prefer the later line.
TASK_PRECEDENCE = ["attempt", *LOG_ORDER]

# A missing finish time gives a duration of 0; a missing launch time defaults to 0.
DURATION = "greatest(try_subtract(nullif(finish_ms, 0), coalesce(launch_ms, 0)), 0)"
_DERIVED_METRICS = {
    "duration_ms": DURATION,
    "shuffle_read_bytes": "try_add(coalesce(remote_read_bytes, 0), coalesce(local_read_bytes, 0))",
}


def get_successful_attempts(events: DataFrame) -> DataFrame:
    """Return the successful task-end events with all ten metrics. Missing metrics and attempt numbers default to 0."""
    numeric_columns = ["stage_attempt_id", "attempt", *TASK_METRICS]
    exprs = {
        name: _DERIVED_METRICS.get(name, f"coalesce({name}, 0)")
        for name in numeric_columns
    }
    return events.filter(IS_SUCCESS).selectExpr(
        *TASK_KEY,
        "task_index",
        *LOG_ORDER,
        "host_name",
        "launch_ms",
        *[f"{sql} as {name}" for name, sql in exprs.items()],
    )


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """Keep the latest successful attempt per task. Failures are already filtered out, so none can mask a success."""
    return first_per_group(
        attempts, TASK_INDEX_KEY, [F.desc(column) for column in TASK_PRECEDENCE]
    )


def get_attempt_states(events: DataFrame) -> DataFrame:
    """Return the name and status of every stage attempt that has a stage event. Supports streaming input.

    The last event in log order sets the status, so a resubmission reopens a completed attempt.
    The stage name is taken from submission events only.
    """
    status_sql = f"""
        case
            when event_kind = '{STAGE_SUBMITTED}' then 'incomplete'
            when failure_reason != '' then 'failed'
            else 'completed'
        end"""
    stage_events = events.filter(IS_STAGE_EVENT)
    event_count = F.count_distinct("position")
    # Duplicate lines only affect the count, which Spark prunes in most jobs. Streaming doesn't support count_distinct.
    if events.isStreaming:
        stage_events = stage_events.dropDuplicates(LINE_KEY)
        event_count = F.count("*")
    return (
        stage_events.selectExpr(
            *LINE_KEY,
            "coalesce(stage_id, -1) as stage_id",
            "coalesce(stage_attempt_id, 0) as stage_attempt_id",
            f"struct({', '.join(LOG_ORDER)}) as position",
            f"{status_sql} as status",
            "stage_name",
            "failure_reason",
        )
        .groupBy(*STAGE_ATTEMPT_KEY)
        .agg(
            F.expr(
                "max_by(stage_name, if(status = 'incomplete', position, null)) as stage_name"
            ),
            F.expr("max_by(status, position) as stage_status"),
            F.expr(
                "max_by(if(status = 'failed', failure_reason, null), position) as failure_reason"
            ),
            event_count.alias("stage_events"),
        )
        .withColumn("stage_name", stage_name_or_default())
    )


def build_stage_attempts(events: DataFrame, task_summary: DataFrame) -> DataFrame:
    """Return every stage attempt with a stage event or a successful task, flagging those ``eligible`` for diagnosis.

    ``task_summary`` has one row per stage attempt, with ``task_count`` and any other metrics. An attempt that
    ended without a successful task is ineligible; a running one stays eligible, as its tasks may still succeed.
    """
    return (
        get_attempt_states(events)
        .join(task_summary, STAGE_ATTEMPT_KEY, "full")
        .fillna({"stage_status": "incomplete", "stage_events": 0, "task_count": 0})
        .withColumns(
            {
                "stage_name": stage_name_or_default(),
                "eligible": F.expr("task_count > 0 or stage_status = 'incomplete'"),
            }
        )
    )


def select_preferred_attempts(attempts: DataFrame) -> DataFrame:
    """Select one eligible attempt per stage, ranked by status (completed, incomplete, failed), then latest first."""
    status_rank = F.expr(
        "array_position(array('completed', 'incomplete', 'failed'), stage_status)"
    )
    preferred = first_per_group(
        attempts.filter("eligible"),
        STAGE_KEY,
        [status_rank, F.desc("stage_attempt_id")],
    )
    return preferred.drop("eligible", "stage_events", "failure_reason")
