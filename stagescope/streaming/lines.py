"""Streaming jobs over shipped log lines.

An in-progress log can't be validated as a whole, so malformed lines are skipped individually.
Events are always ordered by their position in the log, never by arrival time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.model import (
    LINE_KEY,
    LOG_KEY,
    LOG_ORDER,
    STAGE_ATTEMPT_KEY,
    TASK_INDEX_KEY,
)
from stagescope.operators.attempts import (
    TASK_COLUMNS,
    TASK_PRECEDENCE,
    get_attempt_states,
    latest_attempts,
    get_successful_attempts,
)
from stagescope.operators.events import (
    STAGE_COMPLETED,
    STAGE_SUBMITTED,
    TASK_END,
    TASK_START,
    bad_line_text,
    decode_kinds,
    decode_lines,
    is_kind,
)
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.logs import EVENT_COLUMNS
from stagescope.sources.batch_tables import UpsertTable
from stagescope.sources.tables import SCHEMAS
from stagescope.sources.workspace import checkpoint, resolve_output_dir
from stagescope.streaming.job import StreamJob
from stagescope.streaming.replay import DEFAULT_NUM_BATCHES, replay


class TaskUpsertJob(StreamJob):
    """Maintains ``tasks``, with the latest successful attempt of each task, and ``bad_lines``.

    Attempt precedence depends only on column values, so the stream is stateless.
    """

    schema = SCHEMAS["log_lines"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tasks = UpsertTable(
            spark, f"{folder}/tasks", TASK_INDEX_KEY, precedence=TASK_PRECEDENCE
        )
        self.bad_lines = UpsertTable(spark, f"{folder}/bad_lines", LINE_KEY)

    def transform(self, df: DataFrame) -> DataFrame:
        decoded = decode_lines(df).select(
            *EVENT_COLUMNS, bad_line_text().alias("line_text")
        )
        return decoded.filter(is_kind(TASK_END) | F.isnotnull("line_text"))

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.bad_lines.upsert(
            df.select(*LINE_KEY, "line_text").dropna().distinct(), batch_id
        )
        self.tasks.upsert(
            latest_attempts(get_successful_attempts(df)).select(
                *TASK_COLUMNS, *LOG_ORDER
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.tasks.read().select(*TASK_COLUMNS)


class StageStatusJob(StreamJob):
    """Maintains ``stage_attempts``, with the name and status of every attempt referenced by a stage event."""

    schema = SCHEMAS["log_lines"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.attempts = UpsertTable(
            spark, f"{folder}/stage_attempts", STAGE_ATTEMPT_KEY
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return get_attempt_states(
            decode_kinds(df, STAGE_SUBMITTED, STAGE_COMPLETED)
        ).drop("failure_reason")

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.attempts.upsert(df, batch_id)

    def result(self) -> DataFrame:
        return self.attempts.read()


class UnfinishedTasksJob(StreamJob):
    """Maintains ``open_tasks`` (tasks started but not ended) and ``clocks`` (each log's latest task timestamp).

    Ended tasks stay in the streaming state, because an end event may arrive before its start event.
    """

    schema = SCHEMAS["log_lines"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.open_tasks = UpsertTable(
            spark, f"{folder}/open_tasks", [*LOG_KEY, "task_id"]
        )
        self.clocks = UpsertTable(
            spark, f"{folder}/clocks", LOG_KEY, precedence=["clock_ms"]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        start_event = F.when(
            is_kind(TASK_START),
            F.struct(*LOG_ORDER, "stage_id", "host_name", "launch_ms"),
        )
        return (
            decode_lines(df, task_starts=True)
            .filter(is_kind(TASK_START, TASK_END))
            .groupBy(*LOG_KEY, "task_id")
            .agg(
                F.max(start_event).alias("start"),
                F.bool_or(is_kind(TASK_END)).alias("ended"),
                F.expr("max(greatest(launch_ms, finish_ms)) as clock_ms"),
            )
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.clocks.upsert(
            df.groupBy(*LOG_KEY).agg(F.expr("max(clock_ms) as clock_ms")), batch_id
        )
        started_tasks = df.filter("task_id >= 0 and start is not null")
        running_tasks = started_tasks.filter("not ended").select(
            *LOG_KEY, "task_id", "start.stage_id", "start.host_name", "start.launch_ms"
        )
        self.open_tasks.upsert(
            running_tasks, batch_id, deleted_keys=started_tasks.filter("ended")
        )

    def result(self) -> DataFrame:
        return (
            skew_safe_join(
                self.open_tasks.read(), checkpoint(self.clocks.read()), LOG_KEY
            )
            .withColumn("running_ms", F.expr("clock_ms - launch_ms"))
            .drop("clock_ms")
        )


def stream_task_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream ``log_lines`` into a task table in which retries replace earlier attempts."""
    job = TaskUpsertJob(
        spark, resolve_output_dir(spark, output_dir, "stream_task_upserts")
    )
    return replay(job, data_dir, "log_lines", deliveries)


def stream_stage_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream ``log_lines`` into a table of stage attempt statuses: running, completed or failed."""
    job = StageStatusJob(
        spark, resolve_output_dir(spark, output_dir, "stream_stage_status")
    )
    return replay(job, data_dir, "log_lines", deliveries)


def stream_unfinished_tasks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream ``log_lines`` and return the tasks that are still running or never finished, with elapsed times."""
    job = UnfinishedTasksJob(
        spark, resolve_output_dir(spark, output_dir, "stream_unfinished_tasks")
    )
    return replay(job, data_dir, "log_lines", deliveries)
