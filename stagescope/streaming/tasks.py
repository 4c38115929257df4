"""Streaming jobs over exported task records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagescope.functions.clock import MINUTE_MICROS, time_bucket
from stagescope.functions.numbers import safe_divide
from stagescope.model import LOG_KEY, SIGNALS, STAGE_KEY, TASK_KEY, TASK_METRICS
from stagescope.operators.evidence import with_evidence
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    diagnose,
    spill_elevated,
)
from stagescope.operators.stage_stats import clean_tasks, distinct_tasks, stage_stats
from stagescope.sources.batch_tables import AppendTable, GroupTable, UpsertTable
from stagescope.sources.tables import SCHEMAS
from stagescope.sources.workspace import checkpoint, resolve_output_dir
from stagescope.streaming.job import StreamJob
from stagescope.streaming.replay import DEFAULT_NUM_BATCHES, replay


class StageFindingsJob(StreamJob):
    """Appends task records to ``tasks`` and recomputes ``findings`` for the stages affected by each batch.

    An exact median needs every task of a stage. Tasks are stored in a table rather than in the state
    store, where the largest stage would have to fit in a single entry.
    """

    schema = SCHEMAS["task_records"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, folder)
        self.thresholds = thresholds
        self.tasks = AppendTable(spark, f"{folder}/tasks")
        self.findings = GroupTable(spark, f"{folder}/findings", STAGE_KEY)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*TASK_KEY, *TASK_METRICS)

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.tasks.append(df, batch_id)
        affected_stages = checkpoint(df.select(*STAGE_KEY).distinct())
        findings = diagnose(
            stage_stats(self.tasks.read_groups(affected_stages)), self.thresholds
        )
        columns = [
            *STAGE_KEY,
            "code",
            "finding_order",
            "task_count",
            *SIGNALS,
            "explanation",
            "evidence",
        ]
        self.findings.replace(
            affected_stages,
            with_evidence(findings, self.thresholds).select(*columns),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.findings.read().drop("explanation", "evidence")


class PressureWindowsJob(StreamJob):
    """Maintains ``windows``: GC and spill ratios per host, over sliding windows of task finish time."""

    schema = SCHEMAS["task_records"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, folder)
        self.thresholds = thresholds
        self.length = length
        self.slide = slide
        self.windows = UpsertTable(
            spark, f"{folder}/windows", ["host_name", "window_start"]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        read_bytes = F.expr("sum(input_bytes + shuffle_read_bytes)")
        has_high_gc = F.col("gc_share") >= self.thresholds.gc_share_threshold
        return (
            distinct_tasks(clean_tasks(df).dropna(subset=["host_name", "launched_at"]))
            .withColumn(
                "finished_at",
                F.expr(
                    "timestamp_micros(unix_micros(launched_at) + 1000 * duration_ms)"
                ),
            )
            .groupBy("host_name", F.window("finished_at", self.length, self.slide))
            .agg(
                F.expr("count(*) as task_count"),
                safe_divide(
                    F.sum("jvm_gc_time_ms"), F.sum("executor_run_time_ms")
                ).alias("gc_share"),
                safe_divide(
                    F.expr("sum(spill_memory_bytes + spill_disk_bytes)"), read_bytes
                ).alias("spill_share"),
            )
            .selectExpr(
                "host_name",
                "window.start as window_start",
                "task_count",
                "gc_share",
                "spill_share",
            )
            .withColumn("under_pressure", has_high_gc | spill_elevated(self.thresholds))
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.windows.upsert(df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


class ActivitySessionsJob(StreamJob):
    """Maintains ``sessions``: each application's task launches, sessionized by an inactivity gap.

    Spark's session windows would shuffle a whole application to one task and don't support update mode, so the
    stream pre-aggregates tasks by stage and time bucket into ``slots``. A bucket is as long as the gap, so it
    never spans two sessions, and a window function over each log's buckets assigns the sessions.
    """

    schema = SCHEMAS["task_records"]

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 10):
        super().__init__(spark, folder)
        self.gap_micros = gap_minutes * MINUTE_MICROS
        self.slots = UpsertTable(spark, f"{folder}/slots", [*STAGE_KEY, "slot"])
        self.sessions = GroupTable(spark, f"{folder}/sessions", LOG_KEY)

    def transform(self, df: DataFrame) -> DataFrame:
        return (
            distinct_tasks(clean_tasks(df).filter("launched_at is not null"))
            .groupBy(
                *STAGE_KEY, time_bucket("launched_at", self.gap_micros).alias("slot")
            )
            .agg(
                F.expr("min(launched_at) as first_launch"),
                F.expr("max(launched_at) as last_launch"),
                F.expr("count(*) as task_count"),
                F.expr("max(duration_ms) as max_task_ms"),
                F.expr("sum(spill_memory_bytes + spill_disk_bytes) as spill_bytes"),
            )
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.slots.upsert(df, batch_id)
        affected_logs = checkpoint(df.select(*LOG_KEY).distinct())
        self.sessions.replace(
            affected_logs,
            self._sessions_of(self.slots.read_groups(affected_logs)),
            batch_id,
        )

    def _sessions_of(self, slots: DataFrame) -> DataFrame:
        launch_bounds = [
            F.expr("min(first_launch) as first_launch"),
            F.expr("max(last_launch) as last_launch"),
        ]
        log_window = Window.partitionBy(*LOG_KEY).orderBy("slot")
        idle_micros = F.unix_micros("first_launch") - F.unix_micros(
            F.lag("last_launch").over(log_window)
        )
        session_ids = checkpoint(
            slots.groupBy(*LOG_KEY, "slot")
            .agg(*launch_bounds)
            .withColumn("starts_session", idle_micros > self.gap_micros)
            .select(
                *LOG_KEY,
                "slot",
                F.count_if("starts_session").over(log_window).alias("session"),
            )
        )
        return (
            skew_safe_join(slots, session_ids, [*LOG_KEY, "slot"])
            .groupBy(*LOG_KEY, "session")
            .agg(
                *launch_bounds,
                F.expr("sum(task_count) as task_count"),
                F.expr("count(distinct stage_id) as stage_count"),
                F.expr("max(max_task_ms) as max_task_ms"),
                F.expr("sum(spill_bytes) as spill_bytes"),
            )
            .drop("session")
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


def stream_stage_findings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Stream ``task_records`` into findings that are added and retracted as stage metrics change."""
    job = StageFindingsJob(
        spark,
        resolve_output_dir(spark, output_dir, "stream_stage_findings"),
        thresholds,
    )
    return replay(job, data_dir, "task_records", deliveries)


def stream_pressure_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Stream ``task_records`` into per-host GC and spill ratios over ten-minute sliding windows."""
    job = PressureWindowsJob(
        spark,
        resolve_output_dir(spark, output_dir, "stream_pressure_windows"),
        thresholds,
    )
    return replay(job, data_dir, "task_records", deliveries)


def stream_activity_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    gap_minutes: int = 10,
) -> DataFrame:
    """Stream ``task_records`` into activity sessions, so long-running applications can be analyzed per session."""
    job = ActivitySessionsJob(
        spark,
        resolve_output_dir(spark, output_dir, "stream_activity_sessions"),
        gap_minutes,
    )
    return replay(job, data_dir, "task_records", deliveries)
