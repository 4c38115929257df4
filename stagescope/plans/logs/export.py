"""Export event logs as task, stage and link records for use by any record-based job."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagescope.functions.clock import epoch_ms_to_timestamp
from stagescope.model import (
    LOG_KEY,
    LOG_ORDER,
    STAGE_KEY,
    STAGE_ATTEMPT_KEY,
    TASK_KEY,
    TASK_METRICS,
)
from stagescope.operators.events import IS_STAGE_EVENT
from stagescope.operators.logs import DecodedLogs, ExtraColumns
from stagescope.plans.logs.ingest import read_shipped_logs
from stagescope.plans.quarantine import set_aside
from stagescope.sources.archive import Archive
from stagescope.sources.sinks import write_table
from stagescope.sources.tables import table_path
from stagescope.sources.workspace import (
    checkpoint,
    resolve_output_dir,
    materialize_to_parquet,
)

_SCHEDULE_COLUMNS = ["submitted_ms", "completed_ms", "parent_ids"]


def export_log_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write shipped logs as ``task_records``, ``stage_records`` and ``stage_links``, and return the stages.

    The output directory can be used as the data directory of any job that reads those tables. When tasks
    share an ID, the one with the lowest index is kept and the duplicates go to ``quarantined_tasks``.
    """
    output_path = resolve_output_dir(spark, output_dir, "export_log_records")
    return _export(
        read_shipped_logs(spark, data_dir, _get_schedule_columns()), output_path
    )


def export_event_logs(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    *,
    depth: int | None = None,
) -> DataFrame:
    """Write the event log or directory of logs at ``path`` as task, stage and link records."""
    output_path = resolve_output_dir(spark, output_dir, "export_event_logs")
    return _export(
        DecodedLogs.from_archive(
            Archive.open(spark, path, depth), _get_schedule_columns()
        ),
        output_path,
    )


def _get_schedule_columns() -> ExtraColumns:
    return {name: F.col(name) for name in _SCHEDULE_COLUMNS}


def _export(logs: DecodedLogs, output_path: str) -> DataFrame:
    set_aside(logs.problems(), output_path)
    # A stage event may omit fields set by an earlier one, so take the last non-null value of each field.
    stage_events = logs.lines.filter(IS_STAGE_EVENT).fillna(
        {"stage_id": -1, "stage_attempt_id": 0}
    )
    last_non_null_aggs = [
        F.max_by(name, F.when(F.isnotnull(name), F.struct(*LOG_ORDER))).alias(name)
        for name in _SCHEDULE_COLUMNS
    ]
    stages = checkpoint(
        logs.stages().join(
            stage_events.groupBy(*STAGE_ATTEMPT_KEY).agg(*last_non_null_aggs),
            STAGE_ATTEMPT_KEY,
            "left",
        )
    )

    # Task records guarantee unique task IDs and non-negative metrics, but a damaged log may violate both.
    row_number = F.row_number().over(
        Window.partitionBy(*TASK_KEY).orderBy("task_index")
    )
    ranked_tasks = materialize_to_parquet(
        logs.tasks_of(stages).withColumn("place", row_number)
    )
    write_table(
        ranked_tasks.filter("place > 1").drop("place"),
        f"{output_path}/quarantined_tasks",
    )
    task_records = ranked_tasks.filter("place = 1").select(
        *TASK_KEY,
        "host_name",
        epoch_ms_to_timestamp("launch_ms").alias("launched_at"),
        *[F.expr(f"greatest({metric}, 0) as {metric}") for metric in TASK_METRICS],
    )
    write_table(task_records, table_path(output_path, "task_records"))
    stage_links = stages.selectExpr(
        *STAGE_KEY,
        "explode(array_distinct(array_compact(parent_ids))) as parent_stage_id",
    )
    write_table(stage_links, table_path(output_path, "stage_links"))
    stage_records = stages.select(
        *LOG_KEY,
        "stage_id",
        "stage_attempt_id",
        "stage_name",
        "stage_status",
        epoch_ms_to_timestamp("submitted_ms").alias("submitted_at"),
        epoch_ms_to_timestamp("completed_ms").alias("completed_at"),
    )
    return write_table(stage_records, table_path(output_path, "stage_records"))
