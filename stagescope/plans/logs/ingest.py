"""Validate shipped log lines and ingest them into event, task and stage tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.functions.json_faults import json_error_message, classify_json_error
from stagescope.model import LINE_KEY, LOG_KEY, LOG_ORDER, STAGE_ATTEMPT_KEY
from stagescope.operators.attempts import TASK_COLUMNS
from stagescope.operators.events import (
    IS_STAGE_EVENT,
    STAGE_FIELDS,
    STAGE_IDS,
    TASK_END,
    TASK_FIELDS,
)
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.integrity import number_lines
from stagescope.operators.logs import EVENT_COLUMNS, DecodedLogs, ExtraColumns
from stagescope.plans.quarantine import set_aside, setting_aside
from stagescope.sources.loads import overwrite_groups
from stagescope.sources.sinks import write_table
from stagescope.sources.tables import read_table, ensure_parallelism
from stagescope.sources.workspace import (
    checkpoint,
    resolve_output_dir,
    materialize_to_parquet,
)

STAGE_COLUMNS = [
    *STAGE_ATTEMPT_KEY,
    "stage_name",
    "stage_status",
    "task_count",
    "total_duration_ms",
    "shuffle_read_bytes",
]


def read_shipped_logs(
    spark: SparkSession, data_dir: str, keep: ExtraColumns = None
) -> DecodedLogs:
    return DecodedLogs.from_lines(
        ensure_parallelism(read_table(spark, data_dir, "log_lines")), keep
    )


def log_integrity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Classify each log as ``ok``, ``truncated`` (by a killed application) or ``corrupt`` (damaged mid-log).

    Writes every bad line and its position to ``bad_lines``, and the affected logs to ``quarantine``
    and ``warnings``. With ``strict``, a corrupt log fails the job; a truncated one only logs a warning.
    """
    output_path = resolve_output_dir(spark, output_dir, "log_integrity")
    logs = read_shipped_logs(spark, data_dir)
    lines = materialize_to_parquet(_with_line_numbers(logs.lines))
    write_table(_explain_bad_lines(lines), f"{output_path}/bad_lines")

    integrity_summary = checkpoint(
        lines.groupBy(*LOG_KEY)
        .agg(
            F.expr("count(*) as line_count"),
            F.expr("count_if(line_state = 'blank') as blank_lines"),
            F.expr("count_if(line_state = 'bad') as bad_lines"),
            F.expr(
                "min(line_number) filter (where line_state = 'bad') as first_bad_line"
            ),
        )
        .join(logs.damaged.drop("first_bad"), LOG_KEY, "left")
        .fillna({"verdict": "ok"})
    )
    set_aside(logs.problems(), output_path, strict)
    return integrity_summary


def bad_line_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the position and parse error of every bad line, to help debug the log writer or shipper.

    The ``reason`` is ``not_object``, ``glued``, ``trailing_text``, ``cut_off`` or ``malformed``. Severity is
    ``warning`` for the last line of a truncated log and ``error`` otherwise. Writes the lines and their text to
    ``bad_lines``, and each damaged log with its first bad line to ``quarantine`` or ``warnings``.
    """
    output_path = resolve_output_dir(spark, output_dir, "bad_line_reasons")
    logs = read_shipped_logs(spark, data_dir)
    set_aside(logs.problems(), output_path)
    severities = logs.damaged.selectExpr(
        *LOG_KEY, "if(verdict = 'truncated', 'warning', 'error') as severity"
    )
    bad_lines = _explain_bad_lines(
        _with_line_numbers(skew_safe_join(logs.lines, severities, LOG_KEY), "severity")
    )
    return write_table(bad_lines, f"{output_path}/bad_lines").select(
        *LINE_KEY, "line_number", "reason", "severity", "message"
    )


def _with_line_numbers(lines: DataFrame, *extra_columns: str) -> DataFrame:
    return number_lines(
        lines.select(
            *LOG_KEY,
            *LOG_ORDER,
            "line_state",
            F.col("bad_text").alias("line_text"),
            *extra_columns,
        )
    )


def _explain_bad_lines(lines: DataFrame) -> DataFrame:
    bad_lines = lines.filter("line_state = 'bad'").drop("line_state", "file_index")
    return bad_lines.withColumn("reason", classify_json_error("line_text")).withColumn(
        "message", json_error_message(F.col("reason"))
    )


def decode_log_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode stage and task-end events once into the typed ``events`` table for downstream jobs to query.

    Values are stored as logged, without defaults. Bad lines go to ``bad_lines``; the rest of their log is kept.
    """
    output_path = resolve_output_dir(spark, output_dir, "decode_log_events")
    lines = read_shipped_logs(spark, data_dir).lines.withColumnRenamed(
        "bad_text", "line_text"
    )
    write_table(
        lines.filter("line_state = 'bad'").select(*LINE_KEY, "line_text").distinct(),
        f"{output_path}/bad_lines",
    )

    is_task_end = f"event_kind = '{TASK_END}'"
    event_specific_fields = {
        **{
            field: F.expr(f"if({IS_STAGE_EVENT}, {field}, null)")
            for field in STAGE_FIELDS
        },
        **{field: F.expr(f"if({is_task_end}, {field}, null)") for field in TASK_FIELDS},
    }
    events = (
        lines.filter(f"{IS_STAGE_EVENT} or {is_task_end}")
        .select(*EVENT_COLUMNS)
        .withColumns(event_specific_fields)
    )
    return write_table(events.distinct(), f"{output_path}/events").select(
        *LINE_KEY,
        "event_kind",
        *STAGE_IDS,
        *STAGE_FIELDS,
        "task_id",
        "task_index",
        "end_reason",
        "executor_run_time_ms",
    )


def ingest_log_tasks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the latest successful attempt of every task, with its ten metrics, to the ``tasks`` table.

    A rerun overwrites the rows of the input logs and preserves those of other logs.
    """
    output_path = resolve_output_dir(spark, output_dir, "ingest_log_tasks")
    logs = read_shipped_logs(spark, data_dir)
    with setting_aside(logs.problems(), output_path, strict):
        return overwrite_groups(
            logs.tasks().select(*TASK_COLUMNS), logs.ids(), f"{output_path}/tasks"
        )


def ingest_log_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Select one attempt per stage for diagnosis and write it to the ``stages`` table.

    The tasks of those attempts go to ``stage_tasks``. A rerun overwrites the rows of the input logs
    and preserves those of other logs.
    """
    output_path = resolve_output_dir(spark, output_dir, "ingest_log_stages")
    logs = read_shipped_logs(spark, data_dir)
    with setting_aside(logs.problems(), output_path, strict):
        tasks = materialize_to_parquet(logs.tasks().select(*TASK_COLUMNS))
        log_ids = logs.ids()
        stages = checkpoint(logs.stages(tasks).select(*STAGE_COLUMNS))
        stage_tasks = skew_safe_join(
            tasks, stages.select(*STAGE_ATTEMPT_KEY), STAGE_ATTEMPT_KEY, "left_semi"
        )
        overwrite_groups(stage_tasks, log_ids, f"{output_path}/stage_tasks")
        return overwrite_groups(stages, log_ids, f"{output_path}/stages")
