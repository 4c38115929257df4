"""Audit event logs for metric coverage, Spark configuration and executed join strategies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.functions.text import extract_join_types, setting_value
from stagescope.model import LINE_KEY, LOG_KEY, LOG_ORDER
from stagescope.operators.attempts import IS_SUCCESS
from stagescope.operators.events import (
    ENVIRONMENT_UPDATE,
    LOG_START,
    SQL_REPLAN,
    SQL_START,
    decode_kinds,
    is_kind,
)
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.plans.logs.ingest import read_shipped_logs
from stagescope.sources.tables import read_table
from stagescope.sources.workspace import checkpoint

# Event log fields that the rules depend on, mapped to their column names.
RULE_INPUTS = {
    "Launch Time": "launch_ms",
    "Finish Time": "finish_ms",
    "Executor Run Time": "executor_run_time_ms",
    "JVM GC Time": "jvm_gc_time_ms",
    "Memory Bytes Spilled": "spill_memory_bytes",
    "Disk Bytes Spilled": "spill_disk_bytes",
    "Remote Bytes Read": "remote_read_bytes",
    "Total Records Read": "shuffle_read_records",
    "Bytes Read": "input_bytes",
}


def metric_coverage_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and zero values for each metric, per Spark version.

    Diagnosis treats both as 0, so a version that doesn't log a metric looks healthier than it is.
    """
    logs = read_shipped_logs(
        spark, data_dir, keep={"spark_version": F.col("spark_version")}
    )
    versions = (
        logs.lines.filter(is_kind(LOG_START))
        .groupBy(*LOG_KEY)
        .agg(F.min_by("spark_version", F.struct(*LOG_ORDER)).alias("spark_version"))
    )
    count_columns = ["task_events", "missing_events", "zero_events"]
    counts_per_log = (
        logs.lines.filter(IS_SUCCESS)
        .dropDuplicates(LINE_KEY)
        .selectExpr(
            *LOG_KEY,
            *[f"{column} as `{field}`" for field, column in RULE_INPUTS.items()],
        )
        .unpivot(LOG_KEY, list(RULE_INPUTS), "field_name", "logged")
        .groupBy(*LOG_KEY, "field_name")
        .agg(
            F.expr("count(*) as task_events"),
            F.expr("count_if(logged is null) as missing_events"),
            F.expr("count_if(logged = 0) as zero_events"),
        )
    )
    return (
        logs.usable(counts_per_log)
        .join(versions, LOG_KEY, "left")
        .fillna({"spark_version": "unknown"})
        .groupBy("spark_version", "field_name")
        .agg(*[F.sum(column).alias(column) for column in count_columns])
    )


def run_control_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's logged Spark settings to verify that it was a controlled experiment.

    Broadcast joins must be disabled because they hide skew. AQE must be enabled in ``aqe`` mode
    and disabled in all other modes.
    """
    lines = read_table(spark, data_dir, "log_lines")
    settings = F.struct(
        setting_value(F.expr("spark_properties['spark.sql.adaptive.enabled']")).alias(
            "adaptive_value"
        ),
        setting_value(
            F.expr("spark_properties['spark.sql.autoBroadcastJoinThreshold']")
        ).alias("broadcast_value"),
    )
    logged_settings = checkpoint(
        decode_kinds(lines, ENVIRONMENT_UPDATE)
        .groupBy(*LOG_KEY)
        .agg(F.max_by(settings, F.struct(*LOG_ORDER)).alias("logged"))
    )
    verdict_sql = """
        case
            when logged is null then 'not_logged'
            when logged.broadcast_value is distinct from '-1' then 'broadcast_allowed'
            when logged.adaptive_value is distinct from string(run_mode = 'aqe') then 'adaptive_wrong'
            else 'controlled'
        end"""
    runs = (
        read_table(spark, data_dir, "job_runs")
        .filter("capture = 'lines'")
        .select("run_id", "run_mode", *LOG_KEY)
    )
    return skew_safe_join(runs, logged_settings, LOG_KEY, "left").selectExpr(
        "run_id", "run_mode", "logged.*", f"{verdict_sql} as verdict"
    )


def logged_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the joins in each SQL query's initial and final plans, and whether AQE split skewed partitions."""
    # Plan descriptions are large, so extract the required fields before persisting or shuffling.
    description = F.col("plan_description")
    plan = F.struct(
        extract_join_types(description).alias("joins"),
        F.sha2(description, 256).alias("digest"),
        description.contains("skew=true").alias("skew_divided"),
    )
    logs = read_shipped_logs(
        spark,
        data_dir,
        keep={
            "execution_id": F.col("execution_id"),
            "plan": F.when(description.isNotNull(), plan),
        },
    )
    event_kind = F.col("event_kind")
    log_position = F.struct(*LOG_ORDER)
    executions = (
        logs.lines.filter(
            event_kind.endswith(SQL_START) | event_kind.endswith(SQL_REPLAN)
        )
        .dropna(subset=["execution_id", "plan"])
        .dropDuplicates(LINE_KEY)
        .groupBy(*LOG_KEY, "execution_id")
        .agg(
            F.expr("count(*) as description_count"),
            F.min_by("plan", log_position).alias("planned"),
            F.max_by("plan", log_position).alias("ran"),
        )
    )
    return logs.usable(executions).selectExpr(
        *LOG_KEY,
        "execution_id",
        "description_count",
        "planned.joins as first_joins",
        "ran.joins as final_joins",
        "planned.digest != ran.digest as description_changed",
        "ran.skew_divided",
    )
