"""Measure executor idle time and the work lost when executors are removed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagescope.model import LOG_KEY, LOG_ORDER, STAGE_KEY
from stagescope.operators.attempts import DURATION, HAS_VALID_IDS, IS_SUCCESS
from stagescope.operators.events import (
    EXECUTOR_ADDED,
    EXECUTOR_REMOVED,
    TASK_END,
    is_kind,
)
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.intervals import (
    covered_duration,
    coverage_transitions,
    with_time_covered,
)
from stagescope.operators.logs import DecodedLogs
from stagescope.operators.rules import (
    DATA_SKEW,
    DEFAULT_THRESHOLDS,
    Thresholds,
    format_finding_codes,
    build_rule_conditions,
)
from stagescope.plans.cluster.logs import read_cluster_logs, get_first_events
from stagescope.plans.quarantine import set_aside
from stagescope.sources.sinks import write_table
from stagescope.sources.workspace import (
    checkpoint,
    resolve_output_dir,
    materialize_to_parquet,
)

_EXECUTOR_KEY = [*LOG_KEY, "executor_id"]
_LOG_POSITION_SQL = f"struct({', '.join(LOG_ORDER)})"
_LOSS_AGGREGATES = {
    "interrupted_tasks": "count_if(loss = 'interrupted')",
    "interrupted_ms": "sum(if(loss = 'interrupted', duration_ms, 0))",
    "fetch_failures": "count_if(loss = 'fetch_failed')",
    "redone_tasks": "count_if(loss = 'redone')",
    "redone_ms": "sum(if(loss = 'redone', duration_ms, 0))",
}


def executor_loss_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Measure the impact of each executor removal, an alternative cause of slow and retried stages.

    Counts the executor's interrupted tasks, failed fetches of its output, and recomputed partitions that
    it last produced. Writes the same metrics per stage, with finding codes, to ``affected_stages``.
    """
    output = resolve_output_dir(spark, output_dir, "executor_loss_impact")
    fields = [
        "executor_id",
        "timestamp_ms",
        "removed_reason",
        "ran_on",
        "fetched_from",
        "partition_id",
    ]
    logs = read_cluster_logs(spark, data_dir, *fields)
    set_aside(logs.problems(), output)
    removals = checkpoint(
        logs.usable(_get_first_executor_events(logs, EXECUTOR_REMOVED)).selectExpr(
            *_EXECUTOR_KEY,
            "timestamp_ms as removed_ms",
            "removed_reason",
            f"{_LOG_POSITION_SQL} as removal",
        )
    )

    # Task indexes restart in each stage attempt, so use them only as a fallback when there is no partition ID.
    partition_key_sql = "if(partition_id >= 0, array(partition_id), array(coalesce(stage_attempt_id, 0), task_index))"
    attempt_window = Window.partitionBy(
        *STAGE_KEY, F.expr(partition_key_sql), F.expr(IS_SUCCESS)
    ).orderBy(*LOG_ORDER)
    loss_attribution_sql = f"""
        stack(3,
            'interrupted', if(end_reason = 'ExecutorLostFailure', ran_on, null),
            'fetch_failed', if(end_reason = 'FetchFailed', fetched_from, null),
            'redone', if({IS_SUCCESS}, earlier.ran_on, null)
        ) as (loss, executor_id)"""
    losses = checkpoint(
        _deduplicate_task_ends(logs)
        .withColumn("position", F.expr(_LOG_POSITION_SQL))
        .withColumn(
            "earlier", F.lag(F.struct("ran_on", "position")).over(attempt_window)
        )
        .selectExpr(
            *STAGE_KEY,
            "position",
            "earlier",
            f"{DURATION} as duration_ms",
            loss_attribution_sql,
        )
        .filter("executor_id is not null")
    )
    findings = logs.stage_stats().select(
        *STAGE_KEY, format_finding_codes(thresholds).alias("codes")
    )
    affected_stages = (
        skew_safe_join(losses, removals, _EXECUTOR_KEY)
        .filter("loss != 'redone' or removal between earlier.position and position")
        .groupBy(*_EXECUTOR_KEY, "stage_id")
        .agg(
            *[
                F.expr(f"{agg_sql} as {name}")
                for name, agg_sql in _LOSS_AGGREGATES.items()
            ]
        )
        .join(findings, STAGE_KEY, "left")
        .fillna({"codes": ""})
    )
    totals = (
        write_table(affected_stages, f"{output}/affected_stages")
        .groupBy(*_EXECUTOR_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in _LOSS_AGGREGATES],
            F.expr("count(*) as affected_stages"),
            F.count_if(F.col("codes").contains(DATA_SKEW)).alias("skewed_stages"),
        )
    )
    return (
        removals.drop("removal")
        .join(totals, _EXECUTOR_KEY, "left")
        .fillna(0, totals.columns)
    )


def executor_idle_time(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each executor's utilization and the idle time attributable to skew.

    ``idle_ms`` is the time with no running task, and ``skew_idle_ms`` is the portion during which a skewed
    stage ran on other executors. If an executor was never removed, its lifetime ends at the log's last timestamp.
    """
    logs = read_cluster_logs(
        spark, data_dir, "executor_id", "timestamp_ms", "total_cores", "ran_on"
    )
    task_intervals = materialize_to_parquet(
        _deduplicate_task_ends(logs).selectExpr(
            *STAGE_KEY,
            "ran_on as executor_id",
            "launch_ms as start",
            "finish_ms as end",
        )
    )
    timestamps = task_intervals.select(*LOG_KEY, "end").union(
        logs.lines.select(*LOG_KEY, "timestamp_ms")
    )
    added = _get_first_executor_events(logs, EXECUTOR_ADDED).selectExpr(
        *_EXECUTOR_KEY, "timestamp_ms as added_ms", "total_cores"
    )
    removed = _get_first_executor_events(logs, EXECUTOR_REMOVED).selectExpr(
        *_EXECUTOR_KEY, "timestamp_ms as removed_ms"
    )
    log_end_times = checkpoint(
        logs.usable(timestamps.groupBy(*LOG_KEY).agg(F.max("end").alias("log_end_ms")))
    )
    lifetimes = checkpoint(
        skew_safe_join(added.filter("added_ms is not null"), log_end_times, LOG_KEY)
        .join(removed, _EXECUTOR_KEY, "left")
        .selectExpr(
            *added.columns,
            "greatest(added_ms, coalesce(removed_ms, log_end_ms)) as ended_ms",
        )
    )
    busy_intervals = skew_safe_join(
        task_intervals, lifetimes, _EXECUTOR_KEY
    ).selectExpr(
        *_EXECUTOR_KEY,
        "greatest(start, added_ms) as start",
        "least(end, ended_ms) as end",
        "start < end as timed",
    )
    busy_intervals = busy_intervals.filter("timed and start < end").drop("timed")
    lifetime_intervals = lifetimes.selectExpr(
        *_EXECUTOR_KEY, "added_ms as start", "ended_ms as end", "1 as weight"
    )
    idle_transitions = coverage_transitions(
        lifetime_intervals.union(busy_intervals.selectExpr("*", "-1")), _EXECUTOR_KEY
    )

    skewed_stages = checkpoint(
        logs.stage_stats()
        .filter(build_rule_conditions(thresholds)[DATA_SKEW])
        .select(*STAGE_KEY)
    )
    skew_transitions = coverage_transitions(
        skew_safe_join(
            task_intervals, skewed_stages, STAGE_KEY, "left_semi"
        ).withColumn("weight", F.lit(1)),
        LOG_KEY,
    )
    idle_totals = (
        with_time_covered(idle_transitions, skew_transitions, LOG_KEY, "skew_clock")
        .groupBy(*_EXECUTOR_KEY)
        .agg(
            covered_duration("at").alias("idle_ms"),
            covered_duration("skew_clock").alias("skew_idle_ms"),
        )
    )
    return (
        lifetimes.join(
            busy_intervals.groupBy(*_EXECUTOR_KEY).agg(
                F.expr("sum(end - start) as task_ms")
            ),
            _EXECUTOR_KEY,
            "left",
        )
        .join(idle_totals, _EXECUTOR_KEY, "left")
        .fillna(0, ["task_ms", "idle_ms", "skew_idle_ms"])
        .withColumn("life_ms", F.expr("ended_ms - added_ms"))
        .selectExpr(
            *added.columns,
            "life_ms",
            "task_ms",
            "idle_ms",
            "skew_idle_ms",
            "if(total_cores > 0, try_divide(task_ms, double(total_cores) * life_ms), null) as core_use",
        )
    )


def _get_first_executor_events(logs: DecodedLogs, kind: str) -> DataFrame:
    return get_first_events(logs.lines.filter(is_kind(kind)), "executor_id")


def _deduplicate_task_ends(logs: DecodedLogs) -> DataFrame:
    """Keep each task's first end event, which describes the actual run. Spark emits another if the output is lost."""
    return get_first_events(
        logs.lines.filter(is_kind(TASK_END) & F.expr(HAS_VALID_IDS)), "task_id"
    )
