"""Report on retries and speculative attempts that are excluded from diagnosis."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagescope.model import LOG_KEY, LOG_ORDER, STAGE_ATTEMPT_KEY, TASK_INDEX_KEY
from stagescope.operators.attempts import (
    HAS_FAILED,
    HAS_VALID_IDS,
    IS_SUCCESS,
    TASK_PRECEDENCE,
    WAS_KILLED,
    select_preferred_attempts,
)
from stagescope.operators.events import TASK_END, is_kind
from stagescope.operators.ordered import first_per_group
from stagescope.operators.rules import (
    DATA_SKEW,
    DEFAULT_THRESHOLDS,
    Thresholds,
    build_rule_conditions,
)
from stagescope.plans.logs.ingest import read_shipped_logs
from stagescope.sources.workspace import checkpoint

_ATTEMPT_METRICS = ["attempts", "speculative_attempts", "executor_run_time_ms"]


def stage_attempt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stage attempt with its final status, flagging the one used for diagnosis."""
    attempts = checkpoint(
        read_shipped_logs(spark, data_dir)
        .attempts()
        .select(
            *STAGE_ATTEMPT_KEY,
            "stage_name",
            "stage_status",
            "task_count",
            "stage_events",
            "failure_reason",
            "eligible",
        )
    )
    return _with_chosen_flag(attempts, select_preferred_attempts(attempts))


def task_attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each log's task attempts and run time by outcome.

    The outcomes are ``invalid_ids``, ``killed``, ``failed``, ``superseded`` (by another successful attempt
    of the same task), ``discarded_attempt`` (the whole stage was retried) and ``used``.
    """
    logs = read_shipped_logs(spark, data_dir)
    failure_outcome_sql = f"""
        case when not {HAS_VALID_IDS} then 'invalid_ids' when {WAS_KILLED} then 'killed'
             when {HAS_FAILED} then 'failed' end"""
    task_ends = (
        logs.lines.filter(is_kind(TASK_END))
        .selectExpr(
            *TASK_INDEX_KEY,
            *LOG_ORDER,
            "attempt",
            f"{failure_outcome_sql} as outcome",
            "coalesce(end_reason, '') as end_reason",
            "1L as attempts",
            "if(speculative, 1L, 0L) as speculative_attempts",
            "executor_run_time_ms",
        )
        .fillna(0)
        .distinct()
    )

    # Keep one successful attempt per task and count its other successful attempts as superseded.
    preferred_attempt_metrics = F.max_by(
        F.struct(*_ATTEMPT_METRICS), F.struct(*TASK_PRECEDENCE)
    ).alias("kept")
    successes = (
        task_ends.filter("outcome is null")
        .groupBy(*TASK_INDEX_KEY, "end_reason")
        .agg(preferred_attempt_metrics, *_sum_attempt_metrics())
        .groupBy(*STAGE_ATTEMPT_KEY, "end_reason")
        .agg(
            F.struct(
                *[F.sum(f"kept.{metric}").alias(metric) for metric in _ATTEMPT_METRICS]
            ).alias("kept"),
            F.struct(
                *[
                    F.expr(f"sum({metric} - kept.{metric})").alias(metric)
                    for metric in _ATTEMPT_METRICS
                ]
            ).alias("surplus"),
        )
    )
    unpivot_outcomes_sql = "stack(2, if(chosen, 'used', 'discarded_attempt'), kept, 'superseded', surplus) as (outcome, work)"
    successes = (
        _with_chosen_flag(successes, logs.stages())
        .selectExpr(*LOG_KEY, "end_reason", unpivot_outcomes_sql)
        .select(*LOG_KEY, "outcome", "end_reason", "work.*")
        .filter("attempts > 0")
    )
    failures = task_ends.filter("outcome is not null").select(*successes.columns)
    return logs.usable(
        successes.union(failures)
        .groupBy(*LOG_KEY, "outcome", "end_reason")
        .agg(*_sum_attempt_metrics())
    )


def speculation_payoff(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report speculative execution wins and wasted run time for each stage attempt.

    A task's earliest successful attempt wins. All other speculative attempts count as wasted, as does a losing
    original unless it ended before the first speculative launch. Speculation mitigates slow hosts, but reprocesses
    the same oversized partition, so it is ``futile`` when the stage attempt is skewed and no speculative attempt won.
    """
    logs = read_shipped_logs(spark, data_dir)
    task_ends = logs.lines.filter(is_kind(TASK_END) & F.expr(HAS_VALID_IDS)).fillna(
        {"stage_attempt_id": 0}
    )
    task_window = Window.partitionBy(*TASK_INDEX_KEY)
    finish_order_window = task_window.orderBy(
        F.expr(IS_SUCCESS).desc(),
        F.expr("nullif(finish_ms, 0)").asc_nulls_last(),
        *LOG_ORDER,
    )
    task_attempts = first_per_group(
        task_ends, [*TASK_INDEX_KEY, "task_id"], LOG_ORDER
    ).withColumns(
        {
            "won": F.expr(IS_SUCCESS) & (F.row_number().over(finish_order_window) == 1),
            "first_copy_ms": F.expr(
                "min(if(speculative, coalesce(launch_ms, 0), null))"
            ).over(task_window),
        }
    )
    is_wasted = "not won and (speculative is true or (nullif(finish_ms, 0) > first_copy_ms) is not false)"
    speculation_stats = (
        task_attempts.filter("first_copy_ms is not null")
        .groupBy(*STAGE_ATTEMPT_KEY)
        .agg(
            F.expr("count_if(speculative) as speculative_attempts"),
            F.expr("count_if(speculative and won) as won_attempts"),
            F.expr(
                f"coalesce(sum(executor_run_time_ms) filter (where {is_wasted}), 0) as wasted_run_time_ms"
            ),
        )
    )
    stage_attempts = logs.attempt_stats().select(
        *STAGE_ATTEMPT_KEY,
        "stage_name",
        build_rule_conditions(thresholds)[DATA_SKEW].alias("skewed"),
    )
    return stage_attempts.join(speculation_stats, STAGE_ATTEMPT_KEY).withColumn(
        "futile", F.expr("skewed and won_attempts = 0")
    )


def _sum_attempt_metrics() -> list[Column]:
    return [F.sum(metric).alias(metric) for metric in _ATTEMPT_METRICS]


def _with_chosen_flag(attempts: DataFrame, chosen_attempts: DataFrame) -> DataFrame:
    chosen_flags = chosen_attempts.select(
        *STAGE_ATTEMPT_KEY, F.lit(True).alias("chosen")
    )
    return attempts.join(chosen_flags, STAGE_ATTEMPT_KEY, "left").fillna(
        {"chosen": False}
    )
