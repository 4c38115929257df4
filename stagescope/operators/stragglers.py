"""Detect straggler tasks and identify possible causes from their metrics."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagescope.functions.numbers import safe_divide, vs_uniform
from stagescope.model import STAGE_KEY, TASK_KEY
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from stagescope.operators.stage_stats import IS_COMPARABLE, clean_tasks, stage_stats
from stagescope.sources.workspace import checkpoint


def flag_stragglers(
    tasks: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag stragglers by comparing each task with its stage's statistics. Single-task stages are excluded.

    ``is_straggler`` marks tasks that meet the duration threshold. ``data_heavy``, ``gc_heavy`` and
    ``spilled`` flag possible causes, and ``unexplained`` is true when none of them applies.
    """
    stages = checkpoint(
        stage_stats(tasks)
        .filter(IS_COMPARABLE)
        .selectExpr(
            *STAGE_KEY,
            "task_count",
            "median_task_ms",
            "shuffle_read_bytes as stage_bytes",
            "shuffle_read_records as stage_records",
        )
    )
    duration = F.col("duration_ms")
    is_straggler = (duration > 0) & (
        duration >= F.col("median_task_ms") * thresholds.max_to_median_ratio
    )
    bytes_vs_uniform = vs_uniform(
        safe_divide("shuffle_read_bytes", "stage_bytes"), "task_count"
    )
    records_vs_uniform = vs_uniform(
        safe_divide("shuffle_read_records", "stage_records"), "task_count"
    )
    is_data_heavy = (bytes_vs_uniform >= thresholds.shuffle_vs_uniform_ratio) | (
        records_vs_uniform >= thresholds.records_vs_uniform_ratio
    )
    is_gc_heavy = (
        safe_divide("jvm_gc_time_ms", "executor_run_time_ms")
        >= thresholds.gc_share_threshold
    )
    task_metrics = clean_tasks(tasks).select(
        *TASK_KEY,
        "host_name",
        "duration_ms",
        "shuffle_read_bytes",
        "shuffle_read_records",
        is_gc_heavy.alias("gc_heavy"),
        F.expr("spill_memory_bytes > 0 or spill_disk_bytes > 0").alias("spilled"),
    )
    return (
        skew_safe_join(task_metrics, stages, STAGE_KEY)
        .select(
            *TASK_KEY,
            "host_name",
            "duration_ms",
            is_straggler.alias("is_straggler"),
            safe_divide("duration_ms", "median_task_ms", if_zero=math.inf).alias(
                "times_median"
            ),
            is_data_heavy.alias("data_heavy"),
            "gc_heavy",
            "spilled",
        )
        .distinct()
        .withColumn("unexplained", F.expr("not (data_heavy or gc_heavy or spilled)"))
    )
