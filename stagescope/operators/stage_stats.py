"""Aggregate task metrics into per-stage statistics and the signals used for diagnosis."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagescope.functions.numbers import safe_divide, vs_uniform
from stagescope.model import LOG_KEY, STAGE_KEY, TASK_KEY, TASK_METRICS
from stagescope.operators.ordered import first_per_group
from stagescope.operators.quantiles import aggregate_with_quantiles
from stagescope.sources.tables import require_columns

# Minimum sample sizes for comparing tasks within a stage and for a meaningful 95th percentile.
MIN_TASKS = 2
MIN_TASKS_FOR_P95 = 20
IS_COMPARABLE = f"task_count >= {MIN_TASKS}"

_TASK_GC_SHARE = "coalesce(try_divide(jvm_gc_time_ms, executor_run_time_ms), 0d)"
# Totals that overflow 64 bits are null. Shares then fall back to a sum of doubles, so the stage is still diagnosed.
_APPROX_TOTALS = {
    "shuffle_read_bytes": "shuffle_read_bytes",
    "shuffle_read_records": "shuffle_read_records",
    "spill_bytes": "double(spill_memory_bytes) + spill_disk_bytes",
    "read_bytes": "double(input_bytes) + shuffle_read_bytes",
    "jvm_gc_time_ms": "jvm_gc_time_ms",
    "executor_run_time_ms": "executor_run_time_ms",
}
_AGG_EXPRS = [
    "count(*) as task_count",
    "try_sum(duration_ms) as total_duration_ms",
    "max(duration_ms) as max_task_ms",
    "try_sum(executor_run_time_ms) as executor_run_time_ms",
    "try_sum(jvm_gc_time_ms) as jvm_gc_time_ms",
    "try_sum(input_bytes) as input_bytes",
    "try_sum(input_records) as input_records",
    "try_sum(shuffle_read_bytes) as shuffle_read_bytes",
    "max(shuffle_read_bytes) as largest_bytes",
    "try_sum(shuffle_read_records) as shuffle_read_records",
    "max(shuffle_read_records) as largest_records",
    "try_sum(shuffle_write_bytes) as shuffle_write_bytes",
    "try_add(try_sum(spill_memory_bytes), try_sum(spill_disk_bytes)) as spill_bytes",
    "try_add(try_sum(input_bytes), try_sum(shuffle_read_bytes)) as read_bytes",
    *[f"sum(double({expr})) as rough_{name}" for name, expr in _APPROX_TOTALS.items()],
    f"max({_TASK_GC_SHARE}) as worst_gc_share",
    # The bitwise NOT makes max() break duration ties by the lowest task id.
    f"max(struct(duration_ms, ~task_id as inverted_id, {_TASK_GC_SHARE} as gc_share)) as slowest",
]


def clean_tasks(tasks: DataFrame) -> DataFrame:
    """Validate that the task key and metric columns exist, and fill null metrics with 0."""
    require_columns(tasks, [*TASK_KEY, *TASK_METRICS], "task")
    return tasks.fillna(0, TASK_METRICS)


def distinct_tasks(tasks: DataFrame) -> DataFrame:
    """Deduplicate by task key, since an exporter may send the same task twice."""
    return tasks.dropDuplicates(TASK_KEY)


def distinct_by_sorting(tasks: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Deduplicate tasks with a sort to limit memory use, returning the task key and ``metrics``.

    With plain numeric columns, Spark would hold the shuffled tasks in two hash tables at once. Packing
    them into a struct forces a single sort instead, which a window partitioned by stage can reuse.
    """
    packed = tasks.select(*TASK_KEY, F.struct(*metrics).alias("metrics"))
    return distinct_tasks(packed).select(*TASK_KEY, "metrics.*")


def compute_stage_totals(tasks: DataFrame) -> DataFrame:
    """Return one row per stage with its totals and shares, skipping the duration quantiles."""
    return _with_shares(
        distinct_tasks(clean_tasks(tasks))
        .groupBy(*STAGE_KEY)
        .agg(*map(F.expr, _AGG_EXPRS))
    )


def stage_stats(
    tasks: DataFrame,
    extra_aggregates: Sequence[Column] = (),
    keys: Sequence[str] = STAGE_KEY,
    deduplicate: Callable[[DataFrame], DataFrame] = distinct_tasks,
) -> DataFrame:
    """Return one row per stage with its totals, exact duration quantiles and unrounded signals.

    All statistics, including ``extra_aggregates``, come from one aggregation. Spark prunes unselected
    columns down to the scan, unless the table is large enough to need smaller input splits than Spark's
    default. In that case, all statistics are computed eagerly.
    """
    quantiles = {"median_task_ms": 0.5, "p95_task_ms": 0.95}
    aggregates = [*map(F.expr, _AGG_EXPRS), *extra_aggregates]
    stats = aggregate_with_quantiles(
        clean_tasks(tasks), keys, "duration_ms", quantiles, aggregates, deduplicate
    )
    return _with_shares(stats).withColumns(
        {
            "p95_task_ms": F.expr(
                f"if(task_count >= {MIN_TASKS_FOR_P95}, p95_task_ms, null)"
            ),
            "max_to_median": safe_divide(
                "max_task_ms", "median_task_ms", if_zero=math.inf
            ),
        }
    )


def _with_shares(stats: DataFrame) -> DataFrame:
    totals = {name: F.coalesce(name, f"rough_{name}") for name in _APPROX_TOTALS}
    bytes_share = safe_divide("largest_bytes", totals["shuffle_read_bytes"])
    records_share = safe_divide("largest_records", totals["shuffle_read_records"])
    return stats.withColumns(
        {
            "bytes_share": bytes_share,
            "records_share": records_share,
            "shuffle_vs_uniform": vs_uniform(bytes_share, "task_count"),
            "records_vs_uniform": vs_uniform(records_share, "task_count"),
            "spill_share": safe_divide(totals["spill_bytes"], totals["read_bytes"]),
            "stage_gc_share": safe_divide(
                totals["jvm_gc_time_ms"], totals["executor_run_time_ms"]
            ),
            "slowest_task_id": F.expr("~slowest.inverted_id"),
            "slowest_gc_share": F.col("slowest.gc_share"),
        }
    ).drop("slowest", *[f"rough_{name}" for name in _APPROX_TOTALS])


def filter_shuffle_stages(stages: DataFrame) -> DataFrame:
    """Keep the stages that could show byte skew: those with multiple tasks and nonzero shuffle reads."""
    return stages.filter(f"{IS_COMPARABLE} and (shuffle_read_bytes > 0) is not false")


def get_largest_shuffle_stages(stages: DataFrame) -> DataFrame:
    """Return the shuffle stage that read the most bytes in each log, breaking ties by lowest stage id."""
    return first_per_group(
        filter_shuffle_stages(stages),
        LOG_KEY,
        [F.desc_nulls_first("shuffle_read_bytes"), "stage_id"],
    )
