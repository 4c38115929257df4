"""Per-stage metrics, computed whether or not a diagnostic rule fires."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagescope.functions.numbers import power_of_two_floor
from stagescope.model import STAGE_KEY
from stagescope.operators.hot_groups import (
    subtract_group_minimum,
    with_scaled_input_splits,
)
from stagescope.operators.ordered import with_running_total
from stagescope.operators.quantiles import aggregate_with_quantiles
from stagescope.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    has_byte_skew,
    has_record_skew,
)
from stagescope.operators.stage_stats import (
    MIN_TASKS_FOR_P95,
    clean_tasks,
    distinct_by_sorting,
    distinct_tasks,
    compute_stage_totals,
)
from stagescope.plans.stages.diagnosis import compute_exported_stage_stats
from stagescope.sources.tables import read_table


def read_exported_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the exported tasks, filling null metrics with 0."""
    return distinct_tasks(clean_tasks(read_table(spark, data_dir, "task_records")))


def stage_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, 95th percentile and maximum task duration for each stage."""
    return compute_exported_stage_stats(spark, data_dir).select(
        *STAGE_KEY,
        "task_count",
        "median_task_ms",
        "p95_task_ms",
        "max_task_ms",
        "max_to_median",
    )


def approx_stage_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate task duration quantiles per stage in one pass, with a rank error of at most ``1 / accuracy``."""
    return (
        read_exported_tasks(spark, data_dir)
        .groupBy(*STAGE_KEY)
        .agg(
            F.expr("count(*) as task_count"),
            F.expr("max(duration_ms) as max_task_ms"),
            F.percentile_approx("duration_ms", [0.5, 0.95], accuracy).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            *STAGE_KEY,
            "task_count",
            "max_task_ms",
            "quantiles[0] as median_task_ms",
            f"if(task_count >= {MIN_TASKS_FOR_P95}, quantiles[1], null) as p95_task_ms",
        )
    )


def stage_shuffle_skew(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Measure shuffle read skew across each stage's tasks, in bytes and in records.

    Rows with the same hot key compress well, so skew may only show in record counts. ``records_only`` flags this.
    """
    return (
        compute_stage_totals(read_table(spark, data_dir, "task_records"))
        .selectExpr(
            *STAGE_KEY,
            "task_count",
            "shuffle_read_bytes as total_bytes",
            "largest_bytes",
            "bytes_share",
            "shuffle_vs_uniform",
            "shuffle_read_records as total_records",
            "largest_records",
            "records_share",
            "records_vs_uniform",
        )
        .withColumn(
            "records_only", has_record_skew(thresholds) & ~has_byte_skew(thresholds)
        )
    )


def stage_memory_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's spill-to-read ratio and GC time share: overall, highest per task and for the slowest task."""
    return compute_stage_totals(read_table(spark, data_dir, "task_records")).selectExpr(
        *STAGE_KEY,
        "spill_bytes",
        "read_bytes",
        "spill_share",
        "stage_gc_share",
        "worst_gc_share",
        "slowest_task_id",
        "slowest_gc_share",
    )


def task_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a task duration histogram per stage, with power-of-two buckets and shuffle read totals for each."""
    # A stage has at most 64 buckets, so these window partitions are small.
    stage_window = Window.partitionBy(*STAGE_KEY)
    cumulative_share = F.sum("task_count").over(
        stage_window.orderBy("band_low_ms")
    ) / F.sum("task_count").over(stage_window)
    return (
        read_exported_tasks(spark, data_dir)
        .groupBy(*STAGE_KEY, power_of_two_floor("duration_ms").alias("band_low_ms"))
        .agg(
            F.expr("count(*) as task_count"),
            F.expr("sum(duration_ms) as total_duration_ms"),
            F.expr("sum(shuffle_read_bytes) as shuffle_read_bytes"),
            F.expr("sum(shuffle_read_records) as shuffle_read_records"),
        )
        .withColumn("cumulative_share", cumulative_share)
    )


def duration_data_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit task time to shuffle bytes and to shuffle records over all tasks of each stage.

    A correlation near 1 says that the data explains the spread of times; near 0, that something else does.
    """
    unpivot_expr = "stack(2, 'bytes', shuffle_read_bytes, 'records', shuffle_read_records) as (measure_name, amount)"
    tasks = clean_tasks(read_table(spark, data_dir, "task_records"))
    metrics = ["duration_ms", "shuffle_read_bytes", "shuffle_read_records"]

    def compute_moments(shifted_tasks: DataFrame) -> DataFrame:
        return (
            shifted_tasks.selectExpr(*STAGE_KEY, "duration_ms", unpivot_expr)
            .groupBy(*STAGE_KEY, "measure_name")
            .agg(
                F.expr("count(*) as task_count"),
                F.expr("min(amount) < max(amount) as amount_varies"),
                F.expr("min(duration_ms) < max(duration_ms) as time_varies"),
                F.expr("covar_pop(amount, duration_ms) as covariance"),
                F.expr("var_pop(amount) as amount_variance"),
                F.expr("var_pop(duration_ms) as time_variance"),
            )
        )

    # Subtracting the minimum leaves the fit unchanged and avoids floating-point precision loss on large values.
    return (
        subtract_group_minimum(
            tasks,
            STAGE_KEY,
            metrics,
            partial(distinct_by_sorting, metrics=metrics),
            compute_moments,
        )
        .filter("task_count >= 3 and amount_varies")
        .selectExpr(
            *STAGE_KEY,
            "measure_name",
            "task_count",
            "if(time_varies, try_divide(covariance, amount_variance), 0d) as ms_per_unit",
            "if(time_varies, try_divide(covariance, sqrt(amount_variance * time_variance)), null) as correlation",
        )
    )


def stage_tail_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each stage had at least one task running, and how long it had exactly one.

    Uses a sweep line over task start and end events. Each matching interval adds its end time and
    subtracts its start time, which avoids looking ahead to the next event.
    """
    raw_tasks = read_table(spark, data_dir, "task_records")
    timed_tasks = raw_tasks.filter("launched_at is not null and duration_ms > 0")

    def compute_concurrency_deltas(tasks: DataFrame) -> DataFrame:
        return (
            distinct_tasks(tasks)
            .selectExpr(
                *STAGE_KEY, "unix_millis(launched_at) as start_ms", "duration_ms"
            )
            .selectExpr(
                *STAGE_KEY,
                "stack(2, start_ms, 1, start_ms + duration_ms, -1) as (at_ms, change)",
            )
            .groupBy(*STAGE_KEY, "at_ms")
            .agg(
                F.expr("sum(change) as change"),
                F.expr("count_if(change > 0) as started"),
            )
        )

    def sum_time_at_concurrency(condition: str) -> Column:
        boundary_sign = f"int(running - change {condition}) - int(running {condition})"
        return F.expr(f"bigint(sum(cast(at_ms as decimal(19, 0)) * ({boundary_sign})))")

    tail_stats = (
        with_running_total(
            timed_tasks,
            STAGE_KEY,
            ["at_ms"],
            F.col("change"),
            "running",
            compute_concurrency_deltas,
        )
        .groupBy(*STAGE_KEY)
        .agg(
            F.expr("sum(started) as timed_tasks"),
            F.expr("max(at_ms) - min(at_ms) as span_ms"),
            sum_time_at_concurrency(">= 1").alias("busy_ms"),
            sum_time_at_concurrency("= 1").alias("solo_ms"),
            F.expr("max(running) as peak_tasks"),
        )
    )
    return with_scaled_input_splits(tail_stats, raw_tasks.count())


def small_input_stages(
    spark: SparkSession,
    data_dir: str,
    *,
    small_bytes: int = 1 << 20,
    min_reading_tasks: int = 10,
) -> DataFrame:
    """Detect the small-files problem: stages where most tasks with input read less than ``small_bytes``."""
    input_tasks = clean_tasks(read_table(spark, data_dir, "task_records")).filter(
        "input_bytes > 0"
    )
    aggs = [
        F.expr("count(*) as reading_tasks"),
        F.expr(f"count_if(input_bytes < {small_bytes}) as small_tasks"),
        F.expr("sum(input_bytes) as input_bytes"),
        F.expr("sum(input_records) as input_records"),
        F.expr(
            f"sum(if(input_bytes < {small_bytes}, duration_ms, 0)) as small_task_ms"
        ),
    ]
    return (
        aggregate_with_quantiles(
            input_tasks,
            STAGE_KEY,
            "input_bytes",
            {"median_input_bytes": 0.5},
            aggs,
            distinct_tasks,
        )
        .filter(
            f"reading_tasks >= {min_reading_tasks} and 2 * small_tasks > reading_tasks"
        )
        .select(
            *STAGE_KEY,
            "reading_tasks",
            "small_tasks",
            "input_bytes",
            "input_records",
            "median_input_bytes",
            "small_task_ms",
        )
    )
