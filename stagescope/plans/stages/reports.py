"""Per-application reports on the exported stages."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.functions.numbers import safe_divide
from stagescope.functions.text import stage_name_or_default
from stagescope.model import LOG_KEY, STAGE_KEY, TASK_KEY, TASK_METRICS
from stagescope.operators.hot_groups import find_hot_groups, shuffle_by
from stagescope.operators.ordered import top_per_group
from stagescope.operators.report import build_report_outline, write_report
from stagescope.operators.rules import (
    DATA_SKEW,
    DEFAULT_THRESHOLDS,
    Thresholds,
    format_finding_codes,
    build_rule_conditions,
)
from stagescope.operators.stage_stats import clean_tasks, distinct_tasks
from stagescope.plans.stages.diagnosis import compute_exported_stage_stats
from stagescope.session import (
    get_rows_per_task,
    scoped_settings,
    get_shuffle_partitions,
)
from stagescope.sources.sinks import write_table
from stagescope.sources.tables import read_table
from stagescope.sources.workspace import checkpoint, resolve_output_dir

_DESCRIPTION_COLUMNS = ["stage_attempt_id", "stage_name", "stage_status"]

# A task row with all ten metrics is two to three times the size of its IDs, so fewer rows fit in sort memory.
_TASK_WEIGHT = 3


def read_exported_stages(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read and deduplicate the exported stages, selecting the stage key and the given columns."""
    records = read_table(spark, data_dir, "stage_records").select(*STAGE_KEY, *columns)
    return shuffle_by(records, STAGE_KEY, records.count()).distinct()


def with_stage_records(
    stage_metrics: DataFrame, data_dir: str, *columns: str
) -> DataFrame:
    """Inner join ``stage_metrics`` with the given columns of the exported stage records.

    Uses a sort-merge join. Spark would otherwise broadcast the records based on their compressed size,
    and every task would hold the records of all applications in memory.
    """
    return stage_metrics.join(
        read_exported_stages(stage_metrics.sparkSession, data_dir, *columns).hint(
            "merge"
        ),
        STAGE_KEY,
    )


def _with_descriptions(stage_metrics: DataFrame, data_dir: str) -> DataFrame:
    """Full outer join ``stage_metrics`` with stage metadata, using defaults for a missing attempt ID, name or status."""
    return (
        read_exported_stages(
            stage_metrics.sparkSession, data_dir, *_DESCRIPTION_COLUMNS
        )
        .join(stage_metrics, STAGE_KEY, "full")
        .fillna({"stage_attempt_id": 0, "stage_status": "incomplete"})
        .withColumn("stage_name", stage_name_or_default())
    )


def stage_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Render every log's stages and findings as numbered report lines.

    Writes ``report`` as text, in which each finding is followed by its explanation and evidence.
    """
    output_path = resolve_output_dir(spark, output_dir, "stage_report")
    stages = checkpoint(
        _with_descriptions(
            compute_exported_stage_stats(spark, data_dir), data_dir
        ).fillna({"task_count": 0})
    )
    write_report(stages, f"{output_path}/report", thresholds)
    return build_report_outline(stages, thresholds)


def _collect_stage_tasks(tasks: DataFrame, num_partitions: int) -> DataFrame:
    """Collect each stage's distinct ``tasks`` into a sorted array, partitioned by stage into ``num_partitions``.

    Regular stages are shuffled once. Hot stages are first deduplicated across the cluster, so the
    Spark task that builds an array only has to hold the distinct rows.
    """

    def collect_sorted_tasks(df: DataFrame) -> DataFrame:
        sorted_tasks = F.sort_array(F.collect_list(F.struct("task_id", *TASK_METRICS)))
        return distinct_tasks(df).groupBy(*STAGE_KEY).agg(sorted_tasks.alias("tasks"))

    def collect_with_single_shuffle(df: DataFrame) -> DataFrame:
        return collect_sorted_tasks(
            df.repartition(num_partitions, *STAGE_KEY).sortWithinPartitions(*TASK_KEY)
        )

    hot_groups = find_hot_groups(tasks, STAGE_KEY)
    if hot_groups is None:
        return collect_with_single_shuffle(tasks)
    regular_rows, hot_rows = hot_groups.split(tasks)
    # A union preserves partitioning only if both sides are partitioned identically.
    return collect_with_single_shuffle(regular_rows).unionByName(
        collect_sorted_tasks(hot_rows).repartition(num_partitions, *STAGE_KEY)
    )


def stage_task_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export stages as nested records, and return each stage's task IDs and durations sorted by task ID.

    Writes ``stages``: one record per stage regardless of task count, with all ten metrics of each task.
    A record takes about 100 bytes per task and must fit in the memory of the Spark task that builds it.
    """
    output_path = resolve_output_dir(spark, output_dir, "stage_task_lists")
    tasks = clean_tasks(read_table(spark, data_dir, "task_records"))
    required_partitions = math.ceil(
        _TASK_WEIGHT * tasks.count() / get_rows_per_task(spark)
    )
    num_partitions = max(required_partitions, spark.sparkContext.defaultParallelism)
    # A join reshuffles the side with fewer partitions, so give the task arrays more than the stage metadata.
    nested_stages = (
        _with_descriptions(_collect_stage_tasks(tasks, num_partitions + 1), data_dir)
        .withColumn("tasks", F.expr("coalesce(tasks, array())"))
        .withColumn("task_count", F.expr("bigint(size(tasks))"))
    )
    settings = {
        "spark.sql.shuffle.partitions": str(
            min(num_partitions, get_shuffle_partitions(spark))
        ),
        # Sorted tasks can stream through both sort-based aggregations; hash aggregation would buffer several copies.
        "spark.sql.execution.replaceHashWithSortAgg": "true",
        "spark.sql.execution.useObjectHashAggregateExec": "false",
    }
    with scoped_settings(spark, settings):
        saved_stages = write_table(nested_stages, f"{output_path}/stages")
    return saved_stages.selectExpr(
        *STAGE_KEY,
        *_DESCRIPTION_COLUMNS,
        "task_count",
        "tasks.task_id as task_ids",
        "tasks.duration_ms as durations_ms",
    )


def slowest_stages(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 3,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the top ``count`` stages by elapsed time in each application, with their finding codes."""
    elapsed_expr = (
        "greatest(unix_micros(completed_at) - unix_micros(submitted_at), 0) div 1000"
    )
    timed_stages = (
        read_exported_stages(
            spark, data_dir, "stage_name", "submitted_at", "completed_at"
        )
        .dropna(subset=["submitted_at", "completed_at"])
        .selectExpr(*STAGE_KEY, "stage_name", f"{elapsed_expr} as elapsed_ms")
    )
    log_totals = timed_stages.groupBy(*LOG_KEY).agg(
        F.expr("sum(elapsed_ms) as log_elapsed_ms")
    )
    codes = compute_exported_stage_stats(spark, data_dir).select(
        *STAGE_KEY, format_finding_codes(thresholds).alias("codes")
    )
    return (
        top_per_group(
            timed_stages,
            LOG_KEY,
            [F.desc("elapsed_ms"), "stage_id"],
            count,
            "slow_rank",
        )
        .join(log_totals, LOG_KEY)
        .join(codes, STAGE_KEY, "left")
        .select(
            "log_id",
            "slow_rank",
            "stage_id",
            "stage_name",
            "elapsed_ms",
            safe_divide("elapsed_ms", "log_elapsed_ms").alias("time_share"),
            F.expr("coalesce(codes, '') as codes"),
        )
    )


def application_summary(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per application with task and I/O totals, memory pressure and time lost to skew."""
    sum_columns = [
        "task_count",
        "executor_run_time_ms",
        "input_bytes",
        "input_records",
        "shuffle_read_bytes",
        "shuffle_write_bytes",
        "spill_bytes",
    ]
    skew_wait = F.when(
        build_rule_conditions(thresholds)[DATA_SKEW],
        F.expr("max_task_ms - median_task_ms"),
    ).otherwise(0.0)
    return (
        compute_exported_stage_stats(spark, data_dir)
        .groupBy(*LOG_KEY)
        .agg(
            F.expr("count(*) as stage_count"),
            *[F.sum(column).alias(column) for column in sum_columns],
            safe_divide(F.sum("shuffle_write_bytes"), F.sum("input_bytes")).alias(
                "shuffle_per_input"
            ),
            safe_divide(F.sum("jvm_gc_time_ms"), F.sum("executor_run_time_ms")).alias(
                "gc_share"
            ),
            F.count_if(format_finding_codes(thresholds) != "").alias("flagged_stages"),
            F.sum(skew_wait).alias("skew_wait_ms"),
        )
    )
