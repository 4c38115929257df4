"""Straggler analysis: attribute slow tasks to their data or to the hosts they ran on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.functions.clock import week_start, utc_date
from stagescope.functions.numbers import lowest_id_tiebreaker
from stagescope.model import LOG_KEY, STAGE_KEY, TASK_KEY
from stagescope.operators.ordered import with_rank
from stagescope.operators.rules import (
    DATA_SKEW,
    DEFAULT_THRESHOLDS,
    Thresholds,
    build_rule_conditions,
)
from stagescope.operators.stage_stats import IS_COMPARABLE, MIN_TASKS_FOR_P95
from stagescope.operators.stragglers import flag_stragglers
from stagescope.plans.stages.diagnosis import compute_exported_stage_stats
from stagescope.sources.sinks import write_table
from stagescope.sources.tables import read_table
from stagescope.sources.workspace import checkpoint, resolve_output_dir

# Sketch sizes for a KLL rank error of about 0.4% and an HLL distinct count error of about 0.8%.
_QUANTILE_SKETCH_SIZE = 800
_COUNT_SKETCH_BITS = 14


def straggler_alignment(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Check whether each stage's slowest task also read the most shuffle bytes or records.

    The skew rule doesn't require this, so a skew finding that isn't ``aligned`` may be a false positive.
    """

    def get_top_task_id(metric: str) -> Column:
        return F.max_by(
            "task_id",
            F.when(
                F.col(metric) > 0, F.struct(metric, lowest_id_tiebreaker("task_id"))
            ),
        )

    top_task_aggs = [
        get_top_task_id("shuffle_read_bytes").alias("most_bytes_task_id"),
        get_top_task_id("shuffle_read_records").alias("most_records_task_id"),
    ]
    return (
        compute_exported_stage_stats(spark, data_dir, top_task_aggs)
        .filter(IS_COMPARABLE)
        .select(
            *STAGE_KEY,
            "slowest_task_id",
            "most_bytes_task_id",
            "most_records_task_id",
            F.expr(
                "(slowest_task_id in (most_bytes_task_id, most_records_task_id)) is true"
            ).alias("aligned"),
            build_rule_conditions(thresholds)[DATA_SKEW].alias("skew_found"),
        )
    )


def straggler_tasks(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return straggler tasks with their possible causes: data volume, GC or spill."""
    flagged_tasks = flag_stragglers(
        read_table(spark, data_dir, "task_records"), thresholds
    )
    return flagged_tasks.filter("is_straggler").drop("is_straggler")


def slow_host_ranking(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Rank hosts by the share of their tasks that are stragglers not explained by task metrics."""
    host_stats = checkpoint(
        flag_stragglers(read_table(spark, data_dir, "task_records"), thresholds)
        .filter("host_name is not null")
        .groupBy("host_name")
        .agg(
            F.expr("count(*) as task_count"),
            F.count_distinct(*LOG_KEY).alias("log_count"),
            F.expr("count_if(is_straggler) as stragglers"),
            F.expr("count_if(is_straggler and unexplained) as unexplained_stragglers"),
        )
        .withColumn("unexplained_share", F.expr("unexplained_stragglers / task_count"))
    )
    return with_rank(host_stats, "unexplained_share", "host_rank").select(
        *host_stats.columns, "host_rank"
    )


def daily_host_summaries(tasks: DataFrame) -> DataFrame:
    """Return one bounded-size row per host and UTC day: task count, KLL duration sketch and HLL log ID sketch."""
    return (
        tasks.dropna(subset=["host_name", "launched_at"])
        .select(
            *TASK_KEY, "host_name", utc_date("launched_at").alias("day"), "duration_ms"
        )
        .distinct()
        .groupBy("host_name", "day")
        .agg(
            F.expr("count(*) as task_count"),
            F.kll_sketch_agg_bigint("duration_ms", _QUANTILE_SKETCH_SIZE).alias(
                "durations"
            ),
            # Hash the IDs first because the HLL sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64(*LOG_KEY), _COUNT_SKETCH_BITS).alias("logs"),
        )
    )


def weekly_host_summaries(daily_summaries: DataFrame) -> DataFrame:
    """Roll up daily host summaries by week. A log that spans several days is counted once per week."""
    return (
        daily_summaries.groupBy("host_name", week_start("day").alias("week_start"))
        .agg(
            F.expr("sum(task_count) as task_count"),
            F.kll_merge_agg_bigint("durations", _QUANTILE_SKETCH_SIZE).alias(
                "durations"
            ),
            F.hll_union_agg("logs").alias("logs"),
        )
        .selectExpr(
            "host_name",
            "week_start",
            "task_count",
            "double(kll_sketch_get_quantile_bigint(durations, 0.5d)) as median_task_ms",
            "double(kll_sketch_get_quantile_bigint(durations, 0.95d)) as p95_task_ms",
            "hll_sketch_estimate(logs) as log_count",
        )
        .withColumn(
            "p95_task_ms",
            F.expr(f"if(task_count >= {MIN_TASKS_FOR_P95}, p95_task_ms, null)"),
        )
    )


def approx_weekly_host_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each host's weekly task duration quantiles and distinct application count.

    Writes ``daily_host_summaries`` and computes the result from that table alone, so raw tasks need not be retained.
    """
    output_path = resolve_output_dir(spark, output_dir, "approx_weekly_host_summary")
    daily_summaries = daily_host_summaries(read_table(spark, data_dir, "task_records"))
    return weekly_host_summaries(
        write_table(daily_summaries, f"{output_path}/daily_host_summaries")
    )
