"""Cross-application analysis of findings: co-occurrence, recurrence and daily trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagescope.functions.clock import utc_date
from stagescope.functions.numbers import safe_divide
from stagescope.model import LOG_KEY, STAGE_KEY
from stagescope.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    diagnose,
    finding_counts,
    format_finding_codes,
)
from stagescope.operators.stage_stats import IS_COMPARABLE
from stagescope.plans.stages.diagnosis import compute_exported_stage_stats
from stagescope.plans.stages.reports import with_stage_records
from stagescope.sources.workspace import checkpoint


def finding_overlap(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate stage counts and task duration for each combination of skew, spill and GC findings."""
    combinations = checkpoint(
        compute_exported_stage_stats(spark, data_dir)
        .filter(IS_COMPARABLE)
        .groupBy(format_finding_codes(thresholds).alias("codes"))
        .agg(
            F.expr("count(*) as stage_count"),
            F.count_distinct(*LOG_KEY).alias("log_count"),
            F.expr("sum(total_duration_ms) as total_duration_ms"),
        )
    )
    total_stages, total_duration_ms = combinations.agg(
        F.sum("stage_count"), F.sum("total_duration_ms")
    ).first()
    return combinations.withColumns(
        {
            "stage_share": safe_divide("stage_count", F.lit(total_stages)),
            "time_share": safe_divide("total_duration_ms", F.lit(total_duration_ms)),
        }
    )


def recurring_stage_findings(
    spark: SparkSession,
    data_dir: str,
    *,
    min_logs: int = 2,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find call sites with the same finding in at least ``min_logs`` applications, and the worst stage for each."""
    stages = with_stage_records(
        compute_exported_stage_stats(spark, data_dir).filter(IS_COMPARABLE),
        data_dir,
        "stage_name",
    )
    # Each stage has exactly one row with finding_order 0 or 1. After grouping, a window has at most four rows.
    stages_per_name = F.sum("first_rows").over(Window.partitionBy("stage_name"))
    return (
        diagnose(stages, thresholds, keep_healthy=True)
        .groupBy("stage_name", "code", "finding_rank")
        .agg(
            F.expr("count(*) as flagged_stages"),
            F.count_distinct(*LOG_KEY).alias("flagged_logs"),
            F.expr("count_if(finding_order <= 1) as first_rows"),
            F.expr("min(struct(-max_task_ms, log_id, stage_id)) as worst"),
        )
        .withColumn("named_stages", stages_per_name)
        .filter(f"finding_rank is not null and flagged_logs >= {min_logs}")
        .selectExpr(
            "stage_name",
            "code",
            "flagged_stages",
            "flagged_logs",
            "named_stages",
            "flagged_stages / named_stages as flagged_share",
            "worst.log_id as worst_log_id",
            "worst.stage_id as worst_stage_id",
        )
    )


def daily_finding_trend(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count stages with skew or memory pressure per UTC day, with the rolling 7-day share of skewed stages."""
    daily_counts = (
        with_stage_records(
            compute_exported_stage_stats(spark, data_dir).filter(IS_COMPARABLE),
            data_dir,
            "submitted_at",
        )
        .filter("submitted_at is not null")
        .groupBy(utc_date("submitted_at").alias("day"))
        .agg(
            F.struct(
                F.expr("count(*) as stage_count"), *finding_counts(thresholds)
            ).alias("counts")
        )
    )
    # Explode each day into the rolling windows that end on that day and on each of the next six.
    return (
        daily_counts.withColumn(
            "stage_date",
            F.explode(F.array(*[F.date_add("day", offset) for offset in range(7)])),
        )
        .groupBy("stage_date")
        .agg(
            F.expr("max(counts) filter (where day = stage_date) as own"),
            F.expr(
                "sum(counts.skew_stages) / sum(counts.stage_count) as skew_share_7d"
            ),
        )
        .filter("own is not null")
        .select("stage_date", "own.*", "skew_share_7d")
    )
