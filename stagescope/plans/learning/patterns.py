"""Unsupervised learning: stage clustering and anomaly detection for recurring stages."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.functions.features import signal_features
from stagescope.model import STAGE_KEY
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.quantiles import aggregate_with_quantiles
from stagescope.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    format_finding_codes,
)
from stagescope.operators.stage_stats import IS_COMPARABLE
from stagescope.plans.learning.training import (
    feature_vector,
    repartition_deterministically,
)
from stagescope.plans.stages.diagnosis import compute_exported_stage_stats
from stagescope.plans.stages.reports import with_stage_records
from stagescope.sources.sinks import write_table
from stagescope.sources.workspace import checkpoint, resolve_output_dir

# Metrics compared across executions of a stage, after a log1p transform.
BASELINE_METRICS = {
    "task_count": "task_count",
    "bytes_read": "double(input_bytes) + shuffle_read_bytes",
    "median_task_ms": "median_task_ms",
    "ms_per_million_records": "try_divide(1e6 * total_duration_ms, double(input_records) + shuffle_read_records)",
    # In multiples of the median. Durations are whole milliseconds, so a median of 0 means less than 0.5 ms.
    "longest_task_excess": "(max_task_ms - median_task_ms) / greatest(median_task_ms, 0.5d)",
    "shuffle_unevenness": "greatest(shuffle_vs_uniform, records_vs_uniform)",
    "spill_percent": "100 * spill_share",
    "gc_percent": "100 * stage_gc_share",
}

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Floor on the log-scale deviation, so that small changes in a very stable stage don't score as anomalies.
_MIN_DEVIATION = 0.25


def stage_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Cluster stages by their signals with k-means to identify common performance problems across the fleet.

    Features are scaled to unit variance first. Writes ``clusters`` with each cluster's size and feature means.
    """
    output = resolve_output_dir(spark, output_dir, "stage_profile_clusters")
    features = signal_features()
    stages = checkpoint(
        compute_exported_stage_stats(spark, data_dir)
        .filter(IS_COMPARABLE)
        .withColumns(features)
        .select(*STAGE_KEY, *features)
    )
    stddevs = stages.agg(
        *[F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in features]
    ).first()
    scaled_features = [
        F.col(name) / stddev for name, stddev in zip(features, stddevs) if stddev
    ]
    if scaled_features:
        # Many stages have identical features, so train on distinct points weighted by their count.
        points = repartition_deterministically(
            stages.groupBy(*features).count(), list(features)
        )
        kmeans = KMeans(
            k=clusters, seed=seed, initSteps=5, maxIter=100, tol=1e-3, weightCol="count"
        )
        model = kmeans.fit(
            points.withColumn("features", feature_vector(scaled_features))
        )
        assignments = model.transform(
            stages.withColumn("features", feature_vector(scaled_features))
        )
        assignments = assignments.select(
            *stages.columns, F.col("prediction").alias("cluster_id")
        )
    else:
        assignments = stages.withColumn("cluster_id", F.lit(0))
    profiles = assignments.groupBy("cluster_id").agg(
        F.expr("count(*) as stage_count"),
        *[F.avg(name).alias(name) for name in features],
    )
    write_table(profiles, f"{output}/clusters")
    return assignments


def fit_stage_baselines(executions: DataFrame, min_executions: int) -> DataFrame:
    """Compute the median (``usual``) and ``deviation`` per stage name and metric, given ``min_executions`` values.

    Both are derived from quartiles, so they are robust to the anomalies being detected.
    """
    metric_values = executions.select(
        "stage_name", F.explode("habits").alias("habit", "value")
    ).dropna()
    quartiles = {"lower": 0.25, "usual": 0.5, "upper": 0.75}
    deviation_sql = f"greatest((upper - lower) / {_IQR_PER_STDDEV}d, {_MIN_DEVIATION}d)"
    return (
        aggregate_with_quantiles(
            metric_values,
            ["stage_name", "habit"],
            "value",
            quartiles,
            [F.expr("count(*) as seen")],
        )
        .filter(f"seen >= {min_executions}")
        .groupBy("stage_name")
        .agg(
            F.expr("max(seen) as executions"),
            F.expr(
                f"collect_list(struct(habit, usual, {deviation_sql} as deviation)) as norms"
            ),
        )
    )


def stage_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_executions: int = 5,
    cutoff: float = 3.5,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Score each execution of a recurring stage by its deviation from that stage's historical baseline.

    The rules compare tasks within a stage, so they miss a stage that is uniformly slow or reads ten
    times its usual input. ``anomaly_score`` is the largest absolute robust z-score, ``top_measure``
    names its metric, and ``missed_by_rules`` flags anomalies without any finding. Stages with fewer
    than ``min_executions`` executions get a null score. Writes the fitted baselines to ``norms``.
    """
    output = resolve_output_dir(spark, output_dir, "stage_anomaly_scores")
    metrics_sql = ", ".join(
        f"'{name}', log1p({formula})" for name, formula in BASELINE_METRICS.items()
    )
    executions = checkpoint(
        with_stage_records(
            compute_exported_stage_stats(spark, data_dir), data_dir, "stage_name"
        ).select(
            *STAGE_KEY,
            "stage_name",
            format_finding_codes(thresholds).alias("codes"),
            F.expr(f"map({metrics_sql}) as habits"),
        )
    )
    baselines = write_table(
        fit_stage_baselines(executions, min_executions), f"{output}/norms"
    )
    z_scores_sql = """
        transform(norms, norm -> struct(
            abs(habits[norm.habit] - norm.usual) / norm.deviation as score,
            norm.habit as habit,
            norm.usual as usual))"""
    is_anomaly = f"(top.score >= {float(cutoff)}d) is true"
    return (
        skew_safe_join(executions, baselines, ["stage_name"], "left")
        .selectExpr("*", f"array_max({z_scores_sql}) as top")
        .selectExpr(
            *STAGE_KEY,
            "stage_name",
            "coalesce(executions, 0) as learned_from",
            "top.score as anomaly_score",
            "top.habit as top_measure",
            "expm1(habits[top.habit]) as observed_value",
            "expm1(top.usual) as usual_value",
            "codes",
            f"{is_anomaly} as is_anomaly",
            f"{is_anomaly} and codes = '' as missed_by_rules",
        )
    )
