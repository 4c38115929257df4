"""Evaluate mitigations by comparing runs of the same query on the same input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.functions.numbers import positive_or_null, is_finite
from stagescope.model import JOIN_RESULT_COLUMNS, LOG_KEY, SIGNALS
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.ordered import first_per_group
from stagescope.operators.quantiles import aggregate_with_quantiles
from stagescope.operators.reconcile import compare_runs
from stagescope.operators.rules import (
    DATA_SKEW,
    DEFAULT_THRESHOLDS,
    Thresholds,
    format_finding_codes,
    build_rule_conditions,
)
from stagescope.operators.stage_stats import get_largest_shuffle_stages
from stagescope.plans.runs.results import verify_run_results
from stagescope.plans.runs.tuning import diff_settings
from stagescope.plans.stages.diagnosis import compute_exported_stage_stats
from stagescope.sources.sinks import write_csv
from stagescope.sources.tables import read_table
from stagescope.sources.workspace import checkpoint, resolve_output_dir

STAGE_METRICS = [
    "max_task_ms",
    "median_task_ms",
    "max_to_median",
    "shuffle_read_bytes",
    "spill_bytes",
    "jvm_gc_time_ms",
]


def compute_run_metrics(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """For each run with exported records, return the metrics of its largest shuffle stage (null if it has none)."""
    metric_columns = dict.fromkeys(
        [*STAGE_METRICS, *SIGNALS, "task_count", "bytes_share", "records_share"]
    )
    largest_stages = checkpoint(
        get_largest_shuffle_stages(
            compute_exported_stage_stats(spark, data_dir)
        ).select(
            *LOG_KEY,
            *metric_columns,
            format_finding_codes(thresholds).alias("codes"),
            build_rule_conditions(thresholds)[DATA_SKEW].alias("skewed"),
        )
    )
    runs = (
        read_table(spark, data_dir, "job_runs")
        .filter("capture = 'records'")
        .select(
            *LOG_KEY,
            "run_id",
            "experiment_id",
            "workload",
            "run_mode",
            "wall_time_seconds",
            "result_saved",
        )
    )
    return skew_safe_join(runs, largest_stages, LOG_KEY, "left")


def pair_with_baselines(runs: DataFrame) -> DataFrame:
    """Join each mitigation run to its experiment's first baseline run, added as the ``baseline`` struct."""
    runs = runs.filter("experiment_id is not null")
    baselines = checkpoint(
        first_per_group(
            runs.filter("run_mode = 'baseline'"), ["experiment_id"], ["run_id"]
        ).select("experiment_id", F.struct(*runs.columns).alias("baseline"))
    )
    return skew_safe_join(
        runs.filter("run_mode != 'baseline'"), baselines, ["experiment_id"]
    )


def speedup() -> Column:
    """Return the baseline's wall time divided by the paired run's, or null unless both were timed."""
    return positive_or_null(F.col("baseline.wall_time_seconds")) / positive_or_null(
        F.col("wall_time_seconds")
    )


def run_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare each mitigation run with its baseline on runtime, task times, shuffle, spill and GC.

    Returns one row per run and metric. Writes ``comparison`` as CSV for the experiment report.
    """
    output_path = resolve_output_dir(spark, output_dir, "run_comparison")
    stack_rows = [
        f"'{metric}', double(baseline.{metric}), double({metric})"
        for metric in ["wall_time_seconds", *STAGE_METRICS]
    ]
    baseline_value = F.col("baseline_value")
    run_value = F.col("run_value")
    comparison = checkpoint(
        pair_with_baselines(compute_run_metrics(spark, data_dir, thresholds))
        .selectExpr(
            "*",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) as (metric_name, baseline_value, run_value)",
        )
        .withColumn(
            "ratio",
            F.when(
                is_finite(baseline_value) & is_finite(run_value),
                F.try_divide(run_value, baseline_value),
            ),
        )
        .selectExpr(
            "run_id",
            "metric_name",
            "experiment_id",
            "baseline.run_id as baseline_run_id",
            "run_mode",
            "baseline_value",
            "run_value",
            "ratio",
            "coalesce(baseline.codes, '') as baseline_codes",
            "coalesce(codes, '') as run_codes",
        )
    )
    write_csv(comparison, f"{output_path}/comparison")
    return comparison


def repeat_run_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    share_tolerance: float = 0.001,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Measure how much skew metrics vary across repeated runs.

    Data shares depend on the input and should be reproducible; time ratios are noisy and may change the diagnosis.
    """
    metric_columns = {
        "time_ratio": "max_to_median",
        "bytes_share": "bytes_share",
        "records_share": "records_share",
    }
    min_max_aggs = [
        agg_func(column).alias(f"{prefix}_{metric}")
        for metric, column in metric_columns.items()
        for prefix, agg_func in (("low", F.min), ("high", F.max))
    ]
    max_share_range = F.greatest(
        *[F.max(share) - F.min(share) for share in ("bytes_share", "records_share")]
    )
    return (
        compute_run_metrics(spark, data_dir, thresholds)
        .dropna(subset=["experiment_id", "skewed"])
        .groupBy("experiment_id", "run_mode")
        .agg(
            F.expr("count(*) as run_count"),
            *min_max_aggs,
            (max_share_range <= share_tolerance).alias("data_stable"),
            F.expr("count_if(skewed) as skewed_runs"),
            F.expr("min(skewed) = max(skewed) as verdict_stable"),
        )
        .filter("run_count >= 2")
    )


def mitigation_scorecard(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score each mitigation per workload on skew removal, speedup and result equality.

    A run without stage metrics doesn't count as having removed skew.
    """
    result_checks = verify_run_results(spark, data_dir).select(
        "run_id", "results_equal"
    )
    pairs = checkpoint(
        pair_with_baselines(compute_run_metrics(spark, data_dir, thresholds))
        .join(result_checks, "run_id", "left")
        .select(
            "workload",
            "run_mode",
            "skewed",
            "results_equal",
            F.col("baseline.skewed").alias("was_skewed"),
            speedup().alias("speedup"),
        )
    )
    count_aggs = [
        F.expr("count(*) as pair_count"),
        F.expr("count_if(was_skewed) as skewed_baselines"),
        F.expr("count_if(was_skewed and not skewed) as skew_removed"),
        F.expr("count(results_equal) as checked_runs"),
        F.expr("count_if(not results_equal) as changed_results"),
    ]
    scores = aggregate_with_quantiles(
        pairs, ["workload", "run_mode"], "speedup", {"median_speedup": 0.5}, count_aggs
    )
    return scores.select(
        "workload",
        "run_mode",
        "pair_count",
        "skewed_baselines",
        "skew_removed",
        "median_speedup",
        "checked_runs",
        "changed_results",
    )


def experiment_conclusions(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Classify the outcome of each mitigation run and list any caveats.

    Only ``fixed`` is a success: the baseline was skewed, the run isn't, it was faster, and its result is
    not known to differ. A run that removed the skew but wasn't timed is ``balanced_untimed``.
    ``uncertainties`` lists the checks still needed to confirm the conclusion. Times, results and settings
    are all compared with the same run, identified by ``baseline_run_id``.
    """
    runs = read_table(spark, data_dir, "job_runs")
    pairs = checkpoint(
        pair_with_baselines(
            compute_run_metrics(spark, data_dir, thresholds)
        ).withColumns(
            {"baseline_run_id": F.col("baseline.run_id"), "speedup": speedup()}
        )
    )
    join_keys = ["run_id", "baseline_run_id"]
    saved_pairs = pairs.filter("result_saved and baseline.result_saved").select(
        *join_keys
    )
    result_checks = compare_runs(
        read_table(spark, data_dir, "run_results"), saved_pairs, JOIN_RESULT_COLUMNS
    )
    conclusion_sql = """
        case
            when not results_equal then 'result_changed'
            when baseline.skewed is null or skewed is null then 'no_evidence'
            when not baseline.skewed then 'no_skew_to_fix'
            when skewed then 'skew_remains'
            when speedup is null then 'balanced_untimed'
            when speedup > 1 then 'fixed'
            else 'balanced_without_gain'
        end"""
    uncertainties_sql = """
        concat_ws(',',
            if(speedup is null, 'not_timed', null),
            if(results_equal is null, 'result_unchecked', null),
            if(array_size(map_keys(changes)) > 1, 'several_settings_changed', null))"""
    return (
        pairs.join(result_checks, join_keys, "left")
        .join(diff_settings(runs, pairs.select(*join_keys)), join_keys, "left")
        .selectExpr(
            "run_id",
            "experiment_id",
            "baseline_run_id",
            "workload",
            "run_mode",
            "baseline.max_to_median as time_ratio_before",
            "max_to_median as time_ratio_after",
            "speedup",
            f"{conclusion_sql} as conclusion",
            f"{uncertainties_sql} as uncertainties",
        )
    )
