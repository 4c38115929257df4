"""Compare join modes for result equality and skew reduction."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagescope.operators.evidence import evidence_by_code
from stagescope.operators.joins import HOT_KEY_SHARES, find_hot_keys
from stagescope.operators.logs import DecodedLogs
from stagescope.operators.reconcile import compare_tables, require_equal
from stagescope.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    format_finding_codes,
    has_byte_skew,
    has_record_skew,
)
from stagescope.operators.stage_stats import get_largest_shuffle_stages
from stagescope.plans.joins.modes import (
    DEFAULT_TUNING,
    MODES,
    JoinRun,
    JoinTuning,
    read_join_tables,
    run_join,
)
from stagescope.plans.quarantine import set_aside
from stagescope.session import get_shuffle_partitions
from stagescope.sources.archive import Archive
from stagescope.sources.catalog import RUN_FOLDER_DEPTH
from stagescope.sources.recording import recorded_events
from stagescope.sources.sinks import truncate_json, write_json
from stagescope.sources.tables import create_local_dataframe
from stagescope.sources.workload import SkewedWorkload
from stagescope.sources.workspace import checkpoint, resolve_output_dir


def resolve_modes(mode: str) -> Sequence[str]:
    if mode not in ("all", *MODES):
        raise ValueError(f"unknown mode {mode!r}; choose from all, {', '.join(MODES)}")
    return MODES if mode == "all" else [mode]


def verify_runs(runs: Sequence[JoinRun]) -> DataFrame:
    """Summarize each run's stored result, and fail unless all results match the baseline exactly.

    The comparison columns are null unless the first run is the baseline.
    """
    comparison = checkpoint(
        compare_tables({run.mode: run.result for run in runs}, runs[0].mode, "run_mode")
    )
    require_equal(comparison, "run_mode")
    has_baseline = F.lit(runs[0].mode == "baseline")
    comparison_cols = {
        name: F.when(has_baseline, F.col(name))
        for name in ("left_only", "right_only", "results_equal")
    }
    comparison = comparison.withColumns(comparison_cols)
    totals = [
        run.result.agg(
            F.lit(run.mode).alias("run_mode"),
            F.expr("coalesce(sum(fact_value), 0) as fact_value_sum"),
            F.expr("coalesce(sum(dim_value), 0) as dim_value_sum"),
            F.lit(run.wall_time_seconds).alias("wall_time_seconds"),
        )
        for run in runs
    ]
    return comparison.join(reduce(DataFrame.union, totals), "run_mode").selectExpr(
        "run_mode",
        "run_rows as row_count",
        "fact_value_sum",
        "dim_value_sum",
        "left_only",
        "right_only",
        "results_equal",
        "wall_time_seconds",
    )


def compare_join_mitigations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    mode: str = "all",
    tuning: JoinTuning = DEFAULT_TUNING,
) -> DataFrame:
    """Run the baseline, adaptive and salted joins, and verify that their stored results contain the same rows.

    Writes ``<mode>/result`` for each mode, then ``summary`` as JSON only if verification passes. Any existing
    summary is truncated before results are overwritten. Running a single mode gives no comparison.
    """
    modes = resolve_modes(mode)
    output = resolve_output_dir(spark, output_dir, "compare_join_mitigations")
    facts, dims = read_join_tables(spark, data_dir)
    truncate_json(spark, f"{output}/summary")
    summary = checkpoint(
        verify_runs(
            [run_join(facts, dims, run_mode, output, tuning) for run_mode in modes]
        )
    )
    if mode == "all":
        write_json(summary, f"{output}/summary")
    return summary


def profile_joins(
    facts: DataFrame,
    dims: DataFrame,
    output: str,
    mode: str = "all",
    tuning: JoinTuning = DEFAULT_TUNING,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Record an event log for each join mode, verify the results, and diagnose the join stage in each log."""
    spark = facts.sparkSession
    # With too few partitions, even a very hot key stays below the skew ratio threshold.
    tuning = replace(
        tuning,
        partitions=tuning.partitions
        or max(HOT_KEY_SHARES, get_shuffle_partitions(spark)),
    )
    log_dir = f"{output}/event_logs/{uuid.uuid4().hex}"
    truncate_json(spark, f"{output}/profile")
    runs = []
    for run_mode in resolve_modes(mode):
        with recorded_events(spark, f"{log_dir}/{run_mode}"):
            runs.append(run_join(facts, dims, run_mode, output, tuning))

    logs = DecodedLogs.from_archive(Archive.open(spark, log_dir, RUN_FOLDER_DEPTH))
    # Exclude truncated logs too: these runs finished, so events are missing, possibly the slowest task's.
    stages = logs.stage_stats().join(
        set_aside(logs.problems(), output), "log_id", "left_anti"
    )
    join_stages = (
        get_largest_shuffle_stages(stages)
        .filter("stage_status = 'completed'")
        .select(
            F.substring_index("log_id", "/", 1).alias("run_mode"),
            F.concat(F.lit(f"{log_dir}/"), "log_id").alias("event_log"),
            "stage_id",
            "stage_status",
            "task_count",
            "median_task_ms",
            "max_task_ms",
            "max_to_median",
            "shuffle_read_bytes",
            "bytes_share",
            "shuffle_vs_uniform",
            "largest_records",
            "records_share",
            "records_vs_uniform",
            "spill_bytes",
            "jvm_gc_time_ms",
            format_finding_codes(thresholds).alias("codes"),
            evidence_by_code(thresholds).alias("evidence"),
            (has_byte_skew(thresholds) | has_record_skew(thresholds)).alias(
                "data_uneven"
            ),
        )
    )
    run_metrics = checkpoint(
        verify_runs(runs)
        .select("run_mode", "row_count", "results_equal", "wall_time_seconds")
        .join(join_stages, "run_mode", "left")
        .join(_build_run_metadata(runs, facts, tuning), "run_mode")
    )
    # The unpartitioned window is safe because there is only one row per mode.
    baseline = F.max(
        F.expr("if(run_mode = 'baseline', struct(data_uneven, largest_records), null)")
    ).over(Window.partitionBy())
    ratio_to_baseline = F.try_divide("largest_records", baseline["largest_records"])
    skew_effect = (
        F.when(F.isnull("data_uneven"), "no_evidence")
        .when(F.col("run_mode") == "baseline", "control")
        .when(
            baseline["data_uneven"].isNull(),
            "no_evidence" if mode == "all" else "not_compared",
        )
        .when(~baseline["data_uneven"], "no_skew_to_fix")
        .when(~F.col("data_uneven"), "removed")
        .when(ratio_to_baseline <= 0.5, "reduced")
        .otherwise("remains")
    )
    profile = run_metrics.withColumns(
        {"largest_task_vs_baseline": ratio_to_baseline, "skew_effect": skew_effect}
    )
    write_json(
        profile.withColumn("evidence", F.parse_json("evidence")), f"{output}/profile"
    )
    return profile.drop("evidence", "event_log")


def _build_run_metadata(
    runs: Sequence[JoinRun], facts: DataFrame, tuning: JoinTuning
) -> DataFrame:
    common_fields = {
        "input_splits": facts.rdd.getNumPartitions(),
        "tuning": json.dumps(asdict(tuning)),
    }
    rows = [
        {
            "run_mode": run.mode,
            "divided_partitions": run.divided_partitions(),
            **common_fields,
        }
        for run in runs
    ]
    schema = "run_mode string, input_splits int, divided_partitions int, tuning string"
    return create_local_dataframe(facts.sparkSession, rows, schema)


def profile_join_mitigations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    mode: str = "all",
    tuning: JoinTuning | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run each join mode with a separate event log, and use the logs to measure its effect on skew.

    ``skew_effect`` is ``removed`` if the data is evenly distributed across tasks, ``reduced`` if the largest
    task's record count is at least halved, and ``no_evidence`` if a required log is missing or corrupt. It is
    reproducible across runs, unlike the task duration ratio and the ``codes`` that depend on that ratio.

    The input is not repartitioned. Adaptive execution can split a partition only along the ``input_splits``
    that fed it, so with a single split the skew ``remains``. By default, hot keys are detected from the data
    and there is no minimum size for splitting a partition. Writes the results, ``event_logs``, and
    ``profile`` as JSON with evidence.
    """
    facts, dims = read_join_tables(spark, data_dir)
    tuning = tuning or JoinTuning(
        hot_keys=tuple(find_hot_keys(facts, "join_key")), skew_threshold_bytes=0
    )
    output = resolve_output_dir(spark, output_dir, "profile_join_mitigations")
    return profile_joins(facts, dims, output, mode, tuning, thresholds)


def profile_generated_joins(
    spark: SparkSession,
    output_dir: str | None = None,
    *,
    fact_rows: int = SkewedWorkload.fact_rows,
    hot_rows: int | None = None,
    dim_rows: int | None = None,
    mode: str = "all",
    tuning: JoinTuning = DEFAULT_TUNING,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Profile the join modes on a synthetic workload with one hot key. Requires no input data."""
    workload = SkewedWorkload.of_size(fact_rows, hot_rows, dim_rows)
    output = resolve_output_dir(spark, output_dir, "profile_generated_joins")
    return profile_joins(
        workload.facts(spark),
        workload.dimension(spark),
        output,
        mode,
        tuning,
        thresholds,
    )
