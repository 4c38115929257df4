"""Verify that a mitigation did not change a run's results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.model import JOIN_RESULT_COLUMNS
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.reconcile import (
    compare_runs,
    fingerprint_runs,
    require_equal,
    diff_runs,
)
from stagescope.sources.sinks import write_table
from stagescope.sources.tables import read_table
from stagescope.sources.workspace import checkpoint, resolve_output_dir


def _get_saved_run_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each run with its experiment's first baseline run, considering only runs with saved results."""
    runs = (
        read_table(spark, data_dir, "job_runs")
        .filter("result_saved and experiment_id is not null")
        .select("run_id", "experiment_id", "run_mode")
    )
    baselines = checkpoint(
        runs.filter("run_mode = 'baseline'")
        .groupBy("experiment_id")
        .agg(F.expr("min(run_id) as baseline_run_id"))
    )
    return (
        skew_safe_join(runs, baselines, ["experiment_id"])
        .filter("run_id != baseline_run_id")
        .select("run_id", "experiment_id", "baseline_run_id", "run_mode")
    )


def verify_run_results(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Check that each run's saved result has exactly the same rows as its experiment's baseline.

    ``left_only`` flags rows missing from the run and ``right_only`` flags extra rows. With ``strict``,
    a mismatch fails the job.
    """
    results = read_table(spark, data_dir, "run_results")
    comparison = compare_runs(
        results, _get_saved_run_pairs(spark, data_dir), JOIN_RESULT_COLUMNS
    )
    if strict:
        comparison = checkpoint(comparison)
        require_equal(comparison, "run_id")
    return comparison


def result_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that are missing, extra or duplicated in each run relative to its baseline."""
    return diff_runs(
        read_table(spark, data_dir, "run_results"),
        _get_saved_run_pairs(spark, data_dir),
        JOIN_RESULT_COLUMNS,
    )


def result_fingerprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fingerprint each saved result, so that later runs can be checked against it after it is deleted.

    ``same_as_run_id`` is the first run with the same rows. Writes the ``fingerprints`` table.
    """
    output_path = resolve_output_dir(spark, output_dir, "result_fingerprints")
    saved_runs = (
        read_table(spark, data_dir, "job_runs").filter("result_saved").select("run_id")
    )
    fingerprints = checkpoint(
        fingerprint_runs(
            read_table(spark, data_dir, "run_results"), saved_runs, JOIN_RESULT_COLUMNS
        )
    )
    first_runs = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.expr("min(run_id) as same_as_run_id"))
    )
    matched_runs = skew_safe_join(fingerprints, first_runs, ["fingerprint"]).select(
        *fingerprints.columns, "same_as_run_id"
    )
    return write_table(matched_runs, f"{output_path}/fingerprints")
