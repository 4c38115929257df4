"""Track changes in workload settings and performance across runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.functions.numbers import positive_or_null, sorted_quantile
from stagescope.functions.text import setting_value
from stagescope.model import LOG_KEY, STAGE_KEY
from stagescope.operators.graphs import trace_to_roots
from stagescope.operators.hot_groups import many_to_many_join, skew_safe_join
from stagescope.operators.ordered import with_previous_values
from stagescope.plans.stages.measures import read_exported_tasks
from stagescope.plans.stages.reports import with_stage_records
from stagescope.sources.tables import read_table
from stagescope.sources.workspace import checkpoint


def _parse_effective_settings(settings_column: str) -> Column:
    """Convert an array of settings to a map of normalised values, keeping the last entry for each name."""
    newest_first = F.reverse(
        F.filter(settings_column, lambda entry: entry.setting_name.isNotNull())
    )
    names = F.array_distinct(newest_first.setting_name)
    values = F.transform(
        names,
        lambda name: setting_value(
            F.filter(newest_first, lambda entry: entry.setting_name == name)[
                0
            ].setting_value
        ),
    )
    return F.map_from_arrays(names, values)


def diff_settings(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add a ``changes`` map of ``old`` and ``new`` setting values to each (``run_id``, earlier run ID) pair.

    A pair is dropped if either run has no recorded settings.
    """
    earlier_id_column = pairs.columns[1]
    run_settings = checkpoint(
        runs.filter("run_settings is not null").select(
            "run_id", _parse_effective_settings("run_settings").alias("settings")
        )
    )
    changes_sql = """
        map_filter(
            map_zip_with(earlier_settings, settings, (name, old, new) -> struct(old as old, new as new)),
            (name, value) -> value.old is distinct from value.new)"""
    paired_settings = skew_safe_join(
        pairs,
        run_settings.toDF(earlier_id_column, "earlier_settings"),
        [earlier_id_column],
    ).join(run_settings, "run_id")
    return paired_settings.selectExpr(*pairs.columns, f"{changes_sql} as changes")


def run_setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the settings that differ between each run and its parent run.

    A run that changed several settings is ``confounded``: its performance change can't be attributed to just one.
    """
    runs = read_table(spark, data_dir, "job_runs")
    return (
        diff_settings(runs, runs.select("run_id", "parent_run_id"))
        .selectExpr(
            "run_id",
            "parent_run_id",
            "bigint(size(changes)) as change_count",
            "explode(changes)",
        )
        .selectExpr(
            "run_id",
            "key as setting_name",
            "parent_run_id",
            "value.old as parent_value",
            "value.new as run_value",
            "change_count",
            "change_count > 1 as confounded",
        )
    )


def run_lineage_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run's tuning lineage back to its root run and compute the cumulative speedup.

    ``best_run_id`` is the fastest run in that lineage, which shows whether later steps caused a regression.
    """
    runs = read_table(spark, data_dir, "job_runs").select(
        F.col("run_id").alias("node"),
        F.expr("if(parent_run_id < run_id, parent_run_id, null) as parent"),
        positive_or_null(F.col("wall_time_seconds")).alias("seconds"),
    )
    parent_lookup = runs.selectExpr("node as parent", "true as parent_exists")
    forest = skew_safe_join(runs, parent_lookup, ["parent"], "left").selectExpr(
        "node",
        "if(parent_exists, parent, null) as parent",
        "if(seconds is null, null, struct(seconds, node as run_id)) as value",
    )
    return trace_to_roots(forest).selectExpr(
        "node as run_id",
        "root as root_run_id",
        "steps as tuning_steps",
        "root_value.seconds / value.seconds as speedup",
        "least.run_id as best_run_id",
    )


def stage_regressions(
    spark: SparkSession,
    data_dir: str,
    *,
    history: int = 5,
    min_history: int = 2,
    slowdown: float = 1.5,
) -> DataFrame:
    """Flag stages of recurring workloads whose task time per input row regressed against the median of recent runs."""
    task_time_by_stage = (
        read_exported_tasks(spark, data_dir)
        .groupBy(*STAGE_KEY)
        .agg(F.expr("sum(duration_ms) as task_ms"))
    )
    task_time_by_name = checkpoint(
        with_stage_records(task_time_by_stage, data_dir, "stage_name")
        .groupBy(*LOG_KEY, "stage_name")
        .agg(F.expr("sum(task_ms) as task_ms"))
    )
    runs = (
        read_table(spark, data_dir, "job_runs")
        .filter("capture = 'records' and input_rows > 0 and log_id is not null")
        .select(*LOG_KEY, "run_id", "workload", "run_mode", "started_at", "input_rows")
    )
    time_per_row = checkpoint(
        many_to_many_join(task_time_by_name, runs, LOG_KEY).withColumn(
            "ms_per_row", F.expr("task_ms / input_rows")
        )
    )
    partition_keys = ["workload", "run_mode", "stage_name"]
    exceeds_threshold = F.col("ms_per_row") > F.col("usual_ms_per_row") * slowdown
    return (
        with_previous_values(
            time_per_row,
            partition_keys,
            ["started_at", "run_id"],
            "ms_per_row",
            history,
            "earlier",
        )
        .select(
            "run_id",
            "stage_name",
            "workload",
            "run_mode",
            "ms_per_row",
            F.size("earlier").alias("history_runs"),
            sorted_quantile(F.sort_array("earlier"), 0.5).alias("usual_ms_per_row"),
        )
        .withColumn(
            "regressed",
            (F.col("history_runs") >= max(1, min_history)) & exceeds_threshold,
        )
    )
