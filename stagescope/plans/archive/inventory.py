"""Catalog archived logs, read their lines, and reconcile them with recorded runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.functions.text import WHITE_SPACE
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.sources.archive import Archive, write_files
from stagescope.sources.catalog import RUN_FOLDER_DEPTH, catalog_logs, describe_files
from stagescope.sources.sinks import write_table
from stagescope.sources.tables import read_table
from stagescope.sources.workspace import (
    checkpoint,
    resolve_output_dir,
    new_scratch_path,
)


def restore_archive(files: DataFrame) -> Archive:
    """Write ``log_files`` rows to a new directory tree in shared storage and return it as an archive."""
    archive_dir = new_scratch_path(files.sparkSession)
    return Archive(archive_dir, write_files(files, archive_dir), RUN_FOLDER_DEPTH)


def log_archive_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived logs with their layout, size and codecs, and flag those that can't be analyzed."""
    listing = read_table(spark, data_dir, "log_files").selectExpr(
        "file_path", "run_id", "bigint(octet_length(file_bytes)) as stored_bytes"
    )
    return catalog_logs(describe_files(listing), [F.min("run_id").alias("run_id")])


def read_log_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the archive into one table of non-blank lines, numbered across the files of each log.

    Writes the result to ``lines``, and logs that can't be read in full to ``quarantine``.
    """
    output = resolve_output_dir(spark, output_dir, "read_log_archive")
    lines, rejected = restore_archive(
        read_table(spark, data_dir, "log_files")
    ).numbered_lines()
    write_table(
        rejected.withColumnRenamed("log_id", "log_path"), f"{output}/quarantine"
    )
    non_blank_lines = lines.filter(
        F.col("line_text").rlike(f"[^{WHITE_SPACE}]")
    ).selectExpr(
        "log_id as log_path", "line_no as line_number", "file_name", "line_text"
    )
    return write_table(non_blank_lines, f"{output}/lines")


def count_archived_logs_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``log_count`` for each run with archived logs, and ``log_path`` if it has exactly one."""
    return (
        log_archive_catalog(spark, data_dir)
        .groupBy("run_id")
        .agg(
            F.expr("count(*) as log_count"),
            F.expr("if(count(*) = 1, min(log_path), null) as log_path"),
        )
    )


def run_log_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile recorded runs with stored logs, flagging orphaned logs and runs with zero or multiple logs."""
    runs = read_table(spark, data_dir, "job_runs").selectExpr(
        "run_id", "capture", "log_id as log_name"
    )
    join_keys = ["capture", "log_name"]

    # Archived logs reference their run by run_id.
    file_runs = runs.filter("capture = 'files'").drop("log_name")
    file_run_logs = file_runs.join(
        count_archived_logs_per_run(spark, data_dir), "run_id", "left"
    ).selectExpr(
        "run_id",
        "capture",
        "log_path as log_name",
        "coalesce(log_count, 0) as log_count",
    )
    orphaned_file_logs = (
        log_archive_catalog(spark, data_dir)
        .join(file_runs, "run_id", "left_anti")
        .selectExpr("'files' as capture", "log_path as log_name")
    )

    # For shipped lines and exported records, the run references its log by log_id.
    other_runs = runs.filter("capture != 'files'")
    line_logs = read_table(spark, data_dir, "log_lines").selectExpr(
        "'lines' as capture", "log_id as log_name"
    )
    record_logs = read_table(spark, data_dir, "task_records").selectExpr(
        "'records'", "log_id"
    )
    stored_logs = checkpoint(line_logs.union(record_logs).distinct())
    other_run_logs = skew_safe_join(
        other_runs, stored_logs.withColumn("kept", F.lit(True)), join_keys, "left"
    ).selectExpr(
        "run_id",
        "capture",
        "if(kept, log_name, null) as log_name",
        "if(kept, 1L, 0L) as log_count",
    )
    orphaned_other_logs = stored_logs.join(
        other_runs.select(*join_keys).distinct(), join_keys, "left_anti"
    )

    verdict_sql = "case log_count when 0 then 'no_log' when 1 then 'ok' else 'many_logs' end as verdict"
    run_logs = file_run_logs.unionByName(other_run_logs).selectExpr("*", verdict_sql)
    orphaned_logs = orphaned_file_logs.unionByName(orphaned_other_logs).selectExpr(
        "*", "1L as log_count", "'unclaimed' as verdict"
    )
    return run_logs.unionByName(orphaned_logs, allowMissingColumns=True)
