"""Input tables, each stored as a Parquet file or directory named ``<name>.parquet`` in the data directory."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagescope.errors import MissingColumnsError

# Number of low bits of ``monotonically_increasing_id`` that hold the row index within a partition.
TASK_ROW_BITS = 33

SCHEMAS = {
    "log_lines": "log_id string, file_name string, line_no bigint, line_text string, received_at timestamp",
    "cluster_log_lines": "log_id bigint, file_name string, line_no bigint, line_text string, received_at timestamp",
    "log_files": "file_path string, run_id bigint, modified_at timestamp, file_bytes binary",
    "task_records": """
        log_id string, stage_id bigint, task_id bigint, host_name string, launched_at timestamp,
        duration_ms bigint, executor_run_time_ms bigint, jvm_gc_time_ms bigint,
        shuffle_read_bytes bigint, shuffle_write_bytes bigint, spill_memory_bytes bigint,
        spill_disk_bytes bigint, input_bytes bigint, input_records bigint, shuffle_read_records bigint""",
    "stage_records": """
        log_id string, stage_id bigint, stage_attempt_id bigint, stage_name string, stage_status string,
        submitted_at timestamp, completed_at timestamp""",
    "stage_links": "log_id string, stage_id bigint, parent_stage_id bigint",
    "stage_reviews": """
        review_id bigint, log_id string, stage_id bigint, reviewed_at timestamp, verdict string""",
    "job_runs": """
        run_id bigint, experiment_id bigint, workload string, run_mode string, parent_run_id bigint,
        capture string, log_id string, started_at timestamp, wall_time_seconds double,
        spark_version string, input_rows bigint, result_saved boolean,
        run_settings array<struct<setting_name: string, setting_value: string>>""",
    "run_results": "run_id bigint, fact_id bigint, join_key bigint, fact_value bigint, dim_value bigint",
    "join_facts": "fact_id bigint, join_key bigint, fact_value bigint",
    "join_dims": "join_key bigint, dim_value bigint",
    "threshold_profiles": """
        profile_name string, max_to_median_ratio double, shuffle_vs_uniform_ratio double,
        records_vs_uniform_ratio double, spill_share_threshold double, gc_share_threshold double""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that using a missing column fails instead of returning nulls."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    actual_columns = set(df.columns)
    missing = [column for column in columns if column not in actual_columns]
    if missing:
        raise MissingColumnsError(
            f"the {table_name} table lacks required columns: {', '.join(missing)}"
        )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half of the cores idle; otherwise return it unchanged.

    Only non-empty partitions count, since one task reads a Parquet row group however many splits it spans.
    The check reads no columns and stops as soon as it finds enough partitions.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    min_partitions = num_cores // 2 + 1
    first_rows = df.selectExpr("monotonically_increasing_id() as id").where(
        f"id % {1 << TASK_ROW_BITS} = 0"
    )
    return (
        df.repartition(num_cores)
        if len(first_rows.take(min_partitions)) < min_partitions
        else df
    )


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker to read."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
