"""Backfill a streaming job's tables by replaying a stored table in arrival order."""

import posixpath
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.sources import folders
from stagescope.sources.sinks import write_table
from stagescope.sources.tables import read_table, ensure_parallelism
from stagescope.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3

# The column that best approximates arrival order for each table.
ARRIVAL_ORDER_COLUMNS = {
    "log_lines": "received_at",
    "log_files": "modified_at",
    "task_records": "launched_at",
    "join_facts": "fact_id",
}


def deliver_batches(
    spark: SparkSession, data_dir: str, table: str, input_dir: str, num_batches: int
) -> Iterator[str]:
    """Copy a table into ``input_dir`` in roughly equal batches, yielding each batch's directory as it lands.

    The table is split only once. After an interruption, a new call yields the last delivered batch, then the rest.
    """
    staging_dir = f"{input_dir}.waiting"
    if not folders.exists(spark, input_dir):
        _split_into_batches(
            read_table(spark, data_dir, table),
            ARRIVAL_ORDER_COLUMNS[table],
            staging_dir,
            num_batches,
        )
        folders.mkdirs(spark, input_dir)
    yield from folders.glob(spark, input_dir, "delivery=*")[-1:]
    for source in folders.glob(spark, staging_dir, "delivery=*"):
        target = f"{input_dir}/{posixpath.basename(source)}"
        folders.move(spark, source, target)
        yield target


def _split_into_batches(
    df: DataFrame, order_col: str, staging_dir: str, num_batches: int
) -> None:
    arrival_order = F.col(order_col).cast("double")
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = (
        df.agg(F.percentile_approx(arrival_order, percentiles, 100)).first()[0] or []
    )[:-1]
    batch_index = sum(
        (F.when(arrival_order <= bound, 0).otherwise(1) for bound in bounds), F.lit(0)
    )
    write_table(
        ensure_parallelism(df).withColumn(
            "delivery", F.format_string("%05d", batch_index)
        ),
        staging_dir,
        ["delivery"],
    )
    if not folders.glob(df.sparkSession, staging_dir, "delivery=*"):
        # Write one empty batch for an empty table, so the job still creates its output tables.
        write_table(df, f"{staging_dir}/delivery=00000")


def replay(
    job: StreamJob, data_dir: str, table: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Run a job over a whole table, restarting it from its checkpoint for every batch."""
    input_dir = f"{job.folder}/inbox"
    for _ in deliver_batches(job.spark, data_dir, table, input_dir, num_batches):
        job.catch_up(input_dir)
    return job.result()
