"""Job output writers. Each overwrites the library's previous output at that path, so reruns are idempotent."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stagescope.errors import StagescopeError
from stagescope.sources import folders


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Create a hidden ownership marker next to ``path``. Raise if the path already exists without one."""
    parent, name = posixpath.split(path)
    marker = f"{parent}/.{name}.stagescope"
    if not folders.exists(spark, marker):
        if folders.exists(spark, path):
            raise StagescopeError(
                f"{path} exists and isn't an earlier output; choose another output folder"
            )
        folders.touch(spark, marker)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. ``rows_per_file`` limits the number of rows in each file."""
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    _get_overwrite_writer(df, path).options(**options).partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write a DataFrame as JSON Lines, keeping null fields so that every line has the same keys."""
    _get_overwrite_writer(df, path).json(path, ignoreNullFields=False)


def truncate_json(spark: SparkSession, path: str) -> None:
    """Truncate an existing JSON output that is about to become stale."""
    if folders.exists(spark, path):
        write_json(spark.range(0), path)


def write_csv(df: DataFrame, path: str) -> None:
    _get_overwrite_writer(df, path).csv(path, header=True, escape='"')


def write_text(df: DataFrame, path: str, column: str, order_by: Sequence[str]) -> None:
    """Write a column as UTF-8 text. Reading the part files in name order yields lines sorted by ``order_by``."""
    _get_overwrite_writer(df.orderBy(*order_by).select(column), path).text(path)


def _get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    claim_output_path(df.sparkSession, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
