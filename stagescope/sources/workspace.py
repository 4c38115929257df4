"""The shared directory for checkpoints, intermediate tables and default job output.

Intermediate tables go to storage that all executors share, so losing an executor loses no data.
"""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from stagescope.errors import StagescopeError
from stagescope.session import is_local
from stagescope.sources import folders

log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one gets one until it ends."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise StagescopeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = folders.make_temp_dir(spark, f"file://{tempfile.gettempdir()}")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared directory."""
    if output_dir:
        return str(output_dir).rstrip("/")
    default_dir = f"{get_shared_dir(spark)}/output/{job_name}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job_name, default_dir)
    return default_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for temporary data that is needed only while the application runs."""
    return folders.make_temp_dir(spark, f"{get_shared_dir(spark)}/scratch") + "/data"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Best for aggregates that later steps read in full."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Best for wide tables that later steps read only in part."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
