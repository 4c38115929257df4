"""Read and deduplicate events from the ``cluster_log_lines`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.model import LOG_KEY, LOG_ORDER
from stagescope.operators.logs import DecodedLogs
from stagescope.operators.ordered import first_per_group
from stagescope.sources.tables import read_table, ensure_parallelism


def read_cluster_logs(
    spark: SparkSession, data_dir: str, *fields: str, **derived: Column
) -> DecodedLogs:
    """Read and decode the logs, adding ``fields`` and ``derived`` columns to the stage and task fields."""
    lines = ensure_parallelism(read_table(spark, data_dir, "cluster_log_lines"))
    return DecodedLogs.from_lines(
        lines, {**{name: F.col(name) for name in fields}, **derived}, cluster=True
    )


def get_first_events(events: DataFrame, key: str) -> DataFrame:
    """Return the first event for each non-null ``key`` in each log."""
    return first_per_group(events.filter(F.isnotnull(key)), [*LOG_KEY, key], LOG_ORDER)


def get_last_events(events: DataFrame, key: str) -> DataFrame:
    return first_per_group(
        events.filter(F.isnotnull(key)),
        [*LOG_KEY, key],
        [F.desc(col_name) for col_name in LOG_ORDER],
    )
