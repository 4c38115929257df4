"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.stagescope.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.stagescope.maxBroadcastBytes"
MAX_SPLIT_BYTES = "spark.stagescope.maxSplitBytes"
ROWS_PER_TASK = "spark.stagescope.rowsPerTask"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs run many short queries. These settings avoid repeating codegen and call site capture for each one.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "stagescope",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession for the CLI. The jobs themselves can run in any session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit.

    Spark reads settings when an action runs, so the action must be inside the block. Concurrent jobs
    should each use their own session, from ``spark.newSession()``.
    """
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a single task may process. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "50000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target average row count for tasks that buffer rows to sort or group them."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def get_rows_per_split(spark: SparkSession) -> int:
    """Return the target rows per input split: a multiple of rows per task, to avoid tiny shuffle blocks."""
    return 8 * get_rows_per_task(spark)


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether data tables may be broadcast. Hot key lists are subject only to the size limit."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size of a broadcast table, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 << 20)))


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size for log text, in bytes."""
    return int(spark.conf.get(MAX_SPLIT_BYTES, str(64 << 20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE can't resize, such as those in stateful streaming.

    Uses the session setting, or one partition per core in local mode if it wasn't set explicitly.
    """
    key = "spark.sql.shuffle.partitions"
    context = spark.sparkContext
    if spark.conf.get(key, None) is None and is_local(spark):
        return context.defaultParallelism
    return int(spark.conf.get(key))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
