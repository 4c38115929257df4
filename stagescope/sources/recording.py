"""Record part of a running application to a separate event log."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from stagescope.sources import folders

_DRAIN_TIMEOUT_MS = 600_000


@contextmanager
def recorded_events(spark: SparkSession, folder: str) -> Iterator[None]:
    """Record all Spark events emitted inside the ``with`` block to a new event log under ``folder``.

    ``spark.eventLog.enabled`` can only be set at startup and produces one log for the whole application.
    This temporarily attaches Spark's ``EventLoggingListener`` instead, so that several experiments can
    share one warm cluster. No other jobs should run concurrently in the application.
    """
    jvm, sc = spark._jvm, spark._jsc.sc()
    folders.mkdirs(spark, folder)
    conf = sc.getConf().set("spark.eventLog.compression.codec", "zstd")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        sc.applicationId(),
        sc.applicationAttemptId(),
        jvm.java.net.URI(folders.get_qualified_uri(spark, folder)),
        conf,
        sc.hadoopConfiguration(),
    )
    # Events are delivered asynchronously, so drain the listener bus before and after the block.
    sc.listenerBus().waitUntilEmpty(_DRAIN_TIMEOUT_MS)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
        sc.listenerBus().waitUntilEmpty(_DRAIN_TIMEOUT_MS)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
