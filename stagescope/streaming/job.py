"""Base class for streaming jobs, with a file source, a checkpoint and an idempotent sink."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stagescope.session import scoped_settings, get_shuffle_partitions
from stagescope.sources.workspace import checkpoint

# State never expires, so store it in RocksDB rather than on the heap unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Streams Parquet files from an input directory into tables under ``folder``.

    The checkpoint is also stored under ``folder``, so a new job on that folder resumes where the last one
    stopped. Spark may then replay the last micro-batch, which the tables detect by its batch ID.
    """

    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Aggregations emit only the rows that a batch updated."""
        return df

    @abstractmethod
    def store(self, df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(
        self,
        input_dir: str,
        *,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query. Trigger every ``interval`` (e.g. ``"1 minute"``), or process available files and stop."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.transform(reader.parquet(input_dir))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._store_once)
        )
        default_conf = {
            key: value
            for key, value in _STATE_STORE_DEFAULTS.items()
            if self.spark.conf.get(key, None) is None
        }
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark))
        }
        with scoped_settings(self.spark, default_conf | shuffle_conf):
            return writer.start()

    def catch_up(self, input_dir: str, *, files_per_batch: int | None = None) -> None:
        self.start(input_dir, files_per_batch=files_per_batch).awaitTermination()

    def _store_once(self, df: DataFrame, batch_id: int) -> None:
        # State is committed when a batch is fully consumed, so materialize it once, even if the tables skip it.
        self.store(checkpoint(df), batch_id)
