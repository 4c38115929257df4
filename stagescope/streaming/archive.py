"""Incremental ingestion of an event log directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.model import LOG_KEY
from stagescope.operators.logs import DecodedLogs, decode_archive
from stagescope.operators.rules import DEFAULT_THRESHOLDS, Thresholds, finding_counts
from stagescope.sources import folders
from stagescope.sources.archive import (
    FILE_KEY,
    Archive,
    list_files,
    locate_logs,
    find_rejected_logs,
    write_files,
)
from stagescope.sources.batch_tables import GroupTable, UpsertTable
from stagescope.sources.catalog import RUN_FOLDER_DEPTH
from stagescope.sources.tables import SCHEMAS
from stagescope.sources.workspace import (
    checkpoint,
    resolve_output_dir,
    materialize_to_parquet,
)
from stagescope.streaming.job import StreamJob
from stagescope.streaming.replay import DEFAULT_NUM_BATCHES, deliver_batches


class ArchiveWatchJob(StreamJob):
    """Maintains ``logs``, with the state and finding counts of every log under ``root``, and ``quarantine``.

    The stream carries file notifications rather than file contents, because Spark's file source ignores
    empty files and appends. Each file is parsed on notification and its ``events`` are stored, so the files
    of a rolling log may arrive in any order. A storage system's own notifications can be fed to ``start``.
    """

    schema = "file_path string, stored_bytes bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        root: str,
        depth: int = RUN_FOLDER_DEPTH,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, folder)
        self.root = root
        self.depth = depth
        self.thresholds = thresholds
        self.files = UpsertTable(spark, f"{folder}/files", [*LOG_KEY, "file_path"])
        self.events = GroupTable(spark, f"{folder}/events", FILE_KEY)
        self.logs = UpsertTable(spark, f"{folder}/logs", ["log_path"])
        self.quarantine = UpsertTable(spark, f"{folder}/quarantine", ["log_path"])

    def notice(self, listing: DataFrame) -> None:
        """Ingest the listed files that are new or have changed size."""
        input_dir = f"{self.folder}/notices"
        folders.mkdirs(self.spark, input_dir)
        seen_files = self.spark.read.schema(self.schema).parquet(input_dir)
        listing.join(seen_files, seen_files.columns, "left_anti").write.mode(
            "append"
        ).parquet(input_dir)
        self.catch_up(input_dir)

    def store(self, df: DataFrame, batch_id: int) -> None:
        affected_logs = self._parse(
            checkpoint(df.groupBy("file_path").max().toDF(*df.columns)), batch_id
        )
        files = self.files.read_groups(affected_logs)
        rejected = find_rejected_logs(
            files.withColumnRenamed("log_id", "log_path"),
            files.filter("read_error is not null"),
        )
        logs = DecodedLogs(
            materialize_to_parquet(self.events.read_groups(affected_logs)),
            checkpoint(rejected),
        )
        counts = (
            logs.stage_stats()
            .groupBy(*LOG_KEY)
            .agg(F.expr("count(*) as stage_count"), *finding_counts(self.thresholds))
        )
        problems = logs.problems()
        log_states = checkpoint(
            affected_logs.join(problems, LOG_KEY, "left")
            .join(counts, LOG_KEY, "left")
            .fillna(0, counts.columns)
            .selectExpr(
                "*", "log_id as log_path", "coalesce(reason, 'ok') as log_state"
            )
        )
        is_usable = F.col("log_state").isin("ok", "truncated")
        unusable_logs = log_states.filter(~is_usable).select(
            "log_path", *problems.columns[1:]
        )
        self.quarantine.upsert(unusable_logs, batch_id, log_states.filter(is_usable))
        self.logs.upsert(
            log_states.select("log_path", "log_state", *counts.columns[1:]), batch_id
        )

    def _parse(self, notifications: DataFrame, batch_id: int) -> DataFrame:
        """Parse the files in ``notifications``, store their events and state, and return the affected log keys."""
        # The reader needs explicit paths, so collect the batch's file paths, as Spark's streaming file source does.
        archive = Archive(
            self.root,
            notifications,
            self.depth,
            [row.file_path for row in notifications.collect()],
        )
        events, unreadable_files = decode_archive(archive)
        files = archive.files.withColumnRenamed("log_path", "log_id")
        self.events.replace(files.filter("is_event_file"), events, batch_id)
        self.files.upsert(files.join(unreadable_files, FILE_KEY, "left"), batch_id)
        return checkpoint(files.select(*LOG_KEY).distinct())

    def result(self) -> DataFrame:
        return self.logs.read()


def watch_event_logs(
    spark: SparkSession,
    path: str,
    output_dir: str,
    *,
    depth: int | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Update the state of the logs under ``path``, reading only the files changed since the last call."""
    root, entry, depth = locate_logs(spark, path, depth)
    job = ArchiveWatchJob(spark, output_dir, root, depth, thresholds)
    job.notice(list_files(spark, root, entry))
    return job.result()


def stream_log_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Replay ``log_files`` into a watched directory and return each log's state and finding counts."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_log_archive")
    job = ArchiveWatchJob(spark, job_dir, f"{job_dir}/archive", thresholds=thresholds)
    for batch_dir in deliver_batches(
        spark, data_dir, "log_files", f"{job_dir}/inbox", deliveries
    ):
        files = spark.read.schema(SCHEMAS["log_files"]).parquet(batch_dir)
        job.notice(write_files(files, job.root))
    return job.result()
