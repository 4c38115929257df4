"""Parquet tables updated in numbered batches by streaming queries and incremental loads.

Each batch has its own directory and is committed once Spark writes its ``_SUCCESS`` marker. Commits
are therefore atomic and idempotent (a replayed batch is skipped), and write cost scales with the
batch size rather than the table size. Each table supports only a single writer.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagescope.errors import StagescopeError
from stagescope.model import LOG_KEY
from stagescope.operators.hot_groups import row_hash, skew_safe_join
from stagescope.operators.ordered import first_per_group
from stagescope.session import scoped_settings
from stagescope.sources import folders
from stagescope.sources.workspace import checkpoint

COMPACTION_INTERVAL = 16

_SUCCESS_MARKER_PATTERN = re.compile(r"/since=(\d+)/batch=(\d+)/_SUCCESS$")


class _BatchTable:
    """Base class for tables stored as ``since=<first>/batch=<last>`` directories of changes per batch range.

    To keep reads fast, every 16th batch is by default compacted with the previous 15, every 256th with the previous
    255, and so on. Superseded directories are retained for in-flight readers and can be deleted any time afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_every: int | None = COMPACTION_INTERVAL,
    ):
        if compact_every is not None and compact_every < 2:
            raise ValueError(f"compact_every must be at least 2, not {compact_every}")
        self.spark = spark
        self.path = path
        self.compact_every = compact_every
        self._schema: StructType | None = None

    def batches(self) -> dict[int, int]:
        """Return the active batch ranges as a mapping from last to first batch ID, oldest first."""
        markers = map(
            _SUCCESS_MARKER_PATTERN.search,
            folders.glob(self.spark, self.path, "since=*/batch=*/_SUCCESS"),
        )
        active: dict[int, int] = {}
        for last, first in sorted(
            (int(marker[2]), int(marker[1])) for marker in markers
        ):
            active = {
                batch_id: since
                for batch_id, since in active.items()
                if batch_id < first
            } | {last: first}
        return active

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        batches = self.batches()
        return self._current(self._scan(batches), batches)

    def read_groups(self, groups: DataFrame) -> DataFrame:
        """Read the rows matching ``groups`` on all its columns, scanning only the files that contain their logs."""
        batches = self.batches()
        index = self.spark.read.parquet(*map(self._contents, self._folders(batches)))
        matched_files = (
            index.join(groups.select(*LOG_KEY).distinct(), LOG_KEY, "left_semi")
            .select("file")
            .distinct()
        )
        files = [f"{self.path}/{row.file}" for row in matched_files.collect()]
        changes = self._scan(batches, files) if files else self._scan(batches).limit(0)
        return self._current(
            skew_safe_join(changes, groups, groups.columns, "left_semi"), batches
        )

    def _contents(self, batch_dir: str) -> str:
        """Return the path of a batch directory's hidden log-to-file index, building it on first use."""
        path = f"{batch_dir}/_index/logs"
        if not folders.exists(self.spark, f"{path}/_SUCCESS"):
            file = F.substring_index("_metadata.file_path", "/", -3).alias("file")
            self._reader().parquet(batch_dir).select(
                *LOG_KEY, file
            ).distinct().write.mode("overwrite").parquet(path)
        return path

    def _current(self, changes: DataFrame, batches: dict[int, int]) -> DataFrame:
        return _drop_tombstones(
            self._merge(changes) if len(batches) > 1 else changes
        ).drop("is_deleted", "batch")

    def _merge(self, changes: DataFrame) -> DataFrame:
        """Merge changes from multiple batches, keeping the rows and tombstones that are not superseded."""
        return changes

    def _commit(self, changes: DataFrame, batch_id: int) -> None:
        batches = self.batches()
        if batch_id <= max(batches, default=-1):
            return
        span = 1
        while self.compact_every and (batch_id + 1) % (span * self.compact_every) == 0:
            span *= self.compact_every
        first = batch_id + 1 - span
        if to_compact := {
            last: since for last, since in batches.items() if last >= first
        }:
            combined = self._scan(to_compact).unionByName(
                changes.withColumn("batch", F.lit(batch_id))
            )
            changes, first = self._merge(combined).select(*changes.columns), min(
                to_compact.values()
            )
        if LOG_KEY[0] in changes.columns:
            # Cluster each log into few files. Application IDs increase over time, so ranges also colocate live logs.
            range_partitioned = changes.repartitionByRange(*LOG_KEY, row_hash(changes))
            changes = (
                range_partitioned if to_compact else changes.hint("rebalance", *LOG_KEY)
            )
        self._write(
            _drop_tombstones(changes) if to_compact == batches else changes,
            first,
            batch_id,
        )

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        # Stateful streaming disables AQE, which is needed to split a very large log across multiple files.
        with scoped_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            writer.mode("overwrite").parquet(f"{self.path}/since={first}/batch={last}")
        self._schema = rows.schema

    def _scan(self, batches: dict[int, int], files: Sequence[str] = ()) -> DataFrame:
        return (
            self._reader()
            .option("basePath", self.path)
            .parquet(*files or self._folders(batches))
            .drop("since")
        )

    def _folders(self, batches: dict[int, int]) -> list[str]:
        if not batches:
            raise StagescopeError(f"nothing has been written to {self.path} yet")
        return [
            f"{self.path}/since={first}/batch={last}" for last, first in batches.items()
        ]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self._schema) if self._schema else self.spark.read


class AppendTable(_BatchTable):
    """An append-only table. Without compaction it can also be read as plain partitioned Parquet."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._commit(rows, batch_id)

    def read_from(self, batch_id: int) -> DataFrame:
        """Read the rows from ``batch_id`` onwards. Earlier rows may be included due to compaction."""
        return self._scan(
            {last: first for last, first in self.batches().items() if last >= batch_id}
        ).drop("batch")


class SnapshotTable(_BatchTable):
    """A small table that is fully replaced by each batch."""

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id >= self.next_batch():
            self._write(rows, 0, batch_id)


class UpsertTable(_BatchTable):
    """A table that keeps the row with the highest ``precedence`` per key, breaking ties by latest batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        compact_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, path, compact_every)
        self.keys = list(keys)
        self.precedence = list(precedence)

    def upsert(
        self, rows: DataFrame, batch_id: int, deleted_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete ``deleted_keys``. Each key may appear at most once per batch."""
        if deleted_keys is not None and self.precedence:
            raise ValueError(
                "a table ordered by precedence can't tell when a deletion applies"
            )
        self._commit(_with_tombstones(rows, deleted_keys, self.keys), batch_id)

    def _merge(self, changes: DataFrame) -> DataFrame:
        return first_per_group(
            changes, self.keys, [F.desc(name) for name in [*self.precedence, "batch"]]
        )


class GroupTable(_BatchTable):
    """A table with any number of rows per key, such as the tasks of a log, always replaced as a group."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, path, compact_every)
        self.keys = list(keys)

    def replace(
        self, groups: DataFrame, rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace the existing rows for the keys in ``groups`` with ``rows``."""
        self._commit(
            _with_tombstones(rows, groups, self.keys),
            self.next_batch() if batch_id is None else batch_id,
        )

    def _merge(self, changes: DataFrame) -> DataFrame:
        latest_batches = checkpoint(
            changes.groupBy(*self.keys).agg(F.max("batch").alias("batch"))
        )
        return skew_safe_join(
            changes, latest_batches, [*self.keys, "batch"], "left_semi"
        ).select(*changes.columns)


def _with_tombstones(
    rows: DataFrame, deleted_keys: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    upserts = rows.withColumn("is_deleted", F.lit(False))
    if deleted_keys is None:
        return upserts
    return upserts.unionByName(
        deleted_keys.select(*keys, F.lit(True).alias("is_deleted")),
        allowMissingColumns=True,
    )


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return (
        changes.filter("not is_deleted") if "is_deleted" in changes.columns else changes
    )
