"""Read a directory tree of plain, compressed and rolling event logs using Spark's file sources."""

import posixpath
import re
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stagescope.functions.text import rolling_index
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.ordered import sum_preceding_rows
from stagescope.session import (
    get_max_split_bytes,
    scoped_settings,
    get_shuffle_partitions,
)
from stagescope.sources import archive_io, folders
from stagescope.sources.catalog import (
    RUN_FOLDER_DEPTH,
    SUFFIX_CODECS,
    UNSUPPORTED_CODECS,
    catalog_logs,
    describe_files,
)
from stagescope.sources.tables import TASK_ROW_BITS, create_local_dataframe
from stagescope.sources.workspace import checkpoint, materialize_to_parquet

FILE_KEY = ["log_id", "file_name"]

_LISTING_SCHEMA = "file_path string, stored_bytes bigint"
_CHUNK_BYTES = 1 << 20
# Approximate compression ratio of event logs. Only used to balance the amount of text across tasks.
_COMPRESSION_RATIO = 10
# Estimated cost of opening a file, in bytes of text parsed. Spark's 4 MB default would limit a task to
# 16 logs regardless of their size, so task startup would take longer than reading them.
_OPEN_COST_BYTES = 128 << 10
_BYTE_ORDER_MARK_BYTES = 3

# Plain files use the text source. Files it would decompress by suffix, without strict validation, use
# binaryFile. Only files that Spark skips by name, or that are too large for one row, are opened directly.
_READ_STRATEGY_SQL = f"""
    case
        when not is_event_file or stored_bytes = 0 then null
        when suffix not in {(*SUFFIX_CODECS, "bz2", "deflate", "gzip", "lzo")} then 'text'
        when codec in {UNSUPPORTED_CODECS} then null
        when stored_bytes <= {1 << 29} then 'binaryFile'
        else 'direct'
    end"""
_HIDDEN_PATH_PATTERN = r"(^|/)[_.]|\._COPYING_(/|$)"


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``file_bytes`` verbatim to its ``file_path`` under ``folder`` and return the file listing."""
    spark = files.sparkSession
    staging_dir = f"{folder}.staging"
    folders.mkdirs(spark, folder)
    folders.mkdirs(spark, staging_dir)
    write_batches = partial(
        archive_io.write_files,
        root_uri=folders.get_qualified_uri(spark, folder),
        staging_uri=folders.get_qualified_uri(spark, staging_dir),
    )
    with_sizes = files.selectExpr(
        "file_path", "bigint(octet_length(file_bytes)) as stored_bytes", "file_bytes"
    )
    return checkpoint(with_sizes.mapInArrow(write_batches, _LISTING_SCHEMA))


def list_files(spark: SparkSession, root: str, entry: str = "") -> DataFrame:
    """List the root-relative ``file_path`` and ``stored_bytes`` of the files in ``root``, or in one ``entry`` of it.

    As usual in Spark, directory listings skip names that start with ``_`` or ``.``.
    """
    path = posixpath.join(root, entry)
    if folders.is_file(spark, path):
        record = {
            "file_path": entry,
            "stored_bytes": folders.get_file_size(spark, path),
        }
        return create_local_dataframe(spark, [record], _LISTING_SCHEMA)
    source = _load_file_source(spark, "binaryFile", [path])
    # Empty files produce no rows in a scan, but they do appear in the file index.
    indexed_files = folders.list_indexed_files(source).selectExpr(
        "address", "0L as stored_bytes"
    )
    all_files = indexed_files.union(
        source.select("_metadata.file_path", "_metadata.file_size")
    )
    file_path = _to_relative_path(
        _normalize_uri("address"), _count_path_segments(spark, root)
    ).alias("file_path")
    return materialize_to_parquet(
        all_files.groupBy(file_path).agg(F.max("stored_bytes").alias("stored_bytes"))
    )


def locate_logs(
    spark: SparkSession, path: str, depth: int | None = None
) -> tuple[str, str, int]:
    """Return the root that log IDs are relative to, the single entry to read (if any) and the log depth.

    Depth 0 is a single log, 1 a Spark event log directory, and 2 a directory of run directories.
    If ``depth`` is omitted, it is inferred from the names in the directory.
    """
    path = str(path).rstrip("/")
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"there is no event log or archive at {path}")
    if depth is None:
        depth = _infer_depth(spark, path)
    return (*folders.split_path(spark, path), 1) if depth == 0 else (path, "", depth)


def find_rejected_logs(files: DataFrame, unreadable_files: DataFrame) -> DataFrame:
    """Return ``log_id``, ``reason`` and ``detail`` for logs rejected by file name or by a ``read_error``."""
    rejected_by_name = (
        catalog_logs(files)
        .where("verdict != 'ok'")
        .selectExpr(
            "log_path as log_id", "verdict as reason", "nullif(codecs, '') as detail"
        )
    )
    rejected_by_content = unreadable_files.selectExpr(
        "log_id", "'unreadable'", "concat(file_name, ': ', read_error)"
    )
    return (
        rejected_by_name.union(rejected_by_content)
        .groupBy("log_id")
        .agg(F.expr("min(struct(reason = 'unreadable', reason, detail)) as first"))
        .select("log_id", "first.reason", "first.detail")
    )


class Archive:
    """Reader for the logs ``depth`` levels below ``root``, given a ``listing`` of the files under its ``entries``."""

    def __init__(
        self, root: str, listing: DataFrame, depth: int, entries: Sequence[str] = ("",)
    ):
        self.spark = listing.sparkSession
        self.root = root
        self.depth = depth
        self._root_segments = _count_path_segments(self.spark, root)
        route = F.expr(_READ_STRATEGY_SQL)
        is_hidden = route.isNotNull() & F.col("file_path").rlike(_HIDDEN_PATH_PATTERN)
        self.files = describe_files(listing, depth).withColumn(
            "route", F.when(is_hidden, "direct").otherwise(route)
        )
        self._largest = dict(self.files.groupBy("route").max("stored_bytes").collect())
        paths = [
            posixpath.join(root, entry)
            for entry in entries
            if not re.search(_HIDDEN_PATH_PATTERN, entry)
        ]
        self._sources = {
            fmt: self._scan(fmt, paths)
            for fmt in {"text"} | ({"binaryFile"} & set(self._largest))
        }

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, depth: int | None = None
    ) -> "Archive":
        root, entry, depth = locate_logs(spark, path, depth)
        return cls(root, list_files(spark, root, entry), depth, [entry])

    def catalog(self) -> DataFrame:
        return catalog_logs(self.files)

    def lines(self) -> DataFrame:
        """Return the lines of all event files with a supported codec, in the format of shipped log lines.

        ``log_id`` is the log's path. ``line_no`` increases within a file but is not consecutive. Some rows
        report a ``read_error`` or ``read_bytes``; rows with a null ``line_no`` carry only that metadata.
        """
        plain_chunks = self._sources["text"].selectExpr(
            "file_path",
            # All splits of a file except the last have the same length, so this increases with the split offset.
            f"least(_metadata.file_block_start div _metadata.file_block_length, {(1 << 63 - TASK_ROW_BITS) - 1})",
            "binary(value)",
            "octet_length(value) + 1L",
            "string(null)",
        )
        chunk_dfs = [plain_chunks.toDF(*archive_io.CHUNK_SCHEMA.names)]
        if "binaryFile" in self._largest:
            chunk_dfs.append(
                self._unpacked(self._sources["binaryFile"], self._largest["binaryFile"])
            )
        if "direct" in self._largest:
            chunk_dfs.append(
                self._opened(
                    self.files.where("route = 'direct'"), self._largest["direct"]
                )
            )
        return self._as_lines(reduce(DataFrame.union, chunk_dfs))

    def read(
        self, decode: Callable[[DataFrame], DataFrame] = lambda lines: lines
    ) -> tuple[DataFrame, DataFrame]:
        """Apply ``decode`` to all lines and return the materialized result and the files with a ``read_error``.

        ``decode`` must preserve every column except ``line_text``. Bytes read are reconciled with the listed
        sizes to detect missing files and files whose byte-order mark was stripped by the text source.
        """
        split_conf = {
            "spark.sql.files.maxPartitionBytes": str(get_max_split_bytes(self.spark)),
            "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
        }
        with scoped_settings(self.spark, split_conf):
            decoded = materialize_to_parquet(decode(self.lines()))
        bad_files = self._odd_files(decoded)
        if not (bom_files := bad_files.where("read_error is null")).isEmpty():
            reread = materialize_to_parquet(
                decode(self._as_lines(self._opened(bom_files, self._largest["text"])))
            )
            decoded = skew_safe_join(
                decoded, bom_files.select(*FILE_KEY), FILE_KEY, "left_anti"
            ).unionByName(reread)
            bad_files = self._odd_files(decoded)
        return decoded.where("line_no is not null").drop(
            "read_bytes", "read_error"
        ), bad_files.select(*FILE_KEY, "read_error")

    def numbered_lines(self) -> tuple[DataFrame, DataFrame]:
        """Return the lines of readable logs, with a consecutive ``line_no`` per log, and the rejected logs."""
        lines, unreadable_files = self.read()
        lines = lines.withColumn("split_no", F.shiftright("line_no", TASK_ROW_BITS))
        rejected_logs = checkpoint(find_rejected_logs(self.files, unreadable_files))
        split_key = [*FILE_KEY, "split_no"]
        counts = lines.groupBy(*split_key).agg(
            F.expr("count(*) as line_count"), F.expr("min(line_no) as first_no")
        )
        lines_before = sum_preceding_rows(
            "line_count",
            ["log_id"],
            [rolling_index("file_name"), "file_name", "split_no"],
        )
        offsets = skew_safe_join(
            counts, rejected_logs.select("log_id"), ["log_id"], "left_anti"
        ).select(*split_key, (lines_before + 1 - F.col("first_no")).alias("shift"))
        with_offsets = skew_safe_join(lines, checkpoint(offsets), split_key)
        return (
            with_offsets.selectExpr(
                *FILE_KEY, "line_no + shift as line_no", "line_text"
            ),
            rejected_logs,
        )

    def _scan(self, fmt: str, paths: Sequence[str]) -> DataFrame:
        """Scan the files whose read strategy is ``fmt``. Spark prunes the other files without opening them."""
        file_cols = {
            "file_path": _normalize_uri("_metadata.file_path"),
            "stored_bytes": F.col("_metadata.file_size"),
        }
        source = (
            _load_file_source(self.spark, fmt, paths)
            .select("*", "_metadata")
            .withColumns(file_cols)
        )
        filtered = describe_files(source, self._root_segments + self.depth).where(
            F.expr(_READ_STRATEGY_SQL) == fmt
        )
        return filtered.withColumn(
            "file_path", _to_relative_path(F.col("file_path"), self._root_segments)
        )

    def _opened(self, files: DataFrame, max_file_bytes: int) -> DataFrame:
        return self._unpacked(
            files.repartition(self.spark.sparkContext.defaultParallelism),
            max_file_bytes,
        )

    def _unpacked(self, files: DataFrame, max_file_bytes: int) -> DataFrame:
        max_split_bytes = get_max_split_bytes(self.spark)
        root_uri = folders.get_qualified_uri(self.spark, self.root)
        unpack = partial(
            archive_io.unpack_files,
            root_uri=root_uri,
            piece_bytes=min(max_split_bytes, _CHUNK_BYTES),
        )
        input_cols = [
            name
            for name in ("file_path", "stored_bytes", "codec", "content")
            if name in files.columns
        ]
        chunks = files.select(*input_cols).mapInArrow(
            unpack, from_arrow_schema(archive_io.CHUNK_SCHEMA)
        )
        if max_file_bytes * _COMPRESSION_RATIO <= max_split_bytes:
            return chunks
        # A large file must be decompressed by a single task, so repartition to parallelize the expensive parsing.
        return chunks.repartition(
            get_shuffle_partitions(self.spark), "file_path", "split_no"
        )

    def _as_lines(self, chunks: DataFrame) -> DataFrame:
        trimmed_sql = r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
        lines_sql = (
            rf"split(replace(replace({trimmed_sql}, '\r\n', '\n'), '\r', '\n'), '\n')"
        )
        row_index_sql = f"monotonically_increasing_id() % {1 << TASK_ROW_BITS}"
        return (
            chunks.withColumn("text", F.col("text").cast("string"))
            .selectExpr(
                f"substring_index(file_path, '/', {self.depth}) as log_id",
                "substring_index(file_path, '/', -1) as file_name",
                "split_no",
                "read_bytes",
                "if(not is_valid_utf8(text), 'not valid UTF-8', read_error) as read_error",
                "text",
            )
            .selectExpr(
                "*",
                rf"posexplode(if(contains(text, '\n') or contains(text, '\r'), {lines_sql}, array(text)))",
            )
            .selectExpr(
                *FILE_KEY,
                f"shiftleft(split_no, {TASK_ROW_BITS}) + {row_index_sql} as line_no",
                "col as line_text",
                "if(pos = 0, read_bytes, null) as read_bytes",
                "read_error",
            )
        )

    def _odd_files(self, lines: DataFrame) -> DataFrame:
        """Return the files that have a ``read_error`` or yielded fewer bytes than their listed size."""
        bytes_read = lines.groupBy(*FILE_KEY).agg(
            F.sum("read_bytes").alias("read_bytes")
        )
        errors = lines.where("read_error is not null").select(*FILE_KEY, "read_error")
        listed_files = self.files.where("route is not null").withColumnRenamed(
            "log_path", "log_id"
        )
        dfs = [
            listed_files.select(*FILE_KEY, "file_path", "codec", "stored_bytes"),
            bytes_read,
            errors,
        ]
        combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        is_missing = F.expr(
            f"read_bytes is null and stored_bytes != {_BYTE_ORDER_MARK_BYTES}"
        )
        return checkpoint(
            combined.groupBy(*FILE_KEY)
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in combined.columns
                    if name not in FILE_KEY
                ]
            )
            .where("read_error is not null or coalesce(read_bytes, 0) < stored_bytes")
            .withColumn(
                "read_error",
                F.coalesce(
                    "read_error", F.when(is_missing, archive_io.FILE_MISSING_ERROR)
                ),
            )
        )


def _load_file_source(spark: SparkSession, fmt: str, paths: Sequence[str]) -> DataFrame:
    """Load the ``paths`` that still exist with the given Spark file format. Files are listed eagerly."""
    options = {
        "recursiveFileLookup": True,
        "ignoreMissingFiles": True,
        "__globPaths__": False,
        # Preserve carriage returns so that line lengths add up to the file size.
        "lineSep": "\n",
        # Skip checksum verification: a log copied to local disk may have a stale checksum file next to it.
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": True,
    }
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    reader = spark.read.format(fmt).options(**options)
    with scoped_settings(spark, conf):
        try:
            return reader.load(list(paths))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return reader.load([path for path in paths if folders.exists(spark, path)])


def _normalize_uri(uri_col: str) -> Column:
    return F.replace(uri_col, F.lit(":///"), F.lit(":/"))


def _count_path_segments(spark: SparkSession, root: str) -> int:
    return len(
        folders.get_qualified_uri(spark, root)
        .replace(":///", ":/")
        .rstrip("/")
        .split("/")
    )


def _to_relative_path(uri: Column, root_segments: int) -> Column:
    """Convert a percent-encoded file URI to a path relative to the root."""
    path = F.substr(uri, F.length(F.substring_index(uri, "/", root_segments)) + 2)
    return F.when(
        uri.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    ).otherwise(path)


def _infer_depth(spark: SparkSession, path: str) -> int:
    if folders.is_file(spark, path) or folders.has_match(
        spark, path, "{events,appstatus}_*"
    ):
        return 0
    return 1 if folders.has_match(spark, path, "eventlog_v2_*") else RUN_FOLDER_DEPTH
