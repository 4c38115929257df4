"""Identify event logs in a file listing using only file names and sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Compression codec by file suffix (case-insensitive). All other files are treated as plain text.
SUFFIX_CODECS = {
    "gz": "gzip",
    "zst": "zstd",
    "zstd": "zstd",
    "lz4": "lz4",
    "snappy": "snappy",
}
UNSUPPORTED_CODECS = ("lz4", "snappy")

# In an archive, a log is identified by its run directory plus its own file or directory name.
RUN_FOLDER_DEPTH = 2


def describe_files(listing: DataFrame, depth: int = RUN_FOLDER_DEPTH) -> DataFrame:
    """Add ``log_path``, ``file_name``, ``layout``, ``is_event_file``, ``suffix`` and ``codec`` to each ``file_path``.

    The first ``depth`` segments of a path identify its log. A log is either a single file or a rolling log
    directory, whose event files are its direct children with the prefix ``events_``.
    """
    # Avoid regexes: a scan evaluates these for every line, so matching would cost more than the read itself.
    path = F.col("file_path")
    log_path = F.substring_index(path, "/", depth)
    file_name = F.substring_index(path, "/", -1)
    is_single_file = log_path == path
    is_direct_child = F.substring_index(path, "/", depth + 1) == path
    suffix = F.lower(F.substring_index(F.concat(F.lit("/"), file_name), ".", -1))
    codec_cases = [
        F.when(suffix == extension, codec) for extension, codec in SUFFIX_CODECS.items()
    ]
    return listing.withColumns(
        {
            "log_path": log_path,
            "file_name": file_name,
            "layout": F.when(is_single_file, "single").otherwise("rolling"),
            "is_event_file": is_single_file
            | (file_name.startswith("events_") & is_direct_child),
            "suffix": suffix,
            "codec": F.coalesce(*codec_cases, F.lit("plain")),
        }
    )


def catalog_logs(files: DataFrame, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Aggregate ``describe_files`` output to one row per log, with a ``verdict`` on whether it is readable."""
    is_unsupported = F.arrays_overlap("codecs", F.lit(list(UNSUPPORTED_CODECS)))
    verdict = (
        F.when(F.col("event_files") == 0, "no_event_files")
        .when(is_unsupported, "unsupported_codec")
        .otherwise("ok")
    )
    return (
        files.groupBy("log_path")
        .agg(
            *extra_aggs,
            F.expr("max(layout) as layout"),
            F.expr("count_if(is_event_file) as event_files"),
            F.expr("count_if(not is_event_file) as ignored_files"),
            F.expr("sum(if(is_event_file, stored_bytes, 0)) as stored_bytes"),
            F.expr("sort_array(collect_set(if(is_event_file, codec, null))) as codecs"),
        )
        .withColumns({"verdict": verdict, "codecs": F.array_join("codecs", ",")})
    )
