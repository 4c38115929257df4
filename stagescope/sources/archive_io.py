"""``mapInArrow`` functions for archive I/O that Spark's built-in sources and sinks don't support.

Spark can't write raw bytes to a given file name. It fails the whole scan on one truncated gzip file, treats
a truncated zstd file as complete, and skips files whose names start with ``_`` or ``.``.
"""

import gzip
import posixpath
import sys
import uuid
import zlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# A chunk is one or more complete lines of a file, without the trailing newline.
CHUNK_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("split_no", pa.int64()),
        ("text", pa.binary()),
        ("read_bytes", pa.int64()),
        ("read_error", pa.string()),
    ]
)
FILE_MISSING_ERROR = "renamed or removed since it was listed"

_BATCH_BYTES = 8 << 20
# Use a large buffer because every read from an object store is a separate request.
_READ_BYTES = 8 << 20
# Arrow reports corrupt zstd data as a plain OSError with one of these messages.
_ZSTD_CORRUPTION_MESSAGES = ("ZSTD decompress failed", "Truncated compressed stream")


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    file_system, root = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return file_system, root.rstrip("/")


def _iter_records(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def write_files(batches: Batches, root_uri: str, staging_uri: str) -> Batches:
    """Write each row's ``file_bytes`` to its ``file_path`` and yield the rows without ``file_bytes``.

    Each file is written atomically, so tasks are safe to retry.
    """
    file_system, root = resolve_file_system(root_uri)
    _, staging_dir = resolve_file_system(staging_uri)
    for batch in batches:
        for record in _iter_records([batch]):
            if {"", ".", ".."} & set(record["file_path"].split("/")):
                raise ValueError(f"not a plain relative path: {record['file_path']!r}")
            temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
            target_path = f"{root}/{record['file_path']}"
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(record["file_bytes"])
            file_system.create_dir(posixpath.dirname(target_path))
            file_system.move(temp_path, target_path)
        yield batch.drop_columns("file_bytes")


def unpack_files(batches: Batches, root_uri: str, piece_bytes: int) -> Batches:
    """Decompress each file into chunks with strict validation. Files without ``content`` are read from storage.

    The last row for each file has no text and reports its size and any ``read_error``. Storage errors are
    re-raised so that Spark retries the task instead of rejecting the log over a transient failure.
    """
    buffer, buffered_bytes = [], 0
    for file in _iter_records(batches):
        for chunk in _iter_file_chunks(file, root_uri, piece_bytes):
            buffer.append({"file_path": file["file_path"], **chunk})
            buffered_bytes += len(chunk.get("text", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)


def _iter_file_chunks(file: dict, root_uri: str, piece_bytes: int) -> Iterator[dict]:
    split_numbers = count()
    partial_line = bytearray()
    read_error = None
    try:
        with _open_input_stream(file, root_uri) as stream:
            if file["codec"] == "gzip":
                stream = gzip.GzipFile(fileobj=stream, mode="rb")
            elif file["codec"] == "zstd":
                stream = pa.CompressedInputStream(stream, "zstd")
            while block := stream.read(piece_bytes):
                lines, newline, remainder = block.rpartition(b"\n")
                if newline:
                    yield {
                        "split_no": next(split_numbers),
                        "text": partial_line + lines,
                    }
                    partial_line = bytearray()
                partial_line += remainder
        if partial_line:
            yield {"split_no": next(split_numbers), "text": partial_line}
    except (EOFError, zlib.error, OSError) as error:
        if (read_error := _describe_corruption(error, file["codec"])) is None:
            raise
    yield {"read_bytes": file["stored_bytes"], "read_error": read_error}


def _open_input_stream(file: dict, root_uri: str) -> pa.NativeFile:
    if "content" in file:
        return pa.BufferReader(file["content"])
    file_system, root = resolve_file_system(root_uri)
    return file_system.open_input_stream(
        f"{root}/{file['file_path']}", compression=None, buffer_size=_READ_BYTES
    )


def _describe_corruption(error: Exception, codec: str) -> str | None:
    """Return an error message for a missing or corrupt file, or None for a storage error."""
    if isinstance(error, FileNotFoundError):
        return FILE_MISSING_ERROR
    if isinstance(error, EOFError | zlib.error | gzip.BadGzipFile) or str(
        error
    ).startswith(_ZSTD_CORRUPTION_MESSAGES):
        return f"damaged {codec} data: {error}"
    return None
