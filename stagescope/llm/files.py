"""Task-level binary file I/O with random access, which Spark's built-in data sources don't support.

Each output folder has an index table. Spark commits that table after all files are written, so a
folder is complete if and only if its index is readable.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from stagescope.errors import StagescopeError
from stagescope.sources import folders
from stagescope.sources.archive_io import resolve_file_system

# Use a large write buffer because every write to an object store is a separate request.
_WRITE_BYTES = 8 << 20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified URI for tasks to write to."""
    if folders.glob(spark, folder, "*"):
        raise StagescopeError(f"{folder} isn't empty; choose another output folder")
    folders.mkdirs(spark, folder)
    return folders.get_qualified_uri(spark, folder)


def index_path(folder: str) -> str:
    return f"{folder}/index"


def part_file_name(file_index: int, suffix: str) -> str:
    """Return a part file name for the current task. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:04d}{suffix}"


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a file for an atomic write. Task retries are idempotent: they write the same bytes to the same name."""
    file_system, folder = resolve_file_system(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_WRITE_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    file_system, folder = resolve_file_system(folder_uri)
    return file_system.open_input_file(f"{folder}/{name}")
