"""Helpers for running vectorized Arrow and NumPy code on text columns in size-bounded slices."""

import gc
import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

Batches = Iterator[pa.RecordBatch]

# The vectorized code uses roughly 20x the size of its input text in memory.
SLICE_BYTES = 2 << 20


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF. The first argument is text, with nulls passed as empty strings."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *other_columns = batch if isinstance(batch, tuple) else [batch]
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield func(
                    texts[row_slice].fill_null(""),
                    *(column[row_slice] for column in other_columns)
                )

    # Mark as nondeterministic so Spark doesn't evaluate the UDF twice, for a filter and again for the projection.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` each. A text is never split, regardless of its length."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + slice_bytes)), len(texts)
        )
        yield slice(start, stop)
        start = stop
        # Python workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def broadcast_cached(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size. Each Python worker deserializes it once and caches it across tasks."""
    broadcast_var = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> T:
        cache = broadcast_var.value
        if "packed" in cache:
            # Vectorized code rarely triggers garbage collection, so objects from earlier jobs may still be in memory.
            gc.collect()
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    return get_value


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def get_utf8_buffer(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return a zero-copy view of the UTF-8 data buffer and each text's offsets into it."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data_buffer[int(offsets[0]) : int(offsets[-1])], offsets - offsets[0]


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def token_ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each sequence of token ids as one binary value of little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
