"""Store a tokenized corpus as Simple-8b files with random access to any range of documents.

Sorted by name, the files in a folder hold the documents in ascending ``doc_id`` order. Each file is
little-endian and contains: the packed 64-bit words; one ``BLOCK_OFFSETS`` entry per block plus an end
sentinel; one ``DOCUMENT_OFFSETS`` entry per document plus an end sentinel; and the ``FOOTER``.

Edge cases: a null text is treated as empty and stored as just the end id. Rows with a null ``doc_id`` sort
last. Duplicate rows and rows sharing a ``doc_id`` are all stored, ordered by text hash. Texts are never
truncated or split across files. Empty input produces a folder with no token files. Extra columns
are dropped.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.llm import simple8b
from stagescope.llm.batches import (
    SLICE_BYTES,
    Batches,
    token_ids_to_binary,
    lengths_to_offsets,
    broadcast_cached,
    iter_text_slices,
)
from stagescope.llm.files import (
    create_file,
    index_path,
    create_output_folder,
    open_file,
    part_file_name,
)
from stagescope.llm.rows import skew_safe_sort, with_prefix_sums
from stagescope.llm.text import or_empty
from stagescope.llm.tokenizer import Encoder
from stagescope.session import get_shuffle_partitions
from stagescope.sources.folders import get_qualified_uri

FILE_BYTES = 512 << 20

MAGIC = b"TOKS8B01"
BLOCK_OFFSETS = np.dtype(
    [("first_word", "<i8"), ("first_id", "<i8"), ("escape", "<u4")]
)
DOCUMENT_OFFSETS = np.dtype([("first_id", "<i8"), ("doc_id", "<i8"), ("lacks_id", "?")])
FOOTER = np.dtype(
    [("words", "<i8"), ("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")]
)

_INDEX_SCHEMA = "file string, documents long, ids long, bytes long"
_IDS_PER_READ = 2 << 20


@dataclass(frozen=True)
class TokenFiles:
    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return one row per ``file`` with its ``documents``, ``ids`` and ``bytes`` counts."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(index_path(self.folder))

    def read(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and 32-bit ``ids``."""
        files_df = with_prefix_sums(
            self.index(), ["file"], {"start": F.col("ids")}
        ).select("file", "start")
        read_partition = partial(
            _read_files, folder_uri=get_qualified_uri(self.spark, self.folder)
        )
        repartitioned_df = files_df.repartition(get_shuffle_partitions(self.spark))
        return repartitioned_df.mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> TokenFiles:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new folder in files of about ``file_bytes``.

    Sorting happens before tokenization because texts are smaller than their token ids, and range
    partitioning evaluates its input twice.
    """
    spark = documents_df.sparkSession
    encoder = broadcast_cached(spark, Encoder(tokenizer_path))
    write_partition = partial(
        _write_files,
        folder_uri=create_output_folder(spark, folder),
        encoder=encoder,
        end_id=end_id,
        file_bytes=file_bytes,
    )
    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), or_empty("text").alias("text")
    )
    sorted_df = skew_safe_sort(
        texts_df.withColumn("text_hash", F.xxhash64("text")),
        [F.asc_nulls_last("doc_id"), "text_hash"],
    )
    sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        index_path(folder)
    )
    return TokenFiles(spark, folder)


class TokenFileReader:
    """Reads ranges of documents from a token file, decoding only the blocks that contain them."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        num_words, num_blocks, num_documents, magic = self._array(
            FOOTER, 1, file.size() - FOOTER.itemsize
        )[0].tolist()
        if magic != MAGIC:
            raise ValueError("not a token file, or one that was cut off")
        self._blocks = self._array(BLOCK_OFFSETS, num_blocks + 1, 8 * num_words)
        self.documents = self._array(
            DOCUMENT_OFFSETS, num_documents + 1, 8 * num_words + self._blocks.nbytes
        )
        self._block_starts = np.ascontiguousarray(self._blocks["first_id"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` in the file."""
        first, last = np.searchsorted(self._block_starts, [start + 1, stop])
        offsets = self._blocks[first - 1 : last + 1]
        block_fields = [
            np.diff(offsets["first_word"]),
            np.diff(offsets["first_id"]),
            offsets["escape"][:-1],
        ]
        words = self._array(
            np.dtype("<u8"), block_fields[0].sum(), 8 * offsets["first_word"][0]
        )
        base_offset = offsets["first_id"][0]
        return simple8b.decode(words, np.rec.fromarrays(block_fields, simple8b.BLOCK))[
            start - base_offset : stop - base_offset
        ]

    def _array(self, dtype: np.dtype, num_entries: int, byte_offset: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(int(num_entries) * dtype.itemsize, int(byte_offset)),
            dtype,
        )


class _TokenFileWriter:
    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._blocks = []
        self._doc_ids = []
        self._lengths = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> None:
        words, blocks = simple8b.encode(token_ids)
        self._stream.write(words.tobytes())
        self._blocks.append(blocks)
        # Copy the slice, which would otherwise keep the texts of its whole batch in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(doc_offsets))

    def finish(self) -> dict[str, int]:
        blocks = np.concatenate(self._blocks)
        doc_ids = pa.concat_arrays([*self._doc_ids, pa.nulls(1, pa.int64())])
        word_offsets = lengths_to_offsets(blocks["words"])
        doc_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        for dtype, columns in (
            (
                BLOCK_OFFSETS,
                [
                    word_offsets,
                    lengths_to_offsets(blocks["ids"]),
                    np.append(blocks["escape"], 0),
                ],
            ),
            (DOCUMENT_OFFSETS, [doc_offsets, doc_ids.fill_null(0), doc_ids.is_null()]),
            (FOOTER, [word_offsets[-1:], [len(blocks)], [len(doc_ids) - 1], [MAGIC]]),
        ):
            self._stream.write(np.rec.fromarrays(columns, dtype).tobytes())
        return {
            "documents": len(doc_ids) - 1,
            "ids": int(doc_offsets[-1]),
            "bytes": self._stream.tell(),
        }


def _write_files(
    batches: Batches,
    folder_uri: str,
    encoder: Callable[[], Encoder],
    end_id: int,
    file_bytes: int,
) -> Batches:
    def iter_encoded_chunks() -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row_slice in iter_text_slices(
                batch["text"], min(file_bytes, SLICE_BYTES)
            ):
                yield batch["doc_id"][row_slice], *encoder().encode(
                    batch["text"][row_slice]
                ).closed_by(end_id)

    chunks = iter_encoded_chunks()
    file_counter = count()
    for first_chunk in chunks:
        file_name = part_file_name(next(file_counter), ".s8b")
        with create_file(folder_uri, file_name) as stream:
            writer = _TokenFileWriter(stream)
            for chunk in chain([first_chunk], chunks):
                writer.add(*chunk)
                if stream.tell() >= file_bytes:
                    break
            file_stats = writer.finish()
        yield pa.RecordBatch.from_pylist([{"file": file_name, **file_stats}])


def _read_files(batches: Batches, folder_uri: str) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(folder_uri, entry["file"]) as file:
            reader = TokenFileReader(file)
            doc_offsets = reader.documents["first_id"]
            batch_bounds = np.union1d(
                np.searchsorted(
                    doc_offsets, np.arange(0, doc_offsets[-1], _IDS_PER_READ)
                ),
                [len(doc_offsets) - 1],
            )
            for start, end in zip(batch_bounds, batch_bounds[1:]):
                documents, offsets = (
                    reader.documents[start:end],
                    doc_offsets[start : end + 1],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(),
                            mask=documents["lacks_id"].copy(),
                        ),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": token_ids_to_binary(
                            reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )
