"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table.

The seek table is stored in a skippable frame, so any Zstandard tool can decompress the file normally.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from stagescope.llm.batches import lengths_to_offsets

# From the format specification: the magic numbers and the layouts of the seek table's header (magic, size),
# entries (compressed size, decompressed size) and footer (frame count, flags, magic).
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class SeekableWriter:
    """Buffers whole records and writes a compressed frame whenever the buffer reaches ``frame_bytes``."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        if self._frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._stream.write(compressed)
        self._entries.append(struct.pack(_ENTRY, len(compressed), len(self._frame)))
        self._frame = bytearray()


class SeekableReader:
    """Decompresses individual frames, reading only the seek table and the requested frames."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - struct.calcsize(_FOOTER)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(struct.calcsize(_FOOTER), footer_offset)
        )
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("the file doesn't end in a plain Zstandard seek table")
        table_bytes = num_frames * struct.calcsize(_ENTRY)
        self._bounds = lengths_to_offsets(
            np.frombuffer(
                file.read_at(table_bytes, footer_offset - table_bytes), "<u4"
            )[::2]
        )

    def frame(self, index: int) -> bytes:
        start, end = map(int, self._bounds[index : index + 2])
        return self._decompressor.decompress(self._file.read_at(end - start, start))
