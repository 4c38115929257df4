"""Batch tokenization using a vocabulary file from the ``tokenizers`` library.

Texts are split into *segments* wherever whitespace follows non-whitespace or one of ``,.;:!?`` follows an ASCII
letter. No pre-token crosses such a boundary, so a segment encodes to the same ids in isolation as in context.
A small set of segments makes up most of a corpus, so each worker caches them and tokenizes only cache misses.
"""

import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stagescope.llm.batches import to_list_array, lengths_to_offsets, get_utf8_buffer
from stagescope.llm.words import SpanHasher

CACHE_BYTES = 32 << 20

# Non-ASCII characters that Unicode classifies as whitespace.
_UNICODE_SPACES = (
    "\x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_PUNCTUATION = ",.;:!?"
_SEGMENTS_PER_CALL = 512
_SLOT_BITS = 22
_PROBE_TEXT = "It's  a probe,\n\nwith 1234 digits\tand \u00a0 naïve ends.Go!\r\n "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class EncodedTexts:
    """Encoded texts. Text ``t`` starts at segment ``text_bounds[t]``, and segment ``s`` at id ``id_bounds[s]``."""

    segments: pa.Array
    text_bounds: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray

    def closed_by(self, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids with ``end_id`` appended to each text, and the text offsets into them."""
        offsets = self.id_bounds[self.text_bounds]
        return np.insert(self.ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


class Encoder:
    """Produces the same token ids as the underlying tokenizer with ``add_special_tokens=False``.

    The tokenizer is loaded at construction and serialized with the encoder, so executors don't need the file.
    Tokenizers that depend on context outside a segment, such as those that add a prefix space, are rejected.
    """

    def __init__(self, path: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache_bytes = cache_bytes
        self._cache: _SegmentCache | None = None
        probe = _PROBE_TEXT + " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        if (
            self._tokenize(_segments(pa.array([probe]))[0]).values.to_pylist()
            != expected_ids
        ):
            raise ValueError(f"the pre-tokens of {path} don't end where words do")

    def encode(self, texts: pa.Array) -> EncodedTexts:
        self._cache = self._cache or _SegmentCache(self._cache_bytes)
        segments, text_bounds = _segments(texts)
        dict_encoded = segments.dictionary_encode()
        ids = self._cache.ids_of(dict_encoded.dictionary, self._tokenize).take(
            dict_encoded.indices
        )
        return EncodedTexts(
            segments, text_bounds, ids.values.to_numpy(), ids.offsets.to_numpy()
        )

    def _tokenize(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of each segment.

        Segments with a leading space and no trailing whitespace are concatenated first, which is twice as fast.
        """
        can_concat = pc.and_not(
            pc.starts_with(segments, " "),
            pc.utf8_is_space(pc.utf8_slice_codeunits(segments, -1)),
        )
        can_concat = can_concat.to_numpy(zero_copy_only=False)
        ids, token_counts = array("I"), []
        for concat in (False, True):
            group = segments.filter(can_concat == concat)
            for start in range(0, len(group), _SEGMENTS_PER_CALL):
                batch = (
                    group[start : start + _SEGMENTS_PER_CALL]
                    .to_numpy(zero_copy_only=False)
                    .tolist()
                )
                sequence = "".join(batch) if concat else batch
                encoding = self._tokenizer.encode(
                    sequence, is_pretokenized=not concat, add_special_tokens=False
                )
                token_positions = (
                    map(itemgetter(0), encoding.offsets)
                    if concat
                    else encoding.word_ids
                )
                segment_offsets = (
                    lengths_to_offsets(list(map(len, batch)))
                    if concat
                    else np.arange(len(batch) + 1)
                )
                token_counts.append(
                    np.diff(
                        np.fromiter(token_positions, np.int64).searchsorted(
                            segment_offsets
                        )
                    )
                )
                ids.extend(encoding.ids)
        grouped_ids = to_list_array(
            np.asarray(ids), lengths_to_offsets(np.concatenate(token_counts))
        )
        return grouped_ids.take(np.argsort(np.argsort(can_concat, kind="stable")))


class _SegmentCache:
    """Caches the token ids of frequent segments in arrays, which fit several times as many entries as a dict.

    The cache is direct-mapped: each hash slot points to one candidate entry. Lookups compare the segment
    itself, so a hash collision only causes a cache miss.
    """

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        # Unused slots point to entry 0, an empty-string sentinel that never matches a segment.
        self._segments = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.uint32()))
        self._uses = np.zeros(1, np.float32)
        self._entries = np.zeros(1 << _SLOT_BITS, np.int32)

    def ids_of(
        self, distinct_segments: pa.Array, tokenize: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        slots = _hash_to_slots(distinct_segments)
        entries = self._entries[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._segments.take(entries), distinct_segments).to_numpy(
                zero_copy_only=False
            )
        )
        if len(misses):
            new_segments = distinct_segments.take(misses)
            entries[misses] = self._entries[slots[misses]] = len(
                self._segments
            ) + np.arange(len(misses))
            self._segments = pa.concat_arrays([self._segments, new_segments])
            self._ids = pa.concat_arrays([self._ids, tokenize(new_segments)])
            self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[entries] += 1
        ids = self._ids.take(entries)
        if self._segments.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget_rare_segments()
        return ids

    def _forget_rare_segments(self) -> None:
        """Evict entries with the fewest uses per byte down to two thirds of capacity, then decay the use counts."""
        sizes = (
            8
            + pc.binary_length(self._segments).to_numpy()
            + 4 * np.diff(self._ids.offsets.to_numpy())
        )
        ranked = np.argsort(-self._uses / sizes.astype(np.float32))
        keep_mask = np.zeros(len(ranked), bool)
        keep_mask[0] = keep_mask[
            ranked[np.cumsum(sizes[ranked]) <= self._max_bytes * 2 // 3]
        ] = True
        self._segments, self._ids = self._segments.filter(keep_mask), self._ids.filter(
            keep_mask
        )
        self._uses = self._uses[keep_mask] * np.float32(0.9)
        self._entries = ((np.cumsum(keep_mask, dtype=np.int32) - 1) * keep_mask)[
            self._entries
        ]


def _hash_to_slots(segments: pa.Array) -> np.ndarray:
    utf8, offsets = get_utf8_buffer(segments)
    return SpanHasher(np.frombuffer(utf8, np.uint8), _SLOT_BITS).buckets(
        offsets[:-1], offsets[1:]
    )


def _segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    utf8, text_offsets = get_utf8_buffer(texts)
    data = np.frombuffer(utf8, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_letter = (data | 0x20) - ord("a") < 26
    is_punctuation = np.any([data == byte for byte in _PUNCTUATION.encode()], axis=0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )

    after_multibyte = 1 + np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    preceding_bytes = sum(
        data.take(after_multibyte - lag, mode="clip").astype(np.int32) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    multibyte_spaces = [
        int.from_bytes(character.encode(), "big") for character in _UNICODE_SPACES
    ]
    is_boundary[
        after_multibyte[
            np.isin(preceding_bytes, multibyte_spaces)
            | np.isin(preceding_bytes & 0xFFFF, multibyte_spaces)
        ]
    ] = False

    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.string(),
        len(segment_offsets) - 1,
        [None, pa.py_buffer(segment_offsets), utf8],
    )
    return segments, np.searchsorted(segment_offsets, text_offsets)
