"""Simple-8b codec for unsigned 32-bit ids. See Anh and Moffat, "Index Compression Using 64-Bit Words" (2010).

Each 64-bit word has a selector in its top four bits that determines how many values its 60-bit payload holds.
Ids are encoded in word-aligned blocks that can be decoded independently. Each block has an *escape* value:
an id at or above it is encoded as the escape, and the residual is stored after the block's ids. This keeps a
large outlier from increasing the bit width of neighbouring values.
"""

import numpy as np

from stagescope.llm.batches import lengths_to_offsets, expand_run_lengths

BLOCK_IDS = 2048

# Values per word and bits per value for each of the 16 Simple-8b selectors.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK = np.dtype([("words", "<u4"), ("ids", "<u4"), ("escape", "<u4")])

_ESCAPE_BIT_WIDTHS = np.array([32, 20, 15, 12, 8, 4])
_PAYLOAD_BITS = 60
_NO_SELECTOR = len(COUNTS)


def encode(
    ids: np.ndarray, block_size: int = BLOCK_IDS
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty id array. Return the packed words and each block's word count, id count and escape."""
    block_offsets = np.append(np.arange(0, len(ids), block_size), len(ids))
    blocks = np.zeros(len(block_offsets) - 1, BLOCK)
    blocks["ids"], blocks["escape"] = np.diff(block_offsets), _choose_escapes(
        ids, block_offsets
    )
    escapes = np.repeat(blocks["escape"], blocks["ids"])
    escaped = np.flatnonzero(ids >= escapes)
    values = np.insert(
        np.minimum(ids, escapes),
        block_offsets[1 + escaped // block_size],
        ids[escaped] - escapes[escaped],
    )
    words, word_offsets = _pack(
        values, block_offsets + np.searchsorted(escaped, block_offsets)
    )
    blocks["words"] = np.diff(word_offsets)
    return words, blocks


def decode(words: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks into ids. ``words`` must contain exactly the words of those blocks."""
    values, value_offsets = _unpack(words)
    block_offsets = value_offsets[lengths_to_offsets(blocks["words"])]
    block_indices, residual_indices = expand_run_lengths(
        np.diff(block_offsets) - blocks["ids"]
    )
    residual_positions = (
        block_offsets[block_indices] + blocks["ids"][block_indices] + residual_indices
    )
    ids = np.delete(values, residual_positions)
    ids[ids == np.repeat(blocks["escape"], blocks["ids"])] += values[residual_positions]
    return ids


def _choose_escapes(ids: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Choose the escape value that minimizes each block's worst-case word count."""

    def values_per_word(max_values: np.ndarray) -> np.ndarray:
        return _PAYLOAD_BITS // np.frexp(np.maximum(max_values, 1))[1]

    escapes = (1 << _ESCAPE_BIT_WIDTHS) - 1
    max_ids = np.maximum.reduceat(ids, block_offsets[:-1]).astype(np.int64)
    word_counts = [
        np.diff(block_offsets) / values_per_word(np.minimum(max_ids, escape))
        + np.add.reduceat(ids >= escape, block_offsets[:-1], dtype=np.uint32)
        / values_per_word(max_ids - escape)
        for escape in escapes.tolist()
    ]
    return escapes[np.argmin(word_counts, axis=0)]


def _pack(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack values into words. Packing is sequential within a block, so it is vectorized across blocks."""
    densest = _densest_selectors(values)
    selectors = np.full(len(values), _NO_SELECTOR, np.uint8)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        next_selectors = np.maximum(
            densest[positions], np.searchsorted(-COUNTS, positions - ends)
        )
        selectors[positions] = next_selectors
        positions = positions + COUNTS[next_selectors]
        positions, ends = positions[positions < ends], ends[positions < ends]

    word_starts = np.flatnonzero(selectors != _NO_SELECTOR)
    selectors = selectors[word_starts]
    words = np.empty(len(word_starts), "<u8")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        bit_width = int(BITS[selector])
        starts = word_starts[word_indices]
        packed = np.full(len(word_indices), selector << _PAYLOAD_BITS, np.uint64)
        for slot in range(COUNTS[selector] if bit_width else 0):
            packed |= values[slot:].take(starts).astype(np.uint64) << np.uint64(
                slot * bit_width
            )
        words[word_indices] = packed
    return words, np.searchsorted(word_starts, block_offsets)


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values into one word."""
    densest = np.full(len(values), len(COUNTS) - 1, np.uint8)
    window_max, window_size = values, 1
    for count, bit_width in zip(COUNTS[-2::-1].tolist(), BITS[-2::-1].tolist()):
        # Each count is at most twice the previous one, so two overlapping windows cover the larger window.
        window_max = np.maximum(
            window_max[: window_size - count], window_max[count - window_size :]
        )
        window_size = count
        fits = window_max < (1 << bit_width)
        if not fits.any():
            break
        densest[: len(fits)] -= fits
    return densest


def _unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    selectors = (words >> np.uint64(_PAYLOAD_BITS)).astype(np.uint8)
    value_offsets = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(value_offsets[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        bit_width = int(BITS[selector])
        starts = value_offsets[word_indices]
        packed = words[word_indices]
        for slot in range(COUNTS[selector] if bit_width else 0):
            values[slot:][starts] = (packed >> np.uint64(slot * bit_width)) & np.uint64(
                (1 << bit_width) - 1
            )
    return values, value_offsets
