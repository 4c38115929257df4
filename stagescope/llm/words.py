"""Tokenization and subword feature hashing for the classifiers. A word is a lowercased sequence of letters.

Features are vectorized and computed once per distinct word in a batch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stagescope.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    expand_run_lengths,
    get_utf8_buffer,
)

# Odd 64-bit multipliers: the base of the polynomial hash, and two bit-mixing constants.
_BASE = 0x9E3779B97F4A7C15
_SCATTER = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. The words of text ``t`` are ``distinct[ids[bounds[t]:bounds[t + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        # Split on whitespace first: it is far cheaper than the regex, which then runs once per distinct token.
        tokens = pc.ascii_split_whitespace(texts)
        encoded_tokens = tokens.values.dictionary_encode()
        parts = pc.split_pattern_regex(
            pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM]+"
        )
        is_word = pc.match_substring_regex(parts.values, r"\pL").to_numpy(
            zero_copy_only=False
        )
        words = parts.values.filter(is_word).dictionary_encode()
        ids_by_token = to_list_array(
            words.indices, lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
        ).take(encoded_tokens.indices)
        offsets = ids_by_token.offsets.to_numpy()[tokens.offsets.to_numpy()]
        return cls(
            words.dictionary, ids_by_token.values.to_numpy(), offsets.astype(np.int64)
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> "Words":
        """Select the texts at ``indices``."""
        lengths = self.lengths[indices]
        text_idx, positions = expand_run_lengths(lengths)
        return self.rearranged(
            self.bounds[indices][text_idx] + positions, lengths_to_offsets(lengths)
        )

    def rearranged(self, positions: np.ndarray, offsets: np.ndarray) -> "Words":
        """Build a new batch from the words at ``positions``, split into texts at ``offsets``."""
        used_ids, ids = np.unique(self.ids[positions], return_inverse=True)
        return Words(self.distinct.take(used_ids), ids, offsets)

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self.lengths), *word_values.shape[1:]))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            word_values, self.bounds[:-1][non_empty], dtype=np.float64
        )
        return sums


class SpanHasher:
    """Hashes arbitrary spans of an array into ``2 ** bits`` buckets, each in constant time, using prefix sums."""

    def __init__(self, values: np.ndarray, bits: int):
        self._shift = np.uint64(64 - bits)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), _BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverse_powers = np.full(
            len(values), pow(_BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def buckets(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[
            starts
        ] + np.uint64(seed << 32)
        for multiplier in _SCATTER:
            hashes ^= hashes >> np.uint64(31)
            hashes *= np.uint64(multiplier)
        return (hashes >> self._shift).view(np.int64)


class WordParts:
    """Hashes subwords into ``2 ** bits`` buckets. Each word is wrapped in the boundary markers ``<`` and ``>``."""

    def __init__(self, words: pa.Array, bits: int):
        marked_words = pc.binary_join_element_wise(
            "<", words.cast(pa.string()), ">", ""
        )
        code_points = np.frombuffer(
            str(get_utf8_buffer(marked_words)[0], "utf-8").encode("utf-32-le"),
            np.uint32,
        )
        offsets = lengths_to_offsets(pc.utf8_length(marked_words).to_numpy())
        self._starts = offsets[:-1]
        self._ends = offsets[1:]
        self._buckets = SpanHasher(code_points, bits).buckets

    def whole(self, seed: int = 0) -> np.ndarray:
        return self._buckets(self._starts, self._ends, seed)

    def prefix(self, length: int) -> np.ndarray:
        return self._buckets(
            self._starts,
            np.minimum(self._starts + 1 + length, self._ends),
            100 + length,
        )

    def suffix(self, length: int) -> np.ndarray:
        return self._buckets(
            np.maximum(self._ends - 1 - length, self._starts), self._ends, 200 + length
        )

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash bucket of every character n-gram of the given length."""
        word_idx, positions = expand_run_lengths(
            np.maximum(self._ends - self._starts - length + 1, 0)
        )
        starts = self._starts[word_idx] + positions
        return word_idx, self._buckets(starts, starts + length, 300 + length)
