"""A linear-chain conditional random field that labels each word of a text with a language."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stagescope.llm.batches import lengths_to_offsets, expand_run_lengths
from stagescope.llm.words import WordParts, Words

HASH_BITS = 17
AFFIX_LETTERS = (3, 4)
GRAM_LETTERS = (1, 2, 3)
LEXICON_WORDS = 2000

_CHAIN_WORDS = 48
_CHAINS_PER_STEP = 128
_WORDS_PER_SWITCH = 60
_FEWEST_STEPS, _LEARNING_RATE = 60, 0.15

# Sparse occurrences of one feature family, as (word indices, weight indices).
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageCrf:
    """Word-level CRF. ``weights`` has one column per hashed affix or n-gram, then one per language lexicon."""

    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, texts: Words, labels: np.ndarray, num_languages: int, seed: int = 0
    ) -> "LanguageCrf":
        """Maximise the likelihood of the word labels with AdaGrad, in about one epoch.

        Labels are only available per text, so training chains are built by concatenating word spans from
        several texts. This provides language transitions to learn from and forces the model to use per-word evidence.
        """
        word_labels = np.repeat(labels, texts.lengths)
        lexicons = [
            _most_frequent_words(texts, word_labels == language)
            for language in range(num_languages)
        ]
        weights = np.zeros(
            (num_languages, (1 << HASH_BITS) + num_languages), np.float32
        )
        model = cls(
            lexicons, weights, np.zeros((num_languages, num_languages), np.float32)
        )
        squared_grad_sums = [
            np.ones_like(model.weights),
            np.ones_like(model.transitions),
        ]
        language_order = np.argsort(word_labels, kind="stable")
        language_offsets = lengths_to_offsets(np.bincount(word_labels))
        rng = np.random.default_rng(seed)
        words_per_step = _CHAIN_WORDS * _CHAINS_PER_STEP
        for _ in range(max(_FEWEST_STEPS, len(texts.ids) // words_per_step)):
            sample_indices = language_order[
                _sample_language_spans(rng, language_offsets, words_per_step)
            ]
            chains = texts.rearranged(
                sample_indices, np.arange(0, words_per_step + 1, _CHAIN_WORDS)
            )
            gradients = model.gradients(chains, word_labels[sample_indices])
            for params, gradient, squared_grad_sum in zip(
                (model.weights, model.transitions), gradients, squared_grad_sums
            ):
                squared_grad_sum += gradient**2
                params += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model

    def posteriors(self, texts: Words) -> np.ndarray:
        """Return each word's posterior language probabilities given its full text."""
        potentials = self._potentials(
            self._features(texts.distinct), len(texts.distinct)
        )[texts.ids]
        forward, backward = forward_backward(
            potentials, np.exp(self.transitions), texts.bounds
        )
        return _normalise_rows(np.multiply(forward, backward, out=forward))

    def gradients(
        self, chains: Words, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and transitions (observed minus expected counts)."""
        features = list(self._features(chains.distinct))
        transition_potentials = np.exp(self.transitions)
        potentials = self._potentials(features, len(chains.distinct))[chains.ids]
        forward, backward = forward_backward(
            potentials, transition_potentials, chains.bounds
        )
        observed = np.eye(len(transition_potentials), dtype=np.float32)[labels]

        word_indices, feature_indices = map(np.concatenate, zip(*features))
        weight_gradients = [
            np.bincount(
                feature_indices,
                np.bincount(chains.ids, residuals)[word_indices],
                self.weights.shape[1],
            ).astype(np.float32)
            for residuals in (observed - _normalise_rows(forward * backward)).T
        ]
        next_indices = np.flatnonzero(expand_run_lengths(chains.lengths)[1])
        alpha = forward[next_indices - 1]
        weighted_beta = potentials[next_indices] * backward[next_indices]
        expected = transition_potentials * (
            alpha.T
            @ (
                weighted_beta
                / ((alpha @ transition_potentials) * weighted_beta).sum(
                    axis=1, keepdims=True
                )
            )
        )
        return (
            np.stack(weight_gradients),
            observed[next_indices - 1].T @ observed[next_indices] - expected,
        )

    def _features(self, words: pa.Array) -> Iterator[Features]:
        parts = WordParts(words, HASH_BITS)
        word_indices = np.arange(len(words))
        for affix_length in AFFIX_LETTERS:
            yield word_indices, parts.prefix(affix_length)
            yield word_indices, parts.suffix(affix_length)
        yield from map(parts.grams, GRAM_LETTERS)
        for language, lexicon in enumerate(self.lexicons):
            matched_indices = np.flatnonzero(
                pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)
            )
            yield matched_indices, np.full(
                len(matched_indices), (1 << HASH_BITS) + language
            )

    def _potentials(self, features: Iterable[Features], num_words: int) -> np.ndarray:
        scores = np.zeros((len(self.weights), num_words))
        for word_indices, feature_indices in features:
            for language, weights in enumerate(self.weights):
                scores[language] += np.bincount(
                    word_indices, weights[feature_indices], num_words
                )
        return np.ascontiguousarray(np.exp(scores - scores.max(axis=0)).T, np.float32)


def forward_backward(
    potentials: np.ndarray, transition_potentials: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each word's forward and backward messages for a batch of chains, up to a scaling factor.

    Words are arranged in time-major order, longest chains first, so that each time step is a single
    small matrix product over all chains that are still active.
    """
    lengths = np.diff(offsets)
    active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    step_indices, chain_indices = expand_run_lengths(active_counts)
    permutation = (
        offsets[np.argsort(-lengths, kind="stable")][chain_indices] + step_indices
    )
    step_offsets = lengths_to_offsets(active_counts).tolist()
    packed_potentials = potentials[permutation]
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(
            step_offsets, step_offsets[1:], step_offsets[2:]
        )
    ]

    forward = packed_potentials.copy()
    backward = np.ones_like(packed_potentials)
    for prev_step, next_step in step_slices:
        message = forward[next_step]
        message *= forward[prev_step].dot(transition_potentials)
        _normalise_rows(message)
    for prev_step, next_step in reversed(step_slices):
        backward[prev_step] = _normalise_rows(
            (packed_potentials[next_step] * backward[next_step]).dot(
                transition_potentials.T
            )
        )
    inverse_permutation = np.empty_like(permutation)
    inverse_permutation[permutation] = np.arange(len(permutation))
    return forward.take(inverse_permutation, axis=0), backward.take(
        inverse_permutation, axis=0
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.einsum("ij->i", matrix)[:, None]
    return matrix


def _most_frequent_words(texts: Words, mask: np.ndarray) -> pa.Array:
    counts = np.bincount(texts.ids[mask], minlength=len(texts.distinct))
    top_ids = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    return texts.distinct.take(top_ids[counts[top_ids] > 2])


def _sample_language_spans(
    rng: np.random.Generator, language_offsets: np.ndarray, num_words: int
) -> np.ndarray:
    """Sample spans of random length, language and start, and return their indices into the language-sorted words."""
    span_indices, span_positions = expand_run_lengths(
        np.bincount(np.cumsum(rng.random(num_words) < 1 / _WORDS_PER_SWITCH))
    )
    span_languages = rng.integers(len(language_offsets) - 1, size=span_indices[-1] + 1)
    word_counts = np.diff(language_offsets)[span_languages]
    return (
        language_offsets[span_languages][span_indices]
        + (rng.integers(word_counts)[span_indices] + span_positions)
        % word_counts[span_indices]
    )
