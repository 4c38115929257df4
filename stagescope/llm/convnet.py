"""A CNN text classifier based on Kim, "Convolutional Neural Networks for Sentence Classification" (2014).

A word's vector is the sum of the hashed embeddings of the word, its prefixes and its suffix, so no vocabulary
is needed and inflected forms share parameters. Convolutions of several widths are followed by max-over-time
pooling and a linear layer that outputs a logit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stagescope.llm.words import WordParts, Words

HASH_BITS = 19
DIMENSIONS = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
PREFIX_LETTERS = (3, 4, 5, 6)
SUFFIX_LETTERS = 4

_EPOCHS = 3
_FEWEST_STEPS = 300
_TEXTS_PER_STEP = 32
_EMBEDDING_RATE, _LAYER_RATE = 0.02, 0.1
# Standard errors by which a bucket's positive rate must exceed the base rate to get a nonzero initial weight.
_CONFIDENCE = 3.0


@dataclass(frozen=True)
class ConvNet:
    """Binary text classifier. ``filters`` has one array per width, of shape (width, filters, dimensions)."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(cls, texts: Words, labels: np.ndarray, seed: int = 0) -> "ConvNet":
        """Train on 0/1 labels by minimizing logistic loss with backpropagation and AdaGrad."""
        rng = np.random.default_rng(seed)
        model = cls._initial(texts, labels, rng)
        embedding_accum = np.ones_like(model.embeddings)
        layer_accums = [np.ones_like(layer) for layer in model.layers]
        for _ in range(max(_FEWEST_STEPS, _EPOCHS * len(labels) // _TEXTS_PER_STEP)):
            batch = rng.choice(
                len(labels), min(_TEXTS_PER_STEP, len(labels)), replace=False
            )
            rows, row_grads, layer_grads = model.gradients(
                texts.take(batch), labels[batch]
            )
            embedding_accum[rows] += row_grads**2
            model.embeddings[rows] -= (
                _EMBEDDING_RATE * row_grads / np.sqrt(embedding_accum[rows])
            )
            for layer, grad, accum in zip(model.layers, layer_grads, layer_accums):
                accum += grad**2
                layer -= _LAYER_RATE * grad / np.sqrt(accum)
        return model

    @property
    def layers(self) -> list[np.ndarray]:
        return [*self.filters, self.filter_biases, self.output, self.output_bias]

    def logits(self, texts: Words) -> np.ndarray:
        vectors = self._word_vectors(word_buckets(texts.distinct))
        padded_ids, starts = _pad_word_ids(texts)
        pooled = [
            np.maximum.reduceat(conv_out, starts, axis=1)
            for conv_out in self._responses(vectors, padded_ids)
        ]
        return self.output @ self._hidden(pooled).astype(np.float64) + self.output_bias

    def gradients(
        self, texts: Words, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Backpropagate the summed loss. Return the affected embedding rows, their gradients, and those of ``layers``.

        Max pooling routes the gradient only to the window with each filter's highest activation.
        """
        buckets = word_buckets(texts.distinct)
        vectors, (padded_ids, starts) = self._word_vectors(buckets), _pad_word_ids(
            texts
        )
        pooled, argmaxes = [], []
        for conv_out in self._responses(vectors, padded_ids):
            argmaxes.append(
                starts
                + np.stack(
                    [seg.argmax(axis=1) for seg in np.hsplit(conv_out, starts[1:])],
                    axis=1,
                )
            )
            pooled.append(np.take_along_axis(conv_out, argmaxes[-1], axis=1))
        hidden = self._hidden(pooled)
        errors = sigmoid(self.output @ hidden + self.output_bias) - labels
        hidden_grads = np.outer(self.output, errors) * (hidden > 0)

        filter_grads = []
        word_grads = np.zeros(vectors.T.shape)
        for filters, argmax, pooled_grads in zip(
            self.filters, argmaxes, np.split(hidden_grads, len(self.filters))
        ):
            window = padded_ids[argmax + np.arange(len(filters))[:, None, None]]
            filter_grads.append(
                np.einsum("ft,wftd->wfd", pooled_grads, vectors.T[window])
            )
            np.add.at(
                word_grads, window, np.einsum("ft,wfd->wftd", pooled_grads, filters)
            )
        active_words = np.flatnonzero(word_grads[:-1].any(axis=1))
        rows, inverse_indices = np.unique(
            buckets[:, active_words].ravel(), return_inverse=True
        )
        row_grads = np.zeros((len(rows), DIMENSIONS))
        np.add.at(
            row_grads,
            inverse_indices,
            np.tile(word_grads[active_words], (len(buckets), 1)),
        )
        return (
            rows,
            row_grads,
            [
                *filter_grads,
                hidden_grads.sum(axis=1),
                hidden @ errors,
                errors.sum(keepdims=True),
            ],
        )

    @classmethod
    def _initial(
        cls, texts: Words, labels: np.ndarray, rng: np.random.Generator
    ) -> "ConvNet":
        """Initialize embedding dimension 0 with bucket association scores, and one filter per width to detect them.

        Without this warm start, max pooling would have to find the few predictive words among thousands by chance.
        """
        embeddings = np.zeros((1 << HASH_BITS, DIMENSIONS), np.float32)
        embeddings[:, 0] = _positive_association_scores(texts, labels)
        filters = [
            rng.normal(0, 0.2, (width, FILTERS_PER_WIDTH, DIMENSIONS))
            for width in FILTER_WIDTHS
        ]
        for filter_bank in filters:
            filter_bank[:, 0, 0] = 1 / len(filter_bank)
        output_weights = rng.normal(0, 0.2, len(filters) * FILTERS_PER_WIDTH)
        output_weights[::FILTERS_PER_WIDTH] = 1
        filters = [filter_bank.astype(np.float32) for filter_bank in filters]
        return cls(
            embeddings,
            filters,
            np.full(len(output_weights), 0.01),
            output_weights,
            np.full(1, -2.0),
        )

    def _word_vectors(self, buckets: np.ndarray) -> np.ndarray:
        """Return word embeddings with one column per distinct word, plus a final zero column for padding."""
        vectors = np.zeros((buckets.shape[1] + 1, DIMENSIONS), self.embeddings.dtype)
        for rows in buckets:
            vectors[:-1] += self.embeddings.take(rows, axis=0)
        return np.ascontiguousarray(vectors.T)

    def _responses(
        self, vectors: np.ndarray, padded_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the convolution output for each filter width, of shape (filters, windows)."""
        embedded = vectors.take(padded_ids, axis=1)
        num_windows = len(padded_ids) - max(FILTER_WIDTHS) + 1
        for filters in self.filters:
            conv_out = filters[0] @ embedded[:, :num_windows]
            for offset in range(1, len(filters)):
                conv_out += filters[offset] @ embedded[:, offset : offset + num_windows]
            yield conv_out

    def _hidden(self, pooled: list[np.ndarray]) -> np.ndarray:
        return np.maximum(np.vstack(pooled) + self.filter_biases[:, None], 0)


def word_buckets(words: pa.Array) -> np.ndarray:
    """Return embedding indices of shape (features, words). Whole words are hashed twice to mitigate collisions."""
    parts = WordParts(words, HASH_BITS)
    return np.stack(
        [
            parts.whole(0),
            parts.whole(1),
            *map(parts.prefix, PREFIX_LETTERS),
            parts.suffix(SUFFIX_LETTERS),
        ]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _pad_word_ids(texts: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ids, padded so that no window spans two texts, and the index of each text's first window."""
    padding = max(FILTER_WIDTHS) - 1
    padded_ids = np.insert(
        texts.ids, np.repeat(texts.bounds, padding), len(texts.distinct)
    )
    return padded_ids, texts.bounds[:-1] + padding * np.arange(len(texts.lengths))


def _positive_association_scores(texts: Words, labels: np.ndarray) -> np.ndarray:
    """Score each bucket from 0 to 1 by how far the Wilson lower bound of its positive rate exceeds the base rate.

    Counts are document frequencies, so a stem used in many forms in one text counts more than a repeated word.
    """
    buckets = word_buckets(texts.distinct)
    freqs = np.zeros((2, len(texts.distinct)))
    for label, start, end in zip(labels, texts.bounds, texts.bounds[1:]):
        freqs[label, texts.ids[start:end]] += 1
    negative, positive = (
        np.bincount(buckets.ravel(), np.tile(freq, len(buckets)), 1 << HASH_BITS)
        for freq in freqs
    )
    total = negative + positive
    base_rate = (freqs[1].sum() + 1) / (freqs.sum() + 2)
    z = _CONFIDENCE
    margin = z * np.sqrt(positive * negative / np.maximum(total, 1) + z**2 / 4)
    wilson_bound = (positive + z**2 / 2 - margin) / (total + z**2)
    return np.maximum(wilson_bound - base_rate, 0) / (1 - base_rate)
