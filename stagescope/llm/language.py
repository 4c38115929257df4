"""Word-level language identification with support for code-switched text.

Edge cases: a text that is null or has no letters is labelled ``und`` with score 0, as is every text if there
was no usable training data. Examples with no language or no letters are skipped, and duplicates count once.
Texts are never truncated. Ties resolve to the language that sorts first. Empty input produces empty
output. Extra columns are preserved unless their names collide with an output column.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stagescope.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    to_struct_array,
    make_arrow_udf,
    broadcast_cached,
)
from stagescope.llm.crf import LanguageCrf
from stagescope.llm.rows import balanced_sample, with_struct_fields
from stagescope.llm.words import Words

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 10_000
SAMPLE_BYTES = 8 << 20
# Limits the size of the broadcast model, which takes half a megabyte per language.
MAX_LANGUAGES = 256

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<lang: string, start: long, words: long>>>"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    crf: LanguageCrf | None

    def label(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts if self.crf else pa.repeat("", len(texts)))
        posteriors = self.crf.posteriors(words) if self.crf else np.zeros((0, 1))
        language_codes = pa.array([*self.languages, UNDETERMINED])
        mean_posteriors = (
            words.sum_per_text(posteriors) / np.maximum(words.lengths, 1)[:, None]
        )
        text_labels = np.where(
            words.lengths > 0, mean_posteriors.argmax(axis=1), len(self.languages)
        )

        word_labels = posteriors.argmax(axis=1)
        span_bounds = np.union1d(1 + np.flatnonzero(np.diff(word_labels)), words.bounds)
        span_starts = span_bounds[:-1]
        list_offsets = np.searchsorted(span_bounds, words.bounds)
        relative_starts = span_starts - np.repeat(
            words.bounds[:-1], np.diff(list_offsets)
        )
        spans = to_struct_array(
            lang=language_codes.take(word_labels[span_starts]),
            start=relative_starts,
            words=np.diff(span_bounds),
        )
        score = np.minimum(mean_posteriors.max(axis=1), 1.0)
        return to_struct_array(
            lang_pred=language_codes.take(text_labels),
            score=score,
            spans=to_list_array(spans, list_offsets),
        )


def fit_language_model(
    examples: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` of up to ``sample_documents`` untruncated examples, capped at ``sample_bytes`` in total."""
    valid_df = examples.selectExpr("text", "string(lang)").filter(
        r"lang is not null and text rlike '\\p{L}'"
    )
    sample = balanced_sample(valid_df, "lang", sample_documents, sample_bytes)
    words = Words.of(sample["text"].combine_chunks())
    nonempty_indices = np.flatnonzero(words.lengths)
    languages, labels = np.unique(
        sample["lang"].to_numpy()[nonempty_indices], return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"the examples have {len(languages)} languages; at most {MAX_LANGUAGES} can be learned"
        )
    crf = (
        LanguageCrf.fit(words.take(nonempty_indices), labels, len(languages))
        if len(nonempty_indices)
        else None
    )
    return LanguageModel(languages.tolist(), crf)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, predicted from ``text`` only.

    ``lang_pred`` is the language with the largest expected fraction of the words, and ``score`` is that fraction.
    ``spans`` lists the contiguous runs of a single ``lang``, each with a zero-based ``start`` and a length in
    ``words``. A word is a run of letters.
    """
    get_model = broadcast_cached(documents.sparkSession, model)
    # Larger slices amortise the forward-backward steps over more texts, but memory grows with words times languages.
    slice_bytes = 8 * SLICE_BYTES // max(4, len(model.languages))
    return with_struct_fields(
        documents,
        make_arrow_udf(
            lambda texts: get_model().label(texts), _PREDICTION_SCHEMA, slice_bytes
        )("text"),
    )
