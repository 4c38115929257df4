"""Toxicity scoring with a convolutional classifier and a decision threshold calibrated per language.

A score depends only on the text: the language that selects the threshold is predicted from its words.

Edge cases: null text is scored as an empty string. Null labels are ignored, and a document with multiple
labels is toxic if any of them is. Examples without a language are still used for training. Training requires
examples of both classes; otherwise every score is 0. Texts are never truncated for scoring. Duplicate rows
get the same score. Empty input produces an empty result. Extra columns are preserved, unless their name
collides with the score column.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagescope.llm.batches import to_struct_array, make_arrow_udf, broadcast_cached
from stagescope.llm.convnet import ConvNet, sigmoid
from stagescope.llm.rows import balanced_sample
from stagescope.llm.text import or_empty
from stagescope.llm.words import WordParts, Words
from stagescope.operators.hot_groups import skew_safe_join, unique_column_name
from stagescope.sources.workspace import checkpoint, materialize_to_parquet

SAMPLE_DOCUMENTS = 10_000
SAMPLE_BYTES = 16 << 20
# Only the most frequent languages in the sample get a threshold; other texts use that of the most similar language.
MAX_LANGUAGES = 64
# A language with fewer examples of either class falls back to the global threshold.
MIN_EXAMPLES = 20
TOXICITY_THRESHOLD = 0.5

_LANGUAGE_HASH_BITS = 16
_LOGIT_STEP, _LOGIT_LIMIT = 0.05, 30.0
_NUM_LOGIT_BINS = round(2 * _LOGIT_LIMIT / _LOGIT_STEP)


@dataclass(frozen=True)
class LanguageGuesser:
    """Naive Bayes language detector over hashed words. Favors speed over accuracy, as it only selects a threshold."""

    log_shares: np.ndarray

    @classmethod
    def fit(cls, words: Words, languages: pa.Array) -> "LanguageGuesser":
        codes = languages.fill_null("").dictionary_encode().indices.to_numpy()
        buckets = _language_buckets(words)[words.ids]
        word_codes = np.repeat(codes, words.lengths)
        top_codes = np.argsort(-np.bincount(codes), kind="stable")[:MAX_LANGUAGES]
        counts = [
            np.bincount(buckets[word_codes == code], minlength=1 << _LANGUAGE_HASH_BITS)
            + 0.1
            for code in top_codes
        ]
        return cls(np.log([count / count.sum() for count in counts]).astype(np.float32))

    def guess(self, words: Words) -> np.ndarray:
        buckets = _language_buckets(words)[words.ids]
        return np.argmax(
            [words.sum_per_text(log_probs[buckets]) for log_probs in self.log_shares],
            axis=0,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier. ``thresholds`` holds one logit per language known to ``guesser``."""

    net: ConvNet
    guesser: LanguageGuesser
    thresholds: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        return pa.array(
            sigmoid(self.net.logits(words) - self.thresholds[self.guesser.guess(words)])
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel | None:
    """Train a model on the documents (``doc_id``, ``text``, ``lang``) that have a ``toxic`` label in ``labels``.

    The network is trained on a roughly class-balanced sample of at most ``sample_documents`` untruncated texts
    and ``sample_bytes`` in total. The thresholds are then calibrated on *all* labelled documents, which also
    restores the true class priors. Returns None unless the sample contains both classes.
    """
    doc_labels = (
        labels.filter("toxic is not null")
        .groupBy("doc_id")
        .agg(F.expr("int(max(boolean(toxic))) as toxic"))
    )
    texts = documents.select(
        "doc_id", or_empty("text").alias("text"), F.col("lang").cast("string")
    )
    # Materialize the examples: they are read three times, and with many labels the join shuffles all texts.
    examples = materialize_to_parquet(
        skew_safe_join(texts, checkpoint(doc_labels), ["doc_id"]).drop("doc_id")
    )
    sample = balanced_sample(examples, "toxic", sample_documents, sample_bytes)
    if len(sample["toxic"].unique()) < 2:
        return None
    words = Words.of(sample["text"].combine_chunks())
    net = ConvNet.fit(words, sample["toxic"].to_numpy())
    language_detector = LanguageGuesser.fit(words, sample["lang"].combine_chunks())
    return ToxicityModel(
        net,
        language_detector,
        calibrate_thresholds(_logit_histogram(examples, net, language_detector)),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel | None, column: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each ``text``, where 0.5 is the threshold for the text's language."""
    if model is None:
        return documents.withColumn(column, F.lit(0.0))
    get_model = broadcast_cached(documents.sparkSession, model)
    score_udf = make_arrow_udf(lambda texts: get_model().scores(texts), "double")
    return documents.withColumn(column, score_udf("text"))


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel | None
) -> DataFrame:
    score_column = unique_column_name("toxicity", documents)
    return (
        score_toxicity(documents, model, score_column)
        .filter(F.col(score_column) < TOXICITY_THRESHOLD)
        .drop(score_column)
    )


def calibrate_thresholds(counts: np.ndarray) -> np.ndarray:
    """Compute each language's threshold from its example counts by class and logit bin."""
    fallback = _min_error_threshold(counts.sum(axis=0))
    return np.array(
        [
            (
                _min_error_threshold(hist)
                if hist.sum(axis=1).min() >= MIN_EXAMPLES
                else fallback
            )
            for hist in counts
        ]
    )


def _min_error_threshold(counts: np.ndarray) -> float:
    """Return the median of the thresholds with the fewest errors, which leaves the widest margin on both sides."""
    clean_below, toxic_below = np.cumsum(counts, axis=1)
    errors = clean_below[-1] - clean_below + toxic_below
    best_bins = np.flatnonzero(errors == errors.min())
    return (best_bins[len(best_bins) // 2] + 1) * _LOGIT_STEP - _LOGIT_LIMIT


def _logit_histogram(
    examples: DataFrame, net: ConvNet, language_detector: LanguageGuesser
) -> np.ndarray:
    """Count all examples by predicted language, class and logit bin, in a fixed-size histogram."""

    def assign_bins(texts: pa.Array) -> pa.Array:
        (network, detector), words = get_models(), Words.of(texts)
        logit_bins = np.clip(
            (network.logits(words) + _LOGIT_LIMIT) // _LOGIT_STEP,
            0,
            _NUM_LOGIT_BINS - 1,
        )
        return to_struct_array(
            language=detector.guess(words), step=logit_bins.astype(np.int64)
        )

    get_models = broadcast_cached(examples.sparkSession, (net, language_detector))
    bin_column = make_arrow_udf(assign_bins, "struct<language: long, step: long>")(
        "text"
    )
    bin_counts = (
        examples.select("toxic", bin_column.alias("at"))
        .groupBy("at.language", "toxic", "at.step")
        .count()
    )
    language, toxic, logit_bin, count = (
        column.to_numpy() for column in bin_counts.toArrow().columns
    )
    counts = np.zeros((len(language_detector.log_shares), 2, _NUM_LOGIT_BINS), np.int64)
    counts[language, toxic, logit_bin] = count
    return counts


def _language_buckets(words: Words) -> np.ndarray:
    return WordParts(words.distinct, _LANGUAGE_HASH_BITS).whole()
