import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from stagescope.llm.convnet import ConvNet
from stagescope.llm.queries import toxicity_scores
from stagescope.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic_documents,
    fit_toxicity_model,
    score_toxicity,
)
from stagescope.llm.words import Words
from tests.llm.support import (
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, values

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic word that stands in for a real toxic term.
TOXIC_WORD = "zwixvy"


def generate_fixed_vocabulary_text(seed, num_words, alphabet="abcdefg"):
    return " ".join(
        random.Random(seed).choices(
            generate_text(0, 200, alphabet).split(), k=num_words
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        make_document(
            doc_id,
            f"{generate_fixed_vocabulary_text(doc_id, 30, alphabet)} {TOXIC_WORD * (doc_id % 5 == 0)}",
            lang,
        )
        for doc_id, (lang, alphabet) in enumerate(
            [("aa", "abcdefg"), ("bb", "klmnopr"), (None, "abcdefg")] * 50
        )
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (1000, 0),
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows + make_edge_case_documents())
    )
    return fit_toxicity_model(input_df, table(spark, LABEL_SCHEMA, labels))


def test_precision_and_recall_on_held_out_documents(spark, large_sample):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(large_sample, "labels")
    }
    actual = collect_rows(toxicity_scores(spark, large_sample))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in actual
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in actual
    )
    outcomes = [
        (labels[row["doc_id"]], row["predicted"])
        for row in actual
        if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.85
        and true_positives / (true_positives + false_positives) > 0.85
    )


def test_drops_long_document_with_single_trailing_toxic_word(spark, model):
    long_text = generate_fixed_vocabulary_text(1, 100_000)
    input_df = with_conflicting_columns(
        documents(
            spark,
            [
                make_document(1, long_text),
                make_document(2, f"{long_text},{TOXIC_WORD.upper()}s!"),
            ],
        )
    )
    filtered_df = drop_toxic_documents(input_df, model)
    assert filtered_df.columns == input_df.columns and values(
        filtered_df, "doc_id", "toxicity"
    ) == [(1, "mine")]


def test_edge_case_rows_are_scored_independently(spark, model):
    rows = [
        make_document(1, TOXIC_WORD),
        *make_edge_case_documents(),
        make_document(2, TOXIC_WORD),
    ]
    actual = collect_rows(score_toxicity(documents(spark, rows), model))
    assert len(actual) == len(rows)
    for row in actual:
        assert row["score"] == pytest.approx(
            model.scores(pa.array([row["text"] or ""]))[0].as_py(), abs=1e-6
        )
    assert all(0 <= row["score"] < 0.5 for row in actual if not row["text"])


def test_uses_threshold_of_detected_language(model):
    texts = pa.array(
        [
            generate_fixed_vocabulary_text(7, 30),
            generate_fixed_vocabulary_text(7, 30, "klmnopr"),
        ]
    )
    thresholds = np.full_like(model.thresholds, 100)
    thresholds[model.guesser.guess(Words.of(texts))[1]] = -100
    assert np.round(replace(model, thresholds=thresholds).scores(texts)).tolist() == [
        0,
        1,
    ]


def test_calibrates_threshold_per_language_with_enough_examples():
    counts = np.zeros((3, 2, 1200), int)
    for language, clean_logit, toxic_logit, num_examples in [
        (0, -4, 0, 100),
        (1, 1, 5, 20),
        (2, 10, 20, 19),
    ]:
        counts[language, [0, 1], [600 + 20 * clean_logit, 600 + 20 * toxic_logit]] = (
            num_examples
        )
    assert calibrate_thresholds(counts) == pytest.approx([-2, 3, -2], abs=0.1)


def test_gradients_match_finite_differences(model):
    texts = Words.of(
        pa.array(
            [
                f"{generate_fixed_vocabulary_text(1, 9)} {TOXIC_WORD}",
                generate_fixed_vocabulary_text(2, 9),
                "",
            ]
        )
    )
    labels = np.array([0, 1, 1])
    embeddings = np.random.default_rng(1).normal(0, 0.1, model.net.embeddings.shape)
    layers = [layer.astype(float) for layer in model.net.layers]
    net = ConvNet(embeddings, layers[:-3], *layers[-3:])

    def estimate_gradient(weights, index):
        losses = []
        for delta in (1e-6, -2e-6):
            weights[index] += delta
            losses.append(np.logaddexp(0, (1 - 2 * labels) * net.logits(texts)).sum())
        weights[index] += 1e-6
        return (losses[0] - losses[1]) / 2e-6

    rows, embedding_gradients, layer_gradients = net.gradients(texts, labels)
    assert [
        estimate_gradient(net.embeddings, (row, 1)) for row in rows[:20]
    ] == pytest.approx(embedding_gradients[:20, 1], abs=1e-5)
    for layer, gradient in zip(net.layers, layer_gradients):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert estimate_gradient(layer, max_index) == pytest.approx(
            gradient[max_index], abs=1e-5
        )


def test_single_class_training_data_yields_zero_scores(spark):
    input_df = documents(
        spark, [make_document(1, TOXIC_WORD), make_document(2, "fine")]
    )
    model = fit_toxicity_model(input_df, table(spark, LABEL_SCHEMA, [(1, 1)]))
    assert values(score_toxicity(input_df, model), "score") == [(0.0,), (0.0,)]
