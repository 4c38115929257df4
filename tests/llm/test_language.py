import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from stagescope.llm.crf import forward_backward
from stagescope.llm.language import fit_language_model, identify_languages
from stagescope.llm.queries import document_languages
from stagescope.llm.words import WordParts, Words
from tests.llm.support import (
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows

# Synthetic languages with distinct but partially overlapping alphabets.
ALPHABETS = {"aa": "abcdeio", "bb": "eioklmn", "cc": "iouжщñß"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        make_document(seed, generate_text(seed, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(20)
    ]
    invalid_rows = [
        make_document(None, None, "dd"),
        make_document(1, "12 34", "dd"),
        make_document(2, "words", None),
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows * 2 + invalid_rows))
    )


def test_identifies_languages_of_held_out_sample_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample)}
    predictions = collect_rows(document_languages(spark, sample))
    held_out = [row for row in predictions if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.98 * len(held_out)
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 2, 2, 7, 8, 11])
    potentials = rng.random((11, 3))
    transitions = rng.random((3, 3))
    expected = np.zeros_like(potentials)
    for start, end in zip(bounds, bounds[1:]):
        for labels in map(list, product(range(3), repeat=end - start)):
            positions = list(range(start, end))
            expected[positions, labels] += (
                potentials[positions, labels].prod()
                * transitions[labels[:-1], labels[1:]].prod()
            )
    actual = np.multiply(*forward_backward(potentials, transitions, bounds))
    assert np.allclose(
        actual / actual.sum(axis=1)[:, None], expected / expected.sum(axis=1)[:, None]
    )


def test_detects_language_switch_and_labels_ambiguous_words_from_context(model):
    text = f"{generate_text(50, 10, 'abcd')} io {generate_text(51, 9, 'abcd')}, {generate_text(52, 5, 'жщñ').upper()} io {generate_text(53, 4, 'жщß')}"
    _, prediction = model.label(pa.array(["klm", text])).to_pylist()
    assert prediction["spans"] == [
        {"lang": "aa", "start": 0, "words": 20},
        {"lang": "cc", "start": 20, "words": 10},
    ]
    assert prediction["lang_pred"] == "aa" and prediction["score"] == pytest.approx(
        2 / 3, abs=0.03
    )
    assert (model.crf.transitions.argmax(axis=1) == range(3)).all()


def test_identify_languages_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_documents(), make_document(1, "12 + 3 🙂 \u0301")]
    predictions = collect_rows(
        identify_languages(with_conflicting_columns(documents(spark, rows)), model)
    )
    assert model.languages == list(ALPHABETS) and len(predictions) == len(rows)
    for row in predictions:
        assert row["record"] == "mine"
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in ALPHABETS and 1 / 3 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["spans"]) == ("und", 0, [])
    assert (
        max(sum(span["words"] for span in row["spans"]) for row in predictions)
        == 70_000
    )


def test_language_is_undetermined_without_training_examples(spark):
    unlabelled_df = documents(spark, [make_document(1, "some words", None)])
    [row] = collect_rows(
        identify_languages(unlabelled_df, fit_language_model(unlabelled_df))
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_words_split_on_non_letters_and_affix_hashes_are_position_independent():
    words = Words.of(pa.array(["dropped", " Déjà-vu,3x\u00a0DÉJÀ", "", "... vu"])[1:])
    assert words.distinct.take(words.ids).to_pylist() == [
        "déjà",
        "vu",
        "x",
        "déjà",
        "vu",
    ]
    assert words.lengths.tolist() == [4, 0, 1]
    parts = WordParts(pa.array(["walked", "talked", "walking"]), 20)
    assert parts.prefix(4)[0] == parts.prefix(4)[2] != parts.prefix(4)[1]
    assert parts.suffix(3)[0] == parts.suffix(3)[1] != parts.suffix(3)[2]
