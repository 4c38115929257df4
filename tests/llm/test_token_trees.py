import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from stagescope.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from stagescope.llm.token_trees import apply_edits, count_tokens
from stagescope.llm.tokenizer import resolve_tokenizer_path
from stagescope.sources.workspace import materialize_to_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows

EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"
EDITED_DOCUMENT_SCHEMA = (
    f"doc_id long, text string, edits {EDITS_TYPE}, later_edits {EDITS_TYPE}"
)


def reference_apply_edits(text, edits):
    text = text or ""
    for start, length, replacement in filter(None, edits or ()):
        if start is not None:
            text = (
                text[: max(start, 0)]
                + (replacement or "")
                + text[max(start + (length or 0), start, 0) :]
            )
    return text


def generate_edits(rng, text_length):
    replacements = [
        "",
        " ",
        "\n",
        "x",
        ".",
        "'s",
        "\u00a0",
        "\u0301",
        "🙂 ",
        generate_text(text_length, 30),
    ]
    return [
        (
            rng.randint(-3, text_length + 3),
            rng.choice([0, 0, 1, 2, 40, text_length]),
            rng.choice(replacements),
        )
        for _ in range(rng.randint(0, 12))
    ]


@pytest.mark.parametrize(
    "vocabulary, leaf_segments", [(BYTE_VOCABULARY, 1), (WORD_VOCABULARY, 4)]
)
def test_token_counts_stay_exact_across_materialized_edit_batches(
    spark, vocabulary, leaf_segments
):
    rng = random.Random(1)
    tokenizer_path = resolve_tokenizer_path(vocabulary)
    texts = EDGE_CASE_TEXTS * 20 + [generate_text(seed, seed) for seed in range(200)]
    rows = [
        (1, text, generate_edits(rng, len(text or "")), generate_edits(rng, 50))
        for text in texts
    ]
    rows += [(None, None, None, None)] * 2
    rows += [
        (2, "a b", [None, (None, 1, "x"), (1, None, "y"), (0, 1, None)], [(1, -4, "z")])
    ]
    input_df = with_conflicting_columns(
        table(spark, EDITED_DOCUMENT_SCHEMA, rows)
    ).withColumn("place", F.monotonically_increasing_id())

    counted_df = materialize_to_parquet(
        count_tokens(input_df, tokenizer_path, leaf_segments)
    ).withColumn("at_first", F.col("n_tokens"))
    edited_df = materialize_to_parquet(
        apply_edits(counted_df, tokenizer_path, leaf_segments)
    ).withColumnRenamed("later_edits", "edits")
    actual = collect_rows(apply_edits(edited_df, tokenizer_path, leaf_segments))

    assert len(actual) == len(rows)
    for row, (_, text, edits, later_edits) in zip(
        sorted(actual, key=lambda row: row["place"]), rows
    ):
        assert (
            row["at_first"] == len(reference_token_ids(vocabulary, text))
            and row["record"] == "mine"
        )
        assert row["text"] == reference_apply_edits(
            reference_apply_edits(text, edits), later_edits
        )
        assert row["n_tokens"] == len(reference_token_ids(vocabulary, row["text"]))
        for sums in row["token_tree"].values():
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


def test_editing_long_text_reencodes_only_nearby_characters(spark):
    text = generate_text(1, 100_000)
    edits = [(250_000, 10, "changed"), (0, 0, "New ")]
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY)
    [row] = collect_rows(
        apply_edits(
            count_tokens(
                table(spark, EDITED_DOCUMENT_SCHEMA, [(1, text, edits)]), tokenizer_path
            ),
            tokenizer_path,
        )
    )
    assert row["n_tokens"] == len(
        reference_token_ids(BYTE_VOCABULARY, reference_apply_edits(text, edits))
    )
    assert row["reencoded_chars"] < 500


def test_rejects_stale_token_tree(spark):
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY)
    counted_df = count_tokens(
        table(spark, EDITED_DOCUMENT_SCHEMA, [(1, "short")]), tokenizer_path
    )
    with pytest.raises(PythonException, match="changed without its token tree"):
        apply_edits(
            counted_df.withColumn("text", F.lit("much longer")), tokenizer_path
        ).collect()


def test_empty_input_returns_no_rows(spark):
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY)
    assert (
        collect_rows(
            apply_edits(
                count_tokens(table(spark, EDITED_DOCUMENT_SCHEMA, []), tokenizer_path),
                tokenizer_path,
            )
        )
        == []
    )
