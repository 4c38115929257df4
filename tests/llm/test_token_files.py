import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagescope.llm import simple8b
from stagescope.llm.queries import WORD_VOCABULARY, stored_token_ids
from stagescope.llm.token_files import TokenFileReader, write_token_files
from stagescope.llm.tokenizer import resolve_tokenizer_path
from stagescope.session import scoped_settings
from tests.llm.support import (
    documents,
    token_ids_to_bytes,
    make_edge_case_documents,
    reference_token_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, values


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.integers(1, 300)), min_size=1, max_size=8
    ),
    st.integers(1, 700),
)
def test_simple8b_round_trips_any_bit_width(runs, ids_per_block):
    rng = np.random.default_rng(ids_per_block)
    ids = np.concatenate(
        [
            [*rng.integers(0, 1 << bits, count - 1), (1 << bits) - 1]
            for bits, count in runs
        ]
    )
    assert (
        simple8b.decode(*simple8b.encode(ids.astype(np.uint32), ids_per_block)).tolist()
        == ids.tolist()
    )


def test_simple8b_packs_max_ids_per_word():
    words, _ = simple8b.encode(np.array([0] * 240 + [1] * 60 + [1, 2, 3, 9], np.uint32))
    assert words.tolist() == [
        0,
        (3 << 60) - 1,
        12 << 60 | 9 << 45 | 3 << 30 | 2 << 15 | 1,
    ]


def test_simple8b_escapes_outliers_without_increasing_bit_width():
    ids = np.array(([7] * 14 + [900_000]) * 30, np.uint32)
    words, blocks = simple8b.encode(ids)
    assert blocks.tolist() == [(30 + 10, 450, 15)]
    assert simple8b.decode(words, blocks).tolist() == ids.tolist()


def test_stored_sample_tokens_match_reference_tokenizer(spark, sample):
    ids = {
        row["doc_id"]: [*reference_token_ids(WORD_VOCABULARY, row["text"]), 1]
        for row in read_sample_rows(sample)
    }
    offsets = dict(
        zip(
            sorted(ids),
            accumulate((len(ids[doc_id]) for doc_id in sorted(ids)), initial=0),
        )
    )
    expected = [
        (doc_id, start, len(ids[doc_id]), zlib.crc32(token_ids_to_bytes(ids[doc_id])))
        for doc_id, start in offsets.items()
    ]
    assert values(stored_token_ids(spark, sample)) == expected


def test_edge_case_rows_round_trip_across_multiple_files(spark, output):
    rows = make_edge_case_documents()
    input_df = with_conflicting_columns(documents(spark, rows))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        files = write_token_files(
            input_df, output, resolve_tokenizer_path(WORD_VOCABULARY), 1, file_bytes=200
        )
        actual = sorted(collect_rows(files.read()), key=lambda row: row["start"])
    assert [row["doc_id"] for row in actual] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row["start"] for row in actual] == list(
        accumulate((row["n_tokens"] for row in actual[:-1]), initial=0)
    )
    expected = [
        (doc_id, token_ids_to_bytes([*reference_token_ids(WORD_VOCABULARY, text), 1]))
        for doc_id, text, *_ in rows
    ]
    assert Counter((row["doc_id"], row["ids"]) for row in actual) == Counter(expected)

    largest_file = max(
        (path.read_bytes() for path in Path(output).glob("*.s8b")), key=len
    )
    reader = TokenFileReader(pa.BufferReader(largest_file))
    assert reader.ids(4096, 4100).tolist() == reader.ids(0, 9000)[4096:4100].tolist()
    with pytest.raises(ValueError, match="cut off"):
        TokenFileReader(pa.BufferReader(largest_file[:-3]))
