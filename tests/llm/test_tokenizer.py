import random
import weakref

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from stagescope.llm.batches import iter_text_slices
from stagescope.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from stagescope.llm.tokenizer import Encoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, reference_token_ids

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x85\xa0\u1680\u180e\u2003\u200b\u2028\u3000\u0301"
]
TEXT_FRAGMENTS += [*"aZé9.漢🙂", "  ", "'s", "the", "<|endoftext|>"]


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, WORD_VOCABULARY])
@pytest.mark.parametrize("cache_bytes", [0, 2000, 1 << 20])
def test_segmented_encoding_matches_full_text_encoding(vocabulary, cache_bytes):
    rng = random.Random(cache_bytes)
    encoder = Encoder(resolve_tokenizer_path(vocabulary), cache_bytes)
    for _ in range(5):
        texts = EDGE_CASE_TEXTS[1:] + [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30)))
            for _ in range(300)
        ]
        ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:]).closed_by(7)
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [[*reference_token_ids(vocabulary, text), 7] for text in texts]


def test_rejects_tokenizer_that_needs_cross_segment_context(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    with pytest.raises(ValueError, match="pre-tokens"):
        Encoder(str(tmp_path / "spaced.json"))


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["aaaa", "", "bb", "c" * 20, "d", ""])
    assert list(iter_text_slices(texts, 5)) == [slice(0, 3), slice(3, 4), slice(4, 6)]


def test_deleted_encoder_is_freed_without_cyclic_gc():
    encoder = Encoder(resolve_tokenizer_path(BYTE_VOCABULARY))
    encoder.encode(pa.array(["some words"]))
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None
