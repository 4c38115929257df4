"""Incrementally maintain exact token counts under edits, without re-encoding whole documents.

Each document has a segment tree. Its leaves are spans of whole pre-tokens, and every node stores the
character and token counts of its subtree. An edit locates the affected leaves by character offset,
re-encodes only those, and updates their ancestors' sums.

Edge cases: a null text is treated as empty and has no tokens. A null edit list, a null edit and an edit with a
null ``start`` are no-ops; a null ``length`` means 0 and a null ``replacement`` means empty. Out-of-range edits
are clamped to the text. Texts are never truncated. Duplicate rows are counted separately. Empty input
produces an empty result. Extra columns are preserved unless they share a name with a result column.
"""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagescope.llm.batches import (
    to_struct_array,
    lengths_to_offsets,
    make_arrow_udf,
    broadcast_cached,
    expand_run_lengths,
)
from stagescope.llm.rows import with_struct_fields
from stagescope.llm.tokenizer import Encoder

LEAF_SEGMENTS = 16

_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_TOKEN_COUNT_FIELDS = (
    "n_tokens: long, token_tree: struct<chars: array<int>, tokens: array<int>>"
)

Leaves = tuple[list[int], list[int]]


def count_tokens(
    documents_df: DataFrame, tokenizer_path: str, leaf_segments: int = LEAF_SEGMENTS
) -> DataFrame:
    """Add ``n_tokens`` for each ``text``, and a ``token_tree`` to store with it for incremental updates."""
    encoder = broadcast_cached(documents_df.sparkSession, Encoder(tokenizer_path))

    def count_batch(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            **_trees_to_arrays(
                [
                    TokenTree.over(*leaves)
                    for leaves in _build_leaves(encoder(), texts, leaf_segments)
                ]
            )
        )

    return with_struct_fields(
        documents_df,
        make_arrow_udf(count_batch, f"struct<{_TOKEN_COUNT_FIELDS}>")("text"),
    )


def apply_edits(
    counted_df: DataFrame, tokenizer_path: str, leaf_segments: int = LEAF_SEGMENTS
) -> DataFrame:
    """Apply each row's ``edits`` to its ``text``, and update its ``token_tree`` and ``n_tokens``.

    An edit replaces ``length`` code points at ``start`` with ``replacement``. Offsets are zero-based and refer
    to the text after all preceding edits. ``reencoded_chars`` reports how many characters were re-encoded.
    The result can be stored and edited again. The tokenizer must be the one that built the trees.
    """
    encoder = broadcast_cached(counted_df.sparkSession, Encoder(tokenizer_path))

    def edit_batch(
        texts: pa.Array, stored_trees: pa.Array, edits: pa.Array
    ) -> pa.Array:
        if stored_trees.null_count:
            raise ValueError("a document has no token tree; count its tokens first")
        texts = texts.to_pylist()
        trees = [TokenTree(**tree) for tree in stored_trees.to_pylist()]
        reencoded_chars = _apply_edits_in_place(
            encoder(), texts, trees, edits.to_pylist(), leaf_segments
        )
        return to_struct_array(
            text=pa.array(texts, pa.string()),
            **_trees_to_arrays(trees),
            reencoded_chars=reencoded_chars,
        )

    edit_udf = make_arrow_udf(
        edit_batch,
        f"struct<text: string, {_TOKEN_COUNT_FIELDS}, reencoded_chars: long>",
    )
    valid_edits = F.filter("edits", lambda edit: edit["start"].isNotNull())
    return with_struct_fields(
        counted_df, edit_udf("text", "token_tree", valid_edits)
    ).drop("edits")


@dataclass
class TokenTree:
    """An array-backed complete binary tree: node 1 is the root, and node n has children 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> "TokenTree":
        num_leaves = 1 << max(len(chars) - 1, 0).bit_length()
        tree = cls([0] * 2 * num_leaves, [0] * 2 * num_leaves)
        tree.replace(num_leaves, 2 * num_leaves - 1, chars, tokens)
        return tree

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing the character at ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace leaves ``first`` through ``last`` inclusive, rebuilding the tree if the new leaves don't fit."""
        padding = last - first + 1 - len(chars)
        num_leaves = len(self.chars) // 2
        if padding < 0:
            chars = self.chars[num_leaves:first] + chars + self.chars[last + 1 :]
            tokens = self.tokens[num_leaves:first] + tokens + self.tokens[last + 1 :]
            rebuilt = TokenTree.over(
                list(compress(chars, chars)), list(compress(tokens, chars))
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for sums, leaves in ((self.chars, chars), (self.tokens, tokens)):
            sums[first : last + 1] = leaves + [0] * padding
            low, high = first // 2, last // 2
            while low:
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
                low, high = low // 2, high // 2


def _trees_to_arrays(trees: list[TokenTree]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "token_tree": pa.array(
            [(tree.chars, tree.tokens) for tree in trees], _TREE_TYPE
        ),
    }


def _build_leaves(encoder: Encoder, texts: pa.Array, max_segments: int) -> list[Leaves]:
    """Split each text's segments evenly into the fewest leaves, and return their character and token counts."""
    encoded = encoder.encode(texts)
    segment_counts = np.diff(encoded.text_bounds)
    leaf_counts = -(-segment_counts // max_segments)
    text_idx, leaf_idx = expand_run_lengths(leaf_counts)
    leaf_bounds = np.append(
        encoded.text_bounds[text_idx]
        + leaf_idx * segment_counts[text_idx] // leaf_counts[text_idx],
        encoded.text_bounds[-1],
    )
    chars = np.diff(
        lengths_to_offsets(pc.utf8_length(encoded.segments).to_numpy())[leaf_bounds]
    ).tolist()
    tokens = np.diff(encoded.id_bounds[leaf_bounds]).tolist()
    offsets = lengths_to_offsets(leaf_counts).tolist()
    return [
        (chars[start:end], tokens[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]


def _apply_edits_in_place(
    encoder: Encoder,
    texts: list[str],
    trees: list[TokenTree],
    edits: list[list[dict] | None],
    leaf_segments: int,
) -> np.ndarray:
    """Edit texts and trees in place, and return the number of characters re-encoded per document.

    The n-th edits of all documents are batched into one encoder call. A leaf may grow to twice ``leaf_segments``
    before it is split, so most edits update only a single leaf-to-root path.
    """
    if any(len(text) != tree.chars[1] for text, tree in zip(texts, trees)):
        raise ValueError("a text was changed without its token tree")
    reencoded_chars = np.zeros(len(texts), np.int64)
    pending_rows, edit_idx = range(len(texts)), 0
    while pending_rows := [
        row for row in pending_rows if len(edits[row] or ()) > edit_idx
    ]:
        regions, leaf_ranges = [], []
        for row in pending_rows:
            text, tree, edit = texts[row], trees[row], edits[row][edit_idx]
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
            # A leaf boundary depends on the character on either side of it. Including one character of
            # context at each end of the edit keeps the region's outer boundaries valid.
            first_leaf, region_start = tree.leaf_at(max(start - 1, 0))
            last_leaf, last_leaf_start = tree.leaf_at(max(min(end, len(text) - 1), 0))
            region_end = last_leaf_start + tree.chars[last_leaf]
            region = (
                text[region_start:start]
                + (edit["replacement"] or "")
                + text[end:region_end]
            )
            texts[row] = text[:region_start] + region + text[region_end:]
            reencoded_chars[row] += len(region)
            regions.append(region)
            leaf_ranges.append((first_leaf, last_leaf))
        for row, leaf_range, leaves in zip(
            pending_rows,
            leaf_ranges,
            _build_leaves(encoder, pa.array(regions), 2 * leaf_segments),
        ):
            trees[row].replace(*leaf_range, *leaves)
        edit_idx += 1
    return reencoded_chars
