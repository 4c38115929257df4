"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Edge cases: a null text is treated as empty and packed as just the end token. Texts are never truncated.
Duplicate rows are all packed, since mixing repeats documents on purpose. Rows without a ``doc_id`` are
packed too. Ties in length are broken by ``doc_id`` and ``piece``. Empty input produces no sequences.
Extra columns are preserved unless their names collide with an output column.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagescope.llm.batches import (
    Batches,
    token_ids_to_binary,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    make_arrow_udf,
    broadcast_cached,
    expand_run_lengths,
)
from stagescope.llm.bins import pack_bins
from stagescope.llm.rows import with_struct_fields
from stagescope.llm.tokenizer import Encoder
from stagescope.operators.hot_groups import unique_column_name
from stagescope.sources.workspace import materialize_to_parquet

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 16_384

# Smaller than the default because the worker also holds a tokenizer and its cache in memory.
_SLICE_BYTES = 1 << 20
_POSITION_COLUMNS = ("sequence_id", "offset")
_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    The first piece holds the remainder. Returns one row per piece, replacing ``text`` with ``piece`` (zero-based
    index), ``start`` (offset in the document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    get_encoder = broadcast_cached(documents.sparkSession, Encoder(tokenizer_path))

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        token_ids, offsets = get_encoder().encode(texts).closed_by(end_id)
        token_counts = np.diff(offsets)
        piece_counts = -(-token_counts // capacity)
        text_indices, piece_indices = expand_run_lengths(piece_counts)
        ends = (
            token_counts[text_indices]
            - (piece_counts[text_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        binary_ids = token_ids_to_binary(token_ids, lengths_to_offsets(lengths))
        pieces = to_struct_array(
            piece=piece_indices.astype(np.int32),
            start=ends - lengths,
            length=lengths,
            ids=binary_ids,
        )
        return to_list_array(pieces, lengths_to_offsets(piece_counts))

    tokenized_df = documents.withColumn(
        "text", make_arrow_udf(tokenize_batch, _PIECES_SCHEMA, _SLICE_BYTES)("text")
    )
    return with_struct_fields(tokenized_df, F.explode("text")).drop("text")


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = SHARD_PIECES,
    order: Sequence[str] = (),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it. Sequences are filled contiguously from 0.

    Pieces are repartitioned evenly into shards of about ``shard_pieces`` rows, so that every shard has the
    length distribution of the corpus, and each shard is bin-packed by one task. A shard's last sequence is
    rarely full, which wastes about one sequence in ten thousand.

    To preserve a training order, pass its sort columns as ``order``. Shards are then range-partitioned, and
    ``sequence_id`` increases with the position of each sequence's longest piece. Pieces with equal sort keys,
    such as all those in one training phase, are still spread across as many shards as needed.
    """
    row_id_column = unique_column_name("row", pieces_df)
    materialized_df = materialize_to_parquet(
        pieces_df.drop(*_POSITION_COLUMNS).withColumn(
            row_id_column, F.monotonically_increasing_id()
        )
    )
    total_count, valid_count = materialized_df.selectExpr(
        "count(*)", f"count_if(length between 1 and {capacity})"
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces don't have a length from 1 to {capacity}"
        )
    num_shards = max(1, math.ceil(total_count / shard_pieces))
    partitioned_df = (
        materialized_df.repartitionByRange(num_shards, *order, row_id_column)
        if order
        else materialized_df.repartition(num_shards)
    )
    sorted_df = partitioned_df.drop(row_id_column).sortWithinPartitions(
        *order, "doc_id", "piece", "length"
    )
    # Spark parses column names when passing them to Python, so use positional aliases for all but "length".
    aliased_df = sorted_df.toDF(
        *[
            name if name == "length" else f"c{index}"
            for index, name in enumerate(sorted_df.columns)
        ]
    )
    output_template_df = aliased_df.withColumns(
        {name: F.lit(None).cast("long") for name in _POSITION_COLUMNS}
    )
    return aliased_df.mapInArrow(
        partial(_pack_shard, capacity=capacity), output_template_df.schema
    ).toDF(*sorted_df.columns, *_POSITION_COLUMNS)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _pack_shard(batches: Batches, capacity: int) -> Batches:
    if not (batches := list(batches)):
        return
    shard = pa.Table.from_batches(batches)
    lengths = shard["length"].to_pylist()
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    sequences = sorted(
        pack_bins(lengths, capacity),
        key=lambda piece_indices: max(piece_indices, key=lengths.__getitem__),
    )
    for sequence_id, piece_indices in enumerate(
        sequences, start=TaskContext.get().partitionId() << 32
    ):
        offset = 0
        for piece_index in piece_indices:
            sequence_ids[piece_index], offsets[piece_index] = sequence_id, offset
            offset += lengths[piece_index]
    yield from shard.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    ).to_batches()
