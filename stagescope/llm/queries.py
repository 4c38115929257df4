"""Jobs that run each corpus operator on a full table in a data directory, using production settings.

Each job returns one narrow row per document, page, piece or search hit, for auditing and comparing runs. Use
the underlying operators to get the texts, spans, token ids and files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.llm.language import fit_language_model, identify_languages
from stagescope.llm.mixing import Curriculum, plan_mix, round_robin_schedules
from stagescope.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from stagescope.llm.quality import assess_quality
from stagescope.llm.rows import skew_safe_sort
from stagescope.llm.simhash import find_near_duplicate_groups
from stagescope.llm.token_files import write_token_files
from stagescope.llm.tokenizer import resolve_tokenizer_path
from stagescope.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    score_toxicity,
)
from stagescope.llm.vector_search import quantize, top_k_by_inner_product
from stagescope.llm.warc import write_warc
from stagescope.sources.tables import read_table, ensure_parallelism
from stagescope.sources.workspace import resolve_output_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

# Sources get overall weights 3, 1 and 2 round-robin. The first decays, the second ramps up, the third peaks midway.
CURRICULUM = Curriculum(
    round_robin_schedules([(4, 2), (0.5, 1.5), (1.5, 2.5, 1.5)]),
    volume=1.5,
    max_epochs=2,
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return each record's metadata."""
    archive = write_warc(
        read_table(spark, data_dir, "pages"),
        resolve_output_dir(spark, output_dir, "archived_pages"),
    )
    return archive.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` neighbours, excluding itself, of each embedding whose id is a multiple of ``query_every``.

    The score is the inner product of the vectors quantized in steps of 1/256, so it is exact.
    """
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k_by_inner_product(
        vectors_df.filter(F.col("vec_id") % query_every == 0), vectors_df, k
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return build_packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None, order: Sequence[str] = ()
) -> DataFrame:
    """Return each piece with its packed position. Token ids are replaced by a checksum to avoid shuffling them."""
    pieces_df = _build_training_pieces(documents, tokenizer_dir, order)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), order=order
    ).drop(*order)


def build_packed_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None, order: Sequence[str] = ()
) -> DataFrame:
    """Pack documents for training and return one row per sequence, with its token ids and piece offsets."""
    return assemble_sequences(
        pack_pieces(
            _build_training_pieces(documents, tokenizer_dir, order), order=order
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(documents.filter("not held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its ``kept`` flag, and the amount of boilerplate removed."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assessed_df = assess_quality(read_documents(spark, data_dir))
    return assessed_df.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a fifth of the documents are ``held_out`` from training for evaluation."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored_df = score_toxicity(documents, model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, sorted by first training position."""
    plan_df = plan_mix(read_documents(spark, data_dir), CURRICULUM).withColumn(
        "first_position", F.array_min("positions")
    )
    sorted_df = skew_safe_sort(plan_df, [F.asc_nulls_last("first_position"), "row_key"])
    return sorted_df.select(
        "doc_id", "size", "source_size", "target", "taken", "first_position"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    token_files = write_token_files(
        read_table(spark, data_dir, "documents"),
        resolve_output_dir(spark, output_dir, "stored_token_ids"),
        resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir),
        end_id=1,
    )
    return token_files.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def _build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None, order: Sequence[str]
) -> DataFrame:
    texts_df = ensure_parallelism(documents.select("doc_id", "text", *order))
    return tokenize_into_pieces(
        texts_df, resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir), end_id=0
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
