"""From raw documents to packed training sequences, in five stages.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All stages except
the last preserve the input schema. See each operator's module for how it handles nulls, empty or very
long texts, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stagescope.llm.mixing import mix_documents
from stagescope.llm.quality import filter_by_quality
from stagescope.llm.queries import (
    CURRICULUM,
    build_packed_sequences,
    build_packing_layout,
)
from stagescope.llm.rows import stored_order
from stagescope.llm.simhash import drop_near_duplicates
from stagescope.llm.toxicity import drop_toxic_documents, fit_toxicity_model
from stagescope.session import build_session
from stagescope.sources.sinks import write_table
from stagescope.sources.tables import read_table, ensure_parallelism
from stagescope.sources.workspace import resolve_output_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are short, repetitive or heavily stripped."""
    return filter_by_quality(ensure_parallelism(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents labeled in ``labels``, then drop every document it scores as toxic."""
    docs = ensure_parallelism(docs)
    return drop_toxic_documents(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(ensure_parallelism(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the curriculum, and sort into training order."""
    return mix_documents(docs, CURRICULUM)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its assigned 2,048-token sequence and offset.

    Sequences are numbered in training order, so packing preserves the curriculum.
    """
    return build_packing_layout(_with_row_order(docs), order=["place"])


def pack_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like ``pack_sequences``, but return the sequences with their token ids. This shuffles all ids twice."""
    return build_packed_sequences(_with_row_order(docs), order=["place"])


def _with_row_order(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", stored_order(docs).alias("place"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    with_ids: bool = False,
) -> DataFrame:
    """Run the pipeline on ``documents``. Each stage's output is written to Parquet under its name and read back.

    Returns the packing layout, or the ``training_sequences`` table if ``with_ids`` is set.
    """
    stages = (
        [*STAGES[:-1], ("training_sequences", pack_token_ids)] if with_ids else STAGES
    )
    output_root = resolve_output_dir(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds the tables documents and labels"
    )
    parser.add_argument("output_dir", help="where the result of each stage is stored")
    parser.add_argument(
        "--with-ids",
        action="store_true",
        help="end with the sequences' token ids, not their layout",
    )
    options = parser.parse_args()
    run(
        build_session("corpus pipeline"),
        options.data_dir,
        options.output_dir,
        with_ids=options.with_ids,
    )
