"""Data builders for corpus tests. All text built here is synthetic, including the toxic examples."""

import random
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from stagescope.llm.tokenizer import resolve_tokenizer_path
from stagescope.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "two WORDS",
    "It's  spaced\u00a0 \u2003 oddly\u3000\n\n\nÉÈ İ ΣΟΦΟΣ e\u0301 \u0301 12,345.67\r\n",
    "漢字だけの文章には空白がない。🙂🙂",
    "nul\x00byte\x1c \x85 <|endoftext|> #*$%&|<> ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row_key",
    "record",
    "verdict",
    "host_key",
    "line_hashes",
    "score",
    "toxicity",
    "toxic",
    "size",
    "due_at",
    "positions",
    "fingerprint",
    "group",
    "count",
    "pieces",
    "tie_breaker",
    "place_in_group",
    "salt",
    "a.b",
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "site",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, nulls in every column, duplicates and an ID with two texts."""
    return [
        *(
            make_document(1000 + index, text)
            for index, text in enumerate(EDGE_CASE_TEXTS)
        ),
        make_document(1100, generate_text(1100, 70_000)),
        (None, None, None, None, None),
        make_document(None, generate_text(1101, 60), None, None),
        *[make_document(1102, generate_text(1102, 60))] * 3,
        make_document(1103, generate_text(1103, 60)),
        make_document(1103, generate_text(1104, 60)),
        make_document(-5, generate_text(1105, 60)),
    ]


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def reference_token_ids(vocabulary: str, text: str | None) -> list[int]:
    """Return the expected token IDs by encoding the full text directly with the tokenizer."""
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def token_ids_to_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
