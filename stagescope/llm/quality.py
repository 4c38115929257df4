"""Quality filtering based on per-document metrics and per-host boilerplate detection.

Uses only built-in Spark functions. Words are never exploded into rows, and lines are counted and joined
by hash. Texts are shuffled once, and only if the boilerplate line indices are too large to broadcast.

Edge cases: a null text is treated as empty and rejected as too short. Documents without a host are grouped as
one host. Texts are never truncated and are processed in O(n log n) time. Duplicate rows get the same result,
and ``doc_id`` is ignored. Empty input produces empty output. Extra columns are preserved unless their names
collide with an output column.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagescope.llm.rows import content_hash, with_struct_fields
from stagescope.llm.text import WORD, or_empty, word_count, words_of
from stagescope.operators.hot_groups import skew_safe_join, unique_column_name
from stagescope.sources.workspace import checkpoint

SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3

# Punctuation and whitespace are ignored when comparing lines. Case and numbers are normalised separately.
_IGNORED_IN_LINES = r"[\p{P}\p{Z}\x09\x0B-\x0D]+"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A value equal to a threshold passes.

    A document fails the base rules if it has fewer than ``min_words``, or over ``max_repeat_percent`` of
    its words in repeated n-grams. A line is boilerplate for a host if it occurs in more than
    ``max_line_documents`` of that host's documents, regardless of host size. A document is flagged ``depleted``
    if boilerplate removal drops over ``max_removed_percent`` of its words, or leaves fewer than ``min_words``.

    Setting ``max_line_percent`` exempts lines that occur in at most that percentage of their host's documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_percent: float = 0
    max_removed_percent: int = 50

    def __post_init__(self):
        if self.max_line_percent < 0:
            raise ValueError(
                f"max_line_percent must be at least 0, not {self.max_line_percent}"
            )


def assess_quality(
    documents: DataFrame,
    host_column: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add each document's quality metrics, its text with boilerplate removed, and the rule results.

    The new columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines that contain a word and duplicate an earlier line), ``n_repeat_words`` (words in repeated trigrams),
    ``base_failed``, ``clean_text``, ``n_removed_lines``, ``n_removed_words``, ``depleted`` and ``kept``.
    """
    text = or_empty("text")
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = {
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": _let(
            nonblank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
    }
    assessed_df, assessment_column = _with_quality_assessment(
        documents, host_column, rules
    )
    metrics_df = assessed_df.withColumns(
        {name: metric.cast("long") for name, metric in metrics.items()}
    )
    return with_struct_fields(metrics_df, F.col(assessment_column)).drop(
        assessment_column
    )


def filter_by_quality(
    documents: DataFrame,
    host_column: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the documents that pass, with boilerplate removed from ``text`` and ``n_chars`` updated if present."""
    assessed_df, assessment_column = _with_quality_assessment(
        documents, host_column, rules
    )
    assessment = F.col(assessment_column)
    updated_columns = {"text": assessment["clean_text"]}
    if "n_chars" in documents.columns:
        clean_length = F.length(assessment["clean_text"]).cast(
            documents.schema["n_chars"].dataType
        )
        updated_columns["n_chars"] = F.when(
            assessment["n_removed_lines"] > 0, clean_length
        ).otherwise(F.col("n_chars"))
    return (
        assessed_df.filter(assessment["kept"])
        .withColumns(updated_columns)
        .drop(assessment_column)
    )


def _find_boilerplate_lines(hashed_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return one row per ``host_key`` and boilerplate ``line`` hash.

    Documents are deduplicated by their normalised lines, so copies of a page don't turn its content into boilerplate.
    """
    blank_hash = F.xxhash64(F.lit(""))
    deduplicated_df = hashed_df.select(
        "host_key", F.array_remove(F.array_distinct("lines"), blank_hash).alias("lines")
    ).distinct()
    # Append a null sentinel line to every document so that the same aggregation counts documents per host.
    counts_df = checkpoint(
        deduplicated_df.selectExpr(
            "host_key", "explode(array_append(lines, null)) as line"
        )
        .groupBy("host_key", "line")
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") > rules.max_line_documents)
    )
    frequent_lines_df = counts_df.filter("line is not null")
    if rules.max_line_percent:
        host_counts_df = counts_df.filter("line is null").selectExpr(
            "host_key", "documents as host_documents"
        )
        exceeds_max_percent = 100 * F.col("documents") > rules.max_line_percent * F.col(
            "host_documents"
        )
        frequent_lines_df = checkpoint(
            skew_safe_join(frequent_lines_df, host_counts_df, ["host_key"]).filter(
                exceeds_max_percent
            )
        )
    return frequent_lines_df.select("host_key", "line")


def _with_boilerplate_indices(
    documents: DataFrame, host_column: str, rules: QualityRules, output_column: str
) -> DataFrame:
    """Add ``output_column`` with each document's sorted, zero-based boilerplate line indices, or null if it has none.

    Lines are exploded, joined and regrouped by document, so row size doesn't grow with host size.
    """
    key_column = unique_column_name("document_key", documents)
    keyed_df = documents.withColumn(key_column, content_hash(host_column, "text"))
    hashed_df = checkpoint(
        keyed_df.select(
            key_column,
            content_hash(host_column).alias("host_key"),
            _line_hashes().alias("lines"),
        )
    )
    lines_df = hashed_df.select(
        key_column, "host_key", F.posexplode("lines").alias("place", "line")
    )
    indices_df = checkpoint(
        skew_safe_join(
            lines_df,
            _find_boilerplate_lines(hashed_df, rules),
            ["host_key", "line"],
            "left_semi",
        )
        .groupBy(key_column)
        .agg(F.sort_array(F.collect_set("place")).alias(output_column))
    )
    return skew_safe_join(
        keyed_df, indices_df, [key_column], "left", sized_by=hashed_df
    ).drop(key_column)


def _with_quality_assessment(
    documents: DataFrame, host_column: str, rules: QualityRules
) -> tuple[DataFrame, str]:
    """Add a struct column with the rule inputs and results, and return the DataFrame and that column's name."""
    indices_column, assessment_column = (
        unique_column_name(base_name, documents)
        for base_name in ("boilerplate_places", "verdict")
    )
    joined_df = _with_boilerplate_indices(documents, host_column, rules, indices_column)

    flagged_lines = F.transform(
        F.split(or_empty("text"), "\n"),
        lambda line, index: F.struct(
            line.alias("line"),
            _sorted_array_contains(index, F.col(indices_column)).alias("removed"),
        ),
    )
    document_stats = F.struct(
        _let(words_of("text"), _word_stats).alias("words"),
        _let(flagged_lines, _line_stats).alias("lines"),
    )
    # Spark doesn't inline a generator into downstream filters and projections, so this is evaluated only once.
    assessment = F.explode(
        F.transform(
            F.array(document_stats),
            lambda stats: _evaluate_rules(stats["words"], stats["lines"], rules),
        )
    )
    return (
        joined_df.withColumn(assessment_column, assessment).drop(indices_column),
        assessment_column,
    )


def _evaluate_rules(words: Column, lines: Column, rules: QualityRules) -> Column:
    total_words = words["total"]
    removed_words = lines["removed_words"]
    base_failed = (total_words < rules.min_words) | (
        100 * words["repeated"] > rules.max_repeat_percent * total_words
    )
    too_few_remaining = (
        100 * removed_words > rules.max_removed_percent * total_words
    ) | (total_words - removed_words < rules.min_words)
    depleted = (removed_words > 0) & too_few_remaining
    return F.struct(
        total_words.alias("n_words"),
        words["repeated"].alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        lines["clean_text"].alias("clean_text"),
        lines["removed"].alias("n_removed_lines"),
        removed_words.alias("n_removed_words"),
        depleted.alias("depleted"),
        (~base_failed & ~depleted).alias("kept"),
    )


def _word_stats(words: Column) -> Column:
    """Return the ``total`` and ``repeated`` word counts. N-grams are sorted so that duplicates are adjacent."""
    num_ngrams = F.size(words) - WINDOW_WORDS + 1
    word_fields = [f"word_{offset}" for offset in range(WINDOW_WORDS)]
    ngrams = F.arrays_zip(
        *[
            F.slice(words, offset + 1, num_ngrams).alias(field)
            for offset, field in enumerate(word_fields)
        ],
        F.sequence(F.lit(1), num_ngrams).alias("start"),
    )

    def count_repeated_words(sorted_ngrams: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            is_equal = F.lit(True)
            for field in reversed(word_fields):
                is_equal &= (
                    sorted_ngrams[index][field] == sorted_ngrams[index - 1][field]
                )
            return is_equal

        def get_pair_word_positions(index: Column) -> Column:
            return F.array(
                *[
                    sorted_ngrams[index - lag]["start"] + offset
                    for lag in (0, 1)
                    for offset in range(WINDOW_WORDS)
                ]
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), num_ngrams - 1), equals_previous
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_pair_word_positions))
            )
        )

    repeated_count = F.when(
        num_ngrams > 1, _let(F.sort_array(ngrams), count_repeated_words)
    ).otherwise(0)
    return F.struct(
        F.size(words).cast("long").alias("total"),
        repeated_count.cast("long").alias("repeated"),
    )


def _line_stats(lines: Column) -> Column:
    content_lines = F.filter(lines, lambda line: ~line["removed"])
    boilerplate_lines = F.filter(lines, lambda line: line["removed"])
    return F.struct(
        F.array_join(content_lines["line"], "\n").alias("clean_text"),
        F.size(boilerplate_lines).cast("long").alias("removed"),
        word_count(F.array_join(boilerplate_lines["line"], "\n")).alias(
            "removed_words"
        ),
    )


def _line_hashes() -> Column:
    """Hash each line of ``text`` after lowercasing, stripping punctuation and whitespace, and replacing numbers with 0."""
    normalised_text = F.regexp_replace(F.lower(or_empty("text")), _IGNORED_IN_LINES, "")
    return F.transform(
        F.split(F.regexp_replace(normalised_text, "[0-9]+", "0"), "\n"),
        lambda line: F.xxhash64(line),
    )


def _sorted_array_contains(value: Column, sorted_values: Column) -> Column:
    """Check whether a sorted, nullable array contains ``value``, using binary search."""

    def advance_index(index: Column, exponent: Column) -> Column:
        next_index = index + F.pow(F.lit(2), exponent).cast("int")
        return F.when(F.get(sorted_values, next_index) <= value, next_index).otherwise(
            index
        )

    exponents = F.sequence(F.ceil(F.log2(F.array_size(sorted_values))), F.lit(0))
    return F.get(
        sorted_values, F.aggregate(exponents, F.lit(0), advance_index)
    ).eqNullSafe(value)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.transform(F.array(value), body)[0]
