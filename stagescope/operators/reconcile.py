"""Reconcile results as multisets: duplicates count, row order is ignored, and equality is null-safe."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagescope.errors import ResultMismatchError
from stagescope.operators.hot_groups import (
    with_scaled_input_splits,
    many_to_many_join,
    shuffle_by,
    skew_safe_join,
)
from stagescope.sources.workspace import checkpoint, materialize_to_parquet

# Use the shared row count to flag whether either result has unmatched rows.
_COMPARISON_EXPRS = [
    "int(shared_rows < baseline_rows) as left_only",
    "int(shared_rows < run_rows) as right_only",
    "shared_rows = baseline_rows and shared_rows = run_rows as results_equal",
]


def compare_tables(
    results: Mapping[str, DataFrame], baseline: str, label_col: str = "result"
) -> DataFrame:
    """Compare a few named tables against the ``baseline`` table in both directions, using a single shuffle.

    Returns one row per table. ``left_only`` is 1 if any row occurs more often in the baseline, and
    ``right_only`` is 1 if any occurs more often in the compared table. The tables are counted first
    to size the shuffle, so materialize any that are expensive to compute.
    """
    columns = results[baseline].columns
    value_cols = [f"cell_{i}" for i in range(len(columns))]
    tagged = [
        df.select(*[df[column] for column in columns], F.lit(i)).toDF(
            *value_cols, "source"
        )
        for i, df in enumerate(results.values())
    ]
    unioned = reduce(DataFrame.union, tagged)
    row_count = unioned.count()
    # Duplicates within a table are rare, so map-side aggregation would buffer a whole split for no benefit.
    row_counts = (
        shuffle_by(unioned, value_cols, row_count)
        .groupBy(*value_cols)
        .agg(
            *[
                F.expr(f"count_if(source = {i}) as copies_{i}")
                for i in range(len(results))
            ]
        )
    )
    baseline_count_col = f"copies_{list(results).index(baseline)}"
    totals = [
        F.struct(
            F.lit(label).alias(label_col),
            F.expr(f"coalesce(sum({baseline_count_col}), 0) as baseline_rows"),
            F.expr(f"coalesce(sum(copies_{i}), 0) as run_rows"),
            F.expr(
                f"coalesce(sum(least(copies_{i}, {baseline_count_col})), 0) as shared_rows"
            ),
        )
        for i, label in enumerate(results)
    ]
    comparison = (
        row_counts.agg(F.array(*totals).alias("totals"))
        .select(F.inline("totals"))
        .selectExpr(label_col, "baseline_rows", "run_rows", *_COMPARISON_EXPRS)
    )
    return with_scaled_input_splits(comparison, row_count // len(results))


def compare_runs(
    results: DataFrame, pairs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare any number of (``run_id``, ``baseline_run_id``) pairs, with the same flags as ``compare_tables``.

    ``results`` contains the rows of all runs, keyed by ``run_id``. Each run is joined to its baseline,
    so baseline rows are never replicated, however many runs are compared against them.
    """
    pairs = checkpoint(pairs)
    row_counts = _count_row_occurrences(results, columns)
    baseline_counts = row_counts.selectExpr(
        "run_id as baseline_run_id", "row", "copies as baseline_copies"
    )
    shared_counts = (
        skew_safe_join(
            row_counts,
            pairs.select("run_id", "baseline_run_id"),
            ["run_id"],
            sized_by=results,
        )
        .join(baseline_counts, ["baseline_run_id", "row"])
        .groupBy("run_id")
        .agg(F.expr("sum(least(copies, baseline_copies)) as shared_rows"))
    )
    run_sizes = checkpoint(
        results.groupBy("run_id").agg(F.expr("count(*) as run_rows"))
    )
    return (
        skew_safe_join(
            pairs,
            run_sizes.toDF("baseline_run_id", "baseline_rows"),
            ["baseline_run_id"],
            "left",
        )
        .join(run_sizes, "run_id", "left")
        .join(shared_counts, "run_id", "left")
        .fillna(0, ["baseline_rows", "run_rows", "shared_rows"])
        .selectExpr(*pairs.columns, "baseline_rows", "run_rows", *_COMPARISON_EXPRS)
    )


def diff_runs(
    results: DataFrame, pairs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose occurrence counts differ between a run and its baseline, with both counts."""
    pair_keys = ["run_id", "baseline_run_id"]
    pairs = checkpoint(pairs.select(*pair_keys))
    row_counts = materialize_to_parquet(_count_row_occurrences(results, columns))
    actual = skew_safe_join(row_counts, pairs, ["run_id"]).selectExpr(
        *pair_keys, "row", "0L as expected", "copies as found"
    )
    expected = many_to_many_join(
        row_counts.withColumnRenamed("run_id", "baseline_run_id"),
        pairs,
        ["baseline_run_id"],
    )
    return (
        actual.union(expected.selectExpr(*pair_keys, "row", "copies", "0L"))
        .groupBy(*pair_keys, "row")
        .agg(
            F.expr("sum(expected) as baseline_copies"),
            F.expr("sum(found) as run_copies"),
        )
        .filter("baseline_copies != run_copies")
        .select(*pair_keys, "row.*", "baseline_copies", "run_copies")
    )


def _count_row_occurrences(results: DataFrame, columns: Sequence[str]) -> DataFrame:
    return results.groupBy("run_id", F.struct(*columns).alias("row")).agg(
        F.expr("count(*) as copies")
    )


def require_equal(comparison: DataFrame, label_col: str) -> None:
    """Raise ``ResultMismatchError`` for the first mismatch, reporting whether rows are missing or extra."""
    for mismatch in comparison.filter("not results_equal").orderBy(label_col).take(1):
        mismatch_flags = {
            "lacks rows of the baseline (left_only)": mismatch.left_only,
            "has rows that the baseline lacks (right_only)": mismatch.right_only,
        }
        details = " and ".join(
            message for message, flag in mismatch_flags.items() if flag
        )
        raise ResultMismatchError(
            f"the result of {label_col} {mismatch[label_col]} {details}"
        )


def fingerprint_runs(
    results: DataFrame, runs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` and an order-independent ``fingerprint`` for each run, including empty results.

    Each row gets two 64-bit hashes, which are summed without overflow so duplicates affect the
    fingerprint. Spark's hash functions skip nulls, so each value is hashed along with an is-null flag.
    """
    hash_inputs = [
        expr for column in columns for expr in (F.isnull(column), F.col(column))
    ]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28, 0)"))
        for seed in (1, 2)
    ]
    digests = results.groupBy("run_id").agg(
        F.expr("count(*) as row_count"), F.concat_ws(":", *hash_sums).alias("sums")
    )
    return (
        runs.join(digests, "run_id", "left")
        .fillna({"row_count": 0, "sums": ""})
        .selectExpr(
            "run_id",
            "row_count",
            "sha2(concat(row_count, ':', sums), 256) as fingerprint",
        )
    )
