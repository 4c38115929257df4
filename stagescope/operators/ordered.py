"""Skew-safe window operations that avoid sorting a hot group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagescope.operators.hot_groups import (
    apply_by_group_size,
    skew_safe_join,
    unique_column_name,
)
from stagescope.session import get_max_group_rows
from stagescope.sources.workspace import checkpoint


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit before and after the shuffle, so a hot group shuffles few rows per input split.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    rank_col = unique_column_name("place_in_group", df)
    return top_per_group(df, keys, order_by, 1, rank_col).drop(rank_col)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add the running total of ``value`` within each group, including the current row.

    ``prepare`` transforms the rows within each group first and reuses the same shuffle. In its output,
    ``order_by`` must be unique within a group, contain no nulls, and end in an integer column.

    Hot groups are bucketed by ranges of that column into blocks of bounded size. Blocks are summed in
    parallel, so the window over the whole group processes only one row per block.
    """
    *leading_cols, last_col = order_by
    block_keys = [*keys, *leading_cols, "block"]

    def sum_small_groups(small_groups: DataFrame) -> DataFrame:
        return prepare(small_groups).withColumn(
            output_col, _running_sum(value, keys, order_by)
        )

    def sum_hot_groups(hot_groups: DataFrame) -> DataFrame:
        block_size = get_max_group_rows(df.sparkSession)
        bucketed = checkpoint(
            prepare(hot_groups).withColumn(
                "block", F.expr(f"{last_col} div {block_size}")
            )
        )
        offsets = (
            bucketed.groupBy(*block_keys)
            .agg(F.sum(value).alias("in_block"))
            .select(
                *block_keys,
                sum_preceding_rows("in_block", keys, [*leading_cols, "block"]).alias(
                    "offset"
                ),
            )
        )
        running_total = F.col("offset") + _running_sum(value, block_keys, [last_col])
        return (
            bucketed.join(offsets, block_keys)
            .withColumn(output_col, running_total)
            .drop("block", "offset")
        )

    return apply_by_group_size(df, keys, sum_small_groups, sum_hot_groups)


def count_in_order(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``copies``, ``rows_before`` and ``group_rows`` counts per group and distinct value of ``column``.

    Scales to any number and size of groups. Values are range-partitioned, and each partition's
    starting offset is computed from the row counts of the preceding partitions.
    """
    counts = _range_partition(
        df.groupBy(*keys, column).agg(F.expr("count(*) as copies")), [*keys, column]
    )
    range_keys = [*keys, "range_id"]
    offsets = (
        counts.groupBy(*range_keys)
        .agg(F.expr("sum(copies) as in_range"))
        .select(
            *range_keys,
            sum_preceding_rows("in_range", keys, ["range_id"]).alias("offset"),
            F.sum("in_range").over(Window.partitionBy(*keys)).alias("group_rows"),
        )
    )
    rows_before = F.col("offset") + sum_preceding_rows("copies", range_keys, [column])
    # The join and the window share one shuffle, and no window partition is larger than a range partition.
    return (
        counts.join(offsets.hint("merge"), range_keys)
        .withColumn("rows_before", rows_before)
        .drop("range_id", "offset")
    )


def with_rank(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add a global rank by descending score. As with SQL ``RANK``, ties share a rank and leave a gap."""
    score_counts = count_in_order(
        df.select(score_col, F.lit(0).alias("everything")), ["everything"], score_col
    )
    ranks = score_counts.selectExpr(
        score_col, f"int(1 + group_rows - rows_before - copies) as {output_col}"
    )
    return skew_safe_join(df, checkpoint(ranks), [score_col])


def with_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    n: int,
    output_col: str,
) -> DataFrame:
    """Add an array of the ``column`` values from up to ``n`` preceding rows in the same group.

    ``order_by`` must be unique within a group. Hot groups are split across range partitions, and the
    trailing values of earlier partitions are carried over to later ones.
    """
    partitioned = _range_partition(df, [*keys, *order_by])
    range_keys = [*keys, "range_id"]
    tails = (
        top_per_group(
            partitioned,
            range_keys,
            [F.desc(sort_col) for sort_col in order_by],
            n,
            "age",
        )
        .groupBy(*range_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("age", column)), asc=False)[
                column
            ].alias("tail")
        )
    )
    preceding_ranges = Window.partitionBy(*keys).orderBy("range_id").rowsBetween(-n, -1)
    carryover = tails.select(
        *range_keys,
        F.flatten(F.collect_list("tail").over(preceding_ranges)).alias("handed"),
    )

    preceding_rows = (
        Window.partitionBy(*range_keys).orderBy(*order_by).rowsBetween(-n, -1)
    )
    return (
        partitioned.join(carryover, range_keys)
        .withColumn(
            output_col, F.concat("handed", F.collect_list(column).over(preceding_rows))
        )
        .withColumn(
            output_col,
            F.expr(
                f"slice({output_col}, greatest(1, size({output_col}) - {n} + 1), {n})"
            ),
        )
        .drop("range_id", "handed")
    )


def sum_preceding_rows(
    column: str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``column`` over the preceding rows of the group. Uses a plain window, so groups must be small."""
    return _running_sum(F.col(column), keys, order_by) - F.col(column)


def _running_sum(
    value: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    return F.sum(value).over(
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Repartition by range and add ``range_id``. Checkpoint so recomputation can't change the sampled bounds."""
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("range_id", F.spark_partition_id())
    )
