"""Exact quantiles per group, for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagescope.functions.numbers import interpolate, sorted_quantile
from stagescope.operators.hot_groups import apply_by_group_size
from stagescope.operators.ordered import count_in_order
from stagescope.sources.workspace import checkpoint, materialize_to_parquet


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column],
    deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` along with exact, interpolated quantiles of ``column``.

    ``quantiles`` maps output names to fractions; nulls are ignored. ``deduplicate`` removes duplicate
    rows within a group. It is applied here so that it shares a shuffle with the aggregation.

    Groups known to be small are sorted in a single task. Hot groups are reduced to a count per
    distinct value, followed by a distributed sort.
    """

    def aggregate_small_groups(small_groups: DataFrame) -> DataFrame:
        return (
            deduplicate(small_groups)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(column)).alias("ordered"), *aggregates)
            .withColumns(
                {
                    name: sorted_quantile(F.col("ordered"), q)
                    for name, q in quantiles.items()
                }
            )
            .drop("ordered")
        )

    def aggregate_hot_groups(hot_groups: DataFrame) -> DataFrame:
        hot_groups = materialize_to_parquet(deduplicate(hot_groups))
        totals = hot_groups.groupBy(*keys).agg(*aggregates)
        counts = count_in_order(hot_groups.filter(F.isnotnull(column)), keys, column)
        group_quantiles = counts.groupBy(*keys).agg(
            *[
                _interpolate_quantile(column, q).alias(name)
                for name, q in quantiles.items()
            ]
        )
        return totals.join(checkpoint(group_quantiles), list(keys), "left")

    return apply_by_group_size(
        df, keys, aggregate_small_groups, aggregate_hot_groups, summarizes=True
    )


def _interpolate_quantile(column: str, fraction: float) -> Column:
    """Build an aggregate over ``count_in_order`` output that interpolates between the two nearest ranks."""
    position = (F.col("group_rows") - 1) * fraction

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("rows_before") <= rank, F.col(column)))

    return interpolate(
        F.max(position), value_at(F.floor(position)), value_at(F.ceil(position))
    )
