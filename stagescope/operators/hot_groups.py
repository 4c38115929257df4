"""Detect and mitigate data skew caused by hot groups, which are too large for a single task.

One long-running application, one very wide stage or one join key can account for a third of a table.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from stagescope.session import (
    is_broadcast_enabled,
    get_max_broadcast_bytes,
    get_max_group_rows,
    get_rows_per_split,
    get_rows_per_task,
    scoped_settings,
    get_shuffle_partitions,
)
from stagescope.sources.workspace import checkpoint

LEFT_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")

# Use several buckets per task to even out hash partitioning collisions.
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class HotGroups:
    """All oversized groups of a table.

    ``sizes`` holds each group's ``keys`` and ``group_rows``. ``size_bytes`` is the estimated size of ``sizes``.
    """

    keys: list[str]
    sizes: DataFrame
    size_bytes: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows from regular groups and rows from hot groups."""
        hot_keys_df = self.sizes.select(*self.keys)
        return tuple(
            _join_hot_group_lookup(df, hot_keys_df, self.size_bytes, self.keys, how)
            for how in ("left_anti", "left_semi")
        )

    def spread(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its group's salt buckets. Null keys never match, so they can take any salt."""
        has_null_key = reduce(or_, map(F.isnull, self.keys))
        salt_hash = _salt_hash(df)
        return self._salted(
            df,
            salt_col,
            lambda buckets: F.when(has_null_key, salt_hash).otherwise(
                F.pmod(salt_hash, buckets)
            ),
        )

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row across all of its group's salt buckets."""
        return self._salted(
            df, salt_col, lambda buckets: F.explode(F.sequence(F.lit(0), buckets - 1))
        )

    def _salted(
        self, df: DataFrame, salt_col: str, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        # Both sides of a join must use the same bucket counts, even if they come from different sessions.
        spark = self.sizes.sparkSession
        num_tasks = F.least(
            F.ceil(F.col("group_rows") / get_max_group_rows(spark)),
            F.lit(get_shuffle_partitions(spark)),
        )
        bucket_counts_df = self.sizes.select(
            *self.keys, (_BUCKETS_PER_TASK * num_tasks).alias(salt_col)
        )
        joined_df = _join_hot_group_lookup(
            df, bucket_counts_df, self.size_bytes, self.keys, "left"
        )
        return joined_df.withColumn(salt_col, salt_fn(F.coalesce(salt_col, F.lit(1))))


def _join_hot_group_lookup(
    df: DataFrame, lookup_df: DataFrame, lookup_bytes: int, keys: list[str], how: str
) -> DataFrame:
    """Join ``df`` to a lookup with one row per hot group, keeping the columns of ``df`` first.

    A lookup too large to broadcast is replicated once per salt value instead. Each hot group has more rows
    than there are salt values, so the replicated lookup still has fewer rows than ``df``.
    """
    spark = lookup_df.sparkSession
    if lookup_bytes <= get_max_broadcast_bytes(spark):
        joined_df = df.join(F.broadcast(lookup_df), keys, how)
    else:
        salt_col = unique_column_name("lookup_salt", df, lookup_df)
        buckets = min(
            _BUCKETS_PER_TASK * get_shuffle_partitions(spark), get_max_group_rows(spark)
        )
        replicated_df = lookup_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))
        ).hint("merge")
        joined_df = (
            df.withColumn(salt_col, F.pmod(_salt_hash(df), buckets))
            .join(replicated_df, [*keys, salt_col], how)
            .drop(salt_col)
        )
    return joined_df.select(
        *[f"`{name}`" for name in dict.fromkeys([*df.columns, *joined_df.columns])]
    )


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups | None:
    """Find hot groups by row count, reading only the key columns. Return None if every group fits in one task."""
    return _select_hot_groups(_group_sizes(df, keys), keys)


def _group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.expr("count(*) as group_rows"))


def _select_hot_groups(sizes_df: DataFrame, keys: Sequence[str]) -> HotGroups | None:
    hot_sizes_df = checkpoint(
        sizes_df.filter(f"group_rows > {get_max_group_rows(sizes_df.sparkSession)}")
    )
    return (
        None
        if hot_sizes_df.isEmpty()
        else HotGroups(list(keys), hot_sizes_df, measure_bytes(hot_sizes_df))
    )


def shuffle_by(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``row_count`` to keep task size bounded.

    AQE adds no partitions here and coalesces them by compressed size, although the data takes many times more
    memory in a sort or hash table. The partition count is therefore left to AQE only if the table fits in one task.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(row_count / get_rows_per_task(spark))
    if num_tasks <= 1:
        return df.repartition(*keys)
    return df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)


def with_scaled_input_splits(summary_df: DataFrame, row_count: int) -> DataFrame:
    """Scale an aggregation's input split count with its input ``row_count`` to keep split size bounded.

    Spark sizes splits by compressed bytes, and a task that feeds a shuffle with many partitions buffers its whole
    split. Splits are only planned when an action runs, so an aggregation that needs smaller ones is computed eagerly.
    """
    spark = summary_df.sparkSession
    config_key = "spark.sql.files.minPartitionNum"
    num_splits = math.ceil(row_count / get_rows_per_split(spark))
    if num_splits <= int(
        spark.conf.get(config_key, None) or spark.sparkContext.defaultParallelism
    ):
        return summary_df
    with scoped_settings(spark, {config_key: str(num_splits)}):
        return checkpoint(summary_df)


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform_regular: Callable[[DataFrame], DataFrame],
    transform_hot: Callable[[DataFrame], DataFrame],
    summarizes: bool = False,
) -> DataFrame:
    """Apply equivalent transformations to regular and hot groups, and union the results.

    ``transform_regular`` receives the small groups, already partitioned by ``keys``, so aggregations and
    windows within them need no further shuffle. ``transform_hot`` receives the hot groups, if any, still
    distributed across the cluster. The row counts used to classify groups also size that shuffle. If
    ``summarizes`` is set (one output row per group, which is cheap to materialize), they size the input splits too.
    """
    sizes_df = checkpoint(_group_sizes(df, keys))
    is_hot = f"group_rows > {get_max_group_rows(df.sparkSession)}"
    hot_group_count, regular_row_count = sizes_df.selectExpr(
        f"count_if({is_hot})",
        f"coalesce(sum(group_rows) filter (where not {is_hot}), 0)",
    ).first()
    if hot_group_count:
        regular_df, hot_df = _select_hot_groups(sizes_df, keys).split(df)
        result_df = transform_regular(
            shuffle_by(regular_df, keys, regular_row_count)
        ).unionByName(transform_hot(hot_df))
    else:
        result_df = transform_regular(shuffle_by(df, keys, regular_row_count))
    return (
        with_scaled_input_splits(result_df, regular_row_count)
        if summarizes
        else result_df
    )


def subtract_group_minimum(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df,
    summarize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Subtract the per-group minimum from each of ``columns``.

    ``deduplicate`` runs before the subtraction, and ``summarize`` aggregates within groups after it. Both are
    applied here to share the shuffle of regular groups, which Spark can't reuse after the union with hot groups.
    """

    def subtract_via_window(regular_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        shifted_cols = {
            name: F.col(name) - F.min(name).over(window) for name in columns
        }
        return summarize(deduplicate(regular_df).withColumns(shifted_cols))

    def subtract_via_join(hot_df: DataFrame) -> DataFrame:
        min_struct = F.struct(*[F.min(name).alias(name) for name in columns]).alias(
            "lowest"
        )
        minimums_df = checkpoint(hot_df.groupBy(*keys).agg(min_struct))
        joined_df = _join_hot_group_lookup(
            deduplicate(hot_df),
            minimums_df,
            measure_bytes(minimums_df),
            list(keys),
            "inner",
        )
        shifted_cols = {name: F.col(name) - F.col("lowest")[name] for name in columns}
        return summarize(joined_df.withColumns(shifted_cols).drop("lowest"))

    return apply_by_group_size(df, keys, subtract_via_window, subtract_via_join)


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
    fits: bool | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``, whose keys are not.

    A small enough lookup is broadcast. Otherwise each hot key is salted across as many buckets as its row
    count requires, and the other keys join as usual. Size estimation scans both sides an extra time, so
    checkpoint an expensive lookup, and for an expensive ``df`` pass the table it was reduced from as ``sized_by``.
    For a lookup that is joined repeatedly, pass the precomputed result of ``fits_broadcast`` as ``fits``.
    """
    require_left_preserving(how)
    keys = list(keys)
    if fits or (fits is None and fits_broadcast(lookup_df)):
        return df.join(F.broadcast(lookup_df), keys, how)
    return _salted_join(
        df,
        lookup_df,
        keys,
        how,
        find_hot_groups(df if sized_by is None else sized_by, keys),
    )


def many_to_many_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, taking output row counts into account when detecting hot keys.

    For each hot key, the larger side is salted and the smaller side replicated. Both inputs are scanned repeatedly.
    """
    keys = list(keys)
    tagged_keys_df = left_df.selectExpr(*keys, "true as is_left").union(
        right_df.selectExpr(*keys, "false")
    )
    hot_groups = _select_hot_groups(
        tagged_keys_df.groupBy(*keys).agg(
            F.expr(
                "greatest(count(*), count_if(is_left) * count_if(not is_left)) as group_rows"
            ),
            F.expr("count_if(is_left) >= count_if(not is_left) as left_is_larger"),
        ),
        keys,
    )
    if hot_groups is None:
        return left_df.join(right_df, keys)
    right_skewed = HotGroups(
        keys, hot_groups.sizes.filter("not left_is_larger"), hot_groups.size_bytes
    )
    (left_df, small_left_df), (right_df, large_right_df) = right_skewed.split(
        left_df
    ), right_skewed.split(right_df)
    return _salted_join(left_df, right_df, keys, "inner", hot_groups).unionByName(
        _salted_join(large_right_df, small_left_df, keys, "inner", hot_groups)
    )


def _salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: list[str],
    how: str,
    hot_groups: HotGroups | None,
) -> DataFrame:
    if hot_groups is None:
        return large_df.join(small_df.hint("merge"), keys, how)
    salt_col = unique_column_name("salt", large_df, small_df)
    return (
        hot_groups.spread(large_df, salt_col)
        .join(
            hot_groups.replicate(small_df, salt_col).hint("merge"),
            [*keys, salt_col],
            how,
        )
        .drop(salt_col)
    )


def require_left_preserving(how: str) -> None:
    """Validate the join type. Keeping unmatched rows from the replicated side would produce duplicates."""
    if how not in LEFT_PRESERVING_JOINS:
        raise ValueError(
            f"how must be one of {', '.join(LEFT_PRESERVING_JOINS)}, not {how!r}"
        )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcasting is enabled and the uncompressed size of ``df`` is within the broadcast limit."""
    spark = df.sparkSession
    return is_broadcast_enabled(spark) and measure_bytes(df) <= get_max_broadcast_bytes(
        spark
    )


def measure_bytes(df: DataFrame) -> int:
    row_size_expr = " + ".join(["16L", *map(_field_size_expr, df.schema)])
    return df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"16 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return f"16 + 4L * coalesce(octet_length(to_json(`{field.name}`)), 0)"
    return "8"


def row_hash(df: DataFrame) -> Column:
    """Hash the row's contents. Unlike a random salt, the result is deterministic across task retries."""
    return F.xxhash64(
        *[
            F.to_json(f"`{name}`") if "map<" in dtype else f"`{name}`"
            for name, dtype in df.dtypes
        ]
    )


def _salt_hash(df: DataFrame) -> Column:
    """Return a retry-stable hash for salting. Duplicate rows share a hash only within the same partition."""
    return F.xxhash64(row_hash(df), F.spark_partition_id())


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
