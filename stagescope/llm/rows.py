"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagescope.operators.hot_groups import (
    find_hot_groups,
    fits_broadcast,
    row_hash,
    skew_safe_join,
    unique_column_name,
)
from stagescope.operators.ordered import first_per_group
from stagescope.session import get_shuffle_partitions
from stagescope.sources.tables import create_local_dataframe
from stagescope.sources.workspace import checkpoint


def content_hash(*columns: str) -> Column:
    """Return a 128-bit hash of the given columns for use as a key. Unlike an id, it is never null."""
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    hex_hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *hash_inputs)), 16, "0")
        for seed in range(2)
    ]
    return F.unhex(F.concat(*hex_hashes))


def stored_order(df: DataFrame) -> Column:
    """Return a sort key for the order in which rows were written, which a scan alone doesn't preserve."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        # Fall back to partition order when the DataFrame isn't read directly from files.
        return F.monotonically_increasing_id()
    # Spark file names contain the writing task's number and a per-task file counter.
    file_numbers = [
        F.regexp_extract(metadata["file_name"], pattern, 1)
        for pattern in ("([0-9]+)", r"^.*[-.]c([0-9]+)\.")
    ]
    return F.struct(
        *[number.try_cast("long") for number in file_numbers], metadata["row_index"]
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name("record", df)
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def fetch_rows_by_key(
    df: DataFrame, selected_df: DataFrame, key: str, all_keys_df: DataFrame
) -> DataFrame:
    """Inner join each row of ``selected_df`` to a single row of ``df`` with the same ``key``.

    Rows are selected on narrow tables, and this fetches their texts in at most one shuffle.
    ``all_keys_df`` is a materialized table of just the key of every row, used to detect duplicate keys.
    A key selected too often for one task costs a second shuffle, which replicates its row across salts.
    """
    if (
        not all_keys_df.groupBy(*all_keys_df.columns)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        tie_breaker_col = unique_column_name("tie_breaker", df)
        df = first_per_group(
            df.withColumn(tie_breaker_col, row_hash(df)), [key], [tie_breaker_col]
        ).drop(tie_breaker_col)
        if hot_groups := find_hot_groups(selected_df, [key]):
            salt_col = unique_column_name("salt", df, selected_df)
            return (
                hot_groups.replicate(df, salt_col)
                .join(
                    hot_groups.spread(selected_df, salt_col).hint("merge"),
                    [key, salt_col],
                )
                .drop(salt_col)
            )
    return df.join(
        selected_df.hint("broadcast" if fits_broadcast(selected_df) else "merge"), key
    )


def skew_safe_sort(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally, breaking ties by source partition so that a skewed sort key spreads across tasks."""
    partition_col = unique_column_name("origin", df)
    return (
        df.withColumn(partition_col, F.spark_partition_id())
        .orderBy(*order_by, partition_col)
        .drop(partition_col)
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a global exclusive prefix sum (the sum over all preceding rows) for each of ``amounts``.

    Rows are range-partitioned evenly and summed in parallel; tied rows can span several partitions. Only one
    row per partition goes through a single task and is broadcast. Sampling the ranges scans ``df`` an extra time.
    """

    def sum_preceding(amount: Column, window) -> Column:
        return F.coalesce(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    partition_col = unique_column_name("range_id", df)
    repartitioned_df = df.withColumn(
        partition_col, F.spark_partition_id()
    ).repartitionByRange(*order_by, partition_col)
    ranged_df = checkpoint(
        repartitioned_df.withColumn(partition_col, F.spark_partition_id())
    )
    offsets_df = (
        ranged_df.groupBy(partition_col)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .withColumns(
            {
                name: sum_preceding(F.col(name), Window.orderBy(partition_col))
                for name in amounts
            }
        )
    )
    partition_window = Window.partitionBy(partition_col).orderBy(*order_by)
    return (
        ranged_df.repartitionById(
            get_shuffle_partitions(df.sparkSession), F.col(partition_col)
        )
        .join(F.broadcast(offsets_df), partition_col)
        .withColumns(
            {
                name: F.col(name) + sum_preceding(amount, partition_window)
                for name, amount in amounts.items()
            }
        )
        .drop(partition_col)
    )


def balanced_sample(
    examples_df: DataFrame, label_col: str, max_documents: int, max_bytes: int
) -> pa.Table:
    """Collect distinct, untruncated labelled texts for training a classifier, within both size limits.

    Each label gets a roughly equal share of the byte budget, and a rare label's unused share goes to the others.
    Rows are sampled by content hash, so the result doesn't depend on partitioning or row order.
    """
    keyed_df = examples_df.withColumn("sample_key", content_hash("text", label_col))
    sizes_df = checkpoint(
        keyed_df.select(
            "sample_key", label_col, F.octet_length("text").alias("bytes")
        ).distinct()
    )
    label_totals_df = checkpoint(
        sizes_df.groupBy(label_col).agg(F.sum("bytes").alias("label_bytes"))
    )
    estimated_byte_offset = (F.xxhash64("sample_key") / 2.0**64 + 0.5) * F.col(
        "label_bytes"
    )
    candidates = (
        skew_safe_join(sizes_df, label_totals_df, [label_col])
        .orderBy(estimated_byte_offset, "sample_key")
        .take(max_documents)
    )

    selected_keys, remaining_bytes = [], max_bytes
    for row in candidates:
        if row.bytes <= remaining_bytes:
            selected_keys.append({"sample_key": bytes(row.sample_key)})
            remaining_bytes -= row.bytes
    selected_keys_df = F.broadcast(
        create_local_dataframe(
            examples_df.sparkSession, selected_keys, "sample_key binary"
        )
    )
    matched_df = keyed_df.join(selected_keys_df, "sample_key", "left_semi").withColumn(
        "tie_breaker", row_hash(examples_df)
    )
    sample = first_per_group(matched_df, ["sample_key"], ["tie_breaker"]).toArrow()
    return sample.sort_by("sample_key").select(examples_df.columns)
