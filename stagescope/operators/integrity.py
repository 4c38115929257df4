"""Detect truncated or corrupt logs and assign line numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagescope.functions.json_faults import classify_json_error
from stagescope.model import LOG_KEY, LOG_ORDER
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.ordered import with_running_total


def find_corrupt_logs(decoded_df: DataFrame) -> DataFrame:
    """Return one row per log with malformed lines, with its ``verdict`` and first error position (``first_bad``).

    A killed application leaves a partial line at the end of its log, which is ``truncated`` but
    still usable. A malformed line followed by any non-blank line makes the log ``corrupt``.
    """
    file_stats_df = decoded_df.groupBy(*LOG_KEY, "file_index", "file_name").agg(
        F.expr("min(line_no) filter (where line_state = 'bad') as bad_no"),
        F.expr("max(line_no) filter (where line_state != 'blank') as last_no"),
    )

    def build_position(line_no_col: str) -> Column:
        return F.when(
            F.isnotnull(line_no_col),
            F.expr(f"struct(file_index, file_name, {line_no_col} as line_no)"),
        )

    return (
        file_stats_df.groupBy(*LOG_KEY)
        .agg(
            F.min(build_position("bad_no")).alias("first_bad"),
            F.max(build_position("last_no")).alias("last_line"),
        )
        .filter("first_bad is not null")
        .selectExpr(
            *LOG_KEY,
            "if(first_bad = last_line, 'truncated', 'corrupt') as verdict",
            "first_bad",
        )
    )


def get_first_bad_lines(
    corrupt_logs_df: DataFrame, decoded_df: DataFrame, fits: bool | None = None
) -> DataFrame:
    """Return the first malformed line of each truncated or corrupt log.

    Each row has the log's verdict as ``reason``, plus the ``line_number`` and error ``detail``.
    """
    position = F.struct(*LOG_ORDER)
    return (
        skew_safe_join(
            decoded_df.select(*LOG_KEY, *LOG_ORDER, "bad_text"),
            corrupt_logs_df,
            LOG_KEY,
            fits=fits,
        )
        .filter(position <= F.col("first_bad"))
        .groupBy(*LOG_KEY, "verdict", "first_bad")
        .agg(
            F.count_distinct("file_name", "line_no").alias("line_number"),
            F.max("bad_text").alias("bad_text"),
        )
        .select(
            *LOG_KEY,
            F.col("verdict").alias("reason"),
            "line_number",
            F.concat_ws(
                ": ", "first_bad.file_name", classify_json_error("bad_text")
            ).alias("detail"),
        )
    )


def number_lines(decoded_df: DataFrame) -> DataFrame:
    """Deduplicate lines and add a 1-based ``line_number`` across each log's files, counting blank lines."""
    return with_running_total(
        decoded_df,
        LOG_KEY,
        LOG_ORDER,
        F.lit(1),
        "line_number",
        prepare=DataFrame.distinct,
    )
