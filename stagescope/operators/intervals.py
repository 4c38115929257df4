"""Measure time interval coverage without sending all intervals of a long-running application to one task.

Coverage is stored as *transitions*: timestamps (``at``) with ``sign`` 1 where it starts and -1 where it ends.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.ordered import with_running_total
from stagescope.sources.workspace import checkpoint


def coverage_transitions(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the coverage transitions for each group of ``start`` to ``end`` intervals.

    A point in time is covered if the total ``weight`` of the intervals containing it is positive.
    """
    deltas_df = checkpoint(
        intervals_df.filter("start < end")
        .selectExpr(*keys, "stack(2, start, weight, end, -weight) as (at, step)")
        .groupBy(*keys, "at")
        .agg(F.expr("sum(step) as step"))
    )
    levels_df = with_running_total(deltas_df, keys, ["at"], F.col("step"), "level")
    transitions_df = levels_df.selectExpr(
        *keys, "at", "int(level > 0) - int(level - step > 0) as sign"
    )
    return checkpoint(transitions_df.filter("sign != 0"))


def with_time_covered(
    df: DataFrame, transitions_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the cumulative covered time before each row's ``at``, based on its group's rows in ``transitions_df``."""
    time_keys = [*keys, "at"]
    timeline_df = checkpoint(
        transitions_df.select(*time_keys, "sign")
        .union(df.selectExpr(*time_keys, "0"))
        .groupBy(*time_keys)
        .agg(F.expr("sum(sign) as sign"))
    )
    open_state_df = checkpoint(
        with_running_total(timeline_df, keys, ["at"], F.col("sign"), "is_open")
    )
    cumulative_df = with_running_total(
        open_state_df, keys, ["at"], _signed_clock("at"), "ends_less_starts"
    )
    coverage_df = cumulative_df.selectExpr(
        *time_keys, f"bigint(ends_less_starts + is_open * at) as {output_col}"
    )
    return skew_safe_join(df, checkpoint(coverage_df), time_keys)


def covered_duration(time_col: str) -> Column:
    """Aggregate transitions into the total covered duration, as measured by ``time_col``."""
    return F.sum(_signed_clock(time_col)).cast("bigint")


def _signed_clock(time_col: str) -> Column:
    # Cast to decimal because summing millions of epoch timestamps overflows a 64-bit integer.
    return F.expr(f"-sign * cast({time_col} as decimal(19, 0))")
