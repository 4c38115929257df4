"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
DAY_MICROS = 24 * 60 * MINUTE_MICROS


def time_bucket(ts_col: str, bucket_micros: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the epoch."""
    return F.expr(
        f"(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {bucket_micros})) div {bucket_micros}"
    )


def utc_date(ts_col: str) -> Column:
    return F.date_from_unix_date(time_bucket(ts_col, DAY_MICROS).cast("int"))


def week_start(date_col: Column | str) -> Column:
    return F.date_sub(date_col, F.weekday(date_col))


def epoch_ms_to_timestamp(epoch_ms: str) -> Column:
    """Convert epoch milliseconds to a timestamp. Null if <= 0 (Spark logs 0 for unset) or past year 9999."""
    return F.expr(
        f"if({epoch_ms} between 1 and 253402300799999, timestamp_millis({epoch_ms}), null)"
    )
