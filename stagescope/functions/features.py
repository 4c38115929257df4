"""Model features derived from stage signals, with finite values on comparable scales."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def signal_features() -> dict[str, Column]:
    """Return clipped, log-scaled ratios and clipped shares. Values above the caps add no information."""
    return {
        "time_feature": F.expr("log1p(least(max_to_median, 100d))"),
        "data_feature": F.expr(
            "log1p(least(greatest(shuffle_vs_uniform, records_vs_uniform), 100d))"
        ),
        "spill_feature": F.expr("least(spill_share, 1d)"),
        "gc_feature": F.expr("least(slowest_gc_share, 1d)"),
    }
