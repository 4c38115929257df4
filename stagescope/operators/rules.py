"""Diagnosis rules that map stage signals to findings."""

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagescope.operators.stage_stats import IS_COMPARABLE

DATA_SKEW = "DATA_SKEW"
GC_PRESSURE = "GC_PRESSURE"
SPILL_PRESSURE = "SPILL_PRESSURE"
NO_FINDING = "NONE"

# Skew ranks first because it can cause both GC pressure and spill.
FINDING_RANKS = {DATA_SKEW: 1, GC_PRESSURE: 2, SPILL_PRESSURE: 2}


@dataclass(frozen=True)
class Thresholds:
    """The value at which each signal triggers. All thresholds are inclusive."""

    # The first three defaults are multipliers; the last two are fractions.
    max_to_median_ratio: float = 3.0
    shuffle_vs_uniform_ratio: float = 2.5
    records_vs_uniform_ratio: float = 2.5
    spill_share_threshold: float = 0.1
    gc_share_threshold: float = 0.2

    def __post_init__(self):
        for name, value in asdict(self).items():
            if math.isnan(value):
                raise ValueError(f"{name} must be a number")

    def __getitem__(self, name: str) -> float:
        return float(getattr(self, name))


DEFAULT_THRESHOLDS = Thresholds()

# Either constant thresholds or a struct column of per-row thresholds with the same fields.
ThresholdsLike = Thresholds | Column


def explode_thresholds(thresholds_by_name: Mapping[str, Thresholds]) -> Column:
    """Explode each row into one row per threshold set, given as a struct of its ``name`` and values."""
    fields_ddl = ", ".join(f"{name} double" for name in asdict(DEFAULT_THRESHOLDS))
    records_json = json.dumps(
        [
            {"name": name, **asdict(thresholds)}
            for name, thresholds in thresholds_by_name.items()
        ]
    )
    return F.explode(
        F.from_json(F.lit(records_json), f"array<struct<name string, {fields_ddl}>>")
    )


def has_byte_skew(thresholds: ThresholdsLike) -> Column:
    return F.col("shuffle_vs_uniform") >= thresholds["shuffle_vs_uniform_ratio"]


def has_record_skew(thresholds: ThresholdsLike) -> Column:
    return F.col("records_vs_uniform") >= thresholds["records_vs_uniform_ratio"]


def spill_elevated(thresholds: ThresholdsLike) -> Column:
    return F.col("spill_share") >= thresholds["spill_share_threshold"]


def build_rule_conditions(
    thresholds: ThresholdsLike = DEFAULT_THRESHOLDS,
) -> Mapping[str, Column]:
    """Map each finding code to its predicate over ``stage_stats`` rows.

    Skew requires both a straggler and an uneven shuffle, since either alone can have other causes.
    GC pressure is evaluated on the slowest task, because that is the one the stage waited for.
    """
    is_comparable = F.expr(IS_COMPARABLE)
    # For a stage with tasks, a null total means the sum overflowed.
    has_shuffle = F.expr(
        "(shuffle_read_bytes > 0 or shuffle_read_records > 0) is not false"
    )
    has_straggler = F.col("max_to_median") >= thresholds["max_to_median_ratio"]
    return {
        DATA_SKEW: is_comparable
        & has_shuffle
        & has_straggler
        & (has_byte_skew(thresholds) | has_record_skew(thresholds)),
        GC_PRESSURE: is_comparable
        & (F.col("slowest_gc_share") >= thresholds["gc_share_threshold"]),
        SPILL_PRESSURE: is_comparable
        & F.expr("(spill_bytes > 0) is not false")
        & spill_elevated(thresholds),
    }


def finding_codes(thresholds: ThresholdsLike = DEFAULT_THRESHOLDS) -> Column:
    """Return an array of the finding codes that apply to a stage, ordered by rank and then by code."""
    conditions = build_rule_conditions(thresholds)
    sorted_codes = sorted(FINDING_RANKS, key=lambda code: (FINDING_RANKS[code], code))
    return F.array_compact(
        F.array(*[F.when(conditions[code], code) for code in sorted_codes])
    )


def format_finding_codes(thresholds: ThresholdsLike = DEFAULT_THRESHOLDS) -> Column:
    """Return the finding codes as a comma-separated string, which is empty for a healthy stage."""
    return F.array_join(finding_codes(thresholds), ",")


def finding_counts(thresholds: ThresholdsLike = DEFAULT_THRESHOLDS) -> list[Column]:
    """Return aggregate expressions that count the stages with each finding."""
    aliases = {
        DATA_SKEW: "skew_stages",
        GC_PRESSURE: "gc_stages",
        SPILL_PRESSURE: "spill_stages",
    }
    return [
        F.count_if(condition).alias(aliases[code])
        for code, condition in build_rule_conditions(thresholds).items()
    ]


def diagnose(
    stats: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    keep_healthy: bool = False,
) -> DataFrame:
    """Return one row per stage and finding, adding ``code``, ``finding_rank`` and a 1-based ``finding_order``.

    With ``keep_healthy``, a stage without findings is kept as one row with code ``NONE`` and order 0.
    """
    explode_fn = F.posexplode_outer if keep_healthy else F.posexplode
    ranks_sql = ", ".join(f"'{code}', {rank}" for code, rank in FINDING_RANKS.items())
    return stats.select(
        "*", explode_fn(finding_codes(thresholds)).alias("finding_order", "code")
    ).withColumns(
        {
            "finding_rank": F.expr(f"map({ranks_sql})[code]"),
            "finding_order": F.expr("coalesce(finding_order + 1, 0)"),
            "code": F.expr(f"coalesce(code, '{NO_FINDING}')"),
        }
    )
