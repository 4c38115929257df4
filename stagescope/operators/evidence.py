"""Build the evidence needed to verify a finding: its metrics, thresholds and a short explanation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagescope.functions.numbers import round_half_even
from stagescope.operators.rules import (
    DATA_SKEW,
    DEFAULT_THRESHOLDS,
    GC_PRESSURE,
    SPILL_PRESSURE,
    Thresholds,
    build_rule_conditions,
    spill_elevated,
    has_byte_skew,
    has_record_skew,
)

# Published evidence fields per finding code, as (source column, decimal places or None for no rounding).
MEASUREMENTS = {
    DATA_SKEW: {
        "task_count": ("task_count", None),
        "median_task_ms": ("median_task_ms", 2),
        "p95_task_ms": ("p95_task_ms", 2),
        "max_task_ms": ("max_task_ms", None),
        "max_to_median": ("max_to_median", 2),
        "shuffle_vs_uniform": ("shuffle_vs_uniform", 2),
        "records_vs_uniform": ("records_vs_uniform", 2),
        "largest_partition_shuffle_share": ("bytes_share", 3),
        "largest_partition_shuffle_record_share": ("records_share", 3),
        "spill_share_of_input_plus_shuffle": ("spill_share", 3),
    },
    GC_PRESSURE: {
        "jvm_gc_time_ms": ("jvm_gc_time_ms", None),
        "executor_run_time_ms": ("executor_run_time_ms", None),
        "stage_gc_share_of_run_time": ("stage_gc_share", 3),
        "slowest_task_gc_share_of_run_time": ("slowest_gc_share", 3),
        "worst_task_gc_share_of_run_time": ("worst_gc_share", 3),
    },
    SPILL_PRESSURE: {
        "spill_bytes": ("spill_bytes", None),
        "input_bytes": ("input_bytes", None),
        "shuffle_read_bytes": ("shuffle_read_bytes", None),
        "spill_share_of_input_plus_shuffle": ("spill_share", 3),
    },
}

# Evidence fields that record the thresholds a finding was evaluated against.
THRESHOLDS_BY_CODE = {
    DATA_SKEW: {
        "threshold_max_to_median": "max_to_median_ratio",
        "threshold_shuffle_vs_uniform": "shuffle_vs_uniform_ratio",
        "threshold_records_vs_uniform": "records_vs_uniform_ratio",
    },
    GC_PRESSURE: {"threshold_gc_share": "gc_share_threshold"},
    SPILL_PRESSURE: {"threshold_spill_share": "spill_share_threshold"},
}

_SKEW_TEXT = (
    "The stage waited for a straggler while a single task read far more than an even share of the %s."
    " Look for a hot key; adaptive skew handling or salting would spread it."
)
_SKEW_SPILL_TEXT = " The stage spilled heavily too: the oversized partition may be causing memory pressure."
_GC_TEXT = (
    "Garbage collection took a large part of the longest task's run time."
    " Rule out a heap that is too small before blaming the data."
)
_SPILL_TEXT = (
    "Tasks ran out of execution memory and spilled heavily for the amount they read."
    " More partitions or more memory per task should help, unless skew is behind it."
)


def evidence_measurements(code: str) -> dict[str, Column]:
    """Return the metrics for a finding code, rounded for display. Rules always use unrounded values."""
    return {
        field: F.col(source) if decimals is None else round_half_even(source, decimals)
        for field, (source, decimals) in MEASUREMENTS[code].items()
    }


def evidence_fields(code: str, thresholds: Thresholds) -> dict[str, Column]:
    threshold_fields = {
        field: F.lit(thresholds[name])
        for field, name in THRESHOLDS_BY_CODE[code].items()
    }
    return {**evidence_measurements(code), **threshold_fields}


def evidence_json(code: str, thresholds: Thresholds) -> Column:
    """Serialize the evidence as JSON with sorted keys. Nulls are preserved and infinity becomes ``"Infinity"``."""
    fields = evidence_fields(code, thresholds)
    record = F.named_struct(
        *[arg for name in sorted(fields) for arg in (F.lit(name), fields[name])]
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def evidence_by_code(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Build a JSON object of evidence keyed by finding code for each row of stage statistics."""
    entries = [
        F.when(
            condition, F.concat(F.lit(f'"{code}":'), evidence_json(code, thresholds))
        )
        for code, condition in build_rule_conditions(thresholds).items()
    ]
    return F.format_string("{%s}", F.concat_ws(",", *entries))


def skew_signals(thresholds: Thresholds) -> Column:
    """Describe which shuffle metrics are skewed: bytes, records or both."""
    return F.concat_ws(
        " and ",
        F.when(
            has_byte_skew(thresholds) & F.expr("shuffle_read_bytes > 0"),
            "shuffle bytes",
        ),
        F.when(
            has_record_skew(thresholds) & F.expr("shuffle_read_records > 0"),
            "shuffle records",
        ),
    )


def with_evidence(
    findings_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``explanation`` and JSON ``evidence`` to the output of ``diagnose``. Both are null for healthy stages."""
    skew_text = F.concat(
        F.format_string(_SKEW_TEXT, skew_signals(thresholds)),
        F.when(spill_elevated(thresholds), _SKEW_SPILL_TEXT).otherwise(""),
    )
    explanations = {
        DATA_SKEW: skew_text,
        GC_PRESSURE: F.lit(_GC_TEXT),
        SPILL_PRESSURE: F.lit(_SPILL_TEXT),
    }
    evidence = {code: evidence_json(code, thresholds) for code in MEASUREMENTS}
    return findings_df.withColumns(
        {
            "explanation": select_by_code(explanations),
            "evidence": select_by_code(evidence),
        }
    )


def select_by_code(values_by_code: dict[str, Column]) -> Column:
    """Select the value that matches the row's finding code."""
    return F.coalesce(
        *[
            F.when(F.expr(f"code = '{code}'"), value)
            for code, value in values_by_code.items()
        ]
    )
