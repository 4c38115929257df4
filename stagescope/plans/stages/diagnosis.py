"""Stage-level findings and supporting evidence, computed from task records."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.model import SIGNALS, STAGE_KEY
from stagescope.operators.evidence import (
    select_by_code,
    evidence_fields,
    evidence_measurements,
    skew_signals,
    with_evidence,
)
from stagescope.operators.hot_groups import fits_broadcast
from stagescope.operators.rules import (
    DATA_SKEW,
    DEFAULT_THRESHOLDS,
    GC_PRESSURE,
    SPILL_PRESSURE,
    Thresholds,
    diagnose,
    finding_codes,
    format_finding_codes,
    spill_elevated,
)
from stagescope.operators.stage_stats import get_largest_shuffle_stages, stage_stats
from stagescope.sources.sinks import write_table
from stagescope.sources.tables import read_table
from stagescope.sources.workspace import checkpoint, resolve_output_dir


def compute_exported_stage_stats(
    spark: SparkSession, data_dir: str, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    return stage_stats(read_table(spark, data_dir, "task_records"), extra_aggs)


def diagnose_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Diagnose every stage for data skew, GC pressure and spill, and rank the findings.

    Writes them to ``findings`` with an explanation and JSON evidence.
    """
    output_path = resolve_output_dir(spark, output_dir, "diagnose_stages")
    findings = with_evidence(
        diagnose(compute_exported_stage_stats(spark, data_dir), thresholds), thresholds
    ).select(
        *STAGE_KEY,
        "code",
        "finding_rank",
        "finding_order",
        "task_count",
        *SIGNALS,
        "explanation",
        "evidence",
    )
    return write_table(findings, f"{output_path}/findings").drop(
        "explanation", "evidence"
    )


def data_skew_evidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each skew finding with its rounded metrics, triggered signals and explanation.

    Writes ``skew_evidence``, which also includes the evidence and its thresholds as one JSON object.
    """
    output_path = resolve_output_dir(spark, output_dir, "data_skew_evidence")
    skew_findings = diagnose(
        compute_exported_stage_stats(spark, data_dir), thresholds
    ).filter(F.col("code") == DATA_SKEW)
    evidence = with_evidence(skew_findings, thresholds).select(
        *STAGE_KEY,
        *[
            value.alias(field)
            for field, value in evidence_measurements(DATA_SKEW).items()
        ],
        skew_signals(thresholds).alias("signals"),
        spill_elevated(thresholds).alias("spill_elevated"),
        "explanation",
        "evidence",
    )
    return write_table(evidence, f"{output_path}/skew_evidence").drop("evidence")


def pressure_evidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the evidence for every spill and GC pressure finding, one row per field.

    Writes ``pressure_evidence`` with one row per finding and the same fields as one JSON object.
    """
    output_path = resolve_output_dir(spark, output_dir, "pressure_evidence")
    fields_by_code = {}
    for code in (GC_PRESSURE, SPILL_PRESSURE):
        fields = evidence_fields(code, thresholds)
        fields_by_code[code] = F.map_from_arrays(
            F.lit(list(fields)), F.array(*fields.values())
        )
    findings = diagnose(
        compute_exported_stage_stats(spark, data_dir), thresholds
    ).filter(F.col("code").isin(*fields_by_code))
    evidence = with_evidence(findings, thresholds).select(
        *STAGE_KEY, "code", "evidence", select_by_code(fields_by_code).alias("fields")
    )
    saved_evidence = write_table(evidence, f"{output_path}/pressure_evidence")
    return saved_evidence.select(
        *STAGE_KEY, "code", F.explode("fields").alias("field_name", "field_value")
    )


def heaviest_shuffle_stage(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the stage with the largest shuffle read in each application, with its finding codes."""
    return get_largest_shuffle_stages(
        compute_exported_stage_stats(spark, data_dir)
    ).select(
        *STAGE_KEY,
        "task_count",
        "shuffle_read_bytes",
        "spill_bytes",
        "jvm_gc_time_ms",
        "median_task_ms",
        "max_task_ms",
        "max_to_median",
        format_finding_codes(thresholds).alias("codes"),
    )


def diagnose_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which findings each profile in ``threshold_profiles`` keeps, adds or drops versus the defaults.

    Stage statistics are computed once. Profiles are typically small and are broadcast if they fit the size limit.
    """
    defaults = asdict(DEFAULT_THRESHOLDS)
    profiles = read_table(spark, data_dir, "threshold_profiles").fillna(defaults)
    profiles = profiles.select("profile_name", F.struct(*defaults).alias("profile"))
    stages = checkpoint(
        compute_exported_stage_stats(spark, data_dir)
        .select(
            *STAGE_KEY,
            *SIGNALS,
            "task_count",
            "shuffle_read_bytes",
            "shuffle_read_records",
            "spill_bytes",
        )
        .withColumn("by_default", finding_codes())
    )
    effect_expr = """
        case
            when not array_contains(by_default, code) then 'added'
            when not array_contains(by_profile, code) then 'dropped'
            else 'kept'
        end"""
    return (
        stages.join(
            profiles.hint(
                "broadcast" if fits_broadcast(profiles) else "shuffle_replicate_nl"
            )
        )
        .withColumn("by_profile", finding_codes(F.col("profile")))
        .withColumn("code", F.explode(F.array_union("by_default", "by_profile")))
        .selectExpr("profile_name", *STAGE_KEY, "code", f"{effect_expr} as effect")
    )
