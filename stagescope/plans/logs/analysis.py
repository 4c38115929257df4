"""Diagnose stage performance from a fleet's shipped event logs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.model import LOG_KEY, SIGNALS, STAGE_KEY
from stagescope.operators.evidence import with_evidence
from stagescope.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    diagnose,
    format_finding_codes,
)
from stagescope.operators.stage_stats import IS_COMPARABLE
from stagescope.plans.logs.ingest import read_shipped_logs
from stagescope.plans.quarantine import set_aside, setting_aside
from stagescope.sources.sinks import write_table
from stagescope.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

FINDING_COLUMNS = [
    *STAGE_KEY,
    "code",
    "finding_order",
    "stage_attempt_id",
    "stage_name",
    "stage_status",
    "task_count",
    *SIGNALS,
]

# Lower thresholds: a user inspecting a single stage already suspects it, so milder skew is worth reporting.
SINGLE_STAGE_THRESHOLDS = Thresholds(
    max_to_median_ratio=2.0, shuffle_vs_uniform_ratio=2.0
)


def build_explained_findings(stages: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Diagnose stage statistics and return findings in the output schema, with signals, explanation and evidence."""
    findings = with_evidence(diagnose(stages, thresholds), thresholds)
    return findings.select(*FINDING_COLUMNS, "finding_rank", "explanation", "evidence")


def analyze_shipped_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    strict: bool = False,
) -> DataFrame:
    """Parse raw log lines, diagnose every stage and write the ranked results to ``findings``.

    Corrupt logs go to ``quarantine``, or fail the job if ``strict`` is set. Truncated logs are analysed
    and listed in ``warnings``. Failed and unfinished stages are diagnosed like completed ones.
    """
    output = resolve_output_dir(spark, output_dir, "analyze_shipped_logs")
    logs = read_shipped_logs(spark, data_dir)
    with setting_aside(logs.problems(), output, strict):
        findings = build_explained_findings(logs.stage_stats(), thresholds)
        return write_table(findings, f"{output}/findings").select(*FINDING_COLUMNS)


def analyze_one_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage_id: int = 2,
    thresholds: Thresholds = SINGLE_STAGE_THRESHOLDS,
) -> DataFrame:
    """Diagnose a single stage id across all logs. Defaults to the join stage of a two-table join.

    Writes ``findings``, whose evidence records the thresholds used, and ``stage_not_found`` with the
    usable logs that don't contain the stage.
    """
    output = resolve_output_dir(spark, output_dir, "analyze_one_stage")
    logs = read_shipped_logs(spark, data_dir)
    set_aside(logs.problems(), output)
    diagnosed = diagnose(logs.stage_stats(stage_id), thresholds, keep_healthy=True)
    findings = write_table(
        with_evidence(diagnosed, thresholds).selectExpr(
            "log_id",
            "code",
            "stage_id",
            "finding_order",
            "stage_name",
            "stage_status",
            "task_count",
            f"if({IS_COMPARABLE}, max_to_median, null) as max_to_median",
            "explanation",
            "evidence",
        ),
        f"{output}/findings",
    )
    logs_without_stage = logs.usable(logs.ids()).join(findings, LOG_KEY, "left_anti")
    write_table(logs_without_stage, f"{output}/stage_not_found")
    log.info(
        "the logs without stage %d are listed in %s/stage_not_found", stage_id, output
    )
    return findings.drop("explanation", "evidence")


def no_signal_triage(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Assign a reason to each log without findings, such as missing data or metrics below the thresholds."""
    logs = read_shipped_logs(spark, data_dir)
    log_stats = (
        logs.stage_stats()
        .groupBy(*LOG_KEY)
        .agg(
            F.expr("count(*) as stage_count"),
            F.expr("sum(task_count) as task_count"),
            F.expr(
                f"max(max_to_median) filter (where {IS_COMPARABLE}) as top_max_to_median"
            ),
            F.expr(
                f"any({IS_COMPARABLE} and greatest(shuffle_read_bytes, shuffle_read_records) > 0) as shuffled"
            ),
            F.bool_or(format_finding_codes(thresholds) != "").alias("has_findings"),
        )
    )
    reason_sql = """
        case
            when verdict = 'corrupt' then 'corrupt_log'
            when stage_count = 0 then 'no_stages'
            when task_count = 0 then 'no_successful_tasks'
            when top_max_to_median is null then 'single_task_stages'
            when not shuffled then 'no_shuffle'
            else 'below_thresholds'
        end"""
    return (
        logs.ids()
        .join(log_stats, LOG_KEY, "left")
        .join(logs.damaged, LOG_KEY, "left")
        .filter("has_findings is not true")
        .fillna(0, ["stage_count", "task_count"])
        .selectExpr(
            *LOG_KEY,
            f"{reason_sql} as reason",
            "stage_count",
            "task_count",
            "top_max_to_median",
        )
    )
