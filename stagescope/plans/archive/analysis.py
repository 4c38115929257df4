"""End-to-end analysis of event log files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.errors import NoStagesError
from stagescope.operators.evidence import evidence_by_code, with_evidence
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.logs import DecodedLogs
from stagescope.operators.report import write_report
from stagescope.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    diagnose,
    format_finding_codes,
)
from stagescope.operators.stage_stats import get_largest_shuffle_stages
from stagescope.plans.archive.inventory import (
    count_archived_logs_per_run,
    restore_archive,
)
from stagescope.plans.quarantine import setting_aside
from stagescope.sources.archive import Archive
from stagescope.sources.catalog import describe_files
from stagescope.sources.sinks import write_json, write_table
from stagescope.sources.tables import read_table
from stagescope.sources.workspace import checkpoint, resolve_output_dir

log = logging.getLogger(__name__)


def analyze_event_logs(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    *,
    stage_id: int | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    strict: bool = False,
    depth: int | None = None,
) -> DataFrame:
    """Analyze the event log or log directory at ``path`` and return every stage with its ranked findings.

    Writes the findings and their evidence to ``findings``, a text version to ``report``, and logs with
    problems to ``quarantine`` and ``warnings``. Raises ``NoStagesError`` if there is no stage to report.
    """
    output = resolve_output_dir(spark, output_dir, "analyze_event_logs")
    findings = _analyze(
        Archive.open(spark, path, depth), output, stage_id, thresholds, strict
    )
    if findings.isEmpty():
        detail = "no stage" if stage_id is None else f"no stage {stage_id}"
        raise NoStagesError(
            f"found {detail} in {path}; any logs left out are in {output}/quarantine"
        )
    return findings


def analyze_log_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage_id: int | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    strict: bool = False,
) -> DataFrame:
    """Return every stage in the ``log_files`` archive with its ranked findings, or ``NONE`` if it has none.

    Writes the same tables and report as ``analyze_event_logs``.
    """
    output = resolve_output_dir(spark, output_dir, "analyze_log_archive")
    return _analyze(
        restore_archive(read_table(spark, data_dir, "log_files")),
        output,
        stage_id,
        thresholds,
        strict,
    )


def _analyze(
    archive: Archive,
    output: str,
    stage_id: int | None,
    thresholds: Thresholds,
    strict: bool,
) -> DataFrame:
    logs = DecodedLogs.from_archive(archive)
    with setting_aside(logs.problems(), output, strict) as problems_future:
        stages = checkpoint(logs.stage_stats(stage_id))
    write_report(stages, f"{output}/report", thresholds, problems_future.result())
    findings = with_evidence(
        diagnose(stages, thresholds, keep_healthy=True), thresholds
    ).selectExpr(
        "log_id as log_path",
        "stage_id",
        "code",
        "finding_order",
        "stage_name",
        "stage_status",
        "task_count",
        "explanation",
        "evidence",
    )
    return write_table(findings, f"{output}/findings").drop("explanation", "evidence")


def summarize_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each archived run using the largest shuffle stage in its single event log.

    ``run_state`` gives the reason a run has no summary: ``no_log``, ``many_logs`` or ``bad_log``. Writes
    ``summaries`` as JSON, with evidence keyed by finding code.
    """
    output = resolve_output_dir(spark, output_dir, "summarize_runs")
    run_logs = checkpoint(count_archived_logs_per_run(spark, data_dir))
    files = describe_files(read_table(spark, data_dir, "log_files"))
    log_paths = run_logs.select("log_path").dropna()
    logs = DecodedLogs.from_archive(
        restore_archive(skew_safe_join(files, log_paths, ["log_path"], "left_semi"))
    )
    with setting_aside(logs.problems(), output) as problems_future:
        largest_stages = checkpoint(
            get_largest_shuffle_stages(logs.stage_stats()).select(
                F.col("log_id").alias("log_path"),
                "stage_id",
                "stage_status",
                "task_count",
                "max_to_median",
                format_finding_codes().alias("codes"),
                evidence_by_code().alias("evidence"),
            )
        )
    bad_logs = (
        problems_future.result()
        .filter("reason != 'truncated'")
        .selectExpr("log_id as log_path", "note as problem")
    )
    run_results = run_logs.join(
        largest_stages.unionByName(bad_logs, allowMissingColumns=True), "log_path"
    )
    run_state_sql = """
        case
            when log_count is null then 'no_log'
            when log_count > 1 then 'many_logs'
            when problem is not null then 'bad_log'
            else 'ok'
        end"""
    summaries = checkpoint(
        read_table(spark, data_dir, "job_runs")
        .filter("capture = 'files'")
        .join(run_logs, "run_id", "left")
        .join(run_results.drop("log_path", "log_count"), "run_id", "left")
        .selectExpr(
            "run_id",
            "run_mode",
            f"{run_state_sql} as run_state",
            "log_path",
            "stage_id",
            "stage_status",
            "coalesce(task_count, 0) as task_count",
            "max_to_median",
            "coalesce(codes, '') as codes",
            "wall_time_seconds",
            "problem",
            "coalesce(evidence, '{}') as evidence",
        )
    )
    write_json(
        summaries.withColumn("evidence", F.parse_json("evidence")),
        f"{output}/summaries",
    )
    for state, run_count in (
        summaries.filter("run_state != 'ok'").groupBy("run_state").count().collect()
    ):
        log.warning(
            "%d runs are in state %s; see %s/summaries", run_count, state, output
        )
    return summaries.drop("problem", "evidence")
