"""Render stage diagnoses as a human-readable report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagescope.model import LOG_KEY, STAGE_KEY
from stagescope.operators.evidence import with_evidence
from stagescope.operators.ordered import with_running_total
from stagescope.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    diagnose,
    finding_codes,
)
from stagescope.sources.sinks import write_text

# Both expressions run on the output of ``diagnose``. Only the first row of each stage emits its heading.
_STAGE_LINE_SQL = """
    if(finding_order <= 1,
       concat('Stage ', stage_id, ': ', stage_name, ' [', stage_status, '] (', task_count, ' tasks)'),
       null)"""
_FINDING_LINE_SQL = "if(finding_order = 0, '  no findings', concat('  ', code, ' [rank ', finding_rank, ']'))"


def build_report_outline(
    stages: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one heading per stage and one line per finding, with a 1-based ``line_number`` within each log.

    ``stages`` must contain the statistics, name and status of each stage.
    """
    with_line_counts = stages.withColumn(
        "length", 1 + F.greatest(F.size(finding_codes(thresholds)), F.lit(1))
    )
    with_last_line = with_running_total(
        with_line_counts, LOG_KEY, ["stage_id"], F.col("length"), "last_line"
    )
    heading_position_sql = "last_line - length + 1"
    lines_sql = f"""
        inline(array(
            struct({heading_position_sql} as line_number, {_STAGE_LINE_SQL} as report_line),
            struct({heading_position_sql} + greatest(finding_order, 1) as line_number, {_FINDING_LINE_SQL} as report_line)))"""
    return (
        diagnose(with_last_line, thresholds, keep_healthy=True)
        .selectExpr(*STAGE_KEY, lines_sql)
        .filter("report_line is not null")
        .select(*LOG_KEY, "line_number", "stage_id", "report_line")
    )


def write_report(
    stages: DataFrame,
    path: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    notes: DataFrame | None = None,
) -> None:
    """Write a text report grouped by log, with the explanation and evidence under each finding.

    ``notes`` (``log_id``, ``note``) are printed under the heading of their log.
    """
    details_sql = f"{_STAGE_LINE_SQL}, {_FINDING_LINE_SQL}, concat('    ', explanation), concat('    ', evidence)"
    lines = (
        with_evidence(diagnose(stages, thresholds, keep_healthy=True), thresholds)
        .selectExpr(
            *STAGE_KEY,
            "finding_order",
            f"posexplode(array({details_sql})) as (place, text)",
        )
        .filter("text is not null")
    )
    log_ids = stages.select(*LOG_KEY)
    if notes is not None:
        log_ids = log_ids.union(notes.select(*LOG_KEY))
        lines = lines.unionByName(
            notes.selectExpr(*LOG_KEY, "1 as place", "note as text"), True
        )
    # Log-level lines have a null stage id, so they sort before the log's stages.
    headings = log_ids.distinct().selectExpr(
        *LOG_KEY, "0 as place", "concat('== ', log_id, ' ==') as text"
    )
    lines = lines.unionByName(headings, allowMissingColumns=True)
    write_text(lines, path, "text", [*STAGE_KEY, "finding_order", "place"])
