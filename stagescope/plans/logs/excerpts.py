"""Extract the log lines that support a diagnosis from large event logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.model import LINE_KEY, LOG_KEY, LOG_ORDER
from stagescope.operators.events import (
    LOG_START,
    STAGE_COMPLETED,
    STAGE_SUBMITTED,
    TASK_END,
    is_kind,
)
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.integrity import number_lines
from stagescope.operators.ordered import with_running_total
from stagescope.operators.stage_stats import get_largest_shuffle_stages
from stagescope.plans.logs.ingest import read_shipped_logs
from stagescope.sources.archive import write_files
from stagescope.sources.sinks import write_table
from stagescope.sources.workspace import checkpoint, resolve_output_dir

LINES_PER_FILE = 1_000

# File systems limit names to 255 bytes, so a log ID near that limit is replaced by its hash.
_MAX_NAME_LENGTH = 200
# Escape dots as well, so that no part of a log ID is mistaken for a compression codec extension.
_ESCAPED_LOG_ID_SQL = "replace(url_encode(log_id), '.', '%2E')"
_LOG_NAME_SQL = f"if(length({_ESCAPED_LOG_ID_SQL}) <= {_MAX_NAME_LENGTH}, {_ESCAPED_LOG_ID_SQL}, sha2(log_id, 256))"


def extract_stage_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each log's start event and the events of its largest shuffle stage, verbatim.

    An excerpt is small enough to attach to a ticket and produces the same findings for that stage as the
    full log. Writes the ``excerpts`` table, plus each excerpt as a rolling event log in the table's ``_logs``
    subdirectory, referenced by ``excerpt_path``. A rerun overwrites both.
    """
    output_path = resolve_output_dir(spark, output_dir, "extract_stage_evidence")
    is_relevant_event = is_kind(LOG_START, STAGE_SUBMITTED, STAGE_COMPLETED, TASK_END)
    logs = read_shipped_logs(
        spark,
        data_dir,
        keep={"line_text": F.when(is_relevant_event, F.col("line_text"))},
    )
    largest_stages = checkpoint(
        get_largest_shuffle_stages(logs.stages()).selectExpr(
            *LOG_KEY, "stage_id as heaviest_id"
        )
    )
    excerpt_lines = (
        skew_safe_join(
            logs.lines.filter(is_relevant_event).select(
                *LINE_KEY, "event_kind", "stage_id", "line_text"
            ),
            largest_stages,
            LOG_KEY,
        )
        .filter(is_kind(LOG_START) | F.expr("stage_id = heaviest_id"))
        .dropDuplicates(LINE_KEY)
        .join(number_lines(logs.lines.select(*LOG_KEY, *LOG_ORDER)), LINE_KEY)
        .selectExpr(*LOG_KEY, "line_number", "heaviest_id as stage_id", "line_text")
    )
    lines_with_path = excerpt_lines.withColumn(
        "excerpt_path", F.expr(f"concat('_logs/eventlog_v2_', {_LOG_NAME_SQL})")
    )
    excerpts = write_table(lines_with_path, f"{output_path}/excerpts")
    write_files(to_rolling_logs(excerpts), f"{output_path}/excerpts/_logs")
    return excerpts.drop("excerpt_path")


def to_rolling_logs(
    lines: DataFrame, lines_per_file: int = LINES_PER_FILE
) -> DataFrame:
    """Convert numbered lines to one rolling log per ``log_id``, with at most ``lines_per_file`` lines per file.

    Spark's event log reader requires files numbered consecutively from 1 and a status marker in the same directory.
    """
    log_dir_sql = f"'eventlog_v2_', {_LOG_NAME_SQL}"
    event_files = (
        with_running_total(
            lines.select(*LOG_KEY, "line_number", "line_text"),
            LOG_KEY,
            ["line_number"],
            F.lit(1),
            "place",
        )
        .groupBy(
            *LOG_KEY, F.expr(f"(place - 1) div {lines_per_file} + 1 as file_index")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "line_text"))).alias("lines")
        )
        .selectExpr(
            f"concat({log_dir_sql}, '/events_', file_index, '_', {_LOG_NAME_SQL}) as file_path",
            r"binary(concat(array_join(lines.line_text, '\n'), '\n')) as file_bytes",
        )
    )
    status_markers = (
        lines.select(*LOG_KEY)
        .distinct()
        .selectExpr(
            f"concat({log_dir_sql}, '/appstatus_', {_LOG_NAME_SQL})", "binary('')"
        )
    )
    return event_files.union(status_markers)
