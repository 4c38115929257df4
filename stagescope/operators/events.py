"""Parse the JSON lines of Spark event logs into one flat, typed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagescope.functions.text import WHITE_SPACE, rolling_index

LOG_START = "SparkListenerLogStart"
ENVIRONMENT_UPDATE = "SparkListenerEnvironmentUpdate"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_START = "SparkListenerTaskStart"
TASK_END = "SparkListenerTaskEnd"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"
# SQL events are logged under their fully qualified class names, which end in these suffixes.
SQL_START = "SparkListenerSQLExecutionStart"
SQL_REPLAN = "SparkListenerSQLAdaptiveExecutionUpdate"

# The subset of Spark's event log schema that the library reads. Other event types and fields are ignored.
_SCHEMA = """
    Event string,
    `Stage ID` bigint,
    `Stage Attempt ID` bigint,
    `Stage Info` struct<
        `Stage ID` bigint, `Stage Attempt ID` bigint, `Stage Name` string, `Failure Reason` string,
        `Submission Time` bigint, `Completion Time` bigint, `Parent IDs` array<bigint>>,
    `Task End Reason` struct<Reason string{end_reason}>,
    `Task Info` struct<
        `Task ID` bigint, Index bigint, Attempt bigint, `Launch Time` bigint, `Finish Time` bigint,
        Host string, Speculative boolean, Failed boolean, Killed boolean{task_info}>,
    `Task Metrics` struct<
        `Executor Run Time` bigint, `JVM GC Time` bigint,
        `Memory Bytes Spilled` bigint, `Disk Bytes Spilled` bigint,
        `Shuffle Read Metrics` struct<
            `Remote Bytes Read` bigint, `Local Bytes Read` bigint, `Total Records Read` bigint>,
        `Shuffle Write Metrics` struct<`Shuffle Bytes Written` bigint>,
        `Input Metrics` struct<`Bytes Read` bigint, `Records Read` bigint>>,
    `Spark Version` string,
    `Spark Properties` map<string, string>,
    executionId bigint,
    physicalPlanDescription string{event}
"""
EVENT_SCHEMA = _SCHEMA.format(end_reason="", task_info="", event="")
# Adds jobs, executors and operator metrics, which take longer to parse than all other fields combined.
CLUSTER_SCHEMA = _SCHEMA.format(
    end_reason=", `Block Manager Address` struct<`Executor ID` string>",
    task_info=", `Executor ID` string, `Partition ID` bigint, Accumulables array<struct<ID bigint, Update string>>",
    event=""",
        `Job ID` bigint, `Submission Time` bigint, `Completion Time` bigint, `Stage IDs` array<bigint>,
        Properties struct<`spark.sql.execution.id` string>, `Job Result` struct<Result string>,
        Timestamp bigint, `Executor ID` string, `Executor Info` struct<`Total Cores` bigint>, `Removed Reason` string,
        description string, sparkPlanInfo struct<nodeName string>""",
)

IS_STAGE_EVENT = f"event_kind in ('{STAGE_SUBMITTED}', '{STAGE_COMPLETED}')"

# Flattened column names mapped to their source expressions. Missing fields are null.
STAGE_IDS = {
    "stage_id": f"coalesce(if({IS_STAGE_EVENT}, event.`Stage Info`.`Stage ID`, null), event.`Stage ID`)",
    "stage_attempt_id": (
        f"coalesce(if({IS_STAGE_EVENT}, event.`Stage Info`.`Stage Attempt ID`, null),"
        " event.`Stage Attempt ID`)"
    ),
}
STAGE_FIELDS = {
    "stage_name": "event.`Stage Info`.`Stage Name`",
    "failure_reason": "event.`Stage Info`.`Failure Reason`",
}
TASK_FIELDS = {
    "task_id": "event.`Task Info`.`Task ID`",
    "task_index": "event.`Task Info`.Index",
    "attempt": "event.`Task Info`.Attempt",
    "launch_ms": "event.`Task Info`.`Launch Time`",
    "finish_ms": "event.`Task Info`.`Finish Time`",
    "host_name": "event.`Task Info`.Host",
    "speculative": "event.`Task Info`.Speculative",
    "failed": "event.`Task Info`.Failed",
    "killed": "event.`Task Info`.Killed",
    "end_reason": "event.`Task End Reason`.Reason",
    "executor_run_time_ms": "event.`Task Metrics`.`Executor Run Time`",
    "jvm_gc_time_ms": "event.`Task Metrics`.`JVM GC Time`",
    "spill_memory_bytes": "event.`Task Metrics`.`Memory Bytes Spilled`",
    "spill_disk_bytes": "event.`Task Metrics`.`Disk Bytes Spilled`",
    "remote_read_bytes": "event.`Task Metrics`.`Shuffle Read Metrics`.`Remote Bytes Read`",
    "local_read_bytes": "event.`Task Metrics`.`Shuffle Read Metrics`.`Local Bytes Read`",
    "shuffle_read_records": "event.`Task Metrics`.`Shuffle Read Metrics`.`Total Records Read`",
    "shuffle_write_bytes": "event.`Task Metrics`.`Shuffle Write Metrics`.`Shuffle Bytes Written`",
    "input_bytes": "event.`Task Metrics`.`Input Metrics`.`Bytes Read`",
    "input_records": "event.`Task Metrics`.`Input Metrics`.`Records Read`",
}
# Diagnosis doesn't need these fields, so they are persisted only for jobs that request them.
EXTRA_FIELDS = {
    "submitted_ms": "event.`Stage Info`.`Submission Time`",
    "completed_ms": "event.`Stage Info`.`Completion Time`",
    "parent_ids": "event.`Stage Info`.`Parent IDs`",
    "spark_version": "event.`Spark Version`",
    "spark_properties": "event.`Spark Properties`",
    "execution_id": "event.executionId",
    "plan_description": "event.physicalPlanDescription",
}
CLUSTER_FIELDS = {
    "job_id": "event.`Job ID`",
    "job_submitted_ms": "event.`Submission Time`",
    "job_completed_ms": "event.`Completion Time`",
    "job_stage_ids": "event.`Stage IDs`",
    "job_execution": "event.Properties.`spark.sql.execution.id`",
    "job_result": "event.`Job Result`.Result",
    "timestamp_ms": "event.Timestamp",
    "executor_id": "event.`Executor ID`",
    "total_cores": "event.`Executor Info`.`Total Cores`",
    "removed_reason": "event.`Removed Reason`",
    "description": "event.description",
    "has_plan": "event.sparkPlanInfo is not null",
    "ran_on": "event.`Task Info`.`Executor ID`",
    "partition_id": "event.`Task Info`.`Partition ID`",
    "metric_updates": "event.`Task Info`.Accumulables",
    "fetched_from": "event.`Task End Reason`.`Block Manager Address`.`Executor ID`",
}

_STRICT_JSON_OPTIONS = {
    # The parser's default limits reject deeply nested plan trees and very long values.
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "parse_error",
}


def decode_lines(
    lines_df: DataFrame, task_starts: bool = False, cluster: bool = False
) -> DataFrame:
    """Add ``file_index``, ``line_state``, ``event_kind`` and the event's fields to each raw line.

    ``line_state`` is ``blank``, ``sound`` (exactly one valid JSON object) or ``bad``. Only valid lines
    have an event type and fields. A field with an unexpected type is read as null. Supports streaming input.
    Task start events make up nearly half of a log, so they are validated but not decoded unless
    ``task_starts`` is set. ``cluster`` adds the job, executor and operator fields.

    ``from_json`` stops at the end of the first object and would accept two concatenated events. To detect
    this, a sentinel field (``line_seal``) is inserted before the line's final brace: the parser reaches it
    only if that brace closes the line's first object. This validates and decodes in a single parse.
    """
    raw_text = F.col("line_text")
    text = F.when(_in_braces(raw_text), raw_text).otherwise(
        F.btrim(raw_text, F.lit(WHITE_SPACE))
    )
    with_sentinel = F.expr(
        """concat(string(left(binary(text), octet_length(text) - 1)), ',"line_seal":', seal, '}')"""
    )
    json_to_parse = F.when(
        F.lit(task_starts) | ~raw_text.startswith(f'{{"Event":"{TASK_START}"'),
        F.col("sealed"),
    )
    schema, cluster_fields = (
        (CLUSTER_SCHEMA, CLUSTER_FIELDS) if cluster else (EVENT_SCHEMA, {})
    )
    parsed = F.from_json(
        json_to_parse,
        f"{schema}, line_seal bigint, parse_error string",
        _STRICT_JSON_OPTIONS,
    )
    fields = {
        **STAGE_IDS,
        **STAGE_FIELDS,
        **TASK_FIELDS,
        **EXTRA_FIELDS,
        **cluster_fields,
    }
    return (
        lines_df.withColumns(
            {
                "file_index": rolling_index("file_name"),
                "text": text,
                "seal": F.xxhash64(raw_text),
            }
        )
        .withColumn("sealed", F.when(_in_braces(F.col("text")), with_sentinel))
        # The explode blocks predicate pushdown, so each line is parsed once regardless of downstream filters.
        .withColumn("event", F.explode(F.array(parsed)))
        .withColumn("line_state", _line_state())
        .withColumn("event", F.expr("if(line_state = 'sound', event, null)"))
        .withColumn("event_kind", F.col("event.Event"))
        .selectExpr(
            *lines_df.columns,
            "file_index",
            "line_state",
            "event_kind",
            *[f"{source} as {name}" for name, source in fields.items()],
        )
    )


def _line_state() -> Column:
    # Fall back to a syntax-only parse for lines that weren't decoded or whose error may just be a type mismatch.
    syntax_check = F.from_json(
        "sealed", "line_seal string, parse_error string", _STRICT_JSON_OPTIONS
    )
    is_valid = F.expr("event.line_seal = seal and event.parse_error is null") | (
        syntax_check
        == F.expr("struct(string(seal) as line_seal, string(null) as parse_error)")
    )
    # An empty object has no field for the sentinel to follow, so match it with a regex instead.
    is_empty_object = F.col("text").rlike(r"^\{[ \t\r\n]*\}\z")
    return (
        F.when(F.col("text") == "", "blank")
        .when(is_valid | is_empty_object, "sound")
        .otherwise("bad")
    )


def _in_braces(text: Column) -> Column:
    return text.startswith("{") & text.endswith("}")


def decode_kinds(lines_df: DataFrame, *kinds: str) -> DataFrame:
    """Decode only the given rare event types, prefiltering lines to avoid unnecessary parsing.

    An event's type name appears verbatim in its line, unless the line uses Unicode escapes.
    """
    is_candidate = F.col("line_text").contains("\\u")
    for kind in kinds:
        is_candidate |= F.col("line_text").contains(kind)
    return decode_lines(lines_df.filter(is_candidate)).filter(is_kind(*kinds))


def is_kind(*kinds: str) -> Column:
    return F.col("event_kind").isin(*kinds)


def bad_line_text() -> Column:
    """Return the raw text of a malformed line for debugging, or null for any other line."""
    return F.expr("if(line_state = 'bad', line_text, null)")
