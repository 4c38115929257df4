"""Attribute stage findings to Spark jobs, SQL executions and plan operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.functions.text import parse_unsigned_long
from stagescope.model import LINE_KEY, LOG_KEY, STAGE_KEY, TASK_INDEX_KEY
from stagescope.operators.events import (
    JOB_END,
    JOB_START,
    SQL_REPLAN,
    SQL_START,
    TASK_END,
    is_kind,
)
from stagescope.operators.hot_groups import many_to_many_join, skew_safe_join
from stagescope.operators.plan_trees import explode_plan_nodes
from stagescope.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    finding_codes,
    finding_counts,
)
from stagescope.plans.cluster.logs import (
    read_cluster_logs,
    get_first_events,
    get_last_events,
)
from stagescope.plans.logs.analysis import build_explained_findings
from stagescope.plans.quarantine import set_aside
from stagescope.sources.sinks import write_table
from stagescope.sources.workspace import checkpoint, resolve_output_dir

OUTPUT_ROWS_METRIC = "number of output rows"

_JOB_KEY = [*LOG_KEY, "job_id"]
_EXECUTION_KEY = [*LOG_KEY, "execution_id"]
_NODE_KEY = [*_EXECUTION_KEY, "node_no"]
_TOTAL_COLUMNS = [
    "stage_count",
    "task_count",
    "total_duration_ms",
    "skew_stages",
    "gc_stages",
    "spill_stages",
]


def job_level_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate stages and findings per Spark job, and attach the SQL execution that started the job.

    Later jobs also list stages whose output they only reuse, so each stage is attributed to the lowest job
    ID that lists it. Writes ``findings``, with job and execution where available, and per-execution totals
    to ``executions``.
    """
    output = resolve_output_dir(spark, output_dir, "job_level_summary")
    fields = [
        "job_id",
        "job_submitted_ms",
        "job_completed_ms",
        "job_stage_ids",
        "job_execution",
        "job_result",
    ]
    logs = read_cluster_logs(spark, data_dir, *fields, "execution_id", "description")
    set_aside(logs.problems(), output)

    job_starts = get_first_events(
        logs.lines.filter(is_kind(JOB_START)), "job_id"
    ).select(
        *_JOB_KEY,
        parse_unsigned_long(F.col("job_execution")).alias("execution_id"),
        "job_submitted_ms",
        F.expr(
            "array_distinct(array_compact(coalesce(job_stage_ids, array()))) as listed"
        ),
    )
    descriptions = get_first_events(
        logs.lines.filter(_event_kind_ends_with(SQL_START)), "execution_id"
    ).select(*_EXECUTION_KEY, "description")
    jobs = checkpoint(
        skew_safe_join(
            logs.usable(job_starts), checkpoint(descriptions), _EXECUTION_KEY, "left"
        )
    )
    stage_to_job = checkpoint(
        jobs.withColumn("stage_id", F.explode("listed"))
        .groupBy(*STAGE_KEY)
        .agg(F.expr("min(struct(job_id, execution_id, description)) as owner"))
        .select(*STAGE_KEY, "owner.*")
    )
    stages = checkpoint(logs.stage_stats())
    write_table(
        build_explained_findings(stages, thresholds).join(
            stage_to_job, STAGE_KEY, "left"
        ),
        f"{output}/findings",
    )

    job_totals = (
        stages.join(stage_to_job, STAGE_KEY)
        .groupBy(*_JOB_KEY)
        .agg(
            F.expr("count(*) as stage_count"),
            F.expr("sum(task_count) as task_count"),
            F.expr("sum(total_duration_ms) as total_duration_ms"),
            *finding_counts(thresholds),
        )
    )
    job_ends = get_last_events(
        logs.lines.filter(is_kind(JOB_END)), "job_id"
    ).selectExpr(
        *_JOB_KEY,
        "job_completed_ms",
        "if(job_result = 'JobSucceeded', 'succeeded', 'failed') as job_status",
    )
    summary = checkpoint(
        jobs.join(job_ends, _JOB_KEY, "left")
        .join(job_totals, _JOB_KEY, "left")
        .fillna({"job_status": "incomplete", **dict.fromkeys(_TOTAL_COLUMNS, 0)})
        .withColumn(
            "elapsed_ms", F.try_subtract("job_completed_ms", "job_submitted_ms")
        )
        .selectExpr(
            *_JOB_KEY,
            "execution_id",
            "description",
            "job_status",
            "if(elapsed_ms < 0, 0, elapsed_ms) as elapsed_ms",
            "bigint(size(listed)) as listed_stages",
            *_TOTAL_COLUMNS,
        )
    )
    executions = (
        summary.filter("execution_id is not null")
        .groupBy(*_EXECUTION_KEY, "description")
        .agg(
            F.expr("count(*) as job_count"),
            *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS],
        )
    )
    write_table(executions, f"{output}/executions")
    return summary


def query_operator_findings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report the stages, findings and row distribution for each operator in each query's final plan.

    A task is attributed to an operator if it updated one of that operator's metrics. Compare
    ``largest_task_rows`` with ``output_rows`` to find the operator where a stage's skew originates. Writes
    ``operator_stages``, and ``unplaced_findings`` for findings whose stage matches no logged operator.
    """
    output = resolve_output_dir(spark, output_dir, "query_operator_findings")
    has_plan = (
        _event_kind_ends_with(SQL_START) | _event_kind_ends_with(SQL_REPLAN)
    ) & F.col("has_plan")
    plan_text = F.when(has_plan, F.col("line_text"))
    logs = read_cluster_logs(
        spark, data_dir, "execution_id", "metric_updates", plan_text=plan_text
    )
    set_aside(logs.problems(), output)

    final_plans = get_last_events(
        logs.lines.filter("plan_text is not null"), "execution_id"
    )
    nodes = checkpoint(
        explode_plan_nodes(
            logs.usable(final_plans.select(*_EXECUTION_KEY, "plan_text")), "plan_text"
        )
    )
    node_metrics = checkpoint(
        nodes.select(*_NODE_KEY, "node_name", F.inline("metrics"))
        .groupBy(*_NODE_KEY, "node_name", F.col("accumulatorId").alias("metric_id"))
        .agg(F.bool_or(F.col("name") == OUTPUT_ROWS_METRIC).alias("counts_rows"))
    )
    stages = checkpoint(logs.stage_stats())
    task_ends = (
        logs.lines.filter(is_kind(TASK_END))
        .select(*LINE_KEY, "metric_updates")
        .dropDuplicates(LINE_KEY)
    )
    metric_updates = checkpoint(
        logs.tasks_of(stages)
        .join(task_ends, LINE_KEY)
        .select(*TASK_INDEX_KEY, F.inline("metric_updates"))
        .select(
            *TASK_INDEX_KEY,
            F.col("ID").alias("metric_id"),
            parse_unsigned_long(F.col("Update")).alias("amount"),
        )
    )
    operator_stages = (
        many_to_many_join(metric_updates, node_metrics, [*LOG_KEY, "metric_id"])
        .groupBy(*_NODE_KEY, "node_name", "stage_id", "task_index")
        .agg(F.expr("try_sum(amount) filter (where counts_rows) as task_rows"))
        .groupBy(*_NODE_KEY, "node_name", "stage_id")
        .agg(
            F.expr("count(*) as task_count"),
            F.expr("try_sum(task_rows) as output_rows"),
            F.expr("max(task_rows) as largest_task_rows"),
        )
        .join(
            stages.select(*STAGE_KEY, finding_codes(thresholds).alias("codes")),
            STAGE_KEY,
        )
    )
    operator_stages = write_table(operator_stages, f"{output}/operator_stages")
    unmatched_findings = build_explained_findings(stages, thresholds).join(
        operator_stages, STAGE_KEY, "left_anti"
    )
    write_table(unmatched_findings, f"{output}/unplaced_findings")

    node_totals = operator_stages.groupBy(*_NODE_KEY).agg(
        F.expr("sum(task_count) as task_count"),
        F.expr("count(*) as stage_count"),
        F.expr("try_sum(output_rows) as output_rows"),
        F.expr("max(largest_task_rows) as largest_task_rows"),
        F.expr(
            "array_join(sort_array(array_distinct(flatten(collect_set(codes)))), ',') as codes"
        ),
    )
    return (
        nodes.drop("metrics")
        .join(node_totals, _NODE_KEY, "left")
        .fillna({"task_count": 0, "stage_count": 0, "codes": ""})
    )


def _event_kind_ends_with(suffix: str) -> Column:
    return F.col("event_kind").endswith(suffix)
