"""Tests for the Spark job, operator tree and executor analyses, using hand-computed expected results."""

import json

from stagescope import jobs
from tests.support import log_lines, skewed_stage_events, task_end_event, values


def executor_task_end_event(
    task_id,
    executor_id,
    launch_time,
    finish_time,
    *,
    partition=None,
    info=None,
    **kwargs,
):
    task_info = {
        "Executor ID": executor_id,
        "Launch Time": launch_time,
        "Finish Time": finish_time,
        "Partition ID": partition,
    }
    return task_end_event(task_id, info={**task_info, **(info or {})}, **kwargs)


def executor_event(event_type, executor_id, timestamp):
    details = {"Executor Info": {"Total Cores": 2}, "Removed Reason": "gone"}
    return {
        "Event": f"SparkListenerExecutor{event_type}",
        "Executor ID": executor_id,
        "Timestamp": timestamp,
        **details,
    }


def job_start_event(job_id, stage_ids, execution_id):
    details = {
        "Submission Time": 100,
        "Stage IDs": stage_ids,
        "Properties": {"spark.sql.execution.id": execution_id},
    }
    return {"Event": "SparkListenerJobStart", "Job ID": job_id, **details}


def job_end_event(job_id, timestamp, result):
    return {
        "Event": "SparkListenerJobEnd",
        "Job ID": job_id,
        "Completion Time": timestamp,
        "Job Result": {"Result": result},
    }


def sql_execution_event(event_type, plan=None):
    return {
        "Event": f"ui.SparkListenerSQL{event_type}",
        "executionId": 7,
        "description": "nightly",
        "sparkPlanInfo": plan,
    }


def make_plan_node(name, *children, **metrics):
    metric_names = {"rows": "number of output rows", "time": "duration"}
    metric_entries = [
        {"name": metric_names[kind], "accumulatorId": metric_id}
        for kind, metric_id in metrics.items()
    ]
    return {"nodeName": name, "children": children, "metrics": metric_entries * 2}


def test_shared_stage_is_attributed_to_lowest_job_id(spark, tables, output):
    events = [
        sql_execution_event("ExecutionStart"),
        *(
            job_start_event(2, [0, 1, 1, None], "007"),
            job_start_event(1, [0], "7"),
            job_start_event(1, [5], "8"),
        ),
        *(
            job_end_event(1, 90, "JobFailed"),
            job_end_event(1, 350, "JobSucceeded"),
            job_end_event(2, 50, "jobsucceeded"),
        ),
        *(job_start_event(3, None, "-7"), job_end_event(4, 0, "JobSucceeded")),
        *(
            *skewed_stage_events(0),
            task_end_event(9, stage_id=1),
            *skewed_stage_events(5),
        ),
    ]
    assert values(
        jobs.job_level_summary(
            spark, tables(cluster_log_lines=log_lines(1, events)), output
        )
    ) == [
        (1, 1, 7, "nightly", "succeeded", 250, 1, 1, 8, 16_000, 1, 0, 0),
        (1, 2, 7, "nightly", "failed", 0, 2, 1, 1, 1000, 0, 0, 0),
        (1, 3, None, None, "incomplete", None, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert values(spark.read.parquet(f"{output}/findings"), "stage_id", "job_id") == [
        (0, 1),
        (5, None),
    ]
    assert values(
        spark.read.parquet(f"{output}/executions"),
        "execution_id",
        "job_count",
        "task_count",
    ) == [(7, 2, 9)]


def test_latest_plan_operators_map_to_stages_by_accumulator_id(spark, tables, output):
    def make_task_with_updates(task_id, duration, *updates):
        accumulables = [
            {"ID": metric_id, "Update": amount} for metric_id, amount in updates
        ]
        return task_end_event(
            task_id,
            duration=duration,
            remote_bytes=duration,
            info={"Accumulables": accumulables},
        )

    plan = make_plan_node(
        "Join",
        make_plan_node("Sort", make_plan_node(None), time=2),
        None,
        make_plan_node("Scan", rows=3),
        rows=1,
    )
    events = [
        *(
            sql_execution_event("ExecutionStart", make_plan_node("Old", rows=1)),
            sql_execution_event("AdaptiveExecutionUpdate", plan),
        ),
        sql_execution_event("AdaptiveExecutionUpdate"),
        *(
            make_task_with_updates(0, 1, (1, "5"), (2, "9")),
            make_task_with_updates(1, 1, (1, "-4")),
            make_task_with_updates(2, 99, (1, "40"), (1, "2")),
        ),
        *skewed_stage_events(3),
    ]
    assert values(
        jobs.query_operator_findings(
            spark, tables(cluster_log_lines=log_lines(1, events)), output
        )
    ) == [
        (1, 7, 1, None, "Join", 3, 1, 47, 42, "DATA_SKEW"),
        (1, 7, 2, 1, "Sort", 1, 1, None, None, "DATA_SKEW"),
        (1, 7, 3, 2, None, 0, 0, None, None, ""),
        (1, 7, 4, 1, "Scan", 0, 0, None, None, ""),
    ]
    assert values(spark.read.parquet(f"{output}/unplaced_findings"), "stage_id") == [
        (3,)
    ]


def test_parses_deeply_nested_plan(spark, tables):
    line = json.dumps(sql_execution_event("ExecutionStart")).replace(
        "null", '{"children":[' * 8000 + "]}" * 8000
    )
    operators_df = jobs.query_operator_findings(
        spark, tables(cluster_log_lines=log_lines(1, [line]))
    )
    assert values(operators_df, "node_no", "parent_no") == [
        (node_no, node_no - 1 or None) for node_no in range(1, 8001)
    ]


def test_executor_loss_counts_only_first_recomputation_of_its_partitions(spark, tables):
    fetch_failure = executor_task_end_event(4, "b", 0, 1, stage_id=1)
    fetch_failure["Task End Reason"] = {
        "Reason": "FetchFailed",
        "Block Manager Address": {"Executor ID": "a"},
    }
    events = [
        *(
            executor_task_end_event(0, "a", 0, 10, partition=0),
            executor_task_end_event(1, "b", 0, 10, partition=1),
        ),
        *(
            executor_event("Removed", "a", 20),
            executor_event("Removed", "a", 99),
            executor_event("Removed", "idle", None),
        ),
        *(
            executor_task_end_event(0, "a", 0, 10, reason="ExecutorLostFailure"),
            executor_task_end_event(3, "a", 13, 20, reason="ExecutorLostFailure"),
        ),
        fetch_failure,
        *(
            executor_task_end_event(5, "b", 30, 41, partition=0, stage_attempt=1),
            executor_task_end_event(6, "b", 30, 42, partition=1, stage_attempt=1),
        ),
        executor_task_end_event(7, "b", 50, 63, partition=0, stage_attempt=2),
    ]
    assert values(
        jobs.executor_loss_impact(spark, tables(cluster_log_lines=log_lines(1, events)))
    ) == [
        (1, "a", 20, "gone", 1, 7, 1, 1, 11, 2, 0),
        (1, "idle", None, "gone", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_idle_time_is_clipped_to_executor_lifetime_and_attributed_to_skewed_stage(
    spark, tables
):
    events = [
        *(
            executor_event("Added", "a", 0),
            executor_event("Added", "b", 15),
            executor_event("Added", "c", 200),
        ),
        *(
            executor_task_end_event(0, "b", 10, 20),
            executor_task_end_event(1, "b", 18, 28),
            executor_task_end_event(2, "a", 10, 100, remote_bytes=9000),
        ),
        *(
            executor_event("Removed", "b", 110),
            executor_event("Added", "untimed", None),
            executor_task_end_event(3, "a", 150, 140, stage_id=1),
        ),
    ]
    assert values(
        jobs.executor_idle_time(spark, tables(cluster_log_lines=log_lines(1, events)))
    ) == [
        (1, "a", 0, 2, 200, 90, 110, 0, 90 / 400),
        (1, "b", 15, 2, 95, 15, 82, 72, 15 / 190),
        (1, "c", 200, 2, 0, 0, 0, 0, None),
    ]
