"""Small synthetic input tables covering the edge cases that the table formats allow.

Values are drawn from small pools, so ties, duplicates, zeros and exact threshold values are common. The data is
skewed towards one log and one stage. Some log lines and files are intentionally corrupted.
"""

import gzip
import json
import math
from random import Random

import zstandard

from stagescope.model import TASK_METRICS
from tests.support import (
    LAUNCH_TIME_MS,
    timestamp_at,
    completed,
    encode_event_log,
    log_files,
    log_lines,
    run,
    stage,
    stage_submitted_event,
    task_end_event,
    task_start_event,
)

STAGE_NAMES = [
    "scan",
    "Scan",
    "scan ",
    "größe 在庫 😀",
    "",
    'say "hi", \\ bye',
    "Ａ",
    "50% [done]",
]
METRIC_VALUE_POOLS = [[None], [0, None], [100], [10, 10, 10, 500], [1, 2**20, 2**40]]
HOSTS = ["a.invalid", "A.invalid", "b.invalid", "", None]
BLANK_LINES = ["", " ", "\t", "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"]
MALFORMED_LINES = [
    '{"Event":"SparkListenerTaskEnd","Stage ID":',
    "null",
    "[{}]",
    "{} {}",
    '{"a":1}]',
    "{'a':1}",
    '{"a":{"b":1}',
]
SETTING_NAMES = [
    "spark.sql.adaptive.enabled",
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.Enabled",
]
SETTING_VALUES = [
    "true",
    " TRUE ",
    "false",
    "False",
    "-1",
    " -1",
    "10MB",
    "\t-1",
    "Ä",
    "",
    None,
]
FLAG_PROBABILITIES = {"Failed": 0.04, "Killed": 0.04, "Speculative": 0.2}
PLANS = [
    "SortMergeJoin",
    "SortMergeJoin(skew=true) BroadcastHashJoin",
    "Scan Joined xJoin2 Join",
    "éJoin",
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tasks = _generate_task_records(rng)
    tables = {
        "log_lines": _with_duplicates(rng, _generate_log_lines(rng)),
        "log_files": _generate_log_files(rng),
        "task_records": _with_duplicates(rng, tasks) + [tasks[0]] * 40,
        "stage_records": _with_duplicates(rng, _generate_stage_records(rng)),
        "stage_links": _with_duplicates(rng, _generate_stage_links(rng)),
        "stage_reviews": _generate_stage_reviews(rng),
        "job_runs": _generate_job_runs(rng),
        "run_results": _generate_run_results(rng),
        "join_facts": _with_duplicates(rng, _generate_join_facts(rng)),
        "join_dims": _with_duplicates(rng, _generate_join_dims(rng)),
        "threshold_profiles": [
            {"profile_name": ""},
            {
                "profile_name": "zero",
                "max_to_median_ratio": 0,
                "spill_share_threshold": 0,
                "gc_share_threshold": 0,
            },
            {
                "profile_name": 'né"g',
                "shuffle_vs_uniform_ratio": -1.0,
                "gc_share_threshold": 1e300,
            },
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return {
        **tables,
        "cluster_log_lines": _with_duplicates(rng, _generate_cluster_log_lines(rng)),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _with_missing_fields(rng: Random, value):
    """Randomly drop or null out a few fields at any nesting depth."""
    if not isinstance(value, dict):
        return value
    retained = {
        name: child
        for name, child in value.items()
        if name == "Event" or rng.random() > 0.02
    }
    return {
        name: _with_missing_fields(rng, child) if rng.random() > 0.02 else None
        for name, child in retained.items()
    }


def _generate_task_event(
    rng: Random, task_id: int, stage_id: int, stage_attempt: int, num_partitions: int
) -> dict:
    choice = rng.choice
    return task_end_event(
        choice([task_id] * 30 + [-1]),
        rng.randrange(num_partitions),
        stage_id=stage_id,
        stage_attempt=stage_attempt,
        attempt=choice([0, 0, 0, 1, -1]),
        duration=choice([0, -5, 100, 100, 100, 101, 300, 5000]),
        reason=choice(["Success"] * 12 + ["success", "TaskKilled", ""]),
        info={
            name: rng.random() < probability
            for name, probability in FLAG_PROBABILITIES.items()
        },
        metrics={
            "JVM GC Time": choice([0, 1, 20, 1000]),
            "Memory Bytes Spilled": choice([0, 0, 0, 50]),
            "Disk Bytes Spilled": choice([0, 0, 0, 2**33]),
            "Shuffle Read Metrics": {
                "Remote Bytes Read": choice([0, 100, 100, 2**34]),
                "Local Bytes Read": choice([0, 7]),
                "Total Records Read": choice([0, 10, 10, 500]),
            },
            "Shuffle Write Metrics": {"Shuffle Bytes Written": choice([0, 9])},
            "Input Metrics": {
                "Bytes Read": choice([0, 400]),
                "Records Read": choice([0, 4]),
            },
        },
    )


def _generate_log_text(rng: Random, num_events: int) -> list[str]:
    choice, lines = rng.choice, []
    for event_index in range(num_events):
        stage_id = choice([2, 2, 2, 0, 1, 10, -1])
        attempt = choice([0, 0, 0, 1, 2])
        sql_event_type = choice(
            [
                "a.SparkListenerSQLExecutionStart",
                "SparkListenerSQLAdaptiveExecutionUpdate",
                "Other",
            ]
        )
        other_events = [
            stage_submitted_event(stage_id, attempt, choice(STAGE_NAMES)),
            completed(stage_id, attempt, choice([None, None, "", " ", "lost"])),
            {
                "Event": choice([stage_submitted_event(), completed()])["Event"],
                "Stage ID": stage_id,
                "Stage Attempt ID": attempt,
            },
            task_start_event(
                rng.randrange(-1, num_events),
                LAUNCH_TIME_MS + rng.randrange(9000),
                stage_id=stage_id,
            ),
            {
                "Event": "SparkListenerLogStart",
                "Spark Version": choice(["3.5.1", "4.0.0", "", "unknown", None]),
            },
            {
                "Event": "SparkListenerEnvironmentUpdate",
                "Spark Properties": {
                    name: choice(SETTING_VALUES) for name in SETTING_NAMES
                },
            },
            {
                "Event": sql_event_type,
                "executionId": choice([0, 0, 1]),
                "physicalPlanDescription": choice(PLANS),
            },
            choice(
                [
                    {},
                    {
                        "Event": "Note",
                        "Stage ID": 2,
                        "Quoted": task_end_event(0),
                        "Text": "SparkListenerStageSubmitted",
                    },
                ]
            ),
        ]
        event = (
            _generate_task_event(rng, event_index, stage_id, attempt, num_events)
            if rng.random() < 0.6
            else choice(other_events)
        )
        event = _with_missing_fields(rng, event)
        text = json.dumps(
            event, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
        )
        lines.append(
            choice(BLANK_LINES)
            + choice([text, text, text.replace("Listener", "\\u004cistener")])
            + choice(BLANK_LINES)
        )
        if rng.random() < 0.05:
            lines.append(choice(BLANK_LINES))
    return lines


def _corrupt_lines(rng: Random, lines: list[str], log_index: int) -> list[str]:
    if log_index % 5 == 3:
        return [*lines, rng.choice(MALFORMED_LINES), *BLANK_LINES[: log_index % 3]]
    if log_index % 5 == 4:
        return [
            *lines[:1],
            MALFORMED_LINES[log_index % len(MALFORMED_LINES)],
            *lines[1:],
            "{}",
        ]
    return lines


def _generate_log_lines(rng: Random) -> list[dict]:
    rows = []
    for log_index in range(36):
        lines = _corrupt_lines(
            rng,
            _generate_log_text(rng, rng.choice([1, 3, 8, 40]) if log_index else 400),
            log_index,
        )
        file_names = rng.choice(
            [
                ["only"],
                [
                    "events_10_a",
                    "events_2_a",
                    "events_02_a",
                    "events_a",
                    "events_3",
                    "Z",
                ],
            ]
        )
        rows += [
            {
                "log_id": f"log-{log_index}",
                "file_name": rng.choice(file_names),
                "line_no": line_no,
                "line_text": text,
                "received_at": timestamp_at(
                    days=rng.choice([0, 7]), microseconds=rng.choice([-1, 0])
                ),
            }
            for line_no, text in enumerate(lines, 1)
        ]
    return rows


def _generate_plan_node(rng: Random, depth: int) -> dict | None:
    def generate_metric():
        name = rng.choice(
            ["number of output rows", "number of output rows", "Number of output rows"]
        )
        return rng.choice(
            [None]
            + [
                _with_missing_fields(
                    rng, {"name": name, "accumulatorId": rng.randrange(12)}
                )
            ]
            * 9
        )

    children = [
        _generate_plan_node(rng, depth - 1)
        for _ in range(rng.randrange(3) if depth else 0)
    ]
    node = {
        "nodeName": rng.choice(STAGE_NAMES),
        "children": children,
        "metrics": [generate_metric() for _ in range(depth)],
    }
    return rng.choice([None] + [_with_missing_fields(rng, node)] * 7)


def _generate_cluster_event(rng: Random, event_index: int) -> dict:
    choice = rng.choice
    executor_id = rng.choice(["1", "1", "2", "02", "driver"])
    timestamp_ms = LAUNCH_TIME_MS + 100 * rng.randrange(200)
    numeric_strings = ["0", "1", "01", "7", "-1", " 1", "1\n", "9" * 19, None]
    if rng.random() < 0.7:
        event = _generate_task_event(
            rng,
            choice([event_index] * 9 + [event_index // 2]),
            choice([0, 0, 1, 2]),
            choice([0, 0, 0, 1]),
            30,
        )
        info = event["Task Info"]
        info |= {
            "Launch Time": timestamp_ms,
            "Finish Time": info["Finish Time"] - LAUNCH_TIME_MS + timestamp_ms,
        }
        info |= {"Executor ID": executor_id, "Partition ID": rng.randrange(-1, 6)}
        info["Accumulables"] = [None] + [
            {"ID": rng.randrange(10), "Update": choice(numeric_strings)}
            for _ in range(3)
        ]
        reason = choice(
            ["Success"] * 7 + ["ExecutorLostFailure", "FetchFailed", "Resubmitted"]
        )
        event["Task End Reason"] = {
            "Reason": reason,
            "Block Manager Address": {"Executor ID": choice(["1", "2"])},
        }
        return event
    job_fields = {
        "Job ID": rng.randrange(4),
        "Submission Time": timestamp_ms,
        "Completion Time": timestamp_ms,
    }
    stage_fields = {"Stage IDs": rng.choices([0, 1, 2, 3, None], k=rng.randrange(4))}
    executor_fields = {
        "Executor ID": executor_id,
        "Timestamp": timestamp_ms,
        "Executor Info": {"Total Cores": choice([0, 1, 4])},
    }
    sql_event_type = choice(
        ["a.SparkListenerSQLExecutionStart", "SparkListenerSQLAdaptiveExecutionUpdate"]
    )
    query_fields = {
        "executionId": choice([0, 1]),
        "description": choice(STAGE_NAMES),
        "sparkPlanInfo": _generate_plan_node(rng, 3),
    }
    return choice(
        [
            {
                "Event": "SparkListenerJobStart",
                **job_fields,
                **stage_fields,
                "Properties": {"spark.sql.execution.id": choice(numeric_strings)},
            },
            {
                "Event": "SparkListenerJobEnd",
                **job_fields,
                "Job Result": {"Result": choice(["JobSucceeded", "JobFailed"])},
            },
            {
                "Event": "SparkListenerExecutorAdded",
                **executor_fields,
                "Timestamp": timestamp_ms - 9000,
            },
            {
                "Event": "SparkListenerExecutorRemoved",
                **executor_fields,
                "Removed Reason": choice(STAGE_NAMES),
            },
            {"Event": sql_event_type, **query_fields},
            choice(
                [
                    stage_submitted_event(3),
                    {"Event": "SparkListenerApplicationEnd", "Timestamp": timestamp_ms},
                ]
            ),
        ]
    )


def _generate_cluster_log_lines(rng: Random) -> list[dict]:
    rows = []
    for log_id in range(12):
        events = [
            _generate_cluster_event(rng, event_index)
            for event_index in range(rng.choice([15, 60]) if log_id else 300)
        ]
        lines = _corrupt_lines(
            rng,
            [json.dumps(_with_missing_fields(rng, event)) for event in events],
            log_id,
        )
        rows += log_lines(log_id, lines[9:], "events_10_a") + log_lines(
            log_id, lines[:9], "events_2_a"
        )
    return rows


def _generate_log_files(rng: Random) -> list[dict]:
    codecs = {
        "": bytes,
        ".gz": gzip.compress,
        ".ZST": zstandard.compress,
        ".zstd": zstandard.compress,
    }
    files = {}
    for run_id in range(20):
        lines = _corrupt_lines(
            rng, _generate_log_text(rng, rng.choice([2, 30]) if run_id else 200), run_id
        )
        parts = rng.choice(
            [["app"], ["roll/events_x", "roll/events_2_x", "roll/events_10_x"]]
        )
        lines_per_part = math.ceil(len(lines) / len(parts))
        for index, part in enumerate(parts):
            suffix = rng.choice(list(codecs))
            content = encode_event_log(
                lines[index * lines_per_part : (index + 1) * lines_per_part],
                rng.choice(["\n", "\r\n", "\r"]),
            )
            files[f"run-{run_id}/{part}{suffix}"] = codecs[suffix](
                rng.choice([content, content.rstrip(b"\r\n")])
            )
    valid_log = encode_event_log(_generate_log_text(rng, 12))
    return log_files(
        {
            **files,
            "run-20/_underscored": valid_log,
            "run-21/.hidden.gz": gzip.compress(valid_log) + gzip.compress(valid_log),
            "run-22/a b[1]{x}%41*?#:é=1": valid_log,
            "run-23/empty": b"",
            "run-23/empty.gz": b"",
            "run-24/marked/appstatus_x": b"",
            "run-24/marked/deeper/events_1_x": valid_log,
            "run-25/cut.gz": gzip.compress(valid_log)[:-9],
            "run-26/cut.zst": zstandard.compress(valid_log)[:-9],
            "run-27/mixed/events_1_x": valid_log,
            "run-27/mixed/events_2_x.LZ4": b"",
            "run-28/half/events_1_x": valid_log,
            "run-28/half/events_2_x": valid_log + b"\xc3",
            "run-29/summed/events_1_x": valid_log,
            "run-29/summed/.events_1_x.crc": b"crc\x00 not a checksum",
            "run-30/app.zstd.inprogress": zstandard.compress(valid_log),
            "run-31/marked-utf8": b"\xef\xbb\xbf" + valid_log,
            "run-32/frames.zst": zstandard.compress(valid_log)
            + zstandard.compress(valid_log),
        }
    )


def _generate_stage_keys(rng: Random) -> list[tuple[str, int]]:
    stage_ids_by_log = {
        "log-0": range(-2, 40),
        "": range(3),
        **{f"log-{log_index}": range(5) for log_index in range(1, 14)},
    }
    return [
        (log_id, stage_id)
        for log_id, stage_ids in stage_ids_by_log.items()
        for stage_id in stage_ids
        if rng.random() < 0.9
    ]


def _generate_task_records(rng: Random) -> list[dict]:
    choice, rows = rng.choice, []
    task_counts = {
        key: choice([1, 2, 3, 5, 19, 20]) for key in _generate_stage_keys(rng)
    } | {("log-0", 1): 400}
    for (log_id, stage_id), num_tasks in task_counts.items():
        metric_pools = {name: choice(METRIC_VALUE_POOLS) for name in TASK_METRICS}
        durations = choice(
            [
                [0],
                [0, 0, 7],
                [64],
                [100, 100, 300],
                [99, 100, 101, 1024, 2**33],
                range(500),
            ]
        )
        for task_id in rng.sample(range(-5, 3 * num_tasks), num_tasks):
            launched_at = timestamp_at(
                minutes=choice([0, 0, 5, 10, 20, 45, 10080]),
                microseconds=choice([-1, 0, 0, 1, 100_000, 64_999]),
            )
            rows.append(
                {
                    "log_id": log_id,
                    "stage_id": stage_id,
                    "task_id": task_id,
                    "host_name": choice(HOSTS),
                    "launched_at": choice([launched_at] * 9 + [None]),
                    **{name: choice(pool) for name, pool in metric_pools.items()},
                    "duration_ms": choice(durations),
                    "executor_run_time_ms": choice([0, 50, 500, 5000]),
                }
            )
    return rows


def _generate_stage_records(rng: Random) -> list[dict]:
    def generate_timestamp():
        timestamp = timestamp_at(
            days=rng.choice([0, 1, 6, 7, 20]), microseconds=rng.choice([-1, 0, 1500])
        )
        return rng.choice([timestamp] * 9 + [None])

    return [
        stage(
            stage_id,
            rng.choice(STAGE_NAMES),
            log_id=log_id,
            stage_status=rng.choice(["completed", "incomplete", "failed"]),
            submitted_at=generate_timestamp(),
            completed_at=generate_timestamp(),
        )
        for log_id, stage_id in _generate_stage_keys(rng)
    ]


def _generate_stage_links(rng: Random) -> list[dict]:
    return [
        {"log_id": log_id, "stage_id": stage_id, "parent_stage_id": stage_id - offset}
        for log_id, stage_id in _generate_stage_keys(rng)
        for offset in rng.sample([-1, 0, 1, 1, 2, 3, 15], 3)
    ]


def _generate_stage_reviews(rng: Random) -> list[dict]:
    verdicts = ["healthy", "skew", "skew", "spill", "gc", "slow_host", None]
    return [
        {
            "review_id": review_id,
            "log_id": log_id,
            "stage_id": stage_id,
            "reviewed_at": timestamp_at(days=rng.randrange(2)),
            "verdict": rng.choice(verdicts),
        }
        for review_id, (log_id, stage_id) in enumerate(
            rng.choices(_generate_stage_keys(rng), k=200), -10
        )
    ]


def _generate_job_runs(rng: Random) -> list[dict]:
    choice = rng.choice

    def generate_setting():
        return choice(
            [None]
            + [
                {
                    "setting_name": choice([*SETTING_NAMES, None]),
                    "setting_value": choice(SETTING_VALUES),
                }
            ]
            * 9
        )

    return [
        run(
            run_id,
            choice(["baseline", "aqe", "salted"]),
            experiment_id=choice([None, 1, 1, 1, 2, 3, 4, 5, 6, run_id + 100]),
            workload=choice(["etl", "etl", "etl", "ETL"]),
            parent_run_id=choice(
                [None, run_id - 1, run_id - 1, run_id - 1, 0, run_id, run_id + 1, -99]
            ),
            capture=choice(
                [
                    "records",
                    "records",
                    "records",
                    "lines",
                    "files" if run_id < 40 else "lines",
                ]
            ),
            log_id=choice(
                [None, "", "log-0", "unknown"] + [f"log-{rng.randrange(14)}"] * 8
            ),
            started_at=timestamp_at(hours=rng.randrange(4)),
            wall_time_seconds=choice(
                [None, 0.0, -1.0, math.inf, math.nan]
                + [10.0, 10.0, 25.5, 1 + rng.random()] * 3
            ),
            input_rows=choice([None, 0, -1, 10, 10, 15, 1000, 1000]),
            result_saved=rng.random() < 0.8,
            run_settings=choice(
                [None] + [[generate_setting() for _ in range(rng.randrange(5))]] * 9
            ),
        )
        for run_id in range(-3, 200)
    ]


def _generate_run_results(rng: Random) -> list[dict]:
    baseline = [
        (1, 1, 0, None),
        (1, 1, 0, None),
        (2, None, 5, 5),
        (None, None, None, None),
        (3, 0, 1, 2),
    ]
    variants = [baseline] * 4 + [
        [],
        baseline[1:],
        baseline[1:] + baseline[-1:],
        [*baseline[:4], (3, 0, 2, 1)],
        baseline * 4,
    ]
    return [
        dict(
            zip(
                ["run_id", "fact_id", "join_key", "fact_value", "dim_value"],
                (run_id, *row),
            )
        )
        for run_id in range(-5, 200)
        for row in rng.choice(variants)
    ]


def _generate_join_facts(rng: Random) -> list[dict]:
    return [
        {
            "fact_id": fact_id,
            "join_key": rng.choice(
                [0, 0, 0, 7, -1, None, 2**62, rng.randrange(150), rng.randrange(150)]
            ),
            "fact_value": rng.choice([None, -3, 5]),
        }
        for fact_id in [-(2**63), 2**63 - 1, *range(-600, 600, 2)]
    ]


def _generate_join_dims(rng: Random) -> list[dict]:
    keys = [0, 7, 7, 7, None, None, 2**62, *rng.choices(range(200), k=120)]
    return [{"join_key": key, "dim_value": rng.choice([None, 1, 2])} for key in keys]
