"""Tests for the skew, GC and spill rules and their evidence, using hand-built stages."""

import json
import math

import pytest

from stagescope import jobs
from stagescope.errors import MissingColumnsError
from stagescope.operators.evidence import with_evidence
from stagescope.operators.rules import DEFAULT_THRESHOLDS, Thresholds, diagnose
from stagescope.operators.stage_stats import stage_stats
from stagescope.sources.tables import SCHEMAS, create_local_dataframe
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    collect_rows,
    stage,
    task,
    read_text_output,
    values,
)


def make_metrics_with_outlier(
    task_count: int, baseline: dict, **overrides
) -> list[dict]:
    """Return baseline metrics for each task in a stage, applying the overrides to the last task only."""
    return [baseline] * (task_count - 1) + [{**baseline, **overrides}]


INCREASING_DURATION_METRICS = [
    {"duration": 10_000 + 100 * i, "shuffle_read_bytes": 100} for i in range(32)
]

# Each case is one stage: (task metrics, expected finding codes in order).
CASES = {
    "balanced": (INCREASING_DURATION_METRICS, []),
    "skew with spill": (
        [
            *INCREASING_DURATION_METRICS[:31],
            {"duration": 90_000, "shuffle_read_bytes": 5000, "spill_memory_bytes": 900},
        ],
        ["DATA_SKEW", "SPILL_PRESSURE"],
    ),
    "mild skew": (
        make_metrics_with_outlier(
            32, {"shuffle_read_bytes": 100}, duration=2500, shuffle_read_bytes=500
        ),
        [],
    ),
    "skew in records only": (
        make_metrics_with_outlier(
            32,
            {"shuffle_read_bytes": 1000, "shuffle_read_records": 100},
            duration=8000,
            shuffle_read_records=5000,
        ),
        ["DATA_SKEW"],
    ),
    "gc on the slowest task": (
        make_metrics_with_outlier(
            32, {"jvm_gc_time_ms": 10}, duration=9000, jvm_gc_time_ms=3000
        ),
        ["GC_PRESSURE"],
    ),
    "gc on a fast task": (
        make_metrics_with_outlier(2, {}, duration=900, jvm_gc_time_ms=900),
        [],
    ),
    "gc on the higher of two slowest ids": (
        make_metrics_with_outlier(2, {}, jvm_gc_time_ms=900),
        [],
    ),
    "spill without shuffle": (
        make_metrics_with_outlier(
            32, {"input_bytes": 1_000_000, "spill_memory_bytes": 150_000}
        ),
        ["SPILL_PRESSURE"],
    ),
    "spill without anything read": (
        make_metrics_with_outlier(4, {"spill_disk_bytes": 500}),
        [],
    ),
    "a straggler without shuffle": (
        make_metrics_with_outlier(
            8, {"input_bytes": 1}, duration=9000, input_bytes=900
        ),
        [],
    ),
    "a single task": (
        [{"jvm_gc_time_ms": 900, "input_bytes": 1, "spill_disk_bytes": 5}],
        [],
    ),
    "two tasks cannot be uneven enough": (
        make_metrics_with_outlier(2, {"duration": 0}, shuffle_read_bytes=9),
        [],
    ),
    "a median of zero": (
        make_metrics_with_outlier(3, {"duration": 0}, shuffle_read_bytes=9),
        ["DATA_SKEW"],
    ),
    "the slowest task is not the largest": (
        [{"duration": 9000}, {}, {"shuffle_read_bytes": 9}],
        ["DATA_SKEW"],
    ),
    "exactly on every threshold": (
        [{"shuffle_read_bytes": 10}] * 4
        + [
            {
                "duration": 3000,
                "shuffle_read_bytes": 40,
                "jvm_gc_time_ms": 600,
                "spill_disk_bytes": 8,
            }
        ],
        ["DATA_SKEW", "GC_PRESSURE", "SPILL_PRESSURE"],
    ),
    "one bit below the threshold": (
        [{"shuffle_read_bytes": 1}] * 3
        + make_metrics_with_outlier(
            42, {"shuffle_read_bytes": 2}, duration=9000, shuffle_read_bytes=5
        ),
        [],
    ),
}


def get_findings_by_case(spark, thresholds: Thresholds) -> dict[str, list[dict]]:
    rows = [
        task(i, log_id=name, **metrics)
        for name, (tasks, _) in CASES.items()
        for i, metrics in enumerate(tasks)
    ]
    stats_df = stage_stats(create_local_dataframe(spark, rows, SCHEMAS["task_records"]))
    finding_rows = collect_rows(
        with_evidence(diagnose(stats_df, thresholds), thresholds).orderBy(
            "finding_order"
        )
    )
    return {
        name: [finding for finding in finding_rows if finding["log_id"] == name]
        for name in CASES
    }


@pytest.fixture(scope="module")
def findings(spark):
    return get_findings_by_case(spark, DEFAULT_THRESHOLDS)


@pytest.mark.parametrize("case", CASES)
def test_returns_expected_codes_in_order(findings, case):
    assert [(row["finding_order"], row["code"]) for row in findings[case]] == list(
        enumerate(CASES[case][1], 1)
    )


def test_skew_evidence_is_rounded_sorted_and_includes_thresholds(findings):
    evidence = json.loads(findings["skew with spill"][0]["evidence"])
    assert list(evidence) == sorted(evidence)
    assert evidence == {
        "task_count": 32,
        "median_task_ms": 11_550,
        "p95_task_ms": 12_945,
        "max_task_ms": 90_000,
        "max_to_median": 7.79,
        "largest_partition_shuffle_share": 0.617,
        "shuffle_vs_uniform": 19.75,
        "largest_partition_shuffle_record_share": 0,
        "records_vs_uniform": 0,
        "spill_share_of_input_plus_shuffle": 0.111,
        "threshold_max_to_median": 3,
        "threshold_shuffle_vs_uniform": 2.5,
        "threshold_records_vs_uniform": 2.5,
    }


def test_gc_and_spill_pressure_evidence(findings):
    gc_evidence = json.loads(findings["gc on the slowest task"][0]["evidence"])
    assert (
        gc_evidence["slowest_task_gc_share_of_run_time"],
        gc_evidence["stage_gc_share_of_run_time"],
    ) == (0.333, 0.083)
    assert (
        json.loads(findings["spill without shuffle"][0]["evidence"])[
            "spill_share_of_input_plus_shuffle"
        ]
        == 0.15
    )


def test_evidence_serializes_null_and_infinity_as_valid_json(findings):
    evidence = json.loads(
        findings["a median of zero"][0]["evidence"], parse_constant=pytest.fail
    )
    assert (evidence["p95_task_ms"], evidence["max_to_median"]) == (None, "Infinity")


def test_explanation_mentions_only_triggered_signals(findings):
    with_spill = findings["skew with spill"][0]["explanation"]
    records_only = findings["skew in records only"][0]["explanation"]
    assert "shuffle bytes" in with_spill and "memory pressure" in with_spill
    assert "shuffle records" in records_only and "shuffle bytes" not in records_only
    assert "memory" not in records_only


def test_lower_thresholds_yield_superset_of_findings(spark, findings):
    lower_thresholds = Thresholds(
        max_to_median_ratio=2, shuffle_vs_uniform_ratio=2, spill_share_threshold=0
    )
    low_threshold_findings = get_findings_by_case(spark, lower_thresholds)
    assert [row["code"] for row in low_threshold_findings["mild skew"]] == ["DATA_SKEW"]
    assert low_threshold_findings["balanced"] == []
    for case in CASES:
        assert {row["code"] for row in findings[case]} <= {
            row["code"] for row in low_threshold_findings[case]
        }


def test_rejects_nan_threshold():
    with pytest.raises(ValueError, match="gc_share_threshold"):
        Thresholds(gc_share_threshold=math.nan)


def test_rejects_task_table_with_missing_metric_column(spark, small_sample, tmp_path):
    tasks_df = spark.read.parquet(f"{small_sample}/task_records.parquet")
    tasks_df.drop("jvm_gc_time_ms").write.parquet(
        str(tmp_path / "task_records.parquet")
    )
    with pytest.raises(MissingColumnsError, match="jvm_gc_time_ms"):
        jobs.diagnose_stages(spark, str(tmp_path))


def test_stage_stats_accepts_fractional_durations_and_missing_host_column(spark):
    tasks_df = create_local_dataframe(
        spark, [task(1, 1), task(2, 2), task(3, 9)], SCHEMAS["task_records"]
    ).drop("host_name")
    stats_df = stage_stats(tasks_df.withColumn("duration_ms", tasks_df.duration_ms / 4))
    assert values(stats_df, "median_task_ms", "max_task_ms", "max_to_median") == [
        (0.5, 2.25, 4.5)
    ]


def test_p95_requires_at_least_twenty_tasks(spark, tables):
    data_dir = tables(
        task_records=[
            task(i, 100 * i, stage_id=count) for count in (19, 20) for i in range(count)
        ]
    )
    stats = values(
        jobs.stage_duration_stats(spark, data_dir),
        "task_count",
        "median_task_ms",
        "p95_task_ms",
    )
    assert stats == [(19, 900, None), (20, 950, pytest.approx(1805))]


def test_linear_fit_is_numerically_stable_with_large_offsets(spark, tables):
    points = [(1, 2), (2, 9), (4, 5), (8, 17), (9, 11)]
    tasks = [
        task(i, offset + duration, stage_id=stage_id, shuffle_read_bytes=offset + size)
        for stage_id, offset in enumerate([0, 2**60])
        for i, (size, duration) in enumerate(points)
    ]
    baseline_fit, shifted_fit = values(
        jobs.duration_data_fit(spark, tables(task_records=tasks)),
        "ms_per_unit",
        "correlation",
    )
    assert shifted_fit == pytest.approx(baseline_fit, rel=1e-12)


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_skew_evidence_table(spark, request, data):
    data_dir = request.getfixturevalue(data)
    evidence_df = jobs.data_skew_evidence(spark, data_dir)
    assert_same_rows(
        evidence_df.drop("explanation"),
        get_expected_rows(data_dir, "skew_evidence_numbers"),
    )
    for signals, spill_elevated, explanation in values(
        evidence_df, "signals", "spill_elevated", "explanation"
    ):
        assert signals in explanation
        assert ("memory pressure" in explanation) == spill_elevated


def test_written_report_matches_outline_and_includes_details(spark, sample, output):
    outline = values(
        jobs.stage_report(spark, sample, output), "log_id", "line_number", "report_line"
    )
    report_lines = read_text_output(f"{output}/report").split("\n")[:-1]
    assert [line for line in report_lines if not line.startswith(("    ", "== "))] == [
        line for _, _, line in outline
    ]
    for i, line in enumerate(report_lines):
        if "[rank" in line:
            assert report_lines[i + 1].startswith("    ") and json.loads(
                report_lines[i + 2]
            )


def test_exports_one_record_per_stage_with_all_metrics(
    spark, tables, output, as_if_huge
):
    tasks = [task(task_id) for task_id in range(30)] + [
        task(task_id, stage_id=1) for task_id in (11, 12)
    ]
    jobs.stage_task_lists(
        spark, tables(task_records=tasks, stage_records=[stage(2)]), output
    )
    stages_df = spark.read.parquet(f"{output}/stages")
    assert values(stages_df, "stage_id", "task_count") == [(0, 30), (1, 2), (2, 0)]
    [(nested_tasks,)] = values(stages_df.filter("stage_id = 1"), "tasks")
    assert [
        (row["task_id"], row["spill_disk_bytes"], len(row)) for row in nested_tasks
    ] == [(11, 0, 11), (12, 0, 11)]
