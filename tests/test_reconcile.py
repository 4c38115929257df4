"""Tests for result reconciliation and run comparison reports."""

import csv
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from stagescope import jobs
from stagescope.errors import ResultMismatchError
from stagescope.model import JOIN_RESULT_COLUMNS
from stagescope.operators.reconcile import compare_tables
from tests.support import run_duckdb_query, run, values

ROWS = [(1, None), (1, None), (2, 5)]


def test_tables_are_compared_as_multisets_in_both_directions(spark):
    variants = {
        "baseline": ROWS,
        "reordered": ROWS[::-1],
        "lost a repeat": ROWS[1:],
        "gained a repeat": [*ROWS, (2, 5)],
        "same count and same distinct rows": [(1, None), (2, 5), (2, 5)],
        "zero for null": [(1, 0), *ROWS[1:]],
        "empty": [],
    }
    results = {
        name: spark.createDataFrame(rows, "a int, b int")
        for name, rows in variants.items()
    }
    actual = values(
        compare_tables(results, "baseline"),
        "result",
        "left_only",
        "right_only",
        "results_equal",
    )
    assert actual == [
        ("baseline", 0, 0, True),
        ("empty", 1, 0, False),
        ("gained a repeat", 0, 1, False),
        ("lost a repeat", 1, 0, False),
        ("reordered", 0, 0, True),
        ("same count and same distinct rows", 1, 1, False),
        ("zero for null", 1, 1, False),
    ]


def test_strict_verification_reports_run_id_and_mismatch_direction(spark, tables):
    results = [{"run_id": run_id, "fact_id": 1} for run_id in (1, 1, 2, 2, 3)]
    data_dir = tables(
        job_runs=[run(1), run(2, "aqe"), run(3, "salted")], run_results=results
    )
    with pytest.raises(
        ResultMismatchError, match="run_id 3 lacks rows of the baseline"
    ):
        jobs.verify_run_results(spark, data_dir, strict=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_fingerprints_match_if_and_only_if_results_match(spark, request, data):
    data_dir = request.getfixturevalue(data)
    row_counts = defaultdict(Counter)
    for row in run_duckdb_query(data_dir, "from run_results"):
        row_counts[row["run_id"]][
            tuple(row[column] for column in JOIN_RESULT_COLUMNS)
        ] += 1
    saved_run_ids = [
        row["run_id"]
        for row in run_duckdb_query(
            data_dir, "select run_id from job_runs where result_saved order by 1"
        )
    ]
    expected = [
        (
            run_id,
            row_counts[run_id].total(),
            next(
                other_id
                for other_id in saved_run_ids
                if row_counts[other_id] == row_counts[run_id]
            ),
        )
        for run_id in saved_run_ids
    ]
    assert (
        values(
            jobs.result_fingerprints(spark, data_dir),
            "run_id",
            "row_count",
            "same_as_run_id",
        )
        == expected
    )


def test_fingerprints_avoid_naive_checksum_collisions(spark, tables):
    results = [
        [(1, None, None, None)],
        [(None, 1, None, None)],
        [(1, 0, None, None)],
        [(1, 2, 0, 0), (3, 4, 0, 0)],
        [(1, 4, 0, 0), (3, 2, 0, 0)],
        [(1, 2, 0, 0)] * 2,
        [(3, 4, 0, 0)] * 2,
        [(None, None, None, None)],
        [],
    ]
    rows = [
        {"run_id": run_id, **dict(zip(JOIN_RESULT_COLUMNS, row))}
        for run_id, result in enumerate(results)
        for row in result
    ]
    fingerprints_df = jobs.result_fingerprints(
        spark, tables(job_runs=map(run, range(len(results))), run_results=rows)
    )
    assert len(set(values(fingerprints_df, "fingerprint"))) == len(results)


def test_run_comparison_writes_csv_with_header(spark, sample, output):
    comparison_df = jobs.run_comparison(spark, sample, output)
    part_files = Path(output, "comparison").glob("part-*")
    csv_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert list(csv_rows[0]) == comparison_df.columns
    assert sorted(
        (int(row["run_id"]), row["metric_name"], row["run_codes"]) for row in csv_rows
    ) == values(comparison_df, "run_id", "metric_name", "run_codes")
