"""Tests for graph traversal on dependency chains too long to process with one pass per hop."""

import random
from itertools import pairwise

import pytest
from pyspark.errors import PythonException

from stagescope import jobs
from stagescope.operators.graphs import find_shortest_routes
from stagescope.session import MAX_GROUP_ROWS, scoped_settings
from tests.support import run, stage, task, values

CHAIN_LENGTH = 20_000
EDGE_SCHEMA = "log_id string, source long, node long, length long"
START_NODE_SCHEMA = "log_id string, node long, distance long, origin long"


def make_stage_chain(tables, tasks):
    """Build a chain of stages in which every 100th stage also depends directly on its grandparent."""
    parent_offsets = [(stage_id, 1) for stage_id in range(1, CHAIN_LENGTH)] + [
        (stage_id, 2) for stage_id in range(100, CHAIN_LENGTH, 100)
    ]
    links = [
        {"log_id": "app", "stage_id": stage_id, "parent_stage_id": stage_id - offset}
        for stage_id, offset in parent_offsets
    ]
    return tables(
        stage_records=map(stage, range(CHAIN_LENGTH + 1)),
        stage_links=links,
        task_records=tasks,
    )


def test_critical_path_of_long_chain(spark, tables):
    data_dir = make_stage_chain(
        tables, [task(0, 2, stage_id=stage_id) for stage_id in range(CHAIN_LENGTH)]
    )
    expected = [
        ("app", i, 2, i - 1 if i else None, 2 * i + 2, i + 1, True)
        for i in range(CHAIN_LENGTH)
    ]
    assert values(jobs.stage_critical_path(spark, data_dir)) == [
        *expected,
        ("app", CHAIN_LENGTH, 0, None, 0, 1, False),
    ]


def test_skewed_ancestors_are_counted_once_across_multiple_paths(spark, tables):
    skewed_ids = [0, 5, 8191, 8192, 16_500]
    tasks = [
        task(
            task_id,
            9000 if task_id == 0 else 1000,
            stage_id=stage_id,
            shuffle_read_bytes=int(task_id == 0),
        )
        for stage_id in skewed_ids
        for task_id in range(3)
    ]
    expected = []
    for stage_id in range(1, CHAIN_LENGTH):
        ancestors = [skewed_id for skewed_id in skewed_ids if skewed_id < stage_id]
        skip_edge_count = stage_id // 100 - (ancestors[-1] + 1) // 100
        expected.append(
            (
                "app",
                stage_id,
                len(ancestors),
                ancestors[-1],
                stage_id - ancestors[-1] - skip_edge_count,
                stage_id in skewed_ids,
            )
        )
    assert (
        values(jobs.skew_downstream_stages(spark, make_stage_chain(tables, tasks)))
        == expected
    )


def test_sparse_stage_ids_require_no_extra_passes(spark, tables):
    stage_ids = [i * 10**12 for i in range(-500, 500)]
    links = [
        {"log_id": "app", "stage_id": child, "parent_stage_id": parent}
        for parent, child in pairwise(stage_ids)
    ]
    data_dir = tables(
        stage_records=map(stage, stage_ids),
        stage_links=links,
        task_records=[task(0, 5, stage_id=stage_ids[-1])],
    )
    actual = values(
        jobs.stage_critical_path(spark, data_dir),
        "stage_id",
        "critical_parent_id",
        "path_stages",
    )
    assert actual == list(zip(stage_ids, [None, *stage_ids], range(1, 1001)))


def test_lineage_of_long_chain(spark, tables):
    runs = [
        run(i, parent_run_id=i - 1, wall_time_seconds=float(abs(i - 700) + 100))
        for i in range(CHAIN_LENGTH)
    ]
    expected = [
        (i, 0, i, 800 / (abs(i - 700) + 100), min(i, 700)) for i in range(CHAIN_LENGTH)
    ]
    assert values(jobs.run_lineage_gain(spark, tables(job_runs=runs))) == expected


def test_shortest_routes_match_reference_when_blocks_span_batches_and_origins_span_bitmaps(
    spark,
):
    rng = random.Random(5)
    log_ids = [f"app-{i}" for i in range(12)]
    edges = [
        (log_id, *sorted(rng.sample(range(60), 2)), rng.randint(-2, 2))
        for log_id in log_ids[1:]
        for _ in range(90)
    ]
    origins = [0, 63, 64, 8191, 8192, 20_000, -1]
    start_nodes = [
        (log_id, rng.randrange(60), rng.randint(0, 1), origin)
        for log_id in log_ids[:-1]
        for origin in origins
    ]

    routes = {}
    for log_id, node, distance, origin in start_nodes:
        routes.setdefault((log_id, node), set()).add((distance, origin))
    for log_id, source, node, length in sorted(edges):
        for distance, origin in routes.get((log_id, source), ()):
            routes.setdefault((log_id, node), set()).add((distance + length, origin))
    expected = [
        (*node_key, *min(node_routes), len({origin for _, origin in node_routes}))
        for node_key, node_routes in routes.items()
    ]

    with scoped_settings(
        spark,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "17", MAX_GROUP_ROWS: "25"},
    ):
        actual = find_shortest_routes(
            spark.createDataFrame(edges, EDGE_SCHEMA),
            spark.createDataFrame(start_nodes, START_NODE_SCHEMA),
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_route_distance_raises_on_int64_overflow(spark):
    edges_df = spark.createDataFrame([("app", 1, 2, 2**62)], EDGE_SCHEMA)
    with pytest.raises(PythonException, match="64 bits"):
        find_shortest_routes(
            edges_df, spark.createDataFrame([("app", 1, 2**62, 0)], START_NODE_SCHEMA)
        ).collect()
