"""Tests that compare the join key jobs with hand-computed results."""

import pytest

from stagescope import jobs
from tests.support import values, write_tables

# Keys 0 and 7 each account for exactly 1/32 of the 64 fact rows with a non-null key. Only 0 and 100 match the dimension.
FACT_ROWS = [
    (-1, 0),
    (16, 0),
    (1, 7),
    (17, 7),
    (2, None),
    *((key, key) for key in range(100, 160)),
]
DIM_ROWS = [(0, 1), (0, 1), (100, None), (999, 9), (None, 5)]
BUCKETS = {(0, 0): 1, (0, 15): 1, (7, 1): 2}

EXPECTED_RESULTS = {
    "join_key_profile": [
        (0, 1, 2, 2 / 64, 2 / 64, 2, 4, True),
        (7, 2, 2, 2 / 64, 4 / 64, 0, 0, True),
        (100, 3, 1, 1 / 64, 5 / 64, 1, 1, False),
        *(
            (key, key - 97, 1, 1 / 64, (key - 95) / 64, 0, 0, False)
            for key in range(101, 160)
        ),
    ],
    "join_size_forecast": [(65, 5, 1, 61, 1, 1, 5, 4)],
    "salted_dimension": [
        *((0, 1, i // 2) for i in range(32)),
        (100, None, 0),
        (999, 9, 0),
        (None, 5, 0),
    ],
    "salt_bucket_balance": [
        (key, salt, BUCKETS.get((key, salt), 0), 8.0 * BUCKETS.get((key, salt), 0))
        for key in (0, 7)
        for salt in range(16)
    ],
    "auto_salted_outer_join": [
        *[(-1, 0, None, 1, True, True)] * 2,
        (1, 7, None, None, False, True),
        (2, None, None, None, False, False),
        *[(16, 0, None, 1, True, True)] * 2,
        (17, 7, None, None, False, True),
        *((key, key, None, None, key == 100, False) for key in range(100, 160)),
    ],
}


@pytest.fixture(scope="module")
def join_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("join"),
        join_facts=[
            {"fact_id": fact_id, "join_key": key} for fact_id, key in FACT_ROWS
        ],
        join_dims=[{"join_key": key, "dim_value": value} for key, value in DIM_ROWS],
    )


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, join_tables, job):
    assert values(getattr(jobs, job)(spark, join_tables)) == EXPECTED_RESULTS[job]
