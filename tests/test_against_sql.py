"""Check that each job matches its reference SQL, where available, and handles empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stagescope import jobs
from stagescope.plain_sql import has_sql
from stagescope.sources.tables import SCHEMAS
from tests.support import (
    LOW_LIMITS_CONF,
    assert_same_rows,
    get_expected_rows,
    collect_rows,
    write_tables,
)

CONF_BY_DATASET = {
    "sample": {},
    "awkward": {**LOW_LIMITS_CONF, "spark.sql.session.timeZone": "Pacific/Chatham"},
    "empty": {},
}
CASES = [
    (name, dataset)
    for dataset in CONF_BY_DATASET
    for name in jobs.__all__
    if has_sql(name) or dataset == "empty"
]

EMPTY_INPUT_ROW_COUNTS = {
    "approx_join_size": 1,
    "compare_join_mitigations": 3,
    "profile_join_mitigations": 3,
}


@pytest.fixture(scope="module")
def data_dirs(sample, awkward, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )
    return {"sample": sample, "awkward": awkward, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected cases concurrently, each in its own session, since one small job leaves most cores idle."""

    def run_job(name, data):
        session = spark.newSession()
        for setting in CONF_BY_DATASET[data].items():
            session.conf.set(*setting)
        return collect_rows(getattr(jobs, name)(session, data_dirs[data]))

    batch_pool = ThreadPoolExecutor(3)
    streaming_pool = ThreadPoolExecutor(1)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    yield {
        (case["name"], case["data"]): (
            streaming_pool if case["name"].startswith("stream") else batch_pool
        ).submit(run_job, **case)
        for case in selected_cases
    }
    for pool in (batch_pool, streaming_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_returns_expected_rows(results, data_dirs, name, data):
    actual = results[name, data].result()
    if has_sql(name):
        assert_same_rows(actual, get_expected_rows(data_dirs[data], name))
        assert actual or data == "empty"
    else:
        assert len(actual) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
