"""Check corpus jobs that can be expressed in SQL against their reference queries."""

import pytest

from stagescope.llm import queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import assert_same_rows, get_expected_rows


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    docs_with_footers = [
        make_document(
            n,
            f"{generate_text(n, 45 + n)}\nPage {n}, of 12\n\nPAGE 7 of 12",
            source=None,
        )
        for n in range(12)
    ]
    documents(spark, [*make_edge_case_documents(), *docs_with_footers]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    pages = [
        (page_id, None, html)
        for index, html in enumerate(EDGE_CASE_TEXTS)
        for page_id in (None, index, index, -index)
    ]
    table(spark, "page_id long, url string, html string", pages).write.parquet(
        f"{data_dir}/pages.parquet"
    )
    vectors = [(25 * n, [n % 3 / 2, -0.3]) for n in range(-2, 12)]
    invalid_vectors = [
        (None, [1.0, 1.0]),
        (500, None),
        (550, [None, 1.0]),
        (600, [float("nan"), 1.0]),
    ]
    embeddings_df = table(
        spark,
        "vec_id long, embedding array<float>",
        [*vectors, *vectors[:3], *invalid_vectors],
    )
    embeddings_df.write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["sample", "odd_tables"])
@pytest.mark.parametrize(
    "job",
    [queries.archived_pages, queries.nearest_embeddings, queries.quality_verdicts],
)
def test_job_matches_reference_sql(request, spark, job, data):
    data_dir = request.getfixturevalue(data)
    expected = get_expected_rows(data_dir, job.__name__)
    assert expected
    assert_same_rows(job(spark, data_dir), expected)
