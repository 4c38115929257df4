import pytest

from stagescope.llm.quality import QualityRules, assess_quality, filter_by_quality
from stagescope.llm.queries import quality_verdicts
from tests.llm.support import (
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_expected_rows, values


def test_sample_matches_reference_sql_without_python_udfs(spark, sample):
    verdicts_df = quality_verdicts(spark, sample)
    assert_same_rows(verdicts_df, get_expected_rows(sample, "quality_verdicts"))
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_edge_case_rows_match_reference_sql(spark, tmp_path, as_if_huge):
    rows = [*make_edge_case_documents(), make_document(1, "again " * 50_000)]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        quality_verdicts(spark, str(tmp_path)),
        get_expected_rows(str(tmp_path), "quality_verdicts"),
    )


def test_quality_metrics_and_thresholds(spark):
    repeated_text = generate_text(1, 25)
    texts = [
        "a b c d a b c",
        "x x x x",
        "é\u00a0#1 <b>\n\nsame\n \nsame\nsame \n ",
        generate_text(2, 49),
        generate_text(2, 50),
        f"{repeated_text} {generate_text(3, 50)} {repeated_text}",
        f"{repeated_text} {generate_text(3, 49)} {repeated_text}",
    ]
    assessed_df = assess_quality(
        documents(spark, [make_document(*row) for row in enumerate(texts)])
    )
    actual = values(
        assessed_df,
        "doc_id",
        "n_words",
        "n_repeat_words",
        "n_dup_lines",
        "n_symbols",
        "kept",
        "word_chars",
    )
    assert actual[:3] == [
        (0, 7, 6, 0, 0, False, 7),
        (1, 4, 4, 0, 0, False, 4),
        (2, 5, 0, 1, 3, False, 19),
    ]
    assert [
        (n_words, n_repeat_words, kept)
        for _, n_words, n_repeat_words, _, _, kept, _ in actual[3:]
    ] == [
        (49, 0, False),
        (50, 0, True),
        (100, 50, True),
        (99, 50, False),
    ]


def test_removes_boilerplate_only_when_repeated_across_distinct_documents_of_a_host(
    spark,
):
    footer = generate_text(99, 60)
    bodies = [generate_text(seed, 60) for seed in range(30)]
    rows = [
        *(
            make_document(doc_id, f"Page {doc_id} of 9!\n{bodies[doc_id]}\n\n{footer}")
            for doc_id in range(5)
        ),
        make_document(5, f"page 77  OF 100\n{generate_text(5, 10)}\n{footer.upper()}."),
        *(
            make_document(doc_id, f"{bodies[doc_id]}\n{footer}", source=None)
            for doc_id in range(10, 15)
        ),
        *(make_document(doc_id, bodies[20]) for doc_id in range(20, 30)),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_by_quality(
        input_df, rules=QualityRules(max_removed_percent=60)
    )
    assert filtered_df.columns == input_df.columns
    cleaned_rows = [make_document(doc_id, f"{bodies[doc_id]}\n") for doc_id in range(5)]
    assert (
        values(filtered_df, "doc_id", "text", "lang", "source", "n_chars")
        == cleaned_rows + rows[6:]
    )


def test_drops_document_when_cleaning_violates_min_words_or_max_removed_percent(spark):
    word_counts = [(50, 5), (49, 5), (60, 60), (59, 60)]
    texts = [
        f"{generate_text(seed, body_words)}\n{generate_text(99, footer_words)}"
        for seed, (body_words, footer_words) in enumerate(word_counts)
    ]
    input_df = documents(spark, [make_document(*row) for row in enumerate(texts)])
    assessed_df = assess_quality(input_df, rules=QualityRules(max_line_documents=1))
    assert values(assessed_df, "doc_id", "base_failed", "kept") == [
        (doc_id, False, doc_id % 2 == 0) for doc_id in range(4)
    ]


def test_keeps_line_within_max_line_percent_of_large_host(spark):
    rows = [
        make_document(
            doc_id, f"{generate_text(doc_id, 5)}\n{'rare' if doc_id < 10 else 'common'}"
        )
        for doc_id in range(100)
    ]
    assessed_df = assess_quality(
        documents(spark, rows), rules=QualityRules(max_line_percent=10)
    )
    assert values(assessed_df, "doc_id", "n_removed_lines") == [
        (doc_id, int(doc_id >= 10)) for doc_id in range(100)
    ]


def test_max_line_documents_is_independent_of_host_size(spark, tmp_path):
    line_in_six_docs = generate_text(5000, 70)
    line_in_five_docs = generate_text(5001, 70)
    rows = [
        *(
            make_document(doc_id, f"{generate_text(doc_id, 60)}\n{line_in_six_docs}")
            for doc_id in range(6)
        ),
        *(
            make_document(doc_id, f"{generate_text(doc_id, 60)}\n{line_in_five_docs}")
            for doc_id in range(6, 11)
        ),
        *(
            make_document(doc_id, generate_text(doc_id, 60))
            for doc_id in range(11, 1500)
        ),
    ]
    input_df = documents(spark, rows)
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    verdicts_df = quality_verdicts(spark, str(tmp_path))
    actual = values(
        verdicts_df.filter("n_removed_lines > 0"), "doc_id", "n_removed_words", "kept"
    )
    assert actual == [(doc_id, 70, False) for doc_id in range(6)]
    assert_same_rows(verdicts_df, get_expected_rows(str(tmp_path), "quality_verdicts"))
    assert values(filter_by_quality(input_df), "doc_id") == [
        (doc_id,) for doc_id in range(6, 1500)
    ]


def test_cleans_skewed_lines_and_duplicate_documents_per_host_without_broadcast(
    spark, as_if_huge
):
    bodies = [generate_text(min(doc_id, 40), 5) for doc_id in range(100)]
    rows = [
        make_document(doc_id, f"Menu\n{body}\n\nmenu!")
        for doc_id, body in enumerate(bodies)
    ]
    null_source_text = f"Menu\n{bodies[-1]}\n\nmenu!"
    assessed_df = assess_quality(
        documents(spark, [*rows, make_document(100, null_source_text, source=None)])
    )
    cleaned_rows = [(doc_id, f"{body}\n", 2) for doc_id, body in enumerate(bodies)]
    assert values(assessed_df, "doc_id", "clean_text", "n_removed_lines") == [
        *cleaned_rows,
        (100, null_source_text, 0),
    ]


def test_max_line_percent_accepts_zero_and_rejects_negative():
    assert QualityRules(max_line_percent=0) == QualityRules()
    with pytest.raises(ValueError, match="max_line_percent"):
        QualityRules(max_line_percent=-1)
