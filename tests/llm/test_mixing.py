import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from stagescope.llm.mixing import Curriculum, mix_documents, named_schedules, plan_mix
from stagescope.llm.queries import CURRICULUM, source_mix
from stagescope.session import scoped_settings
from tests.llm.support import (
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_targets_are_met(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in rows
        )
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )


def test_sample_mix_meets_source_targets(spark, sample):
    docs_by_id = {row["doc_id"]: row for row in read_sample_rows(sample)}
    plan = collect_rows(source_mix(spark, sample))
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"]))
        for doc_id, row in docs_by_id.items()
    }
    assert sorted((row["doc_id"], row["size"]) for row in plan) == sorted(
        word_counts.items()
    )
    assert_targets_are_met(
        [{**row, "source": docs_by_id[row["doc_id"]]["source"]} for row in plan]
    )


def test_mix_of_edge_cases_and_skewed_source_is_independent_of_partitioning(
    spark, as_if_huge
):
    sources = ["hot", "Z", "hot", "é", "hot", "Ａ", "hot", "🙂", None, ""]
    rows = [
        make_document(
            doc_id, generate_text(doc_id, 50 + 9 * doc_id), source=sources[doc_id % 10]
        )
        for doc_id in range(200)
    ]
    input_df = with_conflicting_columns(
        documents(
            spark,
            [
                *rows,
                *make_edge_case_documents(),
                make_document(300, "", source="silent"),
            ],
        )
    )
    plan = collect_rows(plan_mix(input_df, CURRICULUM))
    assert len(plan) == input_df.count()
    assert_targets_are_met(plan)

    with scoped_settings(spark, NO_COALESCE_CONF):
        mixed = collect_rows(
            mix_documents(input_df.repartition(5), CURRICULUM, "position")
        )
    assert list(mixed[0]) == [*input_df.columns, "position"] and {
        row["due_at"] for row in mixed
    } == {"mine"}
    assert [row["position"] for row in mixed] == sorted(
        row["position"] for row in mixed
    )
    planned = Counter(
        (row["doc_id"], position) for row in plan for position in row["positions"]
    )
    assert Counter((row["doc_id"], row["position"]) for row in mixed) == planned


def test_mix_follows_schedules_in_each_training_quarter(spark):
    schedules = {"early": (2, 0), "late": (0, 0, 4), None: (1,)}
    sources = [*schedules, "unlisted"]
    rows = [
        make_document(doc_id, f"word {doc_id}", source=source)
        for source in sources
        for doc_id in range(160)
    ]
    mixed = collect_rows(
        mix_documents(
            documents(spark, rows),
            Curriculum(named_schedules(schedules), volume=0.75),
            "at",
        )
    )
    quarter_counts = Counter((row["source"], int(4 * row["at"])) for row in mixed)
    assert {
        source: [quarter_counts[source, quarter] for quarter in range(4)]
        for source in sources
    } == {
        "early": [70, 50, 30, 10],
        "late": [0, 0, 40, 120],
        None: [40, 40, 40, 40],
        "unlisted": [0, 0, 0, 0],
    }


@pytest.mark.parametrize("schedule", [(), (1, -1), (float("nan"),)])
def test_rejects_invalid_schedule(schedule):
    with pytest.raises(ValueError, match="schedule"):
        named_schedules({"site": schedule})
