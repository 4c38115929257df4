"""Mix data sources according to target weights that change over the course of training.

A source's *schedule* gives its weight at evenly spaced times from the start of training (0) to the end (1),
with linear interpolation. Its integral is the source's overall weight, which determines its target word count.
The integral up to a given time determines how many of those words should be sampled by then. Inverting it
gives each document a scheduled time, its *position*, and sorting by position gives the training order.

Edge cases: a null or blank text has size 0 and is never sampled. A null source is treated as a regular source.
Documents are never truncated. Duplicate rows and rows without a ``doc_id`` each count as a separate
document. Ties are broken by content hash, so results are deterministic. Empty input produces empty output.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagescope.llm.rows import content_hash, fetch_rows_by_key, with_prefix_sums
from stagescope.llm.text import word_count
from stagescope.operators.hot_groups import skew_safe_join, unique_column_name
from stagescope.sources.tables import create_local_dataframe
from stagescope.sources.workspace import checkpoint, materialize_to_parquet

Schedule = Sequence[float]
Scheduler = Callable[[DataFrame], DataFrame]

_IDENTITY_COLUMNS = ("doc_id", "source", "text")


@dataclass(frozen=True)
class Curriculum:
    """Mixing configuration. ``schedules`` adds a ``schedule`` column to a DataFrame with one row per ``source``.

    A budget of ``volume`` times the corpus word count is allocated to sources by overall weight. Each source is
    capped at ``max_epochs`` times its own word count, and any excess is redistributed to the others by weight.
    """

    schedules: Scheduler
    volume: float = 1.0
    max_epochs: int = 2

    def __post_init__(self):
        if self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "volume can't be negative, and max_epochs must be at least 1"
            )


def named_schedules(
    schedules: Mapping[str | None, Schedule], default: Schedule = (0.0,)
) -> Scheduler:
    """Return a scheduler that looks up schedules by source name. A single-value schedule is a constant weight."""
    schedule_rows = [
        {"source": source, "schedule": _schedule_knots(schedule)}
        for source, schedule in schedules.items()
    ]
    default_knots = _schedule_knots(default)

    def assign_schedules(sources_df: DataFrame) -> DataFrame:
        schedules_df = create_local_dataframe(
            sources_df.sparkSession,
            schedule_rows,
            "source string, schedule array<double>",
        )
        lookup_df = schedules_df.select(
            content_hash("source").alias("source_key"), "schedule"
        )
        joined_df = skew_safe_join(sources_df, lookup_df, ["source_key"], "left")
        return joined_df.withColumn(
            "schedule", F.coalesce("schedule", F.lit(default_knots))
        )

    return assign_schedules


def round_robin_schedules(schedules: Sequence[Schedule]) -> Scheduler:
    """Return a scheduler that assigns schedules round-robin to sources sorted by code point, nulls last."""
    knots = [_schedule_knots(schedule) for schedule in schedules]

    def assign_schedules(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_prefix_sums(
            sources_df, [F.asc_nulls_last("source")], {"place": F.lit(1)}
        )
        return ranked_df.withColumn(
            "schedule", F.lit(knots)[(F.col("place") % len(knots)).cast("int")]
        ).drop("place")

    return assign_schedules


def plan_mix(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Build a sampling plan with one row per input row. Requires ``doc_id``, ``source`` and ``text`` columns.

    ``row_key``, ``doc_id`` and ``source`` identify the document, and ``size`` is its word count. ``source_size``
    and ``target`` are its source's available and target word counts. ``positions`` lists the times at which it is
    sampled, and ``taken`` is the resulting word count. Each source is within half a document of its target.

    Each epoch iterates over a source's documents in pseudo-random order. A copy is sampled if the source's
    cumulative target reaches the copy's midpoint, and its position is the time at which that happens.
    """
    sizes_df = materialize_to_parquet(
        documents.select(
            content_hash(*_IDENTITY_COLUMNS).alias("row_key"),
            content_hash("source").alias("source_key"),
            "doc_id",
            "source",
            word_count("text").alias("size"),
        )
    )
    # Use one global, range-partitioned prefix sum so that a large source is spread across many tasks.
    offsets_df = checkpoint(
        with_prefix_sums(sizes_df, ["source_key", "row_key"], {"ahead": F.col("size")})
    )
    sources_df = checkpoint(
        offsets_df.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size"), F.min("ahead").alias("front")
        )
    )
    targets_df = _with_targets(curriculum.schedules(sources_df), curriculum)

    midpoint = F.col("ahead") - F.col("front") + F.col("size") / 2
    epoch_midpoints = F.array(
        *[
            midpoint + epoch * F.col("source_size")
            for epoch in range(curriculum.max_epochs)
        ]
    )
    sampled_midpoints = F.filter(
        epoch_midpoints, lambda offset: (F.col("size") > 0) & (offset < F.col("target"))
    )
    return (
        skew_safe_join(offsets_df, targets_df, ["source_key"])
        .withColumn(
            "positions",
            F.transform(
                sampled_midpoints,
                lambda offset: _schedule_inverse_cdf(offset / F.col("target")),
            ),
        )
        .withColumn("taken", F.col("size") * F.size("positions"))
        .select(
            "row_key",
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "taken",
            "positions",
        )
    )


def mix_documents(
    documents: DataFrame, curriculum: Curriculum, position_column: str | None = None
) -> DataFrame:
    """Return the documents in training order, one row per sampled copy, with all columns preserved.

    The output is globally sorted by position, which is included as ``position_column`` if that is set.
    Rows with the same id, source and text are treated as interchangeable.
    """
    plan_df = checkpoint(plan_mix(documents, curriculum).select("row_key", "positions"))
    key_column = unique_column_name("row_key", documents)
    sort_column = unique_column_name("due_at", documents)
    copies_df = plan_df.select(
        F.col("row_key").alias(key_column), F.explode("positions").alias(sort_column)
    )
    sampled_df = fetch_rows_by_key(
        documents.withColumn(key_column, content_hash(*_IDENTITY_COLUMNS)),
        copies_df,
        key_column,
        plan_df.select("row_key"),
    )
    sorted_df = sampled_df.orderBy(sort_column, key_column).drop(key_column)
    if position_column is None:
        return sorted_df.drop(sort_column)
    return sorted_df.drop(*{position_column} - {sort_column}).withColumnRenamed(
        sort_column, position_column
    )


def _schedule_knots(schedule: Schedule) -> list[float]:
    if not schedule or not all(0 <= weight < float("inf") for weight in schedule):
        raise ValueError(
            f"a schedule needs finite weights that aren't negative, not {schedule!r}"
        )
    return [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)


def _with_targets(sources_df: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add ``areas``, the integral of the schedule up to each knot, and ``target``.

    Targets are allocated by water-filling: every uncapped source contributes the same number of words per unit
    of weight. Sources with the highest size-to-weight ratio reach their cap last, so each source is evaluated as
    the cutoff between uncapped and capped sources. Every candidate gives a lower bound on the words per unit of
    weight and the correct one is exact, so the maximum is used.
    """
    areas_sql = """aggregate(
        sequence(1, size(schedule) - 1), array(0d),
        (areas, knot) -> array_append(areas, areas[knot - 1] + (schedule[knot - 1] + schedule[knot]) / 2))"""
    weighted_df = checkpoint(
        sources_df.withColumn("areas", F.expr(areas_sql)).withColumn(
            "weight", F.expr("array_max(areas) / (size(areas) - 1)")
        )
    )
    corpus_words, eligible_words = weighted_df.selectExpr(
        "sum(source_size)", "sum(if(weight > 0, source_size, 0))"
    ).first()
    candidates_df = with_prefix_sums(
        weighted_df.filter("weight > 0").selectExpr(
            "*", "source_size / weight as lasts"
        ),
        [F.desc("lasts"), "source_key"],
        {"size_ahead": F.col("source_size"), "weight_ahead": F.col("weight")},
    )
    capped_words = curriculum.max_epochs * (
        (eligible_words or 0) - F.col("size_ahead") - F.col("source_size")
    )
    lower_bound = (curriculum.volume * (corpus_words or 0) - capped_words) / (
        F.col("weight_ahead") + F.col("weight")
    )
    words_per_weight = candidates_df.agg(F.max(lower_bound)).first()[0] or 0.0
    target = F.least(
        words_per_weight * F.col("weight"),
        curriculum.max_epochs * F.col("source_size").cast("double"),
    )
    return weighted_df.select(
        "source_key",
        "source_size",
        "front",
        "schedule",
        "areas",
        target.alias("target"),
    )


def _schedule_inverse_cdf(fraction: Column) -> Column:
    """Return the time at which a source reaches ``fraction`` of its target, solving a quadratic between knots."""
    schedule = F.col("schedule")
    areas = F.col("areas")
    target_area = fraction * F.array_max(areas)
    knot = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remaining_area = target_area - areas[knot]
    weight = schedule[knot]
    slope = schedule[knot + 1] - schedule[knot]
    knot_offset = (
        2
        * remaining_area
        / (
            weight
            + F.sqrt(
                F.greatest(weight * weight + 2 * slope * remaining_area, F.lit(0.0))
            )
        )
    )
    return (knot + knot_offset) / (F.size(schedule) - 1)
