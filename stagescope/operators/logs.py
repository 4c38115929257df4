"""Decode raw event log lines and derive task and stage tables from them."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagescope.model import LINE_KEY, LOG_KEY, LOG_ORDER, STAGE_ATTEMPT_KEY
from stagescope.operators import integrity
from stagescope.operators.attempts import (
    select_preferred_attempts,
    latest_attempts,
    build_stage_attempts,
    get_successful_attempts,
)
from stagescope.operators.events import (
    STAGE_FIELDS,
    STAGE_IDS,
    TASK_FIELDS,
    bad_line_text,
    decode_lines,
)
from stagescope.operators.hot_groups import fits_broadcast, skew_safe_join
from stagescope.operators.stage_stats import stage_stats
from stagescope.sources.archive import Archive, find_rejected_logs
from stagescope.sources.tables import require_columns
from stagescope.sources.workspace import checkpoint, materialize_to_parquet

EVENT_COLUMNS = [
    *LOG_KEY,
    *LOG_ORDER,
    "event_kind",
    *STAGE_IDS,
    *STAGE_FIELDS,
    *TASK_FIELDS,
]

# Additional columns to materialize with the stage and task fields, keyed by output name.
ExtraColumns = Mapping[str, Column] | None


def decode_events(
    raw_lines: DataFrame, extra_columns: ExtraColumns = None, cluster: bool = False
) -> DataFrame:
    """Decode raw log lines and select the columns to materialize."""
    require_columns(raw_lines, [*LINE_KEY, "line_text"], "log line")
    extra_exprs = [
        expr.alias(name)
        for name, expr in {"bad_text": bad_line_text(), **(extra_columns or {})}.items()
    ]
    return decode_lines(raw_lines, cluster=cluster).select(
        *EVENT_COLUMNS, "line_state", *extra_exprs
    )


def decode_archive(
    archive: Archive, extra_columns: ExtraColumns = None
) -> tuple[DataFrame, DataFrame]:
    """Return an archive's materialized events and its unreadable files."""
    columns = {
        **(extra_columns or {}),
        "read_bytes": F.col("read_bytes"),
        "read_error": F.col("read_error"),
    }
    return archive.read(lambda lines: decode_events(lines, columns))


class DecodedLogs:
    """Event logs that have been decoded and materialized, so the JSON is parsed only once.

    Corrupt logs and logs ``rejected`` before decoding are excluded from the analysis. The filter is
    applied late, to tasks or stages, because they have far fewer rows than the log lines.
    """

    def __init__(self, lines: DataFrame, rejected: DataFrame | None = None):
        self.lines = lines
        self.rejected = rejected

    @classmethod
    def from_lines(
        cls,
        raw_lines: DataFrame,
        extra_columns: ExtraColumns = None,
        cluster: bool = False,
    ) -> "DecodedLogs":
        return cls(
            materialize_to_parquet(decode_events(raw_lines, extra_columns, cluster))
        )

    @classmethod
    def from_archive(
        cls, archive: Archive, extra_columns: ExtraColumns = None
    ) -> "DecodedLogs":
        lines, unreadable_files = decode_archive(archive, extra_columns)
        return cls(
            lines, checkpoint(find_rejected_logs(archive.files, unreadable_files))
        )

    def ids(self) -> DataFrame:
        return self.lines.select(*LOG_KEY).distinct()

    @cached_property
    def damaged(self) -> DataFrame:
        """Logs that are truncated or corrupt."""
        return checkpoint(integrity.find_corrupt_logs(self.lines))

    def problems(self) -> DataFrame:
        """Return one row per damaged or rejected log, with ``reason`` and nullable ``line_number`` and ``detail``."""
        damaged = integrity.get_first_bad_lines(
            self.damaged, self.lines, self._few_have_problems
        )
        if self.rejected is None:
            return damaged
        return damaged.join(self.rejected, LOG_KEY, "left_anti").unionByName(
            self.rejected, allowMissingColumns=True
        )

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter out rows that belong to corrupt or rejected logs."""
        excluded_logs = self.damaged.filter("verdict = 'corrupt'").select(*LOG_KEY)
        if self.rejected is not None:
            excluded_logs = excluded_logs.union(self.rejected.select(*LOG_KEY))
        return skew_safe_join(
            df,
            excluded_logs,
            LOG_KEY,
            "left_anti",
            sized_by=self.lines,
            fits=self._few_have_problems,
        )

    def tasks(self) -> DataFrame:
        """Return the latest successful attempt of each task in each stage attempt."""
        return self.usable(self._tasks())

    def tasks_of(self, stages: DataFrame) -> DataFrame:
        """Return the tasks that belong to the given stage attempts."""
        attempt_keys = stages.select(*STAGE_ATTEMPT_KEY)
        return latest_attempts(
            skew_safe_join(
                get_successful_attempts(self.lines),
                attempt_keys,
                STAGE_ATTEMPT_KEY,
                "left_semi",
            )
        )

    def attempts(self) -> DataFrame:
        """Every stage attempt with its task count, total task time and shuffle bytes."""
        return self.usable(self._attempts(self._tasks()))

    def stages(self, tasks: DataFrame | None = None) -> DataFrame:
        """Return each stage's preferred attempt with its totals. Pass ``tasks()`` if already materialized."""
        return self.usable(
            select_preferred_attempts(
                self._attempts(self._tasks() if tasks is None else tasks)
            )
        )

    def stage_stats(self, stage_id: int | None = None) -> DataFrame:
        """Return full statistics and signals for each stage's preferred attempt, optionally for one stage id."""
        events = self.lines
        if stage_id is not None:
            events = events.filter(F.expr("coalesce(stage_id, -1)") == stage_id)
        # Aggregate all attempts before selecting the preferred one to avoid a task-level join.
        return self.usable(select_preferred_attempts(_attempt_stats(events)))

    def attempt_stats(self) -> DataFrame:
        """Return full statistics and signals for every stage attempt."""
        return self.usable(_attempt_stats(self.lines))

    @cached_property
    def _few_have_problems(self) -> bool:
        if self.rejected is None:
            return fits_broadcast(self.damaged)
        return fits_broadcast(
            self.damaged.unionByName(
                self.rejected.select(*LOG_KEY), allowMissingColumns=True
            )
        )

    def _tasks(self) -> DataFrame:
        return latest_attempts(get_successful_attempts(self.lines))

    def _attempts(self, tasks: DataFrame) -> DataFrame:
        sum_columns = {
            "total_duration_ms": "duration_ms",
            "shuffle_read_bytes": "shuffle_read_bytes",
        }
        totals = tasks.groupBy(*STAGE_ATTEMPT_KEY).agg(
            F.expr("count(*) as task_count"),
            *[F.try_sum(metric).alias(name) for name, metric in sum_columns.items()],
        )
        zero_if_no_tasks = {
            name: F.expr(f"if(task_count = 0, 0, {name})") for name in sum_columns
        }
        return build_stage_attempts(self.lines, totals).withColumns(zero_if_no_tasks)


def _attempt_stats(events: DataFrame) -> DataFrame:
    stats = stage_stats(
        get_successful_attempts(events),
        keys=STAGE_ATTEMPT_KEY,
        deduplicate=latest_attempts,
    )
    return build_stage_attempts(events, stats)
