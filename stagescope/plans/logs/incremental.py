"""Incrementally refresh the findings table as new log lines are loaded."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stagescope.functions.clock import week_start, utc_date
from stagescope.model import LINE_KEY, LOG_KEY, STAGE_KEY
from stagescope.operators.logs import DecodedLogs, decode_events
from stagescope.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from stagescope.plans.logs.analysis import build_explained_findings
from stagescope.sources.batch_tables import AppendTable, GroupTable
from stagescope.sources.tables import (
    read_table,
    create_local_dataframe,
    ensure_parallelism,
)
from stagescope.sources.workspace import checkpoint, resolve_output_dir


class FindingsStore:
    """Storage for the tables ``lines`` (decoded and deduplicated), ``findings`` and ``loads`` (completed loads).

    A load's findings are committed atomically in one batch before the load is marked as complete. If a
    load is interrupted, the next one finishes its remaining work.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        self.spark = spark
        self.thresholds = thresholds
        self.lines = AppendTable(spark, f"{base_dir}/lines")
        self.findings = GroupTable(spark, f"{base_dir}/findings", LOG_KEY)
        self.loads = AppendTable(spark, f"{base_dir}/loads")

    def finished_loads(self) -> set[str]:
        return (
            {load.name for load in self.loads.read().collect()}
            if self.loads.batches()
            else set()
        )

    def apply(self, raw_lines: DataFrame, load_name: str) -> None:
        """Append new lines and recompute the findings of the affected logs. This operation is idempotent."""
        batch_id = self.lines.next_batch()
        affected_logs = raw_lines.select(*LOG_KEY)
        if (first_pending_batch_id := self.findings.next_batch()) < batch_id:
            affected_logs = affected_logs.union(
                self.lines.read_from(first_pending_batch_id).select(*LOG_KEY)
            )
        affected_logs = checkpoint(affected_logs.distinct())

        new_lines = decode_events(ensure_parallelism(raw_lines)).distinct()
        if batch_id > 0:
            new_lines = new_lines.join(
                self.lines.read_groups(affected_logs), LINE_KEY, "left_anti"
            ).select(*new_lines.columns)
        self.lines.append(new_lines, batch_id)

        stage_stats = DecodedLogs(self.lines.read_groups(affected_logs)).stage_stats()
        self.findings.replace(
            affected_logs,
            build_explained_findings(stage_stats, self.thresholds),
            batch_id,
        )
        self.loads.append(
            create_local_dataframe(self.spark, [{"name": load_name}], "name string"),
            batch_id,
        )


def incremental_diagnosis_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Load ``log_lines`` in weekly batches by UTC arrival time and return the final findings.

    A rerun skips completed weeks unless they have since received new lines.
    """
    store = FindingsStore(
        spark,
        resolve_output_dir(spark, output_dir, "incremental_diagnosis_refresh"),
        thresholds,
    )
    lines = read_table(spark, data_dir, "log_lines")
    finished_loads = store.finished_loads()
    # Collects only one row per calendar week.
    for monday, line_count in sorted(
        lines.groupBy(week_start(utc_date("received_at"))).count().collect()
    ):
        if (load_name := f"week of {monday}, {line_count} lines") not in finished_loads:
            start, end = (
                f"timestamp '{day} 00:00:00Z'"
                for day in (monday, monday + timedelta(weeks=1))
            )
            store.apply(
                lines.filter(f"received_at >= {start} and received_at < {end}"),
                load_name,
            )
    if not store.findings.batches():
        store.apply(lines, "no lines")
    return store.findings.read().select(
        *STAGE_KEY,
        "code",
        "finding_order",
        "stage_attempt_id",
        "stage_status",
        "task_count",
        "max_to_median",
    )
