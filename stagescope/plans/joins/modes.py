"""Run a skewed join in baseline, AQE or salted mode under controlled Spark settings."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.errors import ResultMismatchError
from stagescope.model import JOIN_RESULT_COLUMNS
from stagescope.operators.joins import (
    SALT_BUCKETS,
    estimate_join,
    hash_partition,
    merge_join,
    salted_join,
)
from stagescope.session import (
    get_rows_per_split,
    scoped_settings,
    get_shuffle_partitions,
)
from stagescope.sources.sinks import write_json, write_table
from stagescope.sources.tables import read_table, create_local_dataframe
from stagescope.sources.workload import HOT_KEY, SkewedWorkload
from stagescope.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

MODES = ("baseline", "aqe", "salted")


@dataclass(frozen=True)
class JoinTuning:
    """Skew mitigation parameters. ``partitions`` defaults to the session's shuffle partition count.

    AQE splits a partition that exceeds both ``skew_factor`` times the median partition size and
    ``skew_threshold_bytes``. Salting distributes each of ``hot_keys`` across ``buckets`` salt buckets.
    """

    hot_keys: tuple[int, ...] = (HOT_KEY,)
    buckets: int = SALT_BUCKETS
    skew_factor: float = 2.0
    skew_threshold_bytes: int = 1 << 20
    partitions: int | None = None


DEFAULT_TUNING = JoinTuning()


@dataclass(frozen=True)
class JoinRun:
    """A completed join run: its ``result`` read back from storage, its Spark settings and its wall time."""

    mode: str
    folder: str
    result: DataFrame
    settings: dict[str, str]
    wall_time_seconds: float

    def divided_partitions(self) -> int:
        """Count the shuffle partitions that AQE split across tasks, inferred from the output file names."""
        if self.mode != "aqe":
            return 0
        partition_id = hash_partition(
            "join_key", int(self.settings["spark.sql.shuffle.partitions"])
        )
        partition_files = self.result.select(
            partition_id.alias("partition_id"), "_metadata.file_name"
        ).distinct()
        task_count = F.count_distinct(
            F.regexp_extract("file_name", "^part-([0-9]+)", 1)
        )
        return (
            partition_files.groupBy("partition_id")
            .agg(task_count.alias("tasks"))
            .filter("tasks > 1")
            .count()
        )

    def write_notes(self) -> None:
        """Write the effective settings, wall time and split partition count next to the result."""
        metadata = {
            "run_mode": self.mode,
            "settings": self.settings,
            "wall_time_seconds": self.wall_time_seconds,
            "divided_partitions": self.divided_partitions(),
        }
        log.info(
            "%(run_mode)s join: %(wall_time_seconds).1f s, %(divided_partitions)d partitions divided",
            metadata,
        )
        schema = "run_mode string, settings map<string, string>, wall_time_seconds double, divided_partitions int"
        write_json(
            create_local_dataframe(self.result.sparkSession, [metadata], schema),
            f"{self.folder}/notes",
        )


def read_join_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    facts = read_table(spark, data_dir, "join_facts").select(
        "fact_id", "join_key", "fact_value"
    )
    return facts, read_table(spark, data_dir, "join_dims").select(
        "join_key", "dim_value"
    )


def get_mode_settings(
    spark: SparkSession, mode: str, tuning: JoinTuning
) -> dict[str, str]:
    """Return the Spark settings for ``mode``, with all other skew mitigations disabled."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose from {', '.join(MODES)}")
    settings = {
        "spark.sql.shuffle.partitions": tuning.partitions
        or get_shuffle_partitions(spark),
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": mode == "aqe",
    }
    if mode == "aqe":
        settings |= {
            "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.enabled": True,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": tuning.skew_factor,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": tuning.skew_threshold_bytes,
            # Spark never targets splits smaller than this, so a larger value would override the threshold.
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": max(
                1, tuning.skew_threshold_bytes // 2
            ),
        }
    return {name: str(value).lower() for name, value in settings.items()}


def run_join(
    facts: DataFrame,
    dims: DataFrame,
    mode: str,
    output: str,
    tuning: JoinTuning = DEFAULT_TUNING,
) -> JoinRun:
    """Run the join in ``mode`` and overwrite ``<output>/<mode>/result``. Session settings are restored afterwards."""
    spark = facts.sparkSession
    run_dir = f"{output}/{mode}"
    settings = get_mode_settings(spark, mode, tuning)
    if mode == "salted":
        joined = salted_join(
            facts,
            dims,
            "join_key",
            tuning.hot_keys,
            buckets=tuning.buckets,
            spread_by="fact_id",
        )
    else:
        joined = merge_join(facts, dims, "join_key")
    with scoped_settings(spark, settings):
        effective_settings = {name: spark.conf.get(name) for name in settings}
        start_time = time.perf_counter()
        # Cap rows per file: a hot key compresses into very few row groups, which would skew downstream reads.
        result = write_table(
            joined.select(*JOIN_RESULT_COLUMNS),
            f"{run_dir}/result",
            rows_per_file=get_rows_per_split(spark),
        )
        return JoinRun(
            mode, run_dir, result, effective_settings, time.perf_counter() - start_time
        )


def _require_row_count(run: JoinRun, expected_rows: int) -> None:
    actual_rows = run.result.count()
    if actual_rows != expected_rows:
        raise ResultMismatchError(
            f"the {run.mode} join wrote {actual_rows} rows instead of {expected_rows}"
        )


def baseline_skewed_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tuning: JoinTuning = DEFAULT_TUNING,
) -> DataFrame:
    """Join the fact and dimension tables without skew mitigation, as a baseline for the other modes.

    Writes ``baseline/result`` and ``baseline/notes``. Fails if the row count differs from the estimate.
    """
    facts, dims = read_join_tables(spark, data_dir)
    run = run_join(
        facts,
        dims,
        "baseline",
        resolve_output_dir(spark, output_dir, "baseline_skewed_join"),
        tuning,
    )
    _require_row_count(run, estimate_join(facts, dims, "join_key").first().joined_rows)
    run.write_notes()
    return run.result


def adaptive_skewed_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tuning: JoinTuning = DEFAULT_TUNING,
) -> DataFrame:
    """Run the join with AQE splitting skewed partitions at runtime. Hot keys need not be known in advance.

    Writes ``aqe/result``, and ``aqe/notes`` with the number of partitions that were actually split.
    """
    output = resolve_output_dir(spark, output_dir, "adaptive_skewed_join")
    run = run_join(*read_join_tables(spark, data_dir), "aqe", output, tuning)
    run.write_notes()
    return run.result


def salted_skewed_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tuning: JoinTuning = DEFAULT_TUNING,
) -> DataFrame:
    """Run the join with the configured hot keys salted. Writes ``salted/result`` and ``salted/notes``."""
    output = resolve_output_dir(spark, output_dir, "salted_skewed_join")
    run = run_join(*read_join_tables(spark, data_dir), "salted", output, tuning)
    run.write_notes()
    return run.result


def run_workload(
    spark: SparkSession,
    workload: SkewedWorkload,
    output: str,
    mode: str = "baseline",
    tuning: JoinTuning = DEFAULT_TUNING,
) -> JoinRun:
    """Join a synthetic workload and validate the row count. Each fact row matches exactly one dimension row."""
    run = run_join(
        workload.facts(spark), workload.dimension(spark), mode, output, tuning
    )
    _require_row_count(run, workload.fact_rows)
    return run


def generated_skew_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fact_rows: int | None = None,
    hot_rows: int | None = None,
    dim_rows: int | None = None,
    mode: str = "salted",
    tuning: JoinTuning = DEFAULT_TUNING,
) -> DataFrame:
    """Load-test the join with a synthetic workload, which defaults to the row count of ``join_facts``.

    Writes the joined rows to ``<mode>/result`` and returns aggregates per join key.
    """
    if fact_rows is None:
        fact_rows = read_table(spark, data_dir, "join_facts").count()
    workload = SkewedWorkload.of_size(fact_rows, hot_rows, dim_rows)
    run = run_workload(
        spark,
        workload,
        resolve_output_dir(spark, output_dir, "generated_skew_join"),
        mode,
        tuning,
    )
    return run.result.groupBy("join_key").agg(
        F.expr("count(*) as row_count"),
        F.expr("sum(fact_value) as value_sum"),
        F.expr("max(dim_value) as dim_value"),
    )
