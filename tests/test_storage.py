"""Tests for batch-updated tables and the shared working directory."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest

from stagescope.errors import StagescopeError
from stagescope.session import scoped_settings
from stagescope.sources.batch_tables import (
    AppendTable,
    GroupTable,
    SnapshotTable,
    UpsertTable,
)
from stagescope.sources.sinks import write_table
from stagescope.sources.tables import create_local_dataframe, ensure_parallelism
from stagescope.sources.workspace import materialize_to_parquet, get_shared_dir
from tests.support import values


@pytest.fixture
def pairs(spark):
    def create_key_value_df(*rows):
        return create_local_dataframe(
            spark,
            [{"key": key, "value": value} for key, value in rows],
            "key string, value int",
        )

    return create_key_value_df


def test_append_is_idempotent_per_batch(spark, output, pairs):
    table = AppendTable(spark, output)
    for batch_id in (0, 1, 1):
        table.append(pairs(("a", batch_id)), batch_id)
    assert values(AppendTable(spark, output).read()) == [("a", 0), ("a", 1)]


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, output, pairs):
    table = UpsertTable(spark, output, ["key"])
    table.upsert(pairs(("a", 1)), 0)
    writer_without_marker = pairs(("a", 99)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{output}/since=1/batch=1")
    assert values(table.read()) == [("a", 1)]
    table.upsert(pairs(("a", 2)), 1)
    assert values(table.read()) == [("a", 2)]


def test_compaction_preserves_upserts_and_deletes(spark, output, pairs):
    table = UpsertTable(spark, output, ["key"], compact_every=2)
    table.upsert(pairs(("a", 1), ("b", 1), ("c", 1)), 0)
    table.upsert(pairs(("a", 2)), 1, deleted_keys=pairs(("b", None)))
    table.upsert(pairs(("d", 3)), 2, deleted_keys=pairs(("c", None)))
    assert values(table.read()) == [("a", 2), ("d", 3)]
    table.upsert(pairs(("b", 4)), 3)
    assert values(UpsertTable(spark, output, ["key"]).read()) == [
        ("a", 2),
        ("b", 4),
        ("d", 3),
    ]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {"batch=3"}


def test_compaction_reduces_batch_directories_without_data_loss(spark, output, pairs):
    rng, latest_by_key, all_rows = Random(4), {}, []
    upsert_table = UpsertTable(spark, f"{output}/upserted", ["key"], compact_every=3)
    append_table = AppendTable(spark, f"{output}/appended", compact_every=3)
    for batch_id in range(16):
        updated_key, deleted_key = rng.sample("abcdef", 2)
        upsert_table.upsert(
            pairs((updated_key, batch_id)),
            batch_id,
            deleted_keys=pairs((deleted_key, None)),
        )
        append_table.append(pairs((updated_key, batch_id)), batch_id)
        latest_by_key = {
            key: value for key, value in latest_by_key.items() if key != deleted_key
        } | {updated_key: batch_id}
        all_rows.append((updated_key, batch_id))
        assert values(upsert_table.read()) == sorted(latest_by_key.items())
    assert values(append_table.read()) == sorted(all_rows)
    assert (
        append_table.batches()
        == upsert_table.batches()
        == {8: 0, 11: 9, 14: 12, 15: 15}
    )


def test_read_groups_skips_files_without_requested_logs(spark, output, pairs):
    table = UpsertTable(spark, output, ["log_id"])
    for batch_id, log_id in enumerate(["app-1", "app-2", "app-3", "app-4", "app-1"]):
        table.upsert(pairs((log_id, batch_id)).toDF("log_id", "value"), batch_id)
    result_df = table.read_groups(
        pairs(("app-1", 0), ("app-4", 0)).selectExpr("key as log_id")
    )
    assert values(result_df) == [("app-1", 4), ("app-4", 3)]
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {
        "batch=0",
        "batch=3",
        "batch=4",
    }
    assert (
        values(table.read_groups(pairs(("app-9", 0)).selectExpr("key as log_id"))) == []
    )


def test_upsert_precedence_overrides_batch_order(spark, output, pairs):
    table = UpsertTable(spark, output, ["key"], precedence=["value"])
    table.upsert(pairs(("a", 5), ("b", 5)), 0)
    table.upsert(pairs(("a", 4), ("b", 6)), 1)
    assert values(table.read()) == [("a", 5), ("b", 6)]


def test_replace_overwrites_or_deletes_entire_groups(spark, output, pairs):
    table = GroupTable(spark, output, ["key"], compact_every=2)
    table.replace(pairs(), pairs(("a", 1), ("a", 2), ("b", 1), ("c", 1)))
    table.replace(pairs(("a", None), ("b", None)), pairs(("a", 3)))
    assert values(table.read()) == [("a", 3), ("c", 1)]
    table.replace(pairs(("b", None)), pairs(("b", 4), ("b", 4)))
    assert values(table.read()) == [("a", 3), ("b", 4), ("b", 4), ("c", 1)]
    assert table.batches() == {1: 0, 2: 2}


def test_snapshot_table_reads_only_latest_batch(spark, output, pairs):
    table = SnapshotTable(spark, output)
    with pytest.raises(StagescopeError, match="nothing has been written"):
        table.read()
    table.replace(pairs(("a", 1)), 0)
    table.replace(pairs(("b", 2)), 1)
    assert values(table.read()) == [("b", 2)]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize_to_parquet(spark.range(3)).inputFiles()
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StagescopeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_write_table_overwrites_own_output_but_rejects_unmanaged_directory(
    spark, output
):
    for row_count in (5, 2):
        written_df = write_table(spark.range(row_count), f"{output}/ours")
    assert values(written_df) == [(0,), (1,)]
    spark.range(3).write.parquet(f"{output}/theirs")
    with pytest.raises(StagescopeError, match="isn't an earlier output"):
        write_table(spark.range(1), f"{output}/theirs")
    assert spark.read.parquet(f"{output}/theirs").count() == 3


def test_scan_is_repartitioned_only_when_few_splits_are_non_empty(spark, output):
    parallelism = spark.sparkContext.defaultParallelism
    single_row_group_df = write_table(
        spark.range(0, 4000, numPartitions=1), f"{output}/one"
    )
    multi_file_df = write_table(
        spark.range(0, 4000, numPartitions=parallelism), f"{output}/many"
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert (
            ensure_parallelism(single_row_group_df)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            == parallelism
        )
        assert ensure_parallelism(multi_file_df) is multi_file_df
