"""Hot key detection and salted joins for a skewed fact stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.model import JOIN_RESULT_COLUMNS
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.joins import HOT_KEY_SHARES
from stagescope.session import scoped_settings, get_shuffle_partitions
from stagescope.sources.batch_tables import AppendTable, SnapshotTable
from stagescope.sources.tables import SCHEMAS, read_table
from stagescope.sources.workspace import checkpoint, resolve_output_dir
from stagescope.streaming.job import StreamJob
from stagescope.streaming.replay import DEFAULT_NUM_BATCHES, replay


class HotKeysJob(StreamJob):
    """Maintains ``hot_keys``: the keys with at least ``1 / shares`` of all non-null-key fact rows so far.

    The total only grows, so a key can become hot only in a batch that contains it. The new list can
    therefore be computed from the previous list and the updated counts, without scanning all other keys.
    """

    schema = SCHEMAS["join_facts"]

    def __init__(self, spark: SparkSession, folder: str, shares: int = HOT_KEY_SHARES):
        super().__init__(spark, folder)
        self.shares = shares
        self.hot_keys = SnapshotTable(spark, f"{folder}/hot_keys")

    def transform(self, df: DataFrame) -> DataFrame:
        # Filter out null keys first, so the rollup's only null key is the grand total.
        return (
            df.filter("join_key is not null")
            .rollup("join_key")
            .agg(F.expr("count(*) as fact_rows"))
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        total_rows = df.agg(F.max("fact_rows")).first()[0]
        candidates = df.filter("join_key is not null")
        if self.hot_keys.batches():
            if total_rows is None:
                return
            candidates = candidates.unionByName(self.hot_keys.read().drop("fact_share"))
        hot_keys = (
            candidates.filter(F.col("fact_rows") * self.shares >= F.lit(total_rows))
            .groupBy("join_key")
            .agg(F.expr("max(fact_rows) as fact_rows"))
        )
        self.hot_keys.replace(
            hot_keys.withColumn("fact_share", F.col("fact_rows") / F.lit(total_rows)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.hot_keys.read()


class SkewedJoinJob(StreamJob):
    """Joins each batch of facts to a static dimension and appends the result to ``joined`` exactly once.

    The dimension is partitioned and sorted by join key once, so a batch shuffles only the matching dimension
    rows. Keys with too many rows in a batch for one task are salted in proportion to their row count.
    """

    schema = SCHEMAS["join_facts"]

    def __init__(self, spark: SparkSession, folder: str, dimension: DataFrame):
        super().__init__(spark, folder)
        # Disable AQE: a checkpoint preserves partitioning and sort order only for non-adaptive plans.
        with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            partitioned = dimension.filter("join_key is not null").repartition(
                get_shuffle_partitions(spark), "join_key"
            )
            self.dimension = checkpoint(partitioned.sortWithinPartitions("join_key"))
        self.joined = AppendTable(spark, f"{folder}/joined", compact_every=None)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.filter("join_key is not null")

    def store(self, df: DataFrame, batch_id: int) -> None:
        matched_dims = self.dimension.join(
            df.select("join_key").distinct().hint("merge"), "join_key", "left_semi"
        )
        joined = skew_safe_join(df, checkpoint(matched_dims), ["join_key"])
        self.joined.append(joined.select(*JOIN_RESULT_COLUMNS), batch_id)

    def result(self) -> DataFrame:
        return self.joined.read()


def stream_hot_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    shares: int = HOT_KEY_SHARES,
) -> DataFrame:
    """Stream ``join_facts`` and maintain a list of hot join keys for use in salted joins."""
    job = HotKeysJob(
        spark, resolve_output_dir(spark, output_dir, "stream_hot_keys"), shares
    )
    return replay(job, data_dir, "join_facts", deliveries)


def stream_skewed_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Run a stream-static join of ``join_facts`` to ``join_dims``, appending each joined row exactly once."""
    dimension = read_table(spark, data_dir, "join_dims")
    job = SkewedJoinJob(
        spark, resolve_output_dir(spark, output_dir, "stream_skewed_join"), dimension
    )
    return replay(job, data_dir, "join_facts", deliveries)
