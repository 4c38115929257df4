"""Incremental loads into a plain Parquet table, where each load overwrites whole groups of rows."""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagescope.operators.hot_groups import skew_safe_join
from stagescope.sources import folders
from stagescope.sources.sinks import write_table
from stagescope.sources.workspace import checkpoint


def overwrite_groups(df: DataFrame, groups: DataFrame, path: str) -> DataFrame:
    """Replace all existing rows for the keys in ``groups`` with ``df``, then read the table back.

    Each load is a partition. Only partitions containing a replaced group are rewritten: their remaining groups
    are copied to the new partition, and they are truncated once it is committed. A failure between these steps
    loses no data, and the next load removes the resulting duplicates.
    """
    spark, keys = df.sparkSession, groups.columns
    committed = [
        int(re.findall(r"load=(\d+)", marker)[-1])
        for marker in folders.glob(spark, path, "load=*/_SUCCESS")
    ]

    def read_loads(load_ids: list[int]) -> DataFrame:
        reader = spark.read.schema(df.schema).option("basePath", path)
        return reader.parquet(*[f"{path}/load={load_id}" for load_id in load_ids])

    output_df, stale_loads = df, []
    if committed:
        existing_groups = read_loads(committed).select(*keys, "load").distinct()
        is_latest = F.col("load") == F.max("load").over(Window.partitionBy(*keys))
        flagged_groups = checkpoint(
            existing_groups.join(
                groups.distinct().withColumn("replaced", F.lit(True)), keys, "left"
            ).select(*keys, "load", (is_latest & F.isnull("replaced")).alias("stays"))
        )
        stale_loads = (
            flagged_groups.filter("not stays").agg(F.collect_set("load")).first()[0]
        )
        if stale_loads:
            retained = flagged_groups.filter(
                F.col("stays") & F.col("load").isin(stale_loads)
            ).drop("stays")
            output_df = df.unionByName(
                skew_safe_join(read_loads(stale_loads), retained, [*keys, "load"]).drop(
                    "load"
                )
            )
    new_load_id = max(committed, default=-1) + 1
    write_table(output_df, f"{path}/load={new_load_id}")
    for load_id in stale_loads:
        write_table(df.limit(0), f"{path}/load={load_id}")
    return read_loads([*sorted(set(committed) - set(stale_loads)), new_load_id]).drop(
        "load"
    )
