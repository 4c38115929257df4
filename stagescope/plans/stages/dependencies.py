"""Stage dependency analysis: critical paths, stages downstream of skew and broadcast join candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.model import LOG_KEY, STAGE_KEY
from stagescope.operators.graphs import (
    compute_depths_and_mark_ancestors,
    find_shortest_routes,
)
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.ordered import first_per_group, with_running_total
from stagescope.operators.rules import (
    DATA_SKEW,
    DEFAULT_THRESHOLDS,
    Thresholds,
    build_rule_conditions,
)
from stagescope.plans.stages.diagnosis import compute_exported_stage_stats
from stagescope.sources.tables import read_table
from stagescope.sources.workspace import checkpoint

_NODE_KEY = ["log_id", "node"]
_SOURCE_KEY = ["log_id", "source"]


def _build_stage_graph(
    spark: SparkSession, data_dir: str, node_attrs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stage DAG as nodes with the columns of ``node_attrs`` and parent-to-child edges.

    Spark gives a stage a higher ID than its parents, so links that violate this are dropped as corrupt.
    Nodes are numbered consecutively per log so that sparse stage IDs don't spread a path over many blocks.
    """
    stages = read_table(spark, data_dir, "stage_records").select(*STAGE_KEY)
    indexed_stages = with_running_total(
        stages, LOG_KEY, ["stage_id"], F.lit(1), "node", prepare=DataFrame.distinct
    )
    nodes = checkpoint(indexed_stages.join(node_attrs, STAGE_KEY, "left"))
    raw_links = read_table(spark, data_dir, "stage_links").filter(
        "parent_stage_id < stage_id"
    )
    links = raw_links.distinct()
    for stage_column, node_column in [
        ("stage_id", "node"),
        ("parent_stage_id", "source"),
    ]:
        node_lookup = nodes.select(*STAGE_KEY, "node").toDF(
            *LOG_KEY, stage_column, node_column
        )
        links = skew_safe_join(
            links, node_lookup, [*LOG_KEY, stage_column], sized_by=raw_links
        )
    return nodes, checkpoint(links.drop("stage_id"))


def stage_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's critical path, weighting each stage by its maximum task duration.

    The critical path's ``path_ms`` is a lower bound on runtime regardless of executor count. Only faster
    tasks on that path can reduce it.
    """
    tasks = read_table(spark, data_dir, "task_records")
    nodes, edges = _build_stage_graph(
        spark,
        data_dir,
        tasks.groupBy(*STAGE_KEY).agg(F.expr("max(duration_ms) as weight_ms")),
    )
    nodes = nodes.fillna({"weight_ms": 0})

    # Negate the weights to find the longest path with a shortest-path search.
    paths = checkpoint(
        find_shortest_routes(
            skew_safe_join(
                edges, nodes.selectExpr(*_NODE_KEY, "-weight_ms as length"), _NODE_KEY
            ),
            nodes.selectExpr(*_NODE_KEY, "-weight_ms as distance", "0 as origin"),
        ).selectExpr(*_NODE_KEY, "-distance as path_ms")
    )
    parents = skew_safe_join(
        edges, paths.withColumnRenamed("node", "source"), _SOURCE_KEY
    )
    critical_parents = first_per_group(
        parents, _NODE_KEY, [F.desc("path_ms"), "source"]
    ).drop("path_ms")
    last_stages = first_per_group(
        paths, LOG_KEY, [F.desc("path_ms"), "node"]
    ).selectExpr(*_NODE_KEY, "true as is_last")
    stages = checkpoint(
        nodes.join(paths, _NODE_KEY)
        .join(critical_parents, _NODE_KEY, "left")
        .join(last_stages, _NODE_KEY, "left")
    )
    ancestry = compute_depths_and_mark_ancestors(
        stages.selectExpr(*_NODE_KEY, "source as parent", "is_last is true as marked")
    )
    return stages.join(ancestry, _NODE_KEY).selectExpr(
        *STAGE_KEY,
        "weight_ms",
        "parent_stage_id as critical_parent_id",
        "path_ms",
        "depth as path_stages",
        "marked as on_critical_path",
    )


def skew_downstream_stages(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return all stages downstream of a skewed stage, with their skewed ancestor count and the nearest one."""
    skew_flags = compute_exported_stage_stats(spark, data_dir).select(
        *STAGE_KEY, build_rule_conditions(thresholds)[DATA_SKEW].alias("skewed")
    )
    nodes, edges = _build_stage_graph(spark, data_dir, skew_flags)
    skewed_nodes = nodes.filter("skewed").selectExpr(
        *LOG_KEY, "node as source", "stage_id as nearest_skewed_id"
    )
    children = skew_safe_join(edges, skewed_nodes, _SOURCE_KEY).selectExpr(
        *_NODE_KEY, "1 as distance", "source as origin"
    )
    paths = find_shortest_routes(
        edges.withColumn("length", F.lit(1)), children
    ).withColumnRenamed("origin", "source")
    return (
        skew_safe_join(checkpoint(paths), skewed_nodes, _SOURCE_KEY)
        .join(nodes, _NODE_KEY)
        .selectExpr(
            *STAGE_KEY,
            "origins as skewed_ancestors",
            "nearest_skewed_id",
            "int(distance) as hops",
            "skewed is true as also_skewed",
        )
    )


def avoidable_shuffle_joins(
    spark: SparkSession,
    data_dir: str,
    *,
    broadcast_bytes: int = 10 << 20,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find shuffle join stages that could use a broadcast join instead.

    A candidate has exactly two parents: one wrote at most ``broadcast_bytes`` and the other wrote more.
    Broadcasting avoids the large shuffle unless it has ``other_readers``, and also fixes any ``skew_found``.
    """
    stats = checkpoint(
        compute_exported_stage_stats(spark, data_dir).select(
            *STAGE_KEY,
            "shuffle_read_bytes",
            "shuffle_write_bytes",
            "total_duration_ms",
            build_rule_conditions(thresholds)[DATA_SKEW].alias("skew_found"),
        )
    )
    parent_key = [*LOG_KEY, "parent_stage_id"]
    links = checkpoint(
        read_table(spark, data_dir, "stage_links")
        .filter("parent_stage_id < stage_id")
        .distinct()
    )
    parents = checkpoint(
        links.groupBy(*parent_key)
        .agg(F.expr("count(*) - 1 as other_readers"))
        .join(
            stats.selectExpr(
                *LOG_KEY, "stage_id as parent_stage_id", "shuffle_write_bytes as bytes"
            ),
            parent_key,
        )
    )
    parent_struct = "struct(bytes, parent_stage_id, other_readers)"
    return (
        skew_safe_join(links, parents, parent_key, "left")
        .groupBy(*STAGE_KEY)
        .agg(
            F.expr("count(*) as parents"),
            F.expr(f"min({parent_struct}) as small"),
            F.expr(f"max({parent_struct}) as large"),
        )
        .filter(
            f"parents = 2 and small.bytes between 1 and {broadcast_bytes} and large.bytes > {broadcast_bytes}"
        )
        .join(stats.filter("shuffle_read_bytes > 0"), STAGE_KEY)
        .selectExpr(
            *STAGE_KEY,
            "small.parent_stage_id as small_stage_id",
            "small.bytes as small_bytes",
            "large.parent_stage_id as large_stage_id",
            "large.bytes as large_bytes",
            "total_duration_ms",
            "large.other_readers",
            "skew_found",
        )
    )
