"""Dependency graph traversals that need few iterations even when paths are very long."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stagescope.operators.block_routes import (
    LANE_WIDTH,
    MAX_NODES_PER_BLOCK,
    ROUTE_SCHEMA,
    settle_blocks,
)
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.session import get_max_group_rows
from stagescope.sources.workspace import checkpoint, materialize_to_parquet


def find_shortest_routes(edges_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Compute multi-source shortest paths in a DAG.

    ``edges_df`` has ``log_id``, ``source``, a target ``node`` with a higher id and a possibly negative ``length``.
    ``seeds_df`` has ``log_id``, ``node``, an initial ``distance`` and an ``origin`` id. For each
    reachable node, the result has the shortest ``distance``, its ``origin`` (the lowest on a tie), and
    the number of distinct ``origins`` that can reach it.

    Since edges point to higher ids, id order is a topological order. Nodes are partitioned into blocks of
    consecutive ids. One task solves each block in a single pass, and a join propagates routes to later
    blocks. The iteration count therefore depends on the number of blocks a path crosses, not its length.
    """
    block_size = min(get_max_group_rows(edges_df.sparkSession), MAX_NODES_PER_BLOCK)
    edges_df = checkpoint(
        edges_df.selectExpr("log_id", "source", "node", "bigint(length) as length")
    )
    seeds_df = seeds_df.selectExpr(
        "log_id",
        "node",
        f"(origin - pmod(origin, {LANE_WIDTH})) div {LANE_WIDTH} as lane",
        "bigint(distance) as distance",
        "bigint(origin) as origin",
        "binary(null) as origin_bits",
    )

    cross_block_edges_df = edges_df.where(~_within_block(block_size))
    frontier_df = seeds_df
    should_continue = not cross_block_edges_df.isEmpty()
    while should_continue:
        # Each iteration processes only the blocks on the current frontier.
        active_blocks_df = checkpoint(
            frontier_df.selectExpr(
                "log_id", f"node div {block_size} as block"
            ).distinct()
        )
        active_edges_df = skew_safe_join(
            edges_df.withColumn("block", F.expr(f"node div {block_size}")),
            active_blocks_df,
            active_blocks_df.columns,
        )
        frontier_df = checkpoint(
            _extend_across_blocks(
                cross_block_edges_df,
                checkpoint(
                    _extend_within_blocks(
                        active_edges_df.drop("block"), frontier_df, block_size
                    )
                ),
            )
        )
        seeds_df = checkpoint(seeds_df.unionByName(frontier_df))
        should_continue = not frontier_df.isEmpty()

    return (
        _extend_within_blocks(edges_df, seeds_df, block_size)
        .groupBy("log_id", "node")
        .agg(
            F.expr("min(struct(distance, origin)) as best"),
            F.expr("sum(bitmap_count(origin_bits)) as origins"),
        )
        .select("log_id", "node", "best.*", "origins")
    )


def _within_block(block_size: int) -> Column:
    return F.expr(f"source div {block_size} = node div {block_size}")


def _extend_across_blocks(
    cross_block_edges_df: DataFrame, routes_df: DataFrame
) -> DataFrame:
    """Extend routes along cross-block edges and merge them by target node and lane."""
    return (
        skew_safe_join(
            cross_block_edges_df,
            routes_df.withColumnRenamed("node", "source"),
            ["log_id", "source"],
        )
        .groupBy("log_id", "node", "lane")
        .agg(
            F.expr("min(struct(distance + length as distance, origin)) as best"),
            F.expr("bitmap_or_agg(origin_bits) as origin_bits"),
        )
        .select("log_id", "node", "lane", "best.*", "origin_bits")
    )


def _extend_within_blocks(
    edges_df: DataFrame, seeds_df: DataFrame, block_size: int
) -> DataFrame:
    """Extend routes to every node reachable within their block."""
    return (
        seeds_df.unionByName(
            edges_df.where(_within_block(block_size)), allowMissingColumns=True
        )
        .selectExpr(
            "log_id",
            f"node div {block_size} as block",
            *ROUTE_SCHEMA.names[1:],
            "source",
            "length",
        )
        .repartition("log_id", "block")
        .sortWithinPartitions("log_id", "block")
        .mapInArrow(settle_blocks, from_arrow_schema(ROUTE_SCHEMA))
    )


def compute_depths_and_mark_ancestors(nodes_df: DataFrame) -> DataFrame:
    """Compute each node's ``depth`` (1 for a root) and set ``marked`` on all ancestors of marked nodes.

    ``nodes_df`` has ``log_id``, ``node``, ``parent`` (null for a root) and ``marked``. Uses pointer jumping:
    in each iteration, a node propagates its mark to its current ancestor and then takes that ancestor's
    pointer, doubling the distance covered.
    """
    node_key = ["log_id", "node"]
    parent_key = ["log_id", "parent"]
    state_df = materialize_to_parquet(
        nodes_df.selectExpr(*node_key, "parent", "1 as depth", "marked")
    )
    while not (active_df := state_df.where("parent is not null")).isEmpty():
        ancestors_df = state_df.selectExpr(
            "log_id", "node as parent", "parent as next_parent", "depth as further"
        )
        updated_df = skew_safe_join(active_df, ancestors_df, parent_key).selectExpr(
            *node_key, "next_parent", "depth + further", "marked"
        )
        propagated_marks_df = active_df.where("marked").selectExpr(
            *parent_key, "null", "0", "true"
        )
        state_df = materialize_to_parquet(
            state_df.where("parent is null")
            .union(updated_df)
            .union(propagated_marks_df)
            .groupBy(*node_key)
            .agg(*[F.max(name).alias(name) for name in ("parent", "depth", "marked")])
        )
    return state_df.drop("parent")


def trace_to_roots(nodes_df: DataFrame) -> DataFrame:
    """Add each node's ``root``, ``root_value``, ``steps`` to the root and minimum value on that path (``least``).

    ``nodes_df`` is a forest with ``node``, ``parent`` (null for a root, otherwise an existing node) and ``value``.
    Uses pointer jumping: in each iteration, a node skips the path its current ancestor has already covered,
    so the iteration count is logarithmic in the length of the longest path.
    """
    path_expr = "struct(parent, node as root, value as root_value, int(parent is not null) as steps, value as least)"
    merged_path_expr = """
        struct(above.parent, above.root, above.root_value,
               stretch.steps + above.steps as steps, least(stretch.least, above.least) as least)"""
    state_df = checkpoint(
        nodes_df.selectExpr("node", "value", f"{path_expr} as stretch")
    )
    while not (active_df := state_df.where("stretch.parent is not null")).isEmpty():
        ancestors_df = state_df.selectExpr("node as parent", "stretch as above")
        joined_df = skew_safe_join(
            active_df.select("*", "stretch.parent"), ancestors_df, ["parent"]
        )
        resolved_df = state_df.where("stretch.parent is null")
        # A union doubles the partition count. Unlike a checkpoint, a Parquet round trip coalesces the partitions.
        state_df = materialize_to_parquet(
            resolved_df.union(joined_df.selectExpr("node", "value", merged_path_expr))
        )
    return state_df.select("node", "value", "stretch.*").drop("parent")
