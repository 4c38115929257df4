"""Flatten logged query plan trees into rows. Uses Python because Spark schemas can't be recursive."""

import json
import json.scanner
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_METRIC_TYPE = pa.struct({"name": pa.string(), "accumulatorId": pa.int64()})
_NODE_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "node_no": pa.int64(),
            "parent_no": pa.int64(),
            "node_name": pa.string(),
            "metrics": pa.list_(_METRIC_TYPE),
        }
    )
)


def explode_plan_nodes(events: DataFrame, json_col: str) -> DataFrame:
    """Explode ``json_col`` into one row per plan node: ``node_no`` (preorder), ``parent_no``, ``node_name``, ``metrics``."""

    def flatten_plans(lines: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_traverse_preorder(_parse(line.as_py())["sparkPlanInfo"]))
                for line in lines
            ],
            _NODE_LIST_TYPE,
        )

    nodes = events.withColumn(
        json_col, F.arrow_udf(flatten_plans, from_arrow_type(_NODE_LIST_TYPE))(json_col)
    )
    return nodes.select("*", F.inline_outer(json_col)).drop(json_col)


def _traverse_preorder(root: dict) -> Iterator[tuple]:
    stack, node_no = [(root, None)], 0
    while stack:
        (node, parent_no), node_no = stack.pop(), node_no + 1
        yield node_no, parent_no, node.get("nodeName"), node.get("metrics")
        stack += [
            (child, node_no)
            for child in reversed(node.get("children") or [])
            if child is not None
        ]


def _parse(line: str) -> dict:
    decoder = json.JSONDecoder()
    start = line.index("{")
    recursion_limit = sys.getrecursionlimit()
    try:
        return decoder.raw_decode(line, start)[0]
    except RecursionError:
        # Only the slower pure-Python scanner can use a higher recursion limit.
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        sys.setrecursionlimit(recursion_limit + 2 * len(line))
        return decoder.raw_decode(line, start)[0]
    finally:
        sys.setrecursionlimit(recursion_limit)
