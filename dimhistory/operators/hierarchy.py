"""Roll up a measure over a parent-child hierarchy of any depth, including one with cycles."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column
from dimhistory.operators.skew import join_lookup
from dimhistory.runtime import checkpoint_with_count, end_pass, observe_metrics


def roll_up(nodes: DataFrame) -> DataFrame:
    """Compute ``top``, ``depth`` and ``total`` from rows of ``node``, ``parent`` and ``weight``.

    A node's path follows parent links until the parent is null or unknown. ``top`` is the root of
    that path and ``depth`` is its length; both are null if the path enters a cycle. ``total`` sums
    the weights of the node and all its descendants, counting each once.

    Uses pointer doubling with one row per node throughout, so no transitive closure is built and
    the number of iterations is logarithmic in the length of the longest path.
    """
    nodes, node_count = checkpoint_with_count(nodes.select("node", "parent", "weight"))
    parent_lookup = nodes.selectExpr("node AS parent", "node AS ahead")
    paths = join_lookup(
        nodes, parent_lookup, ["parent"], "left", ["node"], largest_key=node_count
    ).selectExpr(
        "node",
        "weight",
        "ahead",
        "coalesce(ahead, node) AS top",
        "if(ahead IS NULL, 0L, 1L) AS depth",
        "weight AS total",
        "node AS lowest",
    )

    # Once doubling the stride stops reducing the number of reached nodes, they are all on cycles.
    prev_reached_count = node_count
    for iteration in count():
        paths, metrics = observe_metrics(
            _double_stride(paths, node_count),
            reached=F.count_if("is_reached"),
            unsettled=F.expr("count_if(is_reached AND lowest_fell)"),
        )
        paths = end_pass(paths, iteration)
        if (
            metrics.get["reached"] in (0, prev_reached_count)
            and not metrics.get["unsettled"]
        ):
            break
        prev_reached_count = metrics.get["reached"]

    # The total for a node on a cycle covers the whole cycle and the descendants of all its nodes.
    cycle_totals = (
        paths.dropna(subset="ahead")
        .groupBy("ring")
        .agg(F.sum("weight").alias("ring_total"))
    )
    return join_lookup(
        paths, cycle_totals, ["ring"], "left", ["node"], largest_key=node_count
    ).selectExpr(
        "node",
        "if(ahead IS NULL, top, NULL) AS top",
        "if(ahead IS NULL, depth, NULL) AS depth",
        "weight",
        "if(is_reached, ring_total, total) AS total",
    )


def _double_stride(paths: DataFrame, node_count: int) -> DataFrame:
    """Run one pointer-doubling iteration, increasing the stride from s to 2s.

    ``ahead`` is the ancestor s steps up, or null if the path is shorter. ``total`` covers the
    nodes fewer than s steps below. ``lowest`` is the minimum of the path's first s nodes. It
    converges to the same value for all nodes on a cycle, so it serves as the cycle id.
    """
    ancestors = paths.select(
        column("node").alias("ahead"),
        F.struct("ahead", "top", "depth", "lowest").alias("onward"),
    )
    descendant_totals = paths.groupBy(column("ahead").alias("node")).agg(
        F.sum("total").alias("below")
    )
    return (
        join_lookup(
            paths, ancestors, ["ahead"], "left", ["node"], largest_key=node_count
        )
        .join(descendant_totals, "node", "left")
        .selectExpr(
            "node",
            "weight",
            "onward.ahead AS ahead",
            "coalesce(onward.top, top) AS top",
            "depth + coalesce(onward.depth, 0) AS depth",
            "total + coalesce(below, 0) AS total",
            "least(lowest, onward.lowest) AS lowest",
            "onward.lowest < lowest AS lowest_fell",
            "onward.lowest AS ring",
            "below IS NOT NULL AS is_reached",
        )
    )
