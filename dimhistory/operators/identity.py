"""Assign durable keys to dimension members that have multiple business keys."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, null_like, union_all
from dimhistory.operators.ordered import SkewAwareWindow, overall
from dimhistory.operators.skew import join_lookup
from dimhistory.runtime import checkpoint, end_pass, observe_metrics
from dimhistory.spec import DimensionSpec


class FinalLabeler(NamedTuple):
    """A single-pass ``label`` function for graphs with at most ``max_edges`` directed edges."""

    max_edges: int
    label: Callable[[DataFrame], DataFrame]


def connected_components(
    links: DataFrame, final_labeler: FinalLabeler | None = None
) -> DataFrame:
    """Return a ``component`` label for each ``node`` linked to another in the edge list ``links``.

    Each iteration merges every node into the node with the lowest hash among itself and its
    neighbours (local contraction; Lacki, Mirrokni and Wlodarczyk, 2018). Reseeding the hash each
    time shrinks even a long chain by a constant factor, so the number of iterations is logarithmic
    in the size of the largest component. Fully contracted components drop out, which keeps later
    iterations small. ``final_labeler`` replaces them once at most ``max_edges`` edges remain.
    """
    src, dst = map(column, links.columns)
    both_directions = F.stack(F.lit(2), src, dst, dst, src).alias("node", "neighbour")
    edges = links.where(src != dst).select(both_directions)

    contractions: list[tuple[DataFrame, int]] = []
    for iteration in count():
        edges, metrics = observe_metrics(edges.distinct(), edges=F.count("*"))
        edges = end_pass(edges, iteration)
        size = metrics.get["edges"]
        if size <= (final_labeler.max_edges if final_labeler else 0):
            break
        leaders = _select_leaders(edges, iteration)
        contractions.append((leaders, size))
        edges = _contract_edges(edges, leaders, size)

    labels = (
        final_labeler.label(edges)
        if size
        else edges.selectExpr("node", "node AS component")
    )
    for leaders, size in reversed(contractions):
        leader_labels = labels.withColumnRenamed("node", "leader")
        joined = join_lookup(
            leaders, leader_labels, ["leader"], "left", ["node"], largest_key=size
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_hash = F.xxhash64("node", F.lit(seed))
    neighbour_hash = F.xxhash64("neighbour", F.lit(seed))
    leader = F.when(node_hash < F.min(neighbour_hash), column("node"))
    return edges.groupBy("node").agg(
        leader.otherwise(F.min_by("neighbour", neighbour_hash)).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame, size: int) -> DataFrame:
    """Replace both endpoints of each edge with their leaders, and drop the resulting self-loops."""
    contracted = edges
    for _ in range(2):
        # Edges are symmetric, so both endpoint columns have the same hot keys.
        contracted = join_lookup(
            contracted,
            leaders,
            ["node"],
            "inner",
            ["neighbour"],
            like=edges,
            largest_key=size,
        ).select(column("neighbour").alias("node"), column("leader").alias("neighbour"))
    return contracted.where("node != neighbour")


def assign_durable_keys(
    history: DataFrame, spec: DimensionSpec, links: DataFrame
) -> DataFrame:
    """Return one row per business key in ``history`` or ``links``, with its durable key.

    Each row of ``links`` holds two keys of the same member. ``durable_key`` is the member's
    smallest key, ``keys`` is its key count and ``first_seen`` is the start of its earliest
    version. The dimension must have a single key column.
    """
    (key,) = spec.keys
    labels = checkpoint(connected_components(links))
    null_label = null_like(column("node"))
    null_start = null_like(spec.open_end)
    endpoints = links.select(
        F.explode(F.array(*map(column, links.columns))).alias("node")
    )
    versions = history.select(
        column(key).alias("node"), column(spec.valid_from).alias("start")
    )
    nodes = (
        union_all(
            versions.withColumn("component", null_label),
            endpoints.withColumns({"start": null_start, "component": null_label}),
            labels.withColumn("start", null_start),
        )
        .dropna(subset="node")
        .groupBy("node")
        .agg(
            F.min("start").alias("start"),
            F.coalesce(F.max("component"), "node").alias("component"),
        )
    )
    members = SkewAwareWindow.balanced(
        nodes, ["component"], ["node"], like=labels
    ).scan(
        {
            "durable_key": overall(F.min, column("node")),
            "keys": overall(F.sum, F.lit(1)),
            "first_seen": overall(F.min, column("start")),
        }
    )
    return members.frame.select(
        column("node").alias(key), "durable_key", "keys", "first_seen"
    )
