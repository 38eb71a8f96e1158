"""Bitemporal history: track each change's valid time and the time it became known."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, columns, alias_columns
from dimhistory.operators.changes import DELETE
from dimhistory.operators.feed import is_valid_change
from dimhistory.operators.ordered import (
    SkewAwareWindow,
    preceding_max,
    preceding_min,
    overall,
    running_count,
)
from dimhistory.operators.skew import join_lookup
from dimhistory.runtime import checkpoint, observe_metrics
from dimhistory.spec import FeedSpec

# Each node of the search tree has 2 ** _BITS_PER_LEVEL children.
_BITS_PER_LEVEL = 3
_BRANCHING_FACTOR = 2**_BITS_PER_LEVEL


def build_bitemporal_versions(
    changes: DataFrame, keys: Sequence[str], attributes: Sequence[str], feed: FeedSpec
) -> DataFrame:
    """Return one row per change and ``[known_from, known_to)`` period with a constant ``valid_to``.

    As of any point in time, a change is valid from its own time until that of the next change
    received by then. Deletes only close other changes. Open-ended bounds are null.

    Each arriving change falls between two previously adjacent changes, so it closes exactly one
    period. The only other periods are the final ones, between changes that remain adjacent. This
    gives at most two periods per change and avoids comparing all pairs of changes for a key.
    """
    order_by = [feed.changed_at, feed.change_id]
    valid_changes = changes.where(is_valid_change(keys, feed))
    valid_changes = valid_changes.select(
        columns([*keys, *attributes, *order_by, feed.operation, feed.received_at])
    )
    timelines = SkewAwareWindow.balanced(
        valid_changes.distinct(), keys, order_by, like=valid_changes
    ).scan({"__rank": running_count(), "__changes": overall(F.sum, F.lit(1))})
    ranked, metrics = observe_metrics(timelines.frame, largest_key=F.max("__changes"))
    ranked = checkpoint(ranked)
    max_rows_per_key = metrics.get["largest_key"] or 0
    pairs = checkpoint(_find_neighbour_pairs(ranked, keys, feed, max_rows_per_key))

    def join_on_rank(
        periods: DataFrame, lookup: DataFrame, rank_col: str, other_rank_col: str
    ) -> DataFrame:
        # The join can be skewed: in a feed replayed newest first, one change neighbours all others.
        join_keys = [*keys, rank_col]
        lookup = lookup.withColumnRenamed("__rank", rank_col)
        return join_lookup(
            periods,
            lookup,
            join_keys,
            "left",
            [other_rank_col],
            like=pairs,
            largest_key=max_rows_per_key,
        )

    end_cols = alias_columns(
        [feed.changed_at, feed.received_at], ["valid_to", "__end_known"]
    )
    pairs_with_end = join_on_rank(
        pairs, ranked.select(*columns(keys), "__rank", *end_cols), "__ender", "__holder"
    )
    valid_from = column(feed.changed_at).alias("valid_from")
    return (
        join_on_rank(pairs_with_end, ranked, "__holder", "__ender")
        .where(column(feed.operation) != DELETE)
        .withColumn("known_from", F.greatest(column(feed.received_at), "__end_known"))
        .where("known_to IS NULL OR known_from < known_to")
        .groupBy(*columns([feed.change_id, *keys, *attributes]), valid_from, "valid_to")
        .agg(
            F.min("known_from").alias("known_from"),
            F.max_by("known_to", "known_from").alias("known_to"),
        )
    )


def _find_neighbour_pairs(
    ranked: DataFrame, keys: Sequence[str], feed: FeedSpec, max_rows_per_key: int
) -> DataFrame:
    """Return the rank pairs (``__holder``, ``__ender``) of changes adjacent until ``known_to``.

    A key's changes form the leaves of a search tree in rank order, and each change is exploded
    into one row per ancestor node. Each node's rows are scanned in arrival order, tracking the
    running minimum and maximum rank per child. A change's predecessor and successor among earlier
    arrivals are found in the minima and maxima of the sibling subtrees.
    """
    levels = f"sequence(0, int((length(bin(__changes - 1)) - 1) div {_BITS_PER_LEVEL}))"
    node_rows = ranked.select(
        *columns([*keys, feed.received_at]),
        "__rank",
        F.expr(f"explode({levels}) AS __level"),
    ).selectExpr(
        "*",
        f"shiftright(__rank - 1, (__level + 1) * {_BITS_PER_LEVEL}) AS __node",
        f"shiftright(__rank - 1, __level * {_BITS_PER_LEVEL}) & {_BRANCHING_FACTOR - 1} AS __child",
    )

    def rank_if_in_subtree(child: int) -> Column:
        return F.expr(f"if(__child = {child}, __rank, NULL)")

    node_keys = [*keys, "__level", "__node"]
    arrival_order = [feed.received_at, "__rank"]
    left_children = range(_BRANCHING_FACTOR - 1)
    right_children = range(1, _BRANCHING_FACTOR)
    nodes = SkewAwareWindow.balanced(
        node_rows, node_keys, arrival_order, largest_key=max_rows_per_key
    ).scan(
        {
            f"__highest_{child}": preceding_max(rank_if_in_subtree(child))
            for child in left_children
        }
        | {
            f"__lowest_{child}": preceding_min(rank_if_in_subtree(child))
            for child in right_children
        }
    )
    predecessors_sql = ", ".join(
        f"if(__child > {child}, __highest_{child}, NULL)" for child in left_children
    )
    successors_sql = ", ".join(
        f"if(__child < {child}, __lowest_{child}, NULL)" for child in right_children
    )
    closed_and_final_sql = (
        "stack(2, __earlier, __later, __arrival, __rank, __rank + 1, NULL)"
    )
    return (
        nodes.frame.groupBy(
            *columns(keys), "__rank", column(feed.received_at).alias("__arrival")
        )
        .agg(
            F.expr(f"max(greatest({predecessors_sql})) AS __earlier"),
            F.expr(f"min(least({successors_sql})) AS __later"),
        )
        .select(
            *columns(keys),
            F.expr(f"{closed_and_final_sql} AS (__holder, __ender, known_to)"),
        )
        .dropna(subset="__holder")
    )
