"""Build a bridge table of ancestors and their validity periods for a time-varying hierarchy."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, columns, pack_struct, alias_columns
from dimhistory.operators.intervals import resolve_overlaps
from dimhistory.operators.ordered import (
    SkewAwareWindow,
    lead_value,
    last_non_null,
    lag_value,
)
from dimhistory.operators.temporal_join import OTHER, join_temporal
from dimhistory.operators.versions import END, START, has_nonempty_interval
from dimhistory.runtime import checkpoint, end_pass, observe_metrics
from dimhistory.spec import DimensionSpec

# A walk holds a ``node``, its ancestor ``path`` in one period, and the next node to visit, ``ahead``.
_WALK_SPEC = DimensionSpec(
    ["node"], surrogate_key="walk", valid_from="since", valid_to="until"
)


def build_ancestor_bridge(
    history: DataFrame, spec: DimensionSpec, parent_col: str
) -> DataFrame:
    """Return one row per ``node``, ``ancestor``, ``depth`` and maximal validity period.

    A node with a version is its own ancestor at depth 0. Traversal stops at a parent that is null
    or has no version at the time, and each node in a cycle is returned once. Periods are
    half-open: ``[valid_from, valid_to)``. The dimension must have a single key column.

    Each iteration joins every path to the one that starts where it ends (path doubling), so the
    number of iterations is logarithmic in the depth of the hierarchy.
    """
    walks = _initialize_walks(history, spec, parent_col)
    for iteration in count():
        walks = walks.withColumn("walk", pack_struct(["node", "since"]))
        walks, metrics = observe_metrics(walks, unfinished=F.count("ahead"))
        walks = end_pass(walks, iteration)
        if not metrics.get["unfinished"]:
            return _merge_contiguous_periods(walks)
        walks = _double_walk_length(walks)


def _initialize_walks(
    history: DataFrame, spec: DimensionSpec, parent_col: str
) -> DataFrame:
    """Create single-node paths, filling gaps with empty paths so every node always has a walk."""
    (key,) = spec.keys
    spans = resolve_overlaps(
        history.select(columns([key, parent_col, *spec.metadata])), spec
    )
    spans = spans.where(has_nonempty_interval(spec)).select(
        alias_columns(
            [key, parent_col, spec.valid_from, spec.valid_to],
            ["node", "ahead", "since", "until"],
        )
    )
    spans, metrics = observe_metrics(
        spans, first=F.min("since").cast("string"), last=F.max("until").cast("string")
    )
    spans, time_type = checkpoint(spans), spans.schema["since"].dataType
    min_time, max_time = (
        F.lit(metrics.get[name]).cast(time_type) for name in ("first", "last")
    )
    windowed = SkewAwareWindow.balanced(spans, ["node"], ["since"]).scan(
        {"before": lag_value(column("until")), "after": lead_value(column("since"))}
    )

    def make_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("since"), end.alias("until"))

    leading_gap = make_gap(F.when(column("before").isNull(), min_time), column("since"))
    trailing_gap = make_gap(column("until"), F.coalesce("after", max_time))
    gaps = windowed.frame.select(
        "node", F.inline(F.array(leading_gap, trailing_gap))
    ).where("since < until")
    return spans.withColumn("path", F.array("node")).unionByName(
        gaps.withColumn("path", F.array()), allowMissingColumns=True
    )


def _double_walk_length(walks: DataFrame) -> DataFrame:
    joined = join_temporal(
        walks.dropna(subset="ahead"), _WALK_SPEC, walks, _WALK_SPEC, ["ahead"]
    )
    combined_path = F.concat("path", F.coalesce(column(OTHER, "path"), F.array()))
    deduplicated_path = F.array_distinct(combined_path)
    extended = joined.select(
        "node",
        F.when(
            F.size(deduplicated_path) == F.size(combined_path), column(OTHER, "ahead")
        ).alias("ahead"),
        *alias_columns([START, END], ["since", "until"]),
        deduplicated_path.alias("path"),
    )
    return extended.unionByName(walks.where("ahead IS NULL").drop("walk"))


def _merge_contiguous_periods(walks: DataFrame) -> DataFrame:
    link_keys = ["node", "ancestor", "depth"]
    links = walks.select(
        "node", F.posexplode("path").alias("depth", "ancestor"), "since", "until"
    )
    period_start = F.when(
        ~column("since").eqNullSafe(column("before")), column("since")
    )
    return (
        SkewAwareWindow.balanced(links, link_keys, ["since"])
        .scan({"before": lag_value(column("until"))})
        .scan({"valid_from": last_non_null(period_start)})
        .frame.groupBy(*link_keys, "valid_from")
        .agg(F.max("until").alias("valid_to"))
        .withColumn("depth", column("depth").cast("long"))
    )
