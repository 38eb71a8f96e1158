"""Resolve overlapping validity intervals without comparing a key's versions pairwise."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import (
    column,
    columns,
    pack_struct,
    project_like,
    alias_columns,
)
from dimhistory.operators.ordered import SkewAwareWindow, lead_value, running_count
from dimhistory.operators.skew import join_lookup
from dimhistory.operators.versions import END, START, has_nonempty_interval
from dimhistory.runtime import (
    checkpoint,
    get_hash_partition_count,
    observe_metrics,
    row_weight,
    materialize_with_weight,
)
from dimhistory.spec import DimensionSpec

# Each block of the segment tree has 2 ** _SEGMENT_TREE_FANOUT_BITS children.
_SEGMENT_TREE_FANOUT_BITS = 3


def resolve_overlaps(
    history: DataFrame,
    spec: DimensionSpec,
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Trim the history's intervals so that at most one version of a key is valid at any time.

    Where versions overlap, the highest surrogate key takes precedence. A version may be split into
    several rows, and a fully superseded version keeps a row with an empty interval.

    An overlapped version is almost always superseded permanently by the next one, so it is simply
    truncated at that version's start. Only keys with more complex overlaps fall back to the
    general segment tree algorithm.

    Args:
        keep: Function that checkpoints the intervals. Its input is partitioned by key, unless
            there is a hot key.
    """
    start, end, priority = map(
        column, (spec.valid_from, spec.valid_to, spec.surrogate_key)
    )
    interval_columns = [spec.valid_from, spec.valid_to, spec.surrogate_key]
    next_start, next_end, next_priority = (
        column("__next", name) for name in interval_columns
    )
    overlaps_next = has_nonempty_interval(spec) & (next_start < end)

    versions = history.withColumn("__lasting", has_nonempty_interval(spec))
    partitioned = history.repartition(*columns(spec.keys)).withColumn(
        "__lasting", has_nonempty_interval(spec)
    )
    order_by = ["__lasting", spec.valid_from, spec.surrogate_key]
    truncated = (
        SkewAwareWindow.balanced(versions, spec.keys, order_by, partitioned=partitioned)
        .scan({"__next": lead_value(pack_struct(interval_columns))})
        .frame.select(
            *columns(history.columns),
            F.when(overlaps_next, next_start).alias("__cut"),
            (overlaps_next & ((next_priority < priority) | (next_end < end))).alias(
                "__tangled"
            ),
        )
    )
    key_weight = row_weight(history.select(columns(spec.keys)))
    truncated, metrics = observe_metrics(
        truncated, tangled=F.sum(F.when(column("__tangled"), key_weight))
    )
    truncated = keep(truncated)
    if not metrics.get["tangled"]:
        return project_like(
            truncated.withColumn(spec.valid_to, F.coalesce("__cut", end)), history
        )

    complex_overlap_keys = (
        truncated.where("__tangled").select(*columns(spec.keys), "__tangled").distinct()
    )
    flagged = join_lookup(
        truncated.drop("__tangled"),
        complex_overlap_keys,
        spec.keys,
        "left",
        [spec.surrogate_key],
        weight=metrics.get["tangled"],
    )
    base_end = F.when(column("__tangled"), start).otherwise(F.coalesce("__cut", end))
    base_versions = project_like(flagged.withColumn(spec.valid_to, base_end), history)
    candidates = project_like(
        flagged.where(column("__tangled") & has_nonempty_interval(spec)), history
    )
    split_versions = _select_version_per_slot(checkpoint(candidates), spec)
    if num_partitions := get_hash_partition_count(base_versions):
        split_versions = split_versions.repartition(num_partitions, *columns(spec.keys))
    return keep(base_versions.unionByName(split_versions))


def _select_version_per_slot(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Select the version with the highest surrogate key in each slot.

    A slot is the interval between two consecutive version boundaries of a key.
    """
    keys = columns(spec.keys)
    surrogate_key = spec.surrogate_key
    boundary_time = F.explode(F.array(*columns([spec.valid_from, spec.valid_to])))
    boundaries, weight = materialize_with_weight(
        versions.select(*keys, boundary_time.alias(START)).distinct()
    )
    numbered = SkewAwareWindow.balanced(
        boundaries, spec.keys, [START], largest_key=weight
    ).scan({"__slot": running_count(), END: lead_value(column(START))})
    slots = checkpoint(numbered.frame)

    ranges = versions
    for boundary_col, slot_col in (
        (spec.valid_from, "__first_slot"),
        (spec.valid_to, "__end_slot"),
    ):
        slot_lookup = slots.select(
            *keys, *alias_columns([START, "__slot"], [boundary_col, slot_col])
        )
        join_keys = [*spec.keys, boundary_col]
        ranges = join_lookup(
            ranges,
            slot_lookup,
            join_keys,
            "inner",
            [surrogate_key],
            like=versions,
            weight=weight,
        )
    ranges = ranges.select(
        *keys, column(surrogate_key).alias("__id"), "__first_slot", "__end_slot"
    )

    resolved_slots = slots.join(
        _max_id_per_slot(ranges, spec.keys), [*spec.keys, "__slot"]
    )
    resolved_slots = checkpoint(
        resolved_slots.select(column("__id").alias(surrogate_key), START, END)
    )
    return (
        join_lookup(
            resolved_slots,
            versions,
            [surrogate_key],
            "inner",
            [START],
            largest_key=weight,
        )
        .withColumns({spec.valid_from: column(START), spec.valid_to: column(END)})
        .drop(START, END)
    )


def _max_id_per_slot(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum ``__id`` among the ranges covering each slot, using a segment tree.

    Each range is decomposed into a few aligned blocks per level, near its endpoints. Each block
    then propagates its maximum to its children, from the top level down. This produces O(n log n)
    small rows for n ranges, even if they all overlap.
    """
    ranges, metrics = observe_metrics(
        ranges, longest=F.expr("max(__end_slot - __first_slot)")
    )
    ranges = checkpoint(ranges)
    last_child = 2**_SEGMENT_TREE_FANOUT_BITS - 1
    child_blocks_expr = (
        f"sequence(__slot * {last_child + 1}, __slot * {last_child + 1} + {last_child})"
    )
    boundary_blocks_expr = (
        f"array_union(sequence(__low, least(__high, __low | {last_child})),"
        f" sequence(greatest(__low, __high & ~{last_child}), __high))"
    )

    def explode_blocks(df: DataFrame, blocks_expr: str) -> DataFrame:
        return df.select(
            *columns(keys), F.expr(f"explode({blocks_expr}) AS __slot"), "__id"
        )

    max_ids = None
    for shift in reversed(
        range(0, metrics.get["longest"].bit_length(), _SEGMENT_TREE_FANOUT_BITS)
    ):
        block_ranges = ranges.selectExpr(
            "*",
            f"shiftright(__first_slot - 1, {shift}) + 1 AS __low",
            f"shiftright(__end_slot, {shift}) - 1 AS __high",
        )
        boundary_blocks = explode_blocks(
            block_ranges.where("__low <= __high"), boundary_blocks_expr
        )
        candidates = (
            boundary_blocks
            if max_ids is None
            else boundary_blocks.union(explode_blocks(max_ids, child_blocks_expr))
        )
        max_ids = candidates.groupBy(*columns(keys), "__slot").agg(
            F.max("__id").alias("__id")
        )
    return max_ids
