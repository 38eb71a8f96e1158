"""Temporal joins between two histories that avoid comparing all version pairs per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import (
    any_null,
    column,
    columns,
    pack_struct,
    alias_columns,
)
from dimhistory.operators.ordered import (
    SkewAwareWindow,
    lead_value,
    preceding_max,
    running_count,
)
from dimhistory.operators.skew import join_lookup
from dimhistory.operators.versions import END, START, has_nonempty_interval
from dimhistory.runtime import checkpoint, checkpoint_with_count
from dimhistory.spec import DimensionSpec

OTHER = "__other"

# Maximum number of versions to compare a row with before bucketing their timeline into slots.
_VERSIONS_PER_SLOT = 32


def join_temporal(
    history: DataFrame,
    spec: DimensionSpec,
    other: DataFrame,
    other_spec: DimensionSpec,
    on: Sequence[str],
) -> DataFrame:
    """Left join each version to the overlapping versions of ``other``, as the ``OTHER`` struct.

    ``on`` lists the columns of ``history`` that reference the business key of ``other``.
    ``START`` and ``END`` bound the overlap. An unmatched version yields one row with its own bounds.

    If every key in ``other`` has few versions, this is a single equi-join. Otherwise the
    timelines are first bucketed into time slots, and only versions in the same slot are compared.
    """
    start = F.greatest(column(spec.valid_from), column(OTHER, other_spec.valid_from))
    end = F.least(column(spec.valid_to), column(OTHER, other_spec.valid_to))
    other_struct = pack_struct(other.columns).alias(OTHER)
    version_counts = other.groupBy(columns(other_spec.keys)).agg(
        F.count("*").alias("__n")
    )
    if version_counts.where(column("__n") > _VERSIONS_PER_SLOT).isEmpty():
        lookup = other.select(*alias_columns(other_spec.keys, on), other_struct)
        joined = join_lookup(
            history, lookup, on, "left", [spec.surrogate_key], condition=start < end
        )
    else:
        candidates = checkpoint(
            _find_candidate_pairs(history, spec, other, other_spec, on)
        )
        lookup = other.select(
            column(other_spec.surrogate_key).alias("__other_id"), other_struct
        )
        candidates = join_lookup(candidates, lookup, ["__other_id"], "inner", ["__id"])
        join_condition = (column(spec.surrogate_key) == column("__id")) & (start < end)
        joined = history.join(candidates, join_condition, "left").drop(
            "__id", "__other_id"
        )
    return joined.withColumns({START: start, END: end})


def _find_candidate_pairs(
    history: DataFrame,
    spec: DimensionSpec,
    other: DataFrame,
    other_spec: DimensionSpec,
    on: Sequence[str],
) -> DataFrame:
    """Return the surrogate key pairs of versions that share a time slot.

    To avoid duplicates, a pair is emitted only for its first shared slot.
    """
    order_by = [other_spec.valid_from, other_spec.surrogate_key]
    boundaries = (
        SkewAwareWindow.balanced(other, other_spec.keys, order_by)
        .scan({"__n": running_count()})
        .frame.where(column("__n") % _VERSIONS_PER_SLOT == 0)
        .select(*columns(other_spec.keys), column(other_spec.valid_from).alias(START))
    )
    boundaries = checkpoint(boundaries.distinct())
    exploded_slot = F.explode(F.sequence("__first_slot", "__last_slot")).alias("__slot")
    other_slots = _get_slot_ranges(
        other, other_spec, other_spec.keys, boundaries
    ).select(
        *alias_columns(other_spec.keys, on),
        exploded_slot,
        column("__first_slot").alias("__other_first_slot"),
        column("__id").alias("__other_id"),
    )
    history_slots = _get_slot_ranges(
        history, spec, on, boundaries.select(*alias_columns(other_spec.keys, on), START)
    )
    history_slots = checkpoint(history_slots).select("*", exploded_slot)
    return (
        join_lookup(history_slots, other_slots, [*on, "__slot"], "inner", ["__id"])
        .where("__slot = greatest(__first_slot, __other_first_slot)")
        .select("__id", "__other_id")
    )


def _get_slot_ranges(
    versions: DataFrame, spec: DimensionSpec, keys: Sequence[str], boundaries: DataFrame
) -> DataFrame:
    """Return the first and last slot of each non-empty version, by surrogate key ``__id``.

    ``boundaries`` holds the ``START`` times of each key's slots; slot 0 precedes the first one.
    """
    # Intervals are end-exclusive, so on ties an end sorts before a boundary and a start after it.
    endpoints = F.array(
        F.struct(column(spec.valid_to).alias(START), F.lit(0).alias("__kind")),
        F.struct(column(spec.valid_from).alias(START), F.lit(2).alias("__kind")),
    )
    points = versions.where(has_nonempty_interval(spec)).select(
        *columns(keys), column(spec.surrogate_key).alias("__id"), F.inline(endpoints)
    )
    boundaries = boundaries.select(*columns(keys), START, F.lit(1).alias("__kind"))
    points = points.unionByName(boundaries, allowMissingColumns=True)
    return (
        SkewAwareWindow.balanced(points, keys, [START, "__kind", "__id"])
        .scan({"__slot": running_count(column("__kind") == 1)})
        .frame.where("__kind != 1")
        .groupBy(*columns(keys), "__id")
        .agg(
            F.min("__slot").alias("__first_slot"), F.max("__slot").alias("__last_slot")
        )
    )


def find_coverage_gaps(
    history: DataFrame,
    spec: DimensionSpec,
    other: DataFrame,
    other_spec: DimensionSpec,
    on: Sequence[str],
) -> DataFrame:
    """Return the intervals in which a version references a key that is missing from ``other``.

    This is a temporal foreign key check. ``START`` and ``END`` bound each gap. Rows with a null
    in any ``on`` column are not violations.
    """
    surrogate_key = spec.surrogate_key
    start = column(spec.valid_from)
    end = column(spec.valid_to)
    output_columns = [surrogate_key, *spec.keys, *on]
    referencing = history.where(has_nonempty_interval(spec) & ~any_null(on))
    referencing = referencing.select(
        columns([*output_columns, spec.valid_from, spec.valid_to])
    )
    referenced = other.select(columns([*other_spec.keys, *other_spec.metadata]))
    # Give an unmatched version zero-length coverage at its end, so its whole interval is a gap.
    covered_from = F.when(column(OTHER).isNull(), end).otherwise(column(START))
    coverage = join_temporal(referencing, spec, referenced, other_spec, on).withColumn(
        START, covered_from
    )
    coverage, row_count = checkpoint_with_count(coverage)
    windowed = SkewAwareWindow.balanced(
        coverage, [surrogate_key], [START, OTHER], largest_key=row_count
    ).scan({"__reach": preceding_max(column(END)), "__next": lead_value(column(START))})

    def make_interval(interval_start: Column, interval_end: Column) -> Column:
        return F.struct(interval_start.alias(START), interval_end.alias(END))

    leading_gap = make_interval(F.coalesce("__reach", start), column(START))
    trailing_gap = make_interval(
        F.greatest("__reach", END), F.when(column("__next").isNull(), end)
    )
    gaps = windowed.frame.select(
        *columns(output_columns), F.inline(F.array(leading_gap, trailing_gap))
    )
    return gaps.where(column(START) < column(END))
