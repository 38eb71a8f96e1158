"""Retract a single load from a history using only the stored versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, columns, pack_struct
from dimhistory.functions.times import TimeLike
from dimhistory.operators.changes import AFTER, BEFORE, same_values
from dimhistory.operators.skew import join_lookup
from dimhistory.operators.versions import has_nonempty_interval
from dimhistory.runtime import checkpoint, checkpoint_with_count
from dimhistory.spec import DimensionSpec

REMOVED = "__removed"
REPLACED_BY = "__replaced_by"


def withdraw(
    history: DataFrame,
    spec: DimensionSpec,
    load_time: TimeLike,
    next_load_time: TimeLike,
) -> DataFrame:
    """Return the history with the changes made at ``load_time`` shifted to ``next_load_time``.

    Versions left with an empty interval are flagged as ``REMOVED``. If two versions of a key with
    equal tracked values are now adjacent, the earlier one is extended and the later one is removed,
    with ``REPLACED_BY`` set to the earlier surrogate key. Only versions that start or end at one
    of the two load times are shuffled.
    """
    start, end, surrogate_key = columns(
        [spec.valid_from, spec.valid_to, spec.surrogate_key]
    )
    load_ts = spec.at(load_time)
    next_load_ts = spec.at(next_load_time)
    is_affected = start.isin(load_ts, next_load_ts) | end.isin(load_ts, next_load_ts)

    def shift_bound(bound: Column) -> Column:
        return F.when(bound == load_ts, next_load_ts).otherwise(bound)

    affected_df, affected_count = checkpoint_with_count(history.where(is_affected))
    shifted_df = affected_df.withColumns(
        {spec.valid_from: shift_bound(start), spec.valid_to: shift_bound(end)}
    )
    version = pack_struct([spec.surrogate_key, spec.valid_to, *spec.tracked])
    mergeable_pairs = (
        shifted_df.where(has_nonempty_interval(spec))
        .groupBy(columns(spec.keys))
        .agg(
            F.max_by(version, F.when(end == next_load_ts, surrogate_key)).alias(BEFORE),
            F.max_by(version, F.when(start == next_load_ts, surrogate_key)).alias(
                AFTER
            ),
        )
        .dropna(subset=[BEFORE, AFTER])
        .where(same_values(history.schema, spec.tracked))
    )

    earlier_key, later_key = (
        column(side, spec.surrogate_key) for side in (BEFORE, AFTER)
    )
    is_removed = (shift_bound(start) >= shift_bound(end)) | surrogate_key.eqNullSafe(
        later_key
    )
    new_end = F.when(
        surrogate_key == earlier_key, column(AFTER, spec.valid_to)
    ).otherwise(shift_bound(end))
    new_validity = {
        spec.valid_from: shift_bound(start),
        spec.valid_to: new_end,
        spec.current_flag: new_end == spec.open_end,
    }
    updates = {
        name: F.when(is_removed, column(name)).otherwise(value)
        for name, value in new_validity.items()
    }
    updates |= {
        REMOVED: is_removed,
        REPLACED_BY: F.when(surrogate_key == later_key, earlier_key),
    }
    joined_df = join_lookup(
        affected_df,
        mergeable_pairs,
        spec.keys,
        "left",
        [spec.surrogate_key],
        largest_key=affected_count,
    )
    updated_df = checkpoint(joined_df.withColumns(updates).drop(BEFORE, AFTER))
    unaffected_df = history.where(~is_affected).withColumn(REMOVED, F.lit(False))
    return unaffected_df.unionByName(updated_df, allowMissingColumns=True)
