"""Merge a single snapshot into an SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.errors import RejectedRows
from dimhistory.functions.columns import (
    column,
    columns,
    null_like,
    pack_struct,
    project_like,
    require_same_columns,
)
from dimhistory.functions.times import TimeLike, moment_text
from dimhistory.operators.changes import ACTION, select_compared_columns, detect_changes
from dimhistory.operators.marks import HighWaterMarks
from dimhistory.operators.revision import EVENT_TIME, END_TIME, MergePlan
from dimhistory.operators.screening import get_valid_rows, prune_hot_key_rows
from dimhistory.operators.skew import join_lookup
from dimhistory.operators.versions import create_empty_history, get_open_versions
from dimhistory.runtime import materialize_if_mutable
from dimhistory.spec import DimensionSpec


def validate_source_schema(
    history: DataFrame, source: DataFrame, spec: DimensionSpec
) -> None:
    """Raise ``SchemaMismatch`` unless the schema of ``source`` is compatible with ``history``."""
    require_same_columns(source, history.drop(*spec.metadata))
    spec.check_source(source.columns)


def initial_load(
    snapshot: DataFrame,
    spec: DimensionSpec,
    load_time: TimeLike,
    *,
    skip_rejected: bool = False,
) -> DataFrame:
    """Build the initial history: one open version per key, numbered from 1 in ascending key order.

    Null keys and keys with conflicting rows raise ``RejectedRows`` unless ``skip_rejected`` is set.
    """
    plan = plan_merge(
        create_empty_history(snapshot, spec),
        snapshot,
        spec,
        load_time,
        marks=HighWaterMarks(),
    )
    return _build_merged_history(plan, skip_rejected)


def plan_merge(
    history: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    load_time: TimeLike,
    *,
    partial: bool = False,
    allow_backdating: bool = False,
    marks: HighWaterMarks | None = None,
) -> MergePlan:
    """Plan the merge of a snapshot into a history at ``load_time``.

    A key without an open version is inserted, a missing key is closed unless the snapshot is
    ``partial``, and a key whose tracked columns changed is closed and given a new version. Null
    keys and keys with conflicting rows are counted as rejected, and their history is unchanged.

    Args:
        allow_backdating: Whether to allow changes at or before the latest stored start or end
            time. This can produce empty or inverted intervals, so by default such changes raise
            ``StaleLoad``.
        marks: High-water marks of the full history, if known. Otherwise the history is scanned to
            compute them, and a null key, time or flag raises ``DamagedHistory``.
    """
    validate_source_schema(history, snapshot, spec)
    marks = marks or HighWaterMarks.of(history, spec)
    event_time = spec.at(load_time)
    all_keys_new = get_open_versions(history, spec).isEmpty()
    pruned = prune_hot_key_rows(snapshot, spec.keys)
    keys = columns(spec.keys)
    # If all keys are new, the validation shuffle also orders them for surrogate key assignment.
    partitioned = (
        pruned.repartitionByRange(*keys) if all_keys_new else pruned.repartition(*keys)
    )
    changes = detect_changes(
        select_compared_columns(history, spec), partitioned, spec, partial, all_keys_new
    )
    transitions = changes.withColumns(
        {EVENT_TIME: event_time, END_TIME: null_like(event_time)}
    )
    plan = MergePlan(
        history, transitions, spec, marks.highest_key, [ACTION], all_new=all_keys_new
    )
    if plan.counts.changed and not allow_backdating:
        marks.require_later(moment_text(load_time))
    return plan


def merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    load_time: TimeLike,
    *,
    partial: bool = False,
    allow_backdating: bool = False,
    skip_rejected: bool = False,
) -> DataFrame:
    """Return the full history after applying ``plan_merge`` and updating the Type 1 columns.

    Null keys and keys with conflicting rows raise ``RejectedRows`` unless ``skip_rejected`` is set.
    """
    if spec.overwritten:
        snapshot = materialize_if_mutable(snapshot)
    plan = plan_merge(
        history,
        snapshot,
        spec,
        load_time,
        partial=partial,
        allow_backdating=allow_backdating,
    )
    return apply_type1_updates(
        _build_merged_history(plan, skip_rejected), snapshot, spec, like=history
    )


def _build_merged_history(plan: MergePlan, skip_rejected: bool) -> DataFrame:
    if plan.counts.faults and not skip_rejected:
        raise RejectedRows(
            f"{plan.counts.faults} keys are null or have conflicting rows"
        )
    return plan.history()


def apply_type1_updates(
    history: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    like: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the Type 1 columns in all versions of each valid key with the snapshot's values."""
    if not spec.overwritten:
        return history
    latest_values = get_valid_rows(snapshot, spec.keys).select(
        *columns(spec.keys), pack_struct(spec.overwritten).alias("__newest")
    )
    joined = join_lookup(
        history, latest_values, spec.keys, "left", [spec.surrogate_key], like=like
    )
    is_unmatched = column("__newest").isNull()
    updates = {
        name: F.when(is_unmatched, column(name)).otherwise(column("__newest", name))
        for name in spec.overwritten
    }
    return project_like(joined.withColumns(updates), history)
