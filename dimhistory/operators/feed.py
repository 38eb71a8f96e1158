"""Build versions from change data capture (CDC) feeds and reconcile feeds with full snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.functions.columns import (
    any_null,
    column,
    columns,
    constant_array,
    pack_struct,
)
from dimhistory.functions.times import count_times_before, format_time
from dimhistory.operators.backlog import get_snapshot_times
from dimhistory.operators.changes import AFTER, DELETE, INSERT, UPDATE, filter_by_action
from dimhistory.operators.events import get_state_transitions, with_stored_state
from dimhistory.operators.merge import validate_source_schema
from dimhistory.operators.ordered import SkewAwareWindow
from dimhistory.operators.revision import EVENT_TIME, END_TIME, MergePlan
from dimhistory.operators.screening import REJECT_REASON
from dimhistory.operators.skew import join_lookup
from dimhistory.operators.versions import max_boundary_time, mark_closed, mark_open
from dimhistory.runtime import checkpoint, materialize_with_weight
from dimhistory.spec import DimensionSpec, FeedSpec

UNUSABLE = "UNUSABLE"
TOO_OLD = "TOO_OLD"


def is_valid_change(keys: Sequence[str], feed: FeedSpec) -> Column:
    """Return whether a change has a key, a timestamp and a known operation. Never null."""
    has_required_fields = ~any_null([*keys, feed.changed_at, feed.operation])
    return has_required_fields & column(feed.operation).isin(INSERT, UPDATE, DELETE)


def last_change(value: Column, feed: FeedSpec) -> Column:
    """Return an aggregate that takes ``value`` from the latest change, by time then change id."""
    return F.max_by(value, pack_struct([feed.changed_at, feed.change_id]))


def validate_feed(
    history: DataFrame, changes: DataFrame, spec: DimensionSpec, feed: FeedSpec
) -> DataFrame:
    """Set ``REJECT_REASON`` on changes that cannot be applied, and checkpoint the result.

    A change is too old unless its timestamp, truncated to the second, is after every start and
    end time stored for its key.
    """
    validate_source_schema(
        history, changes.select(columns(feed.source_columns(changes))), spec
    )
    # Versions entirely before the feed cannot affect the result; filtering enables file skipping.
    min_change_time = changes.agg(format_time(F.min(column(feed.changed_at)))).first()[
        0
    ]
    start = column(spec.valid_from)
    end = column(spec.valid_to)
    recent_versions = history.where(
        (start >= min_change_time) | (end >= min_change_time)
    )
    watermarks = recent_versions.groupBy(columns(spec.keys)).agg(
        max_boundary_time(spec).alias("__settled")
    )
    reject_reason = F.when(~is_valid_change(spec.keys, feed), UNUSABLE).when(
        spec.time_of(column(feed.changed_at)) <= column("__settled"), TOO_OLD
    )
    watermarks, weight = materialize_with_weight(watermarks)
    joined = join_lookup(
        changes, watermarks, spec.keys, "left", [feed.change_id], weight=weight
    )
    return checkpoint(
        joined.select(*columns(changes.columns), reject_reason.alias(REJECT_REASON))
    )


def plan_feed(
    history: DataFrame,
    validated_changes: DataFrame,
    spec: DimensionSpec,
    feed: FeedSpec,
    highest_key: int | None = None,
) -> MergePlan:
    """Plan the merge of the changes accepted by ``validate_feed``, each at its own event time."""
    changes = validated_changes.where(column(REJECT_REASON).isNull()).drop(
        REJECT_REASON
    )
    changes, events = _build_events(changes, feed.source_columns(changes), spec, feed)
    events = with_stored_state(events, history, spec)
    transitions = get_state_transitions(
        SkewAwareWindow.balanced(events, spec.keys, [EVENT_TIME], like=changes), spec
    )
    transitions = transitions.withColumn(REJECT_REASON, F.lit(None).cast("string"))
    return MergePlan(history, transitions, spec, highest_key, numbering=[EVENT_TIME])


def build_versions_from_feed(
    changes: DataFrame, spec: DimensionSpec, feed: FeedSpec
) -> DataFrame:
    """Build a new history from valid changes, using the change id to identify each version."""
    changes, events = _build_events(
        changes, [*feed.source_columns(changes), feed.change_id], spec, feed
    )
    transitions = get_state_transitions(
        SkewAwareWindow.balanced(events, spec.keys, [EVENT_TIME], like=changes), spec
    )
    versions = filter_by_action(transitions, INSERT, UPDATE).select(
        f"{AFTER}.*", EVENT_TIME, END_TIME
    )
    return mark_closed(
        mark_open(versions, spec, column(EVENT_TIME)), spec, column(END_TIME)
    ).drop(EVENT_TIME, END_TIME)


def _build_events(
    changes: DataFrame,
    payload_columns: Sequence[str],
    spec: DimensionSpec,
    feed: FeedSpec,
) -> tuple[DataFrame, DataFrame]:
    """Return the changes with ``EVENT_TIME`` added, and the latest per key and second as events."""
    changes = changes.withColumn(EVENT_TIME, spec.time_of(column(feed.changed_at)))
    latest_state = last_change(
        F.when(column(feed.operation) != DELETE, pack_struct(payload_columns)), feed
    )
    return changes, changes.groupBy(*columns(spec.keys), EVENT_TIME).agg(
        latest_state.alias(AFTER)
    )


def find_snapshot_mismatches(
    changes: DataFrame,
    snapshots: DataFrame,
    snapshot_time_col: str,
    spec: DimensionSpec,
    feed: FeedSpec,
) -> DataFrame:
    """Return the mismatches between each snapshot and each key's latest change before it.

    The ``problem`` column is ``NOT_DELETED`` if the snapshot contains a key that the feed deleted,
    ``MISSING`` if it lacks an active key, or ``DIFFERENT`` if none of its rows for the key matches
    the tracked values of the change.

    Uses a union and aggregations instead of a join, so duplicate keys are combined map-side.
    """
    keys = columns(spec.keys)
    tracked = columns(spec.tracked)
    expected = _get_states_before(
        changes, get_snapshot_times(snapshots, snapshot_time_col), spec, feed
    )
    actual = snapshots.select(
        format_time(column(snapshot_time_col)).alias(EVENT_TIME), *keys, *tracked
    )
    mismatch_type = (
        F.when(
            column("__change", "deleted"), F.when(column("__present"), "NOT_DELETED")
        )
        .when(~column("__present"), "MISSING")
        .when(~column("__agrees"), "DIFFERENT")
    )
    return (
        expected.unionByName(actual, allowMissingColumns=True)
        .groupBy(EVENT_TIME, *keys, *tracked)
        .agg(
            F.max("__change").alias("__change"),
            F.expr("bool_or(__change IS NULL) AS __present"),
        )
        .groupBy(EVENT_TIME, *keys)
        .agg(
            F.expr("bool_or(__present AND __change IS NOT NULL) AS __agrees"),
            F.max("__change").alias("__change"),
            F.bool_or("__present").alias("__present"),
        )
        .dropna(subset="__change")
        .select(
            column(EVENT_TIME)
            .cast(snapshots.schema[snapshot_time_col].dataType)
            .alias(snapshot_time_col),
            *keys,
            column("__change", feed.change_id),
            mismatch_type.alias("problem"),
        )
        .dropna(subset="problem")
    )


def _get_states_before(
    changes: DataFrame,
    snapshot_times: Sequence[str],
    spec: DimensionSpec,
    feed: FeedSpec,
) -> DataFrame:
    """Return each key's latest change strictly before each snapshot time (``EVENT_TIME``)."""
    keys = columns(spec.keys)
    times_array = constant_array(snapshot_times, "string")
    interval_index = count_times_before(feed.changed_at, snapshot_times, inclusive=True)
    change = F.struct(
        column(feed.change_id), (column(feed.operation) == DELETE).alias("deleted")
    )
    state = F.struct(*columns(spec.tracked), change.alias("__change"))
    # Each key has at most one row per interval between snapshots, so window partitions stay small.
    window = Window.partitionBy(keys).orderBy("__gap")
    snapshot_count = F.lead("__gap", default=len(snapshot_times)).over(window) - column(
        "__gap"
    )
    return (
        changes.where(is_valid_change(spec.keys, feed))
        .groupBy(*keys, interval_index.alias("__gap"))
        .agg(last_change(state, feed).alias("__state"))
        .withColumn(
            "__times", F.slice(times_array, column("__gap") + 1, snapshot_count)
        )
        .select(F.explode("__times").alias(EVENT_TIME), *keys, "__state.*")
    )
