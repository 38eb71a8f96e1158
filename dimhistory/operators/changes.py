"""Change detection: build change sets with each key's before image, after image and action."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimhistory.functions.columns import (
    all_of,
    column,
    columns,
    empty_like,
    pack_struct,
)
from dimhistory.functions.comparison import to_comparable, plain_fingerprint
from dimhistory.functions.times import TimeLike
from dimhistory.operators.screening import (
    COPY_COUNT,
    REJECT_REASON,
    SOURCE_ROW,
    validate_snapshot,
)
from dimhistory.operators.versions import highest_key, is_valid_at, get_open_versions
from dimhistory.spec import DimensionSpec

ACTION = "__action"
BEFORE = "__before"
AFTER = "__after"
OPEN_COUNT = "__open_count"

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
NOCHANGE = "NOCHANGE"
REJECTED = "REJECTED"
ACTIONS = (INSERT, UPDATE, DELETE, NOCHANGE, REJECTED)


def get_open_state(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return each key's latest open version as ``BEFORE``, with its count of open versions."""
    return (
        get_open_versions(history, spec)
        .groupBy(columns(spec.keys))
        .agg(
            F.max_by(pack_struct(history.columns), column(spec.surrogate_key)).alias(
                BEFORE
            ),
            F.count("*").alias(OPEN_COUNT),
        )
    )


def select_compared_columns(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Select only the history columns needed for change detection."""
    required_cols = [*spec.keys, *spec.tracked, spec.surrogate_key, spec.current_flag]
    return history.select(columns(required_cols))


def align_with_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    no_open_versions: bool = False,
) -> DataFrame:
    """Join each key's open version (``BEFORE``) to its snapshot row (``AFTER``).

    Both sides are first reduced to one row per key. The join reuses their partitioning and
    sort order, and cannot fan out. Closed versions are filtered out at the scan.

    Args:
        no_open_versions: Whether the history is known to have no open versions. If so, the result
            preserves the snapshot's partitioning, which a full outer join would lose.
    """
    incoming = (
        validate_snapshot(snapshot, spec.keys)
        .withColumnRenamed(SOURCE_ROW, AFTER)
        .drop(COPY_COUNT)
    )
    history, how = (
        (empty_like(history), "right") if no_open_versions else (history, "full")
    )
    return get_open_state(history, spec).join(incoming, list(spec.keys), how)


def same_values(schema: StructType, names: list[str] | tuple[str, ...]) -> Column:
    """Check ``BEFORE`` and ``AFTER`` for null-safe equality on the named columns."""

    def get_comparable_field(struct: str, name: str) -> Column:
        return to_comparable(column(struct, name), schema[name].dataType)

    return all_of(
        get_comparable_field(BEFORE, name).eqNullSafe(get_comparable_field(AFTER, name))
        for name in names
    )


def same_fingerprint(spec: DimensionSpec) -> Column:
    """Check whether the tracked columns of ``BEFORE`` and ``AFTER`` have equal plain fingerprints."""
    before, after = (
        [column(side, name) for name in spec.tracked] for side in (BEFORE, AFTER)
    )
    return plain_fingerprint(before) == plain_fingerprint(after)


def classify_change(schema: StructType, spec: DimensionSpec) -> Column:
    """Return the action that turns ``BEFORE`` into ``AFTER``; either may be null."""
    is_exact = spec.comparison == "exact"
    is_unchanged = (
        same_values(schema, spec.tracked) if is_exact else same_fingerprint(spec)
    )
    was_absent = column(BEFORE).isNull()
    is_absent = column(AFTER).isNull()
    return (
        F.when(was_absent, F.when(is_absent, NOCHANGE).otherwise(INSERT))
        .when(is_absent, DELETE)
        .when(is_unchanged, NOCHANGE)
        .otherwise(UPDATE)
    )


def detect_changes(
    history: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    partial: bool = False,
    no_open_versions: bool = False,
) -> DataFrame:
    """Return one row, with its ``ACTION``, per key that has an open version or a snapshot row.

    Null keys and keys with conflicting rows are ``REJECTED``. Keys missing from a ``partial``
    snapshot are not treated as deletes. For ``no_open_versions``, see ``align_with_snapshot``.
    """
    action = F.when(column(REJECT_REASON).isNotNull(), REJECTED)
    if partial:
        action = action.when(column(AFTER).isNull(), NOCHANGE)
    action = action.otherwise(classify_change(snapshot.schema, spec))
    return align_with_snapshot(history, snapshot, spec, no_open_versions).withColumn(
        ACTION, action
    )


def filter_by_action(changes: DataFrame, *actions: str) -> DataFrame:
    """Filter a change set to the given actions."""
    return changes.where(column(ACTION).isin(*actions))


def preview_merge(
    history: DataFrame, snapshot: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return, per ``action``, the number of ``keys`` and the surrogate key range it would assign."""
    max_key = F.lit(history.agg(highest_key(spec)).first()[0])
    counts = detect_changes(select_compared_columns(history, spec), snapshot, spec).agg(
        *(F.count_if(column(ACTION) == action).alias(action) for action in ACTIONS)
    )
    key_offsets = {INSERT: max_key, UPDATE: max_key + column(INSERT)}

    def build_summary_row(action: str) -> Column:
        key_count = column(action)
        offset = F.when(key_count > 0, key_offsets.get(action)).cast("long")
        return F.struct(
            F.lit(action).alias("action"),
            key_count.alias("keys"),
            (offset + 1).alias("first_key"),
            (offset + key_count).alias("last_key"),
        )

    return counts.select(F.inline(F.array(*map(build_summary_row, ACTIONS))))


def find_unrecorded_differences(
    history: DataFrame, snapshot: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Find keys that differ from their open version despite matching plain fingerprints.

    ``tracked_differs`` distinguishes a fingerprint collision from a change that affects only
    untracked columns.
    """
    return (
        align_with_snapshot(history, snapshot, spec)
        .where(
            f"{BEFORE} IS NOT NULL AND {AFTER} IS NOT NULL AND {REJECT_REASON} IS NULL"
        )
        .where(
            same_fingerprint(spec)
            & ~same_values(snapshot.schema, spec.attributes(snapshot))
        )
        .withColumn("tracked_differs", ~same_values(snapshot.schema, spec.tracked))
    )


def get_states_at(
    history: DataFrame, spec: DimensionSpec, since: TimeLike, until: TimeLike
) -> DataFrame:
    """Return each key's version at ``since`` as ``BEFORE`` and at ``until`` as ``AFTER``.

    Both are computed with one scan and one shuffle.
    """
    valid_at_start = is_valid_at(spec, since)
    valid_at_end = is_valid_at(spec, until)
    version = pack_struct(history.columns)
    surrogate_key = column(spec.surrogate_key)
    return (
        history.where(valid_at_start | valid_at_end)
        .groupBy(columns(spec.keys))
        .agg(
            F.max_by(version, F.when(valid_at_start, surrogate_key)).alias(BEFORE),
            F.max_by(version, F.when(valid_at_end, surrogate_key)).alias(AFTER),
        )
    )


def net_changes(
    history: DataFrame, spec: DimensionSpec, since: TimeLike, until: TimeLike
) -> DataFrame:
    """Return the net change set between two points in time, excluding reverted changes."""
    states = get_states_at(history, spec, since, until)
    changes = states.withColumn(ACTION, classify_change(history.schema, spec))
    return filter_by_action(changes, INSERT, UPDATE, DELETE)
