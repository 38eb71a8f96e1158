"""Per-key timelines of a history: version ordering, changes and contiguous runs.

A key's timeline is its versions ordered by start time. Versions with the same start time are
deduplicated, keeping the highest surrogate key. A version *continues* the previous version if it
starts exactly when that one ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import all_of, column, columns, null_like, pack_struct
from dimhistory.functions.comparison import to_comparable
from dimhistory.functions.times import parse_time, seconds_between
from dimhistory.operators.changes import (
    ACTION,
    AFTER,
    BEFORE,
    DELETE,
    INSERT,
    UPDATE,
    select_compared_columns,
    get_open_state,
)
from dimhistory.operators.ordered import (
    SkewAwareWindow,
    lead_value,
    last_non_null,
    lag_value,
    running_count,
)
from dimhistory.operators.revision import EVENT_TIME
from dimhistory.operators.skew import join_lookup
from dimhistory.spec import DimensionSpec

CONTINUES_PREVIOUS = "__continues"
CONTINUED_BY_NEXT = "__continued"
RUN_KEY = "__run_key"
FIRST_VERSION = "__first"
LAST_VERSION = "__last"


def build_timeline(
    history: DataFrame, spec: DimensionSpec, carried: Sequence[str]
) -> SkewAwareWindow:
    """Build each key's timeline, passing through the ``carried`` columns.

    ``CONTINUES_PREVIOUS`` and ``CONTINUED_BY_NEXT`` flag whether a version is contiguous with the
    previous and next one. ``BEFORE`` holds the previous version's end time and ``carried``
    columns, even across a gap.
    """
    start = column(spec.valid_from)
    end = column(spec.valid_to)
    versions = history.select(columns([*spec.keys, *carried, *spec.metadata]))
    return (
        SkewAwareWindow.balanced(
            versions, spec.keys, [spec.valid_from, spec.surrogate_key]
        )
        .scan({"__next_start": lead_value(start)})
        .where(~start.eqNullSafe(column("__next_start")))
        .scan({BEFORE: lag_value(pack_struct([spec.valid_to, *carried]))})
        .with_columns(
            {
                CONTINUES_PREVIOUS: start.eqNullSafe(column(BEFORE, spec.valid_to)),
                CONTINUED_BY_NEXT: end.eqNullSafe(column("__next_start")),
            }
        )
    )


def equals_previous(history: DataFrame, column_name: str) -> Column:
    """Return a null-safe equality check between a column and its value in ``BEFORE``."""
    data_type = history.schema[column_name].dataType
    return to_comparable(column(column_name), data_type).eqNullSafe(
        to_comparable(column(BEFORE, column_name), data_type)
    )


def build_change_events(
    history: DataFrame, spec: DimensionSpec, carried: Sequence[str]
) -> DataFrame:
    """Convert a history to a change feed with ``ACTION``, ``EVENT_TIME``, ``BEFORE`` and ``AFTER``.

    Each version emits an insert or an update. A closed version with no contiguous successor also
    emits a delete.
    """
    is_update = column(CONTINUES_PREVIOUS)
    values = pack_struct(carried)
    upsert_event = F.struct(
        F.when(is_update, UPDATE).otherwise(INSERT).alias(ACTION),
        column(spec.valid_from).alias(EVENT_TIME),
        F.when(is_update, F.struct(*(column(BEFORE, name) for name in carried))).alias(
            BEFORE
        ),
        values.alias(AFTER),
    )
    delete_event = F.struct(
        F.lit(DELETE).alias(ACTION),
        column(spec.valid_to).alias(EVENT_TIME),
        values.alias(BEFORE),
        null_like(values).alias(AFTER),
    )
    not_deleted = column(spec.current_flag) | column(CONTINUED_BY_NEXT)
    events = F.when(not_deleted, F.array(upsert_event)).otherwise(
        F.array(upsert_event, delete_event)
    )
    return build_timeline(history, spec, carried).frame.select(
        *columns([*spec.keys, spec.surrogate_key]), F.inline(events)
    )


def column_changes(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return one row per column changed between contiguous versions, with both values as strings."""
    attributes = spec.attributes(history)
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            column(BEFORE, name).cast("string").alias("old_value"),
            column(name).cast("string").alias("new_value"),
            equals_previous(history, name).alias("__same"),
        )
        for name in attributes
    ]
    id_columns = columns([spec.surrogate_key, *spec.keys, spec.valid_from])
    return (
        build_timeline(history, spec, attributes)
        .frame.where(CONTINUES_PREVIOUS)
        .select(*id_columns, F.inline(F.array(*comparisons)))
        .where("NOT __same")
        .drop("__same")
    )


def label_runs(
    versions: SkewAwareWindow, label_column: str, compared_columns: Sequence[str]
) -> SkewAwareWindow:
    """Set each version's ``RUN_KEY`` to the ``label_column`` value of the first version in its run.

    A run is a maximal sequence of contiguous versions with equal values in ``compared_columns``.
    """
    df = versions.frame
    continues_run = column(CONTINUES_PREVIOUS) & all_of(
        equals_previous(df, name) for name in compared_columns
    )
    return versions.scan(
        {RUN_KEY: last_non_null(F.when(~continues_run, column(label_column)))}
    )


def collapse_runs(
    labelled: DataFrame, spec: DimensionSpec, carried: Sequence[str]
) -> DataFrame:
    """Return ``FIRST_VERSION``, ``LAST_VERSION`` and a ``versions`` count per key and ``RUN_KEY``."""
    version = pack_struct([*carried, *spec.metadata])
    start = column(spec.valid_from)
    return labelled.groupBy(*columns(spec.keys), RUN_KEY).agg(
        F.min_by(version, start).alias(FIRST_VERSION),
        F.max_by(version, start).alias(LAST_VERSION),
        F.count("*").alias("versions"),
    )


def spells(
    history: DataFrame, spec: DimensionSpec, carried: Sequence[str] = ()
) -> DataFrame:
    """Return each key's contiguous validity periods (spells) and their initial ``carried`` values.

    ``gap_seconds`` is the time since the previous spell ended, negative if they overlap. It is
    null for a key's first spell or when a timestamp cannot be parsed.
    """
    numbered = build_timeline(history, spec, carried).scan(
        {RUN_KEY: running_count(~column(CONTINUES_PREVIOUS))}
    )
    start = column(FIRST_VERSION, spec.valid_from)
    previous_end = column(FIRST_VERSION, BEFORE, spec.valid_to)
    return collapse_runs(numbered.frame, spec, [*carried, BEFORE]).select(
        *columns(spec.keys),
        column(RUN_KEY).alias("spell_no"),
        start.alias("started"),
        column(LAST_VERSION, spec.valid_to).alias("ended"),
        column(LAST_VERSION, spec.current_flag).alias("is_open"),
        "versions",
        seconds_between(parse_time(previous_end), parse_time(start)).alias(
            "gap_seconds"
        ),
        *(column(FIRST_VERSION, name) for name in carried),
    )


def current_with_previous(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build the SCD Type 3 view: open versions with ``previous_<column>`` for each tracked column.

    The previous value is the latest earlier non-null value that differs from the current one.
    ``versions`` counts all versions of the key.
    """
    keys = columns(spec.keys)
    sort_key = pack_struct([spec.valid_from, spec.surrogate_key])
    compared_columns = [*spec.keys, *spec.tracked, spec.valid_from, spec.surrogate_key]
    is_earlier = column(spec.valid_from) < column(BEFORE, spec.valid_from)

    def get_previous_value(name: str) -> Column:
        is_candidate = (
            is_earlier & column(name).isNotNull() & ~equals_previous(history, name)
        )
        return F.max_by(column(name), F.when(is_candidate, sort_key)).alias(
            f"previous_{name}"
        )

    current = get_open_state(history, spec).select(*keys, BEFORE)
    versions = history.select(columns(compared_columns))
    return (
        join_lookup(versions, current, spec.keys, "inner", [spec.surrogate_key])
        .groupBy(keys)
        .agg(
            F.first(BEFORE).alias(BEFORE),
            *map(get_previous_value, spec.tracked),
            F.count("*").alias("versions"),
        )
        .select(
            f"{BEFORE}.*",
            *columns(f"previous_{name}" for name in spec.tracked),
            "versions",
        )
    )


def with_current_values(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build the SCD Type 6 view: add each key's current tracked values as ``current_<column>``."""
    current_values = [
        column(BEFORE, name).alias(f"current_{name}") for name in spec.tracked
    ]
    current = get_open_state(select_compared_columns(history, spec), spec).select(
        *columns(spec.keys), *current_values
    )
    return join_lookup(history, current, spec.keys, "left", [spec.surrogate_key])
