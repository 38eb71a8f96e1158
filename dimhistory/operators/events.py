"""Convert each key's sequence of states into the transitions that define its versions.

An event consists of a key, an ``EVENT_TIME`` and the key's row ``AFTER`` that time, which is null
if the key was deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, columns
from dimhistory.operators.changes import (
    ACTION,
    AFTER,
    BEFORE,
    NOCHANGE,
    OPEN_COUNT,
    REJECTED,
    classify_change,
    select_compared_columns,
    get_open_state,
)
from dimhistory.operators.ordered import SkewAwareWindow, lead_value, lag_row
from dimhistory.operators.revision import EVENT_TIME, END_TIME
from dimhistory.operators.screening import REJECT_REASON
from dimhistory.spec import DimensionSpec


def with_stored_state(
    events: DataFrame, history: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Add each key's open version as an event with a null time, so that it sorts first."""
    compared_fields = F.struct(
        *(column(BEFORE, name) for name in (*spec.keys, *spec.tracked))
    )
    stored_state = get_open_state(select_compared_columns(history, spec), spec)
    stored_state = stored_state.select(
        *columns(spec.keys), compared_fields.alias(AFTER), OPEN_COUNT
    )
    return events.unionByName(stored_state, allowMissingColumns=True)


def get_state_transitions(events: SkewAwareWindow, spec: DimensionSpec) -> DataFrame:
    """Return the events that change a key's state, with the next one's time as ``END_TIME``.

    A no-op event matches the version in effect, so it is enough to compare each event with its
    predecessor; no iteration is needed.

    If the window is partitioned by ``REJECT_REASON`` as well as by key, rejected events are
    excluded from that comparison and returned with the action ``REJECTED``.
    """
    schema = events.frame.schema
    action = classify_change(schema[AFTER].dataType, spec)
    if REJECT_REASON in events.keys:
        action = F.when(column(REJECT_REASON).isNull(), action).otherwise(REJECTED)
    if OPEN_COUNT not in schema.names:
        events = events.with_columns({OPEN_COUNT: F.lit(None).cast("long")})
    return (
        events.scan({"__last": lag_row([AFTER])})
        .with_columns({BEFORE: column("__last", AFTER)})
        .with_columns({ACTION: action})
        .where(column(ACTION) != NOCHANGE)
        .scan(
            {END_TIME: lead_value(column(EVENT_TIME)), "__ended": lag_row([OPEN_COUNT])}
        )
        .frame.dropna(subset=EVENT_TIME)
        .select(
            *columns(events.keys),
            ACTION,
            EVENT_TIME,
            END_TIME,
            AFTER,
            column("__ended", OPEN_COUNT),
        )
    )
