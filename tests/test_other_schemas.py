"""Test that the operators are schema-agnostic.

Each operator runs on a sample history and on an equivalent one with a composite key, different
column names and timestamp validity columns. Both runs must return the same row count.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from dimhistory import DimensionSpec, FactSpec, state_as_of
from dimhistory.functions.columns import column, alias_columns
from dimhistory.functions.times import month_starts
from dimhistory.models.departure import predict_departure_scores
from dimhistory.models.next_value import predict_next_values
from dimhistory.operators import (
    changes,
    facts,
    feed,
    population,
    quality,
    sketches,
    timeline,
)
from dimhistory.plans.workforce import (
    EMPLOYEE_SPEC,
    FEED_SPEC,
    NAME_COLUMNS,
    read_history,
    read_table,
)

ALTERNATE_SPEC = DimensionSpec(
    keys=["staff.unit", "staff no"],
    tracked=["works at", "works.as"],
    surrogate_key="version no",
    valid_from="valid.from",
    valid_to="valid.to",
    current_flag="is current",
    validity="timestamp",
)
THEN, NOW = "2022-07-01", "2023-07-01"


def to_alternate_schema(df, key_column="id"):
    """Split the key into two columns, then cast and rename the others to match ALTERNATE_SPEC."""
    key_parts = (column(key_column) % 3).cast("string"), F.floor(column(key_column) / 3)
    df = df.withColumns(dict(zip(ALTERNATE_SPEC.keys, key_parts, strict=True))).drop(
        key_column
    )
    validity_columns = [
        name
        for name in (EMPLOYEE_SPEC.valid_from, EMPLOYEE_SPEC.valid_to)
        if name in df.columns
    ]
    df = df.withColumns(
        {name: column(name).cast("timestamp_ntz") for name in validity_columns}
    )
    rename_map = dict(
        zip(
            [*EMPLOYEE_SPEC.tracked, *EMPLOYEE_SPEC.metadata],
            [*ALTERNATE_SPEC.tracked, *ALTERNATE_SPEC.metadata],
        )
    )
    return df.select(
        alias_columns(df.columns, [rename_map.get(name, name) for name in df.columns])
    )


MONTHS = month_starts(date(2022, 1, 1), date(2022, 6, 1))
OPERATORS = {
    "state": lambda df, spec: state_as_of(df, spec, THEN),
    "net_changes": lambda df, spec: changes.net_changes(df, spec, THEN, NOW),
    "events": lambda df, spec: timeline.build_change_events(df, spec, spec.tracked),
    "column_changes": timeline.column_changes,
    "spells": timeline.spells,
    "previous_values": timeline.current_with_previous,
    "current_values": timeline.with_current_values,
    "audit": quality.audit,
    "repair": lambda df, spec: quality.rebuild_history(df, spec, spec)[0],
    "census": lambda df, spec: population.count_members_over_time(
        df, spec, MONTHS, *spec.tracked
    ),
    "movements": lambda df, spec: population.count_monthly_movements(
        df, spec, *spec.tracked
    ),
    "transitions": lambda df, spec: population.count_transitions(
        df, spec, spec.tracked[0]
    ),
    "survival": lambda df, spec: population.compute_survival_curves(
        df, spec, spec.tracked[1], NOW
    ),
    "mix": lambda df, spec: population.forecast_member_counts(
        df, spec, spec.tracked[1], THEN, NOW, 2
    ),
    "members": lambda df, spec: sketches.estimate_members(df, spec, NAME_COLUMNS),
    "departures": lambda df, spec: predict_departure_scores(df, spec, [THEN, NOW]),
    "next_values": lambda df, spec: predict_next_values(
        df, spec, spec.tracked[1], THEN
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_row_counts_match_across_schemas(spark, small_tables, name):
    history = read_history(spark, small_tables)
    operator = OPERATORS[name]
    expected = len(operator(history, EMPLOYEE_SPEC).collect())
    assert (
        len(operator(to_alternate_schema(history), ALTERNATE_SPEC).collect())
        == expected
        > 0
    )


def test_version_lookups_match_across_schemas(spark, small_tables, eager_splitting):
    def get_surrogate_keys(history, spec, entries, join_keys):
        lookup = facts.VersionLookup.of(history, spec, [])
        joined_df = lookup.attach(entries, FactSpec("entry_id", join_keys, "worked_at"))
        return dict(
            joined_df.select(
                "entry_id", column(facts.VERSION, spec.surrogate_key)
            ).collect()
        )

    history = read_history(spark, small_tables)
    entries = read_table(spark, small_tables, "timesheets")
    expected = get_surrogate_keys(history, EMPLOYEE_SPEC, entries, ["employee_id"])
    assert (
        get_surrogate_keys(
            to_alternate_schema(history),
            ALTERNATE_SPEC,
            to_alternate_schema(entries, "employee_id"),
            ALTERNATE_SPEC.keys,
        )
        == expected
    )


def test_change_feed_counts_match_across_schemas(spark, small_tables, eager_splitting):
    def get_feed_counts(history, spec, feed_df):
        revision = feed.plan_feed(
            history,
            feed.validate_feed(history, feed_df, spec, FEED_SPEC),
            spec,
            FEED_SPEC,
        )
        return revision.counts, revision.history().count()

    history = read_history(spark, small_tables)
    feed_df = read_table(spark, small_tables, "employee_changes")
    assert get_feed_counts(
        to_alternate_schema(history), ALTERNATE_SPEC, to_alternate_schema(feed_df)
    ) == get_feed_counts(history, EMPLOYEE_SPEC, feed_df)
