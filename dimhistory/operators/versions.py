"""Selecting, opening and closing the versions of a history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, columns, empty_like, pack_struct
from dimhistory.functions.times import TimeLike
from dimhistory.spec import DimensionSpec

# Column names for the bounds of an interval within a version's validity period.
START = "__start"
END = "__end"


def get_open_versions(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the versions flagged as current."""
    return history.where(column(spec.current_flag))


def get_closed_versions(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the expired versions."""
    return history.where(~column(spec.current_flag))


def mark_open(source: DataFrame, spec: DimensionSpec, start_time: Column) -> DataFrame:
    """Convert source rows to open versions valid from ``start_time``."""
    return source.withColumns(
        {
            spec.valid_from: start_time,
            spec.valid_to: spec.open_end,
            spec.current_flag: F.lit(True),
        }
    )


def mark_closed(
    versions: DataFrame, spec: DimensionSpec, end_time: Column
) -> DataFrame:
    """Close versions at ``end_time``, leaving rows unchanged where it is null."""
    return versions.withColumns(
        {
            spec.valid_to: F.coalesce(end_time, column(spec.valid_to)),
            spec.current_flag: column(spec.current_flag) & end_time.isNull(),
        }
    )


def create_empty_history(source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Create an empty DataFrame with the history schema for ``source``."""
    spec.check_source(source.columns)
    empty_df = empty_like(source).withColumn(
        spec.surrogate_key, F.lit(None).cast("long")
    )
    return mark_open(empty_df, spec, spec.open_end)


def highest_key(spec: DimensionSpec) -> Column:
    """Return an aggregate for the maximum surrogate key of all versions, or 0 if there are none."""
    return F.coalesce(F.max(column(spec.surrogate_key)), F.lit(0)).cast("long")


def max_boundary_time(spec: DimensionSpec) -> Column:
    """Return an aggregate for the latest start or end time, ignoring the open-end sentinel."""
    bounds = [
        F.nullif(column(name), spec.open_end)
        for name in (spec.valid_from, spec.valid_to)
    ]
    return F.max(F.greatest(*bounds))


def has_nonempty_interval(spec: DimensionSpec) -> Column:
    """Return a predicate for versions with a non-empty validity interval."""
    return column(spec.valid_from) < column(spec.valid_to)


def is_valid_at(spec: DimensionSpec, as_of: TimeLike) -> Column:
    """Return a predicate for versions valid at ``as_of``. Supports predicate pushdown."""
    as_of_col = spec.at(as_of)
    return (column(spec.valid_from) <= as_of_col) & (column(spec.valid_to) > as_of_col)


def get_latest_versions(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the version with the highest surrogate key for each business key."""
    latest = F.max_by(pack_struct(versions.columns), column(spec.surrogate_key))
    return (
        versions.groupBy(columns(spec.keys))
        .agg(latest.alias("__newest"))
        .select("__newest.*")
    )


def state_as_of(history: DataFrame, spec: DimensionSpec, as_of: TimeLike) -> DataFrame:
    """Return a point-in-time snapshot with one version for each key valid at ``as_of``."""
    return get_latest_versions(history.where(is_valid_at(spec, as_of)), spec)


def roll_back(history: DataFrame, spec: DimensionSpec, as_of: TimeLike) -> DataFrame:
    """Roll the history back to ``as_of``: drop later versions and reopen those closed after it."""
    cutoff = spec.at(as_of)
    end = column(spec.valid_to)
    return history.where(column(spec.valid_from) <= cutoff).withColumns(
        {
            spec.valid_to: F.when(end > cutoff, spec.open_end).otherwise(end),
            spec.current_flag: (end > cutoff) | column(spec.current_flag),
        }
    )
