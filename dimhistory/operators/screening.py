"""Enforce key uniqueness in a snapshot and report the rows that violate it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import any_null, column, columns, pack_struct
from dimhistory.functions.comparison import to_comparable, contains_map
from dimhistory.operators.ordered import split_by_hot_keys
from dimhistory.operators.skew import find_hot_keys, join_lookup, can_broadcast
from dimhistory.runtime import materialize_if_mutable, materialize_with_weight

SOURCE_ROW = "__row"
REJECT_REASON = "__fault"
COPY_COUNT = "__copies"

NULL_KEY = "NULL_KEY"
CONFLICT = "CONFLICT"
DUPLICATE = "REPEAT"


def validate_snapshot(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with its ``SOURCE_ROW``, ``COPY_COUNT`` and any ``REJECT_REASON``.

    A key's rows are identical if and only if their min equals their max. Both are partially
    aggregated before the shuffle, so a hot key adds no more shuffle cost than any other key.
    """
    row = pack_struct(snapshot.columns)
    comparable_row = to_comparable(row, snapshot.schema)
    min_row = F.min(comparable_row)
    max_row = F.max(comparable_row)
    return snapshot.groupBy(columns(keys)).agg(
        (F.first(row) if contains_map(snapshot.schema) else min_row).alias(SOURCE_ROW),
        F.count("*").alias(COPY_COUNT),
        F.when(any_null(keys), NULL_KEY)
        .when(min_row != max_row, CONFLICT)
        .alias(REJECT_REASON),
    )


def prune_hot_key_rows(
    snapshot: DataFrame, keys: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Reduce each hot key to its min and max rows within each group of the ``per`` columns.

    ``validate_snapshot`` returns the same ``SOURCE_ROW`` and ``REJECT_REASON`` for the result, but
    not the same ``COPY_COUNT``. The result can be partitioned by key before validation without
    overloading a task, so each row is shuffled as is rather than as both a min and a max.
    """
    snapshot = materialize_if_mutable(snapshot)
    hot_keys = find_hot_keys(snapshot, keys, along=keys)
    if hot_keys is None:
        return snapshot
    hot_df, remaining_df = split_by_hot_keys(snapshot, hot_keys, keys)
    row = pack_struct(snapshot.columns)
    comparable_row = to_comparable(row, snapshot.schema)
    min_max_rows = F.array(
        F.min_by(row, comparable_row), F.max_by(row, comparable_row)
    ).alias(SOURCE_ROW)
    pruned_df = hot_df.groupBy(columns([*keys, *per])).agg(min_max_rows)
    return remaining_df.union(pruned_df.select(F.inline(SOURCE_ROW)))


def get_valid_rows(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the snapshot and drop rows with null or conflicting keys."""
    return (
        validate_snapshot(snapshot, keys)
        .where(column(REJECT_REASON).isNull())
        .select(f"{SOURCE_ROW}.*")
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``COPY_COUNT``."""
    return df.groupBy(columns(df.columns)).agg(F.count("*").alias(COPY_COUNT))


def find_key_violations(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return distinct rows with null or duplicate keys, plus ``COPY_COUNT`` and ``REJECT_REASON``."""
    reject_reason = F.coalesce(REJECT_REASON, F.when(column(COPY_COUNT) > 1, DUPLICATE))
    rejected_keys = (
        validate_snapshot(snapshot, keys)
        .select(*columns(keys), reject_reason.alias(REJECT_REASON))
        .dropna(subset=REJECT_REASON)
    )
    return get_rejected_rows(snapshot, keys, *materialize_with_weight(rejected_keys))


def get_rejected_rows(
    snapshot: DataFrame, keys: Sequence[str], rejected_keys: DataFrame, weight: int
) -> DataFrame:
    """Return the distinct rows whose key is null or in ``rejected_keys``.

    Each row includes its ``COPY_COUNT`` and ``REJECT_REASON``. ``rejected_keys`` is usually small
    enough to broadcast, in which case the valid rows are never shuffled.
    """

    def filter_rejected(joined_df: DataFrame) -> DataFrame:
        reject_reason = F.when(any_null(keys), NULL_KEY).otherwise(
            column(REJECT_REASON)
        )
        return joined_df.withColumn(REJECT_REASON, reject_reason).dropna(
            subset=REJECT_REASON
        )

    if can_broadcast(rejected_keys, weight):
        rejected_df = deduplicate_with_counts(
            filter_rejected(
                snapshot.join(F.broadcast(rejected_keys), list(keys), "left")
            )
        )
    else:
        salt_cols = [
            field.name for field in snapshot.schema if not contains_map(field.dataType)
        ]
        joined_df = join_lookup(
            deduplicate_with_counts(snapshot),
            rejected_keys,
            keys,
            "left",
            salt_cols,
            like=snapshot,
        )
        rejected_df = filter_rejected(joined_df)
    return rejected_df.select(*columns(snapshot.columns), COPY_COUNT, REJECT_REASON)
