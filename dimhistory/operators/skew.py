"""Hot key detection and salted joins for skewed data.

A key is *hot* if it holds more than half the rows of an average shuffle partition, and at least
``spark.dimhistory.hotKey.minRows`` rows. With P partitions there are at most about 2P hot keys,
regardless of table size, so their metadata is safe to broadcast.

Hot keys are detected by sampling. The sample only affects partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import all_of, column, columns, pack_struct
from dimhistory.runtime import checkpoint, observe_metrics, get_shuffle_partitions

MIN_HOT_ROWS_SETTING = "spark.dimhistory.hotKey.minRows"
MAX_BROADCAST_ROWS_SETTING = "spark.dimhistory.broadcast.maxRows"
SPLIT_POINTS = "__cuts"

_DEFAULT_MIN_HOT_ROWS = 20_000
_DEFAULT_MAX_BROADCAST_ROWS = 100_000
_COPIES_PER_CHUNK = 10_000
_SALT = "__salt"

# Slices are hash-partitioned, so many are needed per partition to balance the load.
_SLICES_PER_PARTITION = 16
_SAMPLES_PER_SLICE = 8
_MIN_HOT_KEY_SAMPLES = _SLICES_PER_PARTITION * _SAMPLES_PER_SLICE // 2
_SEED = 17


@dataclass(frozen=True)
class HotKeys:
    """Hot keys and their split points, estimated from a sample.

    Attributes:
        table: One row per key, with the sorted ``SPLIT_POINTS`` that divide it into even slices.
        most_cuts: The maximum number of split points for any key.
        has_ties: Whether a single value spans several slices, so that its rows cannot be split.
    """

    table: DataFrame
    most_cuts: int
    has_ties: bool


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    along: Sequence[str],
    largest_key: int | None = None,
) -> HotKeys | None:
    """Return the hot keys with split points on the ``along`` columns, or ``None`` if none are hot.

    If no key is large, this costs one scan of the key columns. The scan is skipped if
    ``largest_key``, an upper bound on the row count per key, is below the hot key threshold.
    """
    spark = df.sparkSession
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))
    if largest_key is not None and largest_key < min_hot_rows:
        return None
    estimated_rows = _estimate_row_count_if_skewed(df, keys, min_hot_rows)
    if estimated_rows is None:
        return None

    sample_size = (
        get_shuffle_partitions(spark) * _SLICES_PER_PARTITION * _SAMPLES_PER_SLICE
    )
    fraction = min(1.0, sample_size / estimated_rows)
    # If the sample covers the whole table, split at every row instead of every nth row.
    stride = _SAMPLES_PER_SLICE if fraction < 1 else 1
    split_points = F.expr(f"filter(__sample, (value, i) -> i > 0 AND i % {stride} = 0)")
    hot_keys = (
        df.select(*columns(keys), pack_struct(along).alias("__value"))
        .sample(fraction, _SEED)
        .groupBy(columns(keys))
        .agg(F.sort_array(F.collect_list("__value")).alias("__sample"))
        .where(
            F.size("__sample")
            >= max(_SLICES_PER_PARTITION / 2 * stride, min_hot_rows * fraction)
        )
        .select(
            *columns(keys),
            F.array_distinct(split_points).alias(SPLIT_POINTS),
            F.size(split_points).alias("__wanted"),
        )
    )
    hot_keys, observation = observe_metrics(
        hot_keys,
        most_cuts=F.max(F.size(SPLIT_POINTS)),
        has_ties=F.bool_or(F.size(SPLIT_POINTS) < column("__wanted")),
    )
    table = checkpoint(hot_keys.drop("__wanted"))
    return (
        None
        if observation.get["most_cuts"] is None
        else HotKeys(table, **observation.get)
    )


def _estimate_row_count_if_skewed(
    df: DataFrame, keys: Sequence[str], min_hot_rows: int
) -> float | None:
    """Estimate the total row count, or return ``None`` if no key reaches about ``min_hot_rows``."""
    fraction = min(1.0, _MIN_HOT_KEY_SAMPLES / min_hot_rows)
    sample, observation = observe_metrics(
        df.select(columns(keys)).sample(fraction, _SEED), rows=F.count("*")
    )
    key_counts = sample.groupBy(columns(keys)).agg(F.count("*").alias("__rows"))
    return (
        None
        if key_counts.where(f"__rows >= {min_hot_rows * fraction}").isEmpty()
        else observation.get["rows"] / fraction
    )


def join_small_table(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast ``small_df`` and left join it with null-safe equality. Its size must be bounded."""
    key_aliases = {name: f"__bounded_{index}" for index, name in enumerate(keys)}
    join_condition = all_of(
        column(name).eqNullSafe(column(alias)) for name, alias in key_aliases.items()
    )
    broadcast_df = F.broadcast(small_df.withColumnsRenamed(key_aliases))
    return df.join(broadcast_df, join_condition, "left").drop(*key_aliases.values())


def can_broadcast(df: DataFrame, weight: int) -> bool:
    """Check a ``weight`` from ``runtime.materialize_with_weight`` against the broadcast limit."""
    limit = df.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, None)
    return weight <= int(limit or _DEFAULT_MAX_BROADCAST_ROWS)


def broadcast_if_small(df: DataFrame, weight: int) -> DataFrame:
    """Broadcast a materialized table if it is small; otherwise rely on AQE to split hot keys."""
    return F.broadcast(df) if can_broadcast(df, weight) else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
    *,
    condition: Column | None = None,
    like: DataFrame | None = None,
    largest_key: int | None = None,
    weight: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting only the hot keys.

    Adaptive query execution (AQE) cannot split a skewed join whose other side is the direct output
    of an aggregation, which is the common case here.

    Args:
        how: ``inner``, ``left``, ``semi`` or ``anti``.
        salt_cols: Columns of ``df`` that vary within a key. The salt is their hash, so
            partitioning is deterministic across task retries.
        condition: An extra join condition, in addition to key equality.
        like: A table with the same keys that is cheaper to sample than ``df``.
        largest_key: An upper bound on the row count per key, if known. A low bound skips sampling.
        weight: An upper bound on the weight of ``lookup``, if known. A small lookup table is
            broadcast, and ``df`` is then neither sampled nor shuffled.
    """
    if weight is not None and can_broadcast(lookup, weight):
        return _join(df, F.broadcast(lookup), keys, condition, how)
    hot_keys = find_hot_keys(df if like is None else like, keys, salt_cols, largest_key)
    if hot_keys is None:
        return _join(df, lookup, keys, condition, how)

    max_salts = hot_keys.table.select(*columns(keys), F.size(SPLIT_POINTS).alias(_SALT))
    max_salt = F.coalesce(_SALT, F.lit(0))
    row_salt = F.pmod(F.hash(*columns(salt_cols)), max_salt + 1)
    all_salts = F.explode(F.sequence(F.lit(0), max_salt))
    salted_df = join_small_table(df, max_salts, keys).withColumn(_SALT, row_salt)
    replicated_lookup = join_small_table(lookup, max_salts, keys).withColumn(
        _SALT, all_salts
    )
    return _join(salted_df, replicated_lookup, [*keys, _SALT], condition, how).drop(
        _SALT
    )


def _join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    condition: Column | None,
    how: str,
) -> DataFrame:
    key_aliases = {name: f"__lookup_{index}" for index, name in enumerate(keys)}
    join_condition = all_of(
        column(name) == column(alias) for name, alias in key_aliases.items()
    )
    if condition is not None:
        join_condition &= condition
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts across partitions."""
    count = column(count_col)
    chunk_starts = F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_CHUNK))
    chunk_size = F.least(count - column("__chunk"), F.lit(_COPIES_PER_CHUNK)).cast(
        "int"
    )
    chunks = df.withColumn("__chunk", F.explode(chunk_starts))
    # Set the partition count explicitly, or AQE would coalesce the few small chunk rows again.
    return (
        chunks.repartition(
            get_shuffle_partitions(df.sparkSession), *columns(chunks.columns)
        )
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), chunk_size)))
        .drop(count_col, "__chunk", "__copy")
    )
