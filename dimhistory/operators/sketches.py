"""Approximate aggregations that use bounded-size sketches to avoid a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import (
    any_null,
    column,
    columns,
    constant_array,
    quoted,
)
from dimhistory.functions.comparison import serialize_columns
from dimhistory.functions.times import parse_time, seconds_between, format_time
from dimhistory.operators.backlog import get_snapshot_times
from dimhistory.operators.versions import get_closed_versions
from dimhistory.spec import DimensionSpec

_TASKS_PER_LANE = 512

# 16 sketches of 2 ** 14 hashes have a combined standard error of 0.2% and merge in parallel.
_NUM_SHARDS = 16
_THETA_LG_NOM_ENTRIES = 14

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a rank error of at most 0.15% with 99% confidence.
_KLL_K = 2_000

# A frequent-items sketch with n counters has an error of at most 3.5 / n of the row count.
_FREQUENT_ITEMS_ERROR = 3.5


def _aggregate_in_two_stages(
    rows: DataFrame,
    group_cols: Sequence[str],
    sketches: Sequence[Column],
    merges: Sequence[Column],
) -> DataFrame:
    """Build partial ``sketches`` per group, then combine them with the ``merges`` aggregates.

    Each file split is a task that produces its own sketches. These are first merged within
    buckets of tasks (``__lane``), so that no single task has to merge all of them.
    """
    bucketed_df = rows.withColumn(
        "__lane", F.floor(F.spark_partition_id() / _TASKS_PER_LANE)
    )
    partial_sketches = bucketed_df.groupBy(*columns(group_cols), "__lane").agg(
        *sketches
    )
    return partial_sketches.groupBy(columns(group_cols)).agg(*merges)


def build_snapshot_sketches(
    snapshots: DataFrame, time_col: str, spec: DimensionSpec
) -> DataFrame:
    """Build Theta sketches of each snapshot's ``keys`` and ``states`` (keys plus tracked values).

    A snapshot of any size is reduced to a few megabytes, with one row per hash ``shard``.
    """

    def hash_columns(names: Sequence[str]) -> Column:
        return F.when(
            ~any_null(spec.keys), F.xxhash64(serialize_columns(snapshots, names))
        )

    digests = F.array(
        hash_columns(spec.keys), hash_columns([*spec.keys, *spec.tracked])
    )
    is_key_digest = column("__which") == 0
    digest = column("__digest")
    hashed_df = snapshots.select(
        column(time_col), F.posexplode(digests).alias("__which", "__digest")
    )
    sketch_inputs = {
        "keys": F.when(is_key_digest, digest),
        "states": F.when(~is_key_digest, digest),
    }
    return _aggregate_in_two_stages(
        hashed_df.withColumn("shard", F.pmod(F.hash(digest), F.lit(_NUM_SHARDS))),
        [time_col, "shard"],
        [
            F.theta_sketch_agg(sketch_inputs[name], _THETA_LG_NOM_ENTRIES).alias(name)
            for name in sketch_inputs
        ],
        [
            F.theta_union_agg(name, _THETA_LG_NOM_ENTRIES).alias(name)
            for name in sketch_inputs
        ],
    )


def estimate_churn(sketches: DataFrame, time_col: str) -> DataFrame:
    """Estimate how each snapshot differs from the ``previous`` one, using only their sketches.

    Returns estimated counts of ``added_keys``, ``removed_keys`` and ``new_states``.
    """
    times = get_snapshot_times(sketches, time_col)
    times_array = constant_array(times, "string")
    position = F.array_position(times_array, format_time(column(time_col))).cast("int")
    current_df = sketches.select(
        (position - 1).alias("index"), "shard", "keys", "states"
    )
    previous_df = sketches.select(position, "shard", "keys", "states")
    previous_df = previous_df.toDF("index", "shard", "old_keys", "old_states")

    def estimate_difference(left: str, right: str) -> Column:
        difference = F.coalesce(F.theta_difference(left, right), column(left))
        return F.coalesce(F.sum(F.theta_sketch_estimate(difference)), F.lit(0))

    def get_time(index: Column) -> Column:
        return F.get(times_array, index).cast(sketches.schema[time_col].dataType)

    return (
        current_df.join(previous_df, ["index", "shard"], "full")
        .where(column("index").between(1, len(times) - 1))
        .groupBy(
            get_time(column("index")).alias(time_col),
            get_time(column("index") - 1).alias("previous"),
        )
        .agg(
            estimate_difference("keys", "old_keys").alias("added_keys"),
            estimate_difference("old_keys", "keys").alias("removed_keys"),
            estimate_difference("states", "old_states").alias("new_states"),
        )
    )


def estimate_members(
    history: DataFrame, spec: DimensionSpec, by: Sequence[str]
) -> DataFrame:
    """Count ``versions`` and estimate distinct ``members`` per value of each column in ``by``.

    ``group_kind`` holds the column name, or ``all`` for the grand total row.
    """
    key_hash = F.xxhash64(serialize_columns(history, spec.keys))
    sketches = F.count("*").alias("versions"), F.hll_sketch_agg(
        "__key", _HLL_LG_CONFIG_K
    ).alias("members")
    merges = (
        F.zeroifnull(F.sum("versions")).alias("versions"),
        F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members"),
    )
    groups = [
        F.struct(
            F.lit(name).alias("group_kind"),
            column(name).cast("string").alias("group_value"),
        )
        for name in by
    ]
    hashed_df = history.select(key_hash.alias("__key"), *columns(by))
    unpivoted_df = hashed_df.select("__key", F.inline(F.array(*groups)))
    group_totals = _aggregate_in_two_stages(
        unpivoted_df, ["group_kind", "group_value"], sketches, merges
    )
    grand_total = _aggregate_in_two_stages(hashed_df, [], sketches, merges).withColumn(
        "group_kind", F.lit("all")
    )
    return group_totals.unionByName(grand_total, allowMissingColumns=True)


def estimate_lifetimes(
    history: DataFrame, spec: DimensionSpec, by: str, quantiles: Sequence[float]
) -> DataFrame:
    """Count closed ``versions`` and estimate lifetime ``quantiles`` in seconds per ``by`` value."""
    start, end = (parse_time(column(name)) for name in (spec.valid_from, spec.valid_to))
    lifetimes = get_closed_versions(history, spec).withColumn(
        "__seconds", seconds_between(start, end)
    )
    merged_sketch = F.kll_merge_agg_bigint("__sketch", _KLL_K)
    estimates = F.kll_sketch_get_quantile_bigint(
        merged_sketch, F.lit(list(map(float, quantiles)))
    )
    return _aggregate_in_two_stages(
        lifetimes.dropna(subset="__seconds"),
        [by],
        [
            F.count("*").alias("__n"),
            F.kll_sketch_agg_bigint("__seconds", _KLL_K).alias("__sketch"),
        ],
        [F.sum("__n").alias("versions"), estimates.alias("quantiles")],
    )


def find_heavy_hitters(rows: DataFrame, key: str, share: float) -> DataFrame:
    """Return every ``key`` with at least ``share`` of the rows, and none below ``share / 2``.

    The error in ``estimated_rows`` is less than ``share / 4`` of ``total_rows``. Null keys are
    ignored. Only frequent-items sketches are shuffled.
    """
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / (share / 4))
    threshold = 0.75 * share
    sketch = F.expr(
        f"approx_top_k_accumulate({quoted(key)}, {num_counters}) AS __sketch"
    )
    merged_sketch = f"approx_top_k_combine(__sketch, {num_counters})"
    top_k = F.expr(
        f"approx_top_k_estimate({merged_sketch}, {math.ceil(1 / threshold)}) AS __top"
    )
    non_null_df = rows.where(column(key).isNotNull()).withColumn("__all", F.lit(True))
    sketches = [sketch, F.count("*").alias("__n")]
    merges = [top_k, F.sum("__n").alias("total_rows")]
    return (
        _aggregate_in_two_stages(non_null_df, ["__all"], sketches, merges)
        .selectExpr("inline(__top)", "total_rows")
        .where(column("count") >= threshold * column("total_rows"))
        .selectExpr("item AS key", "count AS estimated_rows", "total_rows")
    )
