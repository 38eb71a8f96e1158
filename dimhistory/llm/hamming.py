"""Hamming distance self-join on 64-bit codes, using an index, probe and verify strategy."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, empty_like, union_all
from dimhistory.llm.pigeonhole import (
    BITS,
    ProbePlan,
    choose_partition_count,
    estimate_probe_count,
)
from dimhistory.operators.skew import join_lookup
from dimhistory.runtime import stored, materialize_with_weight

_BUCKET_COLUMNS = ["part", "bucket"]


def find_close_pairs(
    codes_df: DataFrame, max_distance: int, bucket_limit: int = 4096
) -> DataFrame:
    """Return all pairs with ``code < other`` that differ in at most ``max_distance`` bits.

    ``codes_df`` must be materialized and contain distinct longs in its ``code`` column. The result
    is not deduplicated: a pair appears once for each bit partition that finds it.

    Hot buckets (more than ``bucket_limit`` codes) are excluded from the join. Their codes, and the
    codes that probe them, are searched in another pass with fewer, wider partitions. With one
    partition each bucket holds a single code, so the search terminates without missing any pairs.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    codes_df = codes_df.select("code")
    code_count = codes_df.count()
    partition_count = choose_partition_count(code_count, max_distance)
    pair_dfs = [empty_like(codes_df).withColumn("other", column("code"))]
    while code_count > 1:
        # Another pass is only worthwhile if it needs fewer probes than the bucket has candidates.
        max_bucket_size = max(
            bucket_limit,
            estimate_probe_count(max(partition_count - 1, 1), max_distance),
        )
        plan = ProbePlan.fit(
            codes_df, code_count, partition_count, max_distance, max_bucket_size
        )
        index_df = _build_index(codes_df, plan)
        probes_df = _generate_probes(codes_df, plan)
        bucket_sizes_df = index_df.groupBy(_BUCKET_COLUMNS).count()
        hot_buckets_df, weight = materialize_with_weight(
            bucket_sizes_df.where(column("count") > float(max_bucket_size)).drop(
                "count"
            ),
            stored,
        )
        code_count = 0
        if weight:
            codes_df = stored(
                _find_hot_bucket_codes(index_df, probes_df, hot_buckets_df, weight)
            )
            code_count = codes_df.count()
            partition_count = partition_count - 1
            index_df = join_lookup(
                index_df,
                hot_buckets_df,
                _BUCKET_COLUMNS,
                "anti",
                ["other"],
                weight=weight,
            )
            probes_df = join_lookup(
                probes_df,
                hot_buckets_df,
                _BUCKET_COLUMNS,
                "anti",
                ["code"],
                weight=weight,
            )
        match_condition = f"code < other AND bit_count(code ^ other) <= {max_distance}"
        pair_dfs.append(
            probes_df.join(index_df, _BUCKET_COLUMNS)
            .where(match_condition)
            .select("code", "other")
        )
    return union_all(*pair_dfs)


def _build_index(codes_df: DataFrame, plan: ProbePlan) -> DataFrame:
    buckets = F.array(
        *(column("code").bitwiseAND(partition.mask) for partition in plan.partitions)
    )
    return codes_df.select(
        column("code").alias("other"), F.posexplode(buckets).alias(*_BUCKET_COLUMNS)
    )


def _generate_probes(codes_df: DataFrame, plan: ProbePlan) -> DataFrame:
    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.probes(batch["code"].to_numpy())

    return codes_df.mapInArrow(
        generate_probe_batches, "code long, part int, bucket long"
    )


def _find_hot_bucket_codes(
    index_df: DataFrame, probes_df: DataFrame, hot_buckets_df: DataFrame, weight: int
) -> DataFrame:
    """Return the distinct codes that probe a hot bucket or belong to a probed hot bucket."""
    hot_probes_df = stored(
        join_lookup(
            probes_df, hot_buckets_df, _BUCKET_COLUMNS, "semi", ["code"], weight=weight
        )
    )
    probed_buckets_df = hot_probes_df.select(_BUCKET_COLUMNS).distinct()
    bucket_members_df = join_lookup(
        index_df, probed_buckets_df, _BUCKET_COLUMNS, "semi", ["other"], weight=weight
    )
    return (
        hot_probes_df.select("code").union(bucket_members_df.select("other")).distinct()
    )
