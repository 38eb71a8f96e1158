"""Join per-key counts to wide rows that are expensive to shuffle.

Counts with too many keys to broadcast are compressed into a hash index of under four bytes per key.
Each key hashes to a page and a 16-bit tag within it, and the index stores a count for each tag whose
keys all have the same count. Unresolved keys fall back to a full-key join, so the result is exact.

The index is capped at about 60 MB, enough for 17 million keys. For larger tables, only rows whose
keys the index cannot resolve are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column
from dimhistory.operators.skew import can_broadcast
from dimhistory.runtime import stored, materialize_with_weight

_KEYS_PER_PAGE = 128
_MOST_PAGES = 2**17


def with_positive_counts(rows: DataFrame, counts_df: DataFrame, name: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` has a positive count, adding the count as column ``name``.

    Args:
        counts_df: A materialized DataFrame with one row per ``key`` in ``rows``, including zero
            counts. Keys should be only a few bytes long, like those from ``documents.row_key``.
    """
    counts_df = counts_df.select("key", name)
    is_positive = column(name) > 0
    num_keys, num_positive = counts_df.agg(
        F.count("*"), F.count_if(is_positive)
    ).first()
    if can_broadcast(counts_df, num_positive):
        return rows.join(F.broadcast(counts_df.where(is_positive)), "key")

    num_pages = num_keys // _KEYS_PER_PAGE + 1
    index_df = stored(_build_count_maps(_with_page_and_tag(counts_df, num_pages), name))

    def lookup_counts(df: DataFrame) -> DataFrame:
        joined_df = _with_page_and_tag(df, num_pages).join(
            F.broadcast(index_df), "__page", "left"
        )
        indexed_count = F.try_element_at("__counts", "__tag")
        return joined_df.withColumn("__known", indexed_count).drop(
            "__page", "__tag", "__counts"
        )

    unresolved_df, weight = materialize_with_weight(
        lookup_counts(counts_df).where("__known IS NULL").drop("__known"), stored
    )
    rows = lookup_counts(rows)
    if can_broadcast(unresolved_df, weight):
        rows = rows.join(F.broadcast(unresolved_df), "key", "left")
    else:
        shuffled_df = rows.where("__known IS NULL").join(unresolved_df, "key")
        rows = shuffled_df.unionByName(
            rows.where("__known IS NOT NULL"), allowMissingColumns=True
        )
    return (
        rows.withColumn(name, F.coalesce(name, "__known"))
        .drop("__known")
        .where(is_positive)
    )


def _with_page_and_tag(df: DataFrame, pages: int) -> DataFrame:
    key_hash = F.xxhash64("key")
    tag = F.shiftright(key_hash, 48).cast("smallint")
    return df.withColumns({"__page": F.pmod(key_hash, F.lit(pages)), "__tag": tag})


def _build_count_maps(counts_df: DataFrame, name: str) -> DataFrame:
    """Build a tag-to-count map per page. Counts that conflict or overflow a tinyint become null."""
    tag_count = F.when(F.min(name) == F.max(name), F.min(name).try_cast("tinyint"))
    return (
        counts_df.where(column("__page") < _MOST_PAGES)
        .repartition("__page")
        .groupBy("__page", "__tag")
        .agg(tag_count.alias("__count"))
        .groupBy("__page")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("__tag", "__count"))).alias(
                "__counts"
            )
        )
    )
