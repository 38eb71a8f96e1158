"""Exact token statistics from a histogram of document lengths.

The corpus is read once and aggregated to one row per distinct length, at most about sqrt(2T) rows
for T tokens. All statistics are then computed exactly from suffix sums over those rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, constant_array
from dimhistory.runtime import stored

# Suffix sums are computed within buckets of this many lengths, then across the bucket totals.
_BUCKET_WIDTH = 256


@dataclass(frozen=True)
class LengthHistogram:
    """A histogram of document lengths in tokens.

    Attributes:
        table: One row per length ``n_tokens``, with the number of ``documents`` of that length;
            ``documents_at_least`` and ``tokens_at_least``, the totals for documents at least that
            long; ``quantile``, the fraction of documents at most that long; ``truncated_tokens``,
            the corpus size after truncating every document to that length; and
            ``total_documents`` and ``total_tokens``.
    """

    table: DataFrame

    @classmethod
    def of(
        cls, counts_df: DataFrame, length_column: str = "n_tokens"
    ) -> LengthHistogram:
        """Build a histogram from token counts, such as the output of ``BpeTokenizer.count``.

        Every row is counted, including duplicates, and null lengths are treated as 0. Other columns
        are ignored. Empty input produces an empty histogram, whose methods return empty results.
        """
        length = F.zeroifnull(column(length_column)).cast("long").alias("n_tokens")
        histogram_df = stored(
            counts_df.groupBy(length).agg(F.count("*").alias("documents"))
        ).withColumns(
            {
                "tokens": F.expr("n_tokens * documents"),
                "band": F.expr(f"n_tokens div {_BUCKET_WIDTH}"),
            }
        )
        bucket_window = Window.orderBy(F.desc("band"))
        preceding_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
        all_buckets = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        within_bucket = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
        bucket_aggs, suffix_sums = [], {}
        for name in ("documents", "tokens"):
            bucket_aggs.append(
                F.zeroifnull(F.sum(F.sum(name)).over(preceding_buckets)).alias(
                    f"longer_{name}"
                )
            )
            bucket_aggs.append(
                F.sum(F.sum(name)).over(all_buckets).alias(f"total_{name}")
            )
            suffix_sums[f"{name}_at_least"] = F.sum(name).over(within_bucket) + column(
                f"longer_{name}"
            )
        cumulative_df = histogram_df.join(
            histogram_df.groupBy("band").agg(*bucket_aggs), "band"
        ).withColumns(suffix_sums)
        truncated_expr = (
            "total_tokens - tokens_at_least + n_tokens * documents_at_least"
        )
        return cls(
            cumulative_df.selectExpr(
                "n_tokens",
                "documents",
                "documents_at_least",
                "tokens_at_least",
                "(total_documents - documents_at_least + documents) / total_documents AS quantile",
                f"{truncated_expr} AS truncated_tokens",
                "total_documents",
                "total_tokens",
            )
        )

    def totals(self) -> DataFrame:
        """Return one row with ``total_documents``, ``total_tokens`` and the ``longest`` length."""
        max_length = F.max("n_tokens").alias("longest")
        return self.table.groupBy("total_documents", "total_tokens").agg(max_length)

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return the smallest ``n_tokens`` whose cumulative frequency reaches each ``share``."""
        if not all(0 <= p <= 1 for p in probabilities):
            raise ValueError("shares must lie between 0 and 1")
        decimal_probabilities = F.array(
            *(F.lit(Decimal(str(p))) for p in probabilities)
        )
        return (
            self.table.withColumn("share", F.explode(decimal_probabilities))
            .where(
                "total_documents - documents_at_least + documents >= share * total_documents"
            )
            .groupBy(column("share").cast("double").alias("share"))
            .agg(F.min("n_tokens").alias("n_tokens"))
        )

    def truncated(self, limits: Sequence[int]) -> DataFrame:
        """Return ``truncated_tokens``, ``tokens_lost``, ``documents_cut`` per ``context_limit``."""
        limit = column("context_limit")
        # Among the lengths that exceed the limit, the shortest has the largest suffix sums.
        exceeds_limit = column("n_tokens") > limit
        excess_tokens = column("tokens_at_least") - limit * column("documents_at_least")
        tokens_lost = F.max(F.when(exceeds_limit, excess_tokens).otherwise(0))
        truncated_doc_count = F.max(
            F.when(exceeds_limit, column("documents_at_least")).otherwise(0)
        )
        return (
            self.table.withColumn(
                "context_limit", F.explode(constant_array(limits, "bigint"))
            )
            .groupBy("context_limit")
            .agg(
                (F.max("total_tokens") - tokens_lost).alias("truncated_tokens"),
                tokens_lost.alias("tokens_lost"),
                truncated_doc_count.alias("documents_cut"),
            )
        )
