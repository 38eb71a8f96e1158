"""Mix sources to target weights using systematic sampling. Runs no Python on the executors.

Each document's expected copy count is ``target / source size``. The expected counts are cumulatively
summed within each source and shifted by one random offset, and a document is emitted once for each
integer its interval crosses. Documents are sorted by size, so a source's sampled word count differs
from its target by less than its largest document. Row numbering is distributed: a source of any size
is spread across the cluster, and the sources are never collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, constant_array
from dimhistory.llm.documents import row_key, materialize_with_serials, text_or_empty
from dimhistory.llm.row_counts import with_positive_counts
from dimhistory.operators.numbering import add_row_numbers
from dimhistory.operators.skew import join_lookup
from dimhistory.runtime import (
    checkpoint,
    observe_metrics,
    stored,
    materialize_with_weight,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class SourceMix:
    """Downsamples and upsamples documents so each source contributes its target share of words.

    Null text counts as zero words, and a null source is treated as its own source. A source with
    no words gets no copies. Each row is sampled separately, including duplicates and null ids.
    Size ties are broken by hash, so the result depends only on the rows and the seed. Empty input
    produces an empty result, and additional columns may have any name.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources get 0; or a list assigned
            round-robin to the sources in code point order, nulls last.
        total_share: The output size, as a multiple of the input word count.
        max_repeats: Caps each target at this multiple of the source size. The excess is
            redistributed by weight among the other sources, up to their own caps.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_repeats) < 0:
            raise ValueError(
                "a mix needs weights, and no weight, share or limit may be negative"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan for each row: ``doc_id``, ``size`` in words, its source's
        ``source_size`` and ``target``, the sampled word count ``taken``, and ``copies``.
        """
        plan_df = self._draws(docs)
        sampled_words = (column("size") * column("copies")).alias("taken")
        return plan_df.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row unchanged, repeated as many times as ``plan`` specifies."""
        # Rows with the same id, source and text share a key; some of them may need one extra copy.
        surplus = F.sum("copies") - F.count("*") * F.min("copies")
        by_key = self._draws(docs).groupBy("key")
        counts_df = by_key.agg(
            F.min("copies").alias("copies"), surplus.alias("surplus")
        )
        counts_df, observation = observe_metrics(
            counts_df, uneven=F.count_if(column("surplus") > 0)
        )
        counts_df = stored(counts_df)

        def join_counts(count_column: str) -> DataFrame:
            keyed_df = docs.select(self._key.alias("key"), F.struct("*").alias("row"))
            return with_positive_counts(keyed_df, counts_df, count_column)

        mixed_df = (
            join_counts("copies")
            .select("row", F.explode(F.sequence(F.lit(1), "copies")))
            .select("row")
        )
        if num_surplus_keys := observation.get["uneven"]:
            mixed_df = mixed_df.union(
                _select_surplus_rows(join_counts("surplus"), num_surplus_keys)
            )
        return mixed_df.select("row.*")

    @property
    def _key(self) -> Column:
        return row_key(
            self.id_column, text_or_empty(self.text_column), column(self.source_column)
        )

    def _sizes(self, docs: DataFrame) -> DataFrame:
        # Wrap the source in a struct so that nulls sort last and joins are null-safe.
        name = column(self.source_column).cast("string")
        source = F.struct(name.isNull().alias("missing"), name.alias("name"))
        return materialize_with_serials(
            docs.select(
                column(self.id_column).alias("doc_id"),
                self._key.alias("key"),
                source.alias("source"),
                F.regexp_count(text_or_empty(self.text_column), F.lit(_WORD_PATTERN))
                .cast("long")
                .alias("size"),
            )
        )

    def _draws(self, docs: DataFrame) -> DataFrame:
        numbered_df = add_row_numbers(
            self._sizes(docs), ["source", "size", "key", "serial"], "place"
        )
        sources_df, lookup_weight = materialize_with_weight(
            numbered_df.groupBy("source").agg(
                F.sum("size").alias("source_size"), F.min("place").alias("first_place")
            )
        )
        targets_df = self._with_targets(self._with_weights(sources_df))
        joined_df = join_lookup(
            numbered_df,
            targets_df,
            ["source"],
            "inner",
            ["place"],
            weight=lookup_weight,
        )

        expected = F.zeroifnull(F.try_divide("target", "source_size"))
        offset = (
            F.shiftrightunsigned(F.xxhash64("source", F.lit(self.seed)), 32) / 2**32
        )
        # The integer part of the expected count is independent of the offset. Summing only the
        # fraction keeps the prefix sum small; it is constant per source, so the sum is a product.
        base_copies = F.floor(expected)
        row_index = column("place") - column("first_place")
        start, end = (
            offset + (expected - base_copies) * steps
            for steps in (row_index, row_index + 1)
        )
        copies = base_copies + (F.floor(end) > F.floor(start)).cast("long")
        return joined_df.withColumn("copies", copies)

    def _with_weights(self, sources_df: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            named_weights = {
                name: weight
                for name, weight in self.weights.items()
                if name is not None
            }
            weight_map = F.from_json(
                F.lit(json.dumps(named_weights)), "map<string, double>"
            )
            weight = F.when(
                column("source", "missing"), float(self.weights.get(None, 0))
            )
            weight = weight.otherwise(
                F.try_element_at(weight_map, column("source", "name"))
            )
            return sources_df.withColumn("weight", F.zeroifnull(weight))
        weight_index = (column("turn") - 1) % len(self.weights)
        weight = F.get(
            constant_array(map(float, self.weights), "double"), weight_index.cast("int")
        )
        return (
            add_row_numbers(sources_df, ["source"], "turn")
            .withColumn("weight", weight)
            .drop("turn")
        )

    def _with_targets(self, sources_df: DataFrame) -> DataFrame:
        """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
        limit = column("source_size") * float(self.max_repeats)
        weight = column("weight")
        words_per_weight, prev_num_capped = 0.0, None
        while True:
            is_capped = limit <= weight * words_per_weight
            num_capped, total_words, capped_words, uncapped_weight = sources_df.agg(
                F.count_if(is_capped),
                F.sum("source_size"),
                F.sum(F.when(is_capped, limit).otherwise(0)),
                F.sum(F.when(~is_capped, weight)),
            ).first()
            if num_capped == prev_num_capped or not uncapped_weight:
                return sources_df.withColumn(
                    "target", F.least(limit, weight * words_per_weight)
                )
            prev_num_capped = num_capped
            words_per_weight = max(
                words_per_weight,
                (total_words * self.total_share - capped_words) / uncapped_weight,
            )


def _select_surplus_rows(df: DataFrame, weight: int) -> DataFrame:
    """Select ``surplus`` rows per key. ``weight`` bounds the size of the per-key lookup table."""
    row_hash = F.xxhash64(column("row").cast("string"))
    df = checkpoint(
        df.withColumns({"lot": row_hash, "serial": F.monotonically_increasing_id()})
    )
    numbered_df = add_row_numbers(df, ["key", "lot", "serial"], "place")
    offsets_df = numbered_df.groupBy("key").agg(F.min("place").alias("first_place"))
    numbered_df = join_lookup(
        numbered_df, offsets_df, ["key"], "inner", ["place"], weight=weight
    )
    return numbered_df.where("place - first_place < surplus").select("row")
