"""Near-duplicate detection using SimHash fingerprints, Hamming distance and connected components.

Texts are read once and not shuffled. Fingerprints are deduplicated before the search, so exact
duplicates are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from dimhistory.functions.columns import column
from dimhistory.llm.components import label_code_components
from dimhistory.llm.documents import (
    select_ids_and_texts,
    row_key,
    materialize_with_serials,
    text_or_empty,
)
from dimhistory.llm.hamming import find_close_pairs
from dimhistory.llm.texts import as_bytes, map_blocks, iter_word_batches
from dimhistory.operators.skew import broadcast_if_small, join_lookup
from dimhistory.runtime import observe_metrics, stored, materialize_with_weight

_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer."""
    shingles = chain.from_iterable(_iter_shingle_batches(text, shingle_words))
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(seed))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while hash_batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > shingle_count), signed=True)


def _iter_shingle_batches(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield a text's shingles in batches to avoid holding all of its words in memory."""
    overlap: list[bytes] = []
    word_count = 0
    for batch in iter_word_batches(text):
        words, word_count = overlap + batch, word_count + len(batch)
        yield zip(*(words[start:] for start in range(shingle_words)), strict=False)
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
    if 0 < word_count < shingle_words:
        yield [overlap]


@dataclass(frozen=True)
class SimHashDedup:
    """Groups near-duplicate documents into connected components of similar fingerprints.

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in the XXH64 hash of more than half of the shingles, counting duplicates. A text shorter than a
    shingle counts as one shingle. Null texts and texts without words have fingerprint 0 and are
    matched like any other. Duplicate rows belong to the same group. A null id represents its group
    only if the group has no other id. Empty input produces an empty result, and other columns may
    have any names.

    Attributes:
        max_distance: Maximum Hamming distance between directly connected fingerprints.
        bucket_limit: See ``hamming.find_close_pairs``. Only affects performance.
        edges_per_task: See ``components.label_code_components``. Only affects performance.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    bucket_limit: int = 4096
    edges_per_task: int = 1 << 20
    id_column: str = "doc_id"
    text_column: str = "text"

    def fingerprints(self, docs: DataFrame, *extra_columns: Column) -> DataFrame:
        """Return ``doc_id``, ``extra_columns`` and the ``fingerprint`` (a long) for each row."""

        def fingerprint_block(texts: pa.Array) -> list[list[int]]:
            return [
                [
                    simhash(text, self.shingle_words, self.seed)
                    for text in as_bytes(texts)
                ]
            ]

        texts_df = select_ids_and_texts(
            docs, self.id_column, self.text_column, *extra_columns
        )
        return map_blocks(texts_df, fingerprint_block, "fingerprint long")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in its
        group) and ``group_size`` (the group's row count)."""
        return self._grouped(self.fingerprints(docs), "left").select(
            "doc_id",
            "fingerprint",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Deduplicate each group to the single row with the smallest id, keeping all columns.

        Ties on the smallest id are broken by a hash of the row's values.
        """
        join_key = row_key(self.id_column, text_or_empty(self.text_column)).alias("key")
        members_df = self._grouped(self.fingerprints(docs, join_key), "inner")
        has_min_id = column("doc_id").eqNullSafe(column("component_id"))
        # Flag only the rows to drop and those tied for the smallest id. All others are kept as is.
        flagged_df = members_df.where(~has_min_id | (column("leaders") > 1)).select(
            "key", "component", has_min_id.alias("tied")
        )
        flagged_df, metrics = observe_metrics(
            flagged_df.distinct(), ties=F.count_if("tied")
        )
        flagged_df, weight = materialize_with_weight(flagged_df, stored)

        def join_docs(keys_df: DataFrame, how: str) -> DataFrame:
            keyed_df = docs.select(join_key, F.struct("*").alias("row"))
            return keyed_df.join(broadcast_if_small(keys_df, weight), "key", how)

        unflagged_df = join_docs(flagged_df, "anti").select("row.*")
        if not metrics.get["ties"]:
            return unflagged_df
        min_hash_row = F.min_by("row", F.xxhash64(column("row").cast("string"))).alias(
            "row"
        )
        resolved_ties_df = (
            join_docs(flagged_df.where("tied"), "inner")
            .groupBy("component")
            .agg(min_hash_row)
        )
        return unflagged_df.union(resolved_ties_df.select("row.*"))

    def _grouped(self, df: DataFrame, how: str) -> DataFrame:
        """Join fingerprinted rows to their groups. Only groups with multiple rows match.

        Adds the group's ``component`` label, ``component_id``, ``group_size`` and ``leaders``, the
        number of rows whose id equals ``component_id``.
        """
        df = materialize_with_serials(df)
        codes_df = stored(df.groupBy(column("fingerprint").alias("code")).count())
        edges_df = find_close_pairs(codes_df, self.max_distance, self.bucket_limit)
        labels_df = label_code_components(
            edges_df, self.edges_per_task
        ).withColumnRenamed("node", "code")
        components_df = (
            codes_df.join(labels_df, "code", "left")
            .where("count > 1 OR component IS NOT NULL")
            .selectExpr("code AS fingerprint", "coalesce(component, code) AS component")
        )
        components_df, weight = materialize_with_weight(components_df, stored)
        members_df = join_lookup(
            df, components_df, ["fingerprint"], "inner", ["serial"], weight=weight
        )
        min_id_entry = F.min(F.struct(column("doc_id").isNull(), "doc_id", "count"))
        group_stats_df = (
            members_df.groupBy("component", "doc_id")
            .count()
            .groupBy("component")
            .agg(
                min_id_entry["doc_id"].alias("component_id"),
                min_id_entry["count"].alias("leaders"),
                F.sum("count").alias("group_size"),
            )
        )
        groups_df = join_lookup(
            components_df,
            group_stats_df,
            ["component"],
            "inner",
            ["fingerprint"],
            largest_key=weight,
        )
        groups_df, weight = materialize_with_weight(groups_df, stored)
        return join_lookup(
            df, groups_df, ["fingerprint"], how, ["serial"], weight=weight
        )
