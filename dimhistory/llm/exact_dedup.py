"""Exact deduplication by 128-bit content hash, verified byte for byte. Runs no Python on executors.

The first pass groups only hashes. Duplicate hashes go into a Bloom filter of bounded size, and
only texts that match it are shuffled and compared. Map-side aggregation combines duplicates
before that shuffle, so a text with a billion copies costs one row per task. A saturated filter
increases shuffle volume but never affects correctness.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, quoted
from dimhistory.llm.documents import materialize_with_serials, text_or_empty
from dimhistory.operators.skew import join_lookup
from dimhistory.runtime import observe_metrics, stored, materialize_with_weight


def md5_bytes(content: Column) -> Column:
    """Compute the default content hash. The byte comparison catches any forged MD5 collisions."""
    return F.unhex(F.md5(content))


@dataclass(frozen=True)
class ExactDedup:
    """Groups documents with identical texts, treating a null text as empty.

    Repeated rows count as ordinary duplicates. A null id is kept only if its group has no other
    id. Empty input gives an empty result, and other columns may have any names.

    Attributes:
        keep: Which id to keep in each group.
        content_hash: The hash function applied to a text's bytes.
        filter_words: The Bloom filter size in 64-bit words, which also caps the number of rows
            broadcast. One word per eight duplicated texts gives a 4% false positive rate.
    """

    keep: Literal["smallest", "largest"] = "smallest"
    id_column: str = "doc_id"
    text_column: str = "text"
    content_hash: Callable[[Column], Column] = md5_bytes
    filter_words: int = 1 << 20

    def __post_init__(self) -> None:
        if self.keep not in ("smallest", "largest"):
            raise ValueError(f"keep must be 'smallest' or 'largest', not {self.keep!r}")

    def groups(self, docs: DataFrame, carried: Sequence[Column] = ()) -> DataFrame:
        """Assign each row to its duplicate group.

        Returns ``doc_id``, ``keep_id``, ``group_size`` in rows, ``kept`` and the ``carried``
        columns. ``kept`` is true for every row whose id equals ``keep_id``, including repeats.
        """
        hashed = self._hashed(
            docs, F.struct(column(self.id_column).alias("doc_id"), *carried)
        )
        row_hashes = materialize_with_serials(hashed.drop("content"))
        candidates = self._with_suspicion(hashed, row_hashes).where("suspect")
        hash_groups = (
            self._by_bytes(candidates)
            .groupBy("hash")
            .agg(
                F.min("keep_id").alias("keep_id"),
                F.sum("group_size").alias("group_size"),
                (F.count("*") > 1).alias("collides"),
            )
            .where("group_size > 1")
        )
        hash_groups, observation = observe_metrics(
            hash_groups, collisions=F.count_if("collides")
        )
        hash_groups, weight = materialize_with_weight(hash_groups, stored)
        joined = join_lookup(
            row_hashes, hash_groups, ["hash"], "left", ["serial"], weight=weight
        )
        if observation.get["collisions"]:
            colliding_hashes = hash_groups.where("collides")
            colliding_rows = join_lookup(
                hashed, colliding_hashes, ["hash"], "semi", ["id"], weight=weight
            )
            joined = joined.where("collides IS NOT TRUE").unionByName(
                self._told_apart(stored(colliding_rows)), allowMissingColumns=True
            )
        keep_id = F.coalesce("keep_id", "id")
        return joined.select(
            "row.doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            keep_id.eqNullSafe(column("id")).alias("kept"),
            *(
                column("row", name)
                for name in row_hashes.schema["row"].dataType.names[1:]
            ),
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Return exactly one row per distinct text, with all its columns unchanged.

        Ties on id and text are broken by a hash of the remaining columns.
        """
        hashed = self._hashed(docs, F.struct("*"))
        flagged = self._with_suspicion(hashed, hashed)
        keep_smallest = self.keep == "smallest"
        nulls_last = (
            column("id").isNull() if keep_smallest else column("id").isNotNull()
        )
        # Shuffle the text only once, as part of the grouping key, then restore it to the row.
        text_field = quoted(self.text_column)
        text = column("row", self.text_column)
        row_without_text = column("row").withField(text_field, text.isNotNull())
        sort_key = F.struct(
            nulls_last, "id", F.xxhash64(row_without_text.cast("string"))
        )
        canonical_row = (F.min_by if keep_smallest else F.max_by)(
            row_without_text, sort_key
        ).alias("row")
        deduplicated = (
            flagged.where("suspect").groupBy("hash", "content").agg(canonical_row)
        )
        restored_text = F.when(text, column("content").cast("string"))
        deduplicated = deduplicated.select(
            column("row").withField(text_field, restored_text)
        )
        return (
            flagged.where("NOT suspect")
            .select("row")
            .union(deduplicated)
            .select("row.*")
        )

    def _hashed(self, docs: DataFrame, row: Column) -> DataFrame:
        content = text_or_empty(self.text_column).cast("binary")
        return docs.select(
            column(self.id_column).alias("id"),
            self.content_hash(content).alias("hash"),
            content.alias("content"),
            row.alias("row"),
        )

    def _with_suspicion(self, df: DataFrame, hashes: DataFrame) -> DataFrame:
        """Add a ``suspect`` flag for hashes duplicated in ``hashes``; may have false positives."""
        bloom_hash = F.xxhash64("hash")
        word_index = F.pmod(bloom_hash, F.lit(self.filter_words))
        bit_template = "shiftleft(1L, int(shiftright(xxhash64(hash), {}) & 63))"
        bitmask = F.expr(
            " | ".join(bit_template.format(shift) for shift in (40, 46, 52, 58))
        )
        duplicate_hashes = hashes.groupBy("hash").count().where("count > 1")
        bloom_filter = duplicate_hashes.groupBy(word_index.alias("word")).agg(
            F.bit_or(bitmask).alias("bits")
        )
        joined = df.join(
            F.broadcast(stored(bloom_filter)), word_index == column("word"), "left"
        )
        is_candidate = column("bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return joined.withColumn("suspect", is_candidate).drop("word", "bits")

    def _by_bytes(self, df: DataFrame) -> DataFrame:
        keep_id = F.min("id") if self.keep == "smallest" else F.max("id")
        return df.groupBy("hash", "content").agg(
            keep_id.alias("keep_id"), F.count("*").alias("group_size")
        )

    def _told_apart(self, df: DataFrame) -> DataFrame:
        """Resolve hash collisions by joining rows to their groups on the full text."""
        return join_lookup(df, self._by_bytes(df), ["hash", "content"], "inner", ["id"])
