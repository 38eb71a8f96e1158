"""Streaming sink tables whose write cost scales with batch size rather than table size."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, columns, pack_struct
from dimhistory.sources.folder import FolderTable

_BATCH_COL = "__batch"
_DELETED_COL = "__deleted"
_BUCKET_COL = "__bucket"

_NUM_BUCKETS = 4096


def get_batch_part_name(batch_id: int) -> str:
    """Return the table part name for a batch. A replayed batch overwrites the same part."""
    return f"batch-{batch_id}"


def compute_key_bucket(keys: Sequence[str]) -> Column:
    """Hash the key columns into one of a fixed number of buckets, used to cluster tables.

    Filtering on the buckets of a batch's keys lets a scan skip unrelated files and pages.
    """
    return F.pmod(F.xxhash64(*columns(keys)), F.lit(_NUM_BUCKETS)).cast("int")


def _filter_by_buckets(df: DataFrame, buckets: Sequence[int] | None) -> DataFrame:
    if buckets is None or len(buckets) > _NUM_BUCKETS / 2:
        return df
    return df.where(
        f"{_BUCKET_COL} IN ({', '.join(map(str, buckets))})" if buckets else "false"
    )


def _cluster_by_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the bucket column and sort by it within each partition."""
    if not keys:
        return df
    return df.withColumn(_BUCKET_COL, compute_key_bucket(keys)).sortWithinPartitions(
        _BUCKET_COL
    )


def _recluster_by_bucket_range(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition stored rows by bucket, using ``sort_cols`` to split skewed buckets."""
    if _BUCKET_COL not in df.columns:
        return df.hint("rebalance")
    return df.orderBy(_BUCKET_COL, *columns(sort_cols))


class AppendOnlyTable:
    """An append-only table that uses tiered compaction to bound its number of parts.

    Every ``merge_threshold`` parts at one level are merged into one part at the next, so each row
    is rewritten a logarithmic number of times. Compaction runs before a new batch is added, when
    no stored batch can be replayed. If ``keys`` is given, rows are sorted by
    ``compute_key_bucket``, then by ``sort_cols``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        sort_cols: Sequence[str] = (),
        merge_threshold: int = 6,
    ):
        self._table = FolderTable(spark, path)
        self._keys = keys
        self._order = sort_cols
        self._merge_at = merge_threshold

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently: a replay overwrites the previous attempt."""
        if get_batch_part_name(batch_id) not in self._table.commit.parts:
            self._merge_full_levels()
        self._table.put(
            get_batch_part_name(batch_id), _cluster_by_bucket(df, self._keys)
        )

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``buckets``. Other buckets may still be included."""
        return _filter_by_buckets(self._table.read(), buckets).drop(_BUCKET_COL)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the most recently appended batch, given its ID."""
        return self._table.read([get_batch_part_name(batch_id)]).drop(_BUCKET_COL)

    def _merge_full_levels(self) -> None:
        table, level = self._table, 0
        while True:
            parts, prefix = table.commit.parts, f"level{level}-" if level else "batch-"
            level_parts = [name for name in parts if name.startswith(prefix)]
            if len(level_parts) < self._merge_at:
                return
            merged_df = _recluster_by_bucket_range(table.read(level_parts), self._order)
            level = level + 1
            remaining_parts = {
                name: folder
                for name, folder in parts.items()
                if name not in level_parts
            }
            merged_part = {
                f"level{level}-{table.commit.number}": table.write(merged_df)
            }
            table.stage_parts(merged_df.schema, remaining_parts | merged_part)
            table.publish()


class MergeOnReadTable(ABC):
    """A table with one row per key, stored as a base plus incremental batches.

    Reads merge the base with the batches. Every ``compact_every`` batches, they are compacted into
    a new base. Compaction runs before a new batch is added, when no stored batch can be replayed.
    Rows are sorted by the ``compute_key_bucket`` of ``clustered_by``, a subset of the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 16,
        clustered_by: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self._clustered_by = clustered_by
        self._table = FolderTable(spark, path)
        self._compact_every = compact_every

    def exists(self) -> bool:
        return self._table.exists()

    @abstractmethod
    def _fold(self, df: DataFrame) -> DataFrame:
        """Reduce the stored rows to one per key, preserving the columns."""

    def _put(self, df: DataFrame, batch_id: int) -> None:
        parts = self._table.commit.parts
        if (
            len(parts) > self._compact_every
            and get_batch_part_name(batch_id) not in parts
        ):
            base_df = _cluster_by_bucket(self._fold(self._stored()), self._clustered_by)
            self._table.overwrite(_recluster_by_bucket_range(base_df, self.keys))
        self._table.put(
            get_batch_part_name(batch_id), _cluster_by_bucket(df, self._clustered_by)
        )

    def _stored(self, buckets: Sequence[int] | None = None) -> DataFrame:
        return _filter_by_buckets(self._table.read(), buckets).drop(_BUCKET_COL)


class UpsertTable(MergeOnReadTable):
    """Keeps the row from the latest batch for each key, unless that batch deleted it."""

    def upsert(
        self, df: DataFrame, batch_id: int, deleted: Column | None = None
    ) -> None:
        """Upsert a batch with one row per key. Rows matching ``deleted`` become tombstones."""
        is_deleted = F.lit(False) if deleted is None else deleted
        tagged_df = df.withColumns(
            {_BATCH_COL: F.lit(batch_id).cast("long"), _DELETED_COL: is_deleted}
        )
        self._put(tagged_df, batch_id)

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        before: int | None = None,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the current rows, or the rows as they were ``before`` the given batch ID.

        ``prefilter`` runs before deduplication to reduce the shuffle. If it keeps any stored row
        for a key, it must keep the latest one. Keys outside the given ``buckets`` may be omitted.
        """
        df = self._stored(buckets)
        if before is not None:
            df = df.where(column(_BATCH_COL) < before)
        if prefilter is not None:
            df = prefilter(df)
        return self._fold(df).drop(_BATCH_COL, _DELETED_COL)

    def _fold(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(pack_struct(df.columns), _BATCH_COL).alias("__row")
        latest_df = df.groupBy(columns(self.keys)).agg(latest_row).select("__row.*")
        return latest_df.where(~column(_DELETED_COL))


class TotalsTable(MergeOnReadTable):
    """Sums the non-key columns per key across batches.

    Columns named ``min_*`` or ``max_*`` are aggregated with min or max instead.
    """

    def add(self, subtotals_df: DataFrame, batch_id: int) -> None:
        self._put(subtotals_df, batch_id)

    def read(self) -> DataFrame:
        return self._fold(self._stored())

    def _fold(self, df: DataFrame) -> DataFrame:
        agg_by_prefix = {"min": F.min, "max": F.max}
        agg_exprs = [
            agg_by_prefix.get(name.partition("_")[0], F.sum)(column(name)).alias(name)
            for name in df.columns
            if name not in self.keys
        ]
        return df.groupBy(columns(self.keys)).agg(*agg_exprs)
