"""Window functions per key that stay parallel when one key holds a large share of the rows.

``Window.partitionBy(key)`` sends all rows of a key to one task. Here a hot key is cut into
slices of consecutive rows, and each slice is a window partition of its own. What a slice needs
from the others (the row before its first, the sum so far) comes from a table with one row per
slice. That table has a few rows per shuffle partition at any data size, so it is broadcast.

The rows of hot keys are split off once, and checkpointed before each scan, so the work grows
linearly with the scans. All other rows get a plain window with a single shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, columns, pack_struct
from dimhistory.operators.skew import (
    SPLIT_POINTS,
    HotKeys,
    join_small_table,
    find_hot_keys,
)
from dimhistory.runtime import checkpoint

_SLICE_ID = "__slice"

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function in the four parts that let it run slice by slice.

    Attributes:
        local: The answer from the row's own slice, given the window over that slice.
        summary: The aggregate that a slice offers the others, given the sort position.
        carried: The answer from the other slices, given their summaries and the window over them.
        combine: The whole answer, given the local and the carried one.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def lag_value(value: Column) -> SlicedWindowFunction:
    """The value in the row before. It must not be null; pack it in a struct if it can be."""
    return SlicedWindowFunction(
        lambda rows: F.lag(value).over(rows),
        lambda position: F.max_by(value, position),
        lambda summary, slices: F.lag(summary).over(slices),
    )


def lag_row(names: Sequence[str]) -> SlicedWindowFunction:
    """These columns of the row before, packed only after the sort to keep its rows narrow."""

    def local(rows: WindowSpec) -> Column:
        values = [F.lag(column(name)).over(rows).alias(name) for name in names]
        return F.when(F.row_number().over(rows) > 1, F.struct(*values))

    return replace(lag_value(pack_struct(names)), local=local)


def lead_value(value: Column) -> SlicedWindowFunction:
    """The value in the row after. It must not be null; pack it in a struct if it can be."""
    return SlicedWindowFunction(
        lambda rows: F.lead(value).over(rows),
        lambda position: F.min_by(value, position),
        lambda summary, slices: F.lead(summary).over(slices),
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """The last value that is not null, up to and including this row."""
    return SlicedWindowFunction(
        lambda rows: F.last(value, True).over(rows.rowsBetween(*_CUMULATIVE_FRAME)),
        lambda position: F.max_by(value, F.when(value.isNotNull(), position)),
        lambda summary, slices: F.last(summary, True).over(
            slices.rowsBetween(*_PRECEDING_FRAME)
        ),
    )


def running_count(condition: Column | None = None) -> SlicedWindowFunction:
    """How many rows, up to and including this one, meet the condition; by default all do."""
    one = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    return _build_window_aggregate(
        F.sum,
        one,
        _CUMULATIVE_FRAME,
        lambda own, others: own + F.coalesce(others, F.lit(0)),
    )


def preceding_max(value: Column) -> SlicedWindowFunction:
    """The greatest value in the earlier rows."""
    return _build_window_aggregate(F.max, value, _PRECEDING_FRAME, F.greatest)


def preceding_min(value: Column) -> SlicedWindowFunction:
    """The least value in the earlier rows."""
    return _build_window_aggregate(F.min, value, _PRECEDING_FRAME, F.least)


def overall(fold: Callable[[Column], Column], value: Column) -> SlicedWindowFunction:
    """``F.sum``, ``F.min`` or ``F.max`` of the value over all rows of the key."""
    return SlicedWindowFunction(
        lambda rows: fold(value).over(rows.rowsBetween(*_UNBOUNDED_FRAME)),
        lambda _: fold(value),
        lambda summary, slices: fold(summary).over(
            slices.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        lambda own, whole: F.coalesce(whole, own),
    )


def _build_window_aggregate(
    fold: Callable, value: Column, frame: tuple[int, int], combine: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        lambda rows: fold(value).over(rows.rowsBetween(*frame)),
        lambda _: fold(value),
        lambda summary, slices: fold(summary).over(
            slices.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine,
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first.

    Rows of a key that are equal in ``order`` must be copies. Use ``balanced`` to build one,
    unless the rows per key are known to be bounded.
    """

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    _hot_rows: DataFrame | None = None

    @classmethod
    def balanced(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        like: DataFrame | None = None,
        largest_key: int | None = None,
        may_fold_copies: bool = False,
        partitioned: DataFrame | None = None,
    ) -> SkewAwareWindow:
        """Order ``rows``, with their hot keys cut into slices.

        Args:
            like: A table with the same key and order columns that is cheaper to sample.
            largest_key: An upper bound on the rows of one key, if known.
            may_fold_copies: Whether ``rows`` has copies that mean nothing. They are folded, at
                the cost of a shuffle, only if those of one row would overfill a slice.
            partitioned: The same rows, repartitioned by key before columns were derived for them.
                The keys that are not hot are taken from there, and need no further shuffle.
        """
        hot = find_hot_keys(rows if like is None else like, keys, order, largest_key)
        if hot is None:
            return cls(rows if partitioned is None else partitioned, keys, order)
        hot_rows, others = split_by_hot_keys(rows, hot, keys)
        # Only a test of the hash takes the hot keys out ahead of the repartitioning.
        if partitioned is not None and _can_hash_keys(rows, keys):
            _, others = split_by_hot_keys(partitioned, hot, keys)
        if may_fold_copies and hot.has_ties:
            hot_rows = hot_rows.distinct()
        return cls(others, keys, order, _assign_slice_ids(hot_rows, hot, keys, order))

    @property
    def frame(self) -> DataFrame:
        """The rows, with the columns added so far."""
        if self._hot_rows is None:
            return self._rows
        return self._rows.unionByName(self._hot_rows.drop(_SLICE_ID))

    def where(self, condition: Column) -> SkewAwareWindow:
        return self._each_part(lambda rows: rows.where(condition))

    def with_columns(self, values: Mapping[str, Column]) -> SkewAwareWindow:
        return self._each_part(lambda rows: rows.withColumns(dict(values)))

    def scan(self, scans: Mapping[str, SlicedWindowFunction]) -> SkewAwareWindow:
        """Add one column for each scan."""
        hot_rows = (
            None if self._hot_rows is None else self._scan_slices(self._hot_rows, scans)
        )
        return replace(
            self, _rows=self._scan(self._rows, self.keys, scans), _hot_rows=hot_rows
        )

    def _each_part(self, change: Callable[[DataFrame], DataFrame]) -> SkewAwareWindow:
        hot_rows = None if self._hot_rows is None else change(self._hot_rows)
        return replace(self, _rows=change(self._rows), _hot_rows=hot_rows)

    def _scan(
        self,
        rows: DataFrame,
        groups: Sequence[str],
        scans: Mapping[str, SlicedWindowFunction],
    ) -> DataFrame:
        window = Window.partitionBy(columns(groups)).orderBy(columns(self.order))
        return rows.withColumns(
            {name: scan.local(window) for name, scan in scans.items()}
        )

    def _scan_slices(
        self, rows: DataFrame, scans: Mapping[str, SlicedWindowFunction]
    ) -> DataFrame:
        rows = checkpoint(rows)
        groups = [*self.keys, _SLICE_ID]
        position = pack_struct(self.order)
        slices = Window.partitionBy(columns(self.keys)).orderBy(_SLICE_ID)
        summaries = [
            scan.summary(position).alias(_carry_column_name(name))
            for name, scan in scans.items()
        ]
        carried = {
            _carry_column_name(n): scan.carried(column(_carry_column_name(n)), slices)
            for n, scan in scans.items()
        }
        carries = rows.groupBy(columns(groups)).agg(*summaries).withColumns(carried)
        whole = {
            n: scan.combine(column(n), column(_carry_column_name(n)))
            for n, scan in scans.items()
        }
        joined = join_small_table(self._scan(rows, groups, scans), carries, groups)
        return joined.withColumns(whole).drop(*map(_carry_column_name, scans))


def split_by_hot_keys(
    rows: DataFrame, hot: HotKeys, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The rows of the hot keys, and all others."""
    marked = _flag_hot_keys(rows, hot, keys)
    return marked.where("__hot").drop("__hot"), marked.where("NOT __hot").drop("__hot")


def _can_hash_keys(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Without keys there is no hash, and under a collation equal keys can have different ones."""
    return (
        bool(keys)
        and " collate " not in rows.select(columns(keys)).schema.simpleString()
    )


def _flag_hot_keys(rows: DataFrame, hot: HotKeys, keys: Sequence[str]) -> DataFrame:
    """Add ``__hot``, which is the same for all rows of a key, and true for those of a hot one.

    Unlike a join, a test of the key's hash moves down to where the rows are read, so each part
    computes only its own rows. A key that merely shares its hash with a hot one is a single slice.
    """
    if not _can_hash_keys(rows, keys):
        found = join_small_table(
            rows, hot.table.drop(SPLIT_POINTS).withColumn("__hot", F.lit(True)), keys
        )
        return found.withColumn("__hot", column("__hot").isNotNull())
    types = [field.dataType for field in rows.select(columns(keys)).schema]
    code = F.xxhash64(
        *(column(key).cast(kind) for key, kind in zip(keys, types, strict=True))
    )
    hot_codes = ", ".join(f"{value}L" for (value,) in hot.table.select(code).collect())
    return rows.withColumn("__hot", code).withColumn(
        "__hot", F.expr(f"__hot IN ({hot_codes})")
    )


def _assign_slice_ids(
    rows: DataFrame, hot: HotKeys, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The rows of hot keys, each with the number of its slice."""
    rows = join_small_table(rows, hot.table, keys)
    rows = rows.withColumns({_SLICE_ID: F.lit(0), "__position": pack_struct(order)})
    # A binary search among the cuts, one projection per bit, keeps to generated code.
    for bit in reversed(range(hot.most_cuts.bit_length())):
        passed = f"get({SPLIT_POINTS}, {_SLICE_ID} + {2**bit - 1}) <= __position"
        rows = rows.withColumn(
            _SLICE_ID, F.expr(f"{_SLICE_ID} + if({passed}, {2**bit}, 0)")
        )
    return rows.drop(SPLIT_POINTS, "__position")


def _carry_column_name(name: str) -> str:
    return f"__carried_{name}"
