"""Assign consecutive row numbers in sort order, in parallel across partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, columns, constant_array
from dimhistory.operators.skew import can_broadcast
from dimhistory.runtime import checkpoint, observe_metrics

# ``monotonically_increasing_id`` puts the row index in the lower 33 bits, the partition id above.
_PARTITION_ID_EXPR = "int(shiftright(__place, 33))"
_ROW_IN_PARTITION_EXPR = f"__place & {2**33 - 1}"

# A histogram is exact as long as it has more bins than there are partitions.
_HISTOGRAM_BINS = 1_000_000


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    after: int = 0,
    *,
    only: Column | None = None,
    at_most: int | None = None,
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add ``output_col`` with consecutive numbers from ``after + 1``, ascending by ``order_by``.

    A global ``row_number`` would run in a single task. Instead, the rows are range-partitioned,
    numbered within each partition, and offset by the row counts of the preceding partitions.
    The sorted rows are checkpointed because recomputing the sort could choose different partition
    boundaries. This keeps the numbers stable across every use of the result.

    Args:
        only: Filter for the rows to number and return. Other rows are still passed to ``keep``.
        at_most: Upper bound on the row count of the checkpoint that ``df`` reads from, if known.
            Input small enough to broadcast is sorted in a single task, without an extra job.
        keep: Function that checkpoints the sorted rows.
    """
    row_filter = F.lit(True) if only is None else only
    if at_most is not None and can_broadcast(df, at_most):
        sorted_df = (
            df.where(row_filter).coalesce(1).sortWithinPartitions(columns(order_by))
        )
        with_ids = sorted_df.withColumn("__place", F.monotonically_increasing_id())
        return with_ids.withColumn(
            output_col, F.expr(_ROW_IN_PARTITION_EXPR) + after + 1
        ).drop("__place")

    indexed = df.orderBy(columns(order_by)).withColumn(
        "__place", F.monotonically_increasing_id()
    )
    histogram = F.histogram_numeric(
        F.when(row_filter, F.expr(_PARTITION_ID_EXPR)), F.lit(_HISTOGRAM_BINS)
    )
    indexed, metrics = observe_metrics(indexed, ranges=histogram)
    indexed = keep(indexed)

    row_counts = {
        partition_id: int(row_count)
        for partition_id, row_count in metrics.get["ranges"] or []
    }
    offsets = accumulate(
        (row_counts.get(p, 0) for p in range(max(row_counts, default=0))), initial=after
    )
    offset = F.get(constant_array(offsets, "bigint"), F.expr(_PARTITION_ID_EXPR))
    indexed = indexed.withColumn(output_col, offset)
    if only is not None:
        # The checkpoint fixes the row order within each partition, so reindexing is deterministic.
        indexed = indexed.where(only).withColumn(
            "__place", F.monotonically_increasing_id()
        )
    return indexed.withColumn(
        output_col, column(output_col) + F.expr(_ROW_IN_PARTITION_EXPR) + 1
    ).drop("__place")
