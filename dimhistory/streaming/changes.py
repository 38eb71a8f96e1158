"""Streaming jobs on a change feed. None uses a watermark, so late changes are never dropped."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimhistory.functions.columns import column, columns, pack_struct
from dimhistory.functions.times import micros_between
from dimhistory.operators.changes import DELETE, INSERT, UPDATE
from dimhistory.operators.feed import is_valid_change, last_change
from dimhistory.operators.ordered import SkewAwareWindow, lag_value, running_count
from dimhistory.runtime import checkpoint_with_count
from dimhistory.spec import FeedSpec
from dimhistory.streaming.copies import deduplicate_stream
from dimhistory.streaming.runner import StreamRunConfig
from dimhistory.streaming.sinks import TotalsTable, UpsertTable

_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class CurrentStateStream:
    """Upserts each key's latest change into ``table``, or removes the key if it is a delete.

    Deletes remain in the state store as tombstones, so a late update cannot restore a deleted key.
    """

    feed: FeedSpec
    table: UpsertTable

    def start(self, changes: DataFrame, run_config: StreamRunConfig) -> StreamingQuery:
        latest_changes = (
            changes.where(is_valid_change(self.table.keys, self.feed))
            .groupBy(columns(self.table.keys))
            .agg(last_change(pack_struct(changes.columns), self.feed).alias("__last"))
        )
        return run_config.start(
            latest_changes.select("__last.*"), self.on_batch, "update"
        )

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            batch_df, batch_id, deleted=column(self.feed.operation) == DELETE
        )


@dataclass(frozen=True)
class FeedMonitorStream:
    """Tracks distinct changes by operation and their delay per ``received_date`` in ``figures``."""

    keys: Sequence[str]
    feed: FeedSpec
    late_after: timedelta
    figures: TotalsTable

    def start(self, changes: DataFrame, run_config: StreamRunConfig) -> StreamingQuery:
        feed = self.feed
        is_valid = is_valid_change(self.keys, self.feed)
        delay = micros_between(column(feed.changed_at), column(feed.received_at))
        events = changes.select(
            column(feed.change_id).alias("change"),
            column(feed.received_at).cast("date").alias("received_date"),
            F.when(is_valid, column(feed.operation)).alias("operation"),
            F.when(is_valid, delay).alias("delay"),
        )
        return run_config.start(deduplicate_stream(events), self.on_batch, "update")

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        operation = column("operation")
        daily_metrics = batch_df.groupBy("received_date").agg(
            F.count_if(operation == INSERT).alias("inserts"),
            F.count_if(operation == UPDATE).alias("updates"),
            F.count_if(operation == DELETE).alias("deletes"),
            F.count_if(operation.isNull()).alias("unusable"),
            F.count_if(column("delay") > self.late_after // _MICROSECOND).alias("late"),
            F.max("delay").alias("max_delay_us"),
        )
        self.figures.add(daily_metrics, batch_id)


@dataclass(frozen=True)
class BurstDetectionStream:
    """Detects bursts: sessions in which a key's consecutive changes are at most ``gap`` apart.

    A session window would require a watermark and put all of a key's changes in one task.
    Instead the stream counts changes per key and time bucket of width ``gap``. All changes in a
    bucket belong to the same burst, so bursts can be derived from the bucket aggregates alone.

    Attributes:
        cells: The bucket aggregates, keyed by the business key and ``cell`` (the bucket start).
    """

    keys: Sequence[str]
    feed: FeedSpec
    gap: timedelta
    cells: TotalsTable

    def start(self, changes: DataFrame, run_config: StreamRunConfig) -> StreamingQuery:
        valid_df = changes.where(is_valid_change(self.keys, self.feed))
        events = valid_df.select(
            columns([*self.keys, self.feed.change_id, self.feed.changed_at])
        )
        return run_config.start(deduplicate_stream(events), self.on_batch, "update")

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_at = column(self.feed.changed_at)
        epoch_micros = micros_between(
            F.lit("1970-01-01").cast("timestamp_ntz"), changed_at
        )
        bucket_start = epoch_micros - F.pmod(
            epoch_micros, F.lit(self.gap // _MICROSECOND)
        )
        buckets = batch_df.groupBy(*columns(self.keys), bucket_start.alias("cell")).agg(
            F.min(changed_at).alias("min_at"),
            F.max(changed_at).alias("max_at"),
            F.count("*").alias("changes"),
        )
        self.cells.add(buckets, batch_id)

    def bursts(self, min_changes: int) -> DataFrame:
        """Return the bursts with at least ``min_changes`` changes, including ongoing ones."""
        buckets, num_buckets = checkpoint_with_count(self.cells.read())
        idle_micros = micros_between(column("__last_before"), column("min_at"))
        return (
            SkewAwareWindow.balanced(
                buckets, self.keys, ["cell"], largest_key=num_buckets
            )
            .scan({"__last_before": lag_value(column("max_at"))})
            .scan({"__burst": running_count(idle_micros > self.gap // _MICROSECOND)})
            .frame.groupBy(*columns(self.keys), "__burst")
            .agg(
                F.min("min_at").alias("first_at"),
                F.max("max_at").alias("last_at"),
                F.sum("changes").alias("changes"),
            )
            .where(column("changes") >= min_changes)
            .drop("__burst")
        )
