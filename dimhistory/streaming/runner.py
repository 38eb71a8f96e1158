"""Start streaming queries and replay stored tables as streams."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimhistory.files import Folder
from dimhistory.functions.columns import column, constant_array
from dimhistory.runtime import (
    create_scratch_dir,
    session_settings,
    get_shuffle_partitions,
)

# Late rows are never dropped, so state is unbounded: keep it on disk, not on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The row count is only used for a progress metric and costs a read before each write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each store preallocates megabytes of disk on every start, regardless of row count.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_CHANGELOG_CHECKPOINTING_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

_MIN_ROWS_PER_STATE_STORE = 20_000


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint, trigger and state partitioning settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory dedicated to this stream and its sinks across restarts.
        every: Trigger interval, such as ``"1 minute"``. By default the stream processes all
            available data and then stops.
        partitions: Number of state store partitions, fixed for the lifetime of the checkpoint.
            Defaults to the session's number of shuffle partitions.
    """

    checkpoint: str
    every: str | None = None
    partitions: int | None = None

    def start(
        self,
        stream_df: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the query, calling ``on_batch`` with each micro-batch and its ID."""
        spark = stream_df.sparkSession
        # An availableNow query stops before the changelog can be compacted, so each restart would
        # replay all earlier rows into the state store. Checkpoint the store's files in that case.
        defaults = {
            **_STATE_STORE_DEFAULTS,
            _CHANGELOG_CHECKPOINTING_SETTING: "true" if self.every else "false",
        }
        settings = {
            name: spark.conf.get(name, value) for name, value in defaults.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(on_batch)
            .trigger(**trigger)
        )
        # A streaming query copies the session configuration when it starts.
        with session_settings(spark, settings):
            return writer.option("checkpointLocation", self.checkpoint).start()


class DropFolder:
    """A file source directory, fed by moving whole partitions from a sibling staging directory."""

    def __init__(self, spark: SparkSession, partitions: int | None = None):
        self._folder = Folder(spark, create_scratch_dir(spark, "stream"))
        self._folder.make("watched")
        self.waiting = self._folder / "waiting"
        self.watched = self._folder / "watched"
        self.run = StreamRunConfig(self._folder / "checkpoint", partitions=partitions)

    def deliver(self, start_query: Callable[[StreamRunConfig], StreamingQuery]) -> None:
        """Move staged partitions to the source in name order, resuming the query after each."""
        staged_partitions = [
            name for name in self._folder.list("waiting") if "=" in name
        ]
        for name in staged_partitions:
            self._folder.rename(f"waiting/{name}", f"watched/{name}")
            start_query(self.run).awaitTermination()
        if not staged_partitions:
            # Trigger one empty batch so the job still creates its tables.
            self._folder.write_text("watched/empty", "")
            start_query(self.run).awaitTermination()


def replay_as_stream(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame, StreamRunConfig], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Run a streaming job over a stored table, ordered by the date or timestamp ``arrival_col``.

    Rows are delivered in batches of roughly equal size. The query stops after each batch and
    resumes from its checkpoint for the next, as it would under a scheduler.
    """
    spark = df.sparkSession
    arrival_day = F.unix_date(column(arrival_col).cast("date"))
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoff_days, row_count = df.agg(
        F.percentile_approx(arrival_day, quantiles, 100), F.count("*")
    ).first()
    batch_index = sum(
        ((arrival_day > cutoff).cast("int") for cutoff in cutoff_days or []), F.lit(0)
    )

    # Each state store writes files on every batch, so limit small tables to one store per core.
    max_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_STATE_STORE
    )
    drop_folder = DropFolder(spark, min(max_partitions, get_shuffle_partitions(spark)))
    labels = constant_array((f"{i:06d}" for i in range(len(quantiles) + 1)), "string")
    # Rows with a null arrival time are delivered first, in a separate batch.
    labelled_df = df.withColumn(
        "instalment", F.coalesce(F.get(labels, batch_index), F.lit("-1"))
    )
    labelled_df.write.partitionBy("instalment").parquet(drop_folder.waiting)
    stream_df = spark.readStream.schema(df.schema).parquet(
        drop_folder.watched, recursiveFileLookup=True
    )
    drop_folder.deliver(lambda run_config: start_query(stream_df, run_config))
