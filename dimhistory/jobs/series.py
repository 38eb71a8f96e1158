"""Multi-load jobs: in date order, in arrival order, with a delete guard, or across dimensions.

The driver loops once per snapshot or dimension; the data stays on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.errors import TooManyDeletes
from dimhistory.functions.columns import column, pack_struct, quoted
from dimhistory.functions.times import TimeLike, moment_text, format_time
from dimhistory.jobs.load import Loader, Source
from dimhistory.operators.backlog import (
    iter_snapshots,
    get_snapshot_at,
    get_snapshot_times,
)
from dimhistory.operators.revision import ChangeCounts
from dimhistory.runtime import run_concurrently, create_small_dataframe
from dimhistory.sources.folder import AWAITED_TRANSACTION_KEY

LOADED = "LOADED"
HELD = "HELD"
REFUSED = "REFUSED"

# Key in a history's notes that stores one log row per loaded delivery.
_ARRIVALS = "arrivals"

_SERIES_LOG_SCHEMA = "status string, open_before long, absent long, open_after long"
_ARRIVAL_LOG_SCHEMA = (
    "delivery_id long, status string, inserted long, updated long, deleted long, unchanged long,"
    " rejected long, history_rows long"
)


def load_series(loader: Loader, snapshots: DataFrame, time_column: str) -> DataFrame:
    """Load the snapshots sequentially in ``time_column`` order, publishing after each.

    Safe to retry: completed loads are skipped. A snapshot that triggers the loader's delete
    guard is marked ``HELD``, and the next one is compared with the last loaded state.

    Returns one row per attempted snapshot with its ``status``, the open key counts
    ``open_before`` and ``open_after``, and the number of open keys ``absent`` from the snapshot.
    """
    log_rows, watermarks = [], loader.marks()
    for snapshot_time, snapshot in iter_snapshots(snapshots, time_column):
        if watermarks.has_loaded(snapshot_time):
            continue
        try:
            counts = loader.load(snapshot, snapshot_time)
            log_rows.append(
                (
                    snapshot_time,
                    LOADED,
                    counts.open_before,
                    counts.deleted,
                    counts.open_after,
                )
            )
        except TooManyDeletes as exc:
            log_rows.append(
                (snapshot_time, HELD, exc.open_keys, exc.absent, exc.open_keys)
            )
    loader.start(snapshots.drop(time_column))
    log_df = create_small_dataframe(
        snapshots.sparkSession,
        log_rows,
        f"{quoted(time_column)} string, {_SERIES_LOG_SCHEMA}",
    )
    return log_df.withColumn(
        time_column, column(time_column).cast(snapshots.schema[time_column].dataType)
    )


def load_on_arrival(
    loader: Loader, snapshots: DataFrame, time_column: str, deliveries: DataFrame
) -> DataFrame:
    """Load snapshots in arrival order and return a log with one row per delivery.

    A delivery is ``REFUSED`` and leaves the target unchanged unless its snapshot is newer than
    all previously loaded ones. An empty delivered snapshot closes every open version.
    Each log row is published with its load, so retries and reruns produce the same log.

    Args:
        deliveries: Rows of ``delivery_id``, the snapshot's ``time_column`` and ``received_at``.
    """
    loader.start(snapshots.drop(time_column))
    target = loader.target
    version_count = target.read().count()

    def build_arrival_notes(
        delivery_id: int, snapshot_time: str, counts: ChangeCounts
    ) -> dict[str, dict]:
        action_counts = (
            counts.inserted,
            counts.updated,
            counts.deleted,
            counts.unchanged,
            counts.rejected,
        )
        row = (
            delivery_id,
            LOADED,
            *action_counts,
            version_count + counts.inserted + counts.updated,
        )
        return {_ARRIVALS: {**target.notes.get(_ARRIVALS, {}), snapshot_time: row}}

    for snapshot_time, delivery_id in _get_first_deliveries(deliveries, time_column):
        last_logged = max(target.notes.get(_ARRIVALS, {}), default="")
        if snapshot_time > last_logged and not loader.marks().has_loaded(snapshot_time):
            snapshot = get_snapshot_at(snapshots, time_column, snapshot_time)
            counts = loader.stage(
                snapshot,
                snapshot_time,
                notes=partial(build_arrival_notes, delivery_id, snapshot_time),
            )
            target.publish()
            version_count += counts.inserted + counts.updated
    log_rows = list(target.notes.get(_ARRIVALS, {}).values())
    loaded = create_small_dataframe(
        snapshots.sparkSession, log_rows, _ARRIVAL_LOG_SCHEMA
    )
    delivered = deliveries.select("delivery_id", column(time_column))
    return delivered.join(loaded, "delivery_id", "left").fillna({"status": REFUSED})


def backfill_on_arrival(
    loader: Loader, snapshots: DataFrame, time_column: str, deliveries: DataFrame
) -> None:
    """Load snapshots in order of first arrival, backfilling late-arriving ones.

    Snapshots that were never delivered are loaded last; empty deliveries are ignored.
    """
    snapshot_times = get_snapshot_times(snapshots, time_column)
    delivered_times = [
        time
        for time, _ in _get_first_deliveries(deliveries, time_column)
        if time in snapshot_times
    ]
    for time in dict.fromkeys([*delivered_times, *snapshot_times]):
        loader.splice(snapshots, time_column, time)
    loader.start(snapshots.drop(time_column))


def load_atomically(
    spark: SparkSession,
    loads: Mapping[str, tuple[Loader, Source]],
    load_time: TimeLike | None = None,
) -> dict[str, ChangeCounts]:
    """Load one snapshot into each named dimension, concurrently and with a shared load time.

    A single transaction commits once all loads are staged. If a load is rejected or the run
    fails before the commit, nothing is published; if it fails later, the next run publishes them.
    """
    if not loads:
        return {}
    timestamp, (first_loader, _) = moment_text(load_time), next(iter(loads.values()))
    transaction = first_loader.target.table.journal.new_decision()
    staging_tasks = [
        partial(
            loader.stage,
            source,
            timestamp,
            notes=lambda _: {AWAITED_TRANSACTION_KEY: transaction.path},
        )
        for loader, source in loads.values()
    ]
    counts = run_concurrently(spark, *staging_tasks)
    transaction.make()
    for loader, _ in loads.values():
        loader.target.publish()
    return dict(zip(loads, counts, strict=True))


def _get_first_deliveries(
    deliveries: DataFrame, time_column: str
) -> list[tuple[str, int]]:
    """Return each snapshot's time and first delivery id, in arrival order."""
    first_delivery = F.min(pack_struct(["received_at", "delivery_id"])).alias("first")
    rows = (
        deliveries.groupBy(format_time(column(time_column)))
        .agg(first_delivery)
        .collect()
    )
    return [
        (time, delivery.delivery_id)
        for time, delivery in sorted(rows, key=lambda row: row.first)
    ]
