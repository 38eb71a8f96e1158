"""Streaming jobs that replay stored tables in several batches, with a stop and restart in between."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from dimhistory.operators.facts import VersionLookup
from dimhistory.plans.workforce import (
    ATTRIBUTE_COLUMNS,
    EMPLOYEE_SPEC,
    EXTRACT_LAYOUT,
    FEED_SPEC,
    FIRST_DELIVERY,
    SNAPSHOT_DATE,
    TARGET_TABLE,
    TIMESHEET_SPEC,
    Workspace,
    read_history,
    read_table,
)
from dimhistory.sources.line_tables import LineFileLayout
from dimhistory.streaming.changes import (
    BurstDetectionStream,
    CurrentStateStream,
    FeedMonitorStream,
)
from dimhistory.streaming.csv_drop import CsvIngestStream
from dimhistory.streaming.facts import DailyTotalsStream
from dimhistory.streaming.history import ChangeHistoryStream
from dimhistory.streaming.runner import DropFolder, replay_as_stream
from dimhistory.streaming.sinks import AppendOnlyTable, TotalsTable, UpsertTable
from dimhistory.streaming.snapshots import SnapshotStream


def stream_snapshot_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each full snapshot into the history table once it has completely arrived."""
    workspace = Workspace(spark)
    loader = workspace.adopt(read_history(spark, data_dir))
    job = SnapshotStream(loader, SNAPSHOT_DATE, workspace.table("pending"))
    replay_as_stream(
        read_table(spark, data_dir, "employee_snapshots"), SNAPSHOT_DATE, job.start
    )
    job.seal()
    return loader.target.read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery's CSV files from a drop folder and return per-file audit metrics."""
    workspace = Workspace(spark)
    drop_folder = DropFolder(spark)
    files = LineFileLayout(drop_folder.waiting, ["delivery", "file_name"])
    files.write(read_table(spark, data_dir, "employee_csv_lines"), EXTRACT_LAYOUT)

    sinks = [
        AppendOnlyTable(spark, workspace.path(name))
        for name in ("landing", "quarantine", "account")
    ]
    job = CsvIngestStream(
        EXTRACT_LAYOUT, files.has("delivery", FIRST_DELIVERY), *sinks, origin=files
    )
    drop_folder.deliver(lambda run: job.start(spark, drop_folder.watched, run))
    metric_columns = "loaded_lines", "rejected_lines", "min_id", "max_id"
    return job.account.read().select(*files.file, *metric_columns)


def stream_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from the CDC stream, correcting versions for late-arriving changes."""
    job = ChangeHistoryStream(
        spark, Workspace(spark).path(TARGET_TABLE), EMPLOYEE_SPEC, FEED_SPEC
    )
    replay_as_stream(
        read_table(spark, data_dir, "employee_changes"),
        FEED_SPEC.received_at,
        job.start,
    )
    return job.history()


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a current-state table by applying upserts and deletes from the CDC stream."""
    state_table = UpsertTable(
        spark, Workspace(spark).path("current"), EMPLOYEE_SPEC.keys
    )
    job = CurrentStateStream(FEED_SPEC, state_table)
    replay_as_stream(
        read_table(spark, data_dir, "employee_changes"),
        FEED_SPEC.received_at,
        job.start,
    )
    return state_table.read().select(
        "id", *ATTRIBUTE_COLUMNS, FEED_SPEC.change_id, FEED_SPEC.changed_at
    )


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, late_threshold: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute daily volume, invalid-row and lateness metrics for the CDC stream."""
    metrics_table = TotalsTable(
        spark, Workspace(spark).path("figures"), ["received_date"]
    )
    job = FeedMonitorStream(
        EMPLOYEE_SPEC.keys, FEED_SPEC, late_threshold, metrics_table
    )
    replay_as_stream(
        read_table(spark, data_dir, "employee_changes"),
        FEED_SPEC.received_at,
        job.start,
    )
    return metrics_table.read()


def stream_change_bursts(
    spark: SparkSession,
    data_dir: str,
    max_gap: timedelta = timedelta(minutes=10),
    min_changes: int = 3,
) -> DataFrame:
    """Detect bursts of changes to a key that would create excessive history versions."""
    buckets_table = TotalsTable(
        spark, Workspace(spark).path("cells"), [*EMPLOYEE_SPEC.keys, "cell"]
    )
    job = BurstDetectionStream(EMPLOYEE_SPEC.keys, FEED_SPEC, max_gap, buckets_table)
    replay_as_stream(
        read_table(spark, data_dir, "employee_changes"),
        FEED_SPEC.received_at,
        job.start,
    )
    return job.bursts(min_changes)


def stream_timesheet_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming timesheets by day and by the employee's company at event time."""
    lookup = VersionLookup.of(read_history(spark, data_dir), EMPLOYEE_SPEC, ["company"])
    totals_table = TotalsTable(
        spark, Workspace(spark).path("totals"), ["date", "company"]
    )
    job = DailyTotalsStream(
        lookup, TIMESHEET_SPEC, "minutes_worked", "company", totals_table
    )
    replay_as_stream(
        read_table(spark, data_dir, "timesheets").drop("note"),
        "submitted_at",
        job.start,
    )
    return totals_table.read().toDF(
        "work_date", "company", "entries", "unmatched", "total_minutes"
    )
