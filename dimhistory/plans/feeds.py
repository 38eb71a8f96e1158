"""Jobs that apply change feeds, derive them from the history and reconcile them with snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimhistory.functions.columns import column
from dimhistory.operators import feed, timeline
from dimhistory.operators.bitemporal import build_bitemporal_versions
from dimhistory.operators.changes import ACTION, AFTER, BEFORE
from dimhistory.operators.revision import EVENT_TIME
from dimhistory.plans.workforce import (
    EMPLOYEE_SPEC,
    FEED_SPEC,
    SNAPSHOT_DATE,
    Workspace,
    read_history,
    read_table,
)


def apply_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the stored history, using event time as the effective date."""
    loader = Workspace(spark).adopt(read_history(spark, data_dir))
    loader.apply_feed(
        read_table(spark, data_dir, "employee_changes"), FEED_SPEC, "employee_changes"
    )
    return loader.target.read()


def bitemporal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history with valid time and transaction time, so past reports can be reproduced."""
    changes = read_table(spark, data_dir, "employee_changes")
    return build_bitemporal_versions(
        changes, EMPLOYEE_SPEC.keys, EMPLOYEE_SPEC.tracked, FEED_SPEC
    )


def feed_snapshot_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between snapshots and the feed to detect lost changes and bad extracts."""
    changes = read_table(spark, data_dir, "employee_changes")
    snapshots = read_table(spark, data_dir, "employee_snapshots")
    return feed.find_snapshot_mismatches(
        changes, snapshots, SNAPSHOT_DATE, EMPLOYEE_SPEC, FEED_SPEC
    )


def history_to_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the history to insert, update and delete events for downstream systems."""
    events = timeline.build_change_events(
        read_history(spark, data_dir), EMPLOYEE_SPEC, EMPLOYEE_SPEC.tracked
    )
    return events.select(
        "sk_id",
        column(ACTION).alias("action"),
        "id",
        column(EVENT_TIME).alias("event_time"),
        *(column(BEFORE, name).alias(f"old_{name}") for name in EMPLOYEE_SPEC.tracked),
        *(column(AFTER, name).alias(f"new_{name}") for name in EMPLOYEE_SPEC.tracked),
    )


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of attribute changes with old value, new value and effective date."""
    changes = timeline.column_changes(read_history(spark, data_dir), EMPLOYEE_SPEC)
    return changes.select(
        "sk_id", "column_name", "id", "effective_date", "old_value", "new_value"
    )
