"""Individual merge steps, exposed for validating a load or explaining its result."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.columns import (
    add_suffix,
    column,
    project_like,
    strip_suffix,
    union_all,
)
from dimhistory.operators import changes, versions
from dimhistory.operators.changes import (
    ACTION,
    AFTER,
    BEFORE,
    INSERT,
    OPEN_COUNT,
    UPDATE,
)
from dimhistory.operators.merge import initial_load, plan_merge
from dimhistory.operators.numbering import add_row_numbers
from dimhistory.operators.revision import MergePlan
from dimhistory.plans.workforce import (
    EMPLOYEE_SPEC,
    EXPORT_SPEC,
    LOAD_TIME,
    read_history,
    read_table,
)


def open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open versions, which a merge compares with the snapshot."""
    return versions.get_open_versions(read_history(spark, data_dir), EMPLOYEE_SPEC)


def closed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed versions, which merges no longer modify."""
    return versions.get_closed_versions(read_history(spark, data_dir), EMPLOYEE_SPEC)


def history_with_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suffix history columns with ``_history`` to avoid name collisions in a snapshot join."""
    return add_suffix(read_history(spark, data_dir), "_history")


def history_without_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the ``_date`` suffix from history columns, since they also hold a time of day."""
    return strip_suffix(read_history(spark, data_dir), "_date")


def open_versions_as_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the open versions onto the source table's columns."""
    return project_like(
        open_versions(spark, data_dir), read_table(spark, data_dir, "employees")
    )


def both_workforces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and legacy histories by column name."""
    legacy = read_table(spark, data_dir, "legacy_history")
    renamed_legacy = legacy.withColumnsRenamed(
        dict(zip(EXPORT_SPEC.metadata, EMPLOYEE_SPEC.metadata))
    )
    return union_all(renamed_legacy, read_table(spark, data_dir, "employee_history"))


def snapshot_stamped_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each snapshot row as an open version, valid from the load time."""
    snapshot = read_table(spark, data_dir, "employees")
    return versions.mark_open(snapshot, EMPLOYEE_SPEC, EMPLOYEE_SPEC.at(LOAD_TIME))


def open_versions_stamped_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each open version as closed at the load time."""
    return versions.mark_closed(
        open_versions(spark, data_dir), EMPLOYEE_SPEC, EMPLOYEE_SPEC.at(LOAD_TIME)
    )


def highest_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum surrogate key, which is the key offset for the next load's inserts."""
    return read_history(spark, data_dir).agg(
        versions.highest_key(EMPLOYEE_SPEC).alias("sk_id")
    )


def update_key_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key offset for updates: the maximum stored key plus the insert count."""
    max_key = highest_surrogate_key(spark, data_dir).first().sk_id
    inserts = changes.filter_by_action(_build_change_set(spark, data_dir), INSERT)
    return inserts.agg((F.count("*") + max_key).alias("sk_id"))


def numbered_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless keys to timesheets, ordered by employee and entry.

    This is the largest table, so it is numbered without moving all rows to a single partition.
    """
    entries = read_table(spark, data_dir, "timesheets").select(
        "employee_id", "entry_id"
    )
    return add_row_numbers(entries.distinct(), entries.columns, "sk_id")


def aligned_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open version count and snapshot presence of each id on either side of the join."""
    history = read_history(spark, data_dir)
    snapshot = read_table(spark, data_dir, "employees")
    return changes.align_with_snapshot(
        history, snapshot.dropna(subset="id"), EMPLOYEE_SPEC
    ).select(
        "id",
        column(BEFORE, "sk_id"),
        F.coalesce(OPEN_COUNT, F.lit(0)).alias("open_versions"),
        column(AFTER).isNotNull().alias("in_snapshot"),
    )


def actions_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id's merge action when changes are detected by plain fingerprint."""
    history = read_history(spark, data_dir)
    snapshot = read_table(spark, data_dir, "employees")
    change_set = changes.detect_changes(
        history, snapshot, replace(EMPLOYEE_SPEC, comparison="fingerprint")
    )
    return change_set.dropna(subset="id").select("id", column(ACTION).alias("action"))


def rows_to_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rows that open a new version (inserts and updates)."""
    upserts = changes.filter_by_action(
        _build_change_set(spark, data_dir), INSERT, UPDATE
    )
    return upserts.select(f"{AFTER}.*", column(ACTION).alias("action"))


def issued_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new surrogate keys, assigned after the maximum stored key with inserts first."""
    return _build_merge_plan(spark, data_dir).opened.select(
        "id", column(ACTION).alias("action"), "sk_id"
    )


def unchanged_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open versions that the merge leaves unchanged."""
    return _build_merge_plan(spark, data_dir).unchanged()


def inserted_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the merge opens for new and returning ids."""
    return _build_merge_plan(spark, data_dir).inserted()


def deleted_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the merge closes because their id is missing from the snapshot."""
    return _build_merge_plan(spark, data_dir).deleted()


def updated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new versions of ids whose company or role changed."""
    return _build_merge_plan(spark, data_dir).updated()


def initial_load_with_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load with timestamp validity columns, casting the end column to string.

    Many clients, including pandas, cannot represent a timestamp in the year 9999.
    """
    timestamp_spec = replace(EMPLOYEE_SPEC, validity="timestamp")
    snapshot = read_table(spark, data_dir, "employees")
    history = initial_load(snapshot, timestamp_spec, LOAD_TIME, skip_rejected=True)
    return history.withColumn(
        timestamp_spec.valid_to, column(timestamp_spec.valid_to).cast("string")
    )


def _build_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    history = changes.select_compared_columns(
        read_history(spark, data_dir), EMPLOYEE_SPEC
    )
    return changes.detect_changes(
        history, read_table(spark, data_dir, "employees"), EMPLOYEE_SPEC
    )


def _build_merge_plan(spark: SparkSession, data_dir: str) -> MergePlan:
    history = read_history(spark, data_dir)
    snapshot = read_table(spark, data_dir, "employees")
    return plan_merge(
        history, snapshot, EMPLOYEE_SPEC, LOAD_TIME, allow_backdating=True
    )
