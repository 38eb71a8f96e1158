"""Plans that compare and merge the ``employees`` snapshot with the stored ``employee_history``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, columns
from dimhistory.functions.comparison import plain_fingerprint, safe_fingerprint
from dimhistory.jobs.maintenance import upsert_versions
from dimhistory.operators import changes
from dimhistory.operators.changes import ACTION, AFTER, BEFORE, REJECTED
from dimhistory.operators.merge import plan_merge
from dimhistory.operators.revision import EVENT_TIME
from dimhistory.plans.workforce import (
    ATTRIBUTE_COLUMNS,
    EMPLOYEE_SPEC,
    LOAD_TIME,
    NAME_COLUMNS,
    Workspace,
    read_history,
    read_table,
)
from dimhistory.runtime import checkpoint, run_concurrently
from dimhistory.spec import DimensionSpec


def merge_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full snapshot into the stored history: keep, insert, close and update versions."""
    return _merged(spark, data_dir, EMPLOYEE_SPEC)


def merge_partial_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshot as a partial extract, leaving the versions of missing ids open."""
    return _merged(spark, data_dir, EMPLOYEE_SPEC, partial=True)


def merge_without_tracked_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track membership only: ids are inserted and closed, but never updated."""
    return _merged(spark, data_dir, replace(EMPLOYEE_SPEC, tracked=()))


def merge_overwrite_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track company and role as SCD Type 2, and overwrite names in all versions (Type 1)."""
    return _merged(spark, data_dir, replace(EMPLOYEE_SPEC, overwritten=NAME_COLUMNS))


def merge_delta_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the versions that the merge closes or opens, and return that delta."""
    loader = Workspace(spark).adopt(read_history(spark, data_dir))
    target = loader.target
    snapshot = read_table(spark, data_dir, "employees")
    merge_plan = plan_merge(
        target.live(),
        snapshot,
        EMPLOYEE_SPEC,
        LOAD_TIME,
        allow_backdating=True,
        marks=target.marks(),
    )
    rejected = merge_plan.rejected_rows(
        snapshot.withColumn(EVENT_TIME, EMPLOYEE_SPEC.at(LOAD_TIME))
    )
    delta, _ = run_concurrently(
        spark,
        lambda: checkpoint(merge_plan.delta()),
        lambda: loader.quarantine.put(LOAD_TIME, rejected),
    )
    upsert_versions(target, delta, LOAD_TIME)
    return delta.withColumnRenamed(ACTION, "action")


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge, returning the id count and new surrogate key range for each action."""
    history = read_history(spark, data_dir)
    snapshot = read_table(spark, data_dir, "employees")
    preview = changes.preview_merge(
        history, snapshot.dropna(subset="id"), EMPLOYEE_SPEC
    )
    return preview.toDF("action", "ids", "first_sk_id", "last_sk_id")


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change set: old values, new values and the action for every accepted id."""
    history = read_history(spark, data_dir)
    snapshot = read_table(spark, data_dir, "employees")
    return (
        changes.detect_changes(history, snapshot, EMPLOYEE_SPEC)
        .where(column(ACTION) != REJECTED)
        .select(
            "id",
            column(ACTION).alias("action"),
            *_flatten_with_suffix(BEFORE, "_history", "sk_id", "effective_date"),
            *_flatten_with_suffix(AFTER, "_current"),
        )
    )


def undetected_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences that change detection by plain fingerprint would miss."""
    history = read_history(spark, data_dir)
    snapshot = read_table(spark, data_dir, "employees")
    return changes.find_unrecorded_differences(history, snapshot, EMPLOYEE_SPEC).select(
        "id",
        column(BEFORE, "sk_id"),
        F.when(column("tracked_differs"), "HIDDEN_CHANGE")
        .otherwise("STALE_NAME")
        .alias("finding"),
        *_flatten_with_suffix(BEFORE, "_history"),
        *_flatten_with_suffix(AFTER, "_current"),
    )


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each row's tracked columns with the plain fingerprint and the safe, unambiguous one."""
    snapshot = read_table(spark, data_dir, "employees")
    return snapshot.select(
        "id",
        *EMPLOYEE_SPEC.tracked,
        plain_fingerprint(columns(EMPLOYEE_SPEC.tracked)).alias("hash_md5"),
        plain_fingerprint([]).alias("constant_md5"),
        safe_fingerprint(snapshot, EMPLOYEE_SPEC.tracked).alias("safe_hash"),
    )


def _merged(
    spark: SparkSession, data_dir: str, spec: DimensionSpec, partial: bool = False
) -> DataFrame:
    loader = Workspace(spark).adopt(read_history(spark, data_dir), spec)
    loader.load(read_table(spark, data_dir, "employees"), LOAD_TIME, partial)
    return loader.target.read()


def _flatten_with_suffix(
    struct_name: str, suffix: str, *leading_fields: str
) -> list[Column]:
    return [
        column(struct_name, name).alias(name + suffix)
        for name in (*leading_fields, *ATTRIBUTE_COLUMNS)
    ]
