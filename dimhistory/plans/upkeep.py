"""Data quality checks and maintenance jobs for history tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.times import TimeLike
from dimhistory.jobs import maintenance
from dimhistory.operators import quality
from dimhistory.operators.profile import profile_columns
from dimhistory.operators.screening import (
    COPY_COUNT,
    REJECT_REASON,
    find_key_violations,
)
from dimhistory.operators.skew import join_lookup
from dimhistory.plans.workforce import (
    EMPLOYEE_SPEC,
    EXPORT_SPEC,
    NAME_COLUMNS,
    SNAPSHOT_DATE,
    TARGET_TABLE,
    Workspace,
    read_history,
    read_table,
)
from dimhistory.runtime import run_concurrently

# Versions that expired before this timestamp are past their retention period.
RETENTION_CUTOFF = "2022-01-01 00:00:00"


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows whose id is null or duplicated within a snapshot, with the reject reason."""
    snapshots = read_table(spark, data_dir, "employee_snapshots")
    violations = find_key_violations(snapshots, [SNAPSHOT_DATE, *EMPLOYEE_SPEC.keys])
    rejected = violations.withColumnsRenamed(
        {COPY_COUNT: "copies", REJECT_REASON: "reason"}
    )
    return Workspace(spark).store("quarantine", rejected)


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each snapshot to detect data quality regressions in the source."""
    return profile_columns(
        read_table(spark, data_dir, "employee_snapshots"), SNAPSHOT_DATE
    )


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy history rows that violate an SCD Type 2 invariant, one row per violation."""
    return quality.audit(read_table(spark, data_dir, "legacy_history"), EXPORT_SPEC)


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the legacy history with unique surrogate keys, no overlaps and correct current flags."""
    legacy = read_table(spark, data_dir, "legacy_history")
    return _store_with_quarantine(
        *quality.rebuild_history(legacy, EXPORT_SPEC, EMPLOYEE_SPEC)
    )


def convert_legacy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy history to standard column names and timestamp validity columns."""
    target_spec = replace(
        EMPLOYEE_SPEC,
        valid_from="valid_from",
        valid_to="valid_to",
        validity="timestamp",
    )
    legacy = read_table(spark, data_dir, "legacy_history")
    return _store_with_quarantine(
        *quality.convert_validity(legacy, EXPORT_SPEC, target_spec)
    )


def rollback_history(
    spark: SparkSession, data_dir: str, as_of: TimeLike = "2023-06-01 00:00:00"
) -> DataFrame:
    """Roll the history table back to its state at ``as_of``, undoing all later loads."""
    target = Workspace(spark).adopt(read_history(spark, data_dir)).target
    maintenance.roll_back(target, as_of)
    return target.read()


def retract_faulty_load(
    spark: SparkSession, data_dir: str, load_time: TimeLike = "2024-05-01 00:00:00"
) -> DataFrame:
    """Load the monthly snapshots, then retract one load and close the validity gaps it caused."""
    workspace = Workspace(spark)
    loader = workspace.loader()
    loader.catch_up(read_table(spark, data_dir, "employee_snapshots"), SNAPSHOT_DATE)
    maintenance.retract_load(
        loader.target, load_time, workspace.table("removed_versions")
    )
    return loader.target.read()


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive same-company versions, ignoring role, and write a surrogate key mapping."""
    workspace = Workspace(spark)
    compacted = workspace.table("compacted")
    key_map = workspace.table("key_map")
    maintenance.compact(
        read_history(spark, data_dir), EMPLOYEE_SPEC, ["company"], compacted, key_map
    )
    return compacted.read()


def archive_closed_versions(
    spark: SparkSession, data_dir: str, cutoff: TimeLike = RETENTION_CUTOFF
) -> DataFrame:
    """Archive versions closed before ``cutoff`` by year, and return the union of both tables."""
    workspace = Workspace(spark)
    target = workspace.adopt(read_history(spark, data_dir)).target
    archive = workspace.table("archive")
    maintenance.archive_closed(target, archive, cutoff)
    return target.read().unionByName(archive.read(), allowMissingColumns=True)


def erase_departed_names(
    spark: SparkSession, data_dir: str, cutoff: TimeLike = RETENTION_CUTOFF
) -> DataFrame:
    """Erase names from all versions of employees who left before ``cutoff``, and flag those rows."""
    target = Workspace(spark).adopt(read_history(spark, data_dir)).target
    employees = read_table(spark, data_dir, "employees")
    erasure = maintenance.erase_departed_keys(target, employees, NAME_COLUMNS, cutoff)
    erased_keys = erasure.keys.withColumn("erased", F.lit(True))
    flagged = join_lookup(
        target.read(),
        erased_keys,
        EMPLOYEE_SPEC.keys,
        "left",
        [EMPLOYEE_SPEC.surrogate_key],
    )
    return flagged.fillna({"erased": False})


def _store_with_quarantine(history: DataFrame, rejected: DataFrame) -> DataFrame:
    workspace = Workspace(history.sparkSession)
    stored_history, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.store(TARGET_TABLE, history),
        lambda: workspace.store("quarantine", rejected),
    )
    return stored_history
