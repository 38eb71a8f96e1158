"""Load jobs that write to a target directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, alias_columns, union_all
from dimhistory.jobs.ingest import SeededTable
from dimhistory.jobs.load import load_dimension
from dimhistory.jobs.series import (
    load_on_arrival,
    load_series,
    load_atomically,
    backfill_on_arrival,
)
from dimhistory.operators.backlog import iter_snapshots
from dimhistory.plans.workforce import (
    EMPLOYEE_SPEC,
    FIRST_LOAD_TIME,
    LOAD_TIME,
    SNAPSHOT_DATE,
    SOURCE_TABLE,
    TARGET_TABLE,
    Workspace,
    read_history,
    read_table,
)
from dimhistory.spec import DimensionSpec

ASSIGNMENT_SPEC = DimensionSpec(
    keys=["employee_id", "project_code"],
    tracked=["approved_at", "hourly_rate", "fte", "skills", "site"],
)

# Maps each trading dimension to its spec and member name column.
TRADING_DIMENSIONS = {
    "customer": (
        DimensionSpec(["c_custkey"], ["c_nationkey", "c_mktsegment"]),
        "c_name",
    ),
    "supplier": (DimensionSpec(["s_suppkey"], ["s_nationkey"]), "s_name"),
    "part": (
        DimensionSpec(["p_partkey"], ["p_brand", "p_type", "p_retailprice"]),
        "p_name",
    ),
}


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the history from the source: one open version and surrogate key per employee."""
    loader = Workspace(spark).loader()
    loader.load(read_table(spark, data_dir, "employees"), LOAD_TIME)
    return loader.target.read()


def first_run_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load end to end, from CSV files to the source table to the history."""
    workspace = Workspace(spark)
    loader = workspace.loader()
    loader.load(
        SeededTable(workspace.table(SOURCE_TABLE), workspace.extract(data_dir)),
        FIRST_LOAD_TIME,
    )
    return loader.target.read()


def load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental load per monthly snapshot against the stored history."""
    workspace = Workspace(spark)
    snapshots = read_table(spark, data_dir, "employee_snapshots")
    target_path = workspace.path(TARGET_TABLE)
    quarantine_path = workspace.path("quarantine")
    for load_time, snapshot in iter_snapshots(snapshots, SNAPSHOT_DATE):
        load_dimension(
            snapshot,
            target_path,
            EMPLOYEE_SPEC.keys,
            EMPLOYEE_SPEC.tracked,
            load_time,
            quarantine_path,
        )
    loader = workspace.loader()
    loader.start(snapshots.drop(SNAPSHOT_DATE))
    return loader.target.read()


def load_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the monthly loads with the last one staged but unpublished, then restart them."""
    workspace = Workspace(spark)
    snapshots = read_table(spark, data_dir, "employee_snapshots")
    interrupted_loader = workspace.loader()
    for load_time, snapshot in iter_snapshots(snapshots, SNAPSHOT_DATE):
        interrupted_loader.target.publish()
        interrupted_loader.stage(snapshot, load_time)

    # The first restart completes the last load; the second is a no-op.
    for restarted_loader in (workspace.loader(), workspace.loader()):
        load_series(restarted_loader, snapshots, SNAPSHOT_DATE)
    return restarted_loader.target.read()


def load_job_delete_guard(
    spark: SparkSession, data_dir: str, max_delete_share: float = 0.2
) -> DataFrame:
    """Load monthly snapshots, skipping any that exceed ``max_delete_share``, and return the log."""
    loader = replace(Workspace(spark).loader(), max_delete_share=max_delete_share)
    return load_series(
        loader, read_table(spark, data_dir, "employee_snapshots"), SNAPSHOT_DATE
    )


def load_job_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots in arrival order, reject late and duplicate ones, and store the load log."""
    workspace = Workspace(spark)
    snapshots = read_table(spark, data_dir, "employee_snapshots")
    deliveries = read_table(spark, data_dir, "snapshot_deliveries")
    load_log = load_on_arrival(workspace.loader(), snapshots, SNAPSHOT_DATE, deliveries)
    return workspace.store("load_log", load_log)


def splice_late_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots in arrival order, backfilling late ones as if they had arrived on time."""
    loader = Workspace(spark).loader()
    snapshots = read_table(spark, data_dir, "employee_snapshots")
    deliveries = read_table(spark, data_dir, "snapshot_deliveries")
    backfill_on_arrival(loader, snapshots, SNAPSHOT_DATE, deliveries)
    return loader.target.read()


def catch_up_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the entire snapshot backlog to the stored history in a single pass."""
    loader = Workspace(spark).adopt(read_history(spark, data_dir))
    loader.catch_up(read_table(spark, data_dir, "employee_snapshots"), SNAPSHOT_DATE)
    return loader.target.read()


def assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of project assignments, which have a composite key and nested columns."""
    loader = Workspace(spark).loader(ASSIGNMENT_SPEC)
    loader.catch_up(read_table(spark, data_dir, "assignment_snapshots"), SNAPSHOT_DATE)
    return loader.target.read().drop("fte", "skills", "site")


def load_many_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the customer, supplier and part histories with a shared load time."""
    workspace = Workspace(spark)
    loaders = {
        name: workspace.loader(spec, name)
        for name, (spec, _) in TRADING_DIMENSIONS.items()
    }
    loads = {
        name: (loader, read_table(spark, data_dir, name))
        for name, loader in loaders.items()
    }
    load_atomically(spark, loads, LOAD_TIME)

    def read_members(name: str) -> DataFrame:
        spec, name_column = TRADING_DIMENSIONS[name]
        history = loaders[name].target.read()
        return history.select(
            F.lit(name).alias("dimension_name"),
            column(spec.keys[0]).cast("long").alias("business_key"),
            column(name_column).alias("member_name"),
            *alias_columns(spec.metadata, EMPLOYEE_SPEC.metadata),
        )

    return union_all(*map(read_members, loaders))
