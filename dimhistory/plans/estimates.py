"""Low-cost approximate statistics for tuning how the dimension is loaded and stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.columns import union_all
from dimhistory.operators import sketches
from dimhistory.plans.workforce import (
    EMPLOYEE_SPEC,
    SNAPSHOT_DATE,
    Workspace,
    read_history,
    read_table,
)


def approx_snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate churn between consecutive snapshots using only stored sketches."""
    snapshots = read_table(spark, data_dir, "employee_snapshots")
    snapshot_sketches = sketches.build_snapshot_sketches(
        snapshots, SNAPSHOT_DATE, EMPLOYEE_SPEC
    )
    churn = sketches.estimate_churn(
        Workspace(spark).store("summaries", snapshot_sketches), SNAPSHOT_DATE
    )
    return churn.toDF(
        SNAPSHOT_DATE, "previous_date", "added_ids", "removed_ids", "new_states"
    )


def approx_distinct_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the all-time distinct employee count per company, per role and overall."""
    member_counts = sketches.estimate_members(
        read_history(spark, data_dir), EMPLOYEE_SPEC, EMPLOYEE_SPEC.tracked
    )
    return member_counts.withColumnRenamed("members", "people")


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate version lifetime quantiles per role, to guide load frequency and archiving."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    history = read_history(spark, data_dir)
    lifetimes = sketches.estimate_lifetimes(
        history, EMPLOYEE_SPEC, "role", [*quantiles.values()]
    )
    quantile_columns = [
        F.get("quantiles", index).alias(name) for index, name in enumerate(quantiles)
    ]
    return lifetimes.select("role", "versions", *quantile_columns)


def approx_hot_ids(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the hot keys in the change feed and timesheets that cause join skew."""

    def find_hot_ids(table: str, key: str) -> DataFrame:
        heavy_hitters = sketches.find_heavy_hitters(
            read_table(spark, data_dir, table), key, share
        )
        renamed = heavy_hitters.toDF("id", "estimated_rows", "source_rows")
        return renamed.select(F.lit(table).alias("source_table"), "*")

    return union_all(
        find_hot_ids("employee_changes", "id"),
        find_hot_ids("timesheets", "employee_id"),
    )
