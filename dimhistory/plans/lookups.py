"""Point-in-time queries on the dimension history, and lookups from related tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimhistory.functions.columns import column
from dimhistory.functions.times import TimeLike
from dimhistory.jobs.maintenance import add_placeholders, complete_placeholders
from dimhistory.operators import facts, versions
from dimhistory.operators.changes import ACTION, AFTER, BEFORE, net_changes
from dimhistory.operators.facts import FACTS, STATUS, VERSION
from dimhistory.operators.temporal_join import OTHER, join_temporal, find_coverage_gaps
from dimhistory.operators.timeline import current_with_previous, with_current_values
from dimhistory.operators.versions import END, START
from dimhistory.plans.workforce import (
    COMPANY_SPEC,
    EMPLOYEE_SPEC,
    LOAD_TIME,
    NAME_COLUMNS,
    TIMESHEET_SPEC,
    Workspace,
    read_history,
    read_table,
)


def state_as_of(
    spark: SparkSession, data_dir: str, as_of: TimeLike = "2022-07-01 00:00:00"
) -> DataFrame:
    """Return the state of the dimension as of the given timestamp."""
    return versions.state_as_of(
        read_history(spark, data_dir).drop("flag"), EMPLOYEE_SPEC, as_of
    )


def diff_between_times(
    spark: SparkSession,
    data_dir: str,
    since: TimeLike = "2022-07-01 00:00:00",
    until: TimeLike = "2023-07-01 00:00:00",
) -> DataFrame:
    """Return the net changes between two timestamps, for consumers that sync periodically."""
    output_columns = ("sk_id", *EMPLOYEE_SPEC.tracked)
    return net_changes(
        read_history(spark, data_dir).drop(*NAME_COLUMNS), EMPLOYEE_SPEC, since, until
    ).select(
        "id",
        column(ACTION).alias("action"),
        *(column(BEFORE, name).alias(f"old_{name}") for name in output_columns),
        *(column(AFTER, name).alias(f"new_{name}") for name in output_columns),
    )


def current_and_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current employees with their previous company and role (SCD Type 3 view)."""
    current = current_with_previous(read_history(spark, data_dir), EMPLOYEE_SPEC)
    return current.drop("expiration_date", "flag")


def history_with_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the employee's current company and role to every version, for as-was/as-is reporting."""
    return with_current_values(read_history(spark, data_dir), EMPLOYEE_SPEC)


def employee_company_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join employee versions to overlapping company versions to add parent company and sector."""
    companies = read_table(spark, data_dir, "company_history")
    history = read_history(spark, data_dir).drop(*NAME_COLUMNS)
    return join_temporal(
        history, EMPLOYEE_SPEC, companies, COMPANY_SPEC, ["company"]
    ).select(
        "sk_id",
        column(OTHER, "company_sk"),
        "id",
        "company",
        "role",
        column(OTHER, "parent_company"),
        column(OTHER, "sector"),
        column(START).alias("valid_from"),
        column(END).alias("valid_to"),
    )


def company_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where an employee's company has no valid version in the company dimension."""
    companies = read_table(spark, data_dir, "company_history")
    history = read_history(spark, data_dir)
    gaps = find_coverage_gaps(
        history, EMPLOYEE_SPEC, companies, COMPANY_SPEC, ["company"]
    )
    return gaps.withColumnsRenamed({START: "gap_from", END: "gap_to"})


def timesheet_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each timesheet entry with the employee version that was valid at ``worked_at``."""
    fact_columns = ["entry_id", "employee_id", "worked_at", "minutes_worked"]
    entries = read_table(spark, data_dir, "timesheets").select(fact_columns)
    lookup = facts.VersionLookup.of(
        read_history(spark, data_dir), EMPLOYEE_SPEC, EMPLOYEE_SPEC.tracked
    )
    enriched_entries = lookup.attach(entries, TIMESHEET_SPEC).select(
        *fact_columns,
        *(column(VERSION, name) for name in ("sk_id", *EMPLOYEE_SPEC.tracked)),
        column(STATUS).alias("status"),
    )
    return Workspace(spark).store("timesheet_facts", enriched_entries)


def minutes_as_was_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly minutes worked by historical (as-was) and current (as-is) company."""
    entries = read_table(spark, data_dir, "timesheets")
    history = read_history(spark, data_dir)
    totals = facts.monthly_as_was_as_is(
        entries, TIMESHEET_SPEC, "minutes_worked", history, EMPLOYEE_SPEC, "company"
    )
    return totals.toDF("work_month", "company", "minutes_as_was", "minutes_as_is")


def infer_missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add placeholder versions for employees who have timesheets but no history yet."""
    workspace = Workspace(spark)
    entries = read_table(spark, data_dir, "timesheets")
    target = workspace.adopt(read_history(spark, data_dir)).target
    placeholders = add_placeholders(
        target, entries, TIMESHEET_SPEC, LOAD_TIME, workspace.table("inferred")
    )
    return placeholders.select(
        "id", *EMPLOYEE_SPEC.metadata, column(FACTS).alias("entries")
    )


def complete_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add placeholders, populate them from the next snapshot, and return the open versions."""
    workspace = Workspace(spark)
    entries = read_table(spark, data_dir, "timesheets")
    target = workspace.adopt(read_history(spark, data_dir)).target
    inferred_table = workspace.table("inferred")
    add_placeholders(target, entries, TIMESHEET_SPEC, LOAD_TIME, inferred_table)
    complete_placeholders(
        target, read_table(spark, data_dir, "employees"), inferred_table
    )
    return target.live()


def rekey_timesheets_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded timesheet entries whose surrogate key changes once the snapshot is merged."""
    entries = read_table(spark, data_dir, "timesheets")
    history = read_history(spark, data_dir)
    snapshot = read_table(spark, data_dir, "employees")
    entries_to_rekey = facts.find_facts_to_rekey(
        entries, TIMESHEET_SPEC, history, snapshot, EMPLOYEE_SPEC, LOAD_TIME
    )
    return entries_to_rekey.toDF(
        "entry_id", "employee_id", "action", "old_sk_id", "new_sk_id"
    )
