"""Workforce reports that require the dimension history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.times import TimeLike, month_starts
from dimhistory.operators import population
from dimhistory.operators.bridge import build_ancestor_bridge
from dimhistory.operators.hierarchy import roll_up
from dimhistory.operators.identity import assign_durable_keys
from dimhistory.operators.timeline import spells
from dimhistory.operators.versions import state_as_of
from dimhistory.plans.workforce import (
    COMPANY_SPEC,
    EMPLOYEE_SPEC,
    NAME_COLUMNS,
    Workspace,
    read_history,
    read_table,
)


def monthly_headcount(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2020, 2, 1),
    last: date = date(2023, 12, 1),
) -> DataFrame:
    """Return each company's headcount and distinct role count on the first of every month."""
    history = read_history(spark, data_dir)
    months = month_starts(first, last)
    headcounts = population.count_members_over_time(
        history, EMPLOYEE_SPEC, months, "company", "role"
    )
    return headcounts.selectExpr(
        "date(moment) AS month_start",
        "company",
        "members AS headcount",
        "kinds AS roles",
    )


def joiners_movers_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joiners, transfers in and out, role changes and leavers per month and company."""
    history = read_history(spark, data_dir)
    movements = population.count_monthly_movements(
        history, EMPLOYEE_SPEC, "company", "role"
    )
    return movements.withColumnRenamed("kind_changed", "role_changed")


def company_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employee transitions by origin and destination company."""
    transitions = population.count_transitions(
        read_history(spark, data_dir), EMPLOYEE_SPEC, "company"
    )
    return transitions.toDF(
        "from_company", "to_company", "moves", "movers", "move_share"
    )


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's continuous employment periods and the gap before each rehire."""
    return spells(read_history(spark, data_dir), EMPLOYEE_SPEC)


def tenure_survival(
    spark: SparkSession, data_dir: str, until: TimeLike = "2023-12-01 00:00:00"
) -> DataFrame:
    """Compute retention curves by starting role, treating active employees as right-censored."""
    return population.compute_survival_curves(
        read_history(spark, data_dir), EMPLOYEE_SPEC, "role", until
    )


def role_mix_forecast(
    spark: SparkSession,
    data_dir: str,
    since: TimeLike = "2022-11-01 00:00:00",
    until: TimeLike = "2023-11-01 00:00:00",
    years: int = 10,
) -> DataFrame:
    """Forecast headcount by role, assuming the base year's transition rates and hires repeat."""
    history = read_history(spark, data_dir)
    forecast = population.forecast_member_counts(
        history, EMPLOYEE_SPEC, "role", since, until, years
    )
    return forecast.selectExpr("period AS years_ahead", "role", "members AS headcount")


def durable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one durable key to each person across all of their ids."""
    id_links = read_table(spark, data_dir, "id_merges").select("old_id", "new_id")
    durable_keys = assign_durable_keys(
        read_history(spark, data_dir), EMPLOYEE_SPEC, id_links
    )
    return durable_keys.toDF("id", "durable_id", "person_ids", "first_seen")


def company_group_headcount(
    spark: SparkSession, data_dir: str, as_of: TimeLike = "2023-07-01 00:00:00"
) -> DataFrame:
    """Roll up headcount through the ownership hierarchy as of the given timestamp."""
    employees = state_as_of(
        read_history(spark, data_dir).drop(*NAME_COLUMNS, "role"), EMPLOYEE_SPEC, as_of
    )
    companies = state_as_of(
        read_table(spark, data_dir, "company_history"), COMPANY_SPEC, as_of
    )
    nodes = companies.join(
        employees.groupBy("company").count(), "company", "left"
    ).select(
        F.col("company").alias("node"),
        F.col("parent_company").alias("parent"),
        F.coalesce("count", F.lit(0)).alias("weight"),
    )
    group_totals = roll_up(nodes)
    return group_totals.toDF(
        "company", "top_company", "depth", "own_headcount", "group_headcount"
    )


def company_ownership_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a bridge table of direct and indirect ownership for point-in-time fact rollups."""
    companies = read_table(spark, data_dir, "company_history")
    bridge = build_ancestor_bridge(companies, COMPANY_SPEC, "parent_company")
    return Workspace(spark).store("bridge", bridge.withColumnRenamed("node", "company"))
