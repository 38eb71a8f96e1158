"""Models trained on the employee history and applied to out-of-time data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.times import TimeLike, moment_text
from dimhistory.models.departure import predict_departure_scores
from dimhistory.models.next_value import predict_next_values
from dimhistory.models.returners import ReturningMemberMatcher
from dimhistory.models.unusual_loads import LoadMonitor
from dimhistory.operators.versions import is_valid_at
from dimhistory.plans.workforce import (
    EMPLOYEE_SPEC,
    NAME_COLUMNS,
    SNAPSHOT_DATE,
    read_history,
    read_table,
)


def predict_departure(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[TimeLike] = (
        "2021-11-01",
        "2022-05-01",
        "2022-11-01",
        "2023-05-01",
    ),
    outcome_at: TimeLike = "2023-11-01",
) -> DataFrame:
    """Score each employee's six-month attrition risk at the last cutoff, with the actual outcome."""
    history = read_history(spark, data_dir)
    retained = history.where(is_valid_at(EMPLOYEE_SPEC, outcome_at)).select(
        "id", F.lit(True).alias("stayed")
    )
    scored = predict_departure_scores(history, EMPLOYEE_SPEC, cutoffs).join(
        retained.distinct(), "id", "left"
    )
    return scored.select("id", F.col("stayed").isNull().alias("departed"), "score")


def predict_next_role(
    spark: SparkSession, data_dir: str, cutoff: TimeLike = "2023-01-01"
) -> DataFrame:
    """Train on role transitions up to a cutoff, and predict the new role for each later change."""
    predictions = predict_next_values(
        read_history(spark, data_dir), EMPLOYEE_SPEC, "role", cutoff
    )
    return predictions.toDF("sk_id", "id", "old_role", "new_role", "predicted_role")


def match_rekeyed_employees(
    spark: SparkSession, data_dir: str, cutoff: TimeLike = "2023-01-01"
) -> DataFrame:
    """Match each id that is new since the cutoff to the departed id likely to be the same person."""
    merges = read_table(spark, data_dir, "id_merges")
    prior_merges = merges.where(
        F.col("merged_at") < F.lit(moment_text(cutoff)).cast("timestamp_ntz")
    )
    confirmed_pairs = prior_merges.selectExpr("old_id AS old_key", "new_id AS key")
    matcher = ReturningMemberMatcher(EMPLOYEE_SPEC, NAME_COLUMNS, EMPLOYEE_SPEC.tracked)
    matches = matcher.match(read_history(spark, data_dir), confirmed_pairs, cutoff)
    return matches.toDF("id", "old_id", "score")


def flag_unusual_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each new snapshot's changes per company with baseline rates, and flag anomalies."""
    history = read_history(spark, data_dir)
    snapshots = read_table(spark, data_dir, "employee_snapshots")
    return LoadMonitor(EMPLOYEE_SPEC, "company").assess(
        history, snapshots, SNAPSHOT_DATE
    )
