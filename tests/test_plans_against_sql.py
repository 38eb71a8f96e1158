"""Compare each job that can be expressed in SQL with its reference query, run in DuckDB."""

from contextlib import contextmanager
from itertools import product
from unittest.mock import patch

import pytest

from dimhistory.operators.skew import MIN_HOT_ROWS_SETTING
from dimhistory.plans import (
    loads,
    loads_sql,
    merges,
)
from dimhistory.runtime import checkpoint, stored
from tests.support import bag, run_sql

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Python",
    "InPandas",
    "InArrow",
)

# The edge-case tables also exercise skew handling and a time zone with daylight saving time.
SETTINGS = {
    "awkward_tables": {
        MIN_HOT_ROWS_SETTING: "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
}


def assert_matches_sql(result, tables, sql):
    expected = run_sql(tables, sql)
    duckdb_types = [str(dtype).lower() for dtype in expected.types]
    assert result.dtypes == [
        (n, SPARK_TYPES.get(t, t)) for n, t in zip(expected.columns, duckdb_types)
    ]
    assert bag(result) == bag(expected.fetchall())


def assert_no_slow_operator(df):
    physical_plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [name for name in SLOW_OPERATORS if name in physical_plan]


@contextmanager
def checking_stored_plans(df_class):
    """Check every checkpointed or written DataFrame for slow operators, to cover intermediate plans."""

    def with_plan_check(action):
        return lambda df: assert_no_slow_operator(df) or action(df)

    with (
        patch.object(df_class, "checkpoint", with_plan_check(df_class.checkpoint)),
        patch.object(df_class, "write", property(with_plan_check(df_class.write.fget))),
    ):
        yield


def test_detects_slow_operator_upstream_of_checkpoint(spark):
    cross_joined_df = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    with checking_stored_plans(type(cross_joined_df)):
        for materialize in (checkpoint, stored):
            with pytest.raises(AssertionError):
                materialize(cross_joined_df)


@pytest.mark.parametrize("fixture", ["small_tables", "awkward_tables"])
def test_splicing_late_snapshot_matches_loading_in_date_order(spark, request, fixture):
    tables = request.getfixturevalue(fixture)
    history = loads.splice_late_snapshot(spark, tables)
    expected_sql = f"SELECT * EXCLUDE (sk_id) FROM ({loads_sql.MONTHLY_LOADS})"
    assert_matches_sql(history.drop("sk_id"), tables, expected_sql)
    assert history.select("sk_id").dropna().distinct().count() == history.count()
