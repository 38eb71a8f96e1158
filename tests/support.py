"""Helpers for building and comparing small tables."""

from collections import Counter
from pathlib import Path

import duckdb

from dimhistory import DimensionSpec
from dimhistory.runtime import session_settings

SPEC = DimensionSpec(["id"], ["company", "role"])
SNAPSHOT_SCHEMA = "id long, name string, company string, role string"
HISTORY_SCHEMA = f"{SNAPSHOT_SCHEMA}, sk_id long, effective_date string, expiration_date string, flag boolean"
T0, T1, T2, T3, T4 = TIMES = [f"2024-0{month}-01 00:00:00" for month in range(1, 6)]
OPEN_END = "9999-12-31 23:59:59"


def bag(rows) -> Counter:
    """Return DataFrame or list rows as a multiset, rounding floats to nine significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in a directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def get_physical_plan(df) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def override_setting(spark, name: str, value: str):
    return session_settings(spark, {name: value})
