"""Compare estimates with exact results on edge cases and on data large enough to fill sketches."""

from bisect import bisect_left, bisect_right
from itertools import pairwise

import duckdb
import pytest

from dimhistory.operators import sketches
from dimhistory.plans import estimates
from tests.support import run_sql, override_setting

LARGE_TABLE_QUERIES = {
    "employee_snapshots": """
        SELECT DATE '2024-01-01' + m::INT AS snapshot_date, i + m * 30000 AS id, 'Acme' AS company,
               if(i % 7 = 0, m::VARCHAR, NULL) AS role
        FROM range(600000) rows(i), range(2) months(m)""",
    "employee_history": """
        SELECT i // 3 AS id, (i % 5)::VARCHAR AS company, nullif(i % 2, 0)::VARCHAR AS role,
               i AS sk_id, '' AS first_name, '' AS last_name,
               '2020-01-01 00:00:00' AS effective_date, false AS flag,
               (TIMESTAMP '2020-01-01' + to_seconds(i * i % 999983))::VARCHAR AS expiration_date
        FROM range(300000) rows(i)""",
    "employee_changes": "SELECT if(i % 3 = 0, i % 400, i) AS id FROM range(300000) rows(i)",
    "timesheets": "SELECT if(i % 2 = 0, i % 500, i) AS employee_id FROM range(300000) rows(i)",
}


@pytest.fixture(scope="module", params=["awkward", "large"])
def tables(request, awkward_tables, tmp_path_factory):
    if request.param == "awkward":
        return awkward_tables
    data_dir = tmp_path_factory.mktemp("large")
    for name, sql in LARGE_TABLE_QUERIES.items():
        duckdb.sql(sql).write_parquet(
            str(data_dir / f"{name}.parquet"), row_group_size=40_000
        )
    return str(data_dir)


@pytest.fixture(autouse=True)
def many_lanes(spark, monkeypatch):
    """Use small input partitions and a low merge fan-in to exercise both sketch merge levels."""
    monkeypatch.setattr(sketches, "_TASKS_PER_LANE", 2)
    with override_setting(spark, "spark.sql.files.maxPartitionBytes", "200k"):
        yield


def test_churn_error_is_within_one_percent_of_distinct_states(spark, tables):
    def fetch_distinct(columns, snapshot_date):
        from_clause = f"FROM employee_snapshots WHERE id IS NOT NULL AND snapshot_date = '{snapshot_date}'"
        return set(run_sql(tables, f"SELECT {columns} {from_clause}").fetchall())

    rows = sorted(estimates.approx_snapshot_churn(spark, tables).collect())
    date_rows = run_sql(
        tables, "SELECT DISTINCT snapshot_date FROM employee_snapshots"
    ).fetchall()
    date_pairs = list(pairwise(sorted(date for (date,) in date_rows)))
    assert [(row.previous_date, row.snapshot_date) for row in rows] == date_pairs
    for snapshot_date, previous_date, *estimated in rows:
        ids = fetch_distinct("id", snapshot_date)
        old_ids = fetch_distinct("id", previous_date)
        states, old_states = (
            fetch_distinct("id, company, role", date)
            for date in (snapshot_date, previous_date)
        )
        exact = [len(ids - old_ids), len(old_ids - ids), len(states - old_states)]
        assert estimated == pytest.approx(exact, abs=0.01 * len(states | old_states))


def test_distinct_staff_estimate_is_within_five_percent(spark, tables):
    aggregate_sql = "count(*), count(DISTINCT id) FROM employee_history GROUP BY ALL"
    groups = ("'company', company", "'role', role", "'all', NULL")
    sql = " UNION ALL ".join(f"SELECT {group}, {aggregate_sql}" for group in groups)
    exact = {row[:3]: row[3] for row in run_sql(tables, sql).fetchall()}
    rows = estimates.approx_distinct_staff(spark, tables).collect()
    estimated = {row[:3]: row.people for row in rows}
    assert estimated == pytest.approx(exact, rel=0.05)


def test_lifetime_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    is_valid_timestamp = "regexp_full_match({0}, '.{{19}}') AND try_cast({0} AS TIMESTAMP) IS NOT NULL".format
    sql = f"""
        SELECT role, list_sort(list(epoch(expiration_date::TIMESTAMP - effective_date::TIMESTAMP)))
        FROM employee_history WHERE NOT flag AND {is_valid_timestamp("effective_date")}
         AND {is_valid_timestamp("expiration_date")} GROUP BY role"""
    lifetimes = dict(run_sql(tables, sql).fetchall())
    rows = estimates.approx_version_lifetimes(spark, tables).collect()
    assert {row.role: row.versions for row in rows} == {
        role: len(values) for role, values in lifetimes.items()
    }
    for role, version_count, *quantiles in rows:
        for probability, seconds in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(lifetimes[role], seconds) + 1
            max_rank = bisect_right(lifetimes[role], seconds)
            tolerance = 0.005 * version_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * version_count
                <= max_rank + tolerance
            )


def test_hot_ids_include_all_heavy_hitters_and_exclude_rare_ids(spark, tables):
    rows = estimates.approx_hot_ids(spark, tables).collect()
    for table, key_column in (
        ("employee_changes", "id"),
        ("timesheets", "employee_id"),
    ):
        sql = f"SELECT {key_column}, count(*) FROM {table} WHERE {key_column} IS NOT NULL GROUP BY {key_column}"
        exact = dict(run_sql(tables, sql).fetchall())
        total, heavy_hitters = sum(exact.values()), [
            row for row in rows if row.source_table == table
        ]
        assert {key for key, count in exact.items() if count >= 0.002 * total} <= {
            row.id for row in heavy_hitters
        }
        for row in heavy_hitters:
            assert row.source_rows == total and exact[row.id] >= 0.001 * total
            assert abs(row.estimated_rows - exact[row.id]) <= 0.001 * total
