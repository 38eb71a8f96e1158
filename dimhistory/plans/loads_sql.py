"""DuckDB SQL equivalents of the ``loads`` plans."""

from dimhistory.plans.extracts_sql import INGEST_CSV_SNAPSHOT
from dimhistory.plans.workforce_sql import (
    HISTORY,
    LOAD_TIME,
    EMPTY_HISTORY,
    OPEN_END,
    merge_sql,
    merge_each_date_sql,
    columns_equal_sql,
)

INITIAL_LOAD = merge_sql(EMPTY_HISTORY, "SELECT * FROM employees", LOAD_TIME)

FIRST_RUN_FROM_CSV = merge_sql(
    EMPTY_HISTORY, INGEST_CSV_SNAPSHOT, "'2023-12-15 00:00:00'"
)

MONTHLY_LOADS = merge_each_date_sql(EMPTY_HISTORY)

CATCH_UP_HISTORY = merge_each_date_sql(HISTORY)

_IDS_PER_DATE = """
SELECT snapshot_date, id, count(*) = 1 AS accepted
FROM (SELECT DISTINCT * FROM employee_snapshots WHERE id IS NOT NULL) GROUP BY snapshot_date, id
"""

_LOADED_DELIVERIES = """
SELECT * FROM snapshot_deliveries d
WHERE NOT EXISTS (SELECT 1 FROM snapshot_deliveries e WHERE e.snapshot_date >= d.snapshot_date
                  AND (e.received_at, e.delivery_id) < (d.received_at, d.delivery_id))
"""

LOAD_JOB_ARRIVAL_ORDER = f"""
WITH history AS ({merge_each_date_sql(EMPTY_HISTORY, _LOADED_DELIVERIES)}), ids AS ({_IDS_PER_DATE}),
loaded AS (
    SELECT delivery_id,
           (SELECT count(*) FROM history WHERE effective_date = t) AS opened,
           (SELECT count(*) FROM history WHERE expiration_date = t) AS closed,
           (SELECT count(*) FROM history a JOIN history b USING (id)
            WHERE a.expiration_date = t AND b.effective_date = t) AS updated,
           (SELECT count(*) FROM ids WHERE snapshot_date = d.snapshot_date AND accepted) AS taken,
           (SELECT count(*) FROM ids WHERE snapshot_date = d.snapshot_date) AS present,
           (SELECT count(*) FROM history WHERE effective_date <= t) AS history_rows
    FROM (SELECT *, snapshot_date::VARCHAR || ' 00:00:00' AS t FROM ({_LOADED_DELIVERIES})) d
)
SELECT delivery_id, snapshot_date, if(opened IS NULL, 'REFUSED', 'LOADED') AS status,
       opened - updated AS inserted, updated, closed - updated AS deleted,
       taken - opened AS unchanged, present - taken AS rejected, history_rows
FROM snapshot_deliveries LEFT JOIN loaded USING (delivery_id)
"""

LOAD_JOB_DELETE_GUARD = f"""
WITH RECURSIVE dates AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n,
           coalesce(list(id) FILTER (id IS NOT NULL), []) AS present,
           coalesce(list(id) FILTER (accepted), []) AS taken
    FROM (SELECT DISTINCT snapshot_date FROM employee_snapshots)
    LEFT JOIN ({_IDS_PER_DATE}) USING (snapshot_date) GROUP BY snapshot_date
), steps(n, open_before, absent, open_ids) AS (
    SELECT 0::BIGINT, 0::BIGINT, 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT n, len(open_ids), len(open_ids) - len(staying) AS gone,
           if(5 * gone > len(open_ids), open_ids, list_distinct(staying || taken))
    FROM (SELECT d.*, s.open_ids, list_intersect(s.open_ids, d.present) AS staying
          FROM steps s JOIN dates d ON d.n = s.n + 1)
)
SELECT snapshot_date, if(5 * absent > open_before, 'HELD', 'LOADED') AS status,
       open_before, absent, len(open_ids) AS open_after
FROM steps JOIN dates USING (n)
"""

_SAME_ASSIGNMENT = columns_equal_sql(
    "a", "b", "approved_at", "hourly_rate", "fte", "skills", "site"
)

ASSIGNMENT_HISTORY = f"""
WITH seen AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS n FROM assignment_snapshots),
opened AS (
    SELECT a.*, b.n IS NOT NULL AS is_update
    FROM seen a LEFT JOIN seen b
      ON b.employee_id = a.employee_id AND b.project_code = a.project_code AND b.n = a.n - 1
    WHERE b.n IS NULL OR NOT {_SAME_ASSIGNMENT}
), ended AS (
    SELECT a.employee_id, a.project_code, a.n, min(d.snapshot_date) AS ended_on
    FROM opened a JOIN (SELECT DISTINCT n, snapshot_date FROM seen) d ON d.n > a.n
    LEFT JOIN seen b
      ON b.employee_id = a.employee_id AND b.project_code = a.project_code AND b.n = d.n
    WHERE b.n IS NULL OR NOT {_SAME_ASSIGNMENT} GROUP BY ALL
)
SELECT employee_id, project_code, approved_at, hourly_rate, action, rate_history,
       row_number() OVER (ORDER BY n, is_update, employee_id, project_code) AS sk_id,
       snapshot_date::VARCHAR || ' 00:00:00' AS effective_date,
       coalesce(ended_on::VARCHAR || ' 00:00:00', {OPEN_END}) AS expiration_date,
       ended_on IS NULL AS flag
FROM opened LEFT JOIN ended USING (employee_id, project_code, n)
"""

LOAD_MANY_DIMENSIONS = f"""
SELECT *, row_number() OVER (PARTITION BY dimension_name ORDER BY business_key) AS sk_id,
       {LOAD_TIME} AS effective_date, {OPEN_END} AS expiration_date, true AS flag
FROM (SELECT 'customer', c_custkey, c_name FROM customer
      UNION ALL SELECT 'supplier', s_suppkey, s_name FROM supplier
      UNION ALL SELECT 'part', p_partkey, p_name FROM part
) members(dimension_name, business_key, member_name)
"""
