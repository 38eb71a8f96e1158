"""DuckDB SQL equivalents of the plans in ``merges``."""

from dimhistory.plans.workforce_sql import (
    HISTORY,
    LOAD_TIME,
    merge_actions_sql,
    merge_sql,
    columns_equal_sql,
)

_SNAPSHOT = "SELECT * FROM employees"
_COMPARISON_COLUMNS = ", ".join(
    f"{alias}.{name} AS {name}_{suffix}"
    for alias, suffix in (("h", "history"), ("s", "current"))
    for name in ("first_name", "last_name", "company", "role")
)

ACTIONS = merge_actions_sql(HISTORY, _SNAPSHOT)

MERGE_SNAPSHOT = merge_sql(HISTORY, _SNAPSHOT, LOAD_TIME)

MERGE_PARTIAL_SNAPSHOT = merge_sql(HISTORY, _SNAPSHOT, LOAD_TIME, closing="'UPDATE'")

MERGE_WITHOUT_TRACKED_COLUMNS = merge_sql(
    HISTORY, _SNAPSHOT, LOAD_TIME, unchanged="true"
)

MERGE_OVERWRITE_NAMES = f"""
SELECT m.* REPLACE (if(a.id IS NULL, m.first_name, a.s.first_name) AS first_name,
                    if(a.id IS NULL, m.last_name, a.s.last_name) AS last_name)
FROM ({MERGE_SNAPSHOT}) m
LEFT JOIN (SELECT * FROM ({ACTIONS}) WHERE action NOT IN ('REJECTED', 'DELETE')) a ON a.id = m.id
"""

MERGE_DELTA_UPSERT = f"""
SELECT m.*, a.action FROM (({MERGE_SNAPSHOT}) EXCEPT ({HISTORY})) m JOIN ({ACTIONS}) a USING (id)
"""

MERGE_DRY_RUN = f"""
WITH counted AS (
    SELECT action, count(id) AS ids
    FROM (VALUES ('INSERT'), ('UPDATE'), ('DELETE'), ('NOCHANGE'), ('REJECTED')) kinds(action)
    LEFT JOIN ({ACTIONS}) USING (action) GROUP BY action
), based AS (
    SELECT *, (SELECT coalesce(max(sk_id), 0) FROM employee_history) + CASE
              WHEN ids > 0 AND action = 'INSERT' THEN 0
              WHEN ids > 0 AND action = 'UPDATE'
              THEN (SELECT ids FROM counted WHERE action = 'INSERT') END AS base
    FROM counted
)
SELECT action, ids, base + 1 AS first_sk_id, base + ids AS last_sk_id FROM based
"""

DETECT_CHANGES = f"""
SELECT id, action, h.sk_id AS sk_id_history, h.effective_date AS effective_date_history,
       {_COMPARISON_COLUMNS}
FROM ({ACTIONS}) WHERE action <> 'REJECTED'
"""

UNDETECTED_CHANGES = f"""
SELECT id, h.sk_id, if(action = 'UPDATE', 'HIDDEN_CHANGE', 'STALE_NAME') AS finding, {_COMPARISON_COLUMNS}
FROM ({ACTIONS})
WHERE concat(h.company, h.role) = concat(s.company, s.role)
  AND (action = 'UPDATE' OR action = 'NOCHANGE' AND NOT {columns_equal_sql("h", "s", "first_name", "last_name")})
"""

ROW_FINGERPRINT = """
SELECT id, company, role, md5(concat(company, role)) AS hash_md5, md5('1') AS constant_md5,
       sha256(coalesce(strlen(company) || ':' || company, '-')
              || coalesce(strlen(role) || ':' || role, '-')) AS safe_hash
FROM employees
"""
