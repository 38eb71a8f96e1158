"""DuckDB SQL equivalents of the plans in ``merge_steps``."""

from dimhistory.plans.loads_sql import INITIAL_LOAD
from dimhistory.plans.merges_sql import ACTIONS, MERGE_DELTA_UPSERT, MERGE_SNAPSHOT
from dimhistory.plans.workforce_sql import (
    HISTORY,
    HISTORY_COLUMNS,
    LOAD_TIME,
    OPEN_END,
    SOURCE_COLUMNS,
    merge_actions_sql,
)

_DELTA_WHERE_ACTION = (
    f"SELECT {HISTORY_COLUMNS} FROM ({MERGE_DELTA_UPSERT}) WHERE action"
)
_SAME_FINGERPRINT = "concat(h.company, h.role) = concat(s.company, s.role)"

OPEN_VERSIONS = f"{HISTORY} WHERE flag"

CLOSED_VERSIONS = f"{HISTORY} WHERE NOT flag"

HISTORY_WITH_SUFFIX = rf"""SELECT COLUMNS('(.+)') AS "\1_history" FROM ({HISTORY})"""

HISTORY_WITHOUT_SUFFIX = f"""
SELECT * RENAME (effective_date AS effective, expiration_date AS expiration) FROM ({HISTORY})
"""

OPEN_VERSIONS_AS_SNAPSHOT = f"SELECT {SOURCE_COLUMNS} FROM employee_history WHERE flag"

BOTH_WORKFORCES = f"""
{HISTORY} UNION ALL
SELECT {SOURCE_COLUMNS}, sk_customer_id, effective_date, expiration_date, current_flag
FROM legacy_history
"""

SNAPSHOT_STAMPED_OPEN = f"""
SELECT *, {LOAD_TIME} AS effective_date, {OPEN_END} AS expiration_date, true AS flag FROM employees
"""

OPEN_VERSIONS_STAMPED_CLOSED = f"""
SELECT * REPLACE ({LOAD_TIME} AS expiration_date, false AS flag) FROM ({OPEN_VERSIONS})
"""

HIGHEST_SURROGATE_KEY = "SELECT coalesce(max(sk_id), 0) AS sk_id FROM employee_history"

UPDATE_KEY_BASE = f"""
SELECT ({HIGHEST_SURROGATE_KEY}) + count(*) AS sk_id FROM ({ACTIONS}) WHERE action = 'INSERT'
"""

NUMBERED_TIMESHEETS = """
SELECT *, row_number() OVER (ORDER BY employee_id NULLS FIRST, entry_id) AS sk_id
FROM (SELECT DISTINCT employee_id, entry_id FROM timesheets)
"""

ALIGNED_SIDES = """
SELECT id, max(sk_id) AS sk_id, count(sk_id) AS open_versions, bool_or(sk_id IS NULL) AS in_snapshot
FROM (SELECT id, sk_id FROM employee_history WHERE flag UNION ALL SELECT id, NULL FROM employees)
WHERE id IS NOT NULL GROUP BY id
"""

ACTIONS_BY_FINGERPRINT = f"""
SELECT id, action FROM ({merge_actions_sql(HISTORY, "SELECT * FROM employees", _SAME_FINGERPRINT)})
"""

ROWS_TO_OPEN = f"""
SELECT id, s.first_name, s.last_name, s.company, s.role, action
FROM ({ACTIONS}) WHERE action IN ('INSERT', 'UPDATE')
"""

ISSUED_KEYS = f"SELECT id, action, sk_id FROM ({MERGE_DELTA_UPSERT}) WHERE flag"

UNCHANGED_VERSIONS = f"({MERGE_SNAPSHOT}) INTERSECT ({OPEN_VERSIONS})"

INSERTED_VERSIONS = f"{_DELTA_WHERE_ACTION} = 'INSERT'"

DELETED_VERSIONS = f"{_DELTA_WHERE_ACTION} = 'DELETE'"

UPDATED_VERSIONS = f"{_DELTA_WHERE_ACTION} = 'UPDATE'"

INITIAL_LOAD_WITH_TIMESTAMPS = f"""
SELECT * REPLACE (effective_date::TIMESTAMP AS effective_date) FROM ({INITIAL_LOAD})
"""
