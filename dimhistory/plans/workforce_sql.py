"""DuckDB SQL fragments shared by the ``_sql`` modules.

The reference queries favor simplicity over scalability. Tests use them to verify the Spark jobs,
with which they share no logic.
"""

OPEN_END = "'9999-12-31 23:59:59'"
LOAD_TIME = "'2024-01-01 00:00:00'"
SOURCE_COLUMNS = "id, first_name, last_name, company, role"
HISTORY_COLUMNS = f"{SOURCE_COLUMNS}, sk_id, effective_date, expiration_date, flag"

HISTORY = f"SELECT {HISTORY_COLUMNS} FROM employee_history"
EMPTY_HISTORY = f"{HISTORY} WHERE false"

VALID_CHANGES = """
SELECT DISTINCT * FROM employee_changes
WHERE id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('INSERT', 'UPDATE', 'DELETE')
"""

LAST_CHANGE_PER_SECOND = f"""
SELECT *, strftime(changed_at, '%Y-%m-%d %H:%M:%S') AS t FROM ({VALID_CHANGES})
QUALIFY row_number() OVER (PARTITION BY id, t ORDER BY changed_at DESC, change_id DESC) = 1
"""

LATEST_OPEN_VERSIONS = """
SELECT * FROM employee_history WHERE flag QUALIFY sk_id = max(sk_id) OVER (PARTITION BY id)
"""

TIMELINE = """
SELECT *, lag(v) OVER w AS prior,
       coalesce(lag(expiration_date) OVER w = effective_date, false) AS continues,
       coalesce(lead(effective_date) OVER w = expiration_date, false) AS continued
FROM (SELECT * FROM employee_history
      QUALIFY sk_id = max(sk_id) OVER (PARTITION BY id, effective_date)) v
WINDOW w AS (PARTITION BY id ORDER BY effective_date)
"""

ENTRIES_WITH_VERSION = """
SELECT e.* EXCLUDE (t), h.sk_id, h.company, h.role
FROM (SELECT DISTINCT entry_id, employee_id, worked_at, minutes_worked,
             strftime(worked_at, '%Y-%m-%d %H:%M:%S') AS t FROM timesheets) e
LEFT JOIN employee_history h
       ON h.id = e.employee_id AND h.effective_date <= e.t AND e.t < h.expiration_date
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY sk_id DESC) = 1
"""


def state_as_of_sql(
    as_of: str,
    table: str = "employee_history",
    key: str = "id",
    surrogate_key: str = "sk_id",
) -> str:
    """Build a point-in-time query for the version of each key in effect at ``as_of``."""
    return f"""
    SELECT * FROM {table} WHERE effective_date <= '{as_of}' AND '{as_of}' < expiration_date
    QUALIFY {surrogate_key} = max({surrogate_key}) OVER (PARTITION BY {key})
    """


def strict_timestamp_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a timestamp, yielding null unless it round-trips exactly."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} THEN {parsed} END"
    )


def columns_equal_sql(left: str, right: str, *columns: str) -> str:
    """Build a null-safe equality predicate on ``columns``, defaulting to the tracked columns."""
    columns = columns or ("company", "role")
    return (
        "("
        + " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns)
        + ")"
    )


def merge_actions_sql(
    history: str, snapshot: str, unchanged: str = columns_equal_sql("h", "s")
) -> str:
    """Build a query for each id's merge action, open version ``h`` and snapshot row ``s``."""
    return f"""
    SELECT coalesce(h.id, s.id) AS id, h, s,
           CASE WHEN s.variants > 1 THEN 'REJECTED' WHEN h.id IS NULL THEN 'INSERT'
                WHEN s.id IS NULL THEN 'DELETE' WHEN {unchanged} THEN 'NOCHANGE'
                ELSE 'UPDATE' END AS action
    FROM (SELECT * FROM ({history}) WHERE flag QUALIFY sk_id = max(sk_id) OVER (PARTITION BY id)) h
    FULL JOIN (SELECT *, count(*) OVER (PARTITION BY id) AS variants
               FROM (SELECT DISTINCT {SOURCE_COLUMNS} FROM ({snapshot}) WHERE id IS NOT NULL)
               QUALIFY row_number() OVER (PARTITION BY id) = 1) s ON h.id = s.id
    """


def merge_sql(
    history: str,
    snapshot: str,
    load_time: str,
    unchanged: str = columns_equal_sql("h", "s"),
    closing: str = "'UPDATE', 'DELETE'",
) -> str:
    """Build a query for the history after a single SCD Type 2 merge."""
    return f"""
    WITH decided AS ({merge_actions_sql(history, snapshot, unchanged)})
    SELECT {SOURCE_COLUMNS}, sk_id, effective_date,
           if(closes, {load_time}, expiration_date) AS expiration_date, flag AND NOT closes AS flag
    FROM (SELECT *, flag AND id IN (SELECT id FROM decided WHERE action IN ({closing})) AS closes
          FROM ({history}))
    UNION ALL
    SELECT id, s.first_name, s.last_name, s.company, s.role,
           (SELECT coalesce(max(sk_id), 0) FROM ({history}))
               + row_number() OVER (ORDER BY action = 'UPDATE', id),
           {load_time}, {OPEN_END}, true
    FROM decided WHERE action IN ('INSERT', 'UPDATE')
    """


def merge_each_date_sql(
    history: str, dates: str = "SELECT * FROM employee_snapshots"
) -> str:
    """Build a query for the history after merging the snapshots for ``dates`` in date order.

    Each state has a sentinel row with a null id so that recursion continues on an empty history.
    """
    next_date = (
        "(SELECT snapshot_date FROM dates WHERE n = (SELECT max(n) + 1 FROM states))"
    )
    merged = merge_sql(
        f"SELECT {HISTORY_COLUMNS} FROM states WHERE id IS NOT NULL",
        f"SELECT * FROM employee_snapshots WHERE snapshot_date = {next_date}",
        f"{next_date}::VARCHAR || ' 00:00:00'",
    )
    sentinel = "SELECT NULL::BIGINT AS id"
    return f"""
    WITH RECURSIVE dates AS (
        SELECT DISTINCT snapshot_date, dense_rank() OVER (ORDER BY snapshot_date) AS n
        FROM ({dates})
    ), states AS (
        SELECT 0::BIGINT AS n, * FROM (({history}) UNION ALL BY NAME {sentinel})
        UNION ALL
        SELECT (SELECT max(n) + 1 FROM states), * FROM (({merged}) UNION ALL BY NAME {sentinel})
        WHERE {next_date} IS NOT NULL
    )
    SELECT {HISTORY_COLUMNS} FROM states WHERE id IS NOT NULL AND n = (SELECT count(*) FROM dates)
    """
