"""DuckDB SQL equivalents of the plans in ``stores``."""

from dimhistory.plans.extracts_sql import INGEST_HEADERLESS_CSV, VALIDATED_LINES
from dimhistory.plans.loads_sql import FIRST_RUN_FROM_CSV, INITIAL_LOAD
from dimhistory.plans.merges_sql import MERGE_SNAPSHOT
from dimhistory.plans.workforce_sql import HISTORY, LOAD_TIME, SOURCE_COLUMNS, merge_sql

_FIRST_RUN = "SELECT * FROM first_run"
_SNAPSHOT = "SELECT * FROM employees"

CSV_THEN_SNAPSHOT_LOADS = f"""
WITH first_run AS MATERIALIZED ({FIRST_RUN_FROM_CSV})
SELECT * FROM ({merge_sql(_FIRST_RUN, _SNAPSHOT, LOAD_TIME)})
"""

LOAD_JOB_STAGED = f"""
WITH first_run AS MATERIALIZED ({MERGE_SNAPSHOT})
SELECT * FROM ({merge_sql(_FIRST_RUN, _SNAPSHOT, "'2024-01-02 00:00:00'")})
"""

_HAS_BAD_LINES = f"EXISTS (FROM ({VALIDATED_LINES}) WHERE delivery = 'update' AND reason IS NOT NULL)"
_THIRD_RUN = merge_sql(
    "SELECT * FROM two_runs",
    INGEST_HEADERLESS_CSV,
    "'2024-01-15 00:00:00'",
    closing=f"'UPDATE', if({_HAS_BAD_LINES}, 'UPDATE', 'DELETE')",
)

LOAD_JOB_FROM_SETTINGS = f"""
WITH two_runs AS MATERIALIZED ({CSV_THEN_SNAPSHOT_LOADS}) SELECT * FROM ({_THIRD_RUN})
"""

QUERY_AS_SOURCE = """
SELECT id, count(*) AS versions, count(*) FILTER (flag) AS open_versions,
       min(sk_id) AS first_sk_id, max(sk_id) AS last_sk_id
FROM employee_history GROUP BY id
"""

LIST_TABLES = """
SELECT schema_name, table_name, row_count IS NOT NULL AS table_exists, row_count
FROM (VALUES ('live', 'source_scd', (SELECT count(*) FROM employees)),
             ('live', 'dest_scd', (SELECT count(*) FROM employee_history)),
             ('live', 'incremental', NULL),
             ('retired', 'source_scd', NULL),
             ('retired', 'dest_scd', NULL),
             ('retired', 'incremental', (SELECT count(*) FROM legacy_history))
) inventory(schema_name, table_name, row_count)
"""

DATABASE_INVENTORY = f"""
SELECT schema_name, table_name, table_exists AND table_name = 'source_scd' AS table_exists,
       if(table_name = 'source_scd', row_count, NULL) AS row_count
FROM ({LIST_TABLES})
"""

EMPLOYEES_THROUGH_JDBC = _SNAPSHOT

HISTORY_THROUGH_CONNECTOR = HISTORY

CLEAN_SOURCE_IN_PLACE = f"SELECT {SOURCE_COLUMNS} FROM ({INITIAL_LOAD})"
