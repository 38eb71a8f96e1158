"""DuckDB SQL equivalents of the plans in ``lookups``."""

from dimhistory.plans.loads_sql import INITIAL_LOAD
from dimhistory.plans.merges_sql import ACTIONS, MERGE_DELTA_UPSERT
from dimhistory.plans.workforce_sql import (
    ENTRIES_WITH_VERSION,
    HISTORY,
    LOAD_TIME,
    LATEST_OPEN_VERSIONS,
    OPEN_END,
    SOURCE_COLUMNS,
    columns_equal_sql,
    state_as_of_sql,
)

STATE_AS_OF = f"""
SELECT {SOURCE_COLUMNS}, sk_id, effective_date, expiration_date
FROM ({state_as_of_sql("2022-07-01 00:00:00")})
"""

DIFF_BETWEEN_TIMES = f"""
SELECT id, CASE WHEN a.sk_id IS NULL THEN 'INSERT' WHEN b.sk_id IS NULL THEN 'DELETE'
                ELSE 'UPDATE' END AS action,
       a.sk_id AS old_sk_id, a.company AS old_company, a.role AS old_role,
       b.sk_id AS new_sk_id, b.company AS new_company, b.role AS new_role
FROM ({state_as_of_sql("2022-07-01 00:00:00")}) a
FULL JOIN ({state_as_of_sql("2023-07-01 00:00:00")}) b USING (id)
WHERE action <> 'UPDATE' OR NOT {columns_equal_sql("a", "b")}
"""


def _previous_value_sql(column_name: str) -> str:
    return f"""(
    SELECT first(e.{column_name} ORDER BY e.effective_date DESC, e.sk_id DESC) FROM employee_history e
    WHERE e.id = c.id AND e.effective_date < c.effective_date
      AND e.{column_name} IS NOT NULL AND e.{column_name} IS DISTINCT FROM c.{column_name})"""


CURRENT_AND_PREVIOUS = f"""
SELECT {SOURCE_COLUMNS}, sk_id, effective_date,
       {_previous_value_sql("company")} AS previous_company, {_previous_value_sql("role")} AS previous_role,
       (SELECT count(*) FROM employee_history e WHERE e.id = c.id) AS versions
FROM ({LATEST_OPEN_VERSIONS}) c
"""

HISTORY_WITH_CURRENT_VALUES = f"""
SELECT h.*, o.company AS current_company, o.role AS "current_role"
FROM ({HISTORY}) h LEFT JOIN ({LATEST_OPEN_VERSIONS}) o USING (id)
"""

EMPLOYEE_COMPANY_TIMELINE = """
SELECT sk_id, company_sk, id, e.company, role, parent_company, sector,
       greatest(e.effective_date, c.effective_date) AS valid_from,
       least(e.expiration_date, c.expiration_date) AS valid_to
FROM employee_history e LEFT JOIN company_history c ON c.company = e.company
 AND greatest(e.effective_date, c.effective_date) < least(e.expiration_date, c.expiration_date)
"""

COMPANY_COVERAGE_GAPS = """
WITH known AS (SELECT * FROM company_history WHERE effective_date < expiration_date), starts AS (
    SELECT sk_id, effective_date AS gap_from FROM employee_history WHERE company IS NOT NULL
    UNION SELECT sk_id, k.expiration_date FROM employee_history JOIN known k USING (company)
)
SELECT sk_id, id, company, gap_from,
       least(expiration_date,
             (SELECT min(k.effective_date) FROM known k
              WHERE k.company = e.company AND k.effective_date > gap_from)) AS gap_to
FROM employee_history e JOIN starts USING (sk_id)
WHERE effective_date <= gap_from AND gap_from < expiration_date AND NOT EXISTS (
    FROM known k
    WHERE k.company = e.company AND k.effective_date <= gap_from AND gap_from < k.expiration_date)
"""

TIMESHEET_VERSION_LOOKUP = f"""
SELECT *, CASE WHEN employee_id IS NULL OR worked_at IS NULL THEN 'INCOMPLETE'
               WHEN employee_id NOT IN (SELECT id FROM employee_history) THEN 'UNKNOWN_ID'
               WHEN sk_id IS NULL THEN 'NO_VERSION' ELSE 'MATCHED' END AS status
FROM ({ENTRIES_WITH_VERSION})
"""

MINUTES_AS_WAS_AS_IS = f"""
WITH entries AS (
    SELECT date_trunc('month', worked_at)::DATE AS work_month, minutes_worked,
           e.company AS company_then, o.company AS company_now
    FROM ({ENTRIES_WITH_VERSION}) e LEFT JOIN ({LATEST_OPEN_VERSIONS}) o ON o.id = e.employee_id
    WHERE worked_at IS NOT NULL AND minutes_worked IS NOT NULL
)
SELECT work_month, company, sum(as_was)::BIGINT AS minutes_as_was,
       sum(as_is)::BIGINT AS minutes_as_is
FROM (SELECT work_month, company_then, minutes_worked, 0 FROM entries
      UNION ALL SELECT work_month, company_now, 0, minutes_worked FROM entries
) views(work_month, company, as_was, as_is)
GROUP BY work_month, company
"""

INFER_MISSING_MEMBERS = f"""
SELECT employee_id AS id,
       (SELECT coalesce(max(sk_id), 0) FROM employee_history)
           + row_number() OVER (ORDER BY employee_id) AS sk_id,
       coalesce(strftime(min(worked_at), '%Y-%m-%d %H:%M:%S'), {LOAD_TIME}) AS effective_date,
       {OPEN_END} AS expiration_date, true AS flag, count(DISTINCT entry_id) AS entries
FROM timesheets WHERE employee_id IS NOT NULL
 AND employee_id NOT IN (SELECT id FROM employee_history) GROUP BY employee_id
"""

COMPLETE_INFERRED_MEMBERS = f"""
{HISTORY} WHERE flag
UNION ALL BY NAME
SELECT v.* EXCLUDE (entries), s.first_name, s.last_name, s.company, s.role
FROM ({INFER_MISSING_MEMBERS}) v LEFT JOIN ({INITIAL_LOAD}) s ON s.id = v.id
"""

REKEY_TIMESHEETS_AFTER_MERGE = f"""
SELECT DISTINCT entry_id, employee_id, a.action, a.h.sk_id AS old_sk_id, opened.sk_id AS new_sk_id
FROM timesheets JOIN ({ACTIONS}) a ON a.id = employee_id
LEFT JOIN (SELECT id, sk_id FROM ({MERGE_DELTA_UPSERT}) WHERE flag) opened ON opened.id = a.id
WHERE worked_at >= TIMESTAMP {LOAD_TIME} AND a.action IN ('INSERT', 'UPDATE', 'DELETE')
"""
