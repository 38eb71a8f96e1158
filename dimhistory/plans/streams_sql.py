"""DuckDB reference queries for the final results of the jobs in ``streams``."""

from dimhistory.plans.extracts_sql import VALIDATED_LINES
from dimhistory.plans.feeds_sql import effective_changes_sql
from dimhistory.plans.workforce_sql import (
    ENTRIES_WITH_VERSION,
    LAST_CHANGE_PER_SECOND,
    OPEN_END,
    SOURCE_COLUMNS,
    VALID_CHANGES,
)

STREAM_CSV_INGEST = f"""
SELECT delivery, file_name, count(*) FILTER (reason IS NULL) AS loaded_lines,
       count(*) FILTER (reason <> 'HEADER') AS rejected_lines,
       min(id) FILTER (reason IS NULL) AS min_id, max(id) FILTER (reason IS NULL) AS max_id
FROM ({VALIDATED_LINES}) GROUP BY delivery, file_name
"""

STREAM_CHANGE_HISTORY = f"""
SELECT {SOURCE_COLUMNS}, change_id, t AS effective_date,
       coalesce(next_t, {OPEN_END}) AS expiration_date, next_t IS NULL AS flag
FROM ({effective_changes_sql(LAST_CHANGE_PER_SECOND)}) WHERE op <> 'DELETE'
"""

STREAM_CURRENT_STATE = f"""
SELECT {SOURCE_COLUMNS}, change_id, changed_at FROM ({VALID_CHANGES})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
    AND op <> 'DELETE'
"""

STREAM_FEED_MONITOR = f"""
SELECT c.received_at::DATE AS received_date, count(*) FILTER (op = 'INSERT') AS inserts,
       count(*) FILTER (op = 'UPDATE') AS updates, count(*) FILTER (op = 'DELETE') AS deletes,
       count(*) FILTER (op IS NULL) AS unusable,
       count(*) FILTER (u.received_at > changed_at + INTERVAL 1 HOUR) AS late,
       max(epoch_us(u.received_at) - epoch_us(changed_at)) AS max_delay_us
FROM (SELECT DISTINCT change_id, received_at FROM employee_changes) c
LEFT JOIN ({VALID_CHANGES}) u USING (change_id) GROUP BY received_date
"""

STREAM_CHANGE_BURSTS = f"""
SELECT id, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS changes
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY id ORDER BY changed_at) AS burst
      FROM (SELECT *, changed_at - INTERVAL 10 MINUTE
                      > lag(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS paused
            FROM ({VALID_CHANGES})))
GROUP BY id, burst HAVING count(*) >= 3
"""

STREAM_TIMESHEET_MINUTES = f"""
SELECT worked_at::DATE AS work_date, company, count(*) AS entries,
       count(*) - count(sk_id) AS unmatched,
       sum(coalesce(minutes_worked, 0))::BIGINT AS total_minutes
FROM ({ENTRIES_WITH_VERSION}) WHERE worked_at IS NOT NULL GROUP BY work_date, company
"""
