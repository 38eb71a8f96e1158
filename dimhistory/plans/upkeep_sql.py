"""DuckDB reference queries for the jobs in ``upkeep``."""

from dimhistory.plans.loads_sql import MONTHLY_LOADS
from dimhistory.plans.workforce_sql import (
    HISTORY,
    HISTORY_COLUMNS,
    OPEN_END,
    SOURCE_COLUMNS,
    TIMELINE,
    columns_equal_sql,
    strict_timestamp_sql,
)

_LEGACY_WITH_TIMESTAMPS = f"""
SELECT *, {strict_timestamp_sql("effective_date")} AS starts, {strict_timestamp_sql("expiration_date")} AS ends,
       starts IS NOT NULL AND ends IS NOT NULL AS timed
FROM legacy_history
"""

SNAPSHOT_REJECTS = f"""
SELECT snapshot_date, {SOURCE_COLUMNS}, count(*) AS copies,
       CASE WHEN id IS NULL THEN 'NULL_KEY'
            WHEN count(*) OVER (PARTITION BY snapshot_date, id) > 1 THEN 'CONFLICT'
            WHEN count(*) > 1 THEN 'REPEAT' END AS reason
FROM employee_snapshots GROUP BY snapshot_date, {SOURCE_COLUMNS} QUALIFY reason IS NOT NULL
"""

SNAPSHOT_PROFILE = " UNION ALL ".join(f"""
    SELECT snapshot_date, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_values, count(*) FILTER (v = '') AS empty_values,
           count(*) FILTER (v LIKE ' %' OR v LIKE '% ') AS padded_values,
           count(DISTINCT v) AS distinct_values, max(length(v)) AS max_length
    FROM (SELECT snapshot_date, {name}::VARCHAR AS v FROM employee_snapshots) GROUP BY snapshot_date
    """ for name in SOURCE_COLUMNS.split(", "))

AUDIT_HISTORY = f"""
WITH r AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM ({_LEGACY_WITH_TIMESTAMPS})), checked AS (
    SELECT id, sk_customer_id, effective_date, expiration_date, unnest([
        if(id IS NULL, 'NULL_ID', NULL),
        if(sk_customer_id IS NULL, 'NULL_SK', NULL),
        if(current_flag IS NULL, 'NULL_FLAG', NULL),
        if(EXISTS (FROM r o WHERE o.n <> a.n AND o.sk_customer_id = a.sk_customer_id),
           'SHARED_SK', NULL),
        if(current_flag AND EXISTS (FROM r o WHERE o.n <> a.n AND o.id = a.id AND o.current_flag),
           'SEVERAL_OPEN', NULL),
        if(NOT timed, 'BAD_TIME', NULL),
        if(starts >= ends, 'EMPTY_INTERVAL', NULL),
        if(timed AND current_flag <> (expiration_date = {OPEN_END}), 'FLAG_MISMATCH', NULL),
        if(timed AND EXISTS (FROM r o WHERE o.n <> a.n AND o.id = a.id AND o.timed
                             AND greatest(o.starts, a.starts) < least(o.ends, a.ends)),
           'OVERLAP', NULL)]) AS fault
    FROM r a
)
SELECT * FROM checked WHERE fault IS NOT NULL
"""

REPAIR_HISTORY = f"""
WITH kept AS (
    SELECT * FROM ({_LEGACY_WITH_TIMESTAMPS}) WHERE id IS NOT NULL AND starts < ends
    QUALIFY row_number() OVER (PARTITION BY id, effective_date ORDER BY sk_customer_id DESC,
        expiration_date DESC, company DESC, role DESC, first_name DESC, last_name DESC) = 1
), cut AS (
    SELECT *, least(expiration_date,
                    lead(effective_date) OVER (PARTITION BY id ORDER BY starts)) AS cut_at
    FROM kept
), runs AS (
    SELECT *, sum(if(prior.cut_at = effective_date AND {columns_equal_sql("v", "prior")}, 0, 1))
              OVER (PARTITION BY id ORDER BY starts) AS run
    FROM (SELECT *, lag(cut) OVER (PARTITION BY id ORDER BY starts) AS prior FROM cut) v
)
SELECT id, first(first_name ORDER BY starts) AS first_name,
       first(last_name ORDER BY starts) AS last_name, company, role,
       row_number() OVER (ORDER BY min(starts), id) AS sk_id, min(effective_date) AS effective_date,
       max(cut_at) AS expiration_date, max(cut_at) = {OPEN_END} AS flag
FROM runs GROUP BY id, run, company, role
"""

CONVERT_LEGACY_HISTORY = f"""
SELECT DISTINCT {SOURCE_COLUMNS}, sk_customer_id AS sk_id,
       nullif(starts, TIMESTAMP {OPEN_END}) AS valid_from,
       nullif(ends, TIMESTAMP {OPEN_END}) AS valid_to, current_flag AS flag
FROM ({_LEGACY_WITH_TIMESTAMPS}) WHERE timed AND id IS NOT NULL AND current_flag IS NOT NULL
"""

ROLLBACK_HISTORY = f"""
SELECT * REPLACE (
    if(expiration_date > '2023-06-01 00:00:00', {OPEN_END}, expiration_date) AS expiration_date,
    expiration_date > '2023-06-01 00:00:00' OR flag AS flag)
FROM ({HISTORY}) WHERE effective_date <= '2023-06-01 00:00:00'
"""

COMPACT_HISTORY = f"""
SELECT first(sk_id ORDER BY effective_date) AS sk_id, id, company,
       last(role ORDER BY effective_date) AS last_role, min(effective_date) AS effective_date,
       last(expiration_date ORDER BY effective_date) AS expiration_date,
       last(flag ORDER BY effective_date) AS flag, count(*) AS versions
FROM (SELECT *, sum(if(continues AND {columns_equal_sql("v", "prior", "company")}, 0, 1))
                OVER (PARTITION BY id ORDER BY effective_date) AS run FROM ({TIMELINE}) v)
GROUP BY id, run, company
"""

ARCHIVE_CLOSED_VERSIONS = f"""
SELECT {HISTORY_COLUMNS},
       if(NOT flag AND expiration_date < '2022-01-01 00:00:00' AND sk_id < max(sk_id) OVER (),
          expiration_date[:4], NULL) AS archive_year
FROM employee_history
"""

ERASE_DEPARTED_NAMES = f"""
SELECT * REPLACE (if(erased, NULL, first_name) AS first_name,
                  if(erased, NULL, last_name) AS last_name)
FROM (SELECT *, NOT bool_or(flag) OVER w AND max(expiration_date) OVER w < '2022-01-01 00:00:00'
                AND NOT EXISTS (FROM employees e WHERE e.id = h.id) AS erased
      FROM ({HISTORY}) h WINDOW w AS (PARTITION BY id))
"""

RETRACT_FAULTY_LOAD = f"""
WITH times AS (
    SELECT '2024-05-01 00:00:00' AS w,
           coalesce(min(snapshot_date)::VARCHAR || ' 00:00:00', {OPEN_END}) AS n
    FROM employee_snapshots WHERE snapshot_date > '2024-05-01'
), moved AS (
    SELECT * FROM (
        SELECT * REPLACE (if(effective_date = w, n, effective_date) AS effective_date,
                          if(expiration_date = w, n, expiration_date) AS expiration_date)
        FROM ({MONTHLY_LOADS}), times
    ) WHERE effective_date < expiration_date
), healed AS (
    SELECT a.sk_id, b.sk_id AS later, b.expiration_date AS later_end
    FROM moved a JOIN moved b USING (id)
    WHERE a.expiration_date = a.n AND b.effective_date = b.n AND {columns_equal_sql("a", "b")}
)
SELECT {SOURCE_COLUMNS}, sk_id, effective_date,
       coalesce(later_end, moved.expiration_date) AS expiration_date,
       coalesce(later_end, moved.expiration_date) = {OPEN_END} AS flag
FROM moved LEFT JOIN healed USING (sk_id) WHERE sk_id NOT IN (SELECT later FROM healed)
"""
