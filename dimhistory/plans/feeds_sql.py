"""DuckDB SQL equivalents of the ``feeds`` plans."""

from dimhistory.plans.workforce_sql import (
    LAST_CHANGE_PER_SECOND,
    LATEST_OPEN_VERSIONS,
    OPEN_END,
    SOURCE_COLUMNS,
    TIMELINE,
    VALID_CHANGES,
    columns_equal_sql,
)


def effective_changes_sql(events: str) -> str:
    """Return SQL that drops no-op events and adds ``next_t``, the time of the id's next change."""
    return f"""
    SELECT *, lead(t) OVER (PARTITION BY id ORDER BY t) AS next_t
    FROM (SELECT *, lag(e) OVER (PARTITION BY id ORDER BY t) AS prior FROM ({events}) e) c
    WHERE CASE WHEN coalesce(prior.op, 'DELETE') = 'DELETE' THEN op <> 'DELETE'
               ELSE op = 'DELETE' OR NOT {columns_equal_sql("c", "prior")} END
    """


_STORED_AND_NEW_EVENTS = f"""
SELECT {SOURCE_COLUMNS}, 'STORED' AS op, '' AS t FROM ({LATEST_OPEN_VERSIONS})
UNION ALL
SELECT {SOURCE_COLUMNS}, op, t FROM ({LAST_CHANGE_PER_SECOND}) c
WHERE NOT EXISTS (
    SELECT 1 FROM employee_history h WHERE h.id = c.id
    AND (nullif(effective_date, {OPEN_END}) >= t OR nullif(expiration_date, {OPEN_END}) >= t))
"""

APPLY_CHANGE_FEED = f"""
WITH steps AS ({effective_changes_sql(_STORED_AND_NEW_EVENTS)})
SELECT {SOURCE_COLUMNS}, sk_id, effective_date,
       if(flag, coalesce(next_t, expiration_date), expiration_date) AS expiration_date,
       flag AND next_t IS NULL AS flag
FROM employee_history LEFT JOIN (SELECT id, next_t FROM steps WHERE op = 'STORED') USING (id)
UNION ALL
SELECT {SOURCE_COLUMNS},
       (SELECT coalesce(max(sk_id), 0) FROM employee_history) + row_number() OVER (ORDER BY t, id),
       t, coalesce(next_t, {OPEN_END}), next_t IS NULL
FROM steps WHERE op IN ('INSERT', 'UPDATE')
"""

BITEMPORAL_HISTORY = f"""
WITH usable AS ({VALID_CHANGES}), news AS (
    SELECT c.change_id, greatest(c.received_at, n.received_at) AS known, n.changed_at AS ends
    FROM usable c JOIN usable n
      ON n.id = c.id AND (n.changed_at, n.change_id) > (c.changed_at, c.change_id)
    UNION ALL SELECT change_id, received_at, NULL FROM usable
), periods AS (
    SELECT change_id, valid_to, min(known) AS known_from
    FROM (SELECT *, min(ends) OVER (PARTITION BY change_id ORDER BY known) AS valid_to FROM news)
    GROUP BY change_id, valid_to
)
SELECT change_id, id, company, role, changed_at AS valid_from, valid_to, known_from,
       lead(known_from) OVER (PARTITION BY change_id ORDER BY known_from) AS known_to
FROM usable JOIN periods USING (change_id) WHERE op <> 'DELETE'
"""

FEED_SNAPSHOT_MISMATCHES = f"""
WITH last_changes AS (
    SELECT * FROM (SELECT DISTINCT snapshot_date FROM employee_snapshots)
    JOIN ({VALID_CHANGES}) ON changed_at < snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT c.snapshot_date, c.id, change_id,
       CASE WHEN op = 'DELETE' THEN if(count(s.id) > 0, 'NOT_DELETED', NULL)
            WHEN count(s.id) = 0 THEN 'MISSING'
            WHEN NOT bool_or({columns_equal_sql("c", "s")}) THEN 'DIFFERENT' END AS problem
FROM last_changes c
LEFT JOIN employee_snapshots s ON s.snapshot_date = c.snapshot_date AND s.id = c.id
GROUP BY c.snapshot_date, c.id, change_id, op HAVING problem IS NOT NULL
"""

HISTORY_TO_CHANGE_FEED = f"""
SELECT sk_id, if(continues, 'UPDATE', 'INSERT') AS action, id, effective_date AS event_time,
       if(continues, prior.company, NULL) AS old_company,
       if(continues, prior.role, NULL) AS old_role, company AS new_company, role AS new_role
FROM ({TIMELINE})
UNION ALL
SELECT sk_id, 'DELETE', id, expiration_date, company, role, NULL, NULL
FROM ({TIMELINE}) WHERE NOT flag AND NOT continued
"""

COLUMN_CHANGE_LOG = " UNION ALL ".join(f"""
    SELECT sk_id, '{name}' AS column_name, id, effective_date,
           prior.{name} AS old_value, {name} AS new_value
    FROM ({TIMELINE}) WHERE continues AND prior.{name} IS DISTINCT FROM {name}
    """ for name in ("first_name", "last_name", "company", "role"))
