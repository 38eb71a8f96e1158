"""DuckDB SQL equivalents of the plans in ``reports``."""

from dimhistory.plans.workforce_sql import (
    TIMELINE,
    state_as_of_sql,
    strict_timestamp_sql,
)

MONTHLY_HEADCOUNT = """
SELECT t::DATE AS month_start, company, count(*) AS headcount, count(DISTINCT role) AS roles
FROM (SELECT * FROM generate_series(DATE '2020-02-01', DATE '2023-12-01', INTERVAL 1 MONTH) m(t)
      JOIN employee_history ON effective_date <= t::VARCHAR AND t::VARCHAR < expiration_date
      QUALIFY sk_id = max(sk_id) OVER (PARTITION BY t, id))
GROUP BY t, company
"""

JOINERS_MOVERS_LEAVERS = f"""
WITH v AS (
    SELECT *, continues AND prior.company IS DISTINCT FROM company AS moved FROM ({TIMELINE})
)
SELECT t[:7] AS year_month, company, count(*) FILTER (kind = 'joined') AS joined,
       count(*) FILTER (kind = 'in') AS moved_in, count(*) FILTER (kind = 'out') AS moved_out,
       count(*) FILTER (kind = 'role') AS role_changed, count(*) FILTER (kind = 'left') AS departed
FROM (SELECT 'joined', effective_date, company FROM v WHERE NOT continues
      UNION ALL SELECT 'in', effective_date, company FROM v WHERE moved
      UNION ALL SELECT 'out', effective_date, prior.company FROM v WHERE moved
      UNION ALL SELECT 'role', effective_date, company FROM v
                WHERE continues AND NOT moved AND prior.role IS DISTINCT FROM role
      UNION ALL SELECT 'left', expiration_date, company FROM v WHERE NOT flag AND NOT continued
) movements(kind, t, company)
GROUP BY year_month, company
"""

COMPANY_MOVES = f"""
SELECT prior.company AS from_company, company AS to_company, count(*) AS moves,
       count(DISTINCT id) AS movers,
       count(*) / sum(count(*)) OVER (PARTITION BY prior.company) AS move_share
FROM ({TIMELINE}) WHERE continues AND prior.company <> company GROUP BY prior.company, company
"""

_SPELLS = f"""
SELECT id, spell_no, min(effective_date) AS started,
       last(expiration_date ORDER BY effective_date) AS ended,
       last(flag ORDER BY effective_date) AS is_open, count(*) AS versions,
       first(role ORDER BY effective_date) AS role
FROM (SELECT *, count(*) FILTER (NOT continues)
                OVER (PARTITION BY id ORDER BY effective_date) AS spell_no FROM ({TIMELINE}))
GROUP BY id, spell_no
"""

EMPLOYMENT_SPELLS = f"""
SELECT * EXCLUDE (role),
       date_diff('second', lag({strict_timestamp_sql("ended")}) OVER (PARTITION BY id ORDER BY spell_no),
                 {strict_timestamp_sql("started")}) AS gap_seconds
FROM ({_SPELLS})
"""

TENURE_SURVIVAL = f"""
WITH lengths AS (
    SELECT role, is_open, if(is_open, DATE '2023-12-01', ({strict_timestamp_sql("ended")})::DATE)
                          - ({strict_timestamp_sql("started")})::DATE AS tenure_days
    FROM ({_SPELLS}) WHERE tenure_days >= 0
), steps AS (
    SELECT role, tenure_days,
           (SELECT count(*) FROM lengths o WHERE o.role IS NOT DISTINCT FROM l.role
            AND o.tenure_days >= l.tenure_days) AS at_risk, count(*) AS departures
    FROM lengths l WHERE NOT is_open GROUP BY role, tenure_days
)
SELECT *, product(1 - departures / at_risk)
          OVER (PARTITION BY role ORDER BY tenure_days) AS survival
FROM steps
"""

ROLE_MIX_FORECAST = f"""
WITH RECURSIVE a AS (SELECT id, role FROM ({state_as_of_sql("2022-11-01 00:00:00")}) WHERE role NOTNULL),
b AS (SELECT id, role FROM ({state_as_of_sql("2023-11-01 00:00:00")}) WHERE role NOTNULL),
flows AS (
    SELECT a.role AS origin, b.role, count(*) AS n,
           (SELECT count(*) FROM a o WHERE o.role = a.role) AS held
    FROM b LEFT JOIN a USING (id) GROUP BY a.role, b.role
), years(years_ahead, role, headcount) AS (
    SELECT 0, role, count(*)::DOUBLE FROM b GROUP BY role
    UNION ALL
    SELECT (SELECT max(years_ahead) + 1 FROM years), f.role,
           sum(if(origin IS NULL, n, coalesce(headcount, 0) * n / held))
    FROM flows f LEFT JOIN years y ON y.role = f.origin
    WHERE (SELECT max(years_ahead) FROM years) < 10 GROUP BY f.role
)
SELECT * FROM years WHERE years_ahead > 0
"""

DURABLE_IDS = """
WITH RECURSIVE links(a, b) AS (
    SELECT old_id, new_id FROM id_merges UNION SELECT new_id, old_id FROM id_merges
), connected(id, other) AS (
    SELECT id, id FROM (SELECT id FROM employee_history UNION SELECT a FROM links) WHERE id NOTNULL
    UNION SELECT id, b FROM connected JOIN links ON a = other WHERE b NOTNULL
)
SELECT c.id, min(other) AS durable_id, count(DISTINCT other) AS person_ids,
       min(effective_date) AS first_seen
FROM connected c LEFT JOIN employee_history h ON h.id = other GROUP BY c.id
"""

COMPANY_GROUP_HEADCOUNT = f"""
WITH RECURSIVE staff AS ({state_as_of_sql("2023-07-01 00:00:00")}), firms AS (
    SELECT company, parent_company,
           (SELECT count(*) FROM staff WHERE staff.company = f.company) AS own_headcount
    FROM ({state_as_of_sql("2023-07-01 00:00:00", "company_history", "company", "company_sk")}) f
), links AS (SELECT * FROM firms WHERE parent_company IN (SELECT company FROM firms)),
walks(company, reached) AS (
    SELECT company, company FROM firms
    UNION SELECT w.company, parent_company FROM walks w JOIN links l ON l.company = w.reached
), tops AS (
    SELECT company, max(reached) FILTER (reached NOT IN (SELECT company FROM links)) AS top_company,
           count(*) - 1 AS steps
    FROM walks GROUP BY company
)
SELECT company, top_company, if(top_company IS NULL, NULL, steps) AS depth, own_headcount,
       (SELECT sum(o.own_headcount)::BIGINT FROM walks JOIN firms o USING (company)
        WHERE reached = f.company) AS group_headcount
FROM firms f JOIN tops USING (company)
"""

COMPANY_OWNERSHIP_BRIDGE = """
WITH RECURSIVE slots AS (
    SELECT company, t AS since, lead(t) OVER (PARTITION BY company ORDER BY t) AS until
    FROM (SELECT DISTINCT company, unnest([effective_date, expiration_date]) t FROM company_history)
), spans AS (
    SELECT company, parent_company, since, until FROM slots JOIN company_history USING (company)
    WHERE effective_date <= since AND since < expiration_date
    QUALIFY company_sk = max(company_sk) OVER (PARTITION BY company, since)
), walks AS (
    SELECT company, [company] AS path, parent_company, since, until FROM spans
    UNION ALL
    SELECT w.company, list_append(w.path, s.company), s.parent_company,
           greatest(w.since, s.since), least(w.until, s.until)
    FROM walks w JOIN spans s ON s.company = w.parent_company
    WHERE w.since < s.until AND s.since < w.until AND NOT list_contains(w.path, s.company)
), links AS (
    SELECT *, since IS DISTINCT FROM lag(until) OVER pair AS begins
    FROM (SELECT company, path[-1] AS ancestor, len(path) - 1 AS depth, since, until FROM walks)
    WINDOW pair AS (PARTITION BY company, ancestor, depth ORDER BY since)
)
SELECT company, ancestor, depth, min(since) AS valid_from, max(until) AS valid_to
FROM (SELECT *, count_if(begins) OVER (PARTITION BY company, ancestor, depth ORDER BY since) AS run
      FROM links)
GROUP BY company, ancestor, depth, run
"""
