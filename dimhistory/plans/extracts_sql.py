"""DuckDB SQL equivalents of the ``extracts`` plans."""

from dimhistory.plans.workforce_sql import SOURCE_COLUMNS

_HEADER = "'id,first_name,last_name,company,role'"
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_RECORD_PATTERN = ",".join([_FIELD_PATTERN] * 5)


def _unquote_sql(field: str) -> str:
    return f"""nullif(if({field} LIKE '"%', replace({field}[2:-2], '""', '"'), {field}), '')"""


def _extract_field_sql(position: int) -> str:
    return _unquote_sql(f"regexp_extract(line, '^{_RECORD_PATTERN}$', {position})")


def _parse_integer_sql(expr: str, padding: str = " ") -> str:
    is_integer = f"regexp_full_match({expr}, '{padding}*[+-]?[0-9]+{padding}*')"
    return f"if({is_integer}, try_cast({expr} AS BIGINT), NULL)"


VALIDATED_LINES = f"""
SELECT *, {_parse_integer_sql(_extract_field_sql(1))} AS id, {_extract_field_sql(2)} AS first_name, {_extract_field_sql(3)} AS last_name,
       {_extract_field_sql(4)} AS company, {_extract_field_sql(5)} AS role,
       CASE WHEN delivery = 'initial' AND NOT bool_or(line_no = 1 AND line = {_HEADER})
                 OVER (PARTITION BY delivery, file_name) THEN 'BAD_HEADER'
            WHEN delivery = 'initial' AND line_no = 1 THEN 'HEADER'
            WHEN NOT regexp_full_match(line, '{_RECORD_PATTERN}') THEN 'MALFORMED'
            WHEN id IS NULL THEN 'BAD_ID' END AS reason
FROM employee_csv_lines
"""

_VALID_ROWS = f"SELECT {SOURCE_COLUMNS} FROM ({VALIDATED_LINES}) WHERE reason IS NULL"

INGEST_CSV_SNAPSHOT = f"{_VALID_ROWS} AND delivery = 'initial'"

INGEST_HEADERLESS_CSV = f"{_VALID_ROWS} AND delivery = 'update'"

CSV_REJECTS = f"""
SELECT file_name, line_no, line, reason FROM ({VALIDATED_LINES}) WHERE reason <> 'HEADER'
"""

CSV_HEADER_CHECK = f"""
SELECT file_name,
       CASE WHEN names = wanted THEN 'OK' WHEN list_sort(names) = list_sort(wanted) THEN 'REORDERED'
            ELSE 'DRIFTED' END AS status,
       coalesce(array_to_string([n FOR n IN wanted IF n NOT IN names], ','), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN names IF n NOT IN wanted], ','), '') AS extra_columns,
       data_lines
FROM (SELECT file_name, string_split({_HEADER}, ',') AS wanted,
             coalesce(string_split(max(line) FILTER (line_no = 1), ','), []) AS names,
             count(*) FILTER (line_no <> 1) AS data_lines
      FROM employee_csv_lines WHERE delivery = 'initial' GROUP BY file_name)
"""

EXPORT_HISTORY_CSV = f"""
SELECT {SOURCE_COLUMNS}, sk_id AS sk_customer_id, effective_date, expiration_date,
       flag AS current_flag
FROM employee_history
"""

EMPLOYEES_THROUGH_CSV = "SELECT * REPLACE (id::VARCHAR AS id) FROM employees"

LINE_IDS = f"""
SELECT file_name, line_no,
       {_unquote_sql(f"regexp_extract(line, '^{_FIELD_PATTERN}(,{_FIELD_PATTERN})*$', 1)")} AS id_text,
       {_parse_integer_sql("id_text", padding="[[:space:]]")} AS id
FROM employee_csv_lines
"""
