"""Strict parsing of a single CSV record.

Spark's CSV reader silently repairs unescaped and unclosed quotes and skips blank lines. A load
that must account for every line needs to reject them instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

# An RFC 4180 field: either quoted with inner quotes doubled, or without quotes and commas.
# Possessive quantifiers let fields of any length match without backtracking.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields become null, whether quoted or not."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if invalid. ``12.0`` is not a valid integer."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)
