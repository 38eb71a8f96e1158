"""Validity timestamp helpers. Results for naive input do not depend on the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimhistory.functions.columns import quoted

TimeLike = str | date | datetime

# Sentinel end timestamp for open versions.
OPEN_END = "9999-12-31 23:59:59"

# The only accepted format for validity timestamps: yyyy-MM-dd HH:mm:ss.
_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def moment_text(moment: TimeLike | None = None) -> str:
    """Format a timestamp in UTC to the second. A date means midnight, and ``None`` means now."""
    if moment is None:
        moment = datetime.now(UTC)
    elif isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    elif not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    if moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return moment.isoformat(sep=" ", timespec="seconds")


def month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month, from the month of ``start`` through that of ``end``."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def format_time(value: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds.

    Avoids ``date_format``, which uses the session time zone and shifts times in a DST gap.
    """
    return F.substring_index(value.cast("timestamp_ntz").cast("string"), ".", 1)


def parse_time(value: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, returning null for anything else."""
    text = value.cast("string")
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))


def count_times_before(
    name: str, timestamps: Sequence[TimeLike], inclusive: bool = False
) -> Column:
    """Count the ascending ``timestamps`` before the named column's value, using binary search."""
    literals = [moment_text(ts) for ts in timestamps]
    comparison_op = "<=" if inclusive else "<"

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"'{literals[mid]}' {comparison_op} {quoted(name)}"
        return f"if({condition}, {build_search_expr(mid + 1, high)}, {build_search_expr(low, mid)})"

    return F.expr(build_search_expr(0, len(literals)))
