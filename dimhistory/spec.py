"""Specs that define the column roles of dimensions, change feeds and fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.errors import SchemaMismatch
from dimhistory.functions.times import OPEN_END, TimeLike, moment_text, format_time

# Internal columns use this prefix to avoid name collisions with source columns.
RESERVED_PREFIX = "__"


@dataclass(frozen=True)
class DimensionSpec:
    """Configuration for maintaining a table as an SCD Type 2 history.

    Attributes:
        keys: The business key, which identifies a member across its versions.
        tracked: Type 2 columns: a change opens a new version. If empty, only inserts and deletes
            are tracked.
        overwritten: Type 1 columns: the latest value overwrites the value in every version.
        surrogate_key, valid_from, valid_to, current_flag: Names of the SCD metadata columns.
            A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
        validity: ``"text"`` stores times as ``yyyy-MM-dd HH:mm:ss``; ``"timestamp"`` stores
            them as ``timestamp_ntz``. Both are UTC, with second precision.
        comparison: ``"exact"`` compares the tracked columns individually. ``"fingerprint"``
            compares the MD5 of their concatenation, for compatibility with loads that use this
            approach; it misses changes where text shifts between columns.
    """

    keys: Sequence[str]
    tracked: Sequence[str] = ()
    overwritten: Sequence[str] = ()
    surrogate_key: str = "sk_id"
    valid_from: str = "effective_date"
    valid_to: str = "expiration_date"
    current_flag: str = "flag"
    validity: Literal["text", "timestamp"] = "text"
    comparison: Literal["exact", "fingerprint"] = "exact"

    def __post_init__(self) -> None:
        for field_name in ("keys", "tracked", "overwritten"):
            names = getattr(self, field_name)
            object.__setattr__(
                self, field_name, (names,) if isinstance(names, str) else tuple(names)
            )
        if not self.keys:
            raise ValueError("a dimension needs at least one key column")
        names = [name.lower() for name in (*self._declared, *self.metadata)]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(f"columns given more than one role: {duplicates}")
        if self.validity not in ("text", "timestamp"):
            raise ValueError(f"unknown validity type: {self.validity!r}")
        if self.comparison not in ("exact", "fingerprint"):
            raise ValueError(f"unknown comparison: {self.comparison!r}")

    @property
    def _declared(self) -> tuple[str, ...]:
        return (*self.keys, *self.tracked, *self.overwritten)

    @property
    def metadata(self) -> tuple[str, str, str, str]:
        """The four SCD metadata columns that a history adds to its source columns."""
        return self.surrogate_key, self.valid_from, self.valid_to, self.current_flag

    def source_columns(self, history_df: DataFrame) -> list[str]:
        """Return the columns of ``history_df`` that came from the source."""
        return [name for name in history_df.columns if name not in self.metadata]

    def attributes(self, history_df: DataFrame) -> list[str]:
        """Return the source columns of ``history_df``, excluding the business key."""
        return [
            name for name in self.source_columns(history_df) if name not in self.keys
        ]

    def check_source(self, columns: Sequence[str]) -> None:
        """Raise ``SchemaMismatch`` if the source lacks required columns or uses reserved names."""
        if missing := [name for name in self._declared if name not in columns]:
            raise SchemaMismatch(f"the source lacks the columns {missing}")
        reserved = {name.lower() for name in self.metadata}
        conflicts = [
            c for c in columns if c.lower() in reserved or c.startswith(RESERVED_PREFIX)
        ]
        if conflicts:
            raise SchemaMismatch(
                f"source columns clash with the history's own: {conflicts}"
            )

    def at(self, timestamp: TimeLike) -> Column:
        """Return ``timestamp`` as a literal of the validity column type."""
        text = F.lit(moment_text(timestamp))
        return text if self.validity == "text" else text.cast("timestamp_ntz")

    def time_of(self, time_col: Column) -> Column:
        """Convert a date or timestamp column to the validity column type, truncated to seconds."""
        text = format_time(time_col)
        return text if self.validity == "text" else text.cast("timestamp_ntz")

    @property
    def open_end(self) -> Column:
        """The ``valid_to`` sentinel for a version that is still open."""
        return self.at(OPEN_END)


@dataclass(frozen=True)
class FeedSpec:
    """Names of the CDC metadata columns that a change feed adds to its source columns.

    ``operation`` holds ``INSERT``, ``UPDATE`` or ``DELETE``. Rows that share a ``change_id``
    are treated as duplicates caused by at-least-once delivery.
    """

    change_id: str = "change_id"
    operation: str = "op"
    changed_at: str = "changed_at"
    received_at: str = "received_at"

    def source_columns(self, changes: DataFrame) -> list[str]:
        """Return the columns of ``changes``, excluding the CDC metadata columns."""
        metadata_cols = (
            self.change_id,
            self.operation,
            self.changed_at,
            self.received_at,
        )
        return [name for name in changes.columns if name not in metadata_cols]


@dataclass(frozen=True)
class FactSpec:
    """Configuration for joining a fact table to a dimension.

    Attributes:
        fact_id: The non-null fact identifier; rows that share it are duplicates.
        keys: The columns that hold the dimension's business key, in the same order.
        time: The event timestamp used for the point-in-time lookup of the dimension version.
    """

    fact_id: str
    keys: Sequence[str]
    time: str
