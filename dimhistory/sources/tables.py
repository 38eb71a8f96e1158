"""Table interfaces for jobs, and safe replacement for tables whose overwrite is not atomic."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from dimhistory.sources.folder import FolderTable

_MAX_COPY_ATTEMPTS = 3


class Table(Protocol):
    """A table in any store."""

    def exists(self) -> bool:
        """Return whether the table exists. Raise if the store is unreachable."""

    def read(self) -> DataFrame: ...

    def overwrite(self, rows: DataFrame) -> None: ...


class ReplaceableTable(Protocol):
    """A table that can be overwritten with rows derived from itself: stage, then publish."""

    @property
    def journal(self) -> FolderTable:
        """The folder table that records staged commits and published commit metadata."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def stage(self, rows: DataFrame, **notes: Any) -> None:
        """Materialize the replacement; ``read`` still returns the old rows."""

    def publish(self) -> None:
        """Publish the staged replacement, if any, regardless of which run staged it."""


@dataclass(frozen=True)
class ConnectorTable:
    """A table accessed through any Spark data source, identified by that source's options."""

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(repr=False)
    write_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return self.spark.read.format(self.format).options(**self.options).load()

    def overwrite(self, rows: DataFrame) -> None:
        writer = rows.write.format(self.format).options(
            **{**self.options, **self.write_options}
        )
        writer.mode("overwrite").save()


@dataclass(frozen=True)
class StagedTable:
    """A table that is overwritten through a staging folder.

    Databases and warehouses truncate a table before loading it, so the new rows are fully staged
    first, which completes every read of the target. The staged data is deleted only once the
    target has all the rows, so the next run can retry an interrupted copy.
    """

    target: Table
    staging: FolderTable

    @property
    def journal(self) -> FolderTable:
        return self.staging

    def exists(self) -> bool:
        return self.target.exists()

    def read(self) -> DataFrame:
        return self.target.read()

    def stage(self, rows: DataFrame, **notes: Any) -> None:
        self.staging.stage(rows, **notes)

    def publish(self) -> None:
        draft = self.staging.draft
        if draft is None:
            return
        rows = self.staging.read(commit=draft)
        # A draft with no parts means the copy is complete and the staged rows are no longer needed.
        if draft.parts:
            self._copy(rows)
            self.staging.stage_parts(rows.schema, {}, **draft.notes)
        self.staging.publish()
        self.staging.remove_own_superseded()

    def _copy(self, rows: DataFrame) -> None:
        expected_count = rows.count()
        # If an executor is lost just after a task commits, the retried task inserts duplicate rows.
        for _ in range(_MAX_COPY_ATTEMPTS):
            self.target.overwrite(rows)
            if self.target.read().count() == expected_count:
                return
        raise OSError(
            f"the target does not hold the {expected_count} rows that were copied to it"
        )


@dataclass(frozen=True)
class MirroredTable:
    """A table that is read from a mirror in any store, so that loads never scan the target.

    The mirror is refreshed from the target after each overwrite. Wrap this in a ``StagedTable``
    so that the next run recovers from a failure while writing either table.
    """

    target: Table
    copy: Table

    def exists(self) -> bool:
        return self.copy.exists() or self.target.exists()

    def read(self) -> DataFrame:
        """Read the mirror, falling back to the target until an overwrite has created it."""
        return (self.copy if self.copy.exists() else self.target).read()

    def overwrite(self, rows: DataFrame) -> None:
        self.target.overwrite(rows)
        self.copy.overwrite(self.target.read())
