"""A Parquet table in a folder that can be overwritten atomically while it is being read.

Spark's built-in overwrite deletes the old files first, which destroys a table that the same plan
reads and exposes partial results to readers. Here each write goes to a new subfolder of ``data``,
and a numbered commit file in ``commits`` lists the subfolders that make up the table. Renaming
that file into place is the only step visible to readers. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from dimhistory.files import Folder

# A draft with this key in its notes is valid only once the referenced marker file exists.
AWAITED_TRANSACTION_KEY = "awaits"

_PART_COL = "__part"

# Subfolders written by this run, keyed by table path. Only these are eligible for deletion.
_written_paths_by_table: defaultdict[str, set[str]] = defaultdict(set)


@dataclass(frozen=True)
class Commit:
    """A table snapshot: the subfolder of each named part, plus writer metadata in ``notes``."""

    number: int = 0
    schema: dict[str, Any] | None = None
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class TransactionMarker:
    """A marker file whose creation atomically makes the drafts of several tables publishable."""

    spark: SparkSession
    path: str

    def make(self) -> None:
        folder, name = posixpath.split(self.path)
        Folder(self.spark, folder).write_text(name, "")

    def is_made(self) -> bool:
        folder, name = posixpath.split(self.path)
        return Folder(self.spark, folder).exists(name)


class FolderTable:
    """A table of named parts, which are added and replaced atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._commit = Commit()

    @property
    def path(self) -> str:
        return self._folder.absolute

    @property
    def journal(self) -> FolderTable:
        """The table that holds the commit log (drafts and notes), which is this table itself."""
        return self

    @property
    def commit(self) -> Commit:
        """The latest published commit, or an empty commit numbered 0 if there is none."""
        # Commit numbers are contiguous, so an exponential search avoids listing them all.
        number, stride = self._commit.number, 1
        while stride:
            if self._folder.exists(_record(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number != self._commit.number:
            self._commit = Commit(**json.loads(self._folder.read_text(_record(number))))
        return self._commit

    @property
    def draft(self) -> Commit | None:
        """The commit that is fully staged but not yet published, if any."""
        draft_path = _record(self.commit.number + 1, "draft")
        if not self._folder.exists(draft_path):
            return None
        try:
            draft = Commit(**json.loads(self._folder.read_text(draft_path)))
        except json.JSONDecodeError:
            return None
        marker_path = draft.notes.get(AWAITED_TRANSACTION_KEY)
        return (
            draft
            if marker_path is None
            or TransactionMarker(self.spark, marker_path).is_made()
            else None
        )

    def new_decision(self) -> TransactionMarker:
        """Return a new transaction marker under this path that any table's draft can wait on."""
        return TransactionMarker(
            self.spark, f"{self.path}/decisions/{uuid.uuid4().hex}"
        )

    def exists(self) -> bool:
        return self.commit.number > 0

    def read(
        self, parts: Iterable[str] | None = None, commit: Commit | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given parts. Later writes do not affect it."""
        commit = commit or self.commit
        if commit.schema is None:
            raise FileNotFoundError(
                f"no table has been published in {self._folder.path}"
            )
        selected = commit.parts if parts is None else set(parts)
        paths = [
            self._folder / folder
            for name, folder in commit.parts.items()
            if name in selected
        ]
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths
        )

    def overwrite(self, rows: DataFrame, **notes: Any) -> None:
        """Replace the table. ``rows`` may be derived from the table itself."""
        self.stage(rows, **notes)
        self.publish()

    def put(self, part_name: str, rows: DataFrame, **notes: Any) -> None:
        """Add or replace the named part. Repeating the call does not duplicate rows."""
        folder = self.write(rows)
        self.stage_parts(rows.schema, {**self.commit.parts, part_name: folder}, **notes)
        self.publish()

    def stage(self, rows: DataFrame, **notes: Any) -> None:
        """Stage a replacement for the table, invisible to readers until ``publish``."""
        self.stage_parts(rows.schema, {"all": self.write(rows)}, **notes)

    def stage_parts(
        self, schema: StructType, parts: Mapping[str, str], **notes: Any
    ) -> None:
        """Stage the next commit from written subfolders, merging ``notes`` into existing ones."""
        latest = self.commit
        inherited_notes = {
            key: value
            for key, value in latest.notes.items()
            if key != AWAITED_TRANSACTION_KEY
        }
        draft = Commit(
            latest.number + 1, schema.jsonValue(), dict(parts), inherited_notes | notes
        )
        self._folder.write_text(
            _record(draft.number, "draft"), json.dumps(asdict(draft))
        )

    def publish(self) -> None:
        """Publish the staged commit, even if the run that staged it has since failed.

        Data from a run that failed before writing its draft is orphaned and never read.
        """
        if draft := self.draft:
            self._folder.rename(_record(draft.number, "draft"), _record(draft.number))
            self._commit = draft

    def write(self, rows: DataFrame) -> str:
        """Write rows to a new subfolder, which is not yet part of the table."""
        folder = self._new_folder()
        rows.write.parquet(self._folder / folder)
        return folder

    def write_split(self, rows: DataFrame, partition_col: Column) -> dict[str, str]:
        """Write one new subfolder per partition value (a plain word or number) in a single pass."""
        folder = self._new_folder()
        rows.withColumn(_PART_COL, partition_col).write.partitionBy(_PART_COL).parquet(
            self._folder / folder
        )
        partitions = [
            name
            for name in self._folder.list(folder)
            if name.startswith(f"{_PART_COL}=")
        ]
        return {
            name.removeprefix(f"{_PART_COL}="): f"{folder}/{name}"
            for name in partitions
        }

    def superseded(self) -> list[str]:
        """Return the paths under ``data`` that neither the latest commit nor the draft uses."""
        data_folders = [f"data/{name}" for name in self._folder.list("data")]
        return [f"{self.path}/{folder}" for folder in self._unused(data_folders)]

    def remove_own_superseded(self) -> None:
        """Delete only the superseded subfolders that this run wrote."""
        for folder in self._unused(_written_paths_by_table[self.path]):
            self._folder.remove(folder)

    def _unused(self, data_folders: Iterable[str]) -> list[str]:
        used = {*self.commit.parts.values(), *(self.draft or Commit()).parts.values()}
        unused = []
        for folder in sorted(set(data_folders) - used):
            partitions = {
                f"{folder}/{n}"
                for n in self._folder.list(folder)
                if n.startswith(_PART_COL)
            }
            unused += sorted(partitions - used) if partitions & used else [folder]
        return unused

    def _new_folder(self) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        _written_paths_by_table[self.path].add(folder)
        return folder


def _record(number: int, extension: str = "json") -> str:
    return f"commits/{number:010d}.{extension}"
