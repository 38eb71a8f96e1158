"""History tables: the targets that load jobs read and overwrite."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.columns import column
from dimhistory.operators.marks import HighWaterMarks, figures, raise_if_corrupt
from dimhistory.runtime import observe_metrics
from dimhistory.sources.folder import FolderTable
from dimhistory.sources.tables import ReplaceableTable
from dimhistory.spec import DimensionSpec

_OPEN_PART = "open"
_CLOSED_PART = "closed"


class TableHistory:
    """A history in a single table of any store. A load scans it and fully rewrites it on change.

    With ``always_rewrite``, a load without changes rewrites it too, which refreshes a mirror.
    """

    def __init__(
        self, table: ReplaceableTable, spec: DimensionSpec, always_rewrite: bool = False
    ):
        self.table = table
        self.spec = spec
        self.always_rewrite = always_rewrite

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata from the published loads, with the latest value for each key."""
        return self.table.journal.commit.notes

    def exists(self) -> bool:
        return self.table.exists()

    def read(self) -> DataFrame:
        """Read all versions."""
        return self.table.read()

    def live(self) -> DataFrame:
        """Return the rows that a load must read and rewrite, including all open versions."""
        return self.read()

    def marks(self) -> HighWaterMarks:
        return HighWaterMarks.of(self.read(), self.spec)

    def stage(
        self, history_df: DataFrame, loads: tuple[str, ...] = (), **notes: Any
    ) -> None:
        """Stage a replacement for all versions, as the result of loads at the given times."""
        self.table.stage(history_df, **notes)

    def stage_live(
        self, live_df: DataFrame, loads: tuple[str, ...] = (), **notes: Any
    ) -> None:
        """Stage a replacement for the ``live`` rows, as the result of the given loads."""
        self.stage(live_df, loads, **notes)

    def stage_unchanged(
        self, live_df: DataFrame, loads: tuple[str, ...] = (), **notes: Any
    ) -> None:
        """Stage loads with no changes as a metadata-only commit, unless ``always_rewrite``."""
        if self.always_rewrite:
            self.stage_live(live_df, loads, **notes)
        else:
            self.table.journal.stage_parts(
                live_df.schema, self.table.journal.commit.parts, **notes
            )

    def publish(self) -> None:
        """Publish any staged commit, whether from this run or an interrupted one."""
        self.table.publish()

    def replace(self, history_df: DataFrame) -> None:
        """Overwrite all versions with ``history_df``."""
        self.stage(history_df)
        self.publish()


class FolderHistory(TableHistory):
    """A history stored in a folder, partitioned into open and closed versions.

    A load rewrites the open versions and appends those that it closes. Previously closed versions
    are neither read nor written, and the high-water marks come from the commit metadata, so the
    cost of a load does not grow with the age of the history.
    """

    table: FolderTable

    def __init__(self, spark: SparkSession, path: str, spec: DimensionSpec):
        super().__init__(FolderTable(spark, path), spec)

    @property
    def loads(self) -> list[str]:
        """The timestamps of all completed loads, in ascending order."""
        return self.notes.get("loads", [])

    def live(self) -> DataFrame:
        return self.table.read([_OPEN_PART])

    def marks(self) -> HighWaterMarks:
        notes = self.notes
        last_load = max(notes.get("loads", []), default=None)
        return HighWaterMarks(
            notes.get("highest_key", 0), notes.get("last_change"), last_load
        )

    def stage(
        self, history_df: DataFrame, loads: tuple[str, ...] = (), **notes: Any
    ) -> None:
        self._stage(history_df, {}, None, loads=self._with(loads), **notes)

    def stage_live(
        self, live_df: DataFrame, loads: tuple[str, ...] = (), **notes: Any
    ) -> None:
        closed_parts = {
            name: path
            for name, path in self.table.commit.parts.items()
            if name != _OPEN_PART
        }
        self._stage(
            live_df,
            closed_parts,
            self.marks().last_change,
            loads=self._with(loads),
            **notes,
        )

    def stage_unchanged(
        self, live_df: DataFrame, loads: tuple[str, ...] = (), **notes: Any
    ) -> None:
        parts = self.table.commit.parts
        self.table.stage_parts(live_df.schema, parts, loads=self._with(loads), **notes)

    def rewrite(self, history_df: DataFrame, loads: list[str]) -> None:
        """Overwrite both the history and its list of loads. Surrogate keys are never reused."""
        self._stage(history_df, {}, None, loads=loads)
        self.publish()

    def _with(self, loads: tuple[str, ...]) -> list[str]:
        return sorted({*self.loads, *loads})

    def _stage(
        self,
        rows: DataFrame,
        retained_parts: dict[str, str],
        prev_last_change: str | None,
        **notes: Any,
    ) -> None:
        observed_df, metrics = observe_metrics(rows, **figures(self.spec))
        partition_col = F.when(column(self.spec.current_flag), _OPEN_PART).otherwise(
            _CLOSED_PART
        )
        new_parts = self.table.write_split(observed_df, partition_col)
        raise_if_corrupt(metrics.get["damaged"])
        last_commit = self.table.commit
        max_key = metrics.get["highest_key"]
        part_names = {
            _OPEN_PART: _OPEN_PART,
            _CLOSED_PART: f"{_CLOSED_PART}-{last_commit.number + 1}",
        }
        self.table.stage_parts(
            rows.schema,
            {
                **retained_parts,
                **{part_names[state]: folder for state, folder in new_parts.items()},
            },
            # The high-water mark never decreases, so keys of deleted versions are not reused.
            highest_key=max(max_key, last_commit.notes.get("highest_key", max_key)),
            last_change=max(
                filter(None, [metrics.get["last_change"], prev_last_change]),
                default=None,
            ),
            **notes,
        )
