"""Maintain a history table from a stream of full snapshots."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimhistory.jobs.load import Loader
from dimhistory.operators.backlog import get_snapshot_times, taken, with_load_time
from dimhistory.operators.screening import REJECT_REASON, deduplicate_with_counts
from dimhistory.sources.folder import FolderTable
from dimhistory.streaming.runner import StreamRunConfig
from dimhistory.streaming.sinks import get_batch_part_name


@dataclass(frozen=True)
class SnapshotStream:
    """Merges snapshots that arrive in ``taken_at`` order, each spanning any number of batches.

    Merging a partial snapshot would expire every key that has not arrived yet. Rows are therefore
    buffered in ``pending`` until a later snapshot begins or ``seal`` marks the last one complete.
    Late rows for a snapshot time that was already merged go to the loader's quarantine.
    """

    loader: Loader
    taken_at: str
    pending: FolderTable

    def start(
        self, snapshots_df: DataFrame, run_config: StreamRunConfig
    ) -> StreamingQuery:
        return run_config.start(snapshots_df, self.on_batch)

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Buffer a batch and merge any snapshots that are now complete."""
        if batch_id > self.pending.commit.notes.get("batch_id", -1):
            self._take_in(batch_df, batch_id)
        self._merge(self._waiting_times()[:-1])

    def seal(self) -> None:
        """Merge the final snapshot too. Call after the stream stops at a snapshot boundary."""
        self._merge(self._waiting_times())

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        part = get_batch_part_name(batch_id)
        watermarks = self.loader.marks()
        snapshot_times = get_snapshot_times(batch_df, self.taken_at)
        late_times = [time for time in snapshot_times if watermarks.has_loaded(time)]
        if late_times:
            late_df = with_load_time(
                taken(batch_df, self.taken_at, late_times),
                self.taken_at,
                self.loader.target.spec,
            )
            self.loader.set_aside(
                part,
                deduplicate_with_counts(late_df).withColumn(
                    REJECT_REASON, F.lit("TOO_LATE")
                ),
            )
        times_by_part = {
            **self.pending.commit.notes.get("held", {}),
            part: snapshot_times[len(late_times) :],
        }
        self.pending.put(part, batch_df, batch_id=batch_id, held=times_by_part)

    def _waiting_times(self) -> list[str]:
        times_by_part = self.pending.commit.notes.get("held", {})
        return sorted(
            {time for part_times in times_by_part.values() for time in part_times}
        )

    def _merge(self, snapshot_times: list[str]) -> None:
        """Load the snapshots, unless an interrupted run already did, and drop finished batches."""
        if not snapshot_times:
            return
        pending_df = self.pending.read()
        commit = self.pending.commit
        self.loader.catch_up(pending_df, self.taken_at, snapshot_times)
        remaining = {
            part: later_times
            for part, part_times in commit.notes["held"].items()
            if (
                later_times := [
                    time for time in part_times if time > snapshot_times[-1]
                ]
            )
        }
        self.pending.stage_parts(
            pending_df.schema, {p: commit.parts[p] for p in remaining}, held=remaining
        )
        self.pending.publish()
