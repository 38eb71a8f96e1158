"""Load job that updates a stored history from snapshots or a change feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame

from dimhistory.errors import RejectedRows, TooManyDeletes
from dimhistory.functions.columns import column, empty_like
from dimhistory.functions.times import TimeLike, moment_text
from dimhistory.jobs.ingest import CsvExtract, SeededTable
from dimhistory.operators.backlog import (
    Backfill,
    plan_backlog,
    get_snapshot_at,
    get_snapshot_times,
    taken,
    with_load_time,
)
from dimhistory.operators.feed import plan_feed, validate_feed
from dimhistory.operators.marks import HighWaterMarks
from dimhistory.operators.merge import apply_type1_updates, plan_merge
from dimhistory.operators.revision import EVENT_TIME, ChangeCounts, MergePlan
from dimhistory.operators.screening import REJECT_REASON
from dimhistory.operators.versions import create_empty_history
from dimhistory.runtime import run_concurrently, materialize_if_mutable
from dimhistory.sources.folder import FolderTable
from dimhistory.sources.histories import FolderHistory, TableHistory
from dimhistory.spec import DimensionSpec, FeedSpec

Source = DataFrame | CsvExtract | SeededTable


@dataclass(frozen=True)
class Loader:
    """Loads data into a stored history, whose ``spec`` defines the key and tracked columns.

    Each load first publishes any previous load that was staged but not published, then
    initializes the history if the target does not exist. Nothing is published until all
    checks pass and the rejected rows are quarantined.

    Attributes:
        quarantine: Table for rejected rows, one partition per load. If unset, they fail the load.
        max_delete_share: Maximum fraction of open keys that one snapshot may close.
        allow_backdating: Whether a snapshot may modify the history at or before the latest
            stored start or end time. This can produce empty or inverted intervals.
        allow_new_columns: Whether the source may add columns. They are null in older versions.
        allow_missing_columns: Whether a snapshot may omit columns, which excludes them from change
            detection. Stored values are preserved, and the columns are null in new versions.
    """

    target: TableHistory
    quarantine: FolderTable | None = None
    max_delete_share: float | None = None
    allow_backdating: bool = False
    allow_new_columns: bool = False
    allow_missing_columns: bool = False

    def load(
        self, source: Source, load_time: TimeLike | None = None, partial: bool = False
    ) -> ChangeCounts:
        """Merge a snapshot at ``load_time``, which defaults to the current UTC time, read once.

        Keys missing from a ``partial`` snapshot stay open. So do keys missing from a CSV extract
        with invalid lines, since they may be in those lines. A mutable source is read only once.
        """
        counts = self.stage(source, load_time, partial)
        self.target.publish()
        return counts

    def stage(
        self,
        source: Source,
        load_time: TimeLike | None = None,
        partial: bool = False,
        notes: Callable[[ChangeCounts], dict[str, Any]] = lambda counts: {},
    ) -> ChangeCounts:
        """Stage a load without publishing it. ``notes`` returns metadata to publish with it."""
        load_ts = moment_text(load_time)
        stored_df, marks = self._stored(whole=bool(self.target.spec.overwritten))
        if isinstance(source, DataFrame):
            snapshot_df = materialize_if_mutable(source)
            bad_line_count = 0
        else:
            snapshot_df, bad_line_count, incomplete = source.snapshot(
                is_first_load=stored_df is None
            )
            partial = partial or incomplete
        spec = self._spec_for(snapshot_df)
        live_df = self._fitted(stored_df, snapshot_df)
        if self.allow_missing_columns:
            missing_columns_df = empty_like(live_df).drop(
                *spec.metadata, *snapshot_df.columns
            )
            snapshot_df = snapshot_df.unionByName(
                missing_columns_df, allowMissingColumns=True
            )

        merge_options = {"partial": partial, "allow_backdating": self.allow_backdating}
        plan = plan_merge(
            live_df, snapshot_df, spec, load_ts, marks=marks, **merge_options
        )
        counts = replace(plan.counts, bad_lines=bad_line_count)
        self._check_deletes(counts)
        rejected_df = _get_rejected_rows(
            plan, snapshot_df.withColumn(EVENT_TIME, spec.at(load_ts))
        )
        history_df = self._while_setting_aside(rejected_df, load_ts, plan.history)
        if spec.overwritten:
            history_df = apply_type1_updates(
                history_df, snapshot_df, spec, like=live_df
            )
            self.target.stage(history_df, (load_ts,), **notes(counts))
        elif (
            counts.changed or stored_df is None or live_df.columns != stored_df.columns
        ):
            self.target.stage_live(history_df, (load_ts,), **notes(counts))
        else:
            self.target.stage_unchanged(live_df, (load_ts,), **notes(counts))
        return counts

    def catch_up(
        self, snapshots_df: DataFrame, time_col: str, times: Sequence[str] | None = None
    ) -> None:
        """Merge a backlog of full snapshots in one pass and publish once.

        ``time_col`` identifies each snapshot and provides its load time. ``times`` selects which
        snapshots to load and defaults to all of them. Already loaded snapshots are skipped.
        """
        self._refuse_per_snapshot_settings("catching up")
        snapshots_df = materialize_if_mutable(snapshots_df)
        marks = self.marks()
        times = (
            get_snapshot_times(snapshots_df, time_col)
            if times is None
            else sorted(times)
        )
        pending_times = tuple(ts for ts in times if not marks.has_loaded(ts))
        if not pending_times:
            self.start(snapshots_df.drop(time_col))
        elif len(pending_times) == 1:
            self.load(
                get_snapshot_at(snapshots_df, time_col, pending_times[0]),
                pending_times[0],
            )
        else:
            self._load_backlog(snapshots_df, time_col, pending_times)

    def _load_backlog(
        self, snapshots_df: DataFrame, time_col: str, pending_times: tuple[str, ...]
    ) -> None:
        spec = self.target.spec
        live_df, marks = self._begin(snapshots_df.drop(time_col))
        backlog_df = with_load_time(
            taken(snapshots_df, time_col, pending_times), time_col, spec
        )
        plan = plan_backlog(live_df, backlog_df, spec, pending_times, marks.highest_key)
        if plan.counts.changed and not self.allow_backdating:
            marks.require_later(pending_times[0])
        history_df = self._while_setting_aside(
            _get_rejected_rows(plan, backlog_df), pending_times[-1], plan.history
        )
        self.target.stage_live(history_df, pending_times)
        self.target.publish()

    def splice(
        self, snapshots_df: DataFrame, time_col: str, load_time: TimeLike
    ) -> None:
        """Backfill the snapshot taken at ``load_time``, even if later ones are already loaded.

        Later snapshots are replayed, so ``snapshots_df`` must still contain them, and nothing
        else may have modified the history since. The target must be a ``FolderHistory``, which
        records every load.
        """
        self._refuse_per_snapshot_settings("splicing")
        if not isinstance(self.target, FolderHistory):
            raise TypeError("only a FolderHistory knows which snapshots were loaded")
        self.target.publish()
        spec, load_time, snapshots_df = (
            self.target.spec,
            moment_text(load_time),
            materialize_if_mutable(snapshots_df),
        )
        later_times = [ts for ts in self.target.loads if ts > load_time]
        if not later_times:
            self.load(get_snapshot_at(snapshots_df, time_col, load_time), load_time)
            return
        replay_times = [load_time, *later_times]
        highest_key = self.target.marks().highest_key
        replay_df = with_load_time(
            taken(snapshots_df, time_col, replay_times), time_col, spec
        )
        backfill = Backfill(
            self.target.read(), replay_df, spec, replay_times, highest_key
        )
        rejected_df = _get_rejected_rows(
            backfill.replayed, replay_df.where(column(EVENT_TIME) == spec.at(load_time))
        )
        self.target.stage(
            self._while_setting_aside(rejected_df, load_time, backfill.history),
            (load_time,),
        )
        self.target.publish()

    def apply_feed(
        self, changes_df: DataFrame, feed: FeedSpec, label: str
    ) -> ChangeCounts:
        """Apply a change feed to the history. ``label`` names its quarantine partition."""
        self._refuse_per_snapshot_settings("applying a feed")
        spec = self.target.spec
        changes_df = materialize_if_mutable(changes_df)
        source_df = changes_df.select(*map(column, feed.source_columns(changes_df)))
        live_df, marks = self._begin(source_df)
        stored_df = (
            self._fitted(self.target.read(), source_df)
            if self.target.exists()
            else live_df
        )
        validated_df = validate_feed(stored_df, changes_df, spec, feed)
        plan = plan_feed(live_df, validated_df, spec, feed, marks.highest_key)
        rejected_df = validated_df.dropna(subset=REJECT_REASON).distinct()
        if self.quarantine is None and rejected_df.isEmpty():
            rejected_df = None
        self.target.stage_live(
            self._while_setting_aside(rejected_df, label, plan.history)
        )
        self.target.publish()
        return plan.counts

    def start(self, source_df: DataFrame) -> None:
        """Create an empty history from the source schema if the target does not exist."""
        self.target.publish()
        if not self.target.exists():
            self.target.replace(create_empty_history(source_df, self.target.spec))

    def marks(self) -> HighWaterMarks:
        """Publish any interrupted load, then return the target's high-water marks."""
        self.target.publish()
        return self.target.marks() if self.target.exists() else HighWaterMarks()

    def set_aside(self, label: str, rejected_df: DataFrame) -> None:
        """Write rejected rows to quarantine partition ``label``. Raise if no quarantine is set."""
        if self.quarantine is None:
            raise RejectedRows(
                f"the load {label} has rows to reject, but no quarantine"
            )
        self.quarantine.put(label, rejected_df)

    def _begin(self, source_df: DataFrame) -> tuple[DataFrame, HighWaterMarks]:
        stored_df, marks = self._stored()
        return self._fitted(stored_df, source_df), marks

    def _stored(self, whole: bool = False) -> tuple[DataFrame | None, HighWaterMarks]:
        self.target.publish()
        if not self.target.exists():
            return None, HighWaterMarks()
        return self.target.read() if whole else self.target.live(), self.target.marks()

    def _spec_for(self, source_df: DataFrame) -> DimensionSpec:
        spec = self.target.spec
        if not self.allow_missing_columns:
            return spec
        return replace(
            spec, tracked=[name for name in spec.tracked if name in source_df.columns]
        )

    def _fitted(self, stored_df: DataFrame | None, source_df: DataFrame) -> DataFrame:
        if stored_df is not None and not self.allow_new_columns:
            return stored_df
        template_df = create_empty_history(source_df, self._spec_for(source_df))
        if stored_df is None:
            return template_df
        return stored_df.unionByName(
            template_df.drop(*stored_df.columns), allowMissingColumns=True
        )

    def _while_setting_aside(
        self,
        rejected_df: DataFrame | None,
        label: str,
        build_history: Callable[[], DataFrame],
    ) -> DataFrame:
        """Build the new history, assigning surrogate keys, while quarantining rejected rows."""
        if rejected_df is None:
            return build_history()
        spark = rejected_df.sparkSession
        history_df, _ = run_concurrently(
            spark, build_history, lambda: self.set_aside(label, rejected_df)
        )
        return history_df

    def _check_deletes(self, counts: ChangeCounts) -> None:
        if self.max_delete_share is None:
            return
        if counts.deleted > Fraction(str(self.max_delete_share)) * counts.open_before:
            raise TooManyDeletes(counts.deleted, counts.open_before)

    def _refuse_per_snapshot_settings(self, action: str) -> None:
        if self.target.spec.overwritten or self.max_delete_share is not None:
            raise ValueError(
                f"overwritten columns and the delete guard do not apply to {action}"
            )


def load_dimension(
    source: DataFrame,
    target: str,
    keys: Sequence[str],
    tracked: Sequence[str],
    load_time: TimeLike | None = None,
    quarantine: str | None = None,
) -> ChangeCounts:
    """Merge one snapshot into the history in the ``target`` directory, creating it if needed.

    Rejected rows go to the ``quarantine`` directory. Use ``Loader`` for other settings and targets.
    """
    spark = source.sparkSession
    history = FolderHistory(spark, target, DimensionSpec(keys, tracked))
    quarantine_table = None if quarantine is None else FolderTable(spark, quarantine)
    return Loader(history, quarantine_table).load(source, load_time)


def _get_rejected_rows(plan: MergePlan, timestamped_df: DataFrame) -> DataFrame | None:
    return plan.rejected_rows(timestamped_df) if plan.counts.faults else None
