"""Compute a load's changes to a history once and apply them from a checkpoint.

Snapshots, snapshot backlogs and change feeds are all normalized to *steps*. A step is a change
set row with the time it takes effect (``EVENT_TIME``), the time it expires if a later step of
the same load supersedes it (``END_TIME``), and the number of stored versions that it closes
(``OPEN_COUNT``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, columns, empty_like, union_all
from dimhistory.operators import versions
from dimhistory.operators.changes import (
    ACTION,
    AFTER,
    DELETE,
    INSERT,
    NOCHANGE,
    OPEN_COUNT,
    REJECTED,
    UPDATE,
    filter_by_action,
)
from dimhistory.operators.numbering import add_row_numbers
from dimhistory.operators.screening import (
    CONFLICT,
    REJECT_REASON,
    NULL_KEY,
    get_rejected_rows,
)
from dimhistory.operators.skew import join_lookup
from dimhistory.runtime import checkpoint, observe_metrics, row_weight
from dimhistory.spec import DimensionSpec

EVENT_TIME = "__at"
END_TIME = "__until"

_NUMBER = "__number"


@dataclass(frozen=True)
class ChangeCounts:
    """Key counts per action for a snapshot, summed if the load covers several event times.

    ``rejected`` counts keys with conflicting rows, and ``null_keys`` counts distinct keys that
    contain a null. ``open_before`` counts the processed keys that had an open version, and
    ``bad_lines`` counts the CSV source lines that produced no row.
    """

    inserted: int
    updated: int
    deleted: int
    unchanged: int
    rejected: int
    null_keys: int
    open_before: int
    bad_lines: int = 0

    @property
    def open_after(self) -> int:
        return self.open_before + self.inserted - self.deleted

    @property
    def changed(self) -> int:
        return self.inserted + self.updated + self.deleted

    @property
    def faults(self) -> int:
        return self.rejected + self.null_keys


class MergePlan:
    """The steps that merge one load into ``history``.

    The constructor runs the comparison and checkpoints all steps except ``NOCHANGE``. The counts
    are then available, so a job can still reject the load before any surrogate key is assigned.

    Args:
        history: The stored history, or any subset of it that includes all open versions.
        highest_key: The highest surrogate key assigned so far. Defaults to that of ``history``.
        numbering: Columns to sort new versions by, ahead of the business key, when assigning
            surrogate keys. ``INSERT`` sorts before ``UPDATE``.
        all_new: Whether all steps are inserts or rejections with the same event time, as in an
            initial load. Surrogate keys are then assigned while checkpointing, which avoids a
            second checkpoint, and steps range-partitioned by business key are not reshuffled.
    """

    def __init__(
        self,
        history: DataFrame,
        steps: DataFrame,
        spec: DimensionSpec,
        highest_key: int | None = None,
        numbering: Sequence[str] = (EVENT_TIME, ACTION),
        all_new: bool = False,
    ):
        self.spec = spec
        self._history = history
        self._given_highest_key = highest_key
        self._order = [*numbering, *spec.keys]
        self._columns = [*spec.source_columns(history), *spec.metadata]

        steps = steps.select(
            *columns(spec.keys),
            ACTION,
            EVENT_TIME,
            END_TIME,
            AFTER,
            OPEN_COUNT,
            REJECT_REASON,
        )
        if all_new:
            is_insert = column(ACTION) == INSERT
            self._openings = add_row_numbers(
                steps,
                spec.keys,
                _NUMBER,
                self._highest_key,
                only=is_insert,
                keep=self._record,
            )
        else:
            self._openings = self._record(steps)

    def _record(self, steps: DataFrame) -> DataFrame:
        """Checkpoint the non-``NOCHANGE`` steps as ``_steps`` and count all steps in one pass."""
        steps, observation = observe_metrics(
            steps,
            inserted=F.expr(f"count_if({ACTION} = '{INSERT}')"),
            updated=F.expr(f"count_if({ACTION} = '{UPDATE}')"),
            deleted=F.expr(f"count_if({ACTION} = '{DELETE}')"),
            unchanged=F.expr(f"count_if({ACTION} = '{NOCHANGE}')"),
            rejected=F.expr(f"count_if({REJECT_REASON} = '{CONFLICT}')"),
            null_keys=F.expr(f"count_if({REJECT_REASON} = '{NULL_KEY}')"),
            open_before=F.count(OPEN_COUNT),
            most_open=F.max(OPEN_COUNT),
            key_weight=F.max(row_weight(steps.select(columns(self.spec.keys)))),
        )
        self._steps = checkpoint(steps.where(column(ACTION) != NOCHANGE))
        metrics = dict(observation.get)
        self._most_open = metrics.pop("most_open") or 0
        self._key_weight = metrics.pop("key_weight") or 0
        self.counts = ChangeCounts(**metrics)
        return self._steps

    @cached_property
    def _highest_key(self) -> int:
        if self._given_highest_key is not None:
            return self._given_highest_key
        return self._history.agg(versions.highest_key(self.spec)).first()[0]

    def history(self) -> DataFrame:
        """Return the history after the load. Previously closed versions are not shuffled."""
        return union_all(
            self._stored(versions.get_closed_versions(self._history, self.spec)),
            self._stored(self.formerly_open),
            self._stored(self.opened),
        )

    def delta(self) -> DataFrame:
        """Return only the versions that the load closes or opens, with their key's ``ACTION``."""
        closed_df = self.formerly_open.dropna(subset=ACTION)
        return self._stored(closed_df, ACTION).unionByName(
            self._stored(self.opened, ACTION)
        )

    def unchanged(self) -> DataFrame:
        """Return the open versions that the load does not modify."""
        return self._stored(self.formerly_open.where(column(ACTION).isNull()))

    def inserted(self) -> DataFrame:
        """Return the new versions of keys that had no open version."""
        return self._stored(filter_by_action(self.opened, INSERT))

    def deleted(self) -> DataFrame:
        """Return the stored versions closed because their key was deleted."""
        return self._stored(filter_by_action(self.formerly_open, DELETE))

    def updated(self) -> DataFrame:
        """Return the closed stored versions and the new version of each updated key."""
        return self._stored(filter_by_action(self.delta(), UPDATE))

    def rejected_rows(self, source_df: DataFrame) -> DataFrame:
        """Return the source rows of the rejected steps. ``source_df`` must have ``EVENT_TIME``."""
        join_keys = [*self.spec.keys, EVENT_TIME]
        rejected_keys = filter_by_action(self._steps, REJECTED).select(
            *columns(join_keys), REJECT_REASON
        )
        return get_rejected_rows(
            source_df, join_keys, rejected_keys, self.counts.faults * self._key_weight
        )

    @cached_property
    def formerly_open(self) -> DataFrame:
        """The previously open versions with the load applied; ``ACTION`` is null if unchanged."""
        spec = self.spec
        closing_steps = filter_by_action(self._steps, UPDATE, DELETE).where(
            f"{OPEN_COUNT} > 0"
        )
        joined_df = join_lookup(
            versions.get_open_versions(self._history, spec),
            closing_steps.select(columns([*spec.keys, EVENT_TIME, ACTION])),
            spec.keys,
            "left",
            [spec.surrogate_key],
            largest_key=self._most_open,
            weight=(self.counts.updated + self.counts.deleted) * self._key_weight,
        )
        return versions.mark_closed(joined_df, spec, column(EVENT_TIME))

    def unnumbered(self, *extra_cols: str) -> DataFrame:
        """Return the new versions with their ``ACTION``, before surrogate keys are assigned."""
        upserts = filter_by_action(self._openings, INSERT, UPDATE)
        upserts = upserts.select(
            f"{AFTER}.*", ACTION, EVENT_TIME, END_TIME, *extra_cols
        )
        opened_df = versions.mark_open(upserts, self.spec, column(EVENT_TIME))
        return versions.mark_closed(opened_df, self.spec, column(END_TIME)).drop(
            END_TIME
        )

    @cached_property
    def opened(self) -> DataFrame:
        """The new versions with their ``ACTION`` and surrogate keys following ``highest_key``."""
        surrogate_key = self.spec.surrogate_key
        counts = self.counts
        if _NUMBER in self._openings.columns:
            return self.unnumbered(_NUMBER).withColumnRenamed(_NUMBER, surrogate_key)
        if not counts.inserted + counts.updated:
            return empty_like(self.unnumbered()).withColumn(
                surrogate_key, F.lit(None).cast("long")
            )
        step_count = counts.changed + counts.faults
        return add_row_numbers(
            self.unnumbered(),
            self._order,
            surrogate_key,
            self._highest_key,
            at_most=step_count,
        )

    def _stored(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.select(columns([*self._columns, *extra_cols]))
