"""Detect anomalous snapshots by comparing each group's change counts with its historical rates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.errors import DimensionError
from dimhistory.functions.columns import column, columns, empty_like, union_all
from dimhistory.functions.times import moment_text, parse_time, seconds_between
from dimhistory.operators.backlog import get_snapshot_at, get_snapshot_times
from dimhistory.operators.changes import (
    ACTION,
    AFTER,
    BEFORE,
    DELETE,
    INSERT,
    UPDATE,
    classify_change,
)
from dimhistory.operators.revision import EVENT_TIME
from dimhistory.operators.screening import REJECT_REASON, SOURCE_ROW, validate_snapshot
from dimhistory.operators.timeline import build_change_events
from dimhistory.operators.versions import (
    get_latest_versions,
    get_open_versions,
    roll_back,
)
from dimhistory.runtime import checkpoint, observe_metrics
from dimhistory.spec import DimensionSpec

_COUNTED_ACTIONS = {"inserts": INSERT, "updates": UPDATE, "deletes": DELETE}
_DAY = timedelta(days=1)

# Prior strength: a group's own rate outweighs the overall rate after this many events of a type.
_PRIOR_EVENTS = 5.0


@dataclass(frozen=True)
class _Rates:
    """Historical event counts and ``member_days`` per group, and the overall rate per event type."""

    groups: DataFrame
    overall: dict[str, float]

    def daily(self, name: str) -> Column:
        """Return the posterior mean of events per member-day for a row of ``groups``."""
        event_count = F.coalesce(f"past_{name}", F.lit(0)) + _PRIOR_EVENTS
        return event_count / (
            F.coalesce("member_days", F.lit(0)) + _PRIOR_EVENTS / self.overall[name]
        )


@dataclass(frozen=True)
class LoadMonitor:
    """Flags anomalous loads using insert, update and delete rates learned per value of ``by``.

    Events per member-day are modelled as Poisson with a gamma prior centred on the overall rate,
    so small and new groups shrink towards the average. A count's anomaly score, ``surprise``, is
    its deviance, in standard deviations, from the ``tolerance`` band around the expected count.
    The test is two-sided, because a stale extract contains no changes.

    Attributes:
        tolerance: The factor by which a true rate may drift without being anomalous.
        alarm: The score at or above which a group, or a whole snapshot, is flagged.
    """

    spec: DimensionSpec
    by: str
    tolerance: float = 2.0
    alarm: float = 4.0

    def assess(
        self, history: DataFrame, snapshots: DataFrame, taken_at: str
    ) -> DataFrame:
        """Return an anomaly report with one row per snapshot and value of ``by``.

        Each row has the actual and expected counts, their ``surprise`` score, whether the group
        is ``unusual`` and whether the whole snapshot is ``faulty``. The baseline,
        ``compared_with``, is the last non-faulty snapshot, so a recovery is not flagged too.
        Rates are fitted only on the history as it was before the first snapshot.
        """
        times = get_snapshot_times(snapshots, taken_at)
        if times:
            cutoff = datetime.fromisoformat(times[0]) - timedelta(seconds=1)
            history = roll_back(history, self.spec, cutoff)
        first_load, baseline_time = self._span(history)
        rates = self._learn(history, first_load, baseline_time)
        compared_cols = columns(
            dict.fromkeys([*self.spec.keys, *self.spec.tracked, self.by])
        )
        baseline = get_latest_versions(
            get_open_versions(history, self.spec), self.spec
        ).select(compared_cols)

        # Compare the baseline with itself to get the output schema even if there are no snapshots.
        empty_report = empty_like(
            self._compare(baseline, baseline_time, baseline, baseline_time, rates)
        )
        reports = [empty_report.withColumn("faulty", F.lit(False))]
        for time in times:
            snapshot = get_snapshot_at(snapshots, taken_at, time).select(compared_cols)
            groups = self._compare(baseline, baseline_time, snapshot, time, rates)
            groups, metrics = observe_metrics(groups, surprise=self._surprise(F.sum))
            groups = checkpoint(groups)
            is_faulty = (metrics.get["surprise"] or 0) >= self.alarm
            reports.append(groups.withColumn("faulty", F.lit(is_faulty)))
            if not is_faulty:
                baseline, baseline_time = snapshot, time
        snapshot_id = (
            column(EVENT_TIME).cast(snapshots.schema[taken_at].dataType).alias(taken_at)
        )
        return union_all(*reports).select(snapshot_id, "*").drop(EVENT_TIME)

    def _span(self, history: DataFrame) -> tuple[str, str]:
        """Return the first and last load times."""
        start = parse_time(F.nullif(column(self.spec.valid_from), self.spec.open_end))
        first_load, last_load = history.agg(F.min(start), F.max(start)).first()
        if first_load is None or first_load == last_load:
            raise DimensionError(
                "usual rates cannot be learned from fewer than two loads"
            )
        return moment_text(first_load), moment_text(last_load)

    def _learn(self, history: DataFrame, first_load: str, last_load: str) -> _Rates:
        """Estimate change rates between the first and last loads, excluding the initial inserts."""
        spec = self.spec
        events = build_change_events(history, spec, [self.by]).where(
            column(EVENT_TIME) > spec.at(first_load)
        )
        end = F.least(column(spec.valid_to), spec.at(last_load))
        seconds = seconds_between(parse_time(column(spec.valid_from)), parse_time(end))
        days = F.greatest(seconds, F.lit(0)) / _DAY.total_seconds()
        exposure = history.select(column(self.by), days.alias("member_days"))
        group_stats = (
            events.select(self._group(), ACTION)
            .unionByName(exposure, allowMissingColumns=True)
            .groupBy(column(self.by))
            .agg(F.sum("member_days").alias("member_days"), *self._counts("past_"))
        )
        group_stats, metrics = observe_metrics(
            group_stats, **{name: F.sum(name) for name in group_stats.columns[1:]}
        )
        group_stats = checkpoint(group_stats)
        member_days = max(metrics.get["member_days"], 1)
        overall_rates = {
            name: (metrics.get[f"past_{name}"] + 1) / member_days
            for name in _COUNTED_ACTIONS
        }
        return _Rates(group_stats.withColumnRenamed(self.by, "__group"), overall_rates)

    def _count(self, baseline: DataFrame, snapshot: DataFrame) -> DataFrame:
        """Count each group's ``members`` in ``baseline`` and its changes in ``snapshot``."""
        keys = list(self.spec.keys)
        before = validate_snapshot(baseline, keys).select(
            *columns(keys), column(SOURCE_ROW).alias(BEFORE), REJECT_REASON
        )
        after = validate_snapshot(snapshot, keys).withColumnsRenamed(
            {SOURCE_ROW: AFTER, REJECT_REASON: "__later_fault"}
        )
        is_valid = F.coalesce(REJECT_REASON, "__later_fault").isNull()
        action = F.when(is_valid, classify_change(snapshot.schema, self.spec))
        return (
            before.join(after, keys, "full")
            .withColumn(ACTION, action)
            .groupBy(self._group())
            .agg(F.count(BEFORE).alias("members"), *self._counts())
        )

    def _compare(
        self,
        baseline: DataFrame,
        baseline_time: str,
        snapshot: DataFrame,
        snapshot_time: str,
        rates: _Rates,
    ) -> DataFrame:
        """Score each group's actual change counts against those expected for the elapsed time."""
        days = (
            datetime.fromisoformat(snapshot_time)
            - datetime.fromisoformat(baseline_time)
        ) / _DAY
        exposure = F.greatest("members", F.lit(1)) * days
        counts = self._count(baseline, snapshot)
        return (
            counts.join(
                rates.groups, column(self.by).eqNullSafe(column("__group")), "left"
            )
            .select(
                F.lit(snapshot_time).alias(EVENT_TIME),
                F.lit(baseline_time).alias("compared_with"),
                *columns(counts.columns),
                *(
                    (rates.daily(name) * exposure).alias(f"expected_{name}")
                    for name in _COUNTED_ACTIONS
                ),
            )
            .withColumn("surprise", self._surprise(lambda count: count))
            .withColumn("unusual", column("surprise") >= self.alarm)
        )

    def _surprise(self, agg_func: Callable[[Column], Column]) -> Column:
        """Return the highest anomaly score across change types, applying ``agg_func`` to counts."""

        def deviance(name: str) -> Column:
            actual = agg_func(column(name))
            expected = agg_func(column(f"expected_{name}"))
            lower_bound = expected / self.tolerance
            upper_bound = expected * self.tolerance
            clamped = F.greatest(lower_bound, F.least(actual, upper_bound))
            half_deviance = (
                F.when(actual > 0, actual * F.log(actual / clamped)).otherwise(0)
                - actual
                + clamped
            )
            return F.sqrt(F.greatest(2 * half_deviance, F.lit(0)))

        return F.greatest(*map(deviance, _COUNTED_ACTIONS))

    def _group(self) -> Column:
        """Return a change's group: the member's previous group, or its new group for an insert."""
        return F.coalesce(BEFORE, AFTER)[self.by].alias(self.by)

    @staticmethod
    def _counts(prefix: str = "") -> list[Column]:
        return [
            F.count_if(column(ACTION) == action).alias(prefix + name)
            for name, action in _COUNTED_ACTIONS.items()
        ]
