"""Multi-snapshot loads: catch up after an outage or backfill a late-arriving snapshot."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.errors import StaleLoad
from dimhistory.functions.columns import column, columns, project_like, union_all
from dimhistory.functions.times import format_time
from dimhistory.operators.changes import ACTION, AFTER, OPEN_COUNT
from dimhistory.operators.events import get_state_transitions, with_stored_state
from dimhistory.operators.merge import validate_source_schema
from dimhistory.operators.numbering import add_row_numbers
from dimhistory.operators.ordered import SkewAwareWindow, lead_value
from dimhistory.operators.revision import EVENT_TIME, MergePlan
from dimhistory.operators.screening import (
    REJECT_REASON,
    SOURCE_ROW,
    validate_snapshot,
    prune_hot_key_rows,
)
from dimhistory.operators.versions import get_closed_versions, roll_back
from dimhistory.runtime import checkpoint
from dimhistory.spec import DimensionSpec

# Allows ten years of hourly snapshots, but catches a timestamp column that varies per row.
_MAX_SNAPSHOTS = 100_000


def get_snapshot_times(snapshots: DataFrame, taken_at: str) -> list[str]:
    """Return the distinct snapshot times in ascending order."""
    raw_time = column(taken_at)
    formatted_time = format_time(column(taken_at))
    # ``taken`` filters on the formatted time, so it must round-trip or the snapshot looks empty.
    is_exact = formatted_time.cast(snapshots.schema[taken_at].dataType) == raw_time
    times = snapshots.select(raw_time).distinct().select(formatted_time, is_exact)
    rows = times.orderBy(formatted_time).limit(_MAX_SNAPSHOTS + 1).collect()
    if len(rows) > _MAX_SNAPSHOTS:
        raise ValueError(
            f"{taken_at} has over {_MAX_SNAPSHOTS} values, so it names no snapshots"
        )
    if not all(exact for _, exact in rows):
        raise ValueError(
            f"{taken_at} must hold a date, or a time in whole seconds, in every row"
        )
    return sorted(text for text, _ in rows)


def taken(snapshots: DataFrame, taken_at: str, times: Sequence[str]) -> DataFrame:
    """Filter to the snapshots at ``times``. The predicate is pushed down for partition pruning."""
    data_type = snapshots.schema[taken_at].dataType
    return snapshots.where(
        column(taken_at).isin([F.lit(time).cast(data_type) for time in times])
    )


def get_snapshot_at(snapshots: DataFrame, taken_at: str, time: str) -> DataFrame:
    """Return the source rows of the snapshot taken at ``time``."""
    return taken(snapshots, taken_at, [time]).drop(taken_at)


def iter_snapshots(
    snapshots: DataFrame, taken_at: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each snapshot's time and source rows in chronological order."""
    for time in get_snapshot_times(snapshots, taken_at):
        yield time, get_snapshot_at(snapshots, taken_at, time)


def with_load_time(
    snapshots: DataFrame, taken_at: str, spec: DimensionSpec
) -> DataFrame:
    """Replace the ``taken_at`` column with the load time, ``EVENT_TIME``."""
    return snapshots.withColumn(EVENT_TIME, spec.time_of(column(taken_at))).drop(
        taken_at
    )


def plan_backlog(
    history: DataFrame,
    snapshots: DataFrame,
    spec: DimensionSpec,
    times: Sequence[str],
    highest_key: int | None = None,
) -> MergePlan:
    """Build a single-pass plan equivalent to merging a series of full snapshots sequentially.

    The backlog and the open versions are each shuffled once, regardless of the number of
    snapshots. After validation a key has at most one row per snapshot, so there are no hot keys.

    Args:
        snapshots: The rows of all snapshots, as returned by ``with_load_time``.
        times: All snapshot times in ascending order. A time without rows is an empty snapshot.
    """
    validate_source_schema(history, snapshots.drop(EVENT_TIME), spec)
    keys = columns(spec.keys)
    # Validation, the union with the open versions and all window scans reuse this partitioning.
    partitioned = prune_hot_key_rows(
        snapshots, spec.keys, per=[EVENT_TIME]
    ).repartition(*keys)
    validated = validate_snapshot(partitioned, [*spec.keys, EVENT_TIME])
    presence_events = validated.select(
        *keys,
        EVENT_TIME,
        column(SOURCE_ROW).dropFields(EVENT_TIME).alias(AFTER),
        REJECT_REASON,
    )
    events = _with_absence_events(
        with_stored_state(presence_events, history, spec), spec, times
    )
    transitions = get_state_transitions(
        SkewAwareWindow(events, [*spec.keys, REJECT_REASON], [EVENT_TIME]), spec
    )
    return MergePlan(history, transitions, spec, highest_key)


def _with_absence_events(
    presence_events: DataFrame, spec: DimensionSpec, times: Sequence[str]
) -> DataFrame:
    """Add an absence event wherever a key is missing from the next snapshot.

    A rejected key counts as present, so its version is not closed. Its event has a
    ``REJECT_REASON`` and a null ``AFTER``.
    """
    snapshot_times = F.array(*map(spec.at, times))
    # array_position is 1-based and get is 0-based, so this is the next time (the first if null).
    next_time = F.get(
        snapshot_times,
        F.coalesce(F.array_position(snapshot_times, column(EVENT_TIME)), F.lit(0)).cast(
            "int"
        ),
    )
    is_missing_next = next_time.isNotNull() & ~next_time.eqNullSafe(
        column("__next_seen")
    )
    presence_flags = F.when(
        is_missing_next, F.array(F.lit(True), F.lit(False))
    ).otherwise(F.array(F.lit(True)))
    is_present = column("__seen")
    return (
        SkewAwareWindow(presence_events, spec.keys, [EVENT_TIME])
        .scan({"__next_seen": lead_value(column(EVENT_TIME))})
        .frame.withColumn("__seen", F.explode(presence_flags))
        .select(
            *columns(spec.keys),
            F.when(is_present, column(EVENT_TIME))
            .otherwise(next_time)
            .alias(EVENT_TIME),
            F.when(is_present & column(REJECT_REASON).isNull(), column(AFTER)).alias(
                AFTER
            ),
            F.when(is_present, column(OPEN_COUNT)).alias(OPEN_COUNT),
            F.when(is_present, column(REJECT_REASON)).alias(REJECT_REASON),
        )
    )


class Backfill:
    """Rebuilds the history from ``times[0]`` onwards, as if a late snapshot had arrived on time.

    ``snapshots`` and ``times`` cover the late snapshot and all later ones already loaded. These
    must be replayed because the history does not record unchanged rows.
    """

    def __init__(
        self,
        history: DataFrame,
        snapshots: DataFrame,
        spec: DimensionSpec,
        times: Sequence[str],
        highest_key: int,
    ):
        _check_replayable(history, snapshots, spec, times)
        cutoff = datetime.fromisoformat(times[0]) - timedelta(seconds=1)
        self._earlier = roll_back(history, spec, cutoff)
        self._undone = history.where(column(spec.valid_from) > spec.at(cutoff))
        self._highest_key = highest_key
        self.replayed = plan_backlog(self._earlier, snapshots, spec, times)

    def history(self) -> DataFrame:
        """Return the rebuilt history.

        A version with the same business key and start time keeps its surrogate key, so facts
        that reference it stay valid. Other versions get new keys above ``highest_key``.
        """
        spec = self.replayed.spec
        surrogate_key = spec.surrogate_key
        join_keys = [*spec.keys, spec.valid_from]
        existing_keys = self._undone.groupBy(columns(join_keys)).agg(
            F.max(column(surrogate_key)).alias(surrogate_key)
        )
        rebuilt = checkpoint(
            self.replayed.unnumbered().join(existing_keys, join_keys, "left")
        )
        new_versions = rebuilt.where(column(surrogate_key).isNull())
        parts = (
            get_closed_versions(self._earlier, spec),
            self.replayed.formerly_open,
            rebuilt.where(column(surrogate_key).isNotNull()),
            add_row_numbers(
                new_versions,
                [EVENT_TIME, ACTION, *spec.keys],
                surrogate_key,
                self._highest_key,
            ),
        )
        return union_all(*(project_like(part, self._earlier) for part in parts))


def _check_replayable(
    history: DataFrame, snapshots: DataFrame, spec: DimensionSpec, times: Sequence[str]
) -> None:
    """Raise ``StaleLoad`` if replaying these snapshots would lose stored changes."""
    if missing := sorted(set(times) - set(get_snapshot_times(snapshots, EVENT_TIME))):
        raise StaleLoad(
            f"a late snapshot cannot be fitted in without the snapshots of {missing}"
        )
    allowed_bounds = [*map(spec.at, times), spec.open_end]
    has_unmatched_start, has_unmatched_end = (
        (bound > allowed_bounds[0]) & ~bound.isin(allowed_bounds)
        for bound in columns([spec.valid_from, spec.valid_to])
    )
    if not history.where(has_unmatched_start | has_unmatched_end).isEmpty():
        raise StaleLoad(
            f"the history has changes after {times[0]} that came from no snapshot"
        )
