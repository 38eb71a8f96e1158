"""Maintain an SCD Type 2 history from a stream of out-of-order changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimhistory.functions.columns import column, columns, pack_struct
from dimhistory.operators.changes import UPDATE
from dimhistory.operators.feed import is_valid_change, build_versions_from_feed
from dimhistory.operators.skew import join_lookup
from dimhistory.runtime import checkpoint, run_concurrently, observe_metrics, row_weight
from dimhistory.spec import DimensionSpec, FeedSpec
from dimhistory.streaming.runner import StreamRunConfig
from dimhistory.streaming.sinks import AppendOnlyTable, UpsertTable, compute_key_bucket

# Timestamp of a key's earliest change in the batch, at second precision.
_SINCE_COL = "__since"

# The maximum end time ever stored for a version. Unlike the end time itself it never decreases,
# so a filter on it can be applied before the version's stored rows are deduplicated.
_LOOKBACK_COL = "__reach"


@dataclass(frozen=True)
class _AffectedKeys:
    """A batch's keys with their ``_SINCE_COL``, size bound, earliest change time and buckets."""

    keys: DataFrame
    weight: int
    earliest: str | None
    buckets: list[int]


class ChangeHistoryStream:
    """Maintains history, change log and quarantine tables under one directory.

    A late-arriving change can split a version or make a later no-op change significant, so all
    valid changes are logged. Each batch replays the affected keys from their earliest new change
    onward and writes only the versions that differ. The log and history are clustered by key,
    so a batch reads only the buckets that contain its keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: DimensionSpec, feed: FeedSpec
    ):
        self.spec = spec
        self.feed = feed
        self.quarantine = AppendOnlyTable(spark, f"{path}/quarantine")
        self._log = AppendOnlyTable(
            spark, f"{path}/log", spec.keys, [feed.changed_at, feed.change_id]
        )
        version_keys = [*spec.keys, spec.valid_from]
        self._history = UpsertTable(
            spark, f"{path}/history", version_keys, clustered_by=spec.keys
        )

    def start(
        self, changes_df: DataFrame, run_config: StreamRunConfig
    ) -> StreamingQuery:
        return run_config.start(changes_df, self.on_batch)

    def history(self) -> DataFrame:
        """Return all versions so far, each with the ID of the change that opened it."""
        return self._history.read().drop(_LOOKBACK_COL)

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spec = self.spec
        changed_at = column(self.feed.changed_at)
        affected_keys = self._record(batch_df, batch_id)
        recent_df = self._log.read(affected_keys.buckets).where(
            changed_at >= affected_keys.earliest
        )
        changes_df = self._from_since(
            recent_df, spec.time_of(changed_at), affected_keys
        ).drop(_SINCE_COL)
        if self._history.exists():
            stored_df = self._history.read(
                lambda df: self._from_since(df, column(_LOOKBACK_COL), affected_keys),
                before=batch_id,
                buckets=affected_keys.buckets,
            )
            affected_df = checkpoint(
                stored_df.where(column(spec.valid_to) >= column(_SINCE_COL))
            )
            changes_df = changes_df.unionByName(
                self._in_force(affected_df), allowMissingColumns=True
            )
            updates_df = self._differences(affected_df, self._replay(changes_df))
        else:
            updates_df = self._replay(changes_df).withColumn(
                _LOOKBACK_COL, column(spec.valid_to)
            )
        self._history.upsert(
            updates_df, batch_id, deleted=column(spec.current_flag).isNull()
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> _AffectedKeys:
        """Log valid changes, quarantine invalid ones and return the affected keys."""
        keys = columns(self.spec.keys)
        is_valid = is_valid_change(self.spec.keys, self.feed)
        min_changed_at = self.spec.time_of(F.min(column(self.feed.changed_at)))
        valid_df, observation = observe_metrics(
            batch_df.where(is_valid).distinct(),
            weight=F.zeroifnull(F.sum(row_weight(batch_df.select(keys)))),
            earliest=min_changed_at.cast("string"),
            buckets=F.collect_set(compute_key_bucket(self.spec.keys)),
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._log.append(valid_df, batch_id),
            lambda: self.quarantine.append(batch_df.where(~is_valid), batch_id),
        )
        keys = (
            self._log.read_batch(batch_id)
            .groupBy(keys)
            .agg(min_changed_at.alias(_SINCE_COL))
        )
        return _AffectedKeys(keys, **observation.get)

    def _from_since(
        self, df: DataFrame, time_col: Column, affected_keys: _AffectedKeys
    ) -> DataFrame:
        """Return rows of affected keys with ``time_col`` at or after the key's ``_SINCE_COL``."""
        return join_lookup(
            df,
            affected_keys.keys,
            self.spec.keys,
            "inner",
            [self.feed.change_id],
            condition=time_col >= column(_SINCE_COL),
            weight=affected_keys.weight,
        )

    def _in_force(self, affected_df: DataFrame) -> DataFrame:
        """Convert the versions in effect at the start of the replay back into change records."""
        valid_from = column(self.spec.valid_from)
        change_cols = {
            self.feed.operation: F.lit(UPDATE),
            self.feed.changed_at: valid_from.cast("timestamp_ntz"),
        }
        active_df = affected_df.where(valid_from < column(_SINCE_COL))
        return active_df.withColumns(change_cols).drop(
            *self.spec.metadata, _LOOKBACK_COL, _SINCE_COL
        )

    def _replay(self, changes_df: DataFrame) -> DataFrame:
        return build_versions_from_feed(checkpoint(changes_df), self.spec, self.feed)

    def _differences(self, stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
        """Return new or changed versions, plus key-only tombstones for removed versions."""
        version_keys = self._history.keys
        valid_to = self.spec.valid_to
        version_state = pack_struct(
            [self.feed.change_id, valid_to, self.spec.current_flag]
        )
        stored_df = stored_df.select(
            *columns(version_keys), version_state.alias("__stored"), _LOOKBACK_COL
        )
        return (
            rebuilt_df.join(stored_df, version_keys, "full")
            .where(~version_state.eqNullSafe(column("__stored")))
            .select(
                *columns(rebuilt_df.columns),
                F.greatest(column(valid_to), _LOOKBACK_COL).alias(_LOOKBACK_COL),
            )
        )
