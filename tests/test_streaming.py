"""Tests that streaming results are unaffected by micro-batch boundaries and replays."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dimhistory import FolderHistory, FolderTable, Loader
from dimhistory.operators.feed import is_valid_change
from dimhistory.plans import loads_sql, streams, streams_sql
from dimhistory.plans.workforce import EMPLOYEE_SPEC, FEED_SPEC, read_table
from dimhistory.runtime import create_small_dataframe
from dimhistory.streaming.copies import deduplicate_stream
from dimhistory.streaming.history import ChangeHistoryStream
from dimhistory.streaming.runner import StreamRunConfig, replay_as_stream
from dimhistory.streaming.sinks import (
    AppendOnlyTable,
    TotalsTable,
    UpsertTable,
    compute_key_bucket,
)
from dimhistory.streaming.snapshots import SnapshotStream
from tests.support import (
    OPEN_END,
    SNAPSHOT_SCHEMA,
    SPEC,
    T0,
    T1,
    bag,
    run_sql,
    override_setting,
)


@pytest.mark.parametrize(
    "plan, sql",
    [
        (streams.stream_snapshot_loads, loads_sql.CATCH_UP_HISTORY),
        (streams.stream_csv_ingest, streams_sql.STREAM_CSV_INGEST),
        (streams.stream_change_history, streams_sql.STREAM_CHANGE_HISTORY),
        (streams.stream_current_state, streams_sql.STREAM_CURRENT_STATE),
        (streams.stream_feed_monitor, streams_sql.STREAM_FEED_MONITOR),
        (streams.stream_change_bursts, streams_sql.STREAM_CHANGE_BURSTS),
        (streams.stream_timesheet_minutes, streams_sql.STREAM_TIMESHEET_MINUTES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_batch_replay_is_idempotent_on_crash_after_sink_write(
    spark, small_tables, plan, sql
):
    original_start = StreamRunConfig.start
    processed_batch_ids = []

    def start_with_retry(run_config, stream, on_batch, mode="append"):
        def crash_once(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise ConnectionError

        try:
            query = original_start(run_config, stream, crash_once, mode)
            query.awaitTermination()
            return query
        except StreamingQueryException:
            return original_start(run_config, stream, crash_once, mode)

    with patch.object(StreamRunConfig, "start", start_with_retry):
        result_df = plan(spark, small_tables)
    assert processed_batch_ids[:3] == [0, 1, 1]
    assert bag(result_df) == bag(run_sql(small_tables, sql).fetchall())


def test_change_history_handles_out_of_order_batches(spark, awkward_tables, tmp_path):
    changes_df = read_table(spark, awkward_tables, "employee_changes")
    job = ChangeHistoryStream(spark, str(tmp_path), EMPLOYEE_SPEC, FEED_SPEC)
    for batch_id, batch_df in enumerate(changes_df.randomSplit([1.0] * 7, seed=3)):
        job.on_batch(batch_df, batch_id)
    expected = run_sql(awkward_tables, streams_sql.STREAM_CHANGE_HISTORY).fetchall()
    assert bag(job.history()) == bag(expected)
    assert bag(job.quarantine.read()) == bag(
        changes_df.where(~is_valid_change(EMPLOYEE_SPEC.keys, FEED_SPEC))
    )


def test_deduplicates_across_batches_and_restarts(spark, tmp_path):
    output_batches = []
    for batch_values in ([1, 1, None, 2], [2, None, 3], [1, 4, 4]):
        input_df = create_small_dataframe(
            spark, [(value,) for value in batch_values], "value long"
        )
        input_df.write.parquet(f"{tmp_path}/in", mode="append")
        stream = deduplicate_stream(
            spark.readStream.schema(input_df.schema).parquet(f"{tmp_path}/in")
        )
        run_config = StreamRunConfig(f"{tmp_path}/checkpoint")
        run_config.start(
            stream, lambda df, _: output_batches.append(bag(df)), "update"
        ).awaitTermination()
    assert output_batches == [bag([(1,), (None,), (2,)]), bag([(3,)]), bag([(4,)])]


def test_state_is_checkpointed_as_full_snapshots_without_changelogs(spark, tmp_path):
    run_config = StreamRunConfig(f"{tmp_path}/checkpoint", partitions=1)
    for version in (1, 2):
        spark.range(version * 10).write.parquet(f"{tmp_path}/in", mode="append")
        stream = deduplicate_stream(
            spark.readStream.schema("id long").parquet(f"{tmp_path}/in")
        )
        run_config.start(
            stream, lambda df, _: df.collect(), "update"
        ).awaitTermination()
        assert list(tmp_path.glob(f"checkpoint/state/**/{version}.zip"))
        assert not list(tmp_path.glob("checkpoint/state/**/*.changelog"))


def test_replay_orders_batches_by_arrival_time_with_nulls_first(spark):
    input_df = spark.range(10).selectExpr(
        "id", "date_add('2024-01-01', int(nullif(id, 0))) AS day"
    )
    output_batches = []

    def start_query(stream, run_config):
        return run_config.start(
            stream,
            lambda df, _: output_batches.append(sorted(r.id for r in df.collect())),
        )

    replay_as_stream(input_df, "day", start_query)
    assert output_batches == [[0], [1, 2, 3], [4, 5, 6], [7, 8, 9]]


def test_multi_batch_snapshot_is_merged_only_when_complete(spark, tmp_path):
    target = FolderHistory(spark, f"{tmp_path}/history", SPEC)
    loader = Loader(target, FolderTable(spark, f"{tmp_path}/quarantine"))
    job = SnapshotStream(loader, "day", FolderTable(spark, f"{tmp_path}/pending"))

    def process_batch(batch_id, *day_key_pairs):
        rows = [(day, key, "", "", "") for day, key in day_key_pairs]
        job.on_batch(
            create_small_dataframe(spark, rows, f"day string, {SNAPSHOT_SCHEMA}"),
            batch_id,
        )

    process_batch(0, (T0, 1))
    assert not target.exists()
    process_batch(1, (T0, 2), (T0, 3), (T1, 1))
    process_batch(2, (T1, 2))
    assert target.loads == [T0]
    process_batch(3, (T0, 4))
    assert loader.quarantine.read().collect() == [(4, "", "", "", T0, 1, "TOO_LATE")]
    job.seal()
    assert dict(target.read().select("id", "expiration_date").collect()) == {
        1: OPEN_END,
        2: OPEN_END,
        3: T1,
    }
    assert not job.pending.commit.parts


def test_compaction_preserves_results_with_replayed_batches(spark, tmp_path):
    totals_table = TotalsTable(spark, f"{tmp_path}/totals", ["key"], compact_every=1)
    upsert_table = UpsertTable(
        spark, f"{tmp_path}/current", ["key"], 1, clustered_by=["key"]
    )
    batches = [[("a", 1), (None, 1)], [("a", 2), ("b", 2)], [("b", 0), (None, 4)]]
    for batch_id in (0, 1, 1, 2, 2):
        batch_df = create_small_dataframe(
            spark, batches[batch_id], "key string, n long"
        )
        totals_table.add(batch_df, batch_id)
        upsert_table.upsert(batch_df, batch_id, deleted=F.col("n") == 0)
    assert dict(totals_table.read().collect()) == {"a": 3, "b": 2, None: 5}
    assert dict(upsert_table.read().collect()) == {"a": 2, None: 4}
    assert len(FolderTable(spark, f"{tmp_path}/totals").commit.parts) == 2


def test_append_only_table_limits_part_count_and_prunes_by_key_bucket(spark, tmp_path):
    log = AppendOnlyTable(spark, str(tmp_path), ["key"], ["id"])
    table = FolderTable(spark, str(tmp_path))
    input_df = spark.range(40_000, numPartitions=1).selectExpr("id", "id % 5000 AS key")
    with override_setting(spark, "parquet.page.row.count.limit", "100"):
        for batch_id in [*range(7), *range(6, 40)]:
            log.append(input_df.where(f"id div 1000 = {batch_id}"), batch_id)
            assert len(table.commit.parts) <= 11
    assert bag(log.read()) == bag(input_df)

    expected_df = input_df.where("key = 7")
    bucket_df = log.read([expected_df.select(compute_key_bucket(["key"])).first()[0]])
    assert bag(expected_df) <= bag(bucket_df)
    scan = bucket_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 4000
