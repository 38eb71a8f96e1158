"""Tests for load job guarantees: validation, quarantine, failure recovery and write efficiency."""

from dataclasses import replace
from datetime import UTC, datetime
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from dimhistory import (
    DamagedHistory,
    FeedSpec,
    FolderHistory,
    FolderTable,
    Loader,
    RejectedRows,
    SchemaMismatch,
    StaleLoad,
    TableHistory,
    TooManyDeletes,
)
from dimhistory.functions.times import moment_text
from dimhistory.jobs.series import load_on_arrival, load_series, load_atomically
from dimhistory.runtime import (
    checkpoint,
    checkpoint_with_count,
    materialize_if_mutable,
    create_small_dataframe,
)
from dimhistory.sources.tables import MirroredTable, StagedTable
from tests.support import (
    OPEN_END,
    HISTORY_SCHEMA,
    SNAPSHOT_SCHEMA,
    SPEC,
    T0,
    T1,
    T2,
    bag,
)


def make_employee_snapshot(spark, **roles):
    """Build a synthetic snapshot in which employee ``e<n>`` has id n."""
    rows = [(int(name[1:]), name, "Acme", role) for name, role in roles.items()]
    return create_small_dataframe(spark, rows, SNAPSHOT_SCHEMA)


def make_monthly_snapshots(spark, *snapshot_dfs):
    rows = [
        (snapshot_time, *row)
        for snapshot_time, df in zip((T0, T1, T2), snapshot_dfs)
        for row in df.collect()
    ]
    return create_small_dataframe(spark, rows, f"day string, {SNAPSHOT_SCHEMA}")


def make_folder_loader(spark, base_dir):
    target = FolderHistory(spark, f"{base_dir}/history", SPEC)
    return Loader(target, FolderTable(spark, f"{base_dir}/quarantine"))


@pytest.fixture
def loader(spark, tmp_path):
    return make_folder_loader(spark, tmp_path)


def test_rejected_loads_leave_target_unchanged(spark, loader):
    roles = {f"e{key}": "Chef" for key in range(5)}
    loader.load(make_employee_snapshot(spark, **roles), T1)
    initial_commit = loader.target.table.commit
    changed_df = make_employee_snapshot(spark, **roles | {"e0": "Lead"})

    with pytest.raises(StaleLoad):
        loader.load(changed_df, T1)
    with pytest.raises(RejectedRows):
        replace(loader, quarantine=None).load(
            changed_df.union(make_employee_snapshot(spark, e0="Cook")), T2
        )
    with pytest.raises(SchemaMismatch):
        loader.load(changed_df.drop("name"), T2)
    delete_limited_loader = replace(loader, max_delete_share=0.2)
    with pytest.raises(TooManyDeletes, match="2 of 5"):
        delete_limited_loader.load(changed_df.where("id < 3"), T2)

    loader.target.publish()
    assert loader.target.table.commit == initial_commit
    assert delete_limited_loader.load(changed_df.where("id < 4"), T2).deleted == 1


def test_rerun_does_not_duplicate_versions_or_rejected_rows(spark, loader):
    rows = [
        (1, "a", "", ""),
        (2, "a", "", ""),
        (2, "b", "", ""),
        *[(None, "a", "", "")] * 2,
    ]
    for _ in range(2):
        loader.load(create_small_dataframe(spark, rows, SNAPSHOT_SCHEMA), T0)
    assert bag(loader.target.read()) == bag([(*rows[0], 1, T0, OPEN_END, True)])
    assert bag(loader.quarantine.read()) == bag(
        [
            (*rows[1], T0, 1, "CONFLICT"),
            (*rows[2], T0, 1, "CONFLICT"),
            (*rows[3], T0, 2, "NULL_KEY"),
        ]
    )


def test_load_time_defaults_to_single_current_utc_timestamp(spark, loader):
    start_time = moment_text(datetime.now(UTC))
    loader.load(make_employee_snapshot(spark, e1="Chef", e2="Cook"))
    (load_time,) = {row.effective_date for row in loader.target.read().collect()}
    assert start_time <= load_time <= moment_text(datetime.now(UTC))


def test_closed_versions_are_neither_read_nor_rewritten(spark, loader):
    history_rows = [
        (1, "e1", "Acme", "Cook", 9, T0, T1, False),
        (1, "e1", "Acme", "Chef", 2, T1, OPEN_END, True),
    ]
    loader.target.replace(create_small_dataframe(spark, history_rows, HISTORY_SCHEMA))
    closed_files = set(loader.target.read().inputFiles()) - set(
        loader.target.live().inputFiles()
    )

    with patch.object(
        FolderHistory, "read", side_effect=AssertionError("read all versions")
    ):
        loader.load(make_employee_snapshot(spark, e1="Lead"), T2)

    assert closed_files and closed_files < set(loader.target.read().inputFiles())
    assert sorted(row.sk_id for row in loader.target.read().collect()) == [2, 9, 10]


def test_new_column_is_null_in_older_versions(spark, loader, tmp_path):
    loader.load(make_employee_snapshot(spark, e1="Cook", e2="Cook"), T0)
    loader.load(make_employee_snapshot(spark, e1="Chef", e2="Cook"), T1)
    with_grade_df = make_employee_snapshot(spark, e1="Chef", e2="Cook").selectExpr(
        "nullif(id, 2) AS grade", "*"
    )
    target = FolderHistory(
        spark, f"{tmp_path}/history", replace(SPEC, tracked=["role", "grade"])
    )
    with pytest.raises(SchemaMismatch, match="grade"):
        Loader(target).load(with_grade_df, T2)
    Loader(target, allow_new_columns=True).load(with_grade_df, T2)
    assert bag(target.read().select("sk_id", "grade", "flag")) == bag(
        [(1, None, False), (2, None, True), (3, None, False), (4, 1, True)]
    )


def test_fractional_second_snapshots_are_rejected_not_treated_as_empty(spark, loader):
    snapshots_df = make_employee_snapshot(spark, e1="Cook").selectExpr(
        "*", f"TIMESTAMP_NTZ '{T0}.5' AS day"
    )
    with pytest.raises(ValueError, match="whole seconds"):
        load_series(loader, snapshots_df, "day")


def test_rejects_history_with_null_current_flag(spark, loader, tmp_path):
    invalid_df = create_small_dataframe(
        spark, [(1, "", "", "", 1, T0, OPEN_END, None)], HISTORY_SCHEMA
    )
    with pytest.raises(DamagedHistory):
        loader.target.replace(invalid_df)
    table = FolderTable(spark, f"{tmp_path}/plain")
    table.overwrite(invalid_df)
    with pytest.raises(DamagedHistory):
        Loader(TableHistory(table, SPEC)).load(
            make_employee_snapshot(spark, e1="Chef"), T1
        )


@pytest.mark.parametrize(
    "step", ["write_text", "rename"], ids=["before_draft", "before_publish"]
)
def test_load_series_resumes_after_failure(spark, loader, tmp_path, step):
    snapshots_df = make_monthly_snapshots(
        spark,
        make_employee_snapshot(spark, e1="Cook"),
        make_employee_snapshot(spark, e1="Chef", e2="Cook"),
    )
    load_series(loader, snapshots_df.where(f"day = '{T0}'"), "day")
    with patch(f"dimhistory.files.Folder.{step}", side_effect=OSError), pytest.raises(
        OSError
    ):
        load_series(loader, snapshots_df, "day")

    restarted_loader = make_folder_loader(spark, tmp_path)
    assert bag(restarted_loader.target.read()) == bag(
        [(1, "e1", "Acme", "Cook", 1, T0, OPEN_END, True)]
    )
    for _ in range(2):
        load_series(restarted_loader, snapshots_df, "day")
        assert (
            restarted_loader.target.loads,
            restarted_loader.target.table.commit.number,
        ) == ([T0, T1], 2)
    keys_df = restarted_loader.target.read().select("id", "sk_id", "flag")
    assert bag(keys_df) == bag([(1, 1, False), (2, 2, True), (1, 3, True)])


def test_task_retries_do_not_affect_surrogate_keys_or_counts(spark, loader):
    def fail_on_first_attempt(key):
        if key % 100 == 50 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return "Cook"

    role = F.udf(fail_on_first_attempt, "string", useArrow=False)("id")
    snapshot_df = spark.range(400).withColumns({"company": F.lit("Acme"), "role": role})
    assert loader.load(snapshot_df, T0).inserted == 400
    assert dict(loader.target.read().select("id", "sk_id").collect()) == {
        key: key + 1 for key in range(400)
    }
    assert checkpoint_with_count(snapshot_df)[1] == 400


def test_splice_preserves_surrogate_keys_and_does_not_reuse_deleted_keys(spark, loader):
    snapshots_df = make_monthly_snapshots(
        spark,
        make_employee_snapshot(spark, e1="Cook", e2="Cook"),
        make_employee_snapshot(spark, e1="Cook", e2="Chef"),
        make_employee_snapshot(spark, e1="Lead", e2="Chef"),
    )
    for snapshot_time in (T0, T2, T1):
        loader.splice(snapshots_df, "day", snapshot_time)
    # Surrogate key 4 belonged to a version of id 2 that the late-arriving snapshot backdated.
    versions_df = loader.target.read().select(
        "id", "sk_id", "effective_date", "expiration_date"
    )
    assert bag(versions_df) == bag(
        [(1, 1, T0, T2), (2, 2, T0, T1), (1, 3, T2, OPEN_END), (2, 5, T1, OPEN_END)]
    )


def test_rejects_splice_that_would_lose_versions(spark, loader):
    snapshots_df = make_monthly_snapshots(
        spark,
        *(make_employee_snapshot(spark, e1=role) for role in ("Cook", "Chef", "Lead")),
    )
    loader.target.replace(
        create_small_dataframe(
            spark, [(9, "", "", "", 1, T1, OPEN_END, True)], HISTORY_SCHEMA
        )
    )
    loader.splice(snapshots_df, "day", T2)
    with pytest.raises(StaleLoad, match="without the snapshots"):
        loader.splice(snapshots_df.where(f"day = '{T0}'"), "day", T0)
    with pytest.raises(StaleLoad, match="from no snapshot"):
        loader.splice(snapshots_df, "day", T0)


def test_catch_up_commits_once_and_is_idempotent(spark, loader):
    snapshots_df = make_monthly_snapshots(
        spark,
        make_employee_snapshot(spark, e1="Cook"),
        make_employee_snapshot(spark, e1="Chef"),
    )
    for _ in range(2):
        loader.catch_up(snapshots_df, "day")
        assert (loader.target.loads, loader.target.table.commit.number) == ([T0, T1], 1)


def test_apply_feed_quarantines_invalid_and_stale_changes(spark, loader):
    loader.target.replace(
        create_small_dataframe(
            spark, [(1, "", "", "Cook", 1, T1, OPEN_END, True)], HISTORY_SCHEMA
        )
    )
    t1, t2 = map(datetime.fromisoformat, (T1, T2))
    changes = [(1, "UPDATE", t1), (2, "update", t2), (3, "UPDATE", t2)]
    schema = f"change_id long, op string, changed_at timestamp_ntz, {SNAPSHOT_SCHEMA}"
    feed_df = create_small_dataframe(
        spark, [(*change, 1, "", "", "Chef") for change in changes], schema
    )
    assert loader.apply_feed(feed_df, FeedSpec(), "feed").updated == 1
    rejected_df = loader.quarantine.read().select("change_id", "__fault")
    assert bag(rejected_df) == bag([(1, "TOO_OLD"), (2, "UNUSABLE")])


def test_mirrored_target_is_rebuilt_from_replica(spark, tmp_path):
    target = FolderTable(spark, f"{tmp_path}/target")
    replica = FolderTable(spark, f"{tmp_path}/copy")
    table = MirroredTable(target, replica)
    loader = Loader(
        TableHistory(StagedTable(table, FolderTable(spark, str(tmp_path))), SPEC)
    )
    loader.load(make_employee_snapshot(spark, e1="Cook"), T0)
    table.target.overwrite(table.target.read().limit(0))
    loader.load(make_employee_snapshot(spark, e1="Chef"), T1)
    assert table.target.read().count() == 2
    assert bag(table.copy.read()) == bag(table.target.read())


def test_load_without_changes_writes_no_rows(spark, loader, tmp_path):
    remote_table = FolderTable(spark, f"{tmp_path}/store")
    remote_loader = Loader(
        TableHistory(StagedTable(remote_table, FolderTable(spark, str(tmp_path))), SPEC)
    )
    for current_loader, table in (
        (loader, loader.target.table),
        (remote_loader, remote_table),
    ):
        current_loader.load(make_employee_snapshot(spark, e1="Cook"), T0)
        initial_parts = table.commit.parts
        assert (
            current_loader.load(make_employee_snapshot(spark, e1="Cook"), T1).unchanged
            == 1
        )
        assert (
            table.commit.parts == initial_parts
            and current_loader.target.read().count() == 1
        )
    assert loader.target.loads == [T0, T1]


def test_materializes_only_mutable_sources(spark, small_tables):
    parquet_df = spark.read.parquet(f"{small_tables}/employees.parquet").where("id > 0")
    for immutable_df in (
        parquet_df,
        checkpoint(parquet_df),
        make_employee_snapshot(spark, e1="Cook"),
    ):
        assert materialize_if_mutable(immutable_df) is immutable_df
    for expression in (F.rand(), F.current_timestamp()):
        nondeterministic_df = parquet_df.withColumn("value", expression)
        assert materialize_if_mutable(nondeterministic_df) is not nondeterministic_df


@pytest.mark.parametrize("failure", ["refusal", "stop while publishing"])
def test_multi_dimension_load_is_atomic(spark, tmp_path, failure):
    def make_loaders():
        staged_table = StagedTable(
            *(FolderTable(spark, f"{tmp_path}/{name}") for name in ("db", "stage"))
        )
        return [
            make_folder_loader(spark, tmp_path),
            Loader(TableHistory(staged_table, SPEC)),
        ]

    def run_loads(load_time, *snapshot_dfs):
        load_atomically(
            spark, dict(zip("ab", zip(make_loaders(), snapshot_dfs))), load_time
        )

    cook_df = make_employee_snapshot(spark, e1="Cook")
    chef_df = make_employee_snapshot(spark, e1="Chef")
    run_loads(T0, cook_df, cook_df)
    if failure == "refusal":
        for snapshot_dfs in (
            (chef_df, chef_df.drop("name")),
            (chef_df.drop("name"), chef_df),
        ):
            with pytest.raises(SchemaMismatch):
                run_loads(T1, *snapshot_dfs)
    else:
        with patch(
            "dimhistory.files.Folder.rename", side_effect=OSError
        ), pytest.raises(OSError):
            run_loads(T1, chef_df, chef_df)
    run_loads(T2, *[make_employee_snapshot(spark, e1="Lead")] * 2)
    for restarted_loader in make_loaders():
        effective_dates = {
            row.effective_date for row in restarted_loader.target.read().collect()
        }
        assert effective_dates == ({T0, T2} if failure == "refusal" else {T0, T1, T2})


def test_load_log_after_restart_or_rerun_matches_uninterrupted_run(spark, tmp_path):
    snapshots_df = make_monthly_snapshots(
        spark,
        *(make_employee_snapshot(spark, e1=role) for role in ("Cook", "Chef", "Lead")),
    )
    rows = [(i, snapshot_time, i) for i, snapshot_time in enumerate([T0, T2, T1, T2])]
    deliveries_df = create_small_dataframe(
        spark, rows, "delivery_id long, day string, received_at long"
    )

    def run_loads():
        return load_on_arrival(
            make_folder_loader(spark, tmp_path), snapshots_df, "day", deliveries_df
        )

    original_stage = Loader.stage

    def fail_before_publish(loader, snapshot_df, load_time, **kwargs):
        counts = original_stage(loader, snapshot_df, load_time, **kwargs)
        if load_time == T2:
            raise ConnectionError
        return counts

    with patch.object(Loader, "stage", fail_before_publish), pytest.raises(
        ConnectionError
    ):
        run_loads()
    expected = [
        (0, T0, "LOADED", 1, 0, 0, 0, 0, 1),
        (1, T2, "LOADED", 0, 1, 0, 0, 0, 2),
        (2, T1, "REFUSED", *[None] * 6),
        (3, T2, "REFUSED", *[None] * 6),
    ]
    assert bag(run_loads()) == bag(run_loads()) == bag(expected)


def test_missing_column_keeps_stored_values_and_is_not_compared(spark, loader):
    loader.load(make_employee_snapshot(spark, e1="Cook", e2="Cook"), T0)
    without_company_df = make_employee_snapshot(spark, e1="Chef", e2="Cook").drop(
        "company"
    )
    with pytest.raises(SchemaMismatch, match="company"):
        loader.load(without_company_df, T1)
    replace(loader, allow_missing_columns=True).load(without_company_df, T1)
    history_df = loader.target.read().select("sk_id", "company", "flag")
    assert bag(history_df) == bag(
        [(1, "Acme", False), (2, "Acme", True), (3, None, True)]
    )


def test_load_checkpoints_once(spark, loader):
    dataframe_cls = type(spark.range(0))
    for load_time, role in ((T0, "Cook"), (T1, "Chef")):
        with patch.object(
            dataframe_cls,
            "checkpoint",
            autospec=True,
            side_effect=dataframe_cls.checkpoint,
        ) as checkpoint_spy:
            loader.load(make_employee_snapshot(spark, e1=role), load_time)
        assert checkpoint_spy.call_count == 1
