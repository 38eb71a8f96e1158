"""Tests for maintenance jobs: idempotency, failure recovery and resulting table state."""

from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from dimhistory import FactSpec, FolderHistory, FolderTable, Loader, plan_merge
from dimhistory.jobs import maintenance
from dimhistory.runtime import checkpoint, create_small_dataframe
from dimhistory.sources import folder
from tests.support import (
    OPEN_END,
    HISTORY_SCHEMA,
    SNAPSHOT_SCHEMA,
    SPEC,
    T0,
    T1,
    T2,
    T3,
    bag,
)

OLD = "2021-06-01 00:00:00"
OLDER = "2020-06-01 00:00:00"

# Synthetic employees: Ana left long ago, and Bo changed role.
VERSIONS = [
    (1, "Ana", "Acme", "Cook", 1, "2020-01-01 00:00:00", OLDER, False),
    (1, "Ana", "Acme", "Chef", 2, OLDER, OLD, False),
    (2, "Bo", "Birch", "Cook", 3, T0, T1, False),
    (2, "Bo", "Birch", "Chef", 4, T1, OPEN_END, True),
]


@pytest.fixture
def target(spark, tmp_path):
    history = FolderHistory(spark, f"{tmp_path}/history", SPEC)
    history.replace(create_small_dataframe(spark, VERSIONS, HISTORY_SCHEMA))
    return history


def test_upsert_versions_is_idempotent(spark, target):
    snapshot_df = create_small_dataframe(
        spark, [(2, "Bo", "Elm", "Chef"), (3, "Cy", "Elm", "Cook")], SNAPSHOT_SCHEMA
    )
    revision = plan_merge(target.read(), snapshot_df, SPEC, T2)
    delta_df = checkpoint(revision.delta())
    expected = bag(revision.history())
    for _ in range(2):
        maintenance.upsert_versions(target, delta_df, T2)
        assert bag(target.read()) == expected


def test_reload_after_rollback_assigns_new_surrogate_keys(spark, target):
    snapshot_df = create_small_dataframe(
        spark, [(2, "Bo", "Elm", "Chef")], SNAPSHOT_SCHEMA
    )
    Loader(target).load(snapshot_df, T3)
    for _ in range(2):
        maintenance.roll_back(target, T1)
        assert bag(target.read()) == bag(VERSIONS)
    Loader(target).load(snapshot_df, T2)
    assert target.loads == [T2]
    assert target.live().first().sk_id == 6


def test_archiving_resumes_after_failure_without_duplicates(spark, target, tmp_path):
    archive = FolderTable(spark, f"{tmp_path}/archive")
    with patch.object(FolderHistory, "replace", side_effect=OSError), pytest.raises(
        OSError
    ):
        maintenance.archive_closed(target, archive, T0)
    assert bag(target.read()) == bag(VERSIONS)
    for _ in range(2):
        maintenance.archive_closed(target, archive, T0)
        assert bag(archive.read()) == bag(
            [(*VERSIONS[0], "2020"), (*VERSIONS[1], "2021")]
        )
        assert bag(target.read()) == bag(VERSIONS[2:])
    assert sorted(archive.commit.parts) == ["2020-1", "2021-1"]


def read_names_on_disk(path):
    files = path.rglob("*.parquet")
    return {
        name
        for file in files
        for name in pq.ParquetFile(file).read()["name"].to_pylist()
    }


def erase_departed_with_new_target(spark, tmp_path):
    target = FolderHistory(spark, f"{tmp_path}/history", SPEC)
    return maintenance.erase_departed_keys(
        target, create_small_dataframe(spark, [], SNAPSHOT_SCHEMA), ["name"], T0
    )


@pytest.mark.parametrize("archived_before", [None, "2021-01-01", T2])
def test_erasure_purges_names_from_files_written_by_current_run(
    spark, target, tmp_path, archived_before
):
    archive = FolderTable(spark, f"{tmp_path}/archive")
    if archived_before:
        maintenance.archive_closed(target, archive, archived_before)
    erased_df, paths_to_delete = erase_departed_with_new_target(spark, tmp_path)
    assert [row.id for row in erased_df.collect()] == [1] and not paths_to_delete
    assert read_names_on_disk(tmp_path) == {None, "Bo"}
    assert (
        target.read().count() + (archive.read().count() if archived_before else 0) == 4
    )


def test_erasure_lists_but_does_not_delete_files_from_earlier_runs(
    spark, target, tmp_path
):
    maintenance.archive_closed(target, FolderTable(spark, f"{tmp_path}/archive"), T0)
    with patch.dict(folder._written_paths_by_table, clear=True):
        _, paths_to_delete = erase_departed_with_new_target(spark, tmp_path)
    data_dirs = tmp_path.glob("*/data/*")
    paths_with_erased_name = {
        f"file:{path}" for path in data_dirs if "Ana" in read_names_on_disk(path)
    }
    assert len(paths_with_erased_name) == 2 and paths_with_erased_name <= set(
        paths_to_delete
    )


def add_placeholders(spark, target, inferred_table):
    rows = [(1, 9, datetime(2024, 1, 1, 0, 0, 0, 999)), (2, 1, None), (3, None, None)]
    facts_df = create_small_dataframe(
        spark, rows, "entry long, who long, at timestamp_ntz"
    )
    return maintenance.add_placeholders(
        target, facts_df, FactSpec("entry", ["who"], "at"), T2, inferred_table
    )


def test_add_placeholders_is_idempotent_and_skips_archived_keys(
    spark, target, tmp_path
):
    inferred_table = FolderTable(spark, f"{tmp_path}/inferred")
    maintenance.archive_closed(target, FolderTable(spark, f"{tmp_path}/archive"), T0)
    assert [add_placeholders(spark, target, inferred_table).count() for _ in "12"] == [
        1,
        0,
    ]
    assert bag(target.read()) == bag(
        [*VERSIONS[2:], (9, None, None, None, 5, T0, OPEN_END, True)]
    )


def test_complete_placeholders_updates_only_inferred_members(spark, target, tmp_path):
    inferred_table = FolderTable(spark, f"{tmp_path}/inferred")
    non_inferred_row = (1, None, None, None, 1, OLDER, OPEN_END, True)
    target.replace(create_small_dataframe(spark, [non_inferred_row], HISTORY_SCHEMA))
    add_placeholders(spark, target, inferred_table)
    snapshot_rows = [(1, "Ana", "Acme", "Chef"), (9, "Ida", "Elm", "Cook")]
    maintenance.complete_placeholders(
        target,
        create_small_dataframe(spark, snapshot_rows, SNAPSHOT_SCHEMA),
        inferred_table,
    )
    assert bag(target.read()) == bag(
        [non_inferred_row, (*snapshot_rows[1], 5, T0, OPEN_END, True)]
    )
    assert inferred_table.read().isEmpty()


def test_retract_load_repairs_history_and_does_not_reuse_surrogate_keys(
    spark, tmp_path
):
    target = FolderHistory(spark, f"{tmp_path}/history", SPEC)
    removed_table = FolderTable(spark, f"{tmp_path}/removed")
    ana = (1, "Ana", "Acme", "Cook")
    bo = (2, "Bo", "Elm", "Cook")
    for load_time, rows in ((T0, [ana]), (T1, [bo]), (T2, [ana])):
        Loader(target).load(
            create_small_dataframe(spark, rows, SNAPSHOT_SCHEMA), load_time
        )
    for _ in range(2):
        maintenance.retract_load(target, T1, removed_table)
        assert bag(target.read()) == bag([(*ana, 1, T0, OPEN_END, True)])
        assert bag(removed_table.read()) == bag(
            [(*bo, 2, T1, T2, False, None), (*ana, 3, T2, OPEN_END, True, 1)]
        )
    Loader(target).load(create_small_dataframe(spark, [ana, bo], SNAPSHOT_SCHEMA), T3)
    assert dict(target.read().select("id", "sk_id").collect()) == {1: 1, 2: 4}
    maintenance.retract_load(target, T3, removed_table)
    assert (target.loads, target.read().count()) == ([T0, T2], 1)


def test_compaction_maps_each_surrogate_key_to_retained_key(spark, target, tmp_path):
    compacted_table, key_map_table = (
        FolderTable(spark, f"{tmp_path}/{name}") for name in ("rows", "keys")
    )
    maintenance.compact(
        target.read(), SPEC, ["company"], compacted_table, key_map_table
    )
    assert dict(key_map_table.read().collect()) == {1: 1, 2: 1, 3: 3, 4: 3}
