"""Test merge semantics with examples and a row-by-row reference model. All people are fictional."""

from dataclasses import replace
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimhistory import (
    DamagedHistory,
    DimensionSpec,
    RejectedRows,
    SchemaMismatch,
    StaleLoad,
    initial_load,
    merge_snapshot,
    plan_merge,
)
from dimhistory.operators.backlog import plan_backlog, with_load_time
from dimhistory.operators.changes import INSERT, UPDATE
from dimhistory.operators.versions import create_empty_history
from dimhistory.runtime import checkpoint, create_small_dataframe
from tests.support import (
    OPEN_END,
    HISTORY_SCHEMA,
    SNAPSHOT_SCHEMA,
    SPEC,
    T0,
    T1,
    T2,
    T3,
    T4,
    TIMES,
    bag,
)


def merge_all_snapshots(spark, snapshots, spec=SPEC):
    history = create_small_dataframe(spark, [], HISTORY_SCHEMA)
    for load_time, rows in zip(TIMES, snapshots):
        snapshot = create_small_dataframe(spark, rows, SNAPSHOT_SCHEMA)
        history = checkpoint(merge_snapshot(history, snapshot, spec, load_time))
    return history


def compute_expected_versions(snapshots):
    versions, current = [], {}
    for load_time, rows in zip(TIMES, snapshots):
        rows_by_key, upserts = {}, []
        for row in rows:
            rows_by_key.setdefault(row[0], set()).add(row)
        for key in (rows_by_key.keys() | current.keys()) - {None}:
            row, *conflicts = rows_by_key.get(key, [None])
            if conflicts or (
                row and key in current and tuple(current[key][2:4]) == row[2:]
            ):
                continue
            if row:
                upserts.append((UPDATE if key in current else INSERT, key, row))
            if key in current:
                current.pop(key)[-2:] = load_time, False
        for _, key, row in sorted(upserts):
            current[key] = [*row, len(versions) + 1, load_time, OPEN_END, True]
            versions.append(current[key])
    return versions


def test_five_loads_build_expected_history(spark):
    ana = (10, "Ana", "Acme", "Analyst")
    bo = (20, "Bo", "Birch", "Clerk")
    cy = (30, "Cy", "Cedar", "Buyer")
    di = (40, "Di", "Dune", "Chef")
    ed = (50, "Ed", "Elm", "Pilot")
    ana_lead = (10, "Ana", "Acme", "Lead")
    bob = (20, "Bob", "Birch", "Clerk")
    bob_owner = (20, "Bob", "Birch", "Owner")
    loads = [
        [ana, bo, cy, di],
        [ana_lead, bob, di, ed],
        [bob, di, ed],
        [bob_owner, di, ed],
        [bob_owner, cy, di, ed],
    ]
    assert bag(merge_all_snapshots(spark, loads)) == bag(
        [
            (*ana, 1, T0, T1, False),
            (*bo, 2, T0, T3, False),
            (*cy, 3, T0, T1, False),
            (*di, 4, T0, OPEN_END, True),
            (*ed, 5, T1, OPEN_END, True),
            (*ana_lead, 6, T1, T2, False),
            (*bob_owner, 7, T3, OPEN_END, True),
            (*cy, 8, T4, OPEN_END, True),
        ]
    )


TEXT_STRATEGY = st.sampled_from([None, "", "a"])
ROW_STRATEGY = st.tuples(
    st.sampled_from([None, -1, 2, 10, 2**40]),
    TEXT_STRATEGY,
    TEXT_STRATEGY,
    st.sampled_from("xy"),
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(ROW_STRATEGY, max_size=6), min_size=2, max_size=len(TIMES)))
def test_backlog_matches_sequential_merges(spark, snapshots):
    dated_rows = [
        (load_time, *row) for load_time, rows in zip(TIMES, snapshots) for row in rows
    ]
    backlog_df = with_load_time(
        create_small_dataframe(spark, dated_rows, f"day string, {SNAPSHOT_SCHEMA}"),
        "day",
        SPEC,
    )
    revision = plan_backlog(
        create_small_dataframe(spark, [], HISTORY_SCHEMA),
        backlog_df,
        SPEC,
        TIMES[: len(snapshots)],
    )
    assert bag(revision.history()) == bag(compute_expected_versions(snapshots))


def test_repeated_rows_are_noop_and_empty_snapshot_closes_all_versions(spark):
    row = (1, "Ana", None, "Chef")
    assert bag(merge_all_snapshots(spark, [[row], [row, row], []])) == bag(
        [(*row, 1, T0, T2, False)]
    )


@pytest.mark.parametrize("comparison, updates", [("exact", 3), ("fingerprint", 0)])
def test_only_exact_comparison_detects_text_shifted_between_columns(
    spark, comparison, updates
):
    before = [(1, "", "ab", "c"), (2, "", None, "x"), (3, "", None, "x")]
    after = [(1, "", "a", "bc"), (2, "", "x", None), (3, "", "", "x")]
    history = merge_all_snapshots(
        spark, [before, after], replace(SPEC, comparison=comparison)
    )
    assert history.where("NOT flag").count() == updates


def test_union_of_merge_outcomes_equals_history(spark):
    history_rows = [
        (key, "", "Acme", "Chef", key, T0, OPEN_END, True) for key in (1, 2, 3, 4)
    ]
    rows = [(1, "", "Acme", "Chef"), (2, "", "Elm", "Chef"), (5, "", None, None)]
    rows.append((None, "", "", ""))
    snapshot = create_small_dataframe(
        spark, [*rows, (4, "a", "Elm", ""), (4, "b", "Elm", "")], SNAPSHOT_SCHEMA
    )
    revision = plan_merge(
        create_small_dataframe(spark, history_rows, HISTORY_SCHEMA), snapshot, SPEC, T1
    )

    outcomes = (
        revision.unchanged(),
        revision.inserted(),
        revision.deleted(),
        revision.updated(),
    )
    ids = [sorted(row.id for row in outcome.collect()) for outcome in outcomes]
    assert ids == [[1, 4], [5], [3], [2, 2]]
    assert sum(map(bag, outcomes), bag([])) == bag(revision.history())
    counts = revision.counts
    assert (counts.rejected, counts.null_keys) == (1, 1)
    assert (counts.open_before, counts.open_after) == (4, 4)


def test_merge_raises_on_version_loss_or_inverted_validity(spark):
    cook = (1, "", "", "Cook")
    chef = (1, "", "", "Chef")
    null_key_row = (None, "", "", "")

    def run_merge(current_flag, rows, load_time, **options):
        history = create_small_dataframe(
            spark, [(*cook, 1, T1, OPEN_END, current_flag)], HISTORY_SCHEMA
        )
        return merge_snapshot(
            history,
            create_small_dataframe(spark, rows, SNAPSHOT_SCHEMA),
            SPEC,
            load_time,
            **options,
        )

    with pytest.raises(DamagedHistory):
        run_merge(None, [chef], T2)
    with pytest.raises(StaleLoad):
        run_merge(True, [chef], T0)
    for rows in ([chef, null_key_row], [chef, cook]):
        with pytest.raises(RejectedRows):
            run_merge(True, rows, T2)
        with pytest.raises(RejectedRows):
            initial_load(create_small_dataframe(spark, rows, SNAPSHOT_SCHEMA), SPEC, T0)
    assert (
        run_merge(
            True, [chef, null_key_row], T0, allow_backdating=True, skip_rejected=True
        ).count()
        == 2
    )


def test_supports_arbitrary_column_names_and_timestamp_validity(spark):
    metadata_columns = {
        "surrogate_key": "k",
        "valid_from": "from",
        "valid_to": "to",
        "current_flag": "on",
    }
    spec = DimensionSpec(
        ["a.b", "action"], ["row number"], validity="timestamp", **metadata_columns
    )
    schema = "`a.b` int, action string, `row number` int, credit_history string, `tick``` string"
    initial_df = initial_load(
        create_small_dataframe(spark, [(1, "x", 1, "kept", "`")], schema), spec, T0
    )
    merged_df = merge_snapshot(
        initial_df,
        create_small_dataframe(spark, [(1, "x", 2, "new", "`")], schema),
        spec,
        T1,
    )
    t0, t1, end = map(datetime.fromisoformat, (T0, T1, OPEN_END))
    assert merged_df.columns[-4:] == ["k", "from", "to", "on"]
    assert bag(merged_df) == bag(
        [
            (1, "x", 1, "kept", "`", 1, t0, t1, False),
            (1, "x", 2, "new", "`", 2, t1, end, True),
        ]
    )


def test_map_comparison_ignores_entry_order(spark):
    def make_snapshot(*rows):
        return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS rows(id, tags)")

    spec = DimensionSpec("id", "tags")
    ab = "array(map('a', 1, 'b', 2))"
    ba = "array(map('b', 2, 'a', 1))"
    other = "array(map('a', 3))"
    history = initial_load(
        make_snapshot(f"(1, {ab})", f"(1, {ba})", f"(2, {ab})"), spec, T0
    )
    counts = plan_merge(
        history, make_snapshot(f"(1, {ba})", f"(2, {other})"), spec, T1
    ).counts
    assert (counts.unchanged, counts.updated) == (1, 1)


def test_merges_source_with_only_key_columns(spark):
    spec = DimensionSpec(["id"])
    history = merge_snapshot(
        initial_load(spark.range(2), spec, T0), spark.range(1, 3), spec, T1
    )
    assert bag(history) == bag(
        [(0, 1, T0, T1, False), (1, 2, T0, OPEN_END, True), (2, 3, T1, OPEN_END, True)]
    )


def test_schema_mismatch_lists_offending_columns(spark):
    snapshot = create_small_dataframe(
        spark, [], "id string, company string, role string, grade int"
    )
    error_pattern = (
        r"missing: \['name'\]; unexpected: \['grade'\]; of another type: \['id'\]"
    )
    with pytest.raises(SchemaMismatch, match=error_pattern):
        plan_merge(
            create_small_dataframe(spark, [], HISTORY_SCHEMA), snapshot, SPEC, T0
        )


@pytest.mark.parametrize("name", ["FLAG", "sk_id", "__action"])
def test_rejects_reserved_source_column_names(spark, name):
    with pytest.raises(SchemaMismatch, match=name):
        create_empty_history(
            create_small_dataframe(spark, [], f"{SNAPSHOT_SCHEMA}, {name} int"), SPEC
        )


@pytest.mark.parametrize(
    "wrong",
    [{"keys": []}, {"tracked": ["id"]}, {"valid_to": "flag"}, {"validity": "date"}],
)
def test_rejects_invalid_spec(wrong):
    with pytest.raises(ValueError):
        replace(SPEC, **wrong)
