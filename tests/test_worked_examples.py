"""Tests against hand-computed results, for jobs whose reference SQL is too complex to rely on alone.

All test data is synthetic.
"""

from datetime import date, datetime, timedelta

import pytest

from dimhistory.plans import feeds, reports, streams, upkeep
from tests.awkward_tables import write_tables
from tests.support import OPEN_END, T0, T1, T2, T3, bag


def minute(number: float | None) -> datetime | None:
    return None if number is None else datetime(2024, 1, 1) + timedelta(minutes=number)


def make_change_row(change_id, op, changed_minute, received_minute, key=1, role="Cook"):
    return (
        change_id,
        op,
        key,
        "Ana",
        "Ash",
        "Acme",
        role,
        minute(changed_minute),
        minute(received_minute),
    )


def write_history_tables(output_dir, *versions):
    """Write employee history from (id, role, start, end) tuples; end is None for open versions."""
    rows = [
        (
            surrogate_key,
            key,
            "",
            "",
            "",
            role,
            f"{start_date} 00:00:00",
            f"{end_date} 00:00:00" if end_date else OPEN_END,
            not end_date,
        )
        for surrogate_key, (key, role, start_date, end_date) in enumerate(versions)
    ]
    return write_tables(output_dir, employee_history=rows)


def test_late_arriving_change_closes_prior_bitemporal_version(spark, tmp_path):
    changes = [
        make_change_row(1, "INSERT", 0, 1),
        make_change_row(2, "DELETE", 30, 31),
        *[make_change_row(3, "UPDATE", 10, 50, role="Chef")] * 2,
        make_change_row(4, "update", 5, 60),
    ]
    result_df = feeds.bitemporal_history(
        spark, write_tables(tmp_path, employee_changes=changes)
    )
    periods = [
        (1, "Cook", 0, None, 1, 31),
        (1, "Cook", 0, 30, 31, 50),
        (1, "Cook", 0, 10, 50, None),
        (3, "Chef", 10, 30, 50, None),
    ]
    expected = [
        (change_id, 1, "Acme", role, *map(minute, offsets))
        for change_id, role, *offsets in periods
    ]
    assert bag(result_df) == bag(expected)


@pytest.fixture
def legacy(tmp_path):
    rows = [
        (1, "Ana", "Ash", "Acme", "Cook", 1, T0, T2, False),
        (1, "Anna", "Ash", "Acme", "Cook", 2, T1, T3, True),
        (1, "Ana", "Ash", "Acme", "Chef", 3, T3, OPEN_END, True),
        (2, "Bo", "Bay", "Elm", "Clerk", 3, T1, OPEN_END, None),
        (2, "Bo", "Bay", "Elm", "Clerk", 5, T2, T2, False),
        (
            None,
            "Cy",
            "Cox",
            "Elm",
            "Clerk",
            None,
            "2024-02-30 00:00:00",
            OPEN_END,
            False,
        ),
    ]
    return write_tables(tmp_path, legacy_history=rows)


def test_audit_history_reports_every_violation(spark, legacy):
    violations_by_row = {
        (1, 1, T0, T2): ["OVERLAP"],
        (1, 2, T1, T3): ["OVERLAP", "SEVERAL_OPEN", "FLAG_MISMATCH"],
        (1, 3, T3, OPEN_END): ["SEVERAL_OPEN", "SHARED_SK"],
        (2, 3, T1, OPEN_END): ["SHARED_SK", "NULL_FLAG"],
        (2, 5, T2, T2): ["EMPTY_INTERVAL"],
        (None, None, "2024-02-30 00:00:00", OPEN_END): [
            "NULL_ID",
            "NULL_SK",
            "BAD_TIME",
        ],
    }
    expected = [
        (*row, code) for row, codes in violations_by_row.items() for code in codes
    ]
    assert bag(upkeep.audit_history(spark, legacy)) == bag(expected)


def test_repair_history_trims_overlaps_and_merges_adjacent_unchanged_versions(
    spark, legacy
):
    assert bag(upkeep.repair_history(spark, legacy)) == bag(
        [
            (1, "Ana", "Ash", "Acme", "Cook", 1, T0, T3, False),
            (2, "Bo", "Bay", "Elm", "Clerk", 2, T1, OPEN_END, True),
            (1, "Ana", "Ash", "Acme", "Chef", 3, T3, OPEN_END, True),
        ]
    )


def test_tenure_survival_right_censors_active_employees(spark, tmp_path):
    tables = write_history_tables(
        tmp_path,
        (1, "Cook", "2023-01-01", "2023-01-11"),
        (2, "Cook", "2023-01-01", "2023-01-06"),
        (2, "Chef", "2023-01-06", "2023-01-21"),
        (3, "Cook", "2023-11-16", None),
        (4, "Cook", "2023-01-01", None),
    )
    expected = [("Cook", 10, 4, 1, 0.75), ("Cook", 20, 2, 1, 0.375)]
    assert bag(reports.tenure_survival(spark, tables)) == bag(expected)


def test_role_mix_forecast_applies_annual_transitions_and_hires(spark, tmp_path):
    # One cook stays and the other becomes a chef. The existing chef leaves, and two cooks are hired.
    tables = write_history_tables(
        tmp_path,
        (1, "Cook", "2022-01-01", None),
        (2, "Cook", "2022-01-01", "2023-01-01"),
        (2, "Chef", "2023-01-01", None),
        (3, "Chef", "2022-01-01", "2023-01-01"),
        (4, "Cook", "2023-01-01", None),
        (5, "Cook", "2023-01-01", None),
    )
    cook_headcounts = [4 - 0.5**year for year in range(11)]
    expected = [(year, "Cook", cook_headcounts[year]) for year in range(1, 11)]
    expected += [(year, "Chef", cook_headcounts[year - 1] / 2) for year in range(1, 11)]
    assert bag(reports.role_mix_forecast(spark, tables)) == bag(expected)


def test_late_arriving_change_merges_two_bursts(spark, tmp_path):
    minutes_per_day = 24 * 60
    changes = [
        make_change_row(1, "INSERT", 0, 0),
        *[make_change_row(2, "UPDATE", 20, minutes_per_day)] * 2,
        make_change_row(3, "UPDATE", 30.5, minutes_per_day),
        make_change_row(4, "UPDATE", 10, 2 * minutes_per_day),
        make_change_row(5, None, 25, 3 * minutes_per_day),
        make_change_row(6, "UPDATE", 5, 3 * minutes_per_day, key=2),
    ]
    result_df = streams.stream_change_bursts(
        spark, write_tables(tmp_path, employee_changes=changes)
    )
    assert bag(result_df) == bag([(1, minute(0), minute(20), 3)])


def test_feed_monitor_aggregates_by_received_date(spark, tmp_path):
    minutes_per_day = 24 * 60
    changes = [
        make_change_row(1, "INSERT", 0, 60),
        *[make_change_row(2, "UPDATE", 0, 61)] * 2,
        make_change_row(3, "DELETE", minutes_per_day + 1, minutes_per_day),
        make_change_row(4, "UPDATE", None, minutes_per_day),
        make_change_row(5, "UPDATE", 0, 2 * minutes_per_day, key=None),
    ]
    result_df = streams.stream_feed_monitor(
        spark, write_tables(tmp_path, employee_changes=changes)
    )
    assert bag(result_df) == bag(
        [
            (date(2024, 1, 1), 1, 1, 0, 0, 1, 61 * 60_000_000),
            (date(2024, 1, 2), 0, 0, 1, 1, 0, -60_000_000),
            (date(2024, 1, 3), 0, 0, 0, 1, 0, None),
        ]
    )


def test_ownership_bridge_handles_validity_gaps_and_cycles(spark, tmp_path):
    versions = [
        (1, "Ash", "Birch", "", T0, T1, False),
        (2, "Ash", "Birch", "Food", T1, OPEN_END, True),
        (3, "Birch", "Ash", "", T0, T2, False),
        (4, "Birch", "Nowhere", "", T3, OPEN_END, True),
    ]
    result_df = reports.company_ownership_bridge(
        spark, write_tables(tmp_path, company_history=versions)
    )
    assert bag(result_df) == bag(
        [
            ("Ash", "Ash", 0, T0, OPEN_END),
            ("Ash", "Birch", 1, T0, T2),
            ("Ash", "Birch", 1, T3, OPEN_END),
            ("Birch", "Birch", 0, T0, T2),
            ("Birch", "Birch", 0, T3, OPEN_END),
            ("Birch", "Ash", 1, T0, T2),
        ]
    )
