"""Evaluate each model on a held-out time period against a rule-based baseline."""

from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pytest

from dimhistory import DimensionError
from dimhistory.models.departure import predict_departure_scores
from dimhistory.models.returners import ReturningMemberMatcher
from dimhistory.models.unusual_loads import LoadMonitor
from dimhistory.operators.versions import roll_back
from dimhistory.plans import predictions
from dimhistory.plans.workforce import (
    EMPLOYEE_SPEC,
    NAME_COLUMNS,
    read_history,
    read_table,
)
from dimhistory.plans.workforce_sql import TIMELINE, state_as_of_sql
from dimhistory.runtime import create_small_dataframe
from tests.awkward_tables import write_tables
from tests.support import OPEN_END, run_sql

ROLE_CHANGES_SQL = f"""
SELECT sk_id, id, prior.role, role, effective_date < '2023-01-01 00:00:00' AS is_past
FROM ({TIMELINE}) WHERE continues AND prior.role <> role
"""

MEMBERS_SQL = """
SELECT id, first(effective_date ORDER BY effective_date, sk_id),
       last(expiration_date ORDER BY effective_date, sk_id),
       first([first_name, last_name] ORDER BY effective_date, sk_id),
       last([first_name, last_name] ORDER BY effective_date, sk_id)
FROM employee_history GROUP BY id
"""


def get_roles_as_of(tables, as_of_date):
    return dict(
        run_sql(
            tables,
            f"SELECT id, role FROM ({state_as_of_sql(f'{as_of_date} 00:00:00')})",
        ).fetchall()
    )


def compute_auc(scores, labels):
    ranks = pd.Series(scores).rank()
    num_positives = sum(labels)
    u_statistic = ranks[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def departure_quality(spark, tables):
    """Return ROC AUC for the model and the baseline (prior-period departure rate per role)."""
    rows = predictions.predict_departure(spark, tables).collect()
    previous_roles = get_roles_as_of(tables, "2022-11-01")
    current_roles = get_roles_as_of(tables, "2023-05-01")
    labels_by_role = defaultdict(list)
    for key, role in previous_roles.items():
        for group in {role, None}:
            labels_by_role[group].append(key not in current_roles)
    rates = {role: sum(labels) / len(labels) for role, labels in labels_by_role.items()}
    baseline_scores = [rates.get(current_roles[row.id], rates[None]) for row in rows]
    departed = [row.departed for row in rows]
    return compute_auc([r.score for r in rows], departed), compute_auc(
        baseline_scores, departed
    )


def next_role_quality(spark, tables):
    """Return accuracy for the model and the baseline (most frequent next role)."""
    rows = predictions.predict_next_role(spark, tables).collect()
    transition_counts = defaultdict(Counter)
    for _, _, old, new, is_past in run_sql(tables, ROLE_CHANGES_SQL).fetchall():
        if is_past:
            transition_counts[old][new] += 1
    baseline_roles = {
        old: min(counts, key=lambda new: (-counts[new], new))
        for old, counts in transition_counts.items()
    }
    return (
        sum(row.predicted_role == row.new_role for row in rows) / len(rows),
        sum(baseline_roles.get(row.old_role) == row.new_role for row in rows)
        / len(rows),
    )


def matching_quality(spark, tables):
    """Return F1 for the model and the baseline (most recent leaver with an exact name match)."""
    model_matches = {
        r.id: r.old_id
        for r in predictions.match_rekeyed_employees(spark, tables).collect()
    }
    true_links = set(run_sql(tables, "SELECT new_id, old_id FROM id_merges").fetchall())
    members = run_sql(tables, MEMBERS_SQL).fetchall()
    leavers_by_name = defaultdict(list)
    for key, _, left_at, _, names in members:
        if None not in names:
            leavers_by_name[tuple(names)].append((left_at, -key))
    baseline_matches = {}
    for key, joined_at, _, names, _ in members:
        candidates = [
            leaver for leaver in leavers_by_name[tuple(names)] if leaver[0] <= joined_at
        ]
        if key in model_matches and candidates:
            baseline_matches[key] = -max(candidates)[1]

    def compute_f1(matches):
        predicted_links = {pair for pair in matches.items() if pair[1] is not None}
        return (
            2
            * len(predicted_links & true_links)
            / (
                len(predicted_links)
                + len(model_matches.keys() & dict(true_links).keys())
            )
        )

    return compute_f1(model_matches), compute_f1(baseline_matches)


@pytest.mark.parametrize(
    "quality", [departure_quality, next_role_quality, matching_quality]
)
def test_model_is_no_worse_than_baseline(spark, medium_tables, quality):
    model_score, baseline_score = quality(spark, medium_tables)
    assert model_score >= baseline_score


def test_every_active_employee_gets_departure_probability(spark, awkward_tables):
    rows = predictions.predict_departure(spark, awkward_tables).collect()
    current_roles = get_roles_as_of(awkward_tables, "2023-05-01")
    future_roles = get_roles_as_of(awkward_tables, "2023-11-01")
    expected_labels = [(key, key not in future_roles) for key in current_roles]
    assert sorted((row.id, row.departed) for row in rows) == sorted(expected_labels)
    assert all(0 <= row.score <= 1 for row in rows)


def test_departure_scores_do_not_leak_future_data(spark, small_tables):
    history = read_history(spark, small_tables)
    cutoffs = ["2022-11-01", "2023-05-01"]
    full_history_scores = dict(
        predict_departure_scores(history, EMPLOYEE_SPEC, cutoffs).collect()
    )
    rolled_back_scores = predict_departure_scores(
        roll_back(history, EMPLOYEE_SPEC, cutoffs[-1]), EMPLOYEE_SPEC, cutoffs
    )
    assert dict(rolled_back_scores.collect()) == pytest.approx(
        full_history_scores, abs=1e-6
    )


def test_predicts_known_role_for_every_holdout_role_change(
    spark, awkward_tables, eager_splitting
):
    rows = predictions.predict_next_role(spark, awkward_tables).collect()
    changes = run_sql(awkward_tables, ROLE_CHANGES_SQL).fetchall()
    assert sorted(row[:4] for row in rows) == sorted(
        row[:4] for row in changes if not row[4]
    )
    assert {row.predicted_role for row in rows} <= {row[3] for row in changes if row[4]}


@pytest.mark.parametrize("confirmed", [40, 8, 0])
def test_matches_returning_members_despite_similar_names(
    spark, tmp_path, eager_splitting, confirmed
):
    # Synthetic employees: all share a first name, and each returns with two surname letters transposed.
    versions, merges = [], []
    for person_id in range(40):
        year = 2021 if person_id < 30 else 2023
        surname = f"Mo{'s' * person_id}"
        left_at = f"{year}-02-01 00:00:{person_id:02}"
        rehired_at = f"{year}-03-01 00:00:00"
        original_version = (
            "Ana",
            surname,
            "Acme",
            "Chef",
            "2020-01-01 00:00:00",
            left_at,
            False,
        )
        rehire_version = (
            "ANA",
            f"oM{surname[2:]}",
            "Acme",
            "Chef",
            rehired_at,
            OPEN_END,
            True,
        )
        versions += [
            (person_id, person_id, *original_version),
            (person_id + 100, person_id + 100, *rehire_version),
        ]
        merges.append((person_id, person_id, person_id + 100, datetime(year, 4, 1)))
    versions.append(
        (
            500,
            500,
            "Ana",
            "Stranger",
            "Acme",
            "Chef",
            "2023-03-01 00:00:00",
            OPEN_END,
            True,
        )
    )
    versions.append(
        (501, 501, None, None, None, None, "2023-03-01 00:00:00", OPEN_END, True)
    )
    tables = write_tables(
        tmp_path, employee_history=versions, id_merges=merges[:confirmed]
    )

    rows = predictions.match_rekeyed_employees(spark, tables).collect()

    expected = {person_id + 100: person_id for person_id in range(30, 40)} | {
        500: None,
        501: None,
    }
    if not confirmed:
        assert {row.id: row[1:] for row in rows} == dict.fromkeys(
            expected, (None, None)
        )
        name_matcher = ReturningMemberMatcher(
            EMPLOYEE_SPEC, NAME_COLUMNS, EMPLOYEE_SPEC.tracked, learn_from_names=True
        )
        empty_links_df = create_small_dataframe(spark, [], "old_key long, key long")
        matches_df = name_matcher.match(
            read_history(spark, tables), empty_links_df, "2023-01-01"
        )
        rows = matches_df.toDF("id", "old_id", "score").collect()
    assert {row.id: row.old_id for row in rows} == expected
    assert all((row.score is None) == (row.old_id is None) for row in rows)


def test_flags_only_truncated_snapshot_as_faulty(spark, medium_tables):
    report = predictions.flag_unusual_loads(spark, medium_tables)
    faulty_by_date = dict(report.select("snapshot_date", "faulty").distinct().collect())
    assert [day for day, faulty in faulty_by_date.items() if faulty] == [
        date(2024, 5, 1)
    ]
    next_baseline_df = (
        report.where("snapshot_date = '2024-06-01'").select("compared_with").distinct()
    )
    assert next_baseline_df.collect() == [("2024-04-01 00:00:00",)]


def test_future_dated_version_does_not_exclude_snapshots(spark, small_tables):
    history = read_history(spark, small_tables)
    future_rows = [(-1, "", "", "", "", -1, "2025-01-01 00:00:00", OPEN_END, True)]
    history = history.union(
        create_small_dataframe(spark, future_rows, history.schema.toDDL())
    )
    snapshots = read_table(spark, small_tables, "employee_snapshots")
    report = LoadMonitor(EMPLOYEE_SPEC, "company").assess(
        history, snapshots, "snapshot_date"
    )
    faulty_by_date = dict(report.select("snapshot_date", "faulty").distinct().collect())
    assert faulty_by_date == {date(2024, month, 1): month == 5 for month in range(2, 8)}


def test_flags_stale_copy_of_latest_state_as_faulty(spark, medium_tables, tmp_path):
    history = read_history(spark, medium_tables)
    stale_df = history.where("flag").selectExpr(
        "DATE '2024-02-01' AS snapshot_date", "*"
    )
    stale_df.drop(*EMPLOYEE_SPEC.metadata).write.parquet(
        str(tmp_path / "employee_snapshots.parquet")
    )
    filename = "employee_history.parquet"
    (tmp_path / filename).write_bytes((Path(medium_tables) / filename).read_bytes())
    report = predictions.flag_unusual_loads(spark, str(tmp_path))
    assert report.select("faulty").distinct().collect() == [(True,)]


def test_baseline_rates_require_prior_loads(spark, empty_tables):
    with pytest.raises(DimensionError, match="fewer than two loads"):
        predictions.flag_unusual_loads(spark, empty_tables)
