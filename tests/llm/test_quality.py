from collections import Counter

import numpy as np
import pytest

from dimhistory.llm import (
    QualityFilter,
    QualityRanker,
    best_quantile,
    pairs_from_labels,
)
from dimhistory.llm.bradley_terry import StrengthModel
from dimhistory.llm.quality_features import FEATURES, build_feature_matrix
from dimhistory.runtime import create_small_dataframe, stored
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_original_rows,
    make_documents,
    make_documents_from_texts,
    generate_text,
    to_string_array,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, label int"


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic text with deliberate quality defects."""
    words = generate_text(seed, 30 + seed % 200).split()
    return ["!! ".join(words).upper(), " | ".join(words), f"{words[1]} " * len(words)][
        seed % 3
    ]


TEXTS = [
    generate_text(n, 30 + n % 200) if n % 4 else generate_low_quality_text(n)
    for n in range(400)
]


@pytest.fixture(scope="module")
def labels(spark):
    return create_small_dataframe(
        spark, [(n, int(n % 4 > 0)) for n in range(200)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def ranker(spark, labels):
    return QualityRanker.fit(
        make_documents_from_texts(spark, TEXTS),
        pairs_from_labels(labels),
        max_pairs=300,
    )


@pytest.fixture(scope="module")
def strengths(spark, ranker):
    return stored(ranker.strengths(make_documents_from_texts(spark, TEXTS)))


def test_model_recovers_strengths_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.random((500, 2))
    true_strengths = 4 * features[:, 0] - 6 * abs(features[:, 1] - 0.5)
    left, right = rng.integers(500, size=(2, 30_000))
    left_wins = rng.random(30_000) < 1 / (
        1 + np.exp(true_strengths[right] - true_strengths[left])
    )
    model = StrengthModel.fit(
        features,
        np.where(left_wins, left, right),
        np.where(left_wins, right, left),
        0.1,
    )
    assert np.std(model.strengths(features) - true_strengths) < 0.08


def test_computes_features_for_short_and_empty_texts():
    text_features, empty_features = build_feature_matrix(
        to_string_array("Go go, café.\nGo go, café.\n12", "")
    )
    actual = dict(zip(FEATURES, text_features, strict=True))
    expected = {"capitals": 2 / 28, "beyond_ascii": 2 / 28, "repeated_words": 3 / 7}
    expected |= {
        "repeated_word_pairs": 2 / 7,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not empty_features.any()


def test_features_are_independent_of_chunk_size(monkeypatch):
    expected = build_feature_matrix(to_string_array(*TEXTS[:20]))
    monkeypatch.setattr("dimhistory.llm.texts._RUN_SIZE", 7)
    assert (build_feature_matrix(to_string_array(*TEXTS[:20])) == expected).all()


def test_pairs_are_balanced_and_skip_invalid_labels(spark):
    rows = [(n, int(n >= 5)) for n in range(25)] + [
        (9, 1),
        (30, None),
        (None, 0),
        (31, 0),
        (31, 1),
    ]
    pairs = pairs_from_labels(
        create_small_dataframe(spark, rows, LABEL_SCHEMA), opponents=2
    ).collect()
    assert len(set(pairs)) == 40
    assert Counter(winner for winner, _ in pairs) == dict.fromkeys(range(5, 25), 2)
    assert Counter(loser for _, loser in pairs) == dict.fromkeys(range(5), 8)


def test_threshold_generalises_to_unlabelled_documents(
    spark, ranker, strengths, labels, either_join
):
    quantile = best_quantile(strengths, labels, 0.3)
    quality_filter = QualityFilter.at_quantile(ranker, strengths, quantile, 0.3)
    scores = quality_filter.scores(strengths).collect()
    assert all(
        0 <= row.score <= 1 and row.accepted == (row.score >= 0.3) for row in scores
    )
    accepted_ids = {row.doc_id for row in scores if row.accepted}
    assert quality_filter.quantile == quantile == (400 - len(accepted_ids)) / 400
    misclassified_ids = accepted_ids ^ {n for n in range(400) if n % 4}
    assert len(misclassified_ids) <= 2 and all(n >= 200 for n in misclassified_ids)
    assert {
        row.doc_id
        for row in quality_filter.apply(
            make_documents_from_texts(spark, TEXTS)
        ).collect()
    } == accepted_ids


@pytest.mark.parametrize("quantile", [0.0, 0.1, 0.6, 1.0])
def test_rejection_rate_matches_quantile(ranker, strengths, quantile):
    quality_filter = QualityFilter.at_quantile(ranker, strengths, quantile)
    assert (
        quality_filter.scores(strengths).where("NOT accepted").count() / 400
        == quality_filter.quantile
    )
    assert quantile - 0.03 < quality_filter.quantile <= quantile


def test_edge_case_rows_are_scored_by_text_only(spark, ranker, strengths):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    expected_strengths = [
        ranker.model.strengths(build_feature_matrix(to_string_array(row[1] or "")))[0]
        for row in EDGE_CASE_ROWS
    ]
    ids = [row[0] for row in EDGE_CASE_ROWS]
    assert Counter(map(tuple, ranker.strengths(docs).collect())) == Counter(
        zip(ids, expected_strengths, strict=True)
    )
    quality_filter = QualityFilter.at_quantile(ranker, strengths, 0.25)
    accepted_rows = [
        row
        for row, strength in zip(EDGE_CASE_ROWS, expected_strengths, strict=True)
        if strength >= quality_filter.threshold
    ]
    assert accepted_rows.count(EDGE_CASE_ROWS[5]) == 2 and collect_original_rows(
        quality_filter.apply(docs)
    ) == Counter(accepted_rows)


def test_low_quality_suffix_lowers_strength_of_long_text(ranker):
    clean_text = generate_text(1, 3000)
    clean_strength, noisy_strength = ranker.model.strengths(
        build_feature_matrix(
            to_string_array(clean_text, clean_text + generate_low_quality_text(3) * 100)
        )
    )
    assert noisy_strength < clean_strength - 1


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_accepts_all_rows_when_there_are_no_training_pairs(spark, rows):
    docs = with_conflicting_columns(make_documents(spark, rows))
    labels = create_small_dataframe(spark, [(1, 1), (6, 1)], LABEL_SCHEMA)
    ranker = QualityRanker.fit(docs, pairs_from_labels(labels))
    strengths = stored(ranker.strengths(docs))
    quality_filter = QualityFilter.at_quantile(
        ranker, strengths, best_quantile(strengths, labels)
    )
    assert quality_filter.apply(docs).count() == len(rows)
