import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from dimhistory.llm import SourceMix
from dimhistory.operators.skew import MAX_BROADCAST_ROWS_SETTING
from dimhistory.runtime import session_settings, stored
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_original_rows,
    make_documents,
    split_words,
    with_conflicting_columns,
)
from tests.support import bag, get_physical_plan

MIX = SourceMix(weights=(1, 2, 3))


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    targets, remaining = {}, Fraction(sum(sizes.values()))
    while True:
        allocations = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            remaining -= targets[source]
            del weights[source]


def make_skewed_rows():
    rng = random.Random(5)
    sources = ["hot"] * 12 + ["b"] * 4 + ["a"] * 3 + ["C", None, "é"]
    rows = [
        (n, "w " * int(rng.paretovariate(1.5) * 9), rng.choice(sources))
        for n in range(900)
    ]
    return [*rows, (900, "w w", "tiny"), (901, "", "wordless")]


def assert_valid_plan(rows, plan):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    expected = [
        (n, len(split_words(text)), sizes[s], float(targets[s])) for n, text, s in rows
    ]
    assert bag(row[:4] for row in plan) == bag(expected)
    assert all(
        row.taken == row.size * row.copies and 0 <= row.copies <= 3 for row in plan
    )
    return targets


def test_source_target_error_is_bounded_by_largest_document(spark, either_join):
    rows = make_skewed_rows()
    plan = MIX.plan(make_documents(spark, rows)).collect()
    targets = assert_valid_plan(rows, plan)
    by_source = defaultdict(list)
    for row in plan:
        by_source[rows[row.doc_id][2]].append(row)
    for source, source_rows in by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )
        expected_copies = targets[source] / max(source_rows[0].source_size, 1)
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1
        )
        assert all(abs(row.copies - expected_copies) < 1 for row in source_rows)
    assert by_source["tiny"][0].copies == 3 and by_source["wordless"][0].copies == 0

    mixed_df = MIX.apply(make_documents(spark, rows[::-1], 7))
    assert bag(mixed_df) == Counter(
        {rows[row.doc_id]: row.copies for row in plan if row.copies}
    )
    assert "Python" not in get_physical_plan(mixed_df)


def test_plan_above_broadcast_limit_does_not_shuffle_documents(spark):
    rows = make_skewed_rows()
    docs = stored(make_documents(spark, rows))
    broadcast_conf = {
        MAX_BROADCAST_ROWS_SETTING: "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, broadcast_conf):
        mixed_df = MIX.apply(docs)
        assert ") Exchange" not in get_physical_plan(mixed_df)
        expected = [
            rows[row.doc_id]
            for row in MIX.plan(docs).collect()
            for _ in range(row.copies)
        ]
        assert bag(mixed_df) == bag(expected)


def test_apply_matches_plan_for_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    plan = MIX.plan(docs).collect()
    assert_valid_plan(EDGE_CASE_ROWS, plan)
    duplicates = [row for row in plan if row.doc_id == 6]
    assert [
        abs(row.copies - row.target / row.source_size) < 1 for row in duplicates
    ] == [True] * 2
    mixed_rows = collect_original_rows(MIX.apply(docs))
    assert set(mixed_rows) <= set(EDGE_CASE_ROWS)
    actual = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in mixed_rows.elements()
    )
    assert actual == Counter(row[:2] for row in plan for _ in range(row.copies))


def test_source_of_identical_rows_meets_target(spark, either_join):
    duplicate_row = (None, "one two", "a")
    docs = make_documents(
        spark, [duplicate_row] * 200 + [(n, "one two", "b") for n in range(100)]
    )
    assert bag(MIX.plan(docs).where("doc_id IS NULL").select("copies")) == bag(
        [(0,), (1,)] * 100
    )
    assert (
        collect_original_rows(MIX.apply(with_conflicting_columns(docs)))[duplicate_row]
        == 100
    )


def test_rows_differing_only_in_extra_columns_are_upsampled_evenly(spark):
    docs = spark.range(40).selectExpr(
        "1 AS doc_id", "'word' AS text", "'a' AS source", "id"
    )
    mixed_rows = SourceMix([1], total_share=1.25).apply(docs).collect()
    assert Counter(Counter(row.id for row in mixed_rows).values()) == {1: 30, 2: 10}


def test_seed_changes_sample_but_preserves_named_weights(spark):
    rows = [(n, "one two", ["a", None, "unnamed"][n % 3]) for n in range(300)]
    docs = make_documents(spark, rows)
    mixes = [
        bag(SourceMix({"a": 3, None: 1}, 0.2, seed=seed).apply(docs)) for seed in (1, 2)
    ]
    assert mixes[0] != mixes[1]
    for mix in mixes:
        assert Counter(source for *_, source in mix.elements()) == {"a": 45, None: 15}


def test_upsampling_is_capped_at_max_repeats(spark):
    plan = SourceMix((1, 2), total_share=9, max_repeats=2).plan(
        make_documents(spark, EDGE_CASE_ROWS[:2])
    )
    assert [row.copies for row in plan.collect()] == [2, 2]


def test_empty_input_returns_empty_result(spark):
    assert MIX.plan(make_documents(spark, [])).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        SourceMix({"a": -1})
