import random
from collections import Counter
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimhistory.llm import SimHashDedup
from dimhistory.llm.hamming import find_close_pairs
from dimhistory.llm.pigeonhole import ProbePlan, allocate_units, choose_partition_count
from dimhistory.llm.simhash import simhash
from dimhistory.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_original_rows,
    make_documents,
    make_documents_from_texts,
    compute_expected_components,
    plain_simhash,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag


def to_signed_int64(code: int) -> int:
    return (code + 2**63) % 2**64 - 2**63


def generate_clustered_fingerprints(
    free_bits: list[int], cluster_size: int
) -> list[int]:
    """Generate small random fingerprint clusters and a dense one that varies only in `free_bits`."""
    rng = random.Random(4)
    base_codes = [rng.getrandbits(64) for _ in range(300)]
    bit_masks = [1 << bit for bit in range(64)]
    codes = {
        base_code ^ sum(rng.sample(bit_masks, n))
        for base_code in base_codes
        for n in range(4)
    }
    dense_cluster = {
        base_codes[0] ^ sum(rng.getrandbits(1) << bit for bit in free_bits)
        for _ in range(cluster_size)
    }
    return [
        to_signed_int64(code) for code in [*dense_cluster, *(codes - dense_cluster)]
    ]


def make_fingerprint_df(spark, codes):
    return create_small_dataframe(spark, [(code,) for code in codes], "code long")


def compute_expected_pairs(codes, max_distance):
    sorted_codes = sorted(codes)
    return {
        (left, right)
        for index, left in enumerate(sorted_codes)
        for right in sorted_codes[index + 1 :]
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    }


@settings(max_examples=200, deadline=None)
@given(text=st.text("aAbÉé \t\n\x0b\x1c\x85\xa0", max_size=30))
def test_fingerprints_match_reference_implementation(text):
    assert simhash(text.encode(), 3, 42) == to_signed_int64(plain_simhash(text))


@settings(max_examples=300, deadline=None)
@given(
    text=st.text("aAbé \n", max_size=30),
    width=st.integers(1, 5),
    run_size=st.integers(1, 6),
)
def test_fingerprints_are_independent_of_chunk_size(text, width, run_size):
    expected = simhash(text.encode(), width, 42)
    with patch("dimhistory.llm.texts._RUN_SIZE", run_size):
        assert simhash(text.encode(), width, 42) == expected


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_close_pairs_match_brute_force(spark, max_distance):
    codes = generate_clustered_fingerprints([0, 9, 33, 63], 20)
    actual = find_close_pairs(make_fingerprint_df(spark, codes), max_distance)
    assert set(bag(actual)) == compute_expected_pairs(codes, max_distance)


def test_oversized_buckets_are_reprocessed_without_losing_pairs(
    spark, either_join, monkeypatch
):
    partition_counts, original_fit = [], ProbePlan.fit

    def fit_without_bucket_limit(
        codes, count, num_partitions, max_distance, bucket_limit
    ):
        partition_counts.append(num_partitions)
        return original_fit(codes, count, num_partitions, max_distance, 10**9)

    monkeypatch.setattr(ProbePlan, "fit", fit_without_bucket_limit)
    codes = generate_clustered_fingerprints([1, 8, 20, 30, 41, 50, 62, 63], 900)
    actual = find_close_pairs(make_fingerprint_df(spark, codes), 1, bucket_limit=1)
    assert set(bag(actual)) == compute_expected_pairs(codes, 1)
    assert partition_counts == [2, 1]


def test_groups_correlated_bits_and_assigns_unequal_thresholds_to_dense_cluster(spark):
    free_bits = list(range(0, 64, 4))
    codes = generate_clustered_fingerprints(free_bits, 3000)
    plan = ProbePlan.fit(make_fingerprint_df(spark, codes), len(codes), 3, 2, 100)
    assert sorted(
        bit for partition in plan.partitions for bit in partition.bits
    ) == list(range(64))
    assert set(free_bits) <= set(plan.partitions[2].bits)
    thresholds = plan.thresholds(np.array(codes))
    assert (thresholds.sum(axis=0) == 0).all()
    assert thresholds[:, 0].tolist() == [-1, -1, 2] and thresholds[:, -1].tolist() == [
        0,
        0,
        0,
    ]
    actual = find_close_pairs(make_fingerprint_df(spark, codes), 2, bucket_limit=100)
    assert set(bag(actual)) == compute_expected_pairs(codes, 2)


def test_allocation_minimises_total_cost():
    costs = np.random.default_rng(1).random((4, 30, 6))
    units = allocate_units(costs)
    for code_index in range(30):
        allocations = (
            allocation
            for allocation in product(range(6), repeat=4)
            if sum(allocation) == 5
        )
        assert tuple(units[:, code_index]) == min(
            allocations,
            key=lambda allocation: costs[range(4), code_index, allocation].sum(),
        )


def test_partition_count_decreases_with_corpus_size():
    assert [
        choose_partition_count(count, 2) for count in (10**6, 10**10, 10**14)
    ] == [3, 2, 1]


def test_groups_match_connected_components(spark, either_join):
    texts = [
        f"{generate_text(n % 5, 400)} {generate_text(n, 10)[: n % 40]}"
        for n in range(150)
    ]
    texts += [generate_text(1, 400)] * 60 + [
        generate_text(n, 30) for n in range(500, 520)
    ]
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    components = compute_expected_components(fingerprints, 2)
    sizes = Counter(components.values())
    assert any(
        (fingerprints[n] ^ fingerprints[components[n]]).bit_count() > 2
        for n in components
    )

    docs = make_documents_from_texts(spark, texts)
    expected = [
        (n, to_signed_int64(fingerprints[n]), components[n], sizes[components[n]])
        for n in components
    ]
    assert bag(SimHashDedup().groups(docs)) == bag(expected)
    assert bag(SimHashDedup().drop_copies(docs)) == bag(
        (n, texts[n], "web") for n in sizes
    )


def test_deduplicates_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    component_ids = [1, 1, 3, 3, 3, 6, 6, None, 1, 3, 7, -8, 2**62]
    expected = [
        (
            doc_id,
            to_signed_int64(plain_simhash(text)),
            component_id,
            component_ids.count(component_id),
        )
        for (doc_id, text, _), component_id in zip(
            EDGE_CASE_ROWS, component_ids, strict=True
        )
    ]
    assert bag(SimHashDedup().groups(docs)) == bag(expected)
    retained_rows = {
        row
        for row, component_id in zip(EDGE_CASE_ROWS, component_ids, strict=True)
        if row[0] == component_id
    }
    assert collect_original_rows(SimHashDedup().drop_copies(docs)) == Counter(
        retained_rows
    )


def test_empty_input_returns_empty_result(spark):
    assert SimHashDedup().groups(make_documents(spark, [])).isEmpty()
