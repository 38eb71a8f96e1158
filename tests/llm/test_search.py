import math
from itertools import combinations

import numpy as np
import pytest

from dimhistory.llm import top_inner_products
from dimhistory.llm.cover_tree import CoverTree, DualTreeSearch
from dimhistory.runtime import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import bag, get_physical_plan

INTEGER_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"


def compute_expected_top_k(queries, vectors, k, skip_own_id=True):
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in vectors
            if vec_id != query_id or not skip_own_id
        ]
        ranked = sorted(
            (-sum(map(math.prod, zip(query, v, strict=False))), vec_id)
            for vec_id, v in candidates
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def generate_vectors(distribution: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    noise = rng.integers(-9, 10, (count, 8))
    return {
        "clusters": rng.integers(-500, 500, (40, 8))[rng.integers(40, size=count)]
        + noise,
        "uniform": rng.integers(-30, 30, (count, 64)),
        "ties": noise.clip(-1, 1)[:, :3],
        "hot vector": np.where(np.arange(count)[:, None] % 3, noise, 7),
        "all negative scores": np.abs(noise)
        * np.where(np.arange(count)[:, None] % 2, 1, -1),
        "beyond doubles": noise * 10**8 + noise[::-1],
    }[distribution]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = generate_vectors("clusters", 3000)
    tree = CoverTree.from_bytes(CoverTree.build(np.arange(3000), points).to_bytes())
    assert (tree.points == points[tree.ids]).all() and sorted(tree.ids) == list(
        range(3000)
    )
    centres = tree.coordinates[tree.centre]
    for node in np.arange(len(centres))[:, None]:
        expected_radius = np.linalg.norm(
            tree.coordinates[tree.rows(node)] - centres[node], axis=1
        ).max()
        assert expected_radius == pytest.approx(tree.radius[node][0])
        children = tree.children(node)
        if len(children):
            assert tree.centre[children[0]] == tree.centre[node]
            assert (tree.rows(children) == tree.rows(node)).all()
            min_separation = min(
                math.dist(*pair) for pair in combinations(centres[children], 2)
            )
            assert tree.radius[children].max() < min(min_separation, expected_radius)


@pytest.mark.parametrize(
    "shape",
    [
        "clusters",
        "uniform",
        "ties",
        "hot vector",
        "all negative scores",
        "beyond doubles",
    ],
)
def test_dual_tree_search_matches_brute_force(shape):
    points = generate_vectors(shape, 4000)
    ids = np.arange(4000)
    candidates = ids[1::2] if shape == "all negative scores" else ids
    search = DualTreeSearch(CoverTree.build(ids[::2], points[::2]), 7, skip_own_id=True)
    for block in np.array_split(candidates[::-1], 2):
        search.visit(CoverTree.build(block, points[block]))

    scores = points[::2] @ points[candidates].T
    scores[ids[::2, None] == candidates] = -(2**63 - 1)
    top_k_indices = np.argsort(-scores, axis=1, kind="stable")[:, :7]
    expected = (
        np.repeat(ids[::2], 7),
        candidates[top_k_indices].flat,
        np.take_along_axis(scores, top_k_indices, 1).flat,
    )
    assert set(zip(*search.matches(), strict=True)) == set(zip(*expected, strict=True))
    if shape == "clusters":
        assert search.pairs_scored < scores.size / 3


@pytest.mark.parametrize("values", [400, 120], ids=["one wave", "two waves"])
def test_multi_block_search_matches_brute_force(spark, values):
    rows = list(enumerate(generate_vectors("hot vector", 600).tolist(), -50))
    vectors = create_small_dataframe(spark, rows, INTEGER_EMBEDDING_SCHEMA)
    actual = top_inner_products(
        vectors.where("vec_id % 5 = 0"), vectors, 6, block_values=values
    )
    assert bag(actual) == bag(compute_expected_top_k(rows[::5], rows, 6))
    assert "Cartesian" not in get_physical_plan(
        actual
    ) and "Broadcast" not in get_physical_plan(actual)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [1.0, 2.0]),
        (5, [-1.0, 0.0, 8.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [9.0, 9.0]),
    ]
    duplicate_id_rows = [valid_rows[0], (2, [0.75])]
    vectors = create_small_dataframe(
        spark,
        valid_rows + invalid_rows + duplicate_id_rows,
        "vec_id long, embedding array<float>",
    )
    vectors = with_conflicting_columns(vectors)
    assert bag(top_inner_products(vectors, vectors, 20)) == bag(
        compute_expected_top_k(valid_rows, valid_rows, 20)
    )
    actual = top_inner_products(vectors, vectors, 1, skip_own_id=False)
    assert bag(actual) == bag(
        compute_expected_top_k(valid_rows, valid_rows, 1, skip_own_id=False)
    )


def test_empty_inputs_and_single_vector_return_no_matches(spark):
    single_df = create_small_dataframe(spark, [(0, [1])], INTEGER_EMBEDDING_SCHEMA)
    empty_df = create_small_dataframe(spark, [], INTEGER_EMBEDDING_SCHEMA)
    for queries, vectors in (
        (empty_df, single_df),
        (single_df, empty_df),
        (empty_df, empty_df),
        (single_df, single_df),
    ):
        assert top_inner_products(queries, vectors, 3).collect() == []
