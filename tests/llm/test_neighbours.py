"""Tests for projected nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from sensorlake.llm.neighbours import SearchSpec, nearest_neighbours
from sensorlake.llm.projected_search import ProjectedIndex, chi_square_quantile
from tests.building import INF, NAN, frame
from tests.comparing import assert_same_rows

SCHEMA = "vec_id long, embedding array<float>, score string, shard string"


def make_vectors_df(spark, rows):
    return frame(spark, [(*row, "extra", "extra") for row in rows], SCHEMA)


def find_exact_neighbours(matrix: np.ndarray, query_id: int, k: int) -> set[int]:
    scores = matrix @ matrix[query_id]
    scores[query_id] = -INF
    return set(np.argsort(-scores)[:k].tolist())


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=0.002)
    assert chi_square_quantile(0.99, 8) == pytest.approx(20.090, abs=0.002)


@pytest.mark.parametrize("growth", [2, 8])
def test_recall_across_shards_blocks_and_rounds_with_varying_norms(spark, growth):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3_000, 32)) * rng.uniform(0.2, 3, (3_000, 1))
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    spec = SearchSpec(
        shard_components=40_000, block_queries=60, leaf_size=8, round_growth=growth
    )
    neighbours = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 20, spec
    ).collect()
    assert len(neighbours) == 150 * 20
    for row in neighbours:
        assert row.score == np.cumsum(matrix[row.query_id] * matrix[row.vec_id])[-1]
    true_positives = sum(
        row.vec_id in find_exact_neighbours(matrix, row.query_id, 20)
        for row in neighbours
    )
    assert true_positives / len(neighbours) >= spec.confidence


def test_search_terminates_early_on_clustered_data():
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(50, 64)), 100, axis=0) + rng.normal(
        0, 0.1, (5_000, 64)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ids = np.arange(5_000)
    query_ids = np.arange(0, 5_000, 50)
    index = ProjectedIndex(ids, matrix, rng.normal(size=(65, 8)), leaf_size=32)
    neighbour_ids, _, verified_counts = index.search(
        query_ids, matrix[query_ids], 10, chi_square_quantile(0.97, 8)
    )
    ground_truth = (
        find_exact_neighbours(matrix, query_id, 10) for query_id in query_ids
    )
    true_positives = [
        len(expected & set(actual))
        for expected, actual in zip(ground_truth, neighbour_ids)
    ]
    assert np.mean(true_positives) >= 9.7
    assert verified_counts.mean() < 0.1 * len(matrix)


def test_bounds_from_other_shards_prune_candidates_and_preserve_recall():
    rng = np.random.default_rng(3)
    # Each shard holds five members of each cluster, fewer than the k neighbours requested.
    matrix = np.tile(rng.normal(size=(1_000, 64)), (20, 1)) + rng.normal(
        0, 0.1, (20_000, 64)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    shard_vec_ids = np.arange(15_000, 20_000)
    query_ids = np.arange(100)
    exact_scores = matrix[query_ids] @ matrix.T
    kth_ids = np.argsort(-exact_scores[:, :15_000])[:, 10]
    index = ProjectedIndex(
        shard_vec_ids, matrix[shard_vec_ids], rng.normal(size=(65, 8)), leaf_size=32
    )
    search_args = query_ids, matrix[query_ids], 10, chi_square_quantile(0.97, 8)

    neighbour_ids, neighbour_scores, verified_counts = index.search(
        *search_args, (kth_ids, exact_scores[query_ids, kth_ids])
    )
    exceeds_bound = exact_scores > exact_scores[query_ids, kth_ids][:, None]
    rows, cols = np.nonzero(neighbour_scores > -INF)
    assert exceeds_bound[rows, neighbour_ids[rows, cols]].all()
    assert len(rows) >= 0.97 * exceeds_bound[:, shard_vec_ids].sum()
    assert verified_counts.sum() < 0.25 * index.search(*search_args)[2].sum()


def test_multi_round_search_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = make_vectors_df(spark, [(n, [1.0, n - 4.0]) for n in range(9)])
    spec = SearchSpec(shard_components=4, round_growth=2)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0"), 20, spec
    )
    assert_same_rows(neighbours_df, [(0, n, n, 17.0 - 4 * n) for n in range(1, 9)])


def test_breaks_ties_by_id_and_skips_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (7, [2.0]),
        (8, [-1.0, 5.0]),
    ]
    invalid_vectors = [None, [], [0.0, 0.0], [9.0, None], [NAN, 1.0], [INF, 1.0]]
    vectors_df = make_vectors_df(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            *enumerate(invalid_vectors, 20),
            (None, [9.0, 9.0]),
        ],
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 20"), 20
    )
    assert_same_rows(
        neighbours_df, [(0, 1, 4, 2.0), (0, 2, 7, 2.0), (0, 3, 9, 2.0), (0, 4, 8, -1.0)]
    )
    assert nearest_neighbours(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0), 5).isEmpty()


@pytest.mark.parametrize("growth", [2, 8])
def test_returns_smallest_ids_among_identical_vectors(spark, growth):
    vectors_df = make_vectors_df(spark, [(n, [0.1, 0.7, -0.3]) for n in range(600)])
    spec = SearchSpec(shard_components=500, round_growth=growth)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1"), 3, spec
    )
    assert_same_rows(neighbours_df.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])
