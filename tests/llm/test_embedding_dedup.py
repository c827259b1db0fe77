"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math
from itertools import combinations

import numpy as np
import pytest

from ledgerloom.llm.embedding_dedup import find_similar_vectors
from tests.llm.support import sort_nulls_first, min_reachable_ids, table
from tests.support.compare import tuples_of

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(rows, threshold):
    ids, vectors = zip(*rows, strict=True)
    unit_vectors = {
        index: np.array(vector) / math.hypot(*vector)
        for index, vector in enumerate(vectors)
        if vector and None not in vector and any(vector) and np.isfinite(vector).all()
    }
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(unit_vectors.items(), 2)
        if len(a) == len(b) and a @ b >= threshold
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    component_ids = min_reachable_ids(ids, edges)
    return sort_nulls_first(
        (i, n, c, i == c) for i, n, c in zip(ids, degrees, component_ids, strict=True)
    )


def make_clustered_and_edge_case_rows():
    rng = np.random.default_rng(0)
    vectors = []
    for dim, num_clusters, cluster_size in [
        (64, 40, 6),
        (64, 1, 200),
        (13, 20, 6),
        (3, 100, 1),
    ]:
        centroids = np.repeat(
            rng.normal(size=(num_clusters, dim)), cluster_size, axis=0
        )
        # This noise level gives within-cluster cosine similarities both above and below 0.95.
        noisy_vectors = centroids + rng.normal(0, 0.23, centroids.shape)
        vectors += (
            noisy_vectors * rng.uniform(0.1, 10, (len(noisy_vectors), 1))
        ).tolist()
    vectors += [
        None,
        [],
        [0.0] * 3,
        [0.0] * 3,
        [1.0, None, 1.0],
        [1e200] * 3,
        [1e-200] * 3,
    ]
    vectors += [
        [1.0, 1.0, non_finite]
        for non_finite in (math.nan, math.nan, math.inf, -math.inf)
    ]
    vectors += [[2.0], [5.0], [-1.0], [0.0, 1.0], [-0.0, 1.0]]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors, strict=True))
    return [
        *rows,
        rows[0],
        rows[0],
        (None, vectors[1]),
        (None, [1.0] * 5),
        (-1, vectors[300]),
    ]


@pytest.mark.parametrize(
    ("threshold", "width", "cell_rows"), [(0.95, 8, 8192), (0.95, 4, 4), (0.8, 8, 30)]
)
def test_similar_vectors_match_brute_force(spark, threshold, width, cell_rows):
    rows = make_clustered_and_edge_case_rows()
    result_df = find_similar_vectors(
        table(spark, rows, SCHEMA), threshold, width, cell_rows
    )
    assert tuples_of(result_df) == brute_force_dedup(rows, threshold)


def test_cosine_similarity_threshold_is_inclusive(spark):
    # The second vector has norm 20, so its cosine similarity to the first is 19 / 20.
    rows = [(1, [1, 0, 0, 0, 0]), (2, [19, 5, 3, 2, 1]), (3, [19, -5, -3, -2, -1.001])]
    result_df = find_similar_vectors(
        table(spark, rows, "vec_id long, embedding array<float>")
    )
    assert tuples_of(result_df) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(table(spark, [], SCHEMA)).collect() == []
