"""Tests for the cosine similarity join and nearest-neighbour search against brute-force results."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hourloom.llm import neighbours
from hourloom.llm.embedding_dedup import cosine_components
from hourloom.llm.neighbours import (
    CrossPolytopeLSH,
    hadamard_transform,
    find_nearest_neighbours,
)
from hourloom.llm.queries import embedding_neighbours, read_corpus_table
from tests.llm.corpus import brute_force_components, embeddings
from tests.support import collect_tuples

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, nan],
    [1.0, inf],
    [1.0, inf],
]


def make_clustered_vectors(n_rows: int, dim: int, noise: float) -> np.ndarray:
    """Generate clustered vectors with varying norms, about a third in the first cluster."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, dim))[np.maximum(rng.integers(-20, 40, n_rows), 0)]
    vectors = centres + noise * rng.normal(size=centres.shape)
    return (vectors * rng.lognormal(0, 0.5, (n_rows, 1))).astype(np.float32)


@pytest.mark.parametrize("length, cell_rows", [(64, 8192), (20, 24), (3, 16)])
def test_cosine_components_match_brute_force_across_grid_sizes(
    spark, length, cell_rows
):
    vectors = make_clustered_vectors(500, length, 0.23)
    vectors[-30:] = vectors[:10].repeat(3, axis=0)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    result_df = cosine_components(
        embeddings(spark, enumerate(vectors)), cell_rows=cell_rows
    )
    expected = brute_force_components((unit_vectors @ unit_vectors.T >= 0.95).tolist())
    assert collect_tuples(result_df) == [(*row, row[0] == row[2]) for row in expected]


def test_invalid_vectors_are_isolated_and_duplicate_rows_are_linked(spark):
    rows = [
        (10, [1, 1]),
        (10, [1, 1]),
        (None, [3e38, 3e38]),
        (11, [1, 1, 0]),
        (12, [2, 2, 0]),
    ]
    assert collect_tuples(
        cosine_components(embeddings(spark, [*enumerate(INVALID_VECTORS), *rows]))
    ) == [
        (None, 2, 10, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(INVALID_VECTORS))),
        (10, 2, 10, True),
        (10, 2, 10, True),
        (11, 1, 11, True),
        (12, 1, 11, False),
    ]


def test_cosine_threshold_is_inclusive(spark):
    df = embeddings(spark, enumerate([[1, 0], [3, 4], [3, -4.00001]]))
    assert collect_tuples(cosine_components(df, 0.6), "vec_id", "n_links") == [
        (0, 1),
        (1, 1),
        (2, 0),
    ]


def test_empty_input(spark):
    assert collect_tuples(cosine_components(embeddings(spark, []))) == []
    assert (
        collect_tuples(find_nearest_neighbours(embeddings(spark, []), lit(True)).rows)
        == []
    )


def test_hadamard_transform_is_orthogonal_with_equal_magnitude_entries():
    matrix = hadamard_transform(np.eye(16))
    np.testing.assert_allclose(matrix @ matrix.T, np.eye(16), atol=1e-12)
    np.testing.assert_allclose(np.abs(matrix), 0.25)


def test_probes_start_at_query_bucket_and_visit_each_bucket_once():
    vectors = make_clustered_vectors(50, 6, 1).astype(float)
    lsh = CrossPolytopeLSH(vectors, n_buckets=200, n_tables=1)
    probes = lsh.probes(vectors, lsh.n_buckets)
    assert (probes[:, :1] == lsh.probes(vectors, 1)).all()
    assert (np.sort(probes) == np.arange(lsh.n_buckets)).all()


def compute_recall(result: list[tuple], vectors: np.ndarray, query_ids: range) -> float:
    """Validate ranks and distances, and return recall@10 against the exact nearest neighbours."""
    n_hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = inf
        _, ranks, ids, scores = zip(*(row for row in result if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and list(zip(scores, ids)) == sorted(
            zip(scores, ids)
        )
        np.testing.assert_allclose(scores, distances[list(ids)], rtol=1e-12)
        n_hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return n_hits / len(result)


@pytest.mark.parametrize("noise, shift", [(0.2, 0), (10, 50)])
def test_recall_generalizes_beyond_pilot_queries_with_varying_norms(
    spark, monkeypatch, noise, shift
):
    monkeypatch.setattr(neighbours, "ROWS_PER_SHARE", 100)
    vectors = make_clustered_vectors(3000, 24, noise) + np.float32(shift)
    df = embeddings(spark, enumerate(vectors))
    result = find_nearest_neighbours(
        df, col("vec_id") % 10 == 0, bucket_rows=20, pilot_queries=50
    )
    assert result.pilot_recall >= 0.97
    assert (
        compute_recall(collect_tuples(result.rows), vectors, range(0, 3000, 10)) >= 0.9
    )


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_id(spark):
    rows = [
        (100, [1, 1]),
        (100, [1, 1]),
        (13, [1, 2]),
        (12, [2, 1]),
        (12, [9, 9]),
        (11, [-2, -3]),
    ]
    rows += [
        (None, [1, 1]),
        (200, [1, 1, 1]),
        (14, [1, 1, 3]),
        *enumerate(INVALID_VECTORS),
    ]
    result = find_nearest_neighbours(
        embeddings(spark, rows), col("vec_id") % 100 == 0, recall=0.1
    )
    expected = [(100, 1, 12, 1), (100, 2, 13, 1), (100, 3, 11, 5), (200, 1, 14, 2)]
    assert collect_tuples(result.rows) == expected


def test_returns_smallest_ids_among_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_SHARE", 30)
    df = embeddings(spark, enumerate([[0.1, 0.7, 0.3]] * 200))
    result = find_nearest_neighbours(df, col("vec_id") == 1, k=3)
    assert collect_tuples(result.rows) == [(1, 1, 0, 0), (1, 2, 2, 0), (1, 3, 3, 0)]


def test_embedding_neighbours_query_meets_recall_target(spark, sample_dir):
    rows = collect_tuples(
        read_corpus_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in rows])
    result = collect_tuples(embedding_neighbours(spark, sample_dir))
    assert compute_recall(result, vectors, range(0, len(vectors), 100)) >= 0.9
