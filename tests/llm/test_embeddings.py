"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from playlytics.llm import queries
from playlytics.llm.dedup.embeddings import embedding_classes
from playlytics.llm.dedup.projections import CollisionSearch, normalize_rows
from playlytics.sources.literals import literal_rows
from tests.llm.corpus import connected_components
from tests.support import assert_results_equal, collect_sorted_rows, run_sql

SCHEMA = "vec_id long, label int, embedding array<float>"


def rotate_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def candidate_matrix(
    search: CollisionSearch, left: np.ndarray, right=None
) -> np.ndarray:
    is_candidate = np.zeros((len(left), len(left if right is None else right)), bool)
    for pairs in search.candidates(left, right):
        is_candidate[pairs] = True
    return is_candidate


@pytest.mark.parametrize("projections", [1, 7, 64, 255])
def test_bitset_collision_counts_match_brute_force(projections):
    rng = np.random.default_rng(2)
    search = CollisionSearch(projections=projections)
    vectors = normalize_rows(rng.normal(size=(600, 4)))
    projected = (
        np.random.default_rng([search.seed, 0]).normal(size=(projections, 4))
        @ vectors.T
    )
    radius = 1.7 * math.sqrt(2 - 2 * search.threshold)
    expected = (
        sum(abs(row[:, None] - row) < radius for row in projected)
        >= search.min_collisions
    )
    assert (candidate_matrix(search, vectors) == np.triu(expected, 1)).all()
    assert (
        candidate_matrix(search, vectors[:70], vectors[70:]) == expected[:70, 70:]
    ).all()
    assert candidate_matrix(search, vectors[:0], vectors).size == 0
    assert candidate_matrix(search, vectors, vectors[:0]).size == 0


def test_search_recalls_pairs_at_threshold_and_prunes_dissimilar_pairs():
    rng = np.random.default_rng(0)
    search = CollisionSearch()
    left = normalize_rows(rng.normal(size=(2000, 64)))
    right = rotate_to_cosine(left, 0.93, rng)
    shares_cell = (search.cells(left, 12) == search.cells(right, 12)).any(axis=1)
    candidates = candidate_matrix(search, left, right)
    assert (shares_cell & candidates.diagonal()).mean() >= 0.998
    assert candidates.mean() < 0.001


@pytest.mark.parametrize("cell_vectors, copies", [(1024, 2), (150, 2), (50, 8)])
def test_dense_clusters_duplicates_and_borderline_pairs_match_brute_force(
    spark, cell_vectors, copies
):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(150, 32)))
    cluster = rotate_to_cosine(np.repeat(base[:1], 200, axis=0), 0.96, rng)
    borderline = [
        rotate_to_cosine(base[:50], 0.9301, rng),
        rotate_to_cosine(base[50:100], 0.9299, rng),
    ]
    vectors = np.concatenate(
        [base, cluster, *borderline, base[[3] * 40], 7 * base[:9]]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = literal_rows(spark, zip(components, labels.tolist(), vectors.tolist()), SCHEMA)
    assert collect_sorted_rows(
        embedding_classes(df, cell_vectors=cell_vectors, copies_per_pass=copies)
    ) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in components.items()
    ]


def test_invalid_vectors_and_null_labels_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    isolated = [
        *((1, vector) for vector in invalid_vectors),
        (None, [1.0]),
        (None, [1.0]),
        (1, [1.0, 1.0, 0.0]),
    ]
    linked = [(-1, 1, [3e38, 3e38]), (-2, 1, [1e-40, 1e-40]), (-2, 1, [1e-40, 1e-40])]
    rows = [
        *((vec_id, *row) for vec_id, row in enumerate(isolated)),
        *linked,
        (None, 1, [1.0, 1.0]),
    ]
    assert collect_sorted_rows(
        embedding_classes(literal_rows(spark, rows, SCHEMA))
    ) == [
        (-2, 1, -2, True),
        (-1, 1, -2, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(isolated))),
    ]


def test_duplicate_id_keeps_one_valid_vector_regardless_of_row_order(spark):
    rows = [(1, 1, None), (1, 1, [1.0, 0.0]), (1, 1, [0.0, 1.0]), (2, 1, [2.0, 0.0])]
    rows.append((3, 1, [0.0, 2.0]))
    result, reversed_result = (
        collect_sorted_rows(embedding_classes(literal_rows(spark, data, SCHEMA)))
        for data in (rows, rows[::-1])
    )
    assert result == reversed_result
    assert [row[1] for row in result] in ([1, 1, 0], [1, 0, 1])


def test_query_matches_reference_sql(spark, usual):
    expected = run_sql(usual, "SELECT * FROM near_duplicate_embeddings")
    assert_results_equal(queries.near_duplicate_embeddings(spark, usual), expected)
