"""Tests for cover trees and embedding deduplication against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from parcelclock.llm import cover_tree
from parcelclock.llm.cover_tree import CoverTree, chord_distance, find_linked_node_pairs
from parcelclock.llm.embedding_dedup import (
    find_embedding_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import connected_components, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(dimensions, count=600):
    """Generate random vectors with a tight cluster, a near-threshold cluster and duplicates."""
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(count, dimensions))
    for start, noise in ((0, 0.01), (100, 0.14), (200, 0)):
        vectors[start : start + 100] = (
            vectors[start] + noise * vectors[start : start + 100]
        )
    return rng.permutation(vectors * rng.choice([0.5, 1, 8], (count, 1)))


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_traversal_covers_each_similar_pair_once(dimensions):
    vectors = generate_clustered_vectors(dimensions)
    left = CoverTree(vectors[:350])
    right = CoverTree(vectors[350:])
    pair_counts = np.zeros((350, 250), int)
    for a, b, _ in find_linked_node_pairs(left, right, 0.98):
        for i, j in zip(a[:, None], b[:, None], strict=True):
            pair_counts[np.ix_(left.members(i)[0], right.members(j)[0])] += 1
    assert (
        pair_counts == (cosine_similarity_matrix(vectors)[:350, 350:] >= 0.98)
    ).all()


def test_cover_tree_invariants_hold():
    vectors = np.random.default_rng(0).normal(size=(1500, 3))
    tree = CoverTree(vectors)
    distances = chord_distance(cosine_similarity_matrix(vectors))
    for node in np.flatnonzero(tree.size > 16)[:, None]:
        children = tree.children(node)[0]
        radius = tree.radius[node[0]]
        centres = tree.centres(children)
        assert centres[0] == tree.centres(node)[0]
        assert sorted(tree.members(children)[0]) == sorted(tree.members(node)[0])
        assert distances[centres[0], tree.members(node)[0]].max() <= radius + 1e-7
        assert (
            distances[np.ix_(centres, centres)] + np.eye(len(centres)) * 2
        ).min() > radius / 2
        assert tree.radius[children].max() <= radius / 2


def test_traversal_prunes_most_pairs_in_low_dimensions(monkeypatch):
    tree = CoverTree(np.random.default_rng(0).normal(size=(6000, 3)))
    comparison_counts = []
    original_cosines = cover_tree._cosines

    def spy_cosines(left, a, right, b):
        comparison_counts.append(len(a) * len(b))
        return original_cosines(left, a, right, b)

    monkeypatch.setattr(cover_tree, "_cosines", spy_cosines)
    list(find_linked_node_pairs(tree, tree, 0.999))
    assert sum(comparison_counts) < 0.2 * 6000**2


@pytest.mark.parametrize(("dimensions", "cell_size"), [(3, 20), (64, 90)])
def test_degrees_and_components_match_brute_force_across_cells(
    spark, dimensions, cell_size
):
    vectors = generate_clustered_vectors(dimensions)
    labels = (np.arange(600) % 4 == 0).astype(int)
    adjacency = (
        (cosine_similarity_matrix(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    roots = connected_components(range(600), np.argwhere(adjacency).tolist())
    rows = list(zip(range(600), vectors.tolist(), labels.tolist(), strict=True))
    df = spark.createDataFrame(rows, SCHEMA)
    actual = find_embedding_duplicates(df, within="label", cell_size=cell_size)
    assert_same_rows(
        actual, [(n, int(adjacency[n].sum()), roots[n], roots[n] == n) for n in roots]
    )


def test_similar_pairs_include_cosine_similarity(spark):
    vectors = generate_clustered_vectors(8, count=330)
    df = spark.createDataFrame(
        [(n, v, 0) for n, v in enumerate(vectors.tolist())], SCHEMA
    )
    cosines = np.triu(cosine_similarity_matrix(vectors), 1)
    expected = [
        (i, j, float(cosines[i, j])) for i, j in np.argwhere(cosines >= 0.98).tolist()
    ]
    assert_same_rows(find_similar_pairs(df, cell_size=150), expected)


def test_handles_edge_case_vectors(spark):
    unit_x = [1.0, 0.0, 0.0, 0.0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        *([1.0, x, 0.0, 0.0] for x in (None, math.nan, math.inf)),
    ]
    rows = [
        (1, unit_x, 0),
        (
            2,
            [49.0, 7.0, 7.0, 1.0],
            0,
        ),  # Cosine similarity with the first row is exactly 49 / 50.
        (3, [49.0, -7.0, -7.0, -1.01], 0),
        (4, [1e300, 1e300], 0),
        (5, [1e-300, 1e-300], 0),
        (5, [1e-300, 1e-300], 0),
        (6, unit_x, 1),
        (7, unit_x, None),
        (8, unit_x, None),
        (None, unit_x, 0),
        *((10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    duplicates_by_id = {
        1: (1, 1, True),
        2: (1, 1, False),
        4: (1, 4, True),
        5: (1, 4, False),
    }
    expected = [
        (vec_id, *duplicates_by_id.get(vec_id, (0, vec_id, True)))
        for vec_id, _, _ in rows
    ]
    assert_same_rows(find_embedding_duplicates(df, within="label"), expected)
