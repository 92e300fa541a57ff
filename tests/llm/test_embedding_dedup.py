"""Tests that lattice hashing finds similar vectors with high recall, no duplicate links and no false positives."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from alarmweave.llm.e8 import LatticeHash, nearest_facets, nearest_e8_points
from alarmweave.llm.embedding_dedup import CosineRule, embedding_components
from alarmweave.llm.queries import embedding_duplicates
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import min_reachable_ids, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
E8_ROOTS = np.array(
    [
        point
        for values in ((-1, 0, 1), (-0.5, 0.5))
        for point in product(values, repeat=8)
        if np.dot(point, point) == 2 and sum(point) % 2 == 0
    ]
)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_points_decode_to_the_nearest_lattice_point_and_facet():
    points = np.random.default_rng(1).uniform(-4, 4, (2000, 8))
    nearest = nearest_e8_points(points)
    assert len(E8_ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    projections = (points - nearest) @ E8_ROOTS.T
    assert projections.max() <= 1
    assert (
        nearest_facets(points - nearest) == E8_ROOTS[projections.argmax(axis=1)]
    ).all()


@pytest.mark.parametrize("n_vectors", [0, 10**4, 10**5, 10**7, 10**9])
def test_recall_at_threshold_is_independent_of_dataset_size(n_vectors):
    rng = np.random.default_rng(2)
    lattice = LatticeHash.tuned(n_vectors, 0.9, 0.98, 256)
    left = normalize_rows(rng.standard_normal((2000, 64)))
    right = generate_vectors_at_cosine(rng, left, 0.9)
    cells = [
        (lattice.cells(left, table), lattice.cells(right, table))
        for table in range(lattice.n_tables)
    ]
    assert (
        np.any(
            [(a == b[:, :1]) | (b == a[:, :1]) for a, b in cells], axis=(0, 2)
        ).mean()
        >= 0.96
    )


@pytest.mark.parametrize("n_vectors", [10**4, 10**5, 10**6])
def test_random_collisions_stay_near_budget(n_vectors):
    lattice = LatticeHash.tuned(n_vectors, 0.9, 0.98, 256)
    left, right = (
        normalize_rows(vectors)
        for vectors in np.random.default_rng(5).standard_normal((2, 1000, 64))
    )
    a = lattice.cells(left, 0)[:, None]
    b = lattice.cells(right, 0)[None]
    assert ((a == b[..., :1]) | (b == a[..., :1])).any(
        axis=2
    ).mean() * n_vectors <= 2 * 256


def test_query_finds_pairs_just_above_threshold_and_none_below(spark, folder_with):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.standard_normal((600, 64)))
    matrix = np.vstack(
        [
            base,
            7 * generate_vectors_at_cosine(rng, base[:400], 0.901),
            generate_vectors_at_cosine(rng, base[400:], 0.899),
        ]
    )
    df = spark.createDataFrame(
        enumerate(matrix.tolist()), "vec_id long, embedding array<float>"
    )
    n_links = np.array(
        [
            row[1]
            for row in collect_sorted_rows(
                embedding_duplicates(spark, folder_with(embeddings=df))
            )
        ]
    )
    ground_truth = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9).sum(
        axis=1
    ) - 1
    assert (n_links <= ground_truth).all()
    assert n_links.sum() / ground_truth.sum() >= 0.95


def test_link_counts_are_exact_for_dense_clusters_and_duplicates(
    spark, many_partitions
):
    rng = np.random.default_rng(4)
    centres = normalize_rows(rng.standard_normal((3, 16)))
    clustered = generate_vectors_at_cosine(
        rng, np.repeat(centres, [150, 20, 2], axis=0), 0.96
    )
    matrix = np.vstack(
        [
            clustered,
            clustered[:30],
            clustered[:5],
            normalize_rows(rng.standard_normal((50, 16))),
        ]
    )
    is_similar = matrix @ matrix.T >= 0.9
    ids = list(range(len(matrix)))
    components = min_reachable_ids(ids, zip(*np.nonzero(is_similar)))
    rule = CosineRule(recall=1 - 1e-7, block_rows=25, tables_per_pass=20)
    result = embedding_components(
        spark.createDataFrame(enumerate(matrix.tolist()), VECTORS_SCHEMA), rule
    )
    assert_rows_equal(
        result,
        [(n, is_similar[n].sum() - 1, components[n], components[n] == n) for n in ids],
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    similar = [
        (20, [1e300, 1e300]),
        (21, [1e-320, 1e-320]),
        (21, [1.0, 1.0]),
        (21, [1.0, 1.0]),
        (None, [2.0, 2.0]),
    ]
    dissimilar = [(22, [1.0, 1.0, 0.0]), (21, [-1.0, 1.0]), (None, [-1.0, -1.0])]
    result = embedding_components(
        with_conflicting_columns(
            spark.createDataFrame(
                [*enumerate(invalid), *similar, *dissimilar], VECTORS_SCHEMA
            )
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid)), 22, 21, None]
    ]
    assert_rows_equal(
        result, [*singletons, *((vec_id, 4, 20, vec_id == 20) for vec_id, _ in similar)]
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(spark.createDataFrame([], VECTORS_SCHEMA)).isEmpty()
