"""Tests comparing single-block nearest-neighbor search with a brute-force search."""

import tracemalloc

import numpy as np
import pytest

from launchcast.learning import neighbors

N_TERMS = 300


def random_block(n_points: int, radius: float) -> tuple[neighbors._Points, np.ndarray]:
    """Return random points with a few common and many rare terms, along with their dense vectors."""
    rng = np.random.default_rng(0)
    shape = (n_points, N_TERMS)
    vectors = (
        (rng.random(shape) < 1 / np.arange(2, N_TERMS + 2))
        * rng.integers(1, 512, shape)
        / 1024
    )
    columns = (
        np.arange(n_points),
        np.ones(n_points, int),
        np.full(n_points, radius),
        rng.random(n_points) < 0.5,
    )
    return (
        neighbors._Points(*columns, *np.nonzero(vectors), vectors[vectors > 0]),
        vectors,
    )


@pytest.mark.parametrize("reach", [np.inf, 0.5, 0.0])
@pytest.mark.parametrize("n_points", [1, 4, 700])
def test_finds_exact_nearest_neighbors_within_radius(n_points, reach):
    points, vectors = random_block(n_points, reach)
    edges = neighbors._find_nearest_neighbors(
        points.only(points.asks), points, N_TERMS, 5
    ).to_pandas()
    assert (
        points.asks[edges["point"]].all()
        and (edges["point"] != edges["neighbor"]).all()
    )
    for point in np.flatnonzero(points.asks):
        distances, point_edges = (
            np.sqrt(np.square(vectors - vectors[point]).sum(axis=1)),
            edges[edges["point"] == point],
        )
        assert (
            point_edges["distance"].tolist()
            == distances[point_edges["neighbor"]].tolist()
        )
        assert sorted(point_edges["distance"]) == [
            distance
            for distance in sorted(np.delete(distances, point))[:5]
            if distance < reach
        ]


def test_block_search_does_not_materialize_full_distance_matrix():
    points, _ = random_block(neighbors.BLOCK_SIZE, np.inf)
    tracemalloc.start()
    neighbors._find_nearest_neighbors(points, points, N_TERMS, 15)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * neighbors.BLOCK_SIZE**2 / 2
