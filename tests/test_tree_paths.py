"""Tests for tree traversal and bootstrap sampling against naive reference implementations."""

import numpy as np
import pytest

from launchcast.learning import forest
from launchcast.learning.batches import uniform_draws
from launchcast.learning.trees import NO_SPLIT, TreeEnsemble


@pytest.mark.parametrize("depth", [0, 1, 3, 4])
def test_descend_matches_naive_traversal(depth):
    rng = np.random.default_rng(0)
    thresholds = rng.choice([0, 1, 2, NO_SPLIT], (5, 16)).astype(np.uint8)
    trees = TreeEnsemble(
        rng.integers(0, 6, thresholds.shape, np.int16), thresholds, np.empty(0)
    )
    bins = rng.integers(0, 4, (30, 6), np.uint8)

    def traverse(tree_idx: int, game_idx: int) -> int:
        node = 1
        for _ in range(depth):
            node = 2 * node + int(
                bins[game_idx, trees.feature[tree_idx, node]]
                > thresholds[tree_idx, node]
            )
        return node

    node_matrix = trees.descend(np.arange(5), bins, np.arange(30)[:, None], depth)
    assert node_matrix.tolist() == [
        [traverse(tree_idx, game_idx) for tree_idx in range(5)]
        for game_idx in range(30)
    ]
    tree_idx = rng.integers(0, 5, 50)
    game_idx = rng.integers(0, 30, 50)
    assert trees.descend(tree_idx, bins, game_idx, depth).tolist() == list(
        map(traverse, tree_idx, game_idx)
    )


def test_bootstrap_samples_list_each_sampled_game_once_with_its_count():
    appids = np.arange(3000) * 10
    batch = forest._TreeBatch(
        50,
        TreeEnsemble.unsplit(25, 0),
        np.ones((25, 1), bool),
        np.array([2]),
        1,
        1,
        (1.0, 1.0),
        42,
    )
    packed_totals = np.zeros((25, len(appids)), np.int64)
    for tree_idx, game_idx, packed_counts in forest._draw_bootstrap_samples(
        batch, appids
    ):
        np.add.at(packed_totals, (tree_idx, game_idx), packed_counts)
    sample_counts = forest.bootstrap_counts(
        uniform_draws(appids, np.arange(50, 75), 42)
    )
    np.testing.assert_array_equal(
        packed_totals, sample_counts + (sample_counts > 0) * forest._PACKED_COUNT_UNIT
    )
