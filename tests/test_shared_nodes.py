"""Tests that forests in one hyperparameter search compute histograms for shared nodes only once."""

from dataclasses import replace

import numpy as np

from launchcast.learning import forest
from launchcast.learning.forest import ForestSettings, fit_forests
from launchcast.learning.trees import TreeEnsemble, binned_blocks
from tests.random_games import random_training_sets

SMALL_FOREST_SETTINGS = ForestSettings("none", max_depth=4, n_trees=10)
SETTINGS_VARIANTS = [
    SMALL_FOREST_SETTINGS,
    replace(SMALL_FOREST_SETTINGS, min_leaf=25),
    replace(SMALL_FOREST_SETTINGS, class_weight="balanced"),
]


def test_shared_node_histogram_is_computed_once(spark):
    [training] = random_training_sets(spark, 500)
    root_batches = [
        batch
        for settings in SETTINGS_VARIANTS
        for batch in forest._init_tree_batches(
            settings, TreeEnsemble.unsplit(10, 0), training, 42
        )
    ]
    blocks = (
        binned_blocks(training.rows, training.preprocessing)
        .selectExpr("*", "0 AS lane")
        .toArrow()
        .to_batches()
    )
    histograms = forest._compute_partition_histograms(
        blocks, dict(enumerate(root_batches)), 1
    )
    assert [bool(row["counts"][0].as_py()) for row in histograms] == [
        True,
        False,
        False,
    ]


def test_jointly_fitted_forests_match_separately_fitted_forests(spark):
    [training] = random_training_sets(spark, 500)
    jointly_fitted = [
        vars(classifier.trees)
        for classifier in fit_forests(training, SETTINGS_VARIANTS)
    ]
    np.testing.assert_equal(
        jointly_fitted,
        [
            vars(fit_forests(training, [settings])[0].trees)
            for settings in SETTINGS_VARIANTS
        ],
    )
    assert 0 < (jointly_fitted[0]["cut"] != jointly_fitted[1]["cut"]).mean() < 1
