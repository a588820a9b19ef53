"""Tests checking exact-split forests against known rules and per-node brute-force results. All data is synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from launchcast.learning import brackets, forest
from launchcast.learning.batches import uniform_draws
from launchcast.learning.models import EXACT_FOREST, FOREST, Model
from launchcast.learning.training_set import TrainingSet
from launchcast.learning.trees import NO_THRESHOLD, replace_non_finite
from launchcast.operators.sampling import SEED

SMALL_FOREST_SETTINGS = replace(FOREST.default, n_trees=30, max_depth=3, min_leaf=3)


def make_games_df(spark, labels, **features):
    return spark.createDataFrame(
        pa.table(
            {"appid": np.arange(len(labels)), "is_successful": 1 * labels, **features}
        )
    )


def sample_copies(n_games, n_trees):
    return forest.bootstrap_counts(
        uniform_draws(np.arange(n_games), np.arange(n_trees), SEED)
    )


def scores(df, model):
    return np.array(
        [
            score
            for _, score in sorted(df.select("appid", model.probability()).collect())
        ]
    )


def impurity(labels, weights, right_mask):
    child_stats = [
        (weights[mask].sum(), np.average(labels[mask], weights=weights[mask]))
        for mask in (right_mask, ~right_mask)
    ]
    return sum(
        weight * positive_rate * (1 - positive_rate)
        for weight, positive_rate in child_stats
    )


@pytest.fixture(scope="module")
def noisy(spark):
    """Return signed, heavy-tailed and zero-inflated features with their labels, training set and exact-split forest."""
    rng = np.random.default_rng(5)
    values = np.c_[
        rng.normal(size=1500),
        rng.lognormal(0, 6, 1500),
        rng.integers(-200, 99, 1500).clip(0),
    ]
    labels = (
        (values[:, 0] > 0.3)
        ^ (values[:, 1] > 40)
        ^ (rng.random(1500) < 0.1 + values[:, 2] / 200)
    )
    training_set = TrainingSet.of(
        make_games_df(spark, labels, **dict(zip("abc", values.T, strict=True))),
        n_bins=8,
    )
    return (
        values,
        labels,
        training_set,
        EXACT_FOREST.fit(training_set, SMALL_FOREST_SETTINGS),
    )


def test_finds_exact_threshold_between_bin_edges(spark):
    price = np.random.default_rng(1).lognormal(2, 1, 20_000)
    labels = price > 12.34
    training_set = TrainingSet.of(make_games_df(spark, labels, price=price))
    stump_settings = replace(SMALL_FOREST_SETTINGS, max_depth=1)
    assert (
        min(
            ((price > edge) != labels).sum()
            for edge in training_set.preprocessing.cut_points[0]
        )
        > 50
    )

    trees = EXACT_FOREST.fit(training_set, stump_settings).classifier.trees
    for threshold, bootstrap_counts in zip(
        trees.cut[:, 1], sample_copies(len(price), stump_settings.n_trees), strict=True
    ):
        assert (
            threshold
            == (
                price[(bootstrap_counts > 0) & ~labels].max()
                + price[(bootstrap_counts > 0) & labels].min()
            )
            / 2
        )
    assert (trees.value[:, 2:] == [0, 1]).all()


def test_thresholds_are_midpoints_no_worse_than_bin_edges_or_adjacent_midpoints(noisy):
    values, labels, training_set, model = noisy
    trees, n_improved = model.classifier.trees, 0
    for tree, bootstrap_counts in enumerate(
        sample_copies(len(labels), SMALL_FOREST_SETTINGS.n_trees)
    ):
        weights, rows_by_node = bootstrap_counts * np.take(
            training_set.class_weights("balanced"), 1 * labels
        ), {1: np.flatnonzero(bootstrap_counts)}
        while rows_by_node:
            node, rows = rows_by_node.popitem()
            assert trees.value[tree, node] == pytest.approx(
                np.average(labels[rows], weights=weights[rows]), abs=1e-6
            )
            assert len(rows) >= SMALL_FOREST_SETTINGS.min_leaf
            if (
                node >= 2**SMALL_FOREST_SETTINGS.max_depth
                or trees.cut[tree, node] == NO_THRESHOLD
            ):
                continue
            feature = trees.feature[tree, node]
            threshold = trees.cut[tree, node]
            node_values, distinct_values = values[rows, feature], np.unique(
                values[rows, feature]
            )
            midpoints, bin_edges = (
                list((distinct_values[:-1] + distinct_values[1:]) / 2),
                training_set.preprocessing.cut_points[feature],
            )
            nearby_midpoints = midpoints[
                max(0, midpoints.index(threshold) - 1) : midpoints.index(threshold) + 2
            ]
            valid_splits = [
                split
                for split in bin_edges + nearby_midpoints
                if min((node_values > split).sum(), (node_values <= split).sum())
                >= SMALL_FOREST_SETTINGS.min_leaf
            ]
            impurities = {
                split: impurity(labels[rows], weights[rows], node_values > split)
                for split in valid_splits
            }
            assert impurities[threshold] == pytest.approx(min(impurities.values()))
            n_improved += (
                impurities[threshold]
                < min(impurities[split] for split in bin_edges if split in impurities)
                - 1e-9
            )
            rows_by_node |= {
                2 * node: rows[node_values <= threshold],
                2 * node + 1: rows[node_values > threshold],
            }
    assert n_improved > 100


@pytest.mark.usefixtures("many_partitions")
def test_thresholds_do_not_depend_on_partitioning(noisy, monkeypatch):
    *_, training_set, model = noisy
    monkeypatch.setattr(forest, "ROWS_WORTH_A_TASK", 400)
    np.testing.assert_equal(
        vars(EXACT_FOREST.fit(training_set, SMALL_FOREST_SETTINGS).classifier.trees),
        vars(model.classifier.trees),
    )


def test_model_separates_extreme_values_after_save_and_load(spark, tmp_path):
    extremes = [
        -np.inf,
        -1e300,
        -5e-324,
        -0.0,
        0.0,
        5e-324,
        1.0,
        np.nextafter(1, 2),
        1e300,
        np.inf,
        np.nan,
    ]
    labels = np.repeat(np.arange(len(extremes)) > 6, 30)
    games_df = make_games_df(spark, labels, x=np.repeat(extremes, 30))
    model = EXACT_FOREST.fit(
        TrainingSet.of(games_df, n_bins=2), replace(SMALL_FOREST_SETTINGS, max_depth=2)
    )
    model.save(spark, str(tmp_path / "model"))
    loaded_model = Model.load(spark, str(tmp_path / "model"))
    np.testing.assert_equal(
        vars(loaded_model.classifier.trees), vars(model.classifier.trees)
    )
    assert (scores(games_df, loaded_model) == labels).all()


@given(st.lists(st.floats(), min_size=2, max_size=60), st.data())
def test_bracket_converges_to_any_gap_within_sixteen_passes(numbers, data):
    values = np.unique(replace_non_finite(np.array([-np.inf, *numbers, np.inf])))
    gap_index = data.draw(st.integers(0, len(values) - 2))
    bracket = values[[[[0, -2], [-1, -1]]]]
    for _ in range(16):
        cell_ids = brackets.assign_cells(values, np.zeros(len(values), int), bracket)
        assert (np.diff(cell_ids) >= 0).all() and 0 <= cell_ids[0] < cell_ids[
            -1
        ] < brackets.N_CELLS
        occupied_cells = np.unique(cell_ids)
        cell_bounds = np.array(
            [values[cell_ids == cell_id][[0, -1]] for cell_id in occupied_cells]
        )
        bracket = brackets.refine_brackets(
            np.minimum(cell_ids[[gap_index]], occupied_cells[-2]),
            occupied_cells,
            cell_bounds,
        )
    assert (
        not brackets.is_unresolved(bracket).any()
        and values[gap_index] <= brackets.midpoints(bracket)[0] < values[gap_index + 1]
    )
