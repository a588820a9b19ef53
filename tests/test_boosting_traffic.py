"""Tests for the amount of data collected to the driver during gradient boosting."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from launchcast.learning import batches, boosting
from launchcast.learning.boosting import BoostedSettings, fit_boosted_models
from tests.random_games import random_training_sets


@pytest.mark.parametrize(
    ("n_sets", "n_models"),
    [(3, 8), (5, 1), (1, 6)],
    ids=["search", "years", "variants"],
)
def test_multi_task_fit_collects_less_data_and_produces_same_trees(
    spark, monkeypatch, n_sets, n_models
):
    training_sets = random_training_sets(spark, 800, n_sets)
    fine_binning = replace(
        training_sets[0].preprocessing, cut_points=[np.linspace(-2, 2, 31).tolist()] * 9
    )
    training_sets = [
        replace(training_set, preprocessing=fine_binning)
        for training_set in training_sets
    ]
    candidates = [BoostedSettings(2, 4 - n % 2, 0.1 + n / 100) for n in range(n_models)]
    original_collect = RDD.collect

    def fit_and_measure() -> tuple[list, int]:
        collected = []
        monkeypatch.setattr(
            RDD,
            "collect",
            lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
        )
        classifiers_by_set = fit_boosted_models(training_sets, candidates)
        return [
            vars(classifier.trees)
            for classifiers in classifiers_by_set
            for classifier in classifiers
        ], len(pickle.dumps(collected))

    expected, single_task_bytes = fit_and_measure()
    monkeypatch.setattr(boosting, "ROWS_WORTH_A_TASK", 1)
    monkeypatch.setattr(batches, "MAX_ROWS_PER_TASK", 15 * n_sets)
    actual, multi_task_bytes = fit_and_measure()
    np.testing.assert_equal(actual, expected)
    assert multi_task_bytes < single_task_bytes / 2


@pytest.mark.parametrize(
    ("n_sets", "n_models"),
    [
        pytest.param(4, 1, id="years"),
        pytest.param(1, 4, id="variants"),
    ],
)
def test_small_aggregates_stay_on_executors_over_many_rounds(
    spark, monkeypatch, n_sets, n_models
):
    training_sets = random_training_sets(spark, 800, n_sets)
    fine_binning = replace(
        training_sets[0].preprocessing, cut_points=[np.linspace(-2, 2, 31).tolist()] * 9
    )
    training_sets = [
        replace(training_set, preprocessing=fine_binning)
        for training_set in training_sets
    ]
    feature_sets = [fine_binning.features[n:] for n in range(n_models)]
    original_collect = RDD.collect

    def fit_and_measure(n_tasks: int) -> tuple[list, int]:
        collected = []
        monkeypatch.setattr(boosting, "tasks_for_cluster", lambda *_: n_tasks)
        monkeypatch.setattr(
            RDD,
            "collect",
            lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
        )
        classifiers_by_set = fit_boosted_models(
            training_sets,
            [BoostedSettings(n_rounds=26)] * n_models,
            feature_sets=feature_sets,
        )
        return [
            vars(classifier.trees)
            for classifiers in classifiers_by_set
            for classifier in classifiers
        ], len(pickle.dumps(collected))

    (expected, single_task_bytes), (actual, multi_task_bytes) = fit_and_measure(
        1
    ), fit_and_measure(8)
    np.testing.assert_equal(actual, expected)
    assert multi_task_bytes < single_task_bytes / 2
