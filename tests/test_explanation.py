"""Tests comparing Shapley values with a brute-force computation from their definition."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from launchcast.learning.explanation import shapley_values
from launchcast.learning.models import BOOSTED
from launchcast.learning.training_set import TrainingSet

FEATURES = ["a", "b", "c", "constant"]


@pytest.fixture(scope="module")
def games() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    a, b, noise = rng.integers(6, size=(3, 120))
    label = ((a > 1) & (a < 5) & (b > 1)) ^ (noise == 0)
    columns = {
        "appid": range(120),
        "is_successful": label.astype(int),
        "a": a,
        "b": b,
        "c": a + noise,
        "constant": 1,
    }
    return pd.DataFrame(columns).astype(dict.fromkeys(FEATURES, float))


@pytest.mark.parametrize("depth", [2, 3])
def test_contributions_match_brute_force_shapley_values(spark, games, depth):
    games_df = spark.createDataFrame(games)
    model = BOOSTED.fit(
        TrainingSet.of(games_df),
        replace(BOOSTED.default, n_rounds=6, max_depth=depth, learning_rate=0.5),
    )
    base_value, contributions = shapley_values(model, games_df)
    actual = dict(games_df.select("appid", contributions).collect())

    subsets = [
        subset
        for size in range(len(FEATURES) + 1)
        for subset in combinations(FEATURES, size)
    ]
    masked_samples = [
        games.assign(
            **games.loc[appid, list(subset)], appid=appid, chosen=" ".join(subset)
        )
        for appid in range(5)
        for subset in subsets
    ]
    predictions = (
        spark.createDataFrame(pd.concat(masked_samples))
        .withColumn("p", model.probability())
        .toPandas()
    )
    mean_log_odds = (
        np.log(predictions["p"] / (1 - predictions["p"]))
        .groupby([predictions["appid"], predictions["chosen"]])
        .mean()
    )

    def compute_shapley_value(appid: int, feature: str) -> float:
        def marginal_contribution(subset: tuple) -> float:
            return (
                mean_log_odds[appid, " ".join(sorted([*subset, feature]))]
                - mean_log_odds[appid, " ".join(subset)]
            )

        return sum(
            marginal_contribution(subset) / (4 * math.comb(3, len(subset)))
            for subset in subsets
            if feature not in subset
        )

    assert base_value == pytest.approx(mean_log_odds[0, ""])
    for appid in range(5):
        assert actual[appid] == pytest.approx(
            [compute_shapley_value(appid, feature) for feature in FEATURES], abs=1e-9
        )


def test_single_class_model_has_zero_contributions(spark, games):
    games_df = spark.createDataFrame(games.assign(is_successful=1))
    model = BOOSTED.fit(TrainingSet.of(games_df))
    base_value, contributions = shapley_values(model, games_df)
    actual = games_df.select(contributions, model.probability()).first()
    assert actual == ([0] * 4, pytest.approx(1 / (1 + math.exp(-base_value))))
