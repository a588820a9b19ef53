"""Tests comparing the backtest with models fitted independently for each year."""

import pytest
from pyspark.sql.functions import col

from launchcast.learning.models import BOOSTED
from launchcast.learning.training_set import TrainingSet
from launchcast.operators import features
from launchcast.operators.cleaning import labelled
from launchcast.plans.features.queries import PlainFeatures
from launchcast.plans.inputs import load_catalog
from launchcast.plans.training.backtest import backtest_by_year
from launchcast.sources.storage import materialize
from tests.support import run_sql_definition, pairwise_auc


@pytest.fixture(scope="module")
def scores(spark, small_dir):
    return (
        backtest_by_year(spark, small_dir)
        .toPandas()
        .set_index("appid", verify_integrity=True)
        .sort_index()
    )


def test_scores_all_labelled_games_when_history_has_both_classes(small_dir, scores):
    games = (
        run_sql_definition(small_dir, "clean_catalog")
        .to_pandas()
        .dropna(subset=["release_year", "is_successful"])
    )
    assert list(scores) == [
        "release_year",
        "is_successful",
        "n_train",
        "probability",
        "year_auc",
    ]
    for year in range(2015, 2026):
        history = games[games["release_year"] < year]
        year_scores = scores[scores["release_year"] == year]
        assert history["is_successful"].nunique() == 2 and set(
            year_scores["n_train"]
        ) == {len(history)}
        assert set(year_scores.index) == set(
            games.loc[games["release_year"] == year, "appid"]
        )
        assert year_scores["year_auc"].to_numpy() == pytest.approx(
            pairwise_auc(year_scores["is_successful"], year_scores["probability"])
        )
    later_year_scores = scores.query("n_train > 300")
    assert scores["release_year"].between(2015, 2025).all()
    assert (
        pairwise_auc(
            later_year_scores["is_successful"], later_year_scores["probability"]
        )
        > 0.7
    )


@pytest.mark.parametrize("year", [2016, 2023])
def test_backtest_does_not_leak_future_data(spark, small_dir, scores, year):
    catalog_df = materialize(
        load_catalog(spark, small_dir, *features.SOURCE_COLUMNS, "is_successful")
    )
    train_features = PlainFeatures.of(catalog_df.where(col("release_year") < year))
    test_df = features.build_feature_table(
        labelled(catalog_df).where(col("release_year") == year),
        train_features.vocabulary,
    )
    expected_df = test_df.select(
        "appid", BOOSTED.fit(TrainingSet.of(train_features.table)).probability()
    )
    assert scores.loc[scores["release_year"] == year, "probability"].to_dict() == dict(
        expected_df.collect()
    )
