"""Tests for feature engineering edge cases that the sample tables do not cover."""

import logging

from launchcast.operators import features, preprocessing
from launchcast.operators.features import FeatureBlocks, MultiHotFlag, Vocabulary
from launchcast.sources.tables import create_local_df

STRUCTURE_SCHEMA = "appid bigint, cluster_id int, map_x double, map_y double, topic_0 double, topic_1 double"
EMPTY_VOCABULARY = Vocabulary(())


def make_games_df(spark, *appids):
    return create_local_df(
        spark, [(appid, 1) for appid in appids], "appid bigint, is_successful int"
    )


def test_parses_string_columns_and_skips_missing_columns(spark):
    rows = [(1, 1, " Yes ", "4.5"), (2, 0, "1.0", "free"), (3, 0, None, None)]
    games_df = create_local_df(
        spark, rows, "appid bigint, is_successful int, is_free string, price_usd string"
    )
    features_df = features.build_feature_table(games_df, EMPTY_VOCABULARY)
    assert features.get_feature_names(features_df) == ["price_usd", "is_free"]
    assert [row[2:] for row in sorted(features_df.collect())] == [
        (4.5, 1),
        (0, 0),
        (0, 0),
    ]


def test_one_hot_encoding_drops_lowest_cluster_level(spark, caplog):
    structure_df = create_local_df(
        spark,
        [(1, 0, 1.0, 2.0, 0.3, 0.7), (2, 2, 3.0, 4.0, None, None)],
        STRUCTURE_SCHEMA,
    )
    features_df = features.build_feature_table(
        make_games_df(spark, 1, 2), EMPTY_VOCABULARY, structure_df
    )
    assert features.get_feature_names(features_df) == [
        "map_x",
        "map_y",
        "topic_0",
        "cluster_2",
    ]

    with caplog.at_level(logging.WARNING, "launchcast"):
        features_df = features.build_feature_table(
            make_games_df(spark, 1, 2, 3), EMPTY_VOCABULARY, structure_df
        )
    assert "1 games have no cluster" in caplog.text
    assert features.get_feature_names(features_df)[3:] == ["cluster_0", "cluster_2"]
    assert [row[2:] for row in sorted(features_df.collect())] == [
        (1, 2, 0.3, 1, 0),
        (3, 4, 0.5, 0, 1),
        (0, 0, 0.5, 0, 0),
    ]


def test_feature_blocks_can_be_disabled_and_suspect_names_allowlisted(spark):
    games_df = create_local_df(
        spark,
        [(1, 1, ["Occult"])],
        "appid bigint, is_successful int, store_user_tags array<string>",
    )
    structure_df = create_local_df(
        spark, [(1, 0, 1.0, 2.0, 0.3, 0.7)], STRUCTURE_SCHEMA
    )
    vocabulary = Vocabulary(
        (
            MultiHotFlag("tag", "Occult", "tag_occult"),
            MultiHotFlag("tag", "Cute", "tag_cute"),
        )
    )

    def get_names(**options):
        return features.get_feature_names(
            features.build_feature_table(games_df, vocabulary, structure_df, **options)
        )

    assert get_names(blocks=FeatureBlocks(map=False)) == ["tag_cute", "topic_0"]
    assert get_names(blocks=FeatureBlocks(tags=False, topics=False)) == [
        "map_x",
        "map_y",
    ]
    assert get_names(allowed=["tag_occult"])[:2] == ["tag_occult", "tag_cute"]


def test_typical_values_use_largest_cluster(spark):
    rows = [
        (1.0, 0.0, 1.0, 0.0),
        (2.0, 0.0, 0.0, 1.0),
        (3.0, 0.0, 0.0, 0.0),
        (10.0, 0.0, 0.0, 0.0),
    ]
    features_df = create_local_df(
        spark, rows, "x double, cluster_1 double, cluster_2 double, cluster_3 double"
    )
    assert features.typical_values(features_df) == {
        "x": 2.5,
        "cluster_1": 0,
        "cluster_2": 1,
        "cluster_3": 0,
    }


def test_standardize_uses_population_stddev_and_only_centers_constant_columns(spark):
    train_df = create_local_df(
        spark, [(1.0, 0.1), (3.0, 0.1)] * 3, "x double, constant double"
    )
    scaler_params = preprocessing.fit_scaler_params(train_df, train_df.columns)
    test_df = create_local_df(spark, [(1.0, 0.1), (5.0, 2.1)], train_df.schema)
    assert sorted(preprocessing.standardize(test_df, scaler_params).collect()) == [
        (-1, 0),
        (3, 2),
    ]
