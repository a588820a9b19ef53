"""Queries for each group of model features and the statistics fitted on them."""

from functools import reduce
from operator import add
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit

from launchcast.functions.columns import alias_columns
from launchcast.functions.numbers import indicator
from launchcast.learning import structure
from launchcast.operators import features, preprocessing
from launchcast.operators.cleaning import labelled
from launchcast.operators.features import (
    BASE_FEATURES,
    DATE_FEATURES,
    MULTI_HOT_BLOCKS,
    Vocabulary,
)
from launchcast.operators.records import join_games
from launchcast.operators.reshape import melt
from launchcast.plans.inputs import catalog_schema, load_catalog
from launchcast.sources.storage import materialize
from launchcast.sources.tables import read_table, create_local_df

LIST_COLUMNS = tuple(block.column for block in MULTI_HOT_BLOCKS.values())
IMPUTED_COLUMNS = (
    "price_usd",
    "description_len_chars",
    "description_len_words",
    "n_tags",
    *DATE_FEATURES,
)


class PlainFeatures(NamedTuple):
    """The feature ``table`` of labelled games and its ``vocabulary``, excluding cluster, map and topic features."""

    table: DataFrame
    vocabulary: Vocabulary

    @classmethod
    def of(cls, catalog: DataFrame) -> Self:
        """Fit the vocabulary on the full materialized catalog, then build features for the labelled games."""
        vocabulary = Vocabulary.fit(catalog)
        return cls(
            features.build_feature_table(labelled(catalog), vocabulary), vocabulary
        )

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Self:
        """Build features from the catalog, materializing it so the feeds are cleaned only once."""
        return cls.of(
            materialize(
                load_catalog(spark, data_dir, *features.SOURCE_COLUMNS, "is_successful")
            )
        )


def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's 18 pre-release numeric, flag and date features, with missing values filled with 0."""
    catalog = load_catalog(spark, data_dir, *BASE_FEATURES)
    return catalog.select("appid", *alias_columns(features.build_base_columns(catalog)))


def list_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common genres, categories and tags with their feature names."""
    return features.get_most_common_values(load_catalog(spark, data_dir, *LIST_COLUMNS))


def multi_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each game's genres, categories and tags over the most common values, in rank order."""
    catalog = materialize(load_catalog(spark, data_dir, *LIST_COLUMNS))
    return catalog.select("appid", *alias_columns(Vocabulary.fit(catalog).flag_lists()))


def structure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's map, topic and cluster features in long format, using defaults where they are missing."""
    catalog = materialize(load_catalog(spark, data_dir, *structure.SOURCE_COLUMNS))
    structure_df = materialize(
        structure.find_structure(
            catalog, read_table(spark, data_dir, "stop_words")
        ).table
    )
    columns = features.build_structure_columns(catalog, structure_df)
    features_df = join_games(catalog, structure_df, "left").select(
        "appid", *alias_columns(columns)
    )
    return melt(features_df, ["appid"], list(columns)).drop("position")


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which catalog columns and multi-hot features the target leakage filter drops, and the matched keyword."""
    columns = [
        ("catalog", name) for name in catalog_schema(spark).names if name != "appid"
    ]
    candidates = create_local_df(
        spark, columns, "origin string, column_name string"
    ).union(list_vocabularies(spark, data_dir).select(lit("vocabulary"), "feature"))
    keyword = features.find_leakage_keyword(col("column_name"))
    return candidates.withColumns({"dropped": keyword.isNotNull(), "keyword": keyword})


def plain_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base and multi-hot features of labelled games in long format, including zeros."""
    features_df = PlainFeatures.load(spark, data_dir).table
    long_df = melt(
        features_df, ["appid", "is_successful"], features.get_feature_names(features_df)
    )
    return long_df.select("appid", "feature", "position", "value", "is_successful")


def feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median of each plain feature, used as the default for missing scenario inputs."""
    features_df = PlainFeatures.load(spark, data_dir).table
    medians = preprocessing.compute_column_medians(
        features_df, features.get_feature_names(features_df)
    )
    return medians.withColumnRenamed("median", "default_value")


def modelling_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the modelling data: labelled game count, success count, base rate and feature count."""
    features_df = PlainFeatures.load(spark, data_dir).table
    return features_df.select(
        count("*").alias("n_games"),
        count_if(col("is_successful") == 1).alias("n_successful"),
        avg("is_successful").alias("base_rate"),
        lit(len(features.get_feature_names(features_df))).alias("n_features"),
    )


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute frequently null columns with the labelled games' medians, and count the imputed values per game."""
    catalog = materialize(
        load_catalog(spark, data_dir, *IMPUTED_COLUMNS, "is_successful")
    )
    medians = preprocessing.fit_medians(labelled(catalog), IMPUTED_COLUMNS)
    null_flags = [
        indicator(isnull(name))
        for name, median in medians.items()
        if median is not None
    ]
    with_counts = catalog.select(
        "appid", *IMPUTED_COLUMNS, reduce(add, null_flags, lit(0)).alias("n_filled")
    )
    return preprocessing.fill_missing(with_counts, medians)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize every game's base features using the mean and standard deviation of the labelled games."""
    catalog = load_catalog(spark, data_dir, *BASE_FEATURES, "is_successful")
    df = materialize(
        catalog.select(
            "appid",
            "is_successful",
            *alias_columns(features.build_base_columns(catalog))
        )
    )
    scaler_params = preprocessing.fit_scaler_params(labelled(df), BASE_FEATURES)
    return preprocessing.standardize(df.drop("is_successful"), scaler_params)
