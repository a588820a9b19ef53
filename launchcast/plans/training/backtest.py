"""Walk-forward backtest of the final model: each release year is scored by a model trained on earlier years."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from launchcast.concurrency import run_concurrently
from launchcast.functions.columns import alias_columns
from launchcast.learning.models import BOOSTED, probabilities
from launchcast.learning.training_set import Preprocessing, TrainingSet
from launchcast.operators import features, metrics
from launchcast.operators.cleaning import labelled
from launchcast.operators.features import MultiHotFlag, Vocabulary
from launchcast.plans.inputs import load_catalog
from launchcast.sources.storage import materialize
from launchcast.sources.tables import create_local_df

_SCORES_SCHEMA = "appid bigint, release_year int, is_successful int, n_train bigint, probability double"


def backtest_by_year(
    spark: SparkSession, data_dir: str, first_year: int = 2015, last_year: int = 2025
) -> DataFrame:
    """Score each year's labelled games with the final model trained on all earlier games, and add the yearly ROC-AUC.

    Vocabularies and bin edges are also fitted on earlier games only. Years whose training set lacks either class are
    skipped. All years are fitted in shared passes over one materialized feature table.
    """
    catalog = load_catalog(spark, data_dir, *features.SOURCE_COLUMNS, "is_successful")
    year_col = col("release_year")
    years = range(first_year, last_year + 1)
    yearly_sets = zip(
        years,
        _build_yearly_training_sets(
            materialize(catalog.filter(year_col <= last_year)), years
        ),
        strict=True,
    )
    train_sets = {
        year: train_set for year, train_set in yearly_sets if train_set.has_both_labels
    }
    yearly_classifiers = BOOSTED.fit_all(list(train_sets.values()), [BOOSTED.default])

    score_dfs = [create_local_df(spark, [], _SCORES_SCHEMA)]
    for (year, train_set), classifiers in zip(
        train_sets.items(), yearly_classifiers, strict=True
    ):
        columns = {
            "n_train": train_set.size,
            "probability": probabilities(classifiers, train_set.preprocessing)[0],
        }
        test_df = train_set.table.filter(year_col == year)
        score_dfs.append(
            test_df.select(
                "appid", year_col.cast("int"), "is_successful", *alias_columns(columns)
            )
        )
    scores = materialize(reduce(DataFrame.union, score_dfs))
    auc_df = metrics.compute_auc_metrics_from_scores(
        scores.withColumnRenamed("is_successful", "y_true"), ["release_year"]
    )
    # Broadcast the AUC table, which has only one row per year.
    auc_by_year = broadcast(auc_df.select(year_col, col("roc_auc").alias("year_auc")))
    return scores.join(auc_by_year, "release_year").select(*scores.columns, "year_auc")


def _build_yearly_training_sets(
    catalog: DataFrame, years: Sequence[int]
) -> list[TrainingSet]:
    """Build each year's training set of earlier labelled games, with its own vocabulary, on a shared feature table."""
    spark = catalog.sparkSession
    filters = [col("release_year") < year for year in years]
    vocabularies = run_concurrently(
        spark,
        [partial(Vocabulary.fit, catalog.filter(predicate)) for predicate in filters],
    )
    # The same feature name can map to different values in different years, so give each distinct flag its own column.
    flags = dict.fromkeys(flag for vocab in vocabularies for flag in vocab.flags)
    renamed = {
        flag: MultiHotFlag(flag.block, flag.value, f"{flag.feature} {i}")
        for i, flag in enumerate(flags)
    }
    features_df = materialize(
        features.build_feature_table(
            labelled(catalog), Vocabulary(tuple(renamed.values()))
        )
    )

    columns = [
        [*features.BASE_FEATURES, *(renamed[flag].feature for flag in vocab.flags)]
        for vocab in vocabularies
    ]
    preprocessors = map(
        Preprocessing.restricted_to,
        Preprocessing.fit_each(features_df, filters),
        columns,
    )
    return TrainingSet.each(features_df, filters, list(preprocessors))
