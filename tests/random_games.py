"""Synthetic training sets of games for tests."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from launchcast.learning.training_set import Preprocessing, TrainingSet


def random_training_sets(
    spark: SparkSession, n_games: int, n_sets: int = 1
) -> list[TrainingSet]:
    """Generate training sets with nine features (three informative), each holding out a different fifth of the games."""
    rng = np.random.default_rng(0)
    feature_names = [f"x{n}" for n in range(9)]
    values = rng.normal(size=(len(feature_names), n_games))
    labels = np.int32(
        values[0] + values[1] * values[2] + rng.normal(size=n_games) > -0.5
    )
    columns = {
        "appid": range(n_games),
        "is_successful": labels,
        **dict(zip(feature_names, values, strict=True)),
    }
    preprocessing = Preprocessing(
        feature_names,
        [0.0] * len(feature_names),
        [[-1.0, 0.0, 1.0]] * len(feature_names),
    )
    subset_filters = [col("appid") % 5 != fold for fold in range(n_sets)]
    return TrainingSet.each(
        spark.createDataFrame(pa.table(columns)),
        subset_filters,
        [preprocessing] * n_sets,
    )
