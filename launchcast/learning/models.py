"""The three success model families: hyperparameter grids, training, scoring and persistence."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import product
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from launchcast.concurrency import run_concurrently
from launchcast.learning.boosting import BoostedSettings, fit_boosted_models
from launchcast.learning.forest import ForestSettings, fit_forests
from launchcast.learning.logistic import (
    LinearClassifier,
    LogisticSettings,
    fit_logistic_models,
)
from launchcast.learning.training_set import Preprocessing, TrainingSet
from launchcast.learning.trees import TreeClassifier, TreeEnsemble
from launchcast.operators.reshape import melt
from launchcast.sources import storage
from launchcast.sources.files import write_parquet
from launchcast.sources.tables import create_local_df

type Settings = LogisticSettings | ForestSettings | BoostedSettings
type Classifier = LinearClassifier | TreeClassifier

# Schema of a saved model. Exactly one of ``linear`` and ``ensemble`` is null; likewise ``cut`` and ``threshold``.
SAVED_MODEL_SCHEMA = """
    name string,
    settings string,
    trained_on string,
    preprocessing struct<features: array<string>, medians: array<double>, cut_points: array<array<double>>>,
    linear struct<intercept: double, coefficients: array<double>, means: array<double>, deviations: array<double>>,
    ensemble struct<
        base_margin: double, feature: array<array<smallint>>, cut: array<array<smallint>>, value: array<array<float>>,
        threshold: array<array<double>>
    >
"""


@dataclass(frozen=True)
class ModelFamily:
    """A model type with its default hyperparameters, search space and function for fitting candidates.

    With ``takes_many_passes``, grid search fits the full training set alongside the folds instead of refitting later.
    """

    name: str
    default: Settings
    choices: Mapping[str, Sequence]
    fit_candidates: Callable[..., Sequence[Sequence[Classifier]]]
    takes_many_passes: bool = False

    @property
    def grid(self) -> list[Settings]:
        """All hyperparameter combinations, with the last hyperparameter varying fastest."""
        combinations = product(*self.choices.values())
        return [
            replace(self.default, **dict(zip(self.choices, values, strict=True)))
            for values in combinations
        ]

    def fit_all(
        self,
        trainings: Sequence[TrainingSet],
        candidates: Sequence[Settings],
        **options,
    ) -> list[Sequence[Classifier]]:
        """Fit one classifier per candidate for each training set, sharing passes over the data."""
        trainable_sets = [
            training for training in trainings if training.has_both_labels
        ]
        fitted = iter(
            self.fit_candidates(trainable_sets, candidates, **options)
            if trainable_sets
            else []
        )
        return [
            (
                next(fitted)
                if training.has_both_labels
                else [LinearClassifier.constant(training)] * len(candidates)
            )
            for training in trainings
        ]

    def fit(self, training: TrainingSet, settings: Settings | None = None) -> "Model":
        """Fit a model with ``settings``, or with the defaults if omitted."""
        settings = settings or self.default
        [[classifier]] = self.fit_all([training], [settings])
        return self.model(training, settings, classifier)

    def model(
        self, training: TrainingSet, settings: Settings, classifier: Classifier
    ) -> "Model":
        """Wrap a classifier from :meth:`fit_all` in a :class:`Model`."""
        return Model(
            self.name, settings, training.digest, training.preprocessing, classifier
        )


def _fit_concurrently(
    fit: Callable[..., Sequence[Classifier]],
    trainings: Sequence[TrainingSet],
    candidates: Sequence[Settings],
) -> list[Sequence[Classifier]]:
    return run_concurrently(
        trainings[0].table.sparkSession,
        [partial(fit, training, candidates) for training in trainings],
    )


# The three model families and their hyperparameter search spaces.
LOGISTIC = ModelFamily(
    "logistic_regression",
    LogisticSettings(),
    {
        "c": (0.005, 0.01, 0.03, 0.1, 1.0),
        "class_weight": ("none", "balanced"),
        "penalty": ("l1", "l2"),
    },
    partial(_fit_concurrently, fit_logistic_models),
)
FOREST = ModelFamily(
    "random_forest",
    ForestSettings(),
    {
        "class_weight": ("none", "balanced"),
        "max_depth": (4, 5, 6, 8),
        "max_features": ("log2", "sqrt"),
        "min_leaf": (1, 2, 3),
        "n_trees": (300, 500, 800),
    },
    partial(_fit_concurrently, fit_forests),
)
BOOSTED = ModelFamily(
    "boosted_trees",
    BoostedSettings(),
    {
        "n_rounds": (150, 200),
        "max_depth": (2, 3, 4),
        "learning_rate": (0.03, 0.05, 0.07),
        "row_share": (0.9, 1.0),
        "feature_share": (0.8, 0.9),
    },
    fit_boosted_models,
    takes_many_passes=True,
)
FAMILIES = {family.name: family for family in (LOGISTIC, FOREST, BOOSTED)}

EXACT_FOREST = replace(
    FOREST, fit_candidates=partial(_fit_concurrently, partial(fit_forests, exact=True))
)


def probabilities(
    classifiers: Sequence[Classifier], preprocessing: Preprocessing
) -> Column:
    """Return an array column with each classifier's probability of success. All must come from the same fit."""
    return type(classifiers[0]).probabilities(classifiers, preprocessing)


@dataclass(frozen=True)
class Model:
    """A fitted classifier with the feature order and preprocessing needed for scoring.

    ``trained_on`` is a digest of the training data, which downstream jobs can use to detect a stale model.
    """

    name: str
    settings: Settings
    trained_on: str
    preprocessing: Preprocessing
    classifier: Classifier

    @property
    def settings_json(self) -> str:
        """The settings as a JSON object."""
        return json.dumps(asdict(self.settings))

    def probability(self) -> Column:
        """Return the probability of success as a column. The input must have the feature columns, in any order."""
        return probabilities([self.classifier], self.preprocessing)[0]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table, which any engine can read and which contains no code."""
        linear = ensemble = None
        if isinstance(self.classifier, LinearClassifier):
            linear = asdict(self.classifier)
        else:
            trees = {
                name: nodes.tolist()
                for name, nodes in vars(self.classifier.own_trees()).items()
            }
            ensemble = {
                "base_margin": self.classifier.base_margin,
                **trees,
                "threshold": None,
            }
            if self.classifier.trees.are_exact:
                ensemble |= {"cut": None, "threshold": trees["cut"]}
        row = (
            self.name,
            self.settings_json,
            self.trained_on,
            asdict(self.preprocessing),
            linear,
            ensemble,
        )
        write_parquet(create_local_df(spark, [row], SAVED_MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        if not storage.is_complete(spark, path):
            raise FileNotFoundError(f"There is no completely saved model at {path}.")
        model_df = spark.read.schema(SAVED_MODEL_SCHEMA).parquet(path)
        [(name, settings, trained_on, preprocessing, linear, ensemble)] = (
            model_df.collect()
        )
        if linear is not None:
            classifier = LinearClassifier(**linear.asDict())
        else:
            thresholds = (
                np.uint8(ensemble.cut)
                if ensemble.threshold is None
                else np.float64(ensemble.threshold)
            )
            trees = TreeEnsemble(
                np.int16(ensemble.feature), thresholds, np.float32(ensemble.value)
            )
            classifier = TreeClassifier(
                trees, len(trees.cut), trees.depth, ensemble.base_margin
            )
        settings = replace(FAMILIES[name].default, **json.loads(settings))
        return cls(
            name,
            settings,
            trained_on,
            Preprocessing(**preprocessing.asDict()),
            classifier,
        )


def score_models(features_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return ``model``, ``y_true`` and ``probability`` for every model and labelled row of a feature table."""
    scored_df = features_df.select(
        col("is_successful").alias("y_true"),
        *[m.probability().alias(m.name) for m in models],
    )
    return melt(
        scored_df, ["y_true"], [model.name for model in models], "model"
    ).select("model", "y_true", col("value").alias("probability"))
