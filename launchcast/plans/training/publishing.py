"""Publish and compare versions of models trained on the plain features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from launchcast.concurrency import run_concurrently
from launchcast.functions.columns import alias_columns
from launchcast.learning.models import BOOSTED, FAMILIES, ModelFamily
from launchcast.learning.training_set import TrainingSet
from launchcast.learning.versions import Bundle, Registry
from launchcast.operators import features
from launchcast.operators.sampling import TRAIN, class_counts, filter_by_split
from launchcast.plans.features.queries import PlainFeatures
from launchcast.plans.inputs import load_catalog
from launchcast.plans.training.splits import with_splits
from launchcast.sources.storage import materialize
from launchcast.sources.tables import create_local_df
from launchcast.sources.workspace import Workspace

# Plain-feature models are stored separately from staged-run models, which also use cluster, map and topic features.
PLAIN_MODELS_DIR = "plain/models"

_VERSIONS_SCHEMA = "version int, model string, params string, n_features int, trained_on string, is_current boolean"
_SCORES_SCHEMA = """
    version int, appid bigint, is_successful int, features array<double>, split string, probability double,
    is_current boolean
"""


def publish_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = BOOSTED.name,
) -> DataFrame:
    """Train a model on the catalog, publish it as the new current version, and return all versions.

    Nothing is published if the training split lacks either class, since the model would predict a constant.
    """
    registry = get_registry(
        FAMILIES[model], Workspace.open(spark, out_dir, "publishing")
    )
    publish_if_both_classes(
        registry, fit_bundle(FAMILIES[model], PlainFeatures.load(spark, data_dir))
    )

    def build_version_row(version: int) -> tuple:
        saved_model = registry.load(version).model
        metadata = len(saved_model.preprocessing.features), saved_model.trained_on
        return (
            version,
            saved_model.name,
            saved_model.settings_json,
            *metadata,
            version == versions[-1],
        )

    versions = registry.versions()
    return create_local_df(spark, map(build_version_row, versions), _VERSIONS_SCHEMA)


def compare_model_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = BOOSTED.name,
) -> DataFrame:
    """Score every game in the catalog with each published model version, publishing one first if none exists."""
    workspace = Workspace.open(spark, out_dir, "publishing")
    registry = get_registry(FAMILIES[model], workspace)
    if not registry.versions():
        publish_model(spark, data_dir, workspace.folder, model)
    return score_with_versions(
        registry,
        load_catalog(spark, data_dir, *features.SOURCE_COLUMNS, "is_successful"),
    )


def get_registry(family: ModelFamily, workspace: Workspace) -> Registry:
    """Return the registry for a model family trained with its default hyperparameters."""
    return Registry(
        workspace.spark, workspace.path(f"{PLAIN_MODELS_DIR}/{family.name}")
    )


def fit_bundle(family: ModelFamily, plain_features: PlainFeatures) -> Bundle:
    """Fit a model on the training split with default hyperparameters. ``Bundle.split`` keeps features until saved."""
    df = with_splits(plain_features.table)
    tasks = [
        lambda: family.fit(TrainingSet.of(filter_by_split(df, TRAIN))),
        partial(features.typical_values, df),
    ]
    model, defaults = run_concurrently(df.sparkSession, tasks)
    return Bundle(model, plain_features.vocabulary, defaults, df)


def publish_if_both_classes(registry: Registry, bundle: Bundle) -> int | None:
    """Publish the bundle and return its version if its training split has both classes; otherwise return ``None``."""
    return (
        registry.publish(bundle)
        if len(class_counts(filter_by_split(bundle.split, TRAIN))) == 2
        else None
    )


def load_or_publish_final_model(
    workspace: Workspace, data_dir: str, version: int | None = None
) -> Bundle:
    """Load a version of the final model. By default, load the current version, publishing one first if none exists."""
    registry = get_registry(BOOSTED, workspace)
    if version is None and not registry.versions():
        registry.publish(
            fit_bundle(BOOSTED, PlainFeatures.load(workspace.spark, data_dir))
        )
    return registry.load(version)


def score_with_versions(registry: Registry, catalog: DataFrame) -> DataFrame:
    """Return each game's ``features``, ``probability`` and ``split`` for every complete model version."""
    games = materialize(catalog)
    versions = registry.versions()
    scores = create_local_df(registry.spark, [], _SCORES_SCHEMA)
    for version in versions:
        bundle = registry.load(version)
        games_with_split = games.join(
            bundle.split.select("appid", "split"), "appid", "left"
        )
        version_scores = bundle.score_games(
            games_with_split, keep=("appid", "is_successful", "split")
        )
        metadata = {"version": version, "is_current": version == versions[-1]}
        scores = scores.unionByName(
            version_scores.select("*", *alias_columns(metadata))
        )
    return scores
