"""Publish and compare immutable releases of staged-run models. Later runs cannot change a release's verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from launchcast.concurrency import run_concurrently
from launchcast.learning.models import BOOSTED
from launchcast.learning.versions import Release, Releases
from launchcast.operators import features, scenarios
from launchcast.operators.sampling import SEED, assign_splits
from launchcast.plans.features.jobs import FEATURES, TARGET, modelling_table
from launchcast.plans.training.jobs import saved_models
from launchcast.plans.training.splits import SPLIT_TABLE
from launchcast.sources.tables import read_table, create_local_df
from launchcast.sources.workspace import MissingOutputError, Workspace

RELEASES_DIR = "releases"
STABILITY_DIR = "stability"

_RELEASES_SCHEMA = "release int, model string, params string, n_features int, trained_on string, is_current boolean"


def release_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Snapshot the three saved models, their defaults and their split as a numbered release, and return all releases.

    Missing or stale models are trained first. No release is added if nothing has changed since the current one.
    """
    workspace = Workspace.open(spark, out_dir, RELEASES_DIR)
    releases = get_releases(workspace)
    current_version = releases.publish(
        build_release_from_workspace(workspace, data_dir)
    )
    rows = [
        (
            v,
            model.name,
            model.settings_json,
            len(model.preprocessing.features),
            model.trained_on,
            v == current_version,
        )
        for v in releases.versions()
        for model in releases.load(v).models
    ]
    return create_local_df(spark, rows, _RELEASES_SCHEMA)


def compare_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    earlier: int | None = None,
    later: int | None = None,
) -> DataFrame:
    """Count changed and unchanged scenario verdicts between two releases of the final model.

    By default, compare the current release with the previous one.
    """
    releases = get_releases(Workspace.open(spark, out_dir, RELEASES_DIR))
    versions = releases.versions()
    later = max(versions, default=1) if later is None else later
    if earlier is None and not (
        earlier := max(
            (version for version in versions if version < later), default=None
        )
    ):
        raise MissingOutputError(
            f"{releases.folder} has no release before number {later}: run release_models first."
        )

    # Features overwrite form columns of the same name, so keep the original inputs in a struct to avoid a join.
    scenarios_df = read_table(spark, data_dir, "scenarios").withColumn(
        "form", struct("*")
    )
    baseline = releases.load(earlier).score_scenarios(
        scenarios_df, {BOOSTED.name: "earlier"}, keep=["form"]
    )
    scores = releases.load(later).score_scenarios(
        baseline.select("form.*", "earlier"), {BOOSTED.name: "later"}, ["earlier"]
    )
    return scenarios.summarize_verdict_changes(scores, "earlier", "later")


def verdict_stability(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    other_seed: int = SEED + 1,
) -> DataFrame:
    """Count the verdicts that change when only the split seed differs, to estimate the noise between releases.

    Runs in a separate subdirectory, so the split, models and releases in ``out_dir`` are not modified.
    """
    workspace = Workspace(
        spark, Workspace.open(spark, out_dir, STABILITY_DIR).path(STABILITY_DIR)
    )
    modelling_table(workspace, data_dir)
    # Feature medians are computed over all games, so both splits can reuse them.
    medians = features.typical_values(workspace.read(FEATURES))

    def publish_with_seed(seed: int) -> int:
        workspace.write(SPLIT_TABLE, assign_splits(workspace.read(TARGET), seed))
        return get_releases(workspace).publish(
            build_release_from_workspace(workspace, data_dir, medians)
        )

    return compare_releases(
        spark,
        data_dir,
        workspace.folder,
        publish_with_seed(SEED),
        publish_with_seed(other_seed),
    )


def get_releases(workspace: Workspace) -> Releases:
    """Return the release registry for a workspace's staged run."""
    return Releases(workspace.spark, workspace.path(RELEASES_DIR))


def build_release_from_workspace(
    workspace: Workspace, data_dir: str, medians: dict[str, float] | None = None
) -> Release:
    """Build an unpublished release from the workspace's current models, defaults and split.

    If ``medians`` are not provided, they are computed from the stored features.
    """

    def get_or_compute_medians() -> dict[str, float]:
        return medians or features.typical_values(workspace.read(FEATURES))

    modelling_table(workspace, data_dir)
    # Run concurrently: both tasks depend only on the stored features, and training leaves cores idle between passes.
    models, defaults = run_concurrently(
        workspace.spark,
        [lambda: saved_models(workspace, data_dir), get_or_compute_medians],
    )
    return Release(
        models, models[0].preprocessing.fills | defaults, workspace.read(SPLIT_TABLE)
    )
