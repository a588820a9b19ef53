"""The discovery stage and the jobs that consume its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from launchcast.functions.arrays import tag_terms
from launchcast.learning import clusters
from launchcast.learning.placement import LandscapeModel
from launchcast.learning.structure import DEFAULT_MAP, SOURCE_COLUMNS, find_structure
from launchcast.learning.terms import filter_tagged_games
from launchcast.operators.records import join_games
from launchcast.plans.cleaning.jobs import CATALOG, get_or_build_catalog
from launchcast.plans.inputs import load_catalog, get_stop_word_paths
from launchcast.sources.storage import materialize
from launchcast.sources.tables import read_table, create_local_df
from launchcast.sources.workspace import REPORTS_DIR, Workspace

STRUCTURE = "structure"
STRUCTURE_SETTINGS = "structure_settings"
LANDSCAPE_MODEL = "landscape_model"
TOP_TAGS, TOP_TERMS, TOPIC_PROFILE = DISCOVERY_REPORTS = (
    "cluster_top_tags",
    "topic_terms",
    "cluster_topic_profile",
)


def discover_structure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    map_kind: str = DEFAULT_MAP,
) -> DataFrame:
    """Compute and write each tagged game's cluster, 2D coordinates and topic distribution, with summary reports.

    ``map_kind`` is ``principal`` or the slower ``neighbor``, which keeps similar games closer together.
    """
    workspace = Workspace.open(spark, out_dir, "discovery")
    catalog = get_or_build_catalog(workspace, data_dir, *SOURCE_COLUMNS)
    with workspace.making(STRUCTURE, get_stop_word_paths(spark, data_dir)):
        result = find_structure(
            catalog, read_table(spark, data_dir, "stop_words"), map_kind
        )
        structure = workspace.write(STRUCTURE, result.table)
    workspace.write(
        STRUCTURE_SETTINGS, create_local_df(spark, [(map_kind,)], "map_kind string")
    )
    workspace.report(
        {
            TOP_TAGS: partial(clusters.top_tags, join_games(result.tagged, structure)),
            TOP_TERMS: partial(result.topics.top_terms, spark),
            TOPIC_PROFILE: partial(clusters.topic_profile, structure),
        }
    )
    return structure


def describe_structure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the landscape table and cluster reports, and return one summary row per cluster.

    Discovery runs first if the structure table is missing. Otherwise the stored table is used as is, without refitting.
    """
    workspace = Workspace.open(spark, out_dir, "structure-report")
    if not workspace.has(STRUCTURE):
        discover_structure(spark, data_dir, workspace.folder)
    games = materialize(load_games_with_structure(workspace, data_dir))
    workspace.write(
        f"{REPORTS_DIR}/game_landscape", clusters.build_landscape_table(games)
    )
    report_builders = {
        "success_by_cluster": clusters.success_rates,
        TOP_TAGS: clusters.top_tags,
        TOPIC_PROFILE: clusters.topic_profile,
    }
    reports = workspace.report(
        {name: partial(summarize, games) for name, summarize in report_builders.items()}
    )
    return clusters.summarize_clusters(games, materialize(reports[TOP_TAGS]))


def place_upcoming_games(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the cluster, principal component coordinates and topic distribution of each tagged upcoming game.

    Uses the saved models fitted on released games, fitting them first if they are missing or older than the catalog.
    """
    workspace = Workspace.open(spark, out_dir, "placement")
    if not workspace.is_newer(
        [LANDSCAPE_MODEL], than=[CATALOG] if workspace.has(CATALOG) else []
    ):
        released = filter_tagged_games(
            get_or_build_catalog(workspace, data_dir, *SOURCE_COLUMNS)
        )
        model = LandscapeModel.fit(released, read_table(spark, data_dir, "stop_words"))
        workspace.write(LANDSCAPE_MODEL, model.to_table(spark))
    upcoming = filter_tagged_games(
        load_catalog(spark, data_dir, *SOURCE_COLUMNS, coming_soon=True)
    )
    return LandscapeModel.from_table(workspace.read(LANDSCAPE_MODEL)).place(upcoming)


def has_map_kind(workspace: Workspace, map_kind: str) -> bool:
    """Check whether the structure table was built with ``map_kind``. Settings that predate it are stale and fail."""
    if not workspace.is_newer([STRUCTURE_SETTINGS], than=[STRUCTURE]):
        return False
    return workspace.read(STRUCTURE_SETTINGS).first().map_kind == map_kind


def load_games_with_structure(workspace: Workspace, data_dir: str) -> DataFrame:
    """Load the structure table and left-join each game's ``name``, label and tag ``terms`` from the catalog."""
    catalog = get_or_build_catalog(
        workspace, data_dir, "name", "is_successful", "store_user_tags"
    )
    game_attributes = catalog.withColumn(
        "terms", tag_terms(col("store_user_tags"))
    ).drop("store_user_tags")
    return join_games(workspace.read(STRUCTURE), game_attributes, "left")


def get_or_build_structure(
    workspace: Workspace, data_dir: str, catalog: DataFrame, map_kind: str = DEFAULT_MAP
) -> DataFrame:
    """Return the workspace's structure table, or build one from ``catalog`` using ``map_kind`` if it is missing."""
    if workspace.has(STRUCTURE):
        return workspace.read(STRUCTURE)
    return materialize(
        find_structure(
            catalog, read_table(workspace.spark, data_dir, "stop_words"), map_kind
        ).table
    )
