"""Build the structure table: the cluster, map coordinates and topic distribution of every tagged game."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from launchcast.concurrency import run_concurrently
from launchcast.learning.clusters import cluster_games
from launchcast.learning.layout import neighbor_map
from launchcast.learning.projection import principal_map
from launchcast.learning.terms import TagVectors, WordCounts, filter_tagged_games
from launchcast.learning.topics import TopicModel
from launchcast.operators.records import join_games
from launchcast.sources.storage import materialize

SOURCE_COLUMNS = ("store_user_tags", "short_description")
MAP_KINDS = {"principal": principal_map, "neighbor": neighbor_map}
DEFAULT_MAP = "principal"


@dataclass(frozen=True)
class Structure:
    """The structure ``table``, with the ``tagged`` games and the topic model (``topics``) used to build it."""

    table: DataFrame
    tagged: DataFrame
    topics: TopicModel


def cluster_and_project_games(
    tagged_games: DataFrame, map_kind: str = DEFAULT_MAP
) -> DataFrame:
    """Return ``appid``, ``cluster_id``, ``map_x`` and ``map_y``. Clustering uses tag vectors, not map coordinates."""
    vectors = TagVectors.fit(tagged_games)
    fit_jobs = [lambda: cluster_games(vectors), lambda: MAP_KINDS[map_kind](vectors)]
    clusters, coordinates = run_concurrently(tagged_games.sparkSession, fit_jobs)
    return join_games(clusters.select("appid", "cluster_id"), coordinates)


def find_structure(
    catalog: DataFrame, stop_words: DataFrame, map_kind: str = DEFAULT_MAP
) -> Structure:
    """Fit the clusters, map and topic model concurrently. Games without a short description have null topics."""
    tagged_games = materialize(
        filter_tagged_games(catalog.select("appid", *SOURCE_COLUMNS))
    )

    def fit_topics() -> tuple[TopicModel, DataFrame]:
        word_counts = WordCounts.fit(tagged_games, stop_words)
        model = TopicModel.fit(word_counts)
        return model, model.mixes(word_counts).drop("n_words")

    clustered_games, (topic_model, topic_distributions) = run_concurrently(
        tagged_games.sparkSession,
        [lambda: cluster_and_project_games(tagged_games, map_kind), fit_topics],
    )
    return Structure(
        join_games(clustered_games, topic_distributions, "left"),
        tagged_games,
        topic_model,
    )
