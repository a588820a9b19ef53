"""Vector, cluster, projection and topic queries. Fits are seeded, so cluster and topic ids match across queries.

The cluster reports accept an ``out_dir``. If it contains a structure table, they use that table instead of refitting.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from launchcast.concurrency import run_concurrently
from launchcast.learning import clusters, projection, structure, terms
from launchcast.learning.neighbors import (
    BLOCK_SIZE,
    N_NEIGHBORS,
    TARGET_RECALL,
    NeighborGraph,
)
from launchcast.learning.terms import TagVectors, TagVocabulary, WordCounts
from launchcast.learning.topics import TopicModel
from launchcast.operators.records import join_games
from launchcast.plans.discovery.jobs import STRUCTURE, load_games_with_structure
from launchcast.plans.inputs import load_catalog
from launchcast.sources.storage import materialize
from launchcast.sources.tables import read_table
from launchcast.sources.workspace import Workspace


def tag_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's L2-normalized TF-IDF weights over the 500 most frequent tags."""
    tagged = _load_tagged_games(spark, data_dir)
    return TagVocabulary.fit(tagged).weights(tagged)


def description_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of the 1,000 most frequent words in each tagged game's short description."""
    described = terms.filter_described_games(
        _load_games_with_descriptions(spark, data_dir)
    )
    return terms.word_occurrences(
        described,
        terms.frequent_words(described, read_table(spark, data_dir, "stop_words")),
    )


def tag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tagged game to one of six clusters and compute its distance to the centroid."""
    return clusters.cluster_games(TagVectors.fit(_load_tagged_games(spark, data_dir)))


def tag_principal_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each tagged game onto the first two principal components of the tag vectors."""
    return projection.principal_map(TagVectors.fit(_load_tagged_games(spark, data_dir)))


def tag_neighbors(
    spark: SparkSession,
    data_dir: str,
    n_neighbors: int = N_NEIGHBORS,
    block_size: int = BLOCK_SIZE,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find each tagged game's approximate nearest neighbours, with exact distances.

    ``target_recall`` is the approximate fraction of rows that are true nearest neighbours; 1 gives an exact search.
    """
    vectors = TagVectors.fit(_load_tagged_games(spark, data_dir))
    return NeighborGraph.build(
        vectors, n_neighbors, block_size=block_size, target_recall=target_recall
    ).nearest_games()


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics on the short descriptions and return the topic distribution of each game with a description."""
    word_counts = _fit_word_counts(spark, data_dir)
    return TopicModel.fit(word_counts).mixes(word_counts)


def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-weighted terms of each topic, for manual labelling."""
    return TopicModel.fit(_fit_word_counts(spark, data_dir)).top_terms(spark)


def cluster_top_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the ten most frequent tags in each cluster."""
    games = _load_stored_structure(spark, data_dir, out_dir) or _with_cluster_id(
        _load_tagged_games(spark, data_dir)
    )
    return clusters.top_tags(materialize(games))


def cluster_topic_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the distribution of description topics in each tag cluster."""
    fit_tasks = [
        partial(query, spark, data_dir) for query in (tag_clusters, description_topics)
    ]
    games = _load_stored_structure(spark, data_dir, out_dir) or join_games(
        *run_concurrently(spark, fit_tasks)
    )
    return clusters.topic_profile(games)


def success_by_cluster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the labelled game count and success rate for each cluster."""
    games = _load_stored_structure(spark, data_dir, out_dir) or _with_cluster_id(
        _load_tagged_games(spark, data_dir, "is_successful")
    )
    return clusters.success_rates(games)


def game_landscape(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    map_kind: str = structure.DEFAULT_MAP,
) -> DataFrame:
    """Build the table for the game map: each tagged game's name, cluster, coordinates and review outcome.

    A stored structure table keeps its existing projection; ``map_kind`` only applies when there is no stored table.
    """
    if stored := _load_stored_structure(spark, data_dir, out_dir):
        return clusters.build_landscape_table(stored)
    tagged = _load_tagged_games(spark, data_dir, "name", "is_successful")
    return clusters.build_landscape_table(
        join_games(tagged, structure.cluster_and_project_games(tagged, map_kind))
    )


def _load_stored_structure(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame | None:
    has_structure = out_dir and Workspace(spark, out_dir).has(STRUCTURE)
    return (
        load_games_with_structure(Workspace(spark, out_dir), data_dir)
        if has_structure
        else None
    )


def _load_tagged_games(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return materialize(
        terms.filter_tagged_games(
            load_catalog(spark, data_dir, "store_user_tags", *columns)
        )
    )


def _with_cluster_id(tagged: DataFrame) -> DataFrame:
    return join_games(
        tagged,
        clusters.cluster_games(TagVectors.fit(tagged)).select("appid", "cluster_id"),
    )


def _load_games_with_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.filter_tagged_games(
        load_catalog(spark, data_dir, *structure.SOURCE_COLUMNS)
    )


def _fit_word_counts(spark: SparkSession, data_dir: str) -> WordCounts:
    return WordCounts.fit(
        _load_games_with_descriptions(spark, data_dir),
        read_table(spark, data_dir, "stop_words"),
    )
