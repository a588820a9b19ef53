"""A persistable model of the catalog's structure, used to score new games without refitting."""

from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from launchcast.concurrency import run_concurrently
from launchcast.functions.columns import alias_columns
from launchcast.learning.clusters import cluster_means, nearest_cluster
from launchcast.learning.projection import PrincipalAxes
from launchcast.learning.terms import (
    TagVectors,
    TagVocabulary,
    WordCounts,
    has_description,
    sparse_entries,
    with_word_counts,
)
from launchcast.learning.topics import TopicModel, n_words
from launchcast.sources.tables import create_local_df

SAVED_LANDSCAPE_SCHEMA = """
    tags struct<terms: array<string>, game_counts: array<bigint>, n_games: bigint>,
    means array<array<double>>,
    axes struct<components: array<array<double>>, mean: array<double>>,
    words array<string>,
    word_weights array<array<double>>
"""


@dataclass(frozen=True)
class LandscapeModel:
    """The fitted tag vocabulary, centroids (in cluster order), PCA axes and topic model."""

    tags: TagVocabulary
    means: list[list[float]]
    axes: PrincipalAxes
    topics: TopicModel

    @classmethod
    def fit(cls, tagged_games: DataFrame, stop_words: DataFrame) -> Self:
        """Fit on materialized tagged games. The fits are seeded, so they match those used for the structure table."""
        vectors = TagVectors.fit(tagged_games)
        fit_jobs = [
            lambda: cluster_means(vectors),
            lambda: PrincipalAxes.fit(vectors),
            lambda: TopicModel.fit(WordCounts.fit(tagged_games, stop_words)),
        ]
        return cls(
            vectors.vocabulary, *run_concurrently(tagged_games.sparkSession, fit_jobs)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single row whose size is determined by the vocabularies."""
        row = (
            asdict(self.tags),
            self.means,
            asdict(self.axes),
            self.topics.terms,
            self.topics.word_weights.tolist(),
        )
        return create_local_df(spark, [row], SAVED_LANDSCAPE_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Deserialize a model from the output of :meth:`to_table`."""
        [(tags, means, axes, words, word_weights)] = table.collect()
        return cls(
            TagVocabulary(*tags),
            means,
            PrincipalAxes(*axes),
            TopicModel(words, np.array(word_weights)),
        )

    def place(self, tagged_games: DataFrame) -> DataFrame:
        """Compute each game's nearest cluster, map coordinates and topic distribution row by row, without a shuffle.

        The cluster is null if the catalog had no tagged games. The topic distribution is null if the game has no
        description.
        """
        entries = sparse_entries("vector")
        games = with_word_counts(
            self.tags.vectorize(tagged_games).drop("counts"), self.topics.terms
        )
        topic_columns = {
            "n_words": n_words(),
            "topic_shares": when(has_description(), self.topics.shares()),
        }
        return games.select(
            "appid",
            *alias_columns(
                nearest_cluster(entries, self.means)
                | self.axes.of(entries)
                | topic_columns
            )
        )
