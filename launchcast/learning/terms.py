"""Encode tags and short descriptions as sparse vectors over fixed-size vocabularies."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    inline,
    isnotnull,
    lit,
    unwrap_udt,
)

from launchcast.functions.arrays import tag_terms
from launchcast.functions.columns import explode_rows, array_literal, evaluate_once
from launchcast.functions.text import letter_words
from launchcast.learning.batches import repartition_deterministically, fit_task_count
from launchcast.sources.storage import materialize

TAG_VOCABULARY_SIZE = 500
WORD_VOCABULARY_SIZE = 1000

TAG_VECTORS_WORTH_A_TASK = 3000
TEXTS_WORTH_A_TASK = 1200


def filter_tagged_games(catalog: DataFrame) -> DataFrame:
    """Return games with at least one tag, replacing ``store_user_tags`` with a ``terms`` array."""
    has_tag = exists("store_user_tags", isnotnull)
    return (
        catalog.filter(has_tag)
        .withColumn("terms", tag_terms(col("store_user_tags")))
        .drop("store_user_tags")
    )


def sparse_entries(vector_col: str) -> Column:
    """Return the non-zero entries of a sparse MLlib vector as an array of ``(position, value)`` structs."""
    pairs = evaluate_once(
        unwrap_udt(vector_col),
        lambda vector: arrays_zip(vector["indices"], vector["values"]),
    )
    return pairs.cast("array<struct<position: int, value: double>>")


@dataclass(frozen=True)
class TagVocabulary:
    """The most frequent ``terms`` across ``n_games`` games, with their document frequencies (``game_counts``)."""

    terms: list[str]
    game_counts: list[int]
    n_games: int

    @classmethod
    def fit(cls, tagged_games: DataFrame, size: int = TAG_VOCABULARY_SIZE) -> Self:
        """Select the ``size`` most frequent terms from :func:`filter_tagged_games` output. Scans the input twice."""
        term_arrays = [
            {"once": False, "listed": col("terms")},
            {"once": True, "listed": array_distinct("terms")},
        ]
        top_terms = (
            tagged_games.select(explode_rows(term_arrays))
            .select("once", explode("listed").alias("term"))
            .groupBy("term")
            .agg(
                count_if(~col("once")).alias("n_occurrences"),
                count_if("once").alias("n_games"),
            )
            .orderBy(desc("n_occurrences"), "term")
            .take(size)
        )
        return cls(
            [row.term for row in top_terms],
            [row.n_games for row in top_terms],
            tagged_games.count(),
        )

    def vectorize(self, tagged_games: DataFrame) -> DataFrame:
        """Add the tag ``counts`` and the L2-normalized TF-IDF ``vector``. Zero vectors stay zero."""
        # MLlib's IDF omits the + 1, which would give zero weight to a tag that every game has.
        idf = [
            math.log((1 + self.n_games) / (1 + count)) + 1 for count in self.game_counts
        ] or [1.0]
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(idf), inputCol="counts", outputCol="weighted"
        )
        normalizer = Normalizer(inputCol="weighted", outputCol="vector")
        return normalizer.transform(
            idf_scaler.transform(_with_term_counts(tagged_games, self.terms))
        ).drop("weighted")

    def weights(self, tagged_games: DataFrame) -> DataFrame:
        """Return one row for each vocabulary term in each game, with ``term``, ``tf``, ``df`` and ``weight``."""
        entries = arrays_zip(
            sparse_entries("counts").alias("count"),
            sparse_entries("vector").alias("weight"),
        )
        games = self.vectorize(tagged_games)
        return games.select("appid", inline(entries)).select(
            "appid",
            array_literal(self.terms, "string")[col("count.position")].alias("term"),
            col("count.value").cast("long").alias("tf"),
            array_literal(self.game_counts, "bigint")[col("count.position")].alias(
                "df"
            ),
            col("weight.value").alias("weight"),
        )


@dataclass(frozen=True)
class TagVectors:
    """The ``games`` with ``appid`` and their TF-IDF ``vector``, materialized for seeded, iterative model fitting."""

    games: DataFrame
    vocabulary: TagVocabulary

    @classmethod
    def fit(cls, tagged_games: DataFrame, size: int = TAG_VOCABULARY_SIZE) -> Self:
        """Vectorize :func:`filter_tagged_games` output over its top ``size`` terms. Scans the input three times."""
        vocabulary = TagVocabulary.fit(tagged_games, size)
        vectors = vocabulary.vectorize(tagged_games).select("appid", "vector")
        return cls(
            repartition_deterministically(
                vectors, fit_task_count(vocabulary.n_games, TAG_VECTORS_WORTH_A_TASK)
            ),
            vocabulary,
        )


def has_description() -> Column:
    """Return a predicate for games with a non-empty short description."""
    return col("short_description") != ""


def filter_described_games(tagged_games: DataFrame) -> DataFrame:
    """Materialize ``appid`` and ``short_description`` for games that have a description."""
    return materialize(
        tagged_games.filter(has_description()).select("appid", "short_description")
    )


def frequent_words(
    described_games: DataFrame, stop_words: DataFrame, size: int = WORD_VOCABULARY_SIZE
) -> list[str]:
    """Return the ``size`` most frequent description words, excluding those in the ``word`` column of ``stop_words``."""
    return _most_frequent_terms(_with_words(described_games), stop_words, size)


def with_word_counts(games: DataFrame, words: Sequence[str]) -> DataFrame:
    """Add the ``counts`` of ``words`` in each description, as an array of ``(position, value)`` structs."""
    return _with_term_counts(_with_words(games), words).withColumn(
        "counts", sparse_entries("counts")
    )


def word_occurrences(described_games: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return one row for each of ``words`` found in each game's description, with ``term`` and ``n_occurrences``."""
    entries = with_word_counts(described_games, words).select("appid", inline("counts"))
    term = array_literal(words, "string")[col("position")]
    return entries.select(
        "appid", term.alias("term"), col("value").cast("long").alias("n_occurrences")
    )


@dataclass(frozen=True)
class WordCounts:
    """The ``games`` that have a description, with ``appid`` and ``counts`` of ``terms``, materialized for fitting."""

    games: DataFrame
    terms: list[str]

    @classmethod
    def fit(
        cls,
        tagged_games: DataFrame,
        stop_words: DataFrame,
        size: int = WORD_VOCABULARY_SIZE,
    ) -> Self:
        """Count occurrences of the :func:`frequent_words`, tokenizing each description only once."""
        tokenized = materialize(
            _with_words(tagged_games.filter(has_description())).select("appid", "terms")
        )
        terms = _most_frequent_terms(tokenized, stop_words, size)
        counts = _with_term_counts(tokenized, terms).select(
            "appid", sparse_entries("counts").alias("counts")
        )
        return cls(
            repartition_deterministically(
                counts, fit_task_count(tokenized.count(), TEXTS_WORTH_A_TASK)
            ),
            terms,
        )


def _with_words(games: DataFrame) -> DataFrame:
    return games.withColumn(
        "terms", letter_words(coalesce("short_description", lit("")))
    )


def _most_frequent_terms(
    games: DataFrame, stop_words: DataFrame, size: int
) -> list[str]:
    word_counts = (
        games.select(explode("terms").alias("word"))
        .groupBy("word")
        .count()
        .join(stop_words, "word", "left_anti")
        .orderBy(desc("count"), "word")
    )
    return [row.word for row in word_counts.take(size)]


def _with_term_counts(games: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    # MLlib rejects an empty vocabulary. Terms never contain spaces, so the " " placeholder matches nothing.
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary) or [" "], inputCol="terms", outputCol="counts"
    )
    return vectorizer.transform(games)
