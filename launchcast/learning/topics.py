"""Topic modeling of short descriptions with LDA, trained by batch variational Bayes (Blei, Ng, Jordan, 2003).

In each pass, tasks infer the topic mixtures of their games (the E-step), and Spark sums the expected word counts into a
topic-by-vocabulary matrix. MLlib's optimizer is not used because it resamples the games on every pass, even at a
sampling rate of 1, and so misses a third of them each time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, arrow_udf, col, lit

from launchcast.learning.batches import to_list_array, to_coo_triplets, sum_over_rows
from launchcast.learning.terms import WordCounts
from launchcast.operators.sampling import SEED
from launchcast.sources.tables import create_local_df

N_TOPICS = 10
N_PASSES = 10

MAX_E_STEP_ITERATIONS = 100
E_STEP_TOLERANCE = 1e-3

# Number of words per E-step block, small enough to fit in the CPU cache.
WORDS_PER_BLOCK = 32_768

_WIDTH_STEP = 4


@dataclass(frozen=True)
class TopicModel:
    """LDA model with each topic's (row's) Dirichlet parameters over ``terms``. Both priors are ``1 / n_topics``."""

    terms: list[str]
    word_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        word_counts: WordCounts,
        n_topics: int = N_TOPICS,
        n_passes: int = N_PASSES,
        seed: int = SEED,
    ) -> Self:
        """Fit the model, using all games in every pass."""
        weights = np.random.default_rng(seed).gamma(
            100, 0.01, (n_topics, len(word_counts.terms))
        )
        for _ in range(n_passes if word_counts.terms else 0):
            counts = sum_over_rows(
                word_counts.games,
                partial(_expected_counts, affinity=_exp_dirichlet_expectation(weights)),
                weights.size,
            )
            weights = 1 / n_topics + counts.reshape(weights.shape)
        return cls(word_counts.terms, weights)

    def shares(self) -> Column:
        """Return topic proportions for the ``counts`` column. They are uniform for a game with no known words."""
        affinity = _exp_dirichlet_expectation(self.word_weights)

        @arrow_udf("array<double>")
        def topic_shares(counts: pa.Array) -> pa.Array:
            mixtures = _infer_topic_mixtures(
                len(counts), *to_coo_triplets(counts), affinity
            )
            return to_list_array(mixtures / mixtures.sum(axis=1, keepdims=True))

        return topic_shares("counts")

    def mixes(self, word_counts: WordCounts) -> DataFrame:
        """Return ``appid``, ``n_words`` and the :meth:`shares` as columns ``topic_0``, ``topic_1``, etc."""
        return word_counts.games.select(
            "appid", n_words().alias("n_words"), self.shares().alias("shares")
        ).select(
            "appid",
            "n_words",
            *[
                col("shares")[n].alias(f"topic_{n}")
                for n in range(len(self.word_weights))
            ],
        )

    def top_terms(self, spark: SparkSession, top: int = 10) -> DataFrame:
        """Return each topic's most probable words as ``topic``, ``rank``, ``term`` and ``weight``."""
        rows = []
        for topic, weights in enumerate(self.word_weights):
            ranked = sorted(
                zip((-weights / weights.sum()).tolist(), self.terms, strict=True)
            )[:top]
            rows += [
                (topic, rank, term, -neg_weight)
                for rank, (neg_weight, term) in enumerate(ranked, start=1)
            ]
        return create_local_df(
            spark, rows, "topic int, rank int, term string, weight double"
        )


def n_words() -> Column:
    """Return the total number of in-vocabulary words in the ``counts`` column."""
    return aggregate("counts.value", lit(0.0), lambda total, count: total + count).cast(
        "long"
    )


def _exp_dirichlet_expectation(word_weights: np.ndarray) -> np.ndarray:
    """Return ``exp(E[log p(word | topic)])`` as a word-by-topic matrix."""
    if not word_weights.size:
        return word_weights.T
    return np.exp(
        _digamma(word_weights) - _digamma(word_weights.sum(axis=1, keepdims=True))
    ).T.copy()


def _expected_counts(games: pa.RecordBatch, affinity: np.ndarray) -> np.ndarray:
    expected = np.zeros(affinity.shape[::-1])
    for _, word_ids, counts in _iter_padded_blocks(*to_coo_triplets(games["counts"])):
        affinities = affinity.take(word_ids, axis=0)
        topic_weights = _exp_digamma(_infer_block_mixtures(affinities, counts))
        scaled_counts = counts / np.einsum("gwt,gt->gw", affinities, topic_weights)
        for topic_counts, weights in zip(expected, topic_weights.T, strict=True):
            topic_counts += np.bincount(
                word_ids.ravel(),
                (scaled_counts * weights[:, None]).ravel(),
                len(affinity),
            )
    return expected * affinity.T


def _infer_topic_mixtures(
    n_games: int,
    game: np.ndarray,
    word: np.ndarray,
    count: np.ndarray,
    affinity: np.ndarray,
) -> np.ndarray:
    """Infer each game's Dirichlet parameters. Convergence is checked per game, so batching does not affect results."""
    mixtures = np.ones((n_games, affinity.shape[1]))
    for game_indices, word_ids, counts in _iter_padded_blocks(game, word, count):
        mixtures[game_indices] = _infer_block_mixtures(
            affinity.take(word_ids, axis=0), counts
        )
    return mixtures


def _iter_padded_blocks(
    game: np.ndarray, word: np.ndarray, count: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Bucket games by length and yield blocks of game indices, word IDs and counts. Padding has a count of 0."""
    lengths = np.bincount(game)
    starts = np.cumsum(lengths) - lengths
    widths = lengths + -lengths % _WIDTH_STEP
    for width in np.unique(widths[lengths > 0]):
        bucket = np.flatnonzero(widths == width)
        offsets = np.arange(width)
        block_size = max(1, WORDS_PER_BLOCK // width)
        for start in range(0, len(bucket), block_size):
            game_indices = bucket[start : start + block_size]
            is_valid = offsets < lengths[game_indices, None]
            flat_indices = starts[game_indices, None] + offsets * is_valid
            yield game_indices, word.take(flat_indices), count.take(
                flat_indices
            ) * is_valid


def _infer_block_mixtures(affinities: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Infer a block's mixtures from ``affinities`` shaped (game, word, topic). Each update is two matrix products."""
    n_games, _, n_topics = affinities.shape
    result, mixtures, active = (
        np.empty((n_games, n_topics)),
        np.ones((n_games, n_topics)),
        np.arange(n_games),
    )
    for _ in range(MAX_E_STEP_ITERATIONS):
        topic_weights = _exp_digamma(mixtures)
        scaled_counts = counts / (affinities @ topic_weights[:, :, None])[:, :, 0]
        previous, mixtures = (
            mixtures,
            1 / n_topics + topic_weights * (scaled_counts[:, None] @ affinities)[:, 0],
        )
        not_converged = (
            np.einsum("gt->g", np.abs(mixtures - previous)) / n_topics
            >= E_STEP_TOLERANCE
        )
        if not not_converged.all():
            result[active[~not_converged]], remaining = mixtures[
                ~not_converged
            ], np.flatnonzero(not_converged)
            active, mixtures, affinities, counts = (
                array.take(remaining, axis=0)
                for array in (active, mixtures, affinities, counts)
            )
            if not len(active):
                break
    result[active] = mixtures
    return result


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute the exponential of :func:`_digamma` without evaluating a logarithm."""
    return (x + 6) * np.exp(_digamma_correction(x))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the digamma function using its asymptotic series at ``x + 6`` and the recurrence relation."""
    return np.log(x + 6) + _digamma_correction(x)


def _digamma_correction(x: np.ndarray) -> np.ndarray:
    inverse, product = 1 / (x + 6), x * (x + 5)
    square = inverse * inverse
    # Sum the reciprocals of x through x + 5, pairing terms from both ends.
    recurrence = (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    return (
        square * (square * (1 / 120 - square * (1 / 252)) - 1 / 12)
        - 0.5 * inverse
        - recurrence
    )
