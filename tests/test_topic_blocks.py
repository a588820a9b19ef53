"""Tests that topic mixtures are inferred in small blocks and match per-game inference."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from launchcast.learning import topics
from launchcast.learning.batches import to_coo_triplets

AFFINITY = topics._exp_dirichlet_expectation(
    0.1 + np.random.default_rng(0).gamma(0.2, 50, (10, 300))
)


def random_descriptions(lengths: list[int]) -> pa.RecordBatch:
    rng = np.random.default_rng(1)
    n_entries = sum(lengths)
    field_arrays = [
        rng.integers(0, len(AFFINITY), n_entries, np.int32),
        rng.integers(1, 4, n_entries).astype(float),
    ]
    entries = pa.StructArray.from_arrays(field_arrays, ["position", "value"])
    return pa.record_batch(
        {"counts": pa.ListArray.from_arrays(np.cumsum([0, *lengths]), entries)}
    )


def reference_fit(
    word_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def compute_topic_counts(mixture: np.ndarray) -> np.ndarray:
        weights = np.exp(topics._digamma(mixture)) * AFFINITY[word_ids]
        return weights * (counts / weights.sum(axis=1))[:, None]

    mixture = np.ones(10)
    for _ in range(topics.MAX_E_STEP_ITERATIONS if len(word_ids) else 0):
        previous_mixture, mixture = mixture, 0.1 + compute_topic_counts(mixture).sum(
            axis=0
        )
        if np.abs(mixture - previous_mixture).mean() < topics.E_STEP_TOLERANCE:
            break
    return mixture, compute_topic_counts(mixture)


def test_digamma_matches_known_values():
    expected = [-2 * np.log(2), 0, sum(1 / n for n in range(1, 50))] - np.float64(
        np.euler_gamma
    )
    assert topics._digamma(np.array([0.5, 1, 50])) == pytest.approx(expected, abs=1e-8)


def test_blockwise_mixtures_and_counts_match_per_game_inference(monkeypatch):
    monkeypatch.setattr(topics, "WORDS_PER_BLOCK", 64)
    games = random_descriptions([*range(20), 250, *range(20), 0])
    game_indices, word_ids, counts = to_coo_triplets(games["counts"])
    mixtures = topics._infer_topic_mixtures(
        len(games), game_indices, word_ids, counts, AFFINITY
    )
    expected_counts = np.zeros(AFFINITY.shape)
    for i, actual_mixture in enumerate(mixtures):
        expected_mixture, topic_counts = reference_fit(
            word_ids[game_indices == i], counts[game_indices == i]
        )
        np.testing.assert_allclose(actual_mixture, expected_mixture, rtol=1e-10)
        np.add.at(expected_counts, word_ids[game_indices == i], topic_counts)
        [single_game_mixture] = topics._infer_topic_mixtures(
            1, *to_coo_triplets(games["counts"].slice(i, 1)), AFFINITY
        )
        assert single_game_mixture.tolist() == actual_mixture.tolist()
    np.testing.assert_allclose(
        topics._expected_counts(games, AFFINITY), expected_counts.T, rtol=1e-10
    )


def test_expected_counts_does_not_materialize_topic_weights_for_whole_batch():
    games = random_descriptions([40] * 10_000)
    tracemalloc.start()
    try:
        total = topics._expected_counts(games, AFFINITY).sum()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total == pytest.approx(to_coo_triplets(games["counts"])[2].sum())
    assert peak_bytes < 400_000 * AFFINITY[0].nbytes
