"""Tests that distributions, sketches and classifier metrics match their definitions."""

import numpy as np
import pandas as pd
import pytest

from launchcast.operators import metrics
from launchcast.plans.cleaning.queries import approx_review_lengths
from launchcast.sources.tables import create_local_df
from tests.support import collect_by_key, pairwise_auc, run_sql

SCORES_SCHEMA = "model string, y_true int, probability double"


def is_within_rank_tolerance(values, estimate, quantile, tolerance):
    values = np.sort(values)
    min_rank = np.searchsorted(values, estimate) + 1
    max_rank = np.searchsorted(values, estimate, side="right")
    max_error = tolerance * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - max_error <= quantile * len(values) <= max_rank + max_error
    )


def assert_auc_within_bounds(row, exact):
    assert (
        0
        <= row["auc_low"]
        <= min(exact, row["roc_auc"])
        <= max(exact, row["roc_auc"])
        <= row["auc_high"]
        <= 1
    )
    assert (
        row["auc_high"] - row["auc_low"] <= 0.004
        and abs(row["roc_auc"] - exact) <= 0.002
    )


def test_approx_review_lengths_are_within_error_bound(spark, small_dir):
    lengths = run_sql(
        small_dir,
        """SELECT appid, list(length(review))
           FROM (SELECT DISTINCT * FROM user_reviews WHERE lang = 'english' AND review IS NOT NULL) GROUP BY appid""",
    )
    estimates = collect_by_key(approx_review_lengths(spark, small_dir))
    assert len(estimates) == lengths.num_rows
    for appid, values in zip(*lengths.to_pydict().values(), strict=True):
        row = estimates[appid]
        assert (row["n_reviews"], row["max_length"]) == (len(values), max(values))
        assert row["mean_length"] == pytest.approx(np.mean(values))
        assert is_within_rank_tolerance(
            values, row["median_length"], 0.5, 0.01
        ) and is_within_rank_tolerance(values, row["p90_length"], 0.9, 0.01)


def test_auc_metrics_match_known_values(spark):
    examples = {"untied": (0.1, 0.4, 0.35, 0.8), "tied": (0.2, 0.5, 0.5, 0.9)}
    rows = [
        (name, n // 2, score)
        for name, scores in examples.items()
        for n, score in enumerate(scores)
    ]
    scores_df = create_local_df(spark, [*rows, ("one label", 0, 0.3)], SCORES_SCHEMA)
    actual = collect_by_key(
        metrics.compute_auc_metrics_from_scores(scores_df, ["model"]), "model"
    )
    assert {name: (row["roc_auc"], row["pr_auc"]) for name, row in actual.items()} == {
        "untied": pytest.approx((0.75, 5 / 6)),
        "tied": pytest.approx((0.875, 5 / 6)),
        "one label": (None, None),
    }


def test_point_metrics_match_known_values(spark):
    rows = (
        [("m", 1, 0.5)] * 138
        + [("m", 0, 0.9)] * 30
        + [("m", 1, 0.1)] * 8
        + [("m", 0, 0.4)] * 23
    )
    threshold_counts_df = metrics.compute_threshold_counts(
        create_local_df(spark, rows, SCORES_SCHEMA), ["model"]
    )
    actual = metrics.compute_all_metrics(threshold_counts_df, ["model"]).first()
    assert [actual[name] for name in metrics.POINT_METRICS] == pytest.approx(
        [0.8090, 0.8214, 0.9452, 0.8790], abs=5e-5
    )
    assert (
        metrics.compute_all_metrics(
            threshold_counts_df, ["model"], strict=True
        ).first()["f1"]
        == 0
    )


def test_approx_auc_is_within_bounds_when_scores_fall_in_one_bin(spark):
    rng = np.random.default_rng(6)
    labels = rng.integers(0, 2, 2000)
    base_scores = (rng.random(2000) + labels / 2) / 1.5
    cases = {
        "crowded": base_scores * 1e-9,
        "partly": np.where(base_scores < 0.5, base_scores * 1e-9, base_scores),
        "tied": base_scores.round(),
    }
    rows = [
        (name, int(y), float(p))
        for name, scores in cases.items()
        for y, p in zip(labels, scores, strict=True)
    ]
    actual = collect_by_key(
        metrics.approx_roc_auc(
            create_local_df(spark, [*rows, ("alone", 1, 0.2)], SCORES_SCHEMA), ["model"]
        ),
        "model",
    )
    for name, scores in cases.items():
        assert_auc_within_bounds(actual[name], pairwise_auc(labels, scores))
    assert list(actual["alone"].values()) == ["alone", 1, 0, None, None, None]
