"""Tests for the amount of data transferred in each logistic regression iteration."""

import pytest

from launchcast.learning import batches, logistic
from launchcast.learning.logistic import LogisticSettings, fit_logistic_models
from tests.random_games import random_training_sets


def test_iteration_aggregates_triangular_hessian_over_bounded_partitions(
    spark, monkeypatch
):
    [training], aggregation_shapes = random_training_sets(spark, 100), set()
    [expected] = fit_logistic_models(training, [LogisticSettings()])

    def spy_sum_over_rows(df, *args):
        total = batches.sum_over_rows(df, *args)
        aggregation_shapes.add((df.rdd.getNumPartitions(), len(total)))
        return total

    monkeypatch.setattr(logistic, "sum_over_rows", spy_sum_over_rows)
    monkeypatch.setattr(logistic, "ROWS_WORTH_A_TASK", 1)
    monkeypatch.setattr(batches, "MAX_NUMBERS_TO_DRIVER", 100)
    [actual] = fit_logistic_models(training, [LogisticSettings()])
    assert aggregation_shapes == {(32, 1 + 10 + 55)}
    assert actual.coefficients == pytest.approx(expected.coefficients, abs=1e-9)
