"""Regularised logistic regression using Newton's method, fitting all grid candidates in shared passes over the data.

Each pass sums every candidate's loss, gradient and Hessian over the training rows. A full grid takes about eight
passes, compared with thousands in total for a separate quasi-Newton fit per candidate.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, transform, zip_with

from launchcast.functions.columns import array_literal, evaluate_once
from launchcast.learning.batches import (
    to_matrix,
    repartition_deterministically,
    sum_over_rows,
    fit_task_count,
)
from launchcast.learning.training_set import Preprocessing, TrainingSet
from launchcast.operators.preprocessing import fit_scaler_params

MAX_ITERATIONS = 3000
ROWS_WORTH_A_TASK = 1500

# A fit has converged once a step's predicted decrease in loss per row is below this value.
TOLERANCE = 1e-10

_MAX_FISTA_ITERATIONS = 5000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for minimising ``c`` times the total log loss plus a penalty that excludes the intercept.

    The penalty is the L1 norm of the coefficients for ``l1`` and half their squared L2 norm for ``l2``.
    """

    c: float = 0.01
    class_weight: str = "none"
    penalty: str = "l2"


@dataclass(frozen=True)
class LinearClassifier:
    """A classifier whose log odds are linear in the standardised features."""

    intercept: float
    coefficients: list[float]
    means: list[float]
    deviations: list[float]

    @classmethod
    def constant(cls, training: TrainingSet) -> Self:
        """Return a classifier that always predicts the smoothed success rate, as a fallback when a class is missing."""
        n_features = len(training.preprocessing.features)
        odds = (training.class_counts.get(1, 0) + 1e-3) / (
            training.class_counts.get(0, 0) + 1e-3
        )
        return cls(
            math.log(odds), [0.0] * n_features, [0.0] * n_features, [1.0] * n_features
        )

    @staticmethod
    def probabilities(
        classifiers: Sequence["LinearClassifier"], preprocessing: Preprocessing
    ) -> Column:
        """Return an array column with each classifier's probability of success."""

        def predict_probability(features: Column, model: Column) -> Column:
            terms = zip_with(
                features, model["slopes"], lambda value, slope: value * slope
            )
            return 1 / (
                1
                + exp(-aggregate(terms, model["at_zero"], lambda acc, term: acc + term))
            )

        models = array_literal(
            (c._unscaled() for c in classifiers),
            "struct<slopes: array<double>, at_zero: double>",
        )
        return evaluate_once(
            preprocessing.vector(),
            lambda row: transform(
                models, lambda model: predict_probability(row, model)
            ),
        )

    def _unscaled(self) -> dict:
        slopes = [
            weight / std
            for weight, std in zip(self.coefficients, self.deviations, strict=True)
        ]
        return {
            "slopes": slopes,
            "at_zero": self.intercept - math.sumprod(slopes, self.means),
        }


def fit_logistic_models(
    training: TrainingSet, candidates: Sequence[LogisticSettings]
) -> list[LinearClassifier]:
    """Fit one classifier per candidate."""
    n_features = len(training.preprocessing.features)
    train_df = repartition_deterministically(
        training.rows, fit_task_count(training.size, ROWS_WORTH_A_TASK)
    )
    features_df = train_df.selectExpr(
        *[f"features[{i}] AS x{i}" for i in range(n_features)]
    )
    means, deviations = np.array(
        list(fit_scaler_params(features_df, features_df.columns).values())
    ).T

    fits = [_FitState(settings, training) for settings in candidates]
    triu_idx = np.triu_indices(n_features + 1)
    for _ in range(MAX_ITERATIONS):
        active_fits = [fit for fit in fits if not fit.converged]
        if not active_fits:
            break
        points = [
            (fit.trial, training.class_weights(fit.settings.class_weight))
            for fit in active_fits
        ]
        loss_terms = partial(
            _loss_terms, points=points, means=means, deviations=deviations
        )
        sums = sum_over_rows(
            train_df, loss_terms, len(active_fits) * (n_features + 2 + len(triu_idx[0]))
        )
        for fit, terms in zip(
            active_fits, sums.reshape(len(active_fits), -1), strict=True
        ):
            (loss,), gradient, hessian_triu = np.split(terms, [1, n_features + 2])
            hessian = np.empty((n_features + 1, n_features + 1))
            hessian[triu_idx] = hessian.T[triu_idx] = hessian_triu
            fit.advance(loss, gradient, hessian)
    else:
        log.warning(
            "Logistic regression stopped after %d iterations without converging.",
            MAX_ITERATIONS,
        )
    scaler_params = means.tolist(), deviations.tolist()
    return [
        LinearClassifier(float(fit.trial[0]), fit.trial[1:].tolist(), *scaler_params)
        for fit in fits
    ]


def _loss_terms(
    games: pa.RecordBatch,
    points: Sequence[tuple[np.ndarray, tuple]],
    means: np.ndarray,
    deviations: np.ndarray,
) -> np.ndarray:
    """Compute the total log loss, gradient and Hessian upper triangle for each (coefficients, class weights) pair."""
    labels = games["is_successful"].to_numpy()
    design = np.column_stack(
        [np.ones(len(labels)), (to_matrix(games["features"]) - means) / deviations]
    )
    terms = []
    triu_idx = np.triu_indices(design.shape[1])
    for coefficients, class_weights in points:
        weights = np.take(class_weights, labels)
        margin = design @ coefficients
        softplus = np.logaddexp(0, margin)
        probability = np.exp(margin - softplus)
        weighted_design = (
            design * np.sqrt(weights * probability * (1 - probability))[:, None]
        )
        loss = weights @ (softplus - labels * margin)
        gradient = (weights * (probability - labels)) @ design
        terms += [[loss], gradient, (weighted_design.T @ weighted_design)[triu_idx]]
    return np.concatenate(terms)


class _FitState:
    """Solver state for one candidate: the best coefficients so far (intercept first) and the next ``trial`` point."""

    def __init__(self, settings: LogisticSettings, training: TrainingSet) -> None:
        self.settings, self.converged = settings, False
        self.trial = self._best = np.zeros(len(training.preprocessing.features) + 1)
        self._best_objective = math.inf
        self._tolerance = TOLERANCE * training.size
        strength = np.append(0, np.full(len(self.trial) - 1, 1 / settings.c))
        self._l1, self._l2 = {
            "l1": (strength, 0 * strength),
            "l2": (0 * strength, strength),
        }[settings.penalty]

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step from the trial point, or halve the previous step if it increased the objective."""
        current = self.trial
        objective = loss + self._l1 @ np.abs(current) + self._l2 @ current**2 / 2
        if objective > self._best_objective + self._tolerance:
            self.trial = (current + self._best) / 2
            return
        self._best, self._best_objective = current, objective
        gradient = gradient + self._l2 * current
        hessian = hessian + np.diag(self._l2)
        if self._l1.any():
            self.trial = _minimize_l1_quadratic(current, gradient, hessian, self._l1)
        else:
            self.trial = current - np.linalg.solve(hessian, gradient)
        predicted_decrease = gradient @ (current - self.trial) + self._l1 @ (
            np.abs(current) - np.abs(self.trial)
        )
        self.converged = predicted_decrease < self._tolerance


def _minimize_l1_quadratic(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise a quadratic around ``start`` plus an L1 penalty using FISTA (Beck and Teboulle, 2009)."""
    step_size = 1 / np.linalg.eigvalsh(hessian)[-1]
    contraction = np.eye(len(start)) - step_size * hessian
    offset = step_size * (hessian @ start - gradient)
    point = start
    extrapolated = start
    steps_since_restart = 0
    for _ in range(_MAX_FISTA_ITERATIONS):
        next_point = contraction @ extrapolated + offset
        next_point -= np.clip(next_point, -step_size * l1, step_size * l1)
        delta = next_point - point
        residual = extrapolated - next_point
        if residual @ residual < 1e-20:
            break
        steps_since_restart = 0 if residual @ delta > 0 else steps_since_restart + 1
        point = next_point
        extrapolated = next_point + delta * (
            steps_since_restart / (steps_since_restart + 3)
        )
    else:
        log.warning(
            "An L1 step was still moving after %d updates; the fit goes on from there.",
            _MAX_FISTA_ITERATIONS,
        )
    return next_point
