"""Exact interventional Shapley values for boosted trees, using the full training set as background data.

The value of a feature coalition is the mean log odds over the background rows, with those features replaced by the
values of the explained row. A row reaches a leaf if it satisfies each of the leaf's few conditions, so only its bitmask
of satisfied conditions matters. One pass counts these bitmasks in the background data. The counts yield a lookup table
of contributions per leaf and bitmask, which avoids comparing rows pairwise.
"""

import math
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, arrow_udf, lit

from launchcast.learning.batches import to_list_array, to_matrix, sum_over_rows
from launchcast.learning.logistic import LinearClassifier
from launchcast.learning.models import Model
from launchcast.learning.trees import NO_SPLIT, TreeEnsemble, to_bins

GAMES_PER_STEP = 256


def shapley_values(model: Model, background: DataFrame) -> tuple[float, Column]:
    """Return a boosted model's base value and an array column of each row's per-feature contributions.

    The base value is the mean log odds over ``background``, which should be a materialised table.
    """
    classifier = model.classifier
    preprocessing = model.preprocessing
    cut_points = preprocessing.cut_points
    n_features = len(preprocessing.features)
    # A model trained without both classes predicts a constant.
    if isinstance(classifier, LinearClassifier):
        return classifier.intercept, array_repeat(lit(0.0), n_features)
    leaves = _LeafConditions.of(classifier.own_trees())
    n_leaves, n_conditions = leaves.feature.shape

    def to_binned_chunks(rows: pa.Array) -> list[np.ndarray]:
        return np.array_split(
            to_bins(to_matrix(rows), cut_points), math.ceil(len(rows) / GAMES_PER_STEP)
        )

    def count_masks(batch: pa.RecordBatch) -> np.ndarray:
        cells = (
            leaves.cells(bins).ravel() for bins in to_binned_chunks(batch["features"])
        )
        return sum(
            np.bincount(chunk, minlength=n_leaves << n_conditions) for chunk in cells
        ).astype(float)

    counts = sum_over_rows(
        background.select(preprocessing.vector().alias("features")), count_masks
    ).reshape(n_leaves, -1)
    shares = counts / counts.sum(axis=1, keepdims=True)
    table = np.einsum(
        "l,lb,gbc->lgc", leaves.value, shares, _shapley_lookup_table(n_conditions)
    ).reshape(-1, n_conditions)

    def sum_contributions(bins: np.ndarray) -> np.ndarray:
        output_indices = (
            np.arange(len(bins))[:, None, None] * n_features + leaves.feature
        )
        return np.bincount(
            output_indices.ravel(), table[leaves.cells(bins)].ravel(), bins.size
        ).reshape(bins.shape)

    @arrow_udf("array<double>")
    def contributions(rows: pa.Array) -> pa.Array:
        return to_list_array(
            np.vstack([sum_contributions(bins) for bins in to_binned_chunks(rows)])
        )

    return classifier.base_margin + float(leaves.value @ shares[:, -1]), contributions(
        preprocessing.vector()
    )


@dataclass(frozen=True)
class _LeafConditions:
    """Path conditions of the form ``low < bin <= high`` on ``feature``, with shape (leaves, conditions).

    Splits on the same feature are merged into one condition. Unused slots are padded with always-true conditions.
    """

    value: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, trees: TreeEnsemble) -> Self:
        depth, conditions = trees.depth, []
        for tree, leaf in product(range(len(trees.cut)), range(2**depth, 2 << depth)):
            bounds = {}
            for child in (leaf >> shift for shift in range(depth)):
                feature, split_bin = int(trees.feature[tree, child // 2]), int(
                    trees.cut[tree, child // 2]
                )
                low, high = bounds.get(feature, (-1, NO_SPLIT))
                bounds[feature] = (
                    (max(low, split_bin), high)
                    if child % 2
                    else (low, min(high, split_bin))
                )
            padding = [(0, -1, NO_SPLIT)] * (depth - len(bounds))
            conditions.append(
                [(feature, *interval) for feature, interval in bounds.items()] + padding
            )
        return cls(
            trees.value[:, 2**depth :].astype(float).ravel(),
            *np.array(conditions).transpose(2, 0, 1)
        )

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return a lookup index per row and leaf: the leaf index followed by the bitmask of satisfied conditions."""
        n_leaves, n_conditions = self.feature.shape
        feature_bins = bins[:, self.feature]
        masks = ((self.low < feature_bins) & (feature_bins <= self.high)) @ (
            1 << np.arange(n_conditions)
        )
        return (np.arange(n_leaves) << n_conditions) + masks


def _shapley_lookup_table(n_conditions: int) -> np.ndarray:
    """Return Shapley values for reaching a leaf, indexed by explained-row bitmask, background bitmask and condition."""
    condition_sets = [
        {bit for bit in range(n_conditions) if mask >> bit & 1}
        for mask in range(2**n_conditions)
    ]
    table = np.zeros((len(condition_sets), len(condition_sets), n_conditions))
    for (row, explained), (column, background) in product(
        enumerate(condition_sets), repeat=2
    ):
        if len(explained | background) == n_conditions:
            # A coalition reaches the leaf if it has all of `explained - background` and none of
            # `background - explained`.
            n_combinations = math.comb(
                len(explained ^ background), len(explained - background)
            )
            for difference, sign in (
                (explained - background, 1),
                (background - explained, -1),
            ):
                for condition in difference:
                    table[row, column, condition] = sign / (
                        len(difference) * n_combinations
                    )
    return table
