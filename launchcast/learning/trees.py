"""Array-based decision trees and their scoring, shared by random forests and boosted trees."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from launchcast.learning.batches import to_list_array, to_matrix
from launchcast.learning.training_set import Preprocessing

# Sentinel for unsplit nodes: no bin index exceeds it, so every game goes to the left child.
NO_SPLIT = 255
NO_THRESHOLD = float(np.finfo(float).max)

# Number of (game, tree) pairs traversed at a time, small enough to fit in the CPU cache.
PATHS_PER_STEP = 32_768

GAMES_PER_BLOCK = 1024


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Arrays with a row per tree and a column per node. Node 1 is the root; ``i`` has children ``2i`` and ``2i + 1``.

    A game goes right if its bin for the node's ``feature`` exceeds the node's ``cut``. When ``are_exact`` is true,
    ``cut`` is a threshold on the raw feature value instead.
    """

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int, depth: int, exact: bool = False) -> Self:
        """Allocate empty trees with capacity for ``depth`` levels of splits."""
        thresholds = np.full(
            (n_trees, 2**depth), NO_THRESHOLD if exact else np.uint8(NO_SPLIT)
        )
        return cls(
            np.zeros(thresholds.shape, np.int16),
            thresholds,
            np.zeros((n_trees, 2 << depth), "f4"),
        )

    @property
    def are_exact(self) -> bool:
        """Whether splits compare raw values (after :func:`replace_non_finite`) instead of bin indices."""
        return self.cut.dtype.kind == "f"

    @property
    def depth(self) -> int:
        """The number of split levels."""
        return self.cut.shape[1].bit_length() - 1

    def select(self, tree_indices: slice | np.ndarray, depth: int) -> Self:
        """Return the selected trees, truncated to ``depth``."""
        internal_nodes = slice(2**depth)
        return type(self)(
            self.feature[tree_indices, internal_nodes],
            self.cut[tree_indices, internal_nodes],
            self.value[tree_indices, : 2 << depth],
        )

    def descend(
        self,
        tree_indices: np.ndarray,
        bins: np.ndarray,
        row_indices: np.ndarray,
        depth: int,
    ) -> np.ndarray:
        """Return the node at ``depth`` for each given tree and row of ``bins``. The index arrays broadcast together."""
        flat_bins = bins.ravel()
        row_offsets = row_indices * bins.shape[1]
        # Each level's nodes are indexed consecutively across trees, so descending a level is an in-place doubling.
        node_indices = np.broadcast_to(
            tree_indices, np.broadcast_shapes(tree_indices.shape, row_indices.shape)
        ).astype(np.intp, order="C")
        flat_indices = np.empty_like(node_indices)
        for level in range(depth):
            level_nodes = slice(2**level, 2 << level)
            np.add(
                row_offsets,
                self.feature[:, level_nodes].take(node_indices),
                out=flat_indices,
            )
            goes_right = flat_bins.take(flat_indices) > self.cut[:, level_nodes].take(
                node_indices
            )
            node_indices += node_indices
            node_indices += goes_right
        node_indices -= (tree_indices - 1) << depth
        return node_indices


@dataclass(frozen=True)
class TreeClassifier:
    """A view of the first ``n_trees`` of ``trees``, truncated to ``depth``, so tuning candidates can share an ensemble.

    If ``base_margin`` is set, node values are log-odds added to it; otherwise they are probabilities and are averaged.
    """

    trees: TreeEnsemble
    n_trees: int
    depth: int
    base_margin: float | None = None

    def own_trees(self) -> TreeEnsemble:
        """Return only the trees and levels that this classifier uses."""
        return self.trees.select(slice(self.n_trees), self.depth)

    @staticmethod
    def probabilities(
        classifiers: Sequence["TreeClassifier"], preprocessing: Preprocessing
    ) -> Column:
        """Return an array of each classifier's success probability. Hyperparameters bound the UDF's closure size."""
        cut_points = preprocessing.cut_points
        exact = classifiers[0].trees.are_exact
        batch_size = max(
            1, PATHS_PER_STEP // max(classifier.n_trees for classifier in classifiers)
        )

        @arrow_udf("array<double>")
        def predict(rows: pa.Array) -> pa.Array:
            bins = (
                replace_non_finite(to_matrix(rows))
                if exact
                else to_bins(to_matrix(rows), cut_points)
            )
            return to_list_array(
                np.vstack(
                    [
                        _predict(classifiers, bins[i : i + batch_size])
                        for i in range(0, len(bins), batch_size)
                    ]
                )
            )

        return predict(preprocessing.vector())


def to_bins(features: np.ndarray, cut_points: Sequence[Sequence[float]]) -> np.ndarray:
    """Map each value to its bin index: the number of the feature's cut points below it."""
    bins = np.empty(features.shape, np.uint8)
    for feature_index, bin_edges in enumerate(cut_points):
        bins[:, feature_index] = np.searchsorted(bin_edges, features[:, feature_index])
    return bins


def replace_non_finite(features: np.ndarray) -> np.ndarray:
    """Replace NaN and infinities with finite values, preserving order. NaN sorts highest, as in Spark."""
    return np.nan_to_num(features.astype(float), nan=NO_THRESHOLD)


def binned_blocks(
    df: DataFrame, preprocessing: Preprocessing, with_values: bool = False
) -> DataFrame:
    """Pack training rows into blocks of up to ``GAMES_PER_BLOCK``, at one byte per feature (nine with raw values)."""
    cut_points = preprocessing.cut_points
    column_names = ["appids", "labels", "bins", "values"]

    def pack_blocks(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in partition:
            for start in range(0, batch.num_rows, GAMES_PER_BLOCK):
                appids, labels, features = batch.slice(start, GAMES_PER_BLOCK).columns
                values = to_matrix(features)
                finite_values = replace_non_finite(
                    values if with_values else values[:0]
                )
                arrays = (
                    appids.to_numpy(),
                    labels.to_numpy().astype(np.uint8),
                    to_bins(values, cut_points),
                    finite_values,
                )
                yield pa.record_batch(
                    [[array.tobytes()] for array in arrays], column_names
                )

    return df.mapInArrow(
        pack_blocks, ", ".join(f"{name} binary" for name in column_names)
    )


def unpack_block(
    appids: bytes, labels: bytes, bins: bytes, values: bytes
) -> tuple[np.ndarray, ...]:
    """Deserialize a row of :func:`binned_blocks` into arrays. Bins and values have one row per game."""
    ids = np.frombuffer(appids, np.int64)
    flat_arrays = (np.frombuffer(bins, np.uint8), np.frombuffer(values))
    return (
        ids,
        np.frombuffer(labels, np.uint8),
        *(array.reshape(len(ids), -1) for array in flat_arrays),
    )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities, clipping so the result is never exactly 0 or 1."""
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _predict(classifiers: Sequence[TreeClassifier], bins: np.ndarray) -> np.ndarray:
    row_indices = np.arange(len(bins))[:, None]
    leaves = {
        trees: trees.descend(np.arange(len(trees.cut)), bins, row_indices, trees.depth)
        for trees in {classifier.trees for classifier in classifiers}
    }
    values = {}
    for trees, depth in {
        (classifier.trees, classifier.depth) for classifier in classifiers
    }:
        nodes = (leaves[trees] >> (trees.depth - depth)) + np.arange(
            len(trees.cut)
        ) * trees.value.shape[1]
        values[trees, depth] = trees.value.take(nodes)
    result = np.empty((len(bins), len(classifiers)))
    for column, classifier in enumerate(classifiers):
        n_trees = classifier.n_trees
        base_margin = classifier.base_margin
        total = (
            values[classifier.trees, classifier.depth][:, :n_trees]
            .astype(float)
            .sum(axis=1)
        )
        result[:, column] = (
            total / n_trees if base_margin is None else sigmoid(base_margin + total)
        )
    return result
