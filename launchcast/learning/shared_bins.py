"""A binned feature table shared by several training sets, such as cross-validation folds.

Each set has its own cut points and medians. Games are binned once on the union of all cut points, and each set maps
its splits onto that grid. The result is identical to binning each set separately.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from launchcast.functions.columns import quote
from launchcast.learning.batches import to_matrix
from launchcast.learning.training_set import TrainingSet
from launchcast.learning.trees import GAMES_PER_BLOCK

# A batch of games: ids, labels, a membership mask (training sets x games) and bin indices (features x games).
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_NODES_PER_COUNT = 4

# Indicator matrix of whether each node in a batch (row) belongs to each combination of those nodes (column).
_COMBINATIONS = (
    np.arange(2**_NODES_PER_COUNT) >> np.arange(_NODES_PER_COUNT)[:, None] & 1
).astype(float)


class SplitMap(NamedTuple):
    """A training set's splits on the shared grid and each feature's median bin. Split 0 is a "no split" sentinel."""

    feature: np.ndarray
    bin: np.ndarray
    median_bin: np.ndarray

    def filled(self, bins: np.ndarray) -> np.ndarray:
        """Impute nulls with each feature's median bin."""
        is_null = bins == np.iinfo(bins.dtype).max
        return (
            np.where(is_null, self.median_bin[:, None], bins) if is_null.any() else bins
        )

    def sides(self, bins: np.ndarray) -> np.ndarray:
        """Return a mask of whether each split (row) sends each game (column) to the right child."""
        return self.filled(bins)[self.feature] > self.bin[:, None]


class SplitHistograms:
    """Histograms for the right-child sum of each split. The cost per game scales with features rather than splits.

    For each feature, a game is counted only at the last split that sends it right. Split 0 counts all games.
    """

    def __init__(self, split_map: SplitMap) -> None:
        splits_by_feature = np.split(
            np.arange(len(split_map.bin)),
            1 + np.flatnonzero(np.diff(split_map.feature[1:], prepend=-1)),
        )
        multi_split_groups = [splits for splits in splits_by_feature if len(splits) > 1]
        self._map = split_map
        self._features = split_map.feature[[splits[0] for splits in multi_split_groups]]
        self._sole_cuts = np.array(
            [splits[0] for splits in splits_by_feature if len(splits) == 1]
        )
        self._last_cuts = np.repeat(
            [splits[-1] for splits in splits_by_feature],
            list(map(len, splits_by_feature)),
        )
        self._cut_of_bin = np.zeros(
            (len(multi_split_groups), int(split_map.bin[1:].max(initial=0)) + 2),
            np.intp,
        )
        for row, splits in zip(self._cut_of_bin, multi_split_groups, strict=True):
            row[:] = np.append(0, splits)[
                np.searchsorted(split_map.bin[splits], np.arange(len(row)))
            ]

    def count(
        self,
        values: np.ndarray,
        in_node: np.ndarray,
        bins: np.ndarray,
        goes_right: np.ndarray,
    ) -> np.ndarray:
        """Sum ``values`` (models x games) per model, node and split, over the games selected by ``in_node``."""
        (n_models, n_nodes, n_games), n_splits, n_bins = (
            in_node.shape,
            len(goes_right),
            self._cut_of_bin.shape[1],
        )
        clipped_bins = np.minimum(self._map.filled(bins)[self._features], n_bins - 1)
        split_indices = self._cut_of_bin.take(
            clipped_bins + n_bins * np.arange(len(clipped_bins))[:, None]
        )
        sums = np.empty((n_models, n_nodes, n_splits))
        for model_values, node_masks, model_sums in zip(
            values, in_node, sums, strict=True
        ):
            weights = np.tile(model_values, len(split_indices))
            for start in range(0, n_nodes, _NODES_PER_COUNT):
                # Nodes may overlap, so group each game by the combination of nodes it belongs to.
                nodes = node_masks[start : start + _NODES_PER_COUNT]
                combinations = _COMBINATIONS[: len(nodes), : 2 ** len(nodes)]
                offsets = (n_splits << np.arange(len(nodes))) @ nodes
                histogram = np.bincount(
                    (split_indices + offsets).ravel(), weights, n_splits << len(nodes)
                )
                model_sums[start : start + len(nodes)] = (
                    combinations @ histogram.reshape(-1, n_splits)
                )

        # For single-split features, a matrix product is faster than building a histogram.
        indicators = goes_right[self._sole_cuts].astype(float)
        indicators[0] = 1
        single_split_sums = (values[:, None] * in_node).reshape(
            n_models * n_nodes, n_games
        ) @ indicators.T
        sums[..., self._sole_cuts] = single_split_sums.reshape(n_models, n_nodes, -1)
        return sums

    def to_the_right(self, histograms: np.ndarray) -> np.ndarray:
        """Return each split's right-child sum from aggregated :meth:`count` histograms, given as integers."""
        cumulative = histograms.cumsum(axis=-1)
        return cumulative.take(self._last_cuts, axis=-1) - cumulative + histograms


class SharedGrid:
    """The merged cut points of training sets that are subsets of one table. The highest bin index represents null."""

    def __init__(self, training_sets: Sequence[TrainingSet]) -> None:
        if any(
            training_set.table is not training_sets[0].table
            for training_set in training_sets
        ):
            raise ValueError(
                "Training sets that are fitted together must be subsets of one table."
            )
        merged: dict[str, set[float]] = {}
        for preprocessing in (
            training_set.preprocessing for training_set in training_sets
        ):
            for name, points in zip(
                preprocessing.features, preprocessing.cut_points, strict=True
            ):
                merged.setdefault(name, set()).update(points)
        self._trainings = training_sets
        self._cut_points = {name: sorted(points) for name, points in merged.items()}
        self._dtype = np.min_scalar_type(max(map(len, merged.values())) + 1)

    def map_of(self, training_set: TrainingSet) -> SplitMap:
        """Map a training set's splits onto the shared grid, preserving its feature and bin order."""
        preprocessing = training_set.preprocessing
        feature_indices = {name: i for i, name in enumerate(self._cut_points)}
        splits = [(0, np.iinfo(self._dtype).max)]
        fill_values = preprocessing.fills
        for name, points in zip(
            preprocessing.features, preprocessing.cut_points, strict=True
        ):
            splits += [
                (feature_indices[name], shared_bin)
                for shared_bin in np.searchsorted(self._cut_points[name], points)
            ]
        features, bins = np.array(splits).T
        median_bins = [
            np.searchsorted(points, fill_values.get(name, 0))
            for name, points in self._cut_points.items()
        ]
        return SplitMap(
            features.copy(),
            bins.astype(self._dtype),
            np.array(median_bins, self._dtype),
        )

    def blocks(self, n_tasks: int) -> RDD:
        """Bin the games of all training sets, once each, into an RDD of blocks of up to ``GAMES_PER_BLOCK`` games."""
        subset_filters = [
            training_set.subset.eqNullSafe(True) for training_set in self._trainings
        ]
        games = self._trainings[0].table.filter(reduce(Column.__or__, subset_filters))
        array_columns = F.array(*subset_filters), F.array(
            *map(quote, self._cut_points)
        ).cast("array<double>")
        rows = games.select(
            col("appid").cast("bigint"),
            col("is_successful").cast("tinyint"),
            *array_columns
        )
        pack = partial(_pack_blocks, list(self._cut_points.values()), self._dtype)
        packed = rows.repartition(n_tasks, "appid").mapInArrow(
            pack, "arrays array<binary>"
        )
        return packed.rdd.map(partial(_unpack, self._dtype))


def _pack_blocks(
    cut_points: list[list[float]], dtype: np.dtype, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for start in range(0, batch.num_rows, GAMES_PER_BLOCK):
            appids, labels, membership, features = batch.slice(
                start, GAMES_PER_BLOCK
            ).columns
            values = to_matrix(features).T
            bins = np.array(list(map(np.searchsorted, cut_points, values)), dtype)
            bins[np.isnan(values)] = np.iinfo(dtype).max
            arrays = appids.to_numpy(), labels.to_numpy(), to_matrix(membership).T, bins
            yield pa.record_batch({"arrays": [[array.tobytes() for array in arrays]]})


def _unpack(dtype: np.dtype, packed: Row) -> Block:
    appids, labels, membership, bins = map(
        np.frombuffer, packed.arrays, (np.int64, np.int8, bool, dtype)
    )
    return (
        appids,
        labels,
        membership.reshape(-1, len(appids)),
        bins.reshape(-1, len(appids)),
    )
