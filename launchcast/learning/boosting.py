"""Gradient-boosted trees for log loss, fitting many models and training sets in shared passes over the data.

Splits and leaf values follow the second-order, regularised objective of Chen and Guestrin (2016). Trees are grown
sequentially, with one pass per level. In a pass, each task sums its rows' gradients to the right of every split, and
Spark merges these partial sums; their size depends only on the settings and the number of features. Only right children
are aggregated, as left children follow by subtraction from the parent. With few models, a tree's first pass also
speculatively aggregates the second level under the likeliest root splits. If one of them is selected, as is nearly
always the case, that level needs no pass.

Unless the partial sums are small, they are shuffled by training set, and the task that merges them also selects the
splits. Only those splits and their Newton steps are collected to the driver.

The binned rows are checkpointed once. Only their margins change, so these are kept in a second, aligned RDD. Both hold
blocks of arrays: hundreds of short passes would otherwise each pay for query planning and row-to-array conversion.

MLlib's boosting is not used. It is first-order, and with one job per level of every tree of every model, a grid search
would take over a hundred thousand jobs instead of eight hundred.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, CPickleSerializer, StorageLevel

from launchcast.learning.batches import (
    MAX_NUMBERS_TO_DRIVER,
    MAX_SUMS_PER_MERGE,
    freeze_loaded_modules,
    broadcast_function,
    tasks_for_cluster,
    uniform_draws,
)
from launchcast.learning.shared_bins import Block, SplitHistograms, SplitMap, SharedGrid
from launchcast.learning.training_set import TrainingSet
from launchcast.learning.trees import NO_SPLIT, TreeClassifier, TreeEnsemble, sigmoid
from launchcast.operators.sampling import SEED
from launchcast.sources import storage

LEAF_L2_PENALTY = 1.0
MIN_CHILD_HESSIAN = 1.0

ROWS_WORTH_A_TASK = 4000

# Above this many rows per task, the overhead of a shuffle stage in each pass is small.
SHUFFLE_ROW_THRESHOLD = 50_000

# Small per-round results still accumulate over a fit. Above this total, shuffle the sums instead of collecting them.
MAX_SUMS_TO_DRIVER_PER_FIT = 4_000_000

# Each speculative root adds as many sums to a pass as another model would.
N_SPECULATIVE_ROOTS = 16
MAX_SPECULATIVE_MODELS = 12

# Checkpointing the margins costs a write; between checkpoints, every pass reapplies the newly finished trees.
CHECKPOINT_INTERVAL = 10

# Gradients are quantised to multiples of 1 / scale, so sums are exact regardless of row order or partitioning.
_GRADIENT_SCALE = 2**17

# A block's Hessian sum fits in this many bits. Its residual sum is packed into the higher bits of a double's 53-bit
# significand, so one addition accumulates both.
_HESSIAN_BITS = 26

# Per group of equal-depth models: their slice, and the node splits and leaf values of their trees, ordered by round.
_FinishedTrees = list[tuple[slice, np.ndarray, np.ndarray]]

# A block and each training set's margins (log odds), with shape (models, rows in that set).
_BlockState = tuple[Block, list[np.ndarray]]

# (training set index, (level, sums)), as yielded by :func:`_sum_gradients`.
_GradientSums = tuple[int, tuple[int, np.ndarray]]

# Per model: its depth, a mask of the splits allowed in this round, and its speculative roots.
_SplitCandidates = tuple[np.ndarray, np.ndarray, np.ndarray]

# Per model: each node's split, its children's Newton steps and, with speculative roots, the gain of each root split.
_Level = tuple[np.ndarray, np.ndarray, np.ndarray | None]


@dataclass(frozen=True)
class BoostedSettings:
    """Boosting settings. Each round fits a tree on ``row_share`` of the rows and ``feature_share`` of the features."""

    n_rounds: int = 150
    max_depth: int = 2
    learning_rate: float = 0.07
    row_share: float = 1.0
    feature_share: float = 0.8


def fit_boosted_models(
    trainings: Sequence[TrainingSet],
    candidates: Sequence[BoostedSettings],
    seed: int = SEED,
    feature_sets: Sequence[Sequence[str]] | None = None,
) -> list[list[TreeClassifier]]:
    """Fit one classifier per training set and candidate. The training sets must be subsets of the same table.

    If ``feature_sets`` is given, each candidate is restricted to the features in its entry. Candidates that differ only
    in their number of rounds share one model.
    """
    n_rounds = max(c.n_rounds for c in candidates)
    depth = max(c.max_depth for c in candidates)
    allowed = map(frozenset, feature_sets) if feature_sets else [None] * len(candidates)
    specs = [
        _Model(replace(c, n_rounds=n_rounds), features)
        for c, features in zip(candidates, allowed, strict=True)
    ]
    models = sorted(dict.fromkeys(specs), key=lambda model: -model.settings.max_depth)
    n_speculative = (
        N_SPECULATIVE_ROOTS
        if depth > 1 and len(models) * len(trainings) <= MAX_SPECULATIVE_MODELS
        else 0
    )
    boosters = [
        _Booster(training, models, seed, n_speculative) for training in trainings
    ]

    spark = trainings[0].table.sparkSession
    grid = SharedGrid(trainings)
    maps = list(map(grid.map_of, trainings))
    row_shares = np.array([[model.settings.row_share] for model in models])
    update_margins = broadcast_function(spark, partial(_update_margins, maps))
    sum_gradients = broadcast_function(
        spark, partial(_sum_gradients, maps, row_shares, seed)
    )
    n_rows = sum(training.size for training in trainings)
    n_splits = sum(len(split_map.bin) for split_map in maps)
    n_tasks = tasks_for_cluster(spark, n_rows, ROWS_WORTH_A_TASK)
    n_sums = (
        n_tasks
        * n_splits
        * sum(2 ** (model.settings.max_depth - 1) + n_speculative for model in models)
    )
    exceeds_driver_limit = (
        n_sums > MAX_NUMBERS_TO_DRIVER or n_sums * n_rounds > MAX_SUMS_TO_DRIVER_PER_FIT
    )
    use_shuffle = n_tasks > 1 and (
        exceeds_driver_limit or n_rows > n_tasks * SHUFFLE_ROW_THRESHOLD
    )
    merge = broadcast_function(spark, _merge_gradient_sums)
    choose_splits = broadcast_function(spark, _choose_splits)

    def run_pass(
        state: RDD, tree_round: int, level: int, offers: list, round_sums: list
    ) -> dict[int, list[_Level]]:
        """Append one level's gradient sums to ``round_sums`` and return the resolved levels per training set."""
        trees = [booster.trees_so_far(tree_round, level) for booster in boosters]
        sums = state.mapPartitions(partial(sum_gradients, tree_round, level, trees))
        if not use_shuffle:
            round_sums.extend(sums.collect())
            return dict(_choose_splits(offers, round_sums))
        while (n_partitions := sums.getNumPartitions()) > MAX_SUMS_PER_MERGE:
            keyed_sums = sums.mapPartitionsWithIndex(
                lambda index, parts: ((index, part) for part in parts)
            )
            sums = (
                keyed_sums.partitionBy(math.ceil(n_partitions / MAX_SUMS_PER_MERGE))
                .values()
                .mapPartitions(merge)
            )
        round_sums.append(sums.partitionBy(len(boosters)))
        # A union of co-partitioned RDDs preserves the partitioner, and earlier shuffle output is reused.
        return dict(
            spark.sparkContext.union(round_sums)
            .mapPartitions(partial(choose_splits, offers))
            .collect()
        )

    storage.shared_folder(spark)
    blocks = _cache_and_checkpoint(grid.blocks(n_tasks))
    margin_checkpoints = []
    state = blocks.map(
        partial(
            _with_base_margins,
            [booster.base_margin for booster in boosters],
            len(models),
        )
    )
    for tree_round in range(n_rounds):
        if tree_round and tree_round % CHECKPOINT_INTERVAL == 0:
            finished = [booster.take_unstored(tree_round) for booster in boosters]
            margin_checkpoints.append(
                _cache_and_checkpoint(state.map(partial(update_margins, finished)))
            )
            state = blocks.zip(margin_checkpoints[-1])
        split_candidates = [booster.offer(tree_round) for booster in boosters]
        round_sums, resolved_levels = [], {
            set_index: [] for set_index in range(len(boosters))
        }
        for level in range(depth):
            if min(map(len, resolved_levels.values())) <= level:
                resolved_levels = run_pass(
                    state, tree_round, level, split_candidates, round_sums
                )
            for set_index, booster in enumerate(boosters):
                booster.grow(tree_round, level, resolved_levels[set_index][level])
        if len(margin_checkpoints) > 1:
            storage.discard_checkpoint(spark, margin_checkpoints.pop(0))
    for checkpoint in (blocks, *margin_checkpoints):
        storage.discard_checkpoint(spark, checkpoint)
    return [
        booster.classifiers(candidates, [models.index(model) for model in specs])
        for booster in boosters
    ]


class _Model(NamedTuple):
    settings: BoostedSettings
    features: frozenset[str] | None


class _Booster:
    """Training state for one training set's models, deepest first. Splits are indices into the set's ``SplitMap``."""

    def __init__(
        self,
        training: TrainingSet,
        models: Sequence[_Model],
        seed: int,
        n_speculative: int,
    ) -> None:
        self.base_margin = math.log(training.class_counts[1] / training.class_counts[0])
        self._depth = np.array([model.settings.max_depth for model in models])
        self._learning_rate = np.array(
            [[model.settings.learning_rate] for model in models]
        )
        preprocessing = training.preprocessing
        splits = [
            (feature, n)
            for feature, points in enumerate(preprocessing.cut_points)
            for n in range(len(points))
        ]
        self._cut_feature, self._cut_bin = np.array([(0, NO_SPLIT), *splits]).T
        # These three arrays are indexed by round, then model.
        self._offered = np.stack(
            [_sample_features(model, preprocessing.features, seed) for model in models],
            axis=1,
        )
        self._cuts = np.zeros(
            (*self._offered.shape[:2], 2 ** self._depth[0]),
            np.min_scalar_type(len(splits)),
        )
        self._values = np.zeros(
            (*self._offered.shape[:2], 2 << self._depth[0]), np.float32
        )
        self._parent_sums = np.empty(0)
        self._stored_rounds = 0
        self._root_gains = np.zeros((len(models), len(self._cut_bin)))
        self._n_guesses = n_speculative

    def take_unstored(self, tree_round: int) -> _FinishedTrees:
        """Return the trees finished since the last call and mark them as checkpointed."""
        finished, self._stored_rounds = self._unstored(tree_round, 0), tree_round
        return finished

    def trees_so_far(
        self, tree_round: int, level: int
    ) -> tuple[_FinishedTrees, np.ndarray, np.ndarray]:
        """Return the uncheckpointed trees, splits above ``level`` and speculative roots of the models still growing."""
        is_active = self._depth > level
        speculative_roots = self._likely_roots(tree_round)[
            is_active, : 0 if level else None
        ]
        return (
            self._unstored(tree_round, level),
            self._cuts[tree_round, is_active, : 2**level],
            speculative_roots,
        )

    def offer(self, tree_round: int) -> _SplitCandidates:
        """Return a round's split candidates. Call before growing the roots, which changes the speculative roots."""
        return (
            self._depth,
            self._offered_cuts(tree_round),
            self._likely_roots(tree_round),
        )

    def grow(self, tree_round: int, level: int, chosen: _Level) -> None:
        """Record the split of each node in a level and the values of its two children."""
        splits, steps, root_gains = chosen
        if root_gains is not None:
            self._root_gains = root_gains
        models = slice(len(splits))
        nodes = slice(2**level, 2 << level)
        children = slice(2 << level, 4 << level)
        self._cuts[tree_round, models, nodes] = splits
        self._values[tree_round, models, children] = self._learning_rate[
            models
        ] * steps.reshape(len(splits), -1)

    def classifiers(
        self, candidates: Sequence[BoostedSettings], model_indices: Sequence[int]
    ) -> list[TreeClassifier]:
        """Build each candidate's classifier from the first ``n_rounds`` trees of the corresponding model."""
        trees = []
        for model, depth in enumerate(self._depth):
            cuts = self._cuts[:, model, : 2**depth]
            values = self._values[:, model, : 2 << depth]
            trees.append(
                TreeEnsemble(
                    np.int16(self._cut_feature[cuts]),
                    np.uint8(self._cut_bin[cuts]),
                    values.copy(),
                )
            )
        return [
            TreeClassifier(
                trees[model], candidate.n_rounds, candidate.max_depth, self.base_margin
            )
            for candidate, model in zip(candidates, model_indices, strict=True)
        ]

    def _offered_cuts(self, tree_round: int) -> np.ndarray:
        return self._offered[tree_round].take(self._cut_feature, axis=1) | (
            self._cut_bin == NO_SPLIT
        )

    def _likely_roots(self, tree_round: int) -> np.ndarray:
        """Return each model's allowed splits with the highest root gain in the previous round."""
        if not self._n_guesses:
            return self._cuts[tree_round, :, :0]
        return np.where(self._offered_cuts(tree_round), -self._root_gains, 1).argsort(
            axis=1
        )[:, : self._n_guesses]

    def _unstored(self, tree_round: int, level: int) -> _FinishedTrees:
        rounds = slice(self._stored_rounds, tree_round)
        finished = []
        for depth in (
            set(self._depth[self._depth > level])
            if tree_round > self._stored_rounds
            else ()
        ):
            models = slice(
                int((self._depth > depth).sum()), int((self._depth >= depth).sum())
            )
            cuts = self._cuts[rounds, models, : 2**depth]
            leaves = self._values[rounds, models, 2**depth : 2 << depth]
            finished.append(
                (models, cuts.reshape(-1, 2**depth), leaves.reshape(-1, 2**depth))
            )
        return finished


def _sample_features(model: _Model, features: Sequence[str], seed: int) -> np.ndarray:
    """Return a mask of the features sampled for each round, with shape (rounds, features)."""
    is_allowed = np.array(
        [model.features is None or name in model.features for name in features]
    )
    draws = np.where(
        is_allowed,
        np.random.default_rng(seed).random((model.settings.n_rounds, len(features))),
        np.inf,
    )
    return draws.argsort(axis=1).argsort(axis=1) < max(
        1, int(model.settings.feature_share * is_allowed.sum())
    )


def _merge_gradient_sums(parts: Iterable[_GradientSums]) -> list[_GradientSums]:
    totals = {}
    for set_index, (level, sums) in parts:
        totals[set_index, level] = np.add(
            totals.get((set_index, level), 0), sums, dtype=np.int64
        )
    return [(set_index, (level, total)) for (set_index, level), total in totals.items()]


def _choose_splits(
    offers: Sequence[_SplitCandidates], parts: Iterable[_GradientSums]
) -> list[tuple[int, list[_Level]]]:
    """Select splits for each training set in ``parts``, which must hold all of that set's sums for the round so far."""
    by_set = {}
    for set_index, (level, total) in _merge_gradient_sums(parts):
        by_set.setdefault(set_index, {})[level] = total
    return [
        (set_index, list(_resolve_levels(offers[set_index], sums)))
        for set_index, sums in by_set.items()
    ]


def _resolve_levels(
    split_candidates: _SplitCandidates, sums_by_level: Mapping[int, np.ndarray]
) -> Iterator[_Level]:
    """Yield the aggregated levels from the root down, including the second if every root split was predicted."""
    (depths, is_allowed, speculative_roots), known_sums, level = (
        split_candidates,
        dict(sums_by_level),
        0,
    )
    node_sums = known_sums[0][:, :, :1] / _GRADIENT_SCALE
    while level in known_sums:
        if level:
            right = known_sums[level] / _GRADIENT_SCALE
            siblings = np.stack([node_sums[:, : right.shape[1]] - right, right], axis=3)
            node_sums = siblings.reshape(*right.shape[:2], 2**level, -1)
        best, steps, gains = _find_best_splits(
            node_sums, is_allowed[: node_sums.shape[1]]
        )
        if not level:
            was_predicted = (speculative_roots == best)[depths > 1]
            if was_predicted.size and was_predicted.any(axis=1).all():
                known_sums[1] = known_sums[0][:, : len(was_predicted), 1:][
                    :, was_predicted, None
                ]
        yield best, steps, gains[:, 0] if speculative_roots.size and not level else None
        level += 1


def _find_best_splits(
    node_sums: np.ndarray, is_allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the highest-gain allowed split, its children's Newton steps and all split gains, per model and node."""
    right = node_sums.copy()
    right[..., 0] = 0
    left = node_sums[..., :1] - right

    left_step, right_step = (
        residual / (hessian + LEAF_L2_PENALTY) for residual, hessian in (left, right)
    )
    meets_min_hessian = np.minimum(left[1], right[1]) >= MIN_CHILD_HESSIAN
    meets_min_hessian[..., 0] = True
    gains = np.where(meets_min_hessian, left[0] * left_step + right[0] * right_step, -1)
    best = np.where(is_allowed[:, None], gains, -1).argmax(axis=2)
    steps = np.dstack(
        [
            np.take_along_axis(side, best[..., None], axis=2)
            for side in (left_step, right_step)
        ]
    )
    return best, steps, gains


def _cache_and_checkpoint(blocks: RDD) -> RDD:
    """Lazily cache and checkpoint the blocks, so that losing an executor does not force recomputing every round."""
    # Unless both RDDs use unbatched pickling, `zip` sends each through a separate Python worker in every pass.
    blocks = blocks._reserialize(CPickleSerializer())
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    return blocks


def _with_base_margins(
    base_margins: Sequence[float], n_models: int, block: Block
) -> _BlockState:
    sizes = block[2].sum(axis=1)
    return block, [
        np.full((n_models, size), margin)
        for size, margin in zip(sizes, base_margins, strict=True)
    ]


def _update_margins(
    maps: Sequence[SplitMap], finished: Sequence[_FinishedTrees], state: _BlockState
) -> list[np.ndarray]:
    (_, _, masks, bins), margins = state
    sides = (
        split_map.sides(bins.compress(mask, axis=1))
        for split_map, mask in zip(maps, masks, strict=True)
    )
    return list(map(_add_trees, margins, finished, sides))


def _sum_gradients(
    maps: Sequence[SplitMap],
    row_shares: np.ndarray,
    seed: int,
    tree_round: int,
    level: int,
    trees: Sequence[tuple[_FinishedTrees, np.ndarray, np.ndarray]],
    partition: Iterator[_BlockState],
) -> Iterator[_GradientSums]:
    """Sum the residuals and Hessians to the right of each split, per training set, model and root or right child.

    Split 0 holds the total for all rows in the node. A root is followed by its right child for each speculative split.
    """
    freeze_loaded_modules()
    histograms = list(map(SplitHistograms, maps))
    totals = {}
    is_sampled = (row_shares < 1).any()
    for (appids, labels, masks, shared_bins), stored in partition:
        draws = (
            uniform_draws(appids, np.array([tree_round]), seed)[0]
            if is_sampled
            else np.zeros(len(appids))
        )
        for set_index, (mask, margins, (finished, cuts, roots)) in enumerate(
            zip(masks, stored, trees, strict=True)
        ):
            bins = shared_bins if mask.all() else shared_bins.compress(mask, axis=1)
            sides, (n_models, n_nodes) = maps[set_index].sides(bins), cuts.shape
            probability = sigmoid(_add_trees(margins[:n_models], finished, sides))
            residual = np.rint((labels[mask] - probability) * _GRADIENT_SCALE)
            hessian = np.rint(probability * (1 - probability) * _GRADIENT_SCALE)
            gradients = (residual * 2**_HESSIAN_BITS + hessian) * (
                draws[mask] < row_shares[:n_models]
            )

            nodes_to_sum = np.arange(min(1, n_nodes - 1), n_nodes, 2)
            in_node = np.hstack(
                [
                    _leaf_indices(cuts, sides)[:, None] == nodes_to_sum[:, None],
                    sides[roots],
                ]
            )
            packed = (
                histograms[set_index]
                .count(gradients, in_node, bins, sides)
                .astype(np.int64)
            )
            sums = np.stack([packed >> _HESSIAN_BITS, packed & (2**_HESSIAN_BITS - 1)])
            totals[set_index] = totals.get(set_index, 0) + sums
    for set_index, histogram_sums in totals.items():
        total = histograms[set_index].to_the_right(histogram_sums)
        # Downcast to int32 when the sums fit, which halves the output of a small task.
        yield set_index, (
            level,
            total.astype(np.int32) if np.abs(total).max() < 2**31 else total,
        )


def _add_trees(
    margins: np.ndarray, finished: _FinishedTrees, sides: np.ndarray
) -> np.ndarray:
    margins = margins.copy()
    for models, cuts, leaves in finished:
        predictions = leaves.take(
            _leaf_indices(cuts, sides)
            + np.arange(0, leaves.size, leaves.shape[1])[:, None]
        )
        for start in range(0, len(predictions), n_models := models.stop - models.start):
            margins[models] += predictions[start : start + n_models]
    return margins


def _leaf_indices(cuts: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Return each row's leaf index in each tree. For shallow trees, evaluating every node is faster than traversal."""
    indices = np.zeros((len(cuts), sides.shape[1]), np.min_scalar_type(cuts.shape[1]))
    for level in range(cuts.shape[1].bit_length() - 1):
        goes_right = np.zeros(indices.shape, bool)
        for node in range(2**level):
            goes_right |= (indices == node) & sides[cuts[:, 2**level + node]]
        indices += indices + goes_right
    return indices
