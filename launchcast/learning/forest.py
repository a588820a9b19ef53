"""Random forests for a whole hyperparameter grid, trained together with one Spark job per tree level.

In each job, tasks build histograms of their rows by open node, feature bin and label. Spark shuffles the histograms by
tree batch, and the reduce tasks sum them and choose the splits. Training rows never leave their partition. Only the
trees are broadcast or collected, and their size is bounded by the hyperparameters.

Split thresholds lie on bin edges by default. In exact mode, a few extra jobs per level refine each chosen split to the
gap between two adjacent feature values in its node (see :mod:`launchcast.learning.brackets`).

Candidates that differ only in depth or number of trees share the same trees. Counts are integers and all sampling is
determined by the seed, so the forests do not depend on how the rows are partitioned.

Forests that differ only in leaf size or class weights sample the same rows and features, and so share most of their
nodes. Their batches form a family, in which nodes shared with the previous batch are not recounted or reshuffled.

MLlib's classifier is not used because it fits one candidate at a time and merges sibling leaves that predict the same
label, which coarsens the probabilities used to rank games.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from launchcast.functions.columns import alias_columns
from launchcast.learning.batches import tasks_for_cluster, uniform_draws
from launchcast.learning.brackets import (
    N_CELLS,
    initial_brackets,
    refine_brackets,
    assign_cells,
    is_unresolved,
    midpoints,
)
from launchcast.learning.training_set import TrainingSet
from launchcast.learning.trees import (
    NO_SPLIT,
    PATHS_PER_STEP,
    TreeClassifier,
    TreeEnsemble,
    binned_blocks,
    unpack_block,
)
from launchcast.operators.sampling import SEED
from launchcast.sources.storage import materialize

TREES_PER_BATCH = 25
ROWS_WORTH_A_TASK = 10_000

_OPEN_FRACTION_FILTER_THRESHOLD = 0.8

_FEATURES_PER_NODE = {"log2": math.log2, "sqrt": math.sqrt}

# CDF of the Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])

# The high 32 bits count distinct rows and the low 32 bits count bootstrap copies, so one addition updates both.
_PACKED_COUNT_UNIT = np.int64(2**32)

# The split chosen for an open node. The share fields hold class-weighted success rates.
_SPLIT_DTYPE = np.dtype(
    [
        ("feature", "i2"),
        ("cut", "u1"),
        ("share", "f4"),
        ("child_shares", "f4", 2),
        ("child_is_open", "?", 2),
    ]
)

_COUNT_COLUMNS = ("failures", "successes", "games")
_CELL_SCHEMA = "batch bigint, cell bigint, failures int, successes int, games int, least double, greatest double"


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for bagged Gini trees. Each leaf holds at least ``min_leaf`` distinct sampled rows."""

    class_weight: str = "balanced"
    max_depth: int = 8
    max_features: str = "log2"
    min_leaf: int = 1
    n_trees: int = 500


class _TreeBatch(NamedTuple):
    """Consecutive trees of one forest, a mask of their open (splittable) frontier nodes, and the split parameters."""

    first_tree: int
    trees: TreeEnsemble
    is_open: np.ndarray
    n_bins: np.ndarray
    features_per_node: int
    min_leaf: int
    class_weights: tuple[float, float]
    seed: int

    @property
    def family(self) -> tuple[int, int]:
        """Grouping key for batches with the same bootstrap samples and sampled features."""
        return self.first_tree, self.features_per_node


class _BootstrapSample(NamedTuple):
    """A chunk of a batch's bootstrap samples: tree index, row index, and ``_PACKED_COUNT_UNIT`` plus the copy count."""

    tree: np.ndarray
    game: np.ndarray
    tally: np.ndarray


class _PartitionData(NamedTuple):
    """A partition's labels, histogram cells, and bins or raw values for tree traversal, with one row per game."""

    labels: np.ndarray
    cells: np.ndarray
    routed: np.ndarray


def fit_forests(
    training: TrainingSet,
    candidates: Sequence[ForestSettings],
    seed: int = SEED,
    exact: bool = False,
) -> list[TreeClassifier]:
    """Fit one classifier per candidate. Split features are chosen on binned data, even with ``exact`` thresholds."""
    depth = max(c.max_depth for c in candidates)
    n_trees = max(c.n_trees for c in candidates)
    fit_settings = {
        candidate: replace(candidate, max_depth=depth, n_trees=n_trees)
        for candidate in candidates
    }
    forests = {
        settings: TreeEnsemble.unsplit(n_trees, depth, exact)
        for settings in dict.fromkeys(fit_settings.values())
    }
    root_batches = [
        batch
        for entry in forests.items()
        for batch in _init_tree_batches(*entry, training, seed)
    ]
    all_batches = dict(enumerate(sorted(root_batches, key=lambda batch: batch.family)))
    n_families = len({batch.family for batch in root_batches})

    n_cores = training.table.sparkSession.sparkContext.defaultParallelism
    blocks_df, n_lanes = _replicate_into_lanes(
        training, min(n_cores, math.ceil(n_trees / TREES_PER_BATCH)), exact
    )
    for level in range(depth):
        batches = {
            key: _trim_batch_for_tasks(batch, level)
            for key, batch in all_batches.items()
            if batch.is_open.any()
        }
        compute_histograms = partial(
            _compute_partition_histograms, batches=batches, n_lanes=n_lanes
        )
        splits_df = (
            blocks_df.mapInArrow(
                compute_histograms,
                "family int, batch bigint, dtype string, counts binary",
            )
            .repartitionById(min(n_cores, n_families), "family")
            .sortWithinPartitions("batch")
            .mapInArrow(
                partial(_choose_splits, batches=batches), "batch bigint, cuts binary"
            )
        )
        cuts = {
            key: np.frombuffer(packed, _SPLIT_DTYPE).copy()
            for key, packed in splits_df.collect()
        }
        thresholds = (
            _refine_thresholds(
                cuts, batches, blocks_df, n_lanes, training.preprocessing.cut_points
            )
            if exact
            else {}
        )
        for key, splits in cuts.items():
            all_batches[key] = _extend(
                all_batches[key], splits, thresholds.get(key, splits["cut"])
            )
    return [
        TreeClassifier(forests[fit_settings[c]], c.n_trees, c.max_depth)
        for c in candidates
    ]


def _init_tree_batches(
    settings: ForestSettings, forest: TreeEnsemble, training: TrainingSet, seed: int
) -> Iterator[_TreeBatch]:
    """Yield batches with open root nodes. Their trees are views of ``forest``."""
    n_bins = np.array([len(edges) + 1 for edges in training.preprocessing.cut_points])
    features_per_node = max(
        1, int(_FEATURES_PER_NODE[settings.max_features](len(n_bins)))
    )
    split_params = (
        n_bins,
        features_per_node,
        settings.min_leaf,
        training.class_weights(settings.class_weight),
        seed,
    )
    for start in range(0, settings.n_trees, TREES_PER_BATCH):
        trees = forest.select(slice(start, start + TREES_PER_BATCH), forest.depth)
        yield _TreeBatch(
            start, trees, np.ones((len(trees.cut), 1), bool), *split_params
        )


def _replicate_into_lanes(
    training: TrainingSet, min_tasks: int, exact: bool
) -> tuple[DataFrame, int]:
    """Materialize binned rows. To reach ``min_tasks``, replicate shards into lanes that each handle some batches."""
    n_shards = tasks_for_cluster(
        training.table.sparkSession, training.size, ROWS_WORTH_A_TASK
    )
    n_lanes = math.ceil(min_tasks / n_shards)
    blocks_df = binned_blocks(
        training.rows.repartition(n_shards, "appid"),
        training.preprocessing,
        with_values=exact,
    )
    replicated_df = blocks_df.withColumn(
        "lane", explode(sequence(lit(0), lit(n_lanes - 1)))
    )
    assigned_df = replicated_df.withColumn(
        "task", spark_partition_id() * n_lanes + col("lane")
    )
    return materialize(assigned_df.repartitionById(n_shards * n_lanes, "task")), n_lanes


def _trim_batch_for_tasks(batch: _TreeBatch, level: int) -> _TreeBatch:
    """Return the batch with only the data that tasks need to route rows down to ``level``."""
    return batch._replace(
        trees=replace(batch.trees.select(slice(None), level), value=np.empty(0))
    )


def _sample_features(batch: _TreeBatch) -> np.ndarray:
    """Sample distinct features per open node (row) with Floyd's algorithm. Every task gets the same result."""
    rng = np.random.default_rng([batch.seed, batch.first_tree, batch.trees.depth])
    n_features = len(batch.n_bins)
    draws = rng.random((*batch.is_open.shape, batch.features_per_node))[batch.is_open].T
    features = np.empty(draws.shape, np.intp)
    for slot, max_idx in enumerate(
        range(n_features - batch.features_per_node, n_features)
    ):
        feature_idx = (draws[slot] * (max_idx + 1)).astype(np.intp)
        features[slot] = np.where(
            (features[:slot] == feature_idx).any(axis=0), max_idx, feature_idx
        )
    return np.ascontiguousarray(features.T)


def bootstrap_counts(draws: np.ndarray) -> np.ndarray:
    """Convert uniform draws to Poisson(1) counts of how often each row appears in a bootstrap sample."""
    return sum((draws >= threshold).view(np.uint8) for threshold in _POISSON_CDF)


def _compute_partition_histograms(
    partition: Iterator[pa.RecordBatch], batches: Mapping[int, _TreeBatch], n_lanes: int
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's histograms for each batch in its lane, omitting those reused from the previous batch."""
    family_ids = {
        family: i
        for i, family in enumerate(sorted({b.family for b in batches.values()}))
    }
    prev_batch, node_indices = None, []
    for key, samples, data in _iter_lane_batches(partition, batches, n_lanes):
        same_path, is_reusable = _shared_nodes(batch := batches[key], prev_batch)
        if same_path.any():
            for (tree_idx, row_idx, _), node_idx in zip(
                samples, node_indices, strict=True
            ):
                stale_idx = np.flatnonzero(~same_path.take(node_idx))
                node_idx[stale_idx] = _route_to_frontier(
                    batch, tree_idx.take(stale_idx), row_idx.take(stale_idx), data
                )
        else:
            node_indices = [
                _route_to_frontier(batch, tree_idx, row_idx, data)
                for tree_idx, row_idx, _ in samples
            ]
        counts = _build_histograms(
            batch._replace(is_open=batch.is_open & ~is_reusable),
            samples,
            node_indices,
            data,
        )
        packed = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        prev_batch = batch
        shuffle_keys = {"family": np.int32([family_ids[batch.family]]), "batch": [key]}
        yield pa.record_batch(
            shuffle_keys | {"dtype": [packed.dtype.str], "counts": [packed.tobytes()]}
        )


def _shared_nodes(
    batch: _TreeBatch, prev_batch: _TreeBatch | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the frontier nodes with the same ancestor splits in ``prev_batch``, and of those open in both."""
    if prev_batch is None or prev_batch.family != batch.family:
        return (np.zeros(batch.is_open.shape, bool),) * 2
    same_split = (batch.trees.feature == prev_batch.trees.feature) & (
        batch.trees.cut == prev_batch.trees.cut
    )
    same_path = np.ones((len(same_split), 1), bool)
    for level in range(batch.trees.depth):
        same_path = np.repeat(
            same_path & same_split[:, 2**level : 2 << level], 2, axis=1
        )
    return same_path, same_path & batch.is_open & prev_batch.is_open


def _iter_lane_batches(
    partition: Iterator[pa.RecordBatch], batches: Mapping[int, _TreeBatch], n_lanes: int
) -> Iterator[tuple[int, list[_BootstrapSample], _PartitionData]]:
    """Yield the key, bootstrap samples and partition data for each batch in this partition's lane."""
    lane, chunks = None, []
    for block in (
        block for record_batch in partition for block in record_batch.to_pylist()
    ):
        lane = block["lane"]
        chunks.append(
            unpack_block(
                block["appids"], block["labels"], block["bins"], block["values"]
            )
        )
    if not chunks:
        return
    appids, labels, bins, values = (
        np.concatenate(column) for column in zip(*chunks, strict=True)
    )
    data = _PartitionData(
        labels, 2 * bins + labels[:, None], values if values.size else bins
    )
    chunks.clear()

    # Trees with the same index have the same bootstrap sample in every forest, so draw it once and reuse it.
    for first_tree in sorted({batch.first_tree for batch in batches.values()})[
        lane::n_lanes
    ]:
        matching_batches = {
            key: batch
            for key, batch in batches.items()
            if batch.first_tree == first_tree
        }
        samples = list(
            _draw_bootstrap_samples(next(iter(matching_batches.values())), appids)
        )
        yield from ((key, samples, data) for key in matching_batches)


def _draw_bootstrap_samples(
    batch: _TreeBatch, appids: np.ndarray
) -> Iterator[_BootstrapSample]:
    tree_ids = batch.first_tree + np.arange(len(batch.is_open))
    chunk_size = PATHS_PER_STEP // len(tree_ids)
    for start in range(0, len(appids), chunk_size):
        counts = bootstrap_counts(
            uniform_draws(appids[start : start + chunk_size], tree_ids, batch.seed)
        )
        in_bag = np.flatnonzero(counts > 0)
        tree_idx = in_bag // counts.shape[1]
        yield _BootstrapSample(
            tree_idx,
            in_bag - tree_idx * counts.shape[1] + start,
            counts.take(in_bag) + _PACKED_COUNT_UNIT,
        )


def _build_histograms(
    batch: _TreeBatch,
    samples: Sequence[_BootstrapSample],
    node_indices: Sequence[np.ndarray],
    data: _PartitionData,
) -> np.ndarray:
    """Count sampled failures, sampled successes and distinct rows (axis 0) per open node, feature and bin (axis 1)."""
    features = _sample_features(batch)
    sizes = 2 * batch.n_bins[features]
    # When few nodes are closed, counting their rows in scratch cells is cheaper than filtering them out.
    should_filter = batch.is_open.mean() < _OPEN_FRACTION_FILTER_THRESHOLD
    node_features = np.zeros((features.shape[1], batch.is_open.size), np.intp)
    cell_offsets = np.full(node_features.shape, sizes.sum())
    node_features[:, batch.is_open.ravel()] = features.T
    cell_offsets[:, batch.is_open.ravel()] = (
        np.cumsum(sizes).reshape(features.shape) - sizes
    ).T

    counts = np.zeros(sizes.sum() + 2 * batch.n_bins[0], "<i8")
    for (_, row_idx, packed), node_idx in zip(samples, node_indices, strict=True):
        if should_filter:
            active_idx = np.flatnonzero(batch.is_open.take(node_idx))
            node_idx = node_idx.take(active_idx)
            row_idx = row_idx.take(active_idx)
            packed = packed.take(active_idx)
        row_offset = row_idx * data.cells.shape[1]
        for feature, cell_offset in zip(node_features, cell_offsets, strict=True):
            np.add.at(
                counts,
                cell_offset.take(node_idx)
                + data.cells.take(row_offset + feature.take(node_idx)),
                packed,
            )
    return _unpack_counts(counts[: sizes.sum()])


def _route_to_frontier(
    batch: _TreeBatch, tree_idx: np.ndarray, row_idx: np.ndarray, data: _PartitionData
) -> np.ndarray:
    """Return the frontier node that each row reaches in its tree, as a flat index into ``is_open``."""
    level = batch.trees.depth
    return batch.trees.descend(tree_idx, data.routed, row_idx, level) + (
        (tree_idx - 1) << level
    )


def _unpack_counts(packed_counts: np.ndarray) -> np.ndarray:
    failures, distinct_failures, successes, distinct_successes = (
        packed_counts.view("<i4").reshape(-1, 4).T
    )
    return np.stack([failures, successes, distinct_failures + distinct_successes])


def _choose_splits(
    partition: Iterator[pa.RecordBatch], batches: Mapping[int, _TreeBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each batch's partial histograms as they stream in, and choose the split for each open node."""
    rows = (row for record_batch in partition for row in record_batch.to_pylist())
    prev_batch = None
    counts = np.empty((3, 0), np.int64)
    cell_to_node = np.empty(0, np.intp)
    for key, parts in groupby(rows, key=lambda row: row["batch"]):
        new_counts = sum(
            np.frombuffer(part["counts"], part["dtype"]).astype(np.int64)
            for part in parts
        )
        _, is_reusable = _shared_nodes(batch := batches[key], prev_batch)
        reused_counts = counts.compress(is_reusable.take(cell_to_node), axis=1)
        features = _sample_features(batch)
        cell_to_node = np.repeat(
            np.flatnonzero(batch.is_open), batch.n_bins[features].sum(axis=1)
        )
        prev_batch = batch
        counts = np.empty((3, len(cell_to_node)), np.int64)
        is_reused = is_reusable.take(cell_to_node)
        for row, old, new in zip(
            counts, reused_counts, new_counts.reshape(3, -1), strict=True
        ):
            row[is_reused], row[~is_reused] = old, new
        splits = _find_best_splits(
            batch, counts, features, batch.n_bins[features].ravel()
        )
        yield pa.record_batch({"batch": [key], "cuts": [splits.tobytes()]})


def _refine_thresholds(
    cuts: Mapping[int, np.ndarray],
    batches: Mapping[int, _TreeBatch],
    blocks_df: DataFrame,
    n_lanes: int,
    cut_points: Sequence[Sequence[float]],
) -> dict[int, np.ndarray]:
    """Return the exact thresholds for a level, updating the child statistics in ``cuts`` in place."""
    brackets = {
        key: initial_brackets(splits["feature"], splits["cut"], cut_points)
        for key, splits in cuts.items()
    }
    while unresolved := {
        key: mask
        for key, bounds in brackets.items()
        if (mask := is_unresolved(bounds)).any()
    }:
        active_batches = {
            key: _filter_open_nodes(batches[key], mask)
            for key, mask in unresolved.items()
        }
        search_ranges = {
            key: (cuts[key]["feature"][mask], brackets[key][mask])
            for key, mask in unresolved.items()
        }
        for key, split_bytes, bracket_bytes in _narrow_brackets(
            blocks_df, n_lanes, active_batches, search_ranges
        ).collect():
            cuts[key][unresolved[key]] = np.frombuffer(split_bytes, _SPLIT_DTYPE)
            brackets[key][unresolved[key]] = np.frombuffer(bracket_bytes).reshape(
                -1, 2, 2
            )
    return {key: midpoints(bounds) for key, bounds in brackets.items()}


def _filter_open_nodes(batch: _TreeBatch, keep_mask: np.ndarray) -> _TreeBatch:
    is_open = batch.is_open.copy()
    is_open[batch.is_open] = keep_mask
    return batch._replace(is_open=is_open)


def _narrow_brackets(
    blocks_df: DataFrame,
    n_lanes: int,
    batches: Mapping[int, _TreeBatch],
    search_ranges: Mapping[int, tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return each batch's best splits and narrowed brackets, given its open nodes' features and current brackets."""

    def compute_cell_stats(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, samples, data in _iter_lane_batches(partition, batches, n_lanes):
            columns = _occupied_cells(batches[key], samples, data, *search_ranges[key])
            yield pa.record_batch(
                {"batch": np.full(len(columns["cell"]), key), **columns}
            )

    def refine_splits(stats: pa.Table) -> pa.Table:
        key, stats = stats["batch"][0].as_py(), stats.sort_by("cell")
        (features, _), cells = search_ranges[key], stats["cell"].to_numpy()
        counts = np.zeros((len(_COUNT_COLUMNS), len(features) * N_CELLS), np.int64)
        counts[:, cells] = [stats[name].to_numpy() for name in _COUNT_COLUMNS]
        splits = _find_best_splits(
            batches[key], counts, features[:, None], np.full(len(features), N_CELLS)
        )
        brackets = refine_brackets(
            splits["cut"], cells, np.column_stack([stats["least"], stats["greatest"]])
        )
        return pa.table(
            {
                "batch": [key],
                "cuts": [splits.tobytes()],
                "brackets": [brackets.tobytes()],
            }
        )

    aggs = {name: F.sum(name) for name in _COUNT_COLUMNS} | {
        "least": F.min("least"),
        "greatest": F.max("greatest"),
    }
    stats_df = (
        blocks_df.mapInArrow(compute_cell_stats, _CELL_SCHEMA)
        .repartition("batch")
        .groupBy("batch", "cell")
        .agg(*alias_columns(aggs))
    )
    return stats_df.groupBy("batch").applyInArrow(
        refine_splits, "batch bigint, cuts binary, brackets binary"
    )


def _occupied_cells(
    batch: _TreeBatch,
    samples: Sequence[_BootstrapSample],
    data: _PartitionData,
    features: np.ndarray,
    brackets: np.ndarray,
) -> dict[str, np.ndarray]:
    """Return the non-empty cells of the open nodes' brackets, with their counts and min/max feature values."""
    n_cells = len(features) * N_CELLS
    counts = np.zeros(2 * n_cells, "<i8")
    mins = np.full(n_cells, np.inf)
    maxs = np.full(n_cells, -np.inf)
    is_open = batch.is_open.ravel()
    open_node_idx = np.cumsum(batch.is_open) - 1
    for tree_idx, row_idx, packed in samples:
        is_active = is_open[
            frontier_idx := _route_to_frontier(batch, tree_idx, row_idx, data)
        ]
        node_idx = open_node_idx[frontier_idx[is_active]]
        row_idx = row_idx[is_active]
        packed = packed[is_active]
        cell = assign_cells(
            value := data.routed[row_idx, features[node_idx]], node_idx, brackets
        )
        np.add.at(counts, 2 * cell + data.labels[row_idx], packed)
        np.minimum.at(mins, cell, value)
        np.maximum.at(maxs, cell, value)
    columns = dict(zip(_COUNT_COLUMNS, _unpack_counts(counts), strict=True)) | {
        "least": mins,
        "greatest": maxs,
    }
    occupied = np.flatnonzero(columns["games"])
    return {"cell": occupied} | {
        name: column[occupied] for name, column in columns.items()
    }


def _find_best_splits(
    batch: _TreeBatch, counts: np.ndarray, features: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Find each open node's split with the lowest weighted Gini impurity, given one histogram per sampled feature."""
    starts = np.cumsum(widths) - widths
    prefix_sums = np.pad(np.cumsum(counts, axis=1), ((0, 0), (1, 0)))
    start_sums = prefix_sums.take(starts, axis=1)
    end_sums = prefix_sums.take(starts + widths, axis=1)

    # Every non-empty bin is a candidate split. ``child_counts`` is indexed by count type, child and split.
    cell = np.flatnonzero(counts[2])
    hist_idx = np.repeat(np.arange(len(widths)), widths)[cell]
    split_sums = prefix_sums.take(cell + 1, axis=1)
    child_counts = np.stack(
        [
            split_sums - start_sums.take(hist_idx, axis=1),
            end_sums.take(hist_idx, axis=1) - split_sums,
        ],
        axis=1,
    )
    valid_idx = np.flatnonzero(child_counts[2].min(axis=0) >= batch.min_leaf)
    cell = cell[valid_idx]
    hist_idx = hist_idx[valid_idx]
    child_counts = child_counts.take(valid_idx, axis=2)

    # Up to a constant factor, a child's weighted impurity is its failure count times its success rate.
    success_rates = _weighted_success_rate(child_counts, batch)
    node_idx = hist_idx // features.shape[1]
    best = _argmin_per_group(
        (child_counts[0] * success_rates).sum(axis=0), node_idx, len(features)
    )
    node_idx = node_idx[best]
    hist_idx = hist_idx[best]
    child_counts = child_counts[:, :, best]

    splits = np.zeros(len(features), _SPLIT_DTYPE)
    splits["cut"], splits["share"] = NO_SPLIT, _weighted_success_rate(
        (end_sums - start_sums)[:, :: features.shape[1]], batch
    )
    splits["child_shares"] = splits["share"][:, None]
    splits["feature"][node_idx], splits["cut"][node_idx] = (
        features.ravel()[hist_idx],
        cell[best] - starts[hist_idx],
    )
    splits["child_shares"][node_idx] = success_rates[:, best].T
    splits["child_is_open"][node_idx] = (
        child_counts.all(axis=0) & (child_counts[2] >= 2 * batch.min_leaf)
    ).T
    return splits


def _weighted_success_rate(counts: np.ndarray, batch: _TreeBatch) -> np.ndarray:
    """Return the class-weighted success rate from per-label counts, or 0.5 for the root of an empty sample."""
    failures = counts[0] * batch.class_weights[0]
    successes = counts[1] * batch.class_weights[1]
    total = failures + successes
    return np.divide(successes, total, out=np.full(total.shape, 0.5), where=total > 0)


def _argmin_per_group(
    values: np.ndarray, group: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the index of the minimum value in each non-empty group. Group IDs must be non-decreasing."""
    mins = np.full(n_groups, np.inf)
    np.minimum.at(mins, group, values)
    min_idx = np.flatnonzero(values == mins[group])
    return min_idx[np.diff(group[min_idx], prepend=-1) > 0]


def _extend(batch: _TreeBatch, cuts: np.ndarray, thresholds: np.ndarray) -> _TreeBatch:
    """Write a level's splits into the trees and propagate each child's success rate to all its descendants."""
    trees, width = batch.trees, batch.is_open.shape[1]
    for nodes, updates in (
        (trees.feature, cuts["feature"]),
        (trees.cut, thresholds),
        (trees.value, cuts["share"]),
    ):
        nodes[:, width : 2 * width][batch.is_open] = updates
    children = np.repeat(trees.value[:, width : 2 * width, None], 2, axis=2)
    is_open = np.zeros(children.shape, bool)
    children[batch.is_open], is_open[batch.is_open] = (
        cuts["child_shares"],
        cuts["child_is_open"],
    )
    for level in range(width.bit_length(), trees.depth + 1):
        trees.value[:, 2**level : 2 << level] = np.repeat(
            children, 2**level // (2 * width)
        ).reshape(len(children), -1)
    return batch._replace(is_open=is_open.reshape(len(is_open), -1))
