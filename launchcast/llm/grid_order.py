"""Cosine similarity join using epsilon grid order (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity of at least ``t`` are within ``epsilon = sqrt(2 - 2t)`` of each other, and
projection never increases that distance. Vectors are sorted by their cell in an epsilon-wide grid on the leading
principal axes, so each interval of the sorted sequence has a small bounding box. Intervals are joined recursively,
pruning pairs whose boxes are more than epsilon apart. Spark runs the recursion down to the block level, and tasks
continue it within each block pair.

There are no false negatives. Pruning efficiency depends on how much variance the leading axes capture.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    transform,
    zip_with,
)

from launchcast.learning.batches import to_list_array, sum_over_rows
from launchcast.llm.batches import chunk_slices, flatten_bytes
from launchcast.llm.components import merge_leaders
from launchcast.llm.corpus import checkpoint, store
from launchcast.operators.ordering import add_running_totals

N_AXES = 8
FAN_OUT = 64
BLOCK_BYTES = 1 << 20
LEAF_VECTORS = 256

# Fit axes on at most this many leading dimensions to bound the covariance matrix size. The axes do not affect results.
MAX_FITTED_WIDTH = 1024

# Well above any rounding error, so pairs near the threshold are decided only by the final cosine check.
_TOLERANCE = 1e-7

_BLOCK_SCHEMA = "group string, low array<double>, high array<double>, points binary, counts binary, vectors binary"
_LINK_SCHEMA = "point bigint, leader bigint, n_links bigint"


def cosine_similarity_join(
    points: DataFrame, dtype: np.dtype, min_cosine: float
) -> DataFrame:
    """Self-join materialized ``points``, each with a unique ``point`` id, binary ``vector``, ``group`` and ``count``.

    Vectors in a group must be finite, non-zero and of equal dimension. Matching pairs are never materialized. Instead,
    ``n_links`` summed over a point's rows equals the total ``count`` of its neighbours, and the ``point`` to ``leader``
    edges form the same connected components as the pairs.
    """
    max_bytes = points.agg(F.max(octet_length("vector"))).first()[0]
    if max_bytes is None:
        return points.select(
            "point", col("point").alias("leader"), col("count").alias("n_links")
        )
    grid = _Grid.fit(
        points, dtype, min(max_bytes // dtype.itemsize, MAX_FITTED_WIDTH), min_cosine
    )

    @arrow_udf("array<int>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            np.vstack([grid.cells(vectors[rows]) for rows in chunk_slices(vectors)])
        )

    keys = ["group", "cells", "point"]
    sorted_df = (
        points.withColumn("cells", assign_cells("vector"))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    blocks = sorted_df.select("group", "point", "count", "vector").mapInArrow(
        grid.cut_into_blocks, _BLOCK_SCHEMA
    )
    blocks = store(
        blocks.withColumn("block", monotonically_increasing_id()), "vector_blocks"
    )

    pairs = find_candidate_block_pairs(
        blocks.select("group", "block", "low", "high"), grid.epsilon
    )
    for side in ("first", "second"):
        content = struct("points", "counts", "vectors").alias(f"{side}_content")
        pairs = blocks.select(col("block").alias(side), content).join(
            pairs.hint("merge"), side
        )
    return pairs.mapInArrow(grid.join_blocks, _LINK_SCHEMA)


def find_candidate_block_pairs(boxes: DataFrame, epsilon: float) -> DataFrame:
    """Return each group's block pairs ``first <= second`` whose boxes (``low`` to ``high``) are within ``epsilon``.

    Blocks form a tree with up to ``FAN_OUT`` children per node, each node identified by its first block. The join
    starts at each group's root and expands only node pairs whose bounding boxes are within ``epsilon``.
    """

    def expand_pairs(parents: DataFrame, left: str, right: str) -> DataFrame:
        df = parents.select(explode(left).alias("a"), right)
        df = df.select(
            "a",
            explode(
                F.filter(right, lambda b: _boxes_within_epsilon(col("a"), b, epsilon))
            ).alias("b"),
        )
        return df.select(col("a.block").alias("first"), col("b.block").alias("second"))

    children = collect_list(struct("block", "low", "high")).alias("parts")
    levels = []
    n_intervals = boxes.groupBy("group").count().agg(F.max("count")).first()[0]
    if n_intervals > FAN_OUT:
        boxes = add_running_totals(boxes, ["group"], ["block"], {"place": lit(1)})
    while n_intervals > FAN_OUT:
        n_intervals = math.ceil(n_intervals / FAN_OUT)
        merged = boxes.groupBy(
            "group", ceil(col("place") / FAN_OUT).alias("place")
        ).agg(children)
        box = {
            "low": _bounding_corner(col("parts.low"), least),
            "high": _bounding_corner(col("parts.high"), greatest),
        }
        levels.append(
            boxes := checkpoint(
                merged.withColumns({"block": array_min("parts.block"), **box})
            )
        )

    pairs = expand_pairs(boxes.groupBy("group").agg(children), "parts", "parts")
    for level in reversed(levels):
        for side in ("first", "second"):
            pairs = pairs.join(
                level.select(
                    col("block").alias(side), col("parts").alias(f"{side}_parts")
                ),
                side,
            )
        pairs = expand_pairs(pairs, "first_parts", "second_parts")
    return pairs


def _bounding_corner(corners: Column, reducer: Callable[..., Column]) -> Column:
    return aggregate(
        corners,
        corners[0],
        lambda acc, corner: zip_with(acc, corner, lambda x, y: reducer(x, y)),
    )


def _boxes_within_epsilon(a: Column, b: Column, epsilon: float) -> Column:
    gaps = transform(
        a["low"],
        lambda low, axis: greatest(
            low - b["high"][axis], b["low"][axis] - a["high"][axis]
        ),
    )
    squared_distance = aggregate(
        gaps, lit(0.0), lambda acc, gap: acc + greatest(gap, lit(0.0)) ** 2
    )
    return (a["block"] <= b["block"]) & (squared_distance <= epsilon**2)


class _SortedVectors(NamedTuple):
    """Vectors in grid order, rescaled by powers of two, with their norms, unit vectors and principal coordinates."""

    vectors: np.ndarray
    norms: np.ndarray
    units: np.ndarray
    coordinates: np.ndarray


@dataclass(frozen=True)
class _Grid:
    """A grid on the orthonormal principal ``axes`` (columns) of the unit vectors, with its origin at ``centre``."""

    dtype: np.dtype
    centre: np.ndarray
    axes: np.ndarray
    min_cosine: float

    @classmethod
    def fit(
        cls, points: DataFrame, dtype: np.dtype, n_dims: int, min_cosine: float
    ) -> Self:
        """Fit the principal axes (PCA) from the first and second moments of all points."""

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            total = np.zeros((n_dims + 1, n_dims + 1))
            for rows in chunk_slices(batch["vector"]):
                unit_vectors = _unit_vector_prefixes(
                    batch["vector"][rows], dtype, n_dims
                )
                augmented = np.column_stack([unit_vectors, np.ones(len(unit_vectors))])
                total += augmented.T @ augmented
            return total

        sums = sum_over_rows(points.select("vector"), compute_moments).reshape(
            n_dims + 1, n_dims + 1
        )
        centre = sums[-1, :-1] / sums[-1, -1]
        axes = np.linalg.eigh(
            sums[:-1, :-1] / sums[-1, -1] - np.outer(centre, centre)
        ).eigenvectors
        return cls(dtype, centre, axes[:, ::-1][:, :N_AXES].copy(), min_cosine)

    @property
    def epsilon(self) -> float:
        """The Euclidean distance beyond which two unit vectors cannot match."""
        return math.sqrt(2 - 2 * self.min_cosine + _TOLERANCE)

    def cells(self, vectors: pa.Array) -> np.ndarray:
        """Return the grid cell of each vector."""
        coordinates = (
            _unit_vector_prefixes(vectors, self.dtype, len(self.centre)) - self.centre
        ) @ self.axes
        return np.floor(coordinates / self.epsilon).astype(np.int32)

    def cut_into_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pack sorted points into single-group blocks of about ``BLOCK_BYTES``, each with its bounding box."""
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for (group, n_bytes), group_rows in groupby(
            rows, lambda row: (row[0], len(row[3]))
        ):
            for block in batched(group_rows, max(LEAF_VECTORS, BLOCK_BYTES // n_bytes)):
                _, points, counts, vectors = zip(*block, strict=True)
                packed = b"".join(vectors)
                coordinates = self._unpack(packed, len(points)).coordinates
                box = {"low": coordinates.min(axis=0), "high": coordinates.max(axis=0)}
                content = {
                    "points": np.int64(points).tobytes(),
                    "counts": np.int64(counts).tobytes(),
                }
                yield pa.RecordBatch.from_pylist(
                    [{"group": group, **box, **content, "vectors": packed}]
                )

    def join_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Join each block pair, emitting one row per point that has a match in that pair."""
        for pair in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(batch.num_rows)
        ):
            blocks = list(
                {
                    pair[side]: pair[f"{side}_content"] for side in ("first", "second")
                }.values()
            )
            points, counts, vectors = (
                b"".join(block[name] for block in blocks) for name in blocks[0]
            )
            points = np.frombuffer(points, np.int64)
            counts = np.frombuffer(counts, np.int64)
            first = slice(0, len(blocks[0]["points"]) // points.itemsize)
            second = slice(first.stop, len(points)) if len(blocks) == 2 else first

            n_links = np.zeros(len(points), np.int64)
            leaders = np.arange(len(points))
            for a, b, matches in self._join(
                self._unpack(vectors, len(points)), first, second
            ):
                matches = np.triu(matches, 1) if a == b else matches
                n_links[a] += matches @ counts[b]
                n_links[b] += counts[a] @ matches
                # Merge one new edge per vector per iteration; in a dense cluster, these few edges connect the rest.
                while (pending := matches & (leaders[a, None] != leaders[b])).any():
                    rows = np.flatnonzero(pending.any(axis=1))
                    cols = np.flatnonzero(pending.any(axis=0))
                    edges = np.hstack(
                        [
                            (rows, pending[rows].argmax(axis=1)),
                            (pending[:, cols].argmax(axis=0), cols),
                        ]
                    )
                    leaders = merge_leaders(leaders, edges + [[a.start], [b.start]])
            if n_links.any():
                result = {
                    "point": points,
                    "leader": points[leaders],
                    "n_links": n_links,
                }
                yield pa.record_batch(result).filter(n_links > 0)

    def _join(
        self, sequence: _SortedVectors, a: slice, b: slice
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Recursively join two equal or disjoint intervals, yielding each unpruned leaf pair with its match matrix."""
        coords_a = sequence.coordinates[a]
        coords_b = sequence.coordinates[b]
        gaps = np.maximum(
            coords_a.min(axis=0) - coords_b.max(axis=0),
            coords_b.min(axis=0) - coords_a.max(axis=0),
        )
        if np.linalg.norm(gaps.clip(0)) > self.epsilon:
            return
        if max(len(coords_a), len(coords_b)) > LEAF_VECTORS:
            for part_a in _bisect_interval(a):
                for part_b in _bisect_interval(b):
                    if part_a.start <= part_b.start:
                        yield from self._join(sequence, part_a, part_b)
        elif (
            sequence.units[a] @ sequence.units[b].T
        ).max() >= self.min_cosine - _TOLERANCE:
            cosines = (
                sequence.vectors[a]
                @ sequence.vectors[b].T
                / np.outer(sequence.norms[a], sequence.norms[b])
            )
            yield a, b, cosines >= self.min_cosine

    def _unpack(self, packed: bytes, n_vectors: int) -> _SortedVectors:
        vectors, norms = _rescale_vectors(
            np.frombuffer(packed, self.dtype).reshape(n_vectors, -1)
        )
        unit_vectors = vectors / norms[:, None]
        n_dims = min(unit_vectors.shape[1], len(self.axes))
        return _SortedVectors(
            vectors, norms, unit_vectors, unit_vectors[:, :n_dims] @ self.axes[:n_dims]
        )


def _bisect_interval(interval: slice) -> list[slice]:
    middle = (interval.start + interval.stop) // 2
    is_leaf = interval.stop - interval.start <= LEAF_VECTORS
    return (
        [interval]
        if is_leaf
        else [slice(interval.start, middle), slice(middle, interval.stop)]
    )


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their norms. Power-of-two scaling avoids overflow and preserves cosines."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled, np.linalg.norm(scaled, axis=1)


def _unit_vector_prefixes(
    vectors: pa.Array, dtype: np.dtype, n_dims: int
) -> np.ndarray:
    """L2-normalize vectors of any dimension, then truncate or zero-pad them to ``n_dims``."""
    data, offsets = flatten_bytes(vectors)
    sizes = np.diff(offsets)
    unit_vectors = np.zeros((len(vectors), n_dims))
    for size in np.unique(sizes):
        scaled, norms = _rescale_vectors(
            data[np.repeat(sizes == size, sizes)].reshape(-1, size).view(dtype)
        )
        unit_vectors[sizes == size, : scaled.shape[1]] = (
            scaled[:, :n_dims] / norms[:, None]
        )
    return unit_vectors
