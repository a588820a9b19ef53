"""Refine a tree split from a bin edge to an exact threshold between two adjacent values.

A bracket holds the minimum and maximum of the value ranges immediately left and right of a split. Each pass builds a
histogram of the node's rows over slices of both ranges, and the two slices around the best boundary become the next
bracket. The output size of a pass is therefore independent of the number of rows or distinct values, and the current
split always remains a candidate.

Slices have equal width in the ordering of all representable doubles, so any bracket converges within sixteen passes.
"""

from collections.abc import Sequence

import numpy as np

from launchcast.learning.trees import NO_SPLIT, NO_THRESHOLD, replace_non_finite

SLICES_PER_SIDE = 16

# One histogram cell per slice of a bracket, plus an underflow and an overflow cell.
N_CELLS = 2 * SLICES_PER_SIDE + 2


def initial_brackets(
    features: np.ndarray, splits: np.ndarray, cut_points: Sequence[Sequence[float]]
) -> np.ndarray:
    """Return brackets covering each node's split bin and the next bin, indexed by node, side and bound.

    A node without a split starts out resolved.
    """
    edges = np.full((len(cut_points), NO_SPLIT + 3), NO_THRESHOLD)
    for feature_edges, points in zip(edges, cut_points, strict=True):
        feature_edges[: len(points) + 1] = replace_non_finite(
            np.array([-np.inf, *points])
        )
    split_edges = edges[features[:, None], splits[:, None] + np.arange(3)]
    return np.dstack(
        [np.nextafter(split_edges[:, :2], NO_THRESHOLD), split_edges[:, 1:]]
    )


def refine_brackets(
    splits: np.ndarray, cells: np.ndarray, cell_bounds: np.ndarray
) -> np.ndarray:
    """Return the next brackets, given each node's best cell and the min and max of the sorted, non-empty ``cells``."""
    brackets = np.full((len(splits), 2, 2), NO_THRESHOLD)
    nodes = np.flatnonzero(splits != NO_SPLIT)
    brackets[nodes] = cell_bounds[
        np.searchsorted(cells, nodes * N_CELLS + splits[nodes])[:, None] + np.arange(2)
    ]
    return brackets


def assign_cells(
    values: np.ndarray, nodes: np.ndarray, brackets: np.ndarray
) -> np.ndarray:
    """Return each value's cell index within its node's bracket, offset by ``node * N_CELLS``."""
    side = (values > brackets[nodes, 0, 1]).astype(np.intp)
    low, high = brackets[nodes, side].T
    width = (_float_ordinals(high) - _float_ordinals(low)) // SLICES_PER_SIDE + 1
    cells = (
        1
        + side * SLICES_PER_SIDE
        + ((_float_ordinals(values) - _float_ordinals(low)) // width).astype(np.intp)
    )
    return nodes * N_CELLS + np.select(
        [values < low, values > high], [0, N_CELLS - 1], cells
    )


def is_unresolved(brackets: np.ndarray) -> np.ndarray:
    """Return a mask of the brackets in which either side may still contain more than one distinct value."""
    return (brackets[..., 0] < brackets[..., 1]).any(axis=1)


def midpoints(brackets: np.ndarray) -> np.ndarray:
    """Return thresholds midway between the two sides, or the left side's maximum if no double lies between them."""
    left, right = brackets[:, 0, 1], brackets[:, 1, 0]
    midpoint = left / 2 + right / 2
    return np.where((left < midpoint) & (midpoint < right), midpoint, left)


def _float_ordinals(values: np.ndarray) -> np.ndarray:
    """Map doubles to integers whose differences give the distance in ULPs (units in the last place)."""
    magnitude = np.abs(values).view(np.int64)
    return np.where(values < 0, -magnitude, magnitude).view(np.uint64)
