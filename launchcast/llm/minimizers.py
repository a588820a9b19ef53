"""Minimizers as content-defined anchors: equal strings get the same anchor at any offset (Roberts et al., 2004)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from launchcast.llm.suffix_arrays import WORD_BYTES, read_uint64_windows

BLOCK_BYTES = 1 << 15

# A prime close to the number of anchors in 80 MB of text.
ANCHOR_CACHE_SLOTS = 2_097_143

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class AnchoredRuns:
    """All fixed-length windows in a chunk of texts, grouped into consecutive runs that share an anchor position.

    A window's anchor is the minimum hash of its n-grams, which are about a third of the window length. Each run covers
    the windows starting at byte offsets ``[starts, ends)`` in the text indexed by ``rows``. Windows within a run are
    distinct.
    """

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def find(cls, data: np.ndarray, offsets: np.ndarray, length: int) -> Self:
        """Find the runs of ``length``-byte windows, excluding windows that cross a text boundary."""
        change_points, anchors = _find_anchor_changes(data, length)
        boundaries = np.union1d(change_points, offsets)
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        ends = np.minimum(boundaries[1:], offsets[rows + 1] - length + 1)
        non_empty = np.flatnonzero(boundaries[:-1] < ends)
        rows, starts, ends = rows[non_empty], boundaries[non_empty], ends[non_empty]
        relative_bounds = [
            (position - offsets[rows]).astype(np.int32) for position in (starts, ends)
        ]
        return cls(
            anchors[np.searchsorted(change_points, starts, "right") - 1],
            rows,
            *relative_bounds,
        )


class AnchorCounter:
    """A fixed-memory streaming counter that saturates at two. It may evict an anchor, but never overcounts."""

    def __init__(self, n_slots: int = ANCHOR_CACHE_SLOTS) -> None:
        self._anchors = np.zeros(n_slots, np.int64)
        self._counts = np.zeros(n_slots, np.int8)

    def came_twice(self, anchors: np.ndarray) -> np.ndarray:
        """Count a batch of anchors and return a mask of those known to have occurred at least twice before."""
        order = np.argsort(anchors, stable=True)
        distinct, first_indices, counts = np.unique(
            anchors[order], return_index=True, return_counts=True
        )
        slots = distinct % len(self._anchors)
        cached_counts = np.where(
            self._anchors[slots] == distinct, self._counts[slots], 0
        )

        self._anchors[slots] = distinct
        is_cached = self._anchors[slots] == distinct
        self._counts[slots[is_cached]] = np.minimum(cached_counts + counts, 2)[
            is_cached
        ]

        prior_counts = np.empty(len(anchors), np.int64)
        prior_counts[order] = np.arange(len(anchors)) + np.repeat(
            cached_counts - first_indices, counts
        )
        return prior_counts >= 2


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the new anchors."""
    gram_bytes = WORD_BYTES * max(1, length // (3 * WORD_BYTES))
    n_grams = length - gram_bytes + 1
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    last_position = -1
    for block_start in range(0, len(data) - length + 1, BLOCK_BYTES):
        words = read_uint64_windows(
            data[block_start : block_start + BLOCK_BYTES + length - 1]
        )
        hashes = np.zeros(len(words) - gram_bytes + 1, np.uint64)
        for offset in range(0, gram_bytes, WORD_BYTES):
            hashes ^= hashes >> 32
            hashes += words[offset : offset + len(hashes)]
            hashes *= _GOLDEN_RATIO

        # Pack each position into the hash's low 32 bits, so the minimum also gives the argmin (leftmost on ties).
        minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
        window_size = 1
        while step := min(window_size, n_grams - window_size):
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        positions = (minima & _LOW_32_BITS_MASK).view(np.int64)
        change_indices = np.flatnonzero(
            np.diff(positions, prepend=last_position - block_start) != 0
        )
        change_points.append(block_start + change_indices)
        anchors.append(hashes[positions[change_indices]].view(np.int64))
        last_position = block_start + positions[-1]
    return np.concatenate(change_points), np.concatenate(anchors)
