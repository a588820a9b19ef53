"""Feature hashing of character and word n-grams into a sparse matrix with one row per text."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from launchcast.llm.batches import lengths_to_offsets

BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS

_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_SPACE = np.uint32(ord(" "))


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` holds the entries in ``[bounds[i], bounds[i + 1])``, sorted by bucket."""

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, n_rows: int, rows: np.ndarray, buckets: np.ndarray, values: np.ndarray
    ) -> Self:
        """Build a matrix from coordinate (COO) entries, dropping zeros."""
        order = np.lexsort([buckets, rows])
        order = order[values[order] != 0]
        return cls(
            np.searchsorted(rows[order], np.arange(n_rows + 1)),
            np.int32(buckets[order]),
            values[order],
        )

    def dense_rows(self) -> Iterator[np.ndarray]:
        """Yield each row as a dense array with one value per bucket."""
        for start, end in pairwise(self.bounds):
            row = np.zeros(NUM_BUCKETS, np.float32)
            row[self.buckets[start:end]] = self.values[start:end]
            yield row

    def times(self, weights: Self) -> np.ndarray:
        """Return the dot product of each row with each row of ``weights``. This matrix must have no empty rows."""
        sums = [
            np.add.reduceat(row[self.buckets] * self.values, self.bounds[:-1])
            for row in weights.dense_rows()
        ]
        return np.column_stack(sums).astype(np.float64)


@dataclass(frozen=True)
class NgramVectorizer:
    """A hashing vectorizer for n-grams. Produces TF-IDF vectors when ``idf`` (one weight per bucket) is set."""

    char_orders: tuple[int, ...]
    with_words: bool = False
    lower_case: bool = False
    idf: np.ndarray | None = None

    def counts(self, texts: pa.Array) -> SparseRows:
        """Count the n-grams per hash bucket for each text in a chunk."""
        points, offsets = _to_code_points(
            pc.utf8_lower(texts) if self.lower_case else texts
        )
        row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << BUCKET_BITS
        rows = np.repeat(row_keys[:-1], np.diff(offsets))
        ngrams = [
            (rows, _hash_char_ngrams(points, offsets, order))
            for order in self.char_orders
        ]
        ngrams += _hash_word_ngrams(points, offsets, rows) if self.with_words else []
        keys = np.concatenate(
            [row_bits | hashes >> (32 - BUCKET_BITS) for row_bits, hashes in ngrams]
        )
        keys, counts = np.unique(keys, return_counts=True)
        return SparseRows(
            np.searchsorted(keys, row_keys),
            (keys % NUM_BUCKETS).astype(np.intp),
            counts.astype(np.float32),
        )

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized vectors of sublinear term frequencies, weighted by ``idf`` if set."""
        counts = self.counts(texts)
        values = (1 + np.log(counts.values)) * (
            1 if self.idf is None else self.idf[counts.buckets]
        )
        norms = np.sqrt(np.add.reduceat(values * values, counts.bounds[:-1]))
        return SparseRows(
            counts.bounds,
            counts.buckets,
            values / np.repeat(norms, np.diff(counts.bounds)),
        )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of space-padded texts, mapping control characters to spaces."""
    padded = [f" {text} " for text in texts.to_pylist()]
    points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return np.maximum(points, _SPACE), lengths_to_offsets(
        [len(text) for text in padded]
    )


def _hash_char_ngrams(
    points: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Hash the character n-gram at each position, using 0 for n-grams that cross a text boundary."""
    hashes = np.full(len(points), order << 24, np.uint32)
    for shift in range(min(order, len(points))):
        hashes[: len(points) - shift] += points[shift:]
        hashes = _mix_hashes(hashes)
    for distance_to_end in range(1, order):
        hashes[np.maximum(offsets[1:] - distance_to_end, 0)] = 0
    return hashes


def _hash_word_ngrams(
    points: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return row keys and hashes for word unigrams and bigrams. A word's hash sums its character trigram hashes."""
    boundaries = np.flatnonzero(np.diff(points != _SPACE))
    prefix_sums = np.cumulative_sum(
        _hash_char_ngrams(points, offsets, 3), dtype=np.uint32, include_initial=True
    )
    hashes = _mix_hashes(prefix_sums[boundaries[1::2]] - prefix_sums[boundaries[::2]])
    rows = rows[boundaries[::2]]
    same_row = rows[1:] == rows[:-1]
    return [
        (rows, hashes),
        (
            rows[1:][same_row],
            _mix_hashes(_mix_hashes(hashes[:-1]) + hashes[1:])[same_row],
        ),
    ]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * _GOLDEN_RATIO
    mixed ^= mixed >> 16
    return mixed
