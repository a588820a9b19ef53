"""Length-limited canonical Huffman coding, vectorized over arrays of ids."""

from typing import Self

import numpy as np

from launchcast.llm.batches import lengths_to_offsets

MAX_CODE_BITS = 24
CHECKPOINT_INTERVAL = 256


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990)."""
    if max_bits > MAX_CODE_BITS or len(counts) > 1 << max_bits:
        raise ValueError(
            f"{len(counts)} ids cannot be coded in {max_bits} bits; up to {MAX_CODE_BITS} are supported."
        )
    count_order = np.argsort(counts, stable=True)
    packages, leaves_by_level = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[count_order], packages])
        order = np.argsort(weights, stable=True)
        leaves_by_level.append(order < len(counts))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(0, 2 * len(counts) - 2)
    for is_leaf in reversed(leaves_by_level):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[count_order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return np.maximum(lengths, 1)


class HuffmanCode:
    """A canonical Huffman code for ``ids`` with the given codeword ``lengths``, ordered by length and then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        self.ids = ids[order].astype(np.int64)
        self.lengths = lengths[order].astype(np.int64)
        self._width = int(self.lengths.max(initial=1))
        entry_counts = 1 << (self._width - self.lengths)
        # Decoding table: maps each `_width`-bit pattern to the id and length of its leading codeword.
        self._id_at = np.repeat(self.ids.astype(np.uint32), entry_counts)
        self._length_at = np.repeat(self.lengths.astype(np.uint8), entry_counts)
        # Encoding table: maps each id to its codeword, left-aligned in 64 bits.
        self._word_of = np.zeros(self.ids.max(initial=0) + 1, np.uint64)
        self._word_of[self.ids] = lengths_to_offsets(entry_counts)[:-1].astype(
            np.uint64
        ) << (64 - self._width)
        self._length_of = np.zeros(len(self._word_of), np.uint8)
        self._length_of[self.ids] = self.lengths

    @classmethod
    def from_counts(cls, ids: np.ndarray, counts: np.ndarray, max_bits: int) -> Self:
        """Build the optimal length-limited code for the given id frequencies."""
        order = np.argsort(ids)
        return cls(ids[order], limited_code_lengths(counts[order], max_bits))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids MSB-first. Return the bytes and every ``CHECKPOINT_INTERVAL``-th id's bit offset."""
        offsets = lengths_to_offsets(self._length_of[ids])
        starts = offsets[:-1]
        shifted = self._word_of[ids] >> (starts & 31).astype(np.uint64)
        # At least one codeword starts in each 32-bit word, and the last one may spill into the next word.
        merged = np.bitwise_or.reduceat(
            shifted, np.flatnonzero(np.diff(starts >> 5, prepend=-1))
        )
        stream = np.zeros(len(merged) + 1, np.uint32)
        stream[:-1] = merged >> 32
        stream[1:] |= merged.astype(np.uint32)
        return (
            stream.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::CHECKPOINT_INTERVAL],
        )

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, n_ids: int
    ) -> np.ndarray:
        """Decode the first ``n_ids`` ids from consecutive checkpoints, vectorized across their segments."""
        padded = bitstream + bytes(4 * CHECKPOINT_INTERVAL)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(np.int64)
        offsets = checkpoints.astype(np.int64)
        ids = np.empty((min(n_ids, CHECKPOINT_INTERVAL), len(offsets)), np.uint32)
        for row in ids:
            table_indices = windows[offsets >> 3] >> (
                32 - self._width - (offsets & 7)
            ) & ((1 << self._width) - 1)
            row[:] = self._id_at[table_indices]
            offsets += self._length_at[table_indices]
        return ids.T.ravel()[:n_ids]
