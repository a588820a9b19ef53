"""Build suffix and longest common prefix (LCP) arrays for a shard of bytes, and merge sorted runs across shards."""

import numpy as np

WORD_BYTES = 8
LANE_BYTES = 32


def read_uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte window at each offset as a uint64, zero-padded past the end of the data."""
    padded = data.tobytes() + bytes(WORD_BYTES)
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=1).astype(np.uint64)


def mark_group_starts(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal keys. ``keys`` must not be empty."""
    return np.concatenate([[True], keys[1:] != keys[:-1]])


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-empty ``data`` by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share a prefix of the current length form a group. Each round sorts a group by the rank of the suffix
    that follows that prefix, doubling the prefix length. Singleton groups are skipped in later rounds.
    """
    n = len(data)
    keys = read_uint64_windows(data, ">")
    suffix_array = np.arange(n)
    unsorted_idx = np.arange(n)
    prefix_len = WORD_BYTES
    # Offsets past the end rank below every suffix, farthest first, so a suffix sorts before any suffix that extends it.
    ranks = np.concatenate([np.empty(n, np.int64), -1 - np.arange(WORD_BYTES)])
    while len(unsorted_idx):
        key_order = np.argsort(keys)
        suffixes = suffix_array[unsorted_idx][key_order]
        is_group_start = mark_group_starts(keys[key_order])
        groups = np.maximum.accumulate(unsorted_idx * is_group_start)
        suffix_array[unsorted_idx], ranks[suffixes] = suffixes, groups
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted_idx = unsorted_idx[tied]
        keys = (groups[tied] << 32) + ranks[suffixes[tied] + prefix_len]
        prefix_len *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, up to ``limit`` (Kasai et al., 2001).

    In text order, the LCP drops by at most one byte per suffix, so each comparison resumes where the last one stopped.
    The text is split into short lanes that are processed in lockstep to vectorize the scan.
    """
    n, words = len(data), read_uint64_windows(data)
    predecessors = np.empty(n, np.int64)
    lcp_by_offset = np.empty(n, np.int64)
    predecessors[suffix_array] = np.concatenate([[n], suffix_array[:-1]])
    lcp = np.zeros(-(-n // LANE_BYTES), np.int64)
    for step in range(LANE_BYTES):
        offsets = np.arange(step, n, LANE_BYTES)
        prev_offsets = predecessors[step::LANE_BYTES]
        max_lcp = np.minimum(n - np.maximum(offsets, prev_offsets), limit)
        lcp = np.maximum(lcp[: len(offsets)] - 1, 0)
        lanes = np.flatnonzero(lcp < max_lcp)
        while len(lanes):
            diff_bits = (
                words[offsets[lanes] + lcp[lanes]]
                ^ words[prev_offsets[lanes] + lcp[lanes]]
            )
            lcp[lanes] += np.bitwise_count((diff_bits - 1) & ~diff_bits) // 8
            lanes = lanes[(diff_bits == 0) & (lcp[lanes] < max_lcp[lanes])]
        lcp_by_offset[step::LANE_BYTES] = lcp = np.minimum(lcp, max_lcp)
    return lcp_by_offset[suffix_array]


def argsort_sorted_runs(strings: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix made up of sorted runs, identified by ``run_ids``.

    Runs are merged pairwise, using binary search to find where each string of one run belongs in the other. Prefixing
    the strings with their pair's index lets a single search handle all pairs.
    """
    order = np.arange(len(run_ids))
    run_ids = np.cumsum(mark_group_starts(run_ids)) - 1
    while run_ids[-1]:
        is_right_run = run_ids % 2 == 1
        run_ids = run_ids // 2
        keys = as_byte_strings(
            np.hstack([run_ids.astype(">u4")[:, None].view(np.uint8), strings[order]])
        )
        insertion_points = np.searchsorted(
            keys[~is_right_run], keys[is_right_run], "right"
        )
        order = np.insert(order[~is_right_run], insertion_points, order[is_right_run])
    return order


def as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width byte strings that compare lexicographically."""
    return matrix.view(f"S{matrix.shape[1]}").ravel()
