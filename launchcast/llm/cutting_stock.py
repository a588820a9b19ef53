"""The cutting-stock problem over a histogram of sizes, solved by column generation (Gilmore and Gomory, 1961).

Histograms and patterns are both arrays of counts, indexed by size from 0 to the bin capacity. The running time depends
only on that capacity, not on the number of items in the histogram.
"""

import numpy as np

TOLERANCE = 1e-4


def best_pattern(prices: np.ndarray) -> np.ndarray:
    """Find the highest-value pattern for one bin, given a price per size (unbounded knapsack, dynamic programming)."""
    item_values = np.maximum(prices, 0)
    best_value = np.zeros(len(prices))
    last_size = np.zeros(len(prices), np.int64)
    for capacity in range(1, len(prices)):
        candidates = best_value[:capacity] + item_values[capacity:0:-1]
        remainder = candidates.argmax()
        best_value[capacity], last_size[capacity] = (
            candidates[remainder],
            capacity - remainder,
        )

    pattern = np.zeros(len(prices), np.int64)
    capacity = len(prices) - 1
    while capacity:
        pattern[last_size[capacity]] += 1
        capacity -= last_size[capacity]
    return pattern * (item_values > 0)


def solve_lp_relaxation(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and their fractional bin counts, with a total within ``TOLERANCE`` of the optimum.

    Uses the revised simplex method. The pattern that enters the basis is the best one under the dual prices.
    """
    capacity = len(histogram) - 1
    sizes = np.flatnonzero(histogram[1:]) + 1
    patterns = np.zeros((len(sizes), capacity + 1), np.int64)
    patterns[np.arange(len(sizes)), sizes] = capacity // sizes
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands slightly to break ties that could make the simplex method cycle.
    bin_counts = basis_inverse @ (
        histogram[sizes] * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )

    prices = np.zeros(capacity + 1)
    lower_bound = histogram[sizes] @ sizes / capacity
    while True:
        prices[sizes] = basis_inverse.sum(axis=0)
        entering = best_pattern(prices)
        lower_bound = max(lower_bound, bin_counts.sum() / max(1, entering @ prices))
        if bin_counts.sum() <= lower_bound * (1 + TOLERANCE):
            return patterns, np.maximum(basis_inverse @ histogram[sizes], 0)
        direction = basis_inverse @ entering[sizes]
        leaving = np.divide(
            bin_counts,
            direction,
            out=np.full(len(bin_counts), np.inf),
            where=direction > 1e-9,
        ).argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step_size = bin_counts[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        bin_counts = np.maximum(bin_counts - direction * step_size, 0)
        patterns[leaving], basis_inverse[leaving], bin_counts[leaving] = (
            entering,
            pivot_row,
            step_size,
        )


def rounded_plan(histogram: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer bin counts, leaving at most a few items per pattern unpacked.

    Each count is first rounded down, then rounded up, largest fractional part first, while enough items remain.
    """
    patterns, fractional_counts = solve_lp_relaxation(histogram)
    remaining = histogram.copy()
    bin_counts = np.zeros(len(patterns), np.int64)
    for target_counts in (np.floor(fractional_counts), np.ceil(fractional_counts)):
        for index in np.argsort(bin_counts - fractional_counts, stable=True):
            size_mask = patterns[index] > 0
            extra_bins = min(
                int(target_counts[index]) - bin_counts[index],
                (remaining[size_mask] // patterns[index, size_mask]).min(),
            )
            bin_counts[index] += extra_bins
            remaining -= extra_bins * patterns[index]
    return [
        (pattern, int(count))
        for pattern, count in zip(patterns, bin_counts, strict=True)
        if count
    ]
