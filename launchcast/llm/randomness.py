"""Column expressions that statistically test whether a token was drawn uniformly from its encoding's alphabet."""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_sort,
    cbrt,
    coalesce,
    concat,
    exp,
    instr,
    length,
    lit,
    replace,
    size,
    split,
    sqrt,
    transform,
    translate,
    try_divide,
    when,
)

from launchcast.functions.columns import evaluate_once

# The regex and alphabet of each encoding, smallest alphabet first. Alphabets with all letters of a single case require
# a digit to match, so that a plain word is tested against a mixed-case alphabet and clearly fails.
ENCODINGS = {
    "hex": ("[0-9a-f]+", digits + "abcdef"),
    "upper hex": ("[0-9A-F]+", digits + "ABCDEF"),
    "base32": ("(?=.*[2-7])[2-7A-Z]+", "234567" + ascii_uppercase),
    "base36": ("(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase),
    "upper base36": ("(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase),
    "base62": ("[0-9A-Za-z]+", digits + ascii_uppercase + ascii_lowercase),
    "base64": ("[0-9A-Za-z+/]+", digits + ascii_uppercase + ascii_lowercase + "+/"),
    "base64url": ("[0-9A-Za-z_-]+", digits + ascii_uppercase + ascii_lowercase + "-_"),
}
CHARACTER_CLASSES = (digits + "+/-_", ascii_uppercase, ascii_lowercase)

# Scale and coefficients (lowest power first) of the normal tail approximation in Abramowitz and Stegun, 26.2.17.
TAIL_SCALE = 0.2316419
TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def inferred_alphabet(token: Column) -> Column:
    """Return the alphabet of the smallest matching encoding, or null if the token is all digits or matches none."""
    candidates = [
        when(token.rlike(rf"\A{pattern}\z"), alphabet)
        for pattern, alphabet in ENCODINGS.values()
    ]
    return when(token.rlike("[^0-9]"), coalesce(*candidates))


def randomness(token: Column) -> Column:
    """Return the randomness p-value of a multi-character token, or null if it has no :func:`inferred_alphabet`.

    The tests are not independent, so their p-values are combined with the Simes method.
    """

    def compute_p_value(alphabet: Column) -> Column:
        n = length(token).cast("double")
        k = length(alphabet).cast("double")
        centered = transform(
            split(token, ""), lambda symbol: instr(alphabet, symbol) - (k + 1) / 2
        )
        order_p_values = evaluate_once(
            evaluate_once(centered, _neighbor_products),
            lambda products: array(
                _runs_test(products), _serial_correlation_test(products, k)
            ),
        )
        frequency_p_values = array(
            _symbol_uniformity_test(token, alphabet, n, k),
            _class_uniformity_test(token, alphabet, n, k),
        )
        sorted_p_values = array_sort(concat(frequency_p_values, order_p_values))
        return when(
            alphabet.isNotNull(),
            array_min(transform(sorted_p_values, lambda p, rank: 4 * p / (rank + 1))),
        )

    return evaluate_once(inferred_alphabet(token), compute_p_value)


def _symbol_uniformity_test(
    token: Column, alphabet: Column, n: Column, k: Column
) -> Column:
    """Run a chi-squared test on symbol counts. Most are near zero, so the tail is matched to three exact moments."""

    def add_squared_count(acc: Column, symbol: Column) -> Column:
        return acc + F.pow(n - length(replace(token, symbol)), 2)

    statistic = k / n * aggregate(split(alphabet, ""), lit(0.0), add_squared_count) - n
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 4 * (k - 1) * (n - 1) * (2 * n + k - 6) / (n * n)
    return evaluate_once(
        8 * F.pow(variance, 3) / F.pow(third_moment, 2),
        lambda dof: _chi_squared_tail(
            dof + (statistic - k + 1) * sqrt(2 * dof / variance), dof
        ),
    )


def _class_uniformity_test(
    token: Column, alphabet: Column, n: Column, k: Column
) -> Column:
    """Run a chi-squared test on character class counts, which has statistical power even for short tokens."""

    def count_symbols(text: Column, symbols: str) -> Column:
        return length(text) - length(translate(text, symbols, ""))

    cells = [
        (count_symbols(token, symbols), count_symbols(alphabet, symbols) * n / k)
        for symbols in CHARACTER_CLASSES
    ]
    terms = array_compact(
        array(
            *[
                try_divide(F.pow(observed - expected, 2), expected)
                for observed, expected in cells
            ]
        )
    )
    return evaluate_once(
        terms,
        lambda term_values: _chi_squared_tail(
            _array_sum(term_values), size(term_values) - 1.0
        ),
    )


def _runs_test(products: Column) -> Column:
    """Test runs above and below the alphabet midpoint. In a random token, each step ends a run with probability 0.5."""
    n_steps = size(products)
    return 2 * _normal_tail(
        F.abs(2 * size(F.filter(products, lambda product: product < 0)) - n_steps)
        / sqrt(n_steps)
    )


def _serial_correlation_test(products: Column, k: Column) -> Column:
    """Test the lag-1 autocorrelation of the symbol values."""
    return 2 * _normal_tail(
        F.abs(_array_sum(products)) * 12 / (k * k - 1) / sqrt(size(products))
    )


def _neighbor_products(values: Column) -> Column:
    return transform(
        F.slice(values, 2, size(values)),
        lambda value, prev_index: value * values[prev_index],
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail probability with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + TAIL_SCALE * F.abs(z))
        polynomial = reduce(
            lambda acc, coefficient: (acc + coefficient) * t,
            reversed(TAIL_COEFFICIENTS),
            lit(0.0),
        )
        upper_tail = polynomial * exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return F.abs((z < 0).cast("double") - upper_tail)

    return evaluate_once(z_score, approximate_tail)
