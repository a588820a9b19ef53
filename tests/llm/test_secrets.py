"""Tests for secret detection. All credentials in this module are fake."""

import math
import random
import re
from hashlib import sha256
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pytest
from launchcast.llm.randomness import ENCODINGS, inferred_alphabet, randomness
from tests.llm.corpora import row_multiset, read_sample_rows
from tests.support import evaluate_column_function

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
NON_RANDOM_STRINGS = [
    "internationalizations",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "some_very_long_variable_name_here",
    "/usr/local/share/applications",
    "0123456789abcdef0123456789abcdef",
    "deadbeefdeadbeefdeadbeef",
    "x" * 40,
]


def random_string(alphabet: str, length: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_secrets_by_regex(text: str | None) -> tuple:
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, regex, group, min_length) in enumerate(RULES)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def test_infers_smallest_matching_encoding(spark):
    tokens = {
        "0af3": "hex",
        "0AF3": "upper hex",
        "XY27": "base32",
        "xy09": "base36",
        "word": "base62",
        "a+b": "base64",
    }
    expected = [ENCODINGS[name][1] for name in tokens.values()]
    assert evaluate_column_function(
        spark, inferred_alphabet, [*tokens, "12345", "a+b_c"]
    ) == [*expected, None, None]


@pytest.mark.parametrize("encoding", ["hex", "base32", "base64"])
def test_random_tokens_rarely_have_small_p_values(spark, encoding):
    tokens = [
        random_string(ENCODINGS[encoding][1], 24 + seed % 60, seed)
        for seed in range(2000)
    ]
    p_values = np.array(evaluate_column_function(spark, randomness, tokens), float)
    assert (p_values < 0.01).mean() < 0.02 and 0.05 < (p_values < 0.1).mean() < 0.13


def plain_p_value(token: str, alphabet: str) -> float:
    def chi_squared_tail(statistic: float, dof: float) -> float:
        return 1 - NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof))).cdf(
            math.cbrt(statistic / dof)
        )

    def chi_squared(cells: list[str]) -> float:
        return sum(
            (sum(map(token.count, cell)) - n * len(cell) / k) ** 2 / (n * len(cell) / k)
            for cell in cells
        )

    n, k = len(token), len(alphabet)
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 4 * (k - 1) * (n - 1) * (2 * n + k - 6) / n**2
    dof = 8 * variance**3 / third_moment**2
    char_classes = [
        cell
        for pattern in ("[A-Za-z]", "[^A-Z]", "[^a-z]")
        if (cell := re.sub(pattern, "", alphabet))
    ]
    centered_values = [alphabet.index(symbol) - (k - 1) / 2 for symbol in token]
    n_runs = 1 + sum((a > 0) != (b > 0) for a, b in pairwise(centered_values))
    correlation = (
        sum(a * b for a, b in pairwise(centered_values)) / (n - 1) / np.var(range(k))
    )
    p_values = [
        chi_squared_tail(
            dof + (chi_squared(list(alphabet)) - k + 1) * math.sqrt(2 * dof / variance),
            dof,
        ),
        chi_squared_tail(chi_squared(char_classes), len(char_classes) - 1),
        2 * NormalDist(0, math.sqrt(n - 1) / 2).cdf(-abs(n_runs - (n + 1) / 2)),
        2 * NormalDist(0, 1 / math.sqrt(n - 1)).cdf(-abs(correlation)),
    ]
    return min(4 * p / rank for rank, p in enumerate(sorted(p_values), 1))


def test_combined_p_value_matches_reference(spark):
    tokens = NON_RANDOM_STRINGS + [
        random_string(alphabet, size, size)
        for _, alphabet in ENCODINGS.values()
        for size in (20, 33, 200)
    ]
    expected = map(
        plain_p_value,
        tokens,
        evaluate_column_function(spark, inferred_alphabet, tokens),
    )
    assert evaluate_column_function(spark, randomness, tokens) == pytest.approx(
        list(expected), abs=1e-6
    )
