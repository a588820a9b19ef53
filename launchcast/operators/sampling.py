"""Deterministic, exact-size samples, splits and folds.

Games are ordered pseudo-randomly by a seeded hash of their id. The order is independent of row order, file layout and
cluster size, so a retried task, a later job or another SQL engine selects the same games.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, create_map, lit, md5, when

from launchcast.operators.ordering import (
    add_partitioned_running_totals,
    partition_by_range,
    add_running_totals,
)

SEED = 42
TEST_SHARE = Fraction(1, 5)
VALIDATION_SHARE = Fraction(1, 5)
N_FOLDS = 5
TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")


def shuffle_sort_key(seed: int) -> Column:
    """Return a deterministic pseudo-random sort key by hashing ``seed`` and ``appid``."""
    return md5(concat(lit(f"{seed}:"), col("appid").cast("string")))


def mark_sample(games: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Add a ``sampled`` flag that is true for exactly ``size`` games, or for all games if there are fewer."""
    hashed = games.withColumn("lot", shuffle_sort_key(seed))
    ranked = add_running_totals(hashed, [], ["lot"], {"place": lit(1)})
    return ranked.select(*games.columns, (col("place") <= size).alias("sampled"))


def class_counts(games: DataFrame) -> dict[int, int]:
    """Count the games with each label (0 or 1), omitting labels that do not occur."""
    return dict(
        sorted(
            games.filter(col("is_successful").isin(0, 1))
            .groupBy("is_successful")
            .count()
            .collect()
        )
    )


def compute_split_sizes(
    counts: Mapping[int, int],
    test_share: Fraction = TEST_SHARE,
    validation_share: Fraction = VALIDATION_SHARE,
) -> dict[str, dict[int, int]]:
    """Compute the number of games per split and label. The test split is allocated first, then validation."""
    test = _allocate_by_largest_remainder(counts, test_share)
    remaining = {label: counts[label] - test[label] for label in counts}
    validation = _allocate_by_largest_remainder(
        remaining, validation_share / (1 - test_share)
    )
    return {
        TRAIN: {label: remaining[label] - validation[label] for label in remaining},
        VALIDATION: validation,
        TEST: test,
    }


def assign_splits(
    games: DataFrame,
    seed: int = SEED,
    test_share: Fraction = TEST_SHARE,
    validation_share: Fraction = VALIDATION_SHARE,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Return ``appid``, ``is_successful`` and a stratified ``split`` and ``fold`` for labelled games.

    Games are ranked in parallel, in pseudo-random order within each label. The first ranks form the training split and
    are assigned to folds round-robin. The second label continues where the first stopped, which balances fold sizes.
    """
    group_by = ["is_successful"]
    order_by = ["lot", "appid"]
    partitioned = partition_by_range(
        games.select("appid", *group_by, shuffle_sort_key(seed).alias("lot")),
        group_by,
        order_by,
    )
    split_sizes = compute_split_sizes(
        class_counts(partitioned), test_share, validation_share
    )
    n_train = _lookup_by_label(split_sizes[TRAIN])
    n_validation = _lookup_by_label(split_sizes[VALIDATION])
    fold_offset = _lookup_by_label({0: 0, 1: split_sizes[TRAIN].get(0, 0)})

    rank = col("place")
    split = (
        when(rank <= n_train, TRAIN)
        .when(rank <= n_train + n_validation, VALIDATION)
        .otherwise(TEST)
    )
    fold = when(rank <= n_train, (fold_offset + rank - 1) % n_folds).cast("int")
    ranked = add_partitioned_running_totals(
        partitioned, group_by, order_by, {"place": lit(1)}
    )
    return ranked.select(
        "appid", "is_successful", split.alias("split"), fold.alias("fold")
    )


def filter_by_split(games: DataFrame, split: str) -> DataFrame:
    """Return the games in the given split."""
    return games.filter(col("split") == split)


def balanced_class_weight(counts: Mapping[int, int]) -> Column:
    """Return row weights that give each class in ``counts`` equal total weight and sum to the number of games."""
    total = sum(counts.values())
    return lit(total) / (len(counts) * _lookup_by_label(counts))


def _allocate_by_largest_remainder(
    counts: Mapping[int, int], share: Fraction
) -> dict[int, int]:
    """Allocate ``share`` of all games, rounded up, across labels using the largest remainder method."""
    total = sum(counts.values())
    size = math.ceil(total * share)
    exact = {
        label: Fraction(count * size, max(total, 1)) for label, count in counts.items()
    }
    quotas = {label: math.floor(value) for label, value in exact.items()}
    by_remainder = sorted(
        exact, key=lambda label: (quotas[label] - exact[label], label)
    )
    for label in by_remainder[: size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _lookup_by_label(counts: Mapping[int, int]) -> Column:
    lookup = create_map(*map(lit, chain.from_iterable(counts.items()))).cast(
        "map<int,bigint>"
    )
    return lookup[col("is_successful")]
