"""Classifier training sets, with preprocessing fitted on the training rows only."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    floor,
    lit,
    posexplode,
    xxhash64,
    zip_with,
)

from launchcast.concurrency import run_concurrently
from launchcast.functions.columns import array_literal, quote
from launchcast.operators.features import get_feature_names
from launchcast.operators.ordering import (
    add_partitioned_running_totals,
    partition_by_range,
    quantile,
)
from launchcast.operators.records import top_per_key
from launchcast.operators.reshape import melt

N_BINS = 32

# With more bins, a bin index and a label would no longer fit into one byte.
_MAX_BINS = 64


@dataclass(frozen=True)
class Preprocessing:
    """Feature names, medians for null imputation and candidate split points, all in training order."""

    features: list[str]
    medians: list[float]
    cut_points: list[list[float]]

    @classmethod
    def fit_each(
        cls, table: DataFrame, subsets: Sequence[Column], n_bins: int = N_BINS
    ) -> list[Self]:
        """Fit preprocessing independently on each subset of a feature table, in a single pass.

        Each feature is discretized into about ``n_bins`` bins. A value frequent enough to fill a bin gets its own, and
        the other bins are exact quantiles of the remaining rows. Low-cardinality features thus get one bin per value.
        """
        if not 1 <= n_bins <= _MAX_BINS:
            raise ValueError(f"The number of bins must be from 1 to {_MAX_BINS}.")
        features = get_feature_names(table)
        subset_flags = {f"_in_{i}": subset for i, subset in enumerate(subsets)}
        value_counts = (
            melt(table.withColumns(subset_flags), list(subset_flags), features)
            .groupBy("position", "value")
            .agg(posexplode(array(*map(count_if, subset_flags))).alias("subset", "n"))
            .filter(col("value").isNotNull() & (col("n") > 0))
            .select(
                (col("subset") * len(features) + col("position")).alias("column"),
                "value",
                "n",
            )
        )
        medians, cut_points = _compute_medians_and_cut_points(
            value_counts, len(subsets) * len(features), n_bins
        )
        subset_slices = [
            slice(i * len(features), (i + 1) * len(features))
            for i in range(len(subsets))
        ]
        return [
            cls(features, medians[subset_slice], cut_points[subset_slice])
            for subset_slice in subset_slices
        ]

    def restricted_to(self, features: Sequence[str]) -> Self:
        """Return the preprocessing for ``features`` in the given order, skipping unknown names."""
        indices = [
            self.features.index(name) for name in features if name in self.features
        ]
        return type(self)(
            *(
                [values[i] for i in indices]
                for values in (self.features, self.medians, self.cut_points)
            )
        )

    @property
    def fills(self) -> dict[str, float]:
        """The imputation medians, keyed by feature name."""
        return dict(zip(self.features, self.medians, strict=True))

    def vector(self) -> Column:
        """Assemble the features into an array in training order, imputing nulls with medians."""
        return zip_with(
            array(*map(quote, self.features)),
            array_literal(self.medians, "double"),
            _coalesce,
        )


@dataclass(frozen=True)
class TrainingSet:
    """A row ``subset`` of a materialized, labelled feature ``table``. Each learner persists it in its own format."""

    table: DataFrame
    subset: Column
    preprocessing: Preprocessing
    class_counts: dict[int, int]
    digest: str

    @classmethod
    def of(cls, table: DataFrame, n_bins: int = N_BINS) -> Self:
        """Build a training set from the entire table."""
        jobs = [
            partial(Preprocessing.fit_each, table, [lit(True)], n_bins),
            partial(census, table),
        ]
        [preprocessing], stats = run_concurrently(table.sparkSession, jobs)
        return cls(table, lit(True), preprocessing, *stats)

    @classmethod
    def each(
        cls,
        table: DataFrame,
        subsets: Sequence[Column],
        preprocessors: Sequence[Preprocessing],
    ) -> list[Self]:
        """Build one training set per subset, each with its own fitted preprocessing."""
        subset_stats = run_concurrently(
            table.sparkSession,
            [partial(census, table.filter(subset)) for subset in subsets],
        )
        return [
            cls(table, subset, preprocessor, *stats)
            for subset, preprocessor, stats in zip(
                subsets, preprocessors, subset_stats, strict=True
            )
        ]

    @property
    def rows(self) -> DataFrame:
        """The ``appid``, ``is_successful`` label and ``features`` array of each game."""
        return self.table.filter(self.subset).select(
            *_key_and_label(), self.preprocessing.vector().alias("features")
        )

    @property
    def size(self) -> int:
        """The number of games."""
        return sum(self.class_counts.values())

    @property
    def has_both_labels(self) -> bool:
        """Whether both classes are present."""
        return len(self.class_counts) == 2

    def class_weights(self, class_weight: str) -> tuple[float, float]:
        """Return the weights of labels 0 and 1 for a ``class_weight`` of ``none`` or ``balanced``."""
        balanced = (
            self.size / (2 * self.class_counts[0]),
            self.size / (2 * self.class_counts[1]),
        )
        return {"none": (1.0, 1.0), "balanced": balanced}[class_weight]


def census(table: DataFrame) -> tuple[dict[int, int], str]:
    """Return the row count per label and a content hash of the table's keys, labels and features."""
    features, (key, label) = get_feature_names(table), _key_and_label()
    content_hash = bit_xor(xxhash64(key, *map(quote, features)))
    class_stats = sorted(
        table.filter(label.isin(0, 1))
        .groupBy(label)
        .agg(F.count("*"), content_hash)
        .collect()
    )
    digest = hashlib.sha256(json.dumps([features, class_stats]).encode()).hexdigest()
    return {label: count for label, count, _ in class_stats}, digest


def _compute_medians_and_cut_points(
    value_counts: DataFrame, n_columns: int, n_bins: int
) -> tuple[list[float], list[list[float]]]:
    """Compute the median and cut points per ``column`` index from the count ``n`` of each ``value``."""
    group_cols = ["column"]
    order_cols = ["value"]
    n = col("n")
    partitioned = partition_by_range(value_counts, group_cols, order_cols)
    bin_size = array_literal(_bin_sizes(partitioned, n_columns, n_bins), "double")[
        col("column")
    ]
    is_frequent = (n >= bin_size).cast("int")
    infrequent_count = n * (1 - is_frequent)
    running_totals = add_partitioned_running_totals(
        partitioned,
        group_cols,
        order_cols,
        {"seen": n, "heavy_values": is_frequent, "light_rows": infrequent_count},
    )
    quantile_bin = floor((col("light_rows") - infrequent_count) / bin_size)
    binned = running_totals.withColumn(
        "bin", quantile_bin + 2 * col("heavy_values") - is_frequent
    )
    stats = binned.groupingSets(
        [group_cols, [*group_cols, "bin"]], *group_cols, "bin"
    ).agg(quantile(0.5), F.max("value"))

    medians = [0.0] * n_columns
    upper_bounds = [[] for _ in range(n_columns)]
    for column, bin_index, median, max_value in stats.collect():
        if bin_index is None:
            medians[column] = median
        else:
            upper_bounds[column].append(max_value)
    return medians, [sorted(bounds)[:-1] for bounds in upper_bounds]


def _bin_sizes(value_counts: DataFrame, n_columns: int, n_bins: int) -> list[float]:
    """Return each column's target rows per bin, after giving every value with at least that many rows its own bin."""
    top_counts = (
        top_per_key(value_counts, ["column"], [desc("n")], n_bins)
        .groupBy("column")
        .agg(collect_list("n"))
    )
    sizes = [1.0] * n_columns
    for column, counts, total in top_counts.join(
        value_counts.groupBy("column").sum("n"), "column"
    ).collect():
        counts = sorted(counts, reverse=True)
        sizes[column] = max(
            1.0, min((total - sum(counts[:k])) / (n_bins - k) for k in range(n_bins))
        )
    return sizes


def _key_and_label() -> tuple[Column, Column]:
    return col("appid").cast("bigint"), col("is_successful").cast("int")


def _coalesce(value: Column, fallback: Column) -> Column:
    return coalesce(value, fallback)
