"""Tests for running totals, quantiles, samples and splits with groups that span many partitions."""

from collections import Counter
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, when

from launchcast.operators import ordering, sampling
from launchcast.operators.records import salted_lookup_join
from launchcast.sources.tables import create_local_df

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_totals_distribute_skewed_group_and_preserve_order(spark):
    df = spark.range(3000).select(
        when(col("id") % 10 == 0, "cold").otherwise("hot").alias("group"), "id"
    )
    totals = ordering.add_running_totals(
        df, ["group"], [desc("id")], {"so_far": col("id")}
    )
    totals = totals.withColumn("task", spark_partition_id()).toPandas()
    assert len(totals) == 3000 and totals.groupby("task").size().max() < 500
    for _, group in totals.sort_values("id", ascending=False).groupby("group"):
        assert group["so_far"].tolist() == group["id"].cumsum().tolist()
        assert set(group["total_so_far"]) == {group["id"].sum()}


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    groups = [
        [1, 2, 3, 10],
        [7],
        rng.normal(size=1001),
        rng.integers(0, 3, 500),
        [-1e308, 1e308, 1e308],
    ]
    rows = [
        (group_id, float(value))
        for group_id, values in enumerate(groups)
        for value in values
    ] + [(0, None), (9, None)]
    probabilities = (0, 0.5, 0.75, 1)
    ranks_df = ordering.rank_distinct_values(
        create_local_df(spark, rows, "group int, x double"), ["group"], "x"
    )
    actual = sorted(
        ranks_df.groupBy("group").agg(*map(ordering.quantile, probabilities)).collect()
    )
    for row, values in zip(actual[:-1], groups[:-1], strict=True):
        assert row[1:] == pytest.approx(np.quantile(values, probabilities))
    assert actual[-1][1:] == (-1e308, 1e308, 1e308, 1e308)


def test_salted_lookup_join_matches_inner_join_on_skewed_key(spark):
    df = spark.range(5000).withColumn("key", greatest(col("id") - 4000, lit(0)))
    lookup_df = spark.range(500).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    assert sorted(salted_lookup_join(df, lookup_df, "key", "id").collect()) == sorted(
        df.join(lookup_df, "key").collect()
    )


@pytest.mark.parametrize(
    ("counts", "train", "validation", "test"),
    [
        ({0: 265, 1: 730}, {0: 159, 1: 438}, {0: 53, 1: 146}, {0: 53, 1: 146}),
        ({0: 2, 1: 2}, {0: 1, 1: 1}, {0: 0, 1: 1}, {0: 1, 1: 0}),
        ({1: 1}, {1: 0}, {1: 0}, {1: 1}),
        ({}, {}, {}, {}),
    ],
)
def test_compute_split_sizes(counts, train, validation, test):
    assert sampling.compute_split_sizes(counts) == {
        "train": train,
        "validation": validation,
        "test": test,
    }


def test_splits_are_exact_stratified_and_independent_of_partitioning(spark):
    games_df = spark.range(995).select(
        col("id").alias("appid"), (col("id") < 730).cast("int").alias("is_successful")
    )
    rows = sorted(sampling.assign_splits(games_df).collect())
    assert rows == sorted(
        sampling.assign_splits(games_df.orderBy(desc("appid")).repartition(3)).collect()
    )
    assert rows != sorted(sampling.assign_splits(games_df, seed=7).collect())

    split_sizes = Counter((row.split, row.is_successful) for row in rows)
    assert [
        split_sizes[split, label] for split in sampling.SPLITS for label in (1, 0)
    ] == [438, 159, 146, 53, 146, 53]
    assert all((row.fold is not None) == (row.split == "train") for row in rows)
    for labels in ((0,), (1,), (0, 1)):
        fold_sizes = Counter(
            row.fold
            for row in rows
            if row.split == "train" and row.is_successful in labels
        )
        assert (
            sorted(fold_sizes) == [0, 1, 2, 3, 4]
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
    assert (
        abs(np.corrcoef(range(995), [row.split == "test" for row in rows])[0, 1]) < 0.1
    )


@pytest.mark.parametrize("size", [0, 100, 900])
def test_sample_selects_games_with_lowest_hashes(spark, size):
    sorted_appids = sorted(
        range(500),
        key=lambda appid: md5(f"{sampling.SEED}:{appid}".encode()).hexdigest(),
    )
    sample_flags = dict(
        sampling.mark_sample(spark.range(500).toDF("appid"), size).collect()
    )
    assert sample_flags == {
        appid: rank < size for rank, appid in enumerate(sorted_appids)
    }
