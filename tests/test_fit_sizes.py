"""Tests for task counts in iterative model fitting."""

from launchcast.learning import batches, clusters, terms
from launchcast.learning.terms import TagVectors, WordCounts, filter_tagged_games
from launchcast.sources.tables import create_local_df
from tests.support import assert_same_rows


def test_task_count_plateaus_until_tasks_reach_max_size():
    row_counts = (0, 9000, 900_000, 3_600_000, 25_000_000)
    assert [batches.fit_task_count(n_rows, 3000) for n_rows in row_counts] == [
        1,
        3,
        32,
        32,
        100,
    ]


def test_caps_partition_count_for_cluster_and_topic_fits(spark, monkeypatch):
    for module in (terms, clusters):
        monkeypatch.setattr(module, "TAG_VECTORS_WORTH_A_TASK", 1)
    monkeypatch.setattr(terms, "TEXTS_WORTH_A_TASK", 1)
    rows = [(n, [f"tag{n}"], "castle siege") for n in range(60)]
    games_df = create_local_df(
        spark,
        rows,
        "appid bigint, store_user_tags array<string>, short_description string",
    )
    vectors = TagVectors.fit(filter_tagged_games(games_df))
    word_counts = WordCounts.fit(games_df, create_local_df(spark, [], "word string"))
    materialized_dfs = (
        vectors.games,
        clusters._deduplicate_vectors(vectors),
        word_counts.games,
    )
    assert [df.rdd.getNumPartitions() for df in materialized_dfs] == [32] * 3


def test_limits_concurrent_kmeans_runs_to_fit_in_memory(spark, monkeypatch):
    rows = [
        (n, [f"tag{n % 7}", f"tag{n % 5}"])
        for n in range(20 * spark.sparkContext.defaultParallelism)
    ]
    vectors = TagVectors.fit(
        filter_tagged_games(
            create_local_df(spark, rows, "appid bigint, store_user_tags array<string>")
        )
    )
    expected = clusters.cluster_games(vectors, n_starts=4).toArrow()
    active_fits = []
    concurrency_levels = []
    original_fit = clusters.KMeans.fit

    def fit_spy(kmeans, deduplicated_df):
        active_fits.append(kmeans)
        concurrency_levels.append(len(active_fits))
        try:
            return original_fit(kmeans, deduplicated_df)
        finally:
            active_fits.pop()

    monkeypatch.setattr(clusters.KMeans, "fit", fit_spy)
    monkeypatch.setattr(clusters, "MAX_CACHED_VECTORS_PER_CORE", 40)
    assert_same_rows(clusters.cluster_games(vectors, n_starts=4), expected)
    assert len(concurrency_levels) == 4 and max(concurrency_levels) <= 2
