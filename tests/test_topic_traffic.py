"""Tests for the amount of data collected to the driver in each topic model training pass."""

import numpy as np

from launchcast.learning import batches
from launchcast.learning.terms import WordCounts
from launchcast.learning.topics import TopicModel


def test_executor_merge_collects_one_matrix_per_pass_and_matches_driver_merge(
    spark, monkeypatch
):
    counts_expr = "transform(sequence(0, 4), n -> struct(int(id * 3 + n) AS position, 1D AS value)) AS counts"
    games_df = spark.range(320, numPartitions=32).selectExpr("id AS appid", counts_expr)
    word_counts = WordCounts(games_df, [f"word{n}" for n in range(1000)])
    collected_tables = []
    original_to_arrow = type(games_df).toArrow
    monkeypatch.setattr(
        type(games_df),
        "toArrow",
        lambda df: collected_tables.append(original_to_arrow(df))
        or collected_tables[-1],
    )

    executor_merged_model = TopicModel.fit(word_counts, n_passes=1)
    monkeypatch.setattr(batches, "MAX_NUMBERS_TO_DRIVER", 10**9)
    driver_merged_model = TopicModel.fit(word_counts, n_passes=1)
    assert [table.num_rows for table in collected_tables] == [1, 32]
    np.testing.assert_array_equal(
        executor_merged_model.word_weights, driver_merged_model.word_weights
    )
