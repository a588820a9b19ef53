"""Tests that results do not change when an executor's shuffle files and cached blocks are lost."""

import pytest

from launchcast.plans.discovery.queries import tag_neighbors
from launchcast.plans.training.splits import stratified_folds
from tests.support import assert_same_rows


def lose_shuffle_files_and_caches(spark) -> None:
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("query", [stratified_folds, tag_neighbors])
def test_results_survive_executor_loss_during_and_after_query(
    spark, tiny_dir, monkeypatch, query
):
    baseline_df = query(spark, tiny_dir)
    expected = baseline_df.toArrow()
    original_checkpoint = type(baseline_df).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        lose_shuffle_files_and_caches(spark)
        return checkpointed_df

    monkeypatch.setattr(type(baseline_df), "checkpoint", checkpoint_with_executor_loss)
    assert_same_rows(query(spark, tiny_dir), expected)
    assert_same_rows(baseline_df, expected)
