import pytest
from pyspark.sql.functions import col, spark_partition_id

from launchcast.llm import skew
from tests.llm.corpora import row_multiset


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("keep_all", "max_hot_keys"), [(False, 100_000), (True, 25)])
def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(
    spark, monkeypatch, keep_all, max_hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    skewed_df = spark.range(30_000).withColumn("key", col("id") % 2 * col("id") % 1000)
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS value")
    joined_df = skew.salted_join(skewed_df, lookup_df, "key", "id", keep_all)
    expected_df = skewed_df.join(lookup_df, "key", "left" if keep_all else "inner")
    assert row_multiset(joined_df, "id", "key", "value") == row_multiset(
        expected_df, "id", "key", "value"
    )
    assert max(row_multiset(joined_df.select(spark_partition_id())).values()) < 7500
