"""Salted joins for skewed data, where a single join key may account for a third of all rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from launchcast.sources.storage import materialize

ROWS_PER_SLICE = 256
MAX_HOT_KEYS = 100_000


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    spread_by: str,
    keep_all: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a materialized ``skewed_df`` to ``other_df`` using :func:`salt_hot_keys`.

    If ``keep_all`` is true, unmatched rows of ``skewed_df`` are kept.
    """
    salted_df, replicated_df = salt_hot_keys(
        skewed_df, other_df, key, spread_by, counts
    )
    return replicated_df.join(
        salted_df.hint("merge"), [key, "_slice"], "right" if keep_all else "inner"
    ).drop("_slice")


def salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    spread_by: str,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join on ``key`` with the salt column ``_slice`` added as an extra join key.

    Rows with a hot key are distributed across salt buckets by a hash of ``spread_by``. Only hot keys are replicated in
    ``other_df``, once per bucket. The bucket size grows with the table so that at most ``MAX_HOT_KEYS`` keys are hot,
    and those keys are broadcast. Pass ``counts``, a materialized table with each key's row ``count``, to avoid
    recomputing it.
    """
    is_frequent = col("count") > ROWS_PER_SLICE
    if counts is None:
        counts = materialize(skewed_df.groupBy(key).count().filter(is_frequent))
    frequent_keys_df = counts.select(key, "count").filter(is_frequent)
    bucket_size = max(
        ROWS_PER_SLICE,
        (frequent_keys_df.agg(F.sum("count")).first()[0] or 0) / MAX_HOT_KEYS,
    )
    hot_keys_df = frequent_keys_df.filter(col("count") > bucket_size).select(
        key, ceil(col("count") / bucket_size).alias("_slice")
    )
    skewed_df, other_df = (
        df.join(broadcast(hot_keys_df), key, "left") for df in (skewed_df, other_df)
    )

    n_buckets = coalesce("_slice", lit(1))
    salted_df = skewed_df.withColumn("_slice", pmod(xxhash64(spread_by), n_buckets))
    return salted_df, other_df.withColumn(
        "_slice", explode(sequence(lit(0), n_buckets - 1))
    )
