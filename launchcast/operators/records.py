"""Deduplication, join and JSON parsing helpers for keyed records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    try_parse_json,
    try_variant_get,
    when,
)

from launchcast.functions.columns import evaluate_once

NUM_SALT_BUCKETS = 1024
MAX_BROADCAST_KEYS = 1_000_000

_END_OF_TEXT_SENTINEL = "launchcast: end of text"


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, ranked by ``order_by``, with a 1-based ``rank`` column.

    Spark plans this as a window group limit on both sides of the shuffle. Each input task shuffles at most ``limit``
    rows per key, so even a hot key covering a third of the table does not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ranked by ``order_by``. Unused columns are still pruned from the scan."""
    return top_per_key(df, keys, order_by, 1).drop("rank")


def current_records(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each game, breaking timestamp ties by the highest ``fetch_id``."""
    return first_per_key(fetches, ["appid"], [desc("fetched_at"), desc("fetch_id")])


def join_games(games: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join two tables that each have one row per ``appid``.

    Without the hint, Spark collects a side to the driver and broadcasts it whenever its estimated size is small, and
    estimates for stored tables use the compressed file size. A sort-merge join stays on the executors and can spill.
    """
    return games.join(other.hint("merge"), "appid", how)


def filter_to_games(latest_records: DataFrame, games: DataFrame) -> DataFrame:
    """Filter the output of :func:`current_records` to ``games``, which must be unique on ``appid``.

    The inner join is deliberate. Spark would push a semi join below the per-key limit, shuffling every outdated
    fetch of a hot key to a single task.
    """
    return latest_records.join(games.select("appid"), "appid")


def filter_by_keys(df: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``stored_keys``, broadcasting the keys if there are few enough."""
    keys = (
        broadcast(stored_keys)
        if stored_keys.count() <= MAX_BROADCAST_KEYS
        else stored_keys
    )
    return df.join(keys, stored_keys.columns, "left_semi")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Inner-join a skewed ``df`` to ``lookup_df``, which has one row per key, using a salted join key.

    The salt is a hash of ``spread_by``. Each lookup row is replicated only for the salt values that occur with its
    key, so only hot keys incur the replication cost.
    """
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), lit(NUM_SALT_BUCKETS)))
    replicated_lookup = (
        salted.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted.join(replicated_lookup, [join_key, "_salt"]).drop("_salt")


def with_json_object(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse ``text`` into the ``VARIANT`` column ``name``, which is null unless the text is exactly one JSON object.

    Duplicate keys keep their last value. Spark only exposes this as a session setting, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def extract_single_value(values: Column) -> Column:
        is_single_value = (
            try_variant_get(values, "$[1]", "string") == _END_OF_TEXT_SENTINEL
        )
        return when(is_single_value, try_variant_get(values, "$[0]", "variant"))

    # Spark stops parsing after the first JSON value. Wrap the text in an array so that trailing content is rejected.
    wrapped = try_parse_json(
        concat(lit("["), text, lit(f',"{_END_OF_TEXT_SENTINEL}"]'))
    )
    parsed = when(text.rlike(r"\A\s*+\{"), evaluate_once(wrapped, extract_single_value))
    # Generator output is not inlined into downstream filters, so the explode ensures each text is parsed once.
    return df.withColumn(name, explode(array(parsed)))


def parse_valid_json_objects(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Apply :func:`with_json_object` and drop rows whose text is not a valid JSON object."""
    return with_json_object(df, name, text).filter(col(name).isNotNull())
