"""Change detection and upserts for stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from launchcast.operators.records import first_per_key


def get_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming records that are new or strictly newer, with ``change`` set to ``inserted`` or ``updated``."""
    stored_at = col("stored_at")
    return (
        incoming.join(
            stored.select("appid", col("fetched_at").alias("stored_at")),
            "appid",
            "left",
        )
        .filter(stored_at.isNull() | (col("fetched_at") > stored_at))
        .select(
            *stored.columns,
            when(stored_at.isNull(), "inserted").otherwise("updated").alias("change")
        )
    )


def upsert_records(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, keeping the latest record per game. Ties keep the stored record."""
    combined = stored.withColumn("arrival", lit(0)).union(
        incoming.select(*stored.columns, lit(1))
    )
    return first_per_key(combined, ["appid"], [desc("fetched_at"), "arrival"]).drop(
        "arrival"
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the games that were ``added``, ``removed`` or ``changed`` in ``columns`` between two snapshots.

    The top-level columns hold the new values and the ``before`` struct holds the old ones. The comparison is null-safe.
    """
    old = before.select("appid", struct(*columns).alias("before"))
    new = after.select("appid", struct(*columns).alias("after"))
    change = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .otherwise("changed")
    )
    return (
        old.join(new, "appid", "full")
        .filter(~col("before").eqNullSafe(col("after")))
        .select("appid", change.alias("change"), "after.*", "before")
    )
