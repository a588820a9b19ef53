"""Streaming job that maintains the most recent reviews for each game."""

from pyspark.sql import DataFrame, SparkSession

from launchcast.operators import reviews
from launchcast.operators.cleaning import prepare_reviews
from launchcast.sources.tables import stream_table
from launchcast.sources.workspace import Workspace
from launchcast.streaming.runner import foreach_batch_writer, run

RECENT_REVIEWS_TABLE = "recent_reviews"


def stream_recent_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the 30 most recent English reviews per game, handling late and duplicate arrivals.

    The stored review lists are the only state. Duplicates of a retained review are removed on merge, and duplicates of
    an evicted review are too old to re-enter the list, so previously seen review IDs need not be tracked.
    """
    workspace = Workspace.open(spark, out_dir, "recent-reviews")
    reviews_stream = reviews.filter_usable_reviews(
        stream_table(spark, data_dir, "user_reviews")
    )
    table = workspace.keyed_table(
        RECENT_REVIEWS_TABLE, reviews.newest_per_game(reviews_stream).schema, "appid"
    )

    def merge_batch(batch_id: int, batch_df: DataFrame) -> None:
        existing_df = table.read(before=batch_id, keys=batch_df.select("appid"))
        table.merge(batch_id, reviews.merge_latest_reviews(batch_df, existing_df))

    run(
        foreach_batch_writer(
            reviews_stream, merge_batch, reduce=reviews.newest_per_game
        ),
        workspace,
        RECENT_REVIEWS_TABLE,
        every,
    )
    return prepare_reviews(reviews.to_reviews_feed(table.read()))
