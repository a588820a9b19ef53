"""Streaming jobs that monitor a running crawl.

Responses may arrive weeks late and must still be processed, so these streams have no watermark. Their state is one
small row per game or fetch, reduced map-side before the shuffle. On a cluster, use the RocksDB state store.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    max_by,
    size,
    struct,
    when,
)

from launchcast.functions.dates import truncate_to_utc_hour
from launchcast.operators import crawl
from launchcast.sources.tables import stream_table
from launchcast.sources.workspace import Workspace
from launchcast.streaming.runner import foreach_batch_writer, run

ACCEPTED_DETAILS = "accepted_details"
GAME_PROGRESS = "game_progress"
FETCH_FAILURES = "fetch_failures"


def stream_accepted_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the accepted games table: upsert each game's latest response, or delete its row if that is rejected."""
    workspace = Workspace.open(spark, out_dir, "accepted-details")
    latest_df = latest_details(stream_table(spark, data_dir, "responses"))
    table = workspace.keyed_table(
        ACCEPTED_DETAILS, latest_df.drop("accepted").schema, "appid"
    )
    run(
        foreach_batch_writer(
            latest_df, partial(table.merge, delete_if=~col("accepted"))
        ),
        workspace,
        ACCEPTED_DETAILS,
        every,
    )
    return table.read()


def stream_complete_games(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track which feeds have arrived for each game and when it became ready for cleaning."""
    workspace = Workspace.open(spark, out_dir, "game-progress")
    progress_df = feed_progress(stream_table(spark, data_dir, "responses"))
    table = workspace.keyed_table(GAME_PROGRESS, progress_df.schema, "appid")
    run(foreach_batch_writer(progress_df, table.merge), workspace, GAME_PROGRESS, every)
    return table.read()


def stream_fetch_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts of total, failed, rate-limited and timed-out requests per feed and UTC hour."""
    workspace = Workspace.open(spark, out_dir, "fetch-failures")
    failures_df = hourly_failures(stream_table(spark, data_dir, "responses"))
    table = workspace.keyed_table(
        FETCH_FAILURES, failures_df.schema, "feed", "hour_start"
    )
    run(
        foreach_batch_writer(failures_df, table.merge), workspace, FETCH_FAILURES, every
    )
    return table.read()


def latest_details(responses: DataFrame) -> DataFrame:
    """Return the latest details response for each game, with an ``accepted`` flag.

    Rejected responses are kept in state, so a late-arriving older response cannot restore a deleted game.
    """
    details_df = crawl.with_game_payload(
        crawl.get_successful_responses(responses, crawl.DETAILS)
    )
    overview_df = crawl.build_details_overview(
        details_df.withColumn("accepted", isnotnull("payload")), "accepted", "fetch_id"
    )
    response_struct = struct(*overview_df.drop("appid", "fetch_id").columns)
    latest_df = overview_df.groupBy("appid").agg(
        max_by(response_struct, struct("fetched_at", "fetch_id")).alias("reply")
    )
    return latest_df.select("appid", "reply.*")


def feed_progress(responses: DataFrame) -> DataFrame:
    """Summarize which feeds have returned HTTP 200 for each game, with its first fetch and completion times."""
    feeds = sorted(crawl.FEEDS)
    first_fetches = (
        responses.filter(crawl.fetch_succeeded() & col("feed").isin(*feeds))
        .groupBy("appid")
        .agg(
            *[
                F.min(when(col("feed") == feed, col("fetched_at"))).alias(feed)
                for feed in feeds
            ]
        )
    )
    missing_feeds = array_compact(array(*[when(isnull(feed), feed) for feed in feeds]))
    return first_fetches.select(
        "appid",
        (len(feeds) - size(missing_feeds)).alias("n_feeds"),
        missing_feeds.alias("missing_feeds"),
        least(*feeds).alias("first_fetched_at"),
        when(size(missing_feeds) == 0, greatest(*feeds)).alias("completed_at"),
    )


def hourly_failures(responses: DataFrame) -> DataFrame:
    """Count requests and failures per feed and hour, deduplicated by ``fetch_id``."""
    n_failed = count_if(~crawl.fetch_succeeded())
    return (
        responses.select(
            "fetch_id",
            "feed",
            "status",
            truncate_to_utc_hour(col("fetched_at")).alias("hour_start"),
        )
        .dropDuplicates(["fetch_id"])
        .groupBy("feed", "hour_start")
        .agg(
            count("*").alias("n_requests"),
            n_failed.alias("n_failed"),
            count_if(col("status") == crawl.HTTP_TOO_MANY_REQUESTS).alias(
                "n_rate_limited"
            ),
            count_if(isnull("status")).alias("n_timed_out"),
            (n_failed / count("*")).alias("failure_rate"),
        )
    )
