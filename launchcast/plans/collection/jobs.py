"""Jobs that convert a saved crawl into input files for the cleaning stage."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from launchcast.concurrency import run_concurrently
from launchcast.functions.arrays import size_or_zero
from launchcast.operators import crawl
from launchcast.operators.cleaning import Feeds
from launchcast.operators.records import filter_to_games
from launchcast.operators.reviews import REVIEWS_PER_GAME
from launchcast.operators.sampling import SEED, mark_sample
from launchcast.operators.store_html import scrape_pages
from launchcast.plans import inputs
from launchcast.plans.collection.queries import crawl_failures, list_games
from launchcast.reporting import log_table
from launchcast.sources import files, schemas, storage
from launchcast.sources.storage import materialize
from launchcast.sources.tables import read_table, create_local_df
from launchcast.sources.workspace import Workspace

TRIAL_SIZE = 100


def sample_games(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int = TRIAL_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Write a CSV sample of exactly ``limit`` games for a trial run. Return all games with a ``sampled`` flag."""
    games = mark_sample(
        materialize(list_games(spark, data_dir).drop("page")), limit, seed
    )
    workspace = Workspace.open(spark, out_dir, "sample")
    files.write_csv(
        games.filter("sampled").drop("sampled"), workspace.path(inputs.GAME_LIST_FILE)
    )
    return games


def collect_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = None,
    seed: int = SEED,
    reviews_per_game: int = REVIEWS_PER_GAME,
) -> DataFrame:
    """Write the game list and the four raw feed files from a crawl, and return the feed coverage for each game.

    The feeds only include listed games whose details are accepted. Set ``limit`` to process a sample of the list.
    Failed fetches are logged and do not fail the job.
    """
    workspace = Workspace.open(spark, out_dir, "collection")
    responses = read_table(spark, data_dir, "responses")
    games = materialize(list_games(spark, data_dir).drop("page"))
    if limit is not None:
        games = materialize(
            mark_sample(games, limit, seed).filter("sampled").drop("sampled")
        )
    accepted = materialize(
        filter_to_games(crawl.get_accepted_payloads(responses), games)
    )

    pages = crawl.get_latest_responses_for_games(accepted, responses, crawl.STORE)
    side_writers = {
        inputs.STATS_FILE: partial(
            files.write_csv,
            crawl.build_stats_records(responses, accepted).select(
                *schemas.STATS_RECORD.names
            ),
        ),
        inputs.PAGES_FILE: partial(files.write_json_lines, scrape_pages(pages)),
        inputs.REVIEWS_FILE: partial(
            files.write_json_lines,
            crawl.build_review_records(responses, accepted, reviews_per_game),
        ),
    }
    if accepted.isEmpty():
        # Skip creating side feeds, but truncate any from a previous run so stale data is not mistaken for current.
        side_writers = {
            name: write
            for name, write in side_writers.items()
            if storage.exists(spark, workspace.path(name))
        }
    writers = {
        inputs.GAME_LIST_FILE: partial(files.write_csv, games),
        inputs.DETAILS_FILE: partial(
            files.write_lines, crawl.payloads_to_json_lines(accepted)
        ),
        **side_writers,
    }
    log_failures = partial(
        log_table, "Failed fetches", crawl_failures(spark, data_dir), logging.WARNING
    )
    run_concurrently(
        spark,
        [
            log_failures,
            *[partial(write, workspace.path(name)) for name, write in writers.items()],
        ],
    )

    listed_games = files.read_csv(
        spark, workspace.path(inputs.GAME_LIST_FILE), schemas.LISTED_GAME
    )
    return _build_feed_inventory(
        listed_games, inputs.load_collected_feeds(spark, workspace.folder)
    )


def catalog_from_crawl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract feed files from a crawl and build a catalog from them, bypassing the stored feeds."""
    folder = storage.resolve_output_folder(spark, out_dir, "collection")
    collect_feeds(spark, data_dir, folder)
    return inputs.load_catalog(spark, folder)


def _build_feed_inventory(games: DataFrame, feeds: Feeds) -> DataFrame:
    def default_to_empty_df(feed: DataFrame | None) -> DataFrame:
        return (
            create_local_df(games.sparkSession, [], schemas.REVIEWS_RECORD)
            if feed is None
            else feed
        )

    feeds_by_flag = {
        "accepted": feeds.details,
        "has_stats": feeds.stats,
        "has_store_page": feeds.pages,
    }
    for flag, feed in feeds_by_flag.items():
        games = games.join(
            default_to_empty_df(feed).select("appid", lit(True).alias(flag)),
            "appid",
            "left",
        )
    review_counts = default_to_empty_df(feeds.reviews).select(
        "appid", size_or_zero(col("reviews")).alias("n_reviews")
    )
    return games.fillna(False, list(feeds_by_flag)).join(review_counts, "appid", "left")
