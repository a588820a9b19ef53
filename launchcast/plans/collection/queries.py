"""Queries that extract each feed from a saved crawl and report failed or pending fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from launchcast.functions.arrays import size_or_zero
from launchcast.operators import crawl
from launchcast.operators.cleaning import flat_detail_columns
from launchcast.operators.reviews import REVIEWS_PER_GAME
from launchcast.operators.store_html import scrape_pages
from launchcast.sources.tables import read_table

SUMMARY_STATS_COLUMNS = (
    "developer",
    "publisher",
    "positive",
    "negative",
    "owners",
    "price",
    "initialprice",
    "ccu",
)


def list_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games to collect, keeping each game's first occurrence across the fully fetched listing pages."""
    return crawl.get_listed_games(read_table(spark, data_dir, "listing_pages"))


def unwrap_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted games: those whose latest details response reports success and describes a game."""
    return crawl.build_details_overview(
        crawl.get_accepted_payloads(read_table(spark, data_dir, "responses"))
    )


def unpack_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each accepted game's latest statistics response into string columns."""
    responses = read_table(spark, data_dir, "responses")
    records = crawl.build_stats_records(
        responses, crawl.get_accepted_payloads(responses)
    )
    return records.select("appid", "fetched_at", *SUMMARY_STATS_COLUMNS, "n_tags")


def scrape_store_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description, user tags and screenshot count from each game's latest store page."""
    return scrape_pages(
        crawl.get_latest_responses(
            read_table(spark, data_dir, "responses"), crawl.STORE
        )
    )


def unpack_reviews(
    spark: SparkSession, data_dir: str, reviews_per_game: int = REVIEWS_PER_GAME
) -> DataFrame:
    """Extract each accepted game's first ``reviews_per_game`` review texts (empty if it has no valid response)."""
    responses = read_table(spark, data_dir, "responses")
    records = crawl.build_review_records(
        responses, crawl.get_accepted_payloads(responses), reviews_per_game
    )
    return records.withColumn("n_reviews", size_or_zero(col("reviews")))


def resume_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending fetches of an interrupted crawl, so it can resume without repeating completed work."""
    return crawl.get_pending_fetches(
        list_games(spark, data_dir), read_table(spark, data_dir, "responses")
    )


def crawl_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed fetches for the listing and for each feed."""
    return crawl.count_failed_fetches(
        read_table(spark, data_dir, "listing_pages"),
        read_table(spark, data_dir, "responses"),
    )


def read_detail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a details file with corrupt records, returning each line's main fields or the reason it was skipped."""
    fields = ("name", "type", "price_usd", "genres", "n_screenshots_api")
    is_kept = col("outcome") == "kept"
    columns = flat_detail_columns()
    records = crawl.parse_detail_lines(read_table(spark, data_dir, "detail_lines"))
    return records.select(
        "line_no",
        "outcome",
        "appid",
        *[when(is_kept, columns[name]).alias(name) for name in fields]
    )
