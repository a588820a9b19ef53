"""Load the feeds from stored tables or raw collection files, and build the catalog from them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from launchcast.operators import cleaning, crawl, reviews
from launchcast.operators.cleaning import Feeds
from launchcast.operators.records import current_records
from launchcast.sources import files, schemas, storage
from launchcast.sources.tables import (
    read_optional_table,
    read_table,
    create_local_df,
    table_path,
)

# Output directories of a collection run.
GAME_LIST_FILE = "games.csv"
DETAILS_FILE = "details.jsonl"
STATS_FILE = "stats.csv"
PAGES_FILE = "store_pages.jsonl"
REVIEWS_FILE = "reviews.jsonl"

FEED_TABLES = ("game_details", "game_stats", "store_pages", "user_reviews")

_STATS_DERIVED_COLUMNS = {
    *cleaning.STATS_COLUMNS,
    "price_usd",
    "total_reviews",
    "positive_review_ratio",
    "is_successful",
}


def load_latest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record for each product from the details table."""
    return cleaning.get_latest_details(read_table(spark, data_dir, "game_details"))


def load_latest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record for each game from the statistics table."""
    return current_records(read_table(spark, data_dir, "game_stats"))


def load_latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest scraped page for each game. The result is empty if the feed is missing."""
    return current_records(read_optional_table(spark, data_dir, "store_pages"))


def load_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the list of recent English review texts for each game. The result is empty if the feed is missing."""
    usable_reviews = reviews.filter_usable_reviews(
        read_optional_table(spark, data_dir, "user_reviews")
    )
    return reviews.to_reviews_feed(reviews.newest_per_game(usable_reviews))


def load_collected_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Load the feeds from raw collection files. An optional feed is ``None`` if its file is missing."""

    def read_if_exists(
        name: str, reader: Callable[[str], DataFrame]
    ) -> DataFrame | None:
        return (
            reader(f"{data_dir}/{name}")
            if storage.exists(spark, f"{data_dir}/{name}")
            else None
        )

    parsed_details = crawl.parse_detail_lines(
        files.read_lines(spark, f"{data_dir}/{DETAILS_FILE}")
    )
    return Feeds(
        details=parsed_details.filter(col("outcome") == "kept").drop("outcome"),
        stats=read_if_exists(
            STATS_FILE, lambda path: files.read_csv(spark, path, schemas.STATS_RECORD)
        ),
        pages=read_if_exists(
            PAGES_FILE,
            lambda path: files.read_json_lines(spark, path, schemas.PAGE_RECORD),
        ),
        reviews=read_if_exists(
            REVIEWS_FILE,
            lambda path: files.read_json_lines(spark, path, schemas.REVIEWS_RECORD),
        ),
    )


def get_feed_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the four feed paths that :func:`load_catalog` uses, whether or not they exist."""
    if storage.exists(spark, f"{data_dir}/{DETAILS_FILE}"):
        return [
            f"{data_dir.rstrip('/')}/{name}"
            for name in (DETAILS_FILE, STATS_FILE, PAGES_FILE, REVIEWS_FILE)
        ]
    return [table_path(data_dir, name) for name in FEED_TABLES]


def get_stop_word_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the input paths of the stop words used for topic modelling."""
    return [table_path(data_dir, "stop_words")]


def load_catalog(
    spark: SparkSession, data_dir: str, *columns: str, coming_soon: bool = False
) -> DataFrame:
    """Lazily build the catalog from a directory of feed tables or raw collection files.

    If ``columns`` are given, select only those and ``appid``, and skip feed tables that supply none of them. Spark
    cannot eliminate these joins itself, because it does not know that a feed's latest records are unique per join key.
    """

    def is_required(feed_columns: set[str] | dict[str, str]) -> bool:
        return not columns or any(name in feed_columns for name in columns)

    if storage.exists(spark, f"{data_dir}/{DETAILS_FILE}"):
        feeds = load_collected_feeds(spark, data_dir)
    else:
        feeds = Feeds(
            details=load_latest_details(spark, data_dir),
            stats=(
                load_latest_stats(spark, data_dir)
                if is_required(_STATS_DERIVED_COLUMNS)
                else None
            ),
            pages=(
                load_latest_pages(spark, data_dir)
                if is_required(cleaning.PAGE_COLUMNS)
                else None
            ),
            reviews=(
                load_latest_reviews(spark, data_dir)
                if is_required(cleaning.REVIEW_COLUMNS)
                else None
            ),
        )
    catalog = cleaning.build_catalog(feeds, coming_soon)
    return catalog.select(*dict.fromkeys(["appid", *columns])) if columns else catalog


def catalog_schema(spark: SparkSession) -> StructType:
    """Return the catalog schema without reading any feed."""
    return cleaning.build_catalog(
        Feeds(create_local_df(spark, [], schemas.DETAILS_RECORD))
    ).schema
