"""Queries that parse each feed's latest records into typed columns and profile the cleaned data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode

from launchcast.functions import arrays, dates, text
from launchcast.functions.vote_maps import parse_vote_map
from launchcast.operators import cleaning, reviews
from launchcast.operators.ordering import medians
from launchcast.plans import inputs
from launchcast.sources.storage import materialize
from launchcast.sources.tables import read_table

# Maps each side feed to its record id column.
SIDE_FEEDS = {
    "game_stats": "fetch_id",
    "store_pages": "fetch_id",
    "user_reviews": "review_id",
}


def flatten_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each product's latest details record into 24 typed columns, regardless of product type."""
    return cleaning.flatten_details(inputs.load_latest_details(spark, data_dir))


def prepare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's latest statistics: counts, owner range, USD prices and tag votes."""
    return cleaning.prepare_stats(inputs.load_latest_stats(spark, data_dir))


def prepare_store_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's latest store page with its description length."""
    return cleaning.prepare_store_pages(inputs.load_latest_pages(spark, data_dir))


def recent_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's 30 most recent English reviews, newest first, with their count and mean length."""
    return cleaning.prepare_reviews(inputs.load_latest_reviews(spark, data_dir))


def tag_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game and user tag, with its vote count."""
    votes = explode(parse_vote_map(col("tags"))).alias("tag", "votes")
    return inputs.load_latest_stats(spark, data_dir).select("appid", votes)


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's release date as raw text, a parsed date and calendar parts."""
    release_text = col("release_date.date")
    return (
        inputs.load_latest_details(spark, data_dir)
        .select(
            "appid",
            release_text.alias("release_text"),
            dates.parse_release_date(release_text).alias("release_date"),
        )
        .withColumns(dates.calendar_parts(col("release_date")))
    )


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's supported languages and their count."""
    return (
        inputs.load_latest_details(spark, data_dir)
        .select(
            "appid", text.language_list(col("supported_languages")).alias("languages")
        )
        .withColumn("n_supported_languages", arrays.size_or_zero(col("languages")))
    )


def plain_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's full detailed description with markup stripped, plus character and word counts."""
    plain_text = col("plain_text")
    return (
        inputs.load_latest_details(spark, data_dir)
        .select(
            "appid", text.strip_markup(col("detailed_description")).alias("plain_text")
        )
        .withColumns(
            {
                "n_chars": text.char_count(plain_text),
                "n_words": text.word_count(plain_text),
            }
        )
    )


def success_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each game in the statistics feed. Success requires at least 500 reviews, at least 80% of them positive."""
    return cleaning.compute_review_outcomes(inputs.load_latest_stats(spark, data_dir))


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the catalog in one row: game counts per label, release year range, and mean and median price."""
    games = materialize(
        inputs.load_catalog(
            spark, data_dir, "is_successful", "release_year", "price_usd"
        )
    )
    label = col("is_successful")
    return games.select(
        count("*").alias("n_games"),
        count_if(label == 1).alias("n_successful"),
        count_if(label == 0).alias("n_unsuccessful"),
        count_if(label.isNull()).alias("n_unlabelled"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        avg("price_usd").alias("mean_price"),
    ).withColumn("median_price", medians(games, [], "price_usd").scalar())


def approx_review_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length statistics over all English reviews per game, with an approximate median and 90th percentile."""
    return reviews.compute_review_length_stats(
        reviews.filter_usable_reviews(read_table(spark, data_dir, "user_reviews"))
    )
