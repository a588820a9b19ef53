"""Build the catalog from the four raw feeds: one typed, labelled row per released game.

Each feed is shuffled once, by ``appid``, to deduplicate it; the joins reuse that partitioning. Text is parsed after
deduplication to avoid parsing stale records.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from launchcast.functions import arrays, dates, labels, numbers, text
from launchcast.functions.columns import alias_columns
from launchcast.functions.vote_maps import VOTE_MAP_TYPE, parse_vote_map
from launchcast.operators.records import current_records, join_games

PRODUCT_TYPE = "game"

# Names and types of the columns that each optional feed adds to the catalog.
STATS_COLUMNS = {
    "developer": "string",
    "publisher": "string",
    "positive": "bigint",
    "negative": "bigint",
    "userscore": "double",
    "owners_min": "bigint",
    "owners_max": "bigint",
    "owners_mid": "double",
    "average_forever": "double",
    "average_2weeks": "double",
    "median_forever": "double",
    "median_2weeks": "double",
    "stats_price_usd": "double",
    "stats_initialprice_usd": "double",
    "ccu": "bigint",
    "tag_dict": VOTE_MAP_TYPE,
    "n_tags": "bigint",
}
PAGE_COLUMNS = {
    "store_description": "string",
    "store_user_tags": "array<string>",
    "n_screenshots_scraped": "bigint",
    "description_len_chars": "bigint",
    "description_len_words": "bigint",
}
REVIEW_COLUMNS = {
    "reviews": "array<string>",
    "n_reviews_scraped": "bigint",
    "avg_review_len": "double",
}

PLAYTIME_COLUMNS = (
    "average_forever",
    "average_2weeks",
    "median_forever",
    "median_2weeks",
)

# Columns that default to 0 when the record is missing or the value cannot be parsed.
ZERO_IF_MISSING = (
    "positive",
    "negative",
    "n_screenshots_scraped",
    "n_reviews_scraped",
    "avg_review_len",
)


@dataclass(frozen=True)
class Feeds:
    """The catalog's raw input feeds, each with at most one record per game. Only ``details`` is required."""

    details: DataFrame
    stats: DataFrame | None = None
    pages: DataFrame | None = None
    reviews: DataFrame | None = None


def resolve_product_id(appid: Column, store_appid: Column) -> Column:
    """Return the requested id, falling back to the store's id if it is null or 0."""
    return when(appid != 0, appid).otherwise(store_appid)


def get_latest_details(raw_details: DataFrame) -> DataFrame:
    """Return the latest details record for each resolved product id. Records without an id are dropped."""
    resolved = raw_details.withColumn(
        "appid", resolve_product_id(col("appid"), col("store_appid"))
    )
    return current_records(resolved.filter(col("appid").isNotNull()))


def flatten_details(records: DataFrame) -> DataFrame:
    """Flatten nested details records into 24 typed columns."""
    return records.select(*flat_detail_columns().values())


@cache
def flat_detail_columns() -> dict[str, Column]:
    """Return the :func:`flatten_details` expressions by name. Cached because they are immutable and slow to build."""

    def flag_or_false(path: str) -> Column:
        return coalesce(col(path), lit(False))

    columns = {
        "appid": col("appid"),
        "name": col("name"),
        "type": col("type"),
        "is_free": flag_or_false("is_free"),
        "price_usd": numbers.list_price(col("is_free"), col("price_overview.initial")),
        "required_age": numbers.null_to_zero(numbers.parse_count(col("required_age"))),
        "n_supported_languages": arrays.size_or_zero(
            text.language_list(col("supported_languages"))
        ),
        "supports_windows": flag_or_false("platforms.windows"),
        "supports_mac": flag_or_false("platforms.mac"),
        "supports_linux": flag_or_false("platforms.linux"),
        "genres": arrays.extract_field(col("genres"), "description"),
        "categories": arrays.extract_field(col("categories"), "description"),
        "n_achievements": numbers.null_to_zero(
            numbers.parse_count(col("achievements.total"))
        ),
        "n_screenshots_api": arrays.size_or_zero(col("screenshots")),
        "n_movies": arrays.size_or_zero(col("movies")),
        "n_dlc": arrays.size_or_zero(col("dlc")),
        "metacritic_score": numbers.parse_number(col("metacritic.score")),
        "release_date": dates.parse_release_date(col("release_date.date")),
        "coming_soon": flag_or_false("release_date.coming_soon"),
        "developers": arrays.null_to_empty_array(col("developers")),
        "publishers": arrays.null_to_empty_array(col("publishers")),
        "short_description": col("short_description"),
        "detailed_description_raw": col("detailed_description"),
        "recommendations_total": numbers.parse_number(col("recommendations.total")),
    }
    return dict(zip(columns, alias_columns(columns), strict=True))


def prepare_stats(records: DataFrame) -> DataFrame:
    """Parse the string fields of stats records into counts, an owner range, dollar prices and tag votes."""
    return records.select("appid", *_typed_stats_columns())


@cache
def _typed_stats_columns() -> list[Column]:
    owners_min, owners_max, owners_mid = numbers.parse_range(col("owners"))
    tag_votes = parse_vote_map(col("tags"))
    return alias_columns(
        {
            "developer": text.empty_to_null(col("developer")),
            "publisher": text.empty_to_null(col("publisher")),
            "positive": numbers.parse_count(col("positive")),
            "negative": numbers.parse_count(col("negative")),
            "userscore": numbers.parse_number(col("userscore")),
            "owners_min": owners_min,
            "owners_max": owners_max,
            "owners_mid": owners_mid,
            **{name: numbers.parse_number(col(name)) for name in PLAYTIME_COLUMNS},
            "stats_price_usd": numbers.cents_to_dollars(col("price")),
            "stats_initialprice_usd": numbers.cents_to_dollars(col("initialprice")),
            "ccu": numbers.parse_count(col("ccu")),
            "tag_dict": tag_votes,
            "n_tags": arrays.size_or_zero(tag_votes),
        }
    )


def prepare_store_pages(records: DataFrame) -> DataFrame:
    """Rename scraped page columns to match the catalog and add description lengths."""
    return records.select(
        "appid",
        col("description").alias("store_description"),
        col("user_tags").alias("store_user_tags"),
        col("n_screenshots").alias("n_screenshots_scraped"),
        text.char_count(col("description")).alias("description_len_chars"),
        text.word_count(col("description")).alias("description_len_words"),
    )


def prepare_reviews(records: DataFrame) -> DataFrame:
    """Return each game's review texts with their count and mean length."""
    return records.select(
        "appid",
        "reviews",
        arrays.size_or_zero(col("reviews")).alias("n_reviews_scraped"),
        arrays.mean_length(col("reviews")).alias("avg_review_len"),
    )


def compute_review_outcomes(
    stats_records: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols``, review counts and the label of each raw stats record. Invalid counts become 0."""
    counts = {
        name: numbers.null_to_zero(numbers.parse_count(col(name)))
        for name in ("positive", "negative")
    }
    return stats_records.select(
        "appid", *passthrough_cols, *alias_columns(counts)
    ).select("*", *_reception_columns())


def build_catalog(feeds: Feeds, coming_soon: bool = False) -> DataFrame:
    """Build the 56-column catalog of released games, or of upcoming games if ``coming_soon`` is set."""
    games = flatten_details(feeds.details).filter(
        (col("type") == PRODUCT_TYPE) & (col("coming_soon") == coming_soon)
    )
    for records, prepare, columns in (
        (feeds.stats, prepare_stats, STATS_COLUMNS),
        (feeds.pages, prepare_store_pages, PAGE_COLUMNS),
        (feeds.reviews, prepare_reviews, REVIEW_COLUMNS),
    ):
        if records is None:
            games = games.selectExpr(
                "*",
                *[
                    f"CAST(NULL AS {dtype}) AS {name}"
                    for name, dtype in columns.items()
                ],
            )
        else:
            games = join_games(games, prepare(records), "left")

    filled = games.fillna(0, list(ZERO_IF_MISSING)).withColumn(
        "price_usd", coalesce("price_usd", "stats_price_usd")
    )
    return filled.select(
        "*",
        *_reception_columns(),
        *alias_columns(dates.calendar_parts(col("release_date"))),
    )


def labelled(games: DataFrame) -> DataFrame:
    """Filter to games with a non-null ``is_successful`` label."""
    return games.filter(col("is_successful").isNotNull())


def unknown_as_failure(games: DataFrame) -> DataFrame:
    """Fill null labels with 0, so games without reviews count as unsuccessful."""
    return games.withColumn("is_successful", numbers.null_to_zero(col("is_successful")))


@cache
def _reception_columns() -> list[Column]:
    return alias_columns(labels.review_label_columns(col("positive"), col("negative")))
