"""Per-game review aggregations. The table can be heavily skewed, so none of them collects all of a game's reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_set,
    concat,
    count,
    dense_rank,
    desc,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from launchcast.functions.arrays import null_to_empty_array
from launchcast.functions.text import char_count

REVIEW_LANGUAGE = "english"
REVIEWS_PER_GAME = 30

# The relative rank error is about 1 / accuracy, a tenth of the 1% tolerance guaranteed for the length statistics.
LENGTH_SKETCH_ACCURACY = 1000


def filter_usable_reviews(
    reviews: DataFrame, language: str = REVIEW_LANGUAGE
) -> DataFrame:
    """Return reviews in ``language`` with non-null text. Empty strings are kept."""
    is_usable = (col("lang") == language) & col("review").isNotNull()
    return reviews.filter(is_usable).select(
        "appid", "created_at", "review_id", "review"
    )


def newest_per_game(reviews: DataFrame, limit: int = REVIEWS_PER_GAME) -> DataFrame:
    """Collect each game's latest reviews into ``newest`` as ``(created_at, review_id, review)``, newest first.

    The limit is applied in each task before the single shuffle. Duplicate reviews share a dense rank, so they count
    once towards the limit, and are deduplicated in the aggregation.
    """
    rank = dense_rank().over(
        Window.partitionBy("appid").orderBy(desc("created_at"), desc("review_id"))
    )
    latest_reviews = reviews.withColumn("place", rank).filter(col("place") <= limit)
    unique_reviews = collect_set(struct("created_at", "review_id", "review"))
    return latest_reviews.groupBy("appid").agg(
        sort_array(unique_reviews, asc=False).alias("newest")
    )


def merge_latest_reviews(
    incoming: DataFrame, existing: DataFrame, limit: int = REVIEWS_PER_GAME
) -> DataFrame:
    """Merge two outputs of :func:`newest_per_game`, returning only the games that ``incoming`` adds or changes."""
    previous = col("before")
    merged = F.slice(
        array_distinct(
            sort_array(concat("newest", null_to_empty_array(previous)), asc=False)
        ),
        1,
        limit,
    )
    return (
        incoming.join(existing.withColumnRenamed("newest", "before"), "appid", "left")
        .withColumn("newest", when(previous.isNull(), col("newest")).otherwise(merged))
        .filter(~col("newest").eqNullSafe(previous))
        .drop("before")
    )


def to_reviews_feed(latest_reviews: DataFrame) -> DataFrame:
    """Convert the output of :func:`newest_per_game` to the raw reviews feed schema: ``appid`` and an array of texts."""
    return latest_reviews.select("appid", col("newest.review").alias("reviews"))


def compute_review_length_stats(reviews: DataFrame) -> DataFrame:
    """Compute review length statistics per game: exact count, mean and max, and approximate median and p90."""
    lengths = reviews.select(
        "appid", "review_id", char_count(col("review")).alias("length")
    ).distinct()
    percentiles = percentile_approx("length", [0.5, 0.9], LENGTH_SKETCH_ACCURACY)
    return lengths.groupBy("appid").agg(
        count("*").alias("n_reviews"),
        avg("length").alias("mean_length"),
        percentiles[0].alias("median_length"),
        percentiles[1].alias("p90_length"),
        F.max("length").alias("max_length"),
    )
