"""Chart table definitions for the descriptive report, shared by the queries and the report job."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from launchcast.operators import distributions, rates
from launchcast.operators.cleaning import labelled, unknown_as_failure

# Maximum price in USD included in the box plot.
PRICE_CAP = 100

# Columns for the two correlation charts: pre-release features and post-release counts.
PRERELEASE_FEATURES = (
    "price_usd",
    "n_supported_languages",
    "n_achievements",
    "n_screenshots_api",
    "n_movies",
    "n_dlc",
    "description_len_words",
    "n_tags",
)
HEAVY_TAILED_OUTCOMES = ("owners_mid", "total_reviews", "ccu", "recommendations_total")


class Chart(NamedTuple):
    """A chart's non-label input columns (``facts``), null label handling (``games``) and aggregation (``figures``)."""

    facts: tuple[str, ...]
    games: Callable[[DataFrame], DataFrame]
    figures: Callable[[DataFrame], DataFrame]

    @property
    def columns(self) -> tuple[str, ...]:
        """All catalog columns that the chart reads."""
        return (*self.facts, "is_successful")

    def table(self, catalog: DataFrame) -> DataFrame:
        """Compute the chart's table from a catalog."""
        return self.figures(self.games(catalog))


def _price_box_stats(games: DataFrame) -> DataFrame:
    return distributions.boxes_by_label(
        games.filter(col("price_usd") <= PRICE_CAP), "price_usd"
    )


def _outcome_correlations(games: DataFrame) -> DataFrame:
    columns = [
        *(f"log_{name}" for name in HEAVY_TAILED_OUTCOMES),
        "positive_review_ratio",
        "is_successful",
    ]
    return distributions.correlations(
        distributions.with_logarithms(games, HEAVY_TAILED_OUTCOMES), columns
    )


SUMMARY = Chart(
    ("release_year", "price_usd", "positive_review_ratio", "total_reviews"),
    unknown_as_failure,
    distributions.catalog_summary,
)
PRICE_BOXES = Chart(("price_usd",), unknown_as_failure, _price_box_stats)
RATIO_HISTOGRAM = Chart(
    ("positive_review_ratio",),
    labelled,
    partial(distributions.histogram_by_label, column="positive_review_ratio"),
)
BY_YEAR = Chart(("release_year",), unknown_as_failure, rates.rate_by_year)
BY_MONTH = Chart(
    ("release_month", "total_reviews", "positive_review_ratio"),
    labelled,
    rates.rate_by_month,
)
BY_LANGUAGES = Chart(("n_supported_languages",), labelled, rates.rate_by_language_band)
BY_GENRE = Chart(
    ("genres",),
    unknown_as_failure,
    partial(
        rates.rate_by_element, list_column="genres", name="genre", min_count=20, top=12
    ),
)
BY_TAG = Chart(
    ("store_user_tags",),
    unknown_as_failure,
    partial(
        rates.rate_by_element,
        list_column="store_user_tags",
        name="tag",
        min_count=30,
        top=20,
    ),
)
PRERELEASE_CORRELATIONS = Chart(
    PRERELEASE_FEATURES,
    unknown_as_failure,
    partial(
        distributions.correlations, columns=(*PRERELEASE_FEATURES, "is_successful")
    ),
)
OUTCOME_CORRELATIONS = Chart(
    (*HEAVY_TAILED_OUTCOMES, "positive_review_ratio"),
    unknown_as_failure,
    _outcome_correlations,
)
