"""Rates, distributions and correlations of the catalog. Each query reads only the feeds that it needs."""

from pyspark.sql import DataFrame, SparkSession
from launchcast.plans.inputs import load_catalog
from launchcast.plans.reports import charts

MAIN_NUMERIC_COLUMNS = (
    "price_usd",
    "positive_review_ratio",
    "total_reviews",
    "owners_mid",
    "n_achievements",
    "description_len_words",
)


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles, whiskers and outliers of prices up to 100 USD, grouped by success label."""
    return _build_chart_table(charts.PRICE_BOXES, spark, data_dir)


def ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 25-bin histogram of the positive review ratio, grouped by success label."""
    return _build_chart_table(charts.RATIO_HISTOGRAM, spark, data_dir)


def success_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release count and success rate per year from 2015 to 2025. Games without reviews count as failures."""
    return _build_chart_table(charts.BY_YEAR, spark, data_dir)


def success_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success rate, review ratio and review volume of labelled games by release month."""
    return _build_chart_table(charts.BY_MONTH, spark, data_dir)


def success_by_language_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success rate of labelled games, grouped into six bins by number of supported languages."""
    return _build_chart_table(charts.BY_LANGUAGES, spark, data_dir)


def success_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 12 most common genres by success rate, with the overall rate as a baseline."""
    return _build_chart_table(charts.BY_GENRE, spark, data_dir)


def success_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most common user tags by success rate, with the overall rate as a baseline."""
    return _build_chart_table(charts.BY_TAG, spark, data_dir)


def prerelease_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of eight pre-release features and the success label."""
    return _build_chart_table(charts.PRERELEASE_CORRELATIONS, spark, data_dir)


def outcome_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate post-release outcomes with success. They leak the target, so models must not use them."""
    return _build_chart_table(charts.OUTCOME_CORRELATIONS, spark, data_dir)


def _build_chart_table(
    chart: charts.Chart, spark: SparkSession, data_dir: str
) -> DataFrame:
    return chart.table(load_catalog(spark, data_dir, *chart.columns))
