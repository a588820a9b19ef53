"""Job that writes the full descriptive report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from launchcast.plans.cleaning.jobs import get_or_build_catalog
from launchcast.plans.reports import charts
from launchcast.sources.workspace import Workspace

REPORT_CHARTS = {
    "summary": charts.SUMMARY,
    "price_box_stats": charts.PRICE_BOXES,
    "success_by_month": charts.BY_MONTH,
    "ratio_histogram": charts.RATIO_HISTOGRAM,
    "success_by_year": charts.BY_YEAR,
    "success_by_language_bin": charts.BY_LANGUAGES,
    "success_by_genre": charts.BY_GENRE,
    "success_by_tag": charts.BY_TAG,
    "prerelease_correlations": charts.PRERELEASE_CORRELATIONS,
    "outcome_correlations": charts.OUTCOME_CORRELATIONS,
}


def describe_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every chart table from the same catalog snapshot, and return a one-row summary."""
    workspace = Workspace.open(spark, out_dir, "report")
    catalog = get_or_build_catalog(
        workspace,
        data_dir,
        *[column for chart in REPORT_CHARTS.values() for column in chart.columns]
    )
    return workspace.report(
        {name: partial(chart.table, catalog) for name, chart in REPORT_CHARTS.items()}
    )["summary"]
