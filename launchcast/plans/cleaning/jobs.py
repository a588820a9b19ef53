"""Jobs for the cleaning stage."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from launchcast.operators import distributions, quality, rates
from launchcast.plans.inputs import get_feed_paths, load_catalog
from launchcast.sources.storage import materialize
from launchcast.sources.workspace import Workspace

CATALOG = "catalog"
CLEANING_REPORTS = {
    "catalog_summary": distributions.catalog_summary,
    "catalog_labels": rates.label_shares,
    "catalog_most_missing": quality.most_missing,
}

log = logging.getLogger(__name__)


def clean_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the four feeds into the catalog, write it for downstream stages, and generate its reports.

    ``data_dir`` contains either the feed tables or the output files of a collection run.
    """
    workspace = Workspace.open(spark, out_dir, "cleaning")
    return write_catalog(
        workspace,
        partial(load_catalog, spark, data_dir),
        get_feed_paths(spark, data_dir),
    )


def write_catalog(
    workspace: Workspace, loader: Callable[[], DataFrame], source_paths: Sequence[str]
) -> DataFrame:
    """Write the catalog and its reports, and record a fingerprint of the ``source_paths`` it is loaded from."""
    with workspace.making(CATALOG, source_paths):
        catalog = workspace.write(CATALOG, loader())
    workspace.report(
        {
            name: partial(summarize, catalog)
            for name, summarize in CLEANING_REPORTS.items()
        }
    )
    return catalog


def get_or_build_catalog(
    workspace: Workspace, data_dir: str, *columns: str
) -> DataFrame:
    """Return ``appid`` and ``columns`` from the workspace's catalog, building it from the feeds if it is missing.

    If the feeds have changed since the catalog was written, a standalone job logs a warning and uses the stale catalog.
    """
    if not workspace.has(CATALOG):
        return materialize(load_catalog(workspace.spark, data_dir, *columns))
    if changed_sources := workspace.changed_sources(CATALOG):
        log.warning(
            "The catalog in %s is out of date with %s: run the stages again.",
            workspace.folder,
            changed_sources,
        )
    return workspace.read(CATALOG).select(*dict.fromkeys(["appid", *columns]))
