"""Stratified splits and class weights for the labelled games, and the run report that records them."""

from pyspark.sql import DataFrame, SparkSession

from launchcast.operators import run_summary, sampling
from launchcast.operators.cleaning import labelled
from launchcast.operators.features import get_feature_names
from launchcast.operators.records import join_games
from launchcast.plans.features.queries import PlainFeatures
from launchcast.plans.inputs import load_catalog
from launchcast.sources import files
from launchcast.sources.storage import materialize
from launchcast.sources.workspace import Workspace

SPLIT_TABLE = "split"
RUN_REPORT = "run_report.json"


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Assign each labelled game to a split, and each training game to one of five stratified folds."""
    return sampling.assign_splits(
        labelled(load_catalog(spark, data_dir, "is_successful")), seed
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Split the labelled games 60/20/20, stratified by label, and write the assignment for downstream stages."""
    return (
        Workspace.open(spark, out_dir, "split")
        .write(SPLIT_TABLE, stratified_folds(spark, data_dir, seed))
        .drop("fold")
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled game so that both classes have the same total weight."""
    games = materialize(labelled(load_catalog(spark, data_dir, "is_successful")))
    return games.withColumn(
        "weight", sampling.balanced_class_weight(sampling.class_counts(games))
    )


def run_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the settings, sizes and class balance of a plain-feature run as JSON, and return the saved entries."""
    features_df = PlainFeatures.load(spark, data_dir).table
    workspace = Workspace.open(spark, out_dir, "run-report")
    report_df = write_run_report(
        workspace,
        sampling.assign_splits(features_df),
        len(get_feature_names(features_df)),
    )
    return run_summary.list_settings(report_df)


def write_run_report(
    workspace: Workspace, assignment: DataFrame, n_features: int
) -> DataFrame:
    """Write the run summary as a single JSON document, then read it back and return it."""
    summary = run_summary.summarize_run(assignment, n_features)
    files.write_json_document(summary, workspace.path(RUN_REPORT))
    return files.read_json_document(
        workspace.spark, workspace.path(RUN_REPORT), summary.schema
    )


def with_splits(
    features_df: DataFrame, assignment: DataFrame | None = None
) -> DataFrame:
    """Add ``split`` and ``fold`` to a labelled feature table, and materialize it for repeated reads during training."""
    if assignment is None:
        assignment = sampling.assign_splits(features_df)
    return materialize(
        join_games(features_df, assignment.select("appid", "split", "fold"))
    )
