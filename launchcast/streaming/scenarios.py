"""Streaming job that scores planned-game scenarios as they are submitted."""

from pyspark.sql import DataFrame, SparkSession

from launchcast.operators import scenarios
from launchcast.plans.training.publishing import load_or_publish_final_model
from launchcast.sources.tables import stream_table
from launchcast.sources.workspace import Workspace
from launchcast.streaming.runner import run

SCENARIO_VERDICTS_TABLE = "scenario_verdicts"


def stream_score_scenarios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_interval: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Score new scenarios with the published final model and append the verdicts to a table, exactly once.

    The stream is stateless. The model is pinned to ``version`` if given, otherwise to the version current at startup.
    """
    workspace = Workspace.open(spark, out_dir, "scenario-verdicts")
    model = load_or_publish_final_model(workspace, data_dir, version)
    scenarios_df = stream_table(spark, data_dir, "scenarios")
    verdicts_df = scenarios.with_verdict(
        model.score_scenarios(scenarios_df, keep=("scenario_id", "submitted_at"))
    )

    path = workspace.path(SCENARIO_VERDICTS_TABLE)
    run(
        verdicts_df.writeStream.format("parquet").option("path", path),
        workspace,
        SCENARIO_VERDICTS_TABLE,
        trigger_interval,
    )
    return spark.read.schema(verdicts_df.schema).parquet(path)
