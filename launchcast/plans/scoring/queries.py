"""Feature encoding for scenarios (planned games)."""

from pyspark.sql import DataFrame, SparkSession

from launchcast.functions.columns import alias_columns
from launchcast.operators import scenarios
from launchcast.operators.features import typical_values
from launchcast.operators.reshape import melt
from launchcast.plans.features.queries import PlainFeatures
from launchcast.sources.tables import read_table


def encode_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each scenario's form inputs as feature values in long format, skipping missing or invalid inputs."""
    feature_columns = scenarios.build_form_features()
    encoded = read_table(spark, data_dir, "scenarios").select(
        "scenario_id", *alias_columns(feature_columns)
    )
    return (
        melt(encoded, ["scenario_id"], list(feature_columns))
        .drop("position")
        .dropna(subset="value")
    )


def scenario_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full row of plain features per scenario in training order, imputing missing values with medians."""
    defaults = typical_values(PlainFeatures.load(spark, data_dir).table)
    return scenarios.build_feature_rows(
        read_table(spark, data_dir, "scenarios"), defaults
    )
