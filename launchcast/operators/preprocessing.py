"""Median imputation and standardisation. Fit and transform are separate to prevent leakage from held-out games."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_pop, when

from launchcast.functions.columns import array_literal, quote
from launchcast.operators.ordering import medians
from launchcast.operators.reshape import melt


class ScalerParams(NamedTuple):
    """The mean and standard deviation used to standardise a column; None if it had no training values."""

    mean: float | None
    deviation: float | None


def compute_column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``feature``, ``position`` and the exact ``median`` for each column with non-null values."""
    medians_df = medians(melt(df, [], columns), ["position"], "value")
    feature_name = array_literal(columns, "string")[col("position")]
    return medians_df.select(feature_name.alias("feature"), "position", "median")


def fit_medians(train_df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column in ``columns`` order, or None for a column without values."""
    fitted = {
        row.feature: row.median
        for row in compute_column_medians(train_df, columns).collect()
    }
    return {name: fitted.get(name) for name in columns}


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Convert the given columns to double and replace nulls with their fill values."""
    return df.withColumns(
        {
            name: coalesce(quote(name), _double_literal(value))
            for name, value in fill_values.items()
        }
    )


def fit_scaler_params(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, ScalerParams]:
    """Compute each column's mean and population standard deviation. Constant columns get a deviation of 1."""
    is_constant = F.min("value") == F.max("value")
    moments = (
        melt(train_df, [], columns)
        .groupBy("position")
        .agg(
            when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
            when(is_constant, 1.0).otherwise(stddev_pop("value")).alias("deviation"),
        )
    )
    fitted = {
        row.position: ScalerParams(row.mean, row.deviation) for row in moments.collect()
    }
    return {
        name: fitted.get(position, ScalerParams(None, None))
        for position, name in enumerate(columns)
    }


def standardize(df: DataFrame, scaler_params: Mapping[str, ScalerParams]) -> DataFrame:
    """Standardise the given columns using their fitted mean and standard deviation."""
    scaled = {
        name: (col(quote(name)) - _double_literal(mean)) / _double_literal(stddev)
        for name, (mean, stddev) in scaler_params.items()
    }
    return df.withColumns(scaled)


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")
