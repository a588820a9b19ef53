"""Reshape DataFrames from wide to long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode, transform

from launchcast.functions.columns import array_literal, quote


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name: str = "feature",
) -> DataFrame:
    """Unpivot numeric ``columns`` into rows of ``id_columns``, ``name``, a 0-based ``position`` and ``value``."""
    # A higher-order function breaks whole-stage code generation. Without that break, a wide projection and the
    # explode loop are fused into one method that is too large for the JVM to compile.
    values = transform(array(*map(quote, columns)), lambda value: value.cast("double"))
    names = array_literal(columns, "string")
    exploded = df.select(*id_columns, posexplode(values).alias("position", "value"))
    return exploded.select(
        *id_columns, names[col("position")].alias(name), "position", "value"
    )
