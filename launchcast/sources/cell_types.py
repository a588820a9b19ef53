"""Schema inference for DataFrames of string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_and, coalesce, col, posexplode, when

from launchcast.functions.columns import quote
from launchcast.functions.numbers import DECIMAL_PATTERN, finite_or_null

# Strings that are treated as null.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Convert null markers to null, and cast each column to the first of bigint, double and boolean that fits it.

    A column stays a string if no type fits all its non-null values, or if it has none. Spark's built-in inference
    supports only one null marker, and parses ``1d`` and ``Infinity`` as numbers.
    """
    cell = col("cell")
    type_checks = {
        "bigint": cell.rlike(r"\A *+[+-]?+[0-9]++ *+\z")
        & cell.try_cast("bigint").isNotNull(),
        "double": cell.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z")
        & finite_or_null(cell.try_cast("double")).isNotNull(),
        "boolean": cell.rlike(r"(?i)\A(?:true|false)\z"),
    }
    exploded_df = df.select(
        posexplode(array(*map(quote, df.columns))).alias("position", "cell")
    )
    first_valid_type = coalesce(
        *[when(bool_and(check), dtype) for dtype, check in type_checks.items()]
    )
    inferred_types = dict(
        exploded_df.filter(_is_not_missing(cell))
        .groupBy("position")
        .agg(first_valid_type)
        .collect()
    )

    def cast_column(position: int, name: str) -> Column:
        raw_col = col(quote(name))
        return (
            when(_is_not_missing(raw_col), raw_col)
            .cast(inferred_types.get(position) or "string")
            .alias(name)
        )

    return df.select(*[cast_column(*column) for column in enumerate(df.columns)])


def _is_not_missing(cell: Column) -> Column:
    return ~cell.isin(*NULL_VALUES)
