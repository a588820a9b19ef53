"""Running totals and exact quantiles over groups of any size.

A window partitioned by label or model would sort a third of the table in one task, and Spark's exact ``percentile``
keeps all values of a group in one task's memory. Instead, rows are range-partitioned into roughly equal parts. Each
partition sums its own rows, and only its subtotal is propagated to later partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    first,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
)

from launchcast.functions.columns import alias_columns
from launchcast.sources.storage import materialize

RANGE_ID_COLUMN = "_range"


def partition_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add ``RANGE_ID_COLUMN``, which is non-decreasing along ``order_by`` within a group.

    Spark determines range boundaries by sampling. The result is materialised so that every consumer and every retried
    task sees the same boundaries.
    """
    return materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            RANGE_ID_COLUMN, spark_partition_id()
        )
    )


def add_partitioned_running_totals(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add running totals to the output of :func:`partition_by_range`. ``order_by`` must have no ties within a group.

    For each entry in ``sum_exprs``, ``<name>`` is the group's cumulative sum up to and including the current row, and
    ``total_<name>`` is the sum over the whole group.
    """
    subtotals = partitioned_df.groupBy(*group_cols, RANGE_ID_COLUMN).agg(
        *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
    )
    group_window = Window.partitionBy(*group_cols).orderBy(RANGE_ID_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {name: F.sum(name).over(preceding_window) for name in sum_exprs}
    totals = {f"total_{name}": F.sum(name).over(full_window) for name in sum_exprs}
    # Prepend the sum of the preceding partitions to each partition as a header row to avoid a join.
    header_rows = subtotals.select(
        *group_cols,
        RANGE_ID_COLUMN,
        struct(*alias_columns(offsets | totals)).alias("_head"),
    )

    header = col("_head")
    running_window = (
        Window.partitionBy(RANGE_ID_COLUMN, *group_cols)
        .orderBy(header.isNull(), *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(
            when(header.isNull(), sum_exprs[name]).otherwise(header[name])
        ).over(running_window)
        for name in sum_exprs
    }
    return (
        partitioned_df.unionByName(header_rows, allowMissingColumns=True)
        .repartitionById(max(1, partitioned_df.rdd.getNumPartitions()), RANGE_ID_COLUMN)
        .withColumns(
            running_totals
            | {name: first(header[name]).over(running_window) for name in totals}
        )
        .filter(header.isNull())
        .drop("_head", RANGE_ID_COLUMN)
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Range-partition the rows, then apply :func:`add_partitioned_running_totals`."""
    return add_partitioned_running_totals(
        partition_by_range(df, group_cols, order_by), group_cols, order_by, sum_exprs
    )


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], column: str, *aggregates: Column
) -> DataFrame:
    """Rank a column's distinct non-null values within each group, computing any ``aggregates`` per value.

    Each ``value`` has a ``rank`` among the group's ``total_rank`` distinct values and a row count ``n``. ``seen`` is
    the cumulative count of rows at or below it, out of the group's ``total_seen`` rows.
    """
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*group_cols, col(column).cast("double").alias("value"))
        .agg(count("*").alias("n"), *aggregates)
    )
    return add_running_totals(
        counts, group_cols, ["value"], {"seen": col("n"), "rank": lit(1)}
    )


def quantile(share: float) -> Column:
    """Return an aggregate for the exact, linearly interpolated quantile of a :func:`rank_distinct_values` group."""
    position = (col("total_seen") - 1) * share
    lower, upper = (
        F.min(when(col("seen") > index, col("value")))
        for index in (floor(position), ceil(position))
    )
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def medians(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of a column for each group with non-null values."""
    return (
        rank_distinct_values(df, group_cols, column)
        .groupBy(*group_cols)
        .agg(quantile(0.5).alias("median"))
    )
