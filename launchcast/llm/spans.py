"""Merge and remove half-open spans ``[start, end)`` of a document's bytes or lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
    zip_with,
)

from launchcast.functions.columns import evaluate_once
from launchcast.llm.corpus import IDENTITY_COLUMNS, join_annotations, checkpoint

SPAN_BYTES = 32


def with_spans(docs: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add each document's ``spans`` from ``spans_df``, merged by :func:`merge_spans`, defaulting to an empty array."""
    joined_df = join_annotations(
        docs,
        checkpoint(merge_spans(spans_df, *IDENTITY_COLUMNS)),
        SPAN_BYTES * size("spans"),
    )
    return joined_df.withColumn("spans", coalesce("spans", array()))


def merge_spans(spans_df: DataFrame, *key_columns: str) -> DataFrame:
    """Merge overlapping or adjacent spans and return a sorted ``spans`` array for each key."""
    window = Window.partitionBy(*key_columns).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.select(
            *key_columns,
            "start",
            "end",
            (col("start") > prev_max_end).alias("after_gap")
        )
        .withColumn(
            "gaps",
            count_if("after_gap").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*key_columns, "gaps")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*key_columns)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def total_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` outside ``spans``, which must be sorted and disjoint."""
    segments = _slice_outside_spans(
        text.cast("binary"),
        spans,
        length,
        lambda *args: substring(*args).cast("string"),
    )
    return (
        when(size(spans) > 0, array_join(segments, "")).otherwise(text).cast("binary")
    )


def remove_line_spans(text: Column, spans: Column) -> Column:
    """Return ``text`` without the lines in ``spans``, which must be sorted and disjoint."""
    segments = _slice_outside_spans(split(text, "\n"), spans, size, F.slice)
    return when(size(spans) > 0, array_join(flatten(segments), "\n")).otherwise(text)


def _slice_outside_spans(
    sequence: Column, spans: Column, size_fn: Callable, slice_fn: Callable
) -> Column:
    def slice_gaps(values: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size_fn(values))
        return zip_with(
            starts, ends, lambda start, end: slice_fn(values, start + 1, end - start)
        )

    return evaluate_once(sequence, slice_gaps)
