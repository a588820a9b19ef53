"""Parallel record splitting for CSV files whose quoted fields may contain line breaks.

Spark's multiline CSV reader assigns each file to one task, because a task that starts mid-file cannot tell whether it
is inside quotes. This module reads the files as plain lines instead. Each line preserves or toggles the quote state,
according to its quote parity, or resets it, since a quote in the middle of an unquoted field is a literal character.
These transitions compose, so one summary per split determines the initial state of every split. Continuation lines are
then shuffled to the split where their record starts. The text of a split with only single-line records is not
shuffled. Neither is most of any other split: after a reset, record boundaries are known and lines are merged map-side.
"""

import csv
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from launchcast.functions.columns import alias_columns
from launchcast.sources.storage import materialize, materialize_as_parquet

MAX_BROADCAST_SPLITS = 100_000

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNCLOSED_CELL_PREFIX = rf'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}'
_OPENS_QUOTED_CELL_PATTERN = rf"\A{_UNCLOSED_CELL_PREFIX}\z"
_CONTINUES_QUOTED_CELL_PATTERN = (
    rf'\A{_QUOTED_TEXT}(?:"[^,]*+,{_UNCLOSED_CELL_PREFIX})?+\z'
)

_SPLIT_KEYS = ["file", "split"]


class CsvRecords(NamedTuple):
    """The shared header of a set of CSV files (empty for empty files) and the raw ``text`` of their data records."""

    header: list[str]
    rows: DataFrame


def split_into_records(text_df: DataFrame) -> CsvRecords:
    """Assemble the LF-delimited lines of a Spark text scan into CSV records.

    A record may end with LF, CRLF or end of file. Byte order marks and blank lines outside quoted fields are dropped.
    Raises ``ValueError`` if the headers differ or a file ends inside a quoted field.
    """
    # Materialize the lines, because Spark recomputes the splits on every scan based on the available executors.
    indexed_lines = _index_lines(text_df).withColumn("joined", lit(None).cast("string"))
    nullable_schema = StructType(
        [StructField(field.name, field.dataType) for field in indexed_lines.schema]
    )
    materialized_df = materialize_as_parquet(
        indexed_lines.mapInArrow(_merge_lines_within_splits, nullable_schema),
        "csv-lines",
    )
    lines = materialized_df.filter(isnull("joined")).drop("joined")
    splits = materialize(_summarize_splits(lines))
    n_splits, truncated_file = splits.agg(
        count("*"), F.min(when(col("ends_file_inside"), col("file")))
    ).first()
    if truncated_file:
        raise ValueError(f"{truncated_file} ends inside a quoted cell.")
    if n_splits <= MAX_BROADCAST_SPLITS:
        splits = broadcast(splits)

    header_splits = splits.filter(
        (col("split") == 0) | (col("begins_inside") & (col("earlier_home") == 0))
    )
    headers = (
        _records(lines, header_splits)
        .filter("is_header")
        .select("text")
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise ValueError(
            f"The files have different headers: {headers[0].text!r} and {headers[1].text!r}."
        )
    header = next(csv.reader(row.text for row in headers), [])
    merged_records = _strip_line_endings(
        materialized_df.select(col("joined").alias("text"))
    )
    return CsvRecords(
        header,
        merged_records.union(
            _records(lines, splits).filter(~col("is_header")).select("text")
        ),
    )


def _index_lines(text_df: DataFrame) -> DataFrame:
    """Tag each line with its position and whether it ``resets`` the quote state to unquoted, then ``flips`` it."""
    text = col("value")
    position_cols = {
        "file": col("_metadata.file_path"),
        "split": col("_metadata.file_block_start"),
    }
    has_quotes = text.contains('"')
    ends_in_quotes = {
        "opens": has_quotes & text.rlike(_OPENS_QUOTED_CELL_PATTERN),
        "stays": ~has_quotes | text.rlike(_CONTINUES_QUOTED_CELL_PATTERN),
    }
    lines = text_df.select(
        *alias_columns(
            position_cols
            | ends_in_quotes
            | {"line": monotonically_increasing_id(), "text": text}
        )
    )
    transition_cols = {
        "resets": col("opens") == col("stays"),
        "flips": col("opens").cast("int"),
    }
    return lines.withColumns(transition_cols | {"is_empty": col("text").isin("", "\r")})


def _merge_lines_within_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Collapse the lines between known record boundaries in a split into one row with only ``joined`` populated."""
    for batch in batches:
        resets, flips, row_indices = (
            np.asarray(batch["resets"]),
            np.asarray(batch["flips"]),
            np.arange(batch.num_rows),
        )
        is_split_start = np.append(
            True,
            pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in _SPLIT_KEYS
                )
            ),
        )
        split_start, last_reset = (
            np.maximum.accumulate(np.where(mask, row_indices, -1))
            for mask in (is_split_start, resets)
        )
        total_flips = np.cumsum(flips)
        record_ends = np.flatnonzero(
            (last_reset >= split_start)
            & ((total_flips - (total_flips - flips)[last_reset]) % 2 == 0)
        )

        is_merged = np.zeros(batch.num_rows, bool)
        if (in_same_split := np.diff(split_start[record_ends]) == 0).any():
            is_merged[record_ends[0] + 1 : record_ends[-1] + 1] = np.repeat(
                in_same_split, np.diff(record_ends)
            )
            records = pa.ListArray.from_arrays(np.int32(record_ends + 1), batch["text"])
            record_texts = pc.binary_join(
                records, pa.scalar("\n", batch["text"].type)
            ).filter(in_same_split)
            null_columns = [
                pa.nulls(len(record_texts), column.type)
                for column in batch.columns[:-1]
            ]
            yield pa.record_batch([*null_columns, record_texts], batch.schema.names)
        yield pa.record_batch(batch.filter(~is_merged).columns, batch.schema.names)


def _cumulative_quote_state(order: WindowSpec) -> dict[str, Column]:
    """Compose the transitions up to the current row. From an unquoted start, ``flips`` is 1 if it ends in quotes."""
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_flips = F.sum("flips").over(running_window)
    flips_before_reset = last(
        when(col("resets"), total_flips - col("flips")), ignorenulls=True
    ).over(running_window)
    return {
        "resets": flips_before_reset.isNotNull(),
        "flips": (total_flips - coalesce(flips_before_reset, lit(0))) % 2,
    }


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return one row per split, indicating whether it ``begins_inside`` a quoted field.

    If so, the continued record starts in split ``earlier_home``, and ``first_end`` is its last line if it ends here.
    """
    summaries = (
        lines.withColumns(
            _cumulative_quote_state(Window.partitionBy(*_SPLIT_KEYS).orderBy("line"))
        )
        .groupBy(*_SPLIT_KEYS)
        .agg(
            max_by("resets", "line").alias("resets"),
            max_by("flips", "line").alias("flips"),
            bool_or("opens").alias("any_opens"),
            F.min(when(~col("stays"), col("line"))).alias("first_end"),
            F.min(when(~col("is_empty") & (col("split") == 0), col("line"))).alias(
                "header_line"
            ),
        )
    )
    file_window = Window.partitionBy("file").orderBy("split")
    # A field still open at the end of a split started in that split, unless one record spans the entire split.
    origin_split = when(~col("begins_inside") | isnotnull("first_end"), col("split"))
    return (
        summaries.withColumns(_cumulative_quote_state(file_window))
        .withColumn("begins_inside", lag("flips", default=0).over(file_window) == 1)
        .withColumn(
            "ends_file_inside",
            (col("flips") == 1) & lead("split").over(file_window).isNull(),
        )
        .withColumn(
            "earlier_home",
            F.max(origin_split).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("resets", "flips")
    )


def _records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Assemble the records of the given splits, returning their ``text`` and an ``is_header`` flag."""
    enriched_lines = lines.join(splits, _SPLIT_KEYS).withColumn(
        "is_header", expr("line <=> header_line")
    )
    has_multiline_records = col("begins_inside") | col("any_opens")
    single_line_records = enriched_lines.filter(~has_multiline_records).select(
        "text", "is_header"
    )

    continues_previous_split = col("begins_inside") & (
        col("line") <= coalesce("first_end", "line")
    )
    origin_window = Window.partitionBy("file", "home").orderBy("split", "line")
    is_record_start = lag("flips", default=0).over(origin_window) == 0
    sorted_lines = sort_array(collect_list(struct("split", "line", "text")))
    merged_records = (
        enriched_lines.filter(has_multiline_records)
        .withColumn(
            "home",
            when(continues_previous_split, col("earlier_home")).otherwise(col("split")),
        )
        .withColumns(_cumulative_quote_state(origin_window))
        .withColumn("record", count_if(is_record_start).over(origin_window))
        .groupBy("file", "home", "record")
        .agg(
            array_join(sorted_lines["text"], "\n").alias("text"),
            bool_or("is_header").alias("is_header"),
        )
        .select("text", "is_header")
    )
    return _strip_line_endings(single_line_records.union(merged_records))


def _strip_line_endings(records: DataFrame) -> DataFrame:
    """Drop empty records and strip a trailing carriage return from ``text``."""
    text = col("text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return records.filter(~text.isin("", "\r")).withColumn("text", stripped_text)
