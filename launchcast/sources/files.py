"""Readers and writers: Parquet for intermediate tables, CSV and JSON for external inputs and outputs.

Writers overwrite previous Spark output and raise ``FileExistsError`` if the path contains anything else.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    from_json,
    inline,
    lit,
    regexp_replace,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from launchcast.functions.columns import quote
from launchcast.functions.json_values import cast_variant_fields
from launchcast.functions.text import trim_white_space
from launchcast.operators.records import parse_valid_json_objects
from launchcast.sources import storage
from launchcast.sources.cell_types import with_inferred_types
from launchcast.sources.csv_records import split_into_records

# Standard CSV: embedded quotes are escaped by doubling, and a backslash is a literal character.
_CSV_CELL_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# An explicit line separator prevents Spark from rewriting carriage returns inside fields.
_CSV_OPTIONS = _CSV_CELL_OPTIONS | {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back, so downstream steps do not recompute it."""
    _writer(frame, path).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_csv(frame: DataFrame, path: str) -> None:
    """Write CSV with a header. Arrays and maps are serialized as JSON; null and ``''`` become empty fields."""
    columns = [
        (
            to_json(quote(field.name)).alias(field.name)
            if _is_nested(field)
            else quote(field.name)
        )
        for field in frame.schema
    ]
    _writer(frame.select(*columns), path).options(**_CSV_OPTIONS, emptyValue="").csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files that share a header. ``schema`` selects columns by name; if omitted, types are inferred.

    Supports LF and CRLF line endings, byte order marks and multiline fields, and reads even a single file in parallel.
    Integers may have a trailing ``.0``. Empty or malformed JSON in an array or map column becomes an empty collection.
    """
    header, parse_rows = _open_csv(spark, path)
    if schema is None:
        return with_inferred_types(
            parse_rows(StructType([StructField(name, StringType()) for name in header]))
        )
    header = header or schema.names
    if missing_columns := [name for name in schema.names if name not in header]:
        raise ValueError(f"{path} has no column {', '.join(missing_columns)}.")
    parser_types = {
        field.name: field.dataType
        for field in schema
        if not _is_nested(field) and not _is_integral(field)
    }
    parsed_df = parse_rows(
        StructType(
            [StructField(name, parser_types.get(name, StringType())) for name in header]
        )
    )
    return parsed_df.select(
        *[
            quote(field.name) if field.name in parser_types else _decode_column(field)
            for field in schema
        ]
    )


def write_json_lines(frame: DataFrame, path: str) -> None:
    """Write one JSON object per row, including null fields."""
    _writer(frame, path).json(path, ignoreNullFields=False)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines, skipping lines that are not JSON objects. A type mismatch nulls the field but keeps the row."""
    records = parse_valid_json_objects(
        read_lines(spark, path), "record", trim_white_space(col("line"))
    )
    return records.select(*cast_variant_fields(col("record"), schema))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the single string column of ``lines``, one row per line."""
    _writer(lines, path).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a single ``line`` column."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def write_json_document(single_row_df: DataFrame, path: str) -> None:
    """Write a single-row DataFrame to a directory containing one JSON document."""
    write_json_lines(single_row_df.repartition(1), path)


def read_json_document(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a compact or pretty-printed JSON document as a single-row DataFrame."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def _writer(frame: DataFrame, path: str) -> DataFrameWriter:
    if not storage.contains_only_spark_output(frame.sparkSession, path):
        raise FileExistsError(
            f"{path} holds files that no job wrote, so it is not replaced."
        )
    return frame.write.mode("overwrite")


def _open_csv(
    spark: SparkSession, path: str
) -> tuple[list[str], Callable[[StructType], DataFrame]]:
    """Return the CSV column names and a function that parses the rows, given a schema with exactly those columns."""
    text_df = spark.read.text(path, lineSep="\n")
    first_line = text_df.first()
    # Use the built-in reader for Spark-written files that are too small to split, which avoids an extra pass.
    has_large_files = text_df.rdd.getNumPartitions() > len(text_df.inputFiles())
    if not first_line or (
        storage.is_complete(spark, path)
        and not has_large_files
        and first_line.value[-1:] != "\r"
    ):
        reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
        return reader.csv(path).columns, partial(reader.csv, path)

    header, records = split_into_records(text_df)
    # Rename empty and duplicate column names the same way as Spark's CSV reader.
    lowercase_names = [name.lower() for name in header]
    column_names = [
        (
            name
            if name and lowercase_names.count(lowercase_names[i]) == 1
            else f"{name or '_c'}{i}"
        )
        for i, name in enumerate(header)
    ]

    def parse_rows(schema: StructType) -> DataFrame:
        # Prepend an empty field, because the parser strips a leading byte order mark from each task's first record.
        type_names = ["string", *(field.dataType.simpleString() for field in schema)]
        padded_schema = ", ".join(
            f"_{i} {type_name}" for i, type_name in enumerate(type_names)
        )
        parsed_record = from_csv(
            concat(lit(","), "text"), padded_schema, _CSV_CELL_OPTIONS
        )
        return (
            records.select(inline(array(parsed_record))).drop("_0").toDF(*schema.names)
        )

    return column_names, parse_rows


def _is_integral(field: StructField) -> bool:
    return isinstance(field.dataType, IntegralType)


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | MapType)


def _decode_column(field: StructField) -> Column:
    if _is_integral(field):
        return (
            regexp_replace(quote(field.name), r"\.0*\z", "")
            .try_cast(field.dataType)
            .alias(field.name)
        )
    empty_json = "[]" if isinstance(field.dataType, ArrayType) else "{}"
    decoded = [
        from_json(json_col, field.dataType)
        for json_col in (col(quote(field.name)), lit(empty_json))
    ]
    return coalesce(*decoded).alias(field.name)
