"""Batch and streaming readers for the Parquet input tables, and a helper for small local DataFrames."""

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from launchcast.sources import storage
from launchcast.sources.schemas import TABLES

MAX_FILES_PER_BATCH = 1000

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table does not exist."""
    if storage.exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    log.warning("%s has no table %s; it is taken as empty.", data_dir, name)
    return create_local_df(spark, [], TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    # The file stream source requires a directory unless the path is a glob. This glob matches a file or a directory.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(TABLES[name])
        .option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        .parquet(path_glob)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size and scans need no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
