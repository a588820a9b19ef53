"""Corpus table schemas, and the join and storage helpers shared by corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, inline, lit, xxhash64

from launchcast.functions.columns import quote
from launchcast.sources.storage import materialize, materialize_as_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

IDENTITY_COLUMNS = ("_doc", "_version")
IDENTITY_SCHEMA = "_doc bigint, _version bigint"
MAX_ID = 2**63 - 1

MAX_BROADCAST_BYTES = 32 << 20
ROW_BYTES = 64


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, applying its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def identity() -> list[Column]:
    """Return expressions for ``IDENTITY_COLUMNS``, the non-null composite key that identifies and orders documents."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(MAX_ID)).alias("_doc"),
        xxhash64(text_or_empty()).alias("_version"),
    ]


def with_struct_fields(
    frame: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct with ``field_names`` into columns, evaluating it only once however its fields are used."""
    other_cols = [
        quote(name) for name in frame.columns if name.lower() not in field_names
    ]
    return frame.select(*other_cols, inline(array(struct_col)))


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a large DataFrame as compressed, columnar Parquet on shared storage until the application ends."""
    materialized = materialize_as_parquet(frame, purpose)
    # Spark retains its most recent query, so run a small one to let the write's resources be released.
    materialized.isEmpty()
    _trigger_spark_cleanup(frame.sparkSession)
    return materialized


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of small rows to shared storage for as long as it is in use."""
    materialized = materialize(frame)
    _trigger_spark_cleanup(frame.sparkSession)
    return materialized


def fits_broadcast(materialized: DataFrame, extra_row_bytes: Column | int = 0) -> bool:
    """Check whether a materialized DataFrame can be broadcast, at ``ROW_BYTES + extra_row_bytes`` per row."""
    return (
        materialized.agg(F.sum(lit(ROW_BYTES) + extra_row_bytes)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    extra_row_bytes: Column | int = 0,
    how: str = "left",
) -> DataFrame:
    """Join documents to materialized annotations that have one row per ``IDENTITY_COLUMNS`` key.

    Small annotation tables are broadcast to avoid shuffling the document text.
    """
    hinted = (
        broadcast(annotations)
        if fits_broadcast(annotations, extra_row_bytes)
        else annotations.hint("merge")
    )
    return (
        docs.drop(*annotations.columns)
        .select("*", *identity())
        .join(hinted, list(IDENTITY_COLUMNS), how)
        .drop(*IDENTITY_COLUMNS)
    )


def _trigger_spark_cleanup(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection, as Spark only then frees a materialized table's shuffles and broadcasts."""
    spark._jvm.System.gc()
