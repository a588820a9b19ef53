"""Helpers for processing a text column on executors in size-bounded chunks, each a flat byte array."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from launchcast.llm.corpus import text_or_empty, with_struct_fields

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 13

WHITE_SPACE = b"\t\n\v\f\r "


class Shared:
    """A broadcast value serialized along with its class, so executors do not need the package installed."""

    def __init__(self, spark: SparkSession, value: object) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        """The value, deserialized once per task."""
        return pickle.loads(self._pickled.value)

    def release(self) -> None:
        """Destroy the broadcast. Call this only after all results that depend on it are materialized."""
        self._pickled.destroy()


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split an array of any dtype at ``offsets``, returning each slice as one binary value."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def chunk_slices(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` each. An oversized value gets its own slice."""
    offsets, start = flatten_bytes(values)[1], 0
    while start < len(values):
        end_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(end_by_size, start + 1), start + CHUNK_ROWS)
        yield slice(start, end)
        start = end


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks by applying :func:`chunk_slices` to ``column``."""
    return (
        batch[rows]
        for batch in batches
        if batch.num_rows
        for rows in chunk_slices(batch[column], max_bytes)
    )


def annotate(
    docs: DataFrame, schema: str, annotate_chunk: Callable[[pa.Array], dict]
) -> DataFrame:
    """Add the ``schema`` columns by calling ``annotate_chunk`` on each text chunk. Only the text is sent to Python."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(spark_schema))

    @arrow_udf(spark_schema)
    def annotate_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in chunk_slices(texts):
                yield pa.record_batch(
                    annotate_chunk(texts[rows]), arrow_schema
                ).to_struct_array()

    return with_struct_fields(docs, annotate_texts(text_or_empty()), spark_schema.names)


@dataclass(frozen=True)
class TokenizedChunk:
    """The words of a chunk of texts. The words of text ``i`` are ``values[bounds[i] : bounds[i + 1]]``."""

    values: pa.BinaryArray
    bounds: np.ndarray
    starts: np.ndarray
    """The byte offset of each word within its text."""

    @classmethod
    def split(cls, texts: pa.Array, separators: np.ndarray) -> Self:
        """Tokenize texts on ``separators``, given as a :func:`byte_lookup_table`."""
        data, text_offsets = flatten_bytes(texts)
        is_word_byte = ~np.frombuffer(
            data.tobytes().translate(separators.tobytes()), bool
        )
        continues_word = np.concatenate(
            [[False], is_word_byte[:-1] & is_word_byte[1:], [False]]
        )
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[: len(data)])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1 : len(data) + 1]) + 1
        bounds = np.searchsorted(starts, text_offsets)
        values = to_binary_array(data[is_word_byte], lengths_to_offsets(ends - starts))
        return cls(
            values, bounds, starts - np.repeat(text_offsets[:-1], np.diff(bounds))
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
