"""A compressed file format for the token ids of a corpus.

The format is a directory of three Parquet tables, so it works on any storage backend and is safe under task retries:

- ``code``: the codeword ``length`` of each ``id``, which defines the canonical Huffman code.
- ``blocks``: runs of whole documents in ``doc_id`` order. Each block stores their ``doc_ids`` and ``n_tokens``, the
  encoded ``bits``, and ``checkpoints`` (the bit offset of every 256th id). A block can be decoded independently from
  any checkpoint. ``part`` is its partition id and ``start_in_part`` is its token offset within that partition.
- ``parts``: the global token offset of each partition, as ``part_start``. This table is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    crc32,
    explode,
    spark_partition_id,
)

from launchcast.llm.batches import (
    Shared,
    to_binary_array,
    lengths_to_offsets,
    iter_chunks,
    flatten_bytes,
)
from launchcast.llm.corpus import fits_broadcast, store
from launchcast.llm.huffman import HuffmanCode
from launchcast.llm.tokens import ID_TYPE, Vocabulary, tokenize

CODE_SCHEMA = "id bigint, length bigint"
BLOCK_SCHEMA = """part int, start_in_part bigint, doc_ids array<bigint>, n_tokens array<bigint>,
    checkpoints array<bigint>, bits binary"""
PART_SCHEMA = "part int, part_start bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    max_code_bits: int = 18,
    block_tokens: int = 1 << 18,
) -> None:
    """Tokenize ``docs`` and write the ids to a new directory at ``path``, Huffman-encoded by corpus-wide frequency.

    Null or empty text produces only the end-of-document id. Every row is written: null ``doc_id`` values sort last, and
    ties are broken by the checksum of the token ids. A document longer than ``block_tokens`` gets its own block. Other
    columns are dropped.
    """
    spark = docs.sparkSession
    vocab_size = vocabulary.size()
    id_type = np.min_scalar_type(vocab_size - 1)
    tokens = store(
        tokenize(docs, vocabulary, id_type).withColumn("checksum", crc32("ids")),
        "tokens",
    )

    code = HuffmanCode.from_counts(
        *_count_token_ids(tokens, id_type, vocab_size), max_code_bits
    )
    code_lengths = spark.createDataFrame(
        pa.table({"id": code.ids, "length": code.lengths}), CODE_SCHEMA
    )
    code_lengths.coalesce(1).write.parquet(f"{path}/code")
    shared_code = Shared(spark, code)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for chunk in iter_chunks(batches, "ids", block_tokens * id_type.itemsize):
            ids = flatten_bytes(chunk["ids"])[0].view(id_type)
            bits, checkpoints = shared_code.value.encode(ids)
            list_columns = {
                "doc_ids": chunk["doc_id"],
                "n_tokens": chunk["n_tokens"],
                "checkpoints": pa.array(checkpoints),
            }
            list_columns = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
            yield pa.record_batch(
                {
                    "part": chunk["part"][:1],
                    "start_in_part": [start],
                    **list_columns,
                    "bits": [bits],
                }
            )
            start += len(ids)

    sort_keys = [asc_nulls_last("doc_id"), "checksum"]
    sorted_tokens = (
        tokens.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    sorted_tokens.mapInArrow(encode_blocks, BLOCK_SCHEMA).write.parquet(
        f"{path}/blocks"
    )

    doc_lengths = _read_parquet(spark, path, "blocks", BLOCK_SCHEMA).select(
        "part", explode("n_tokens").alias("n")
    )
    part_start = F.sum("n").over(Window.orderBy("part")) - col("n")
    parts = (
        doc_lengths.groupBy("part")
        .agg(F.sum("n").alias("n"))
        .select("part", part_start.alias("part_start"))
    )
    parts.write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids`` (as ``ID_TYPE``)."""
    code_lengths = _read_parquet(spark, path, "code", CODE_SCHEMA).toArrow()
    shared_code = Shared(
        spark,
        HuffmanCode(code_lengths["id"].to_numpy(), code_lengths["length"].to_numpy()),
    )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            offsets = lengths_to_offsets(block["n_tokens"].values.to_numpy())
            ids = shared_code.value.decode(
                block["bits"].as_py(),
                block["checkpoints"].values.to_numpy(),
                offsets[-1],
            )
            documents = {
                "doc_id": block["doc_ids"].values,
                "start": block["part_start"].as_py()
                + block["start_in_part"].as_py()
                + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids.astype(ID_TYPE, copy=False), offsets),
            }
            yield pa.record_batch(documents)

    blocks = _read_parquet(spark, path, "blocks", BLOCK_SCHEMA)
    parts = _read_parquet(spark, path, "parts", PART_SCHEMA)
    blocks_with_offsets = blocks.join(
        broadcast(parts) if fits_broadcast(parts) else parts, "part"
    )
    return blocks_with_offsets.mapInArrow(
        decode_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _count_token_ids(
    tokens: DataFrame, id_type: np.dtype, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in iter_chunks(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(chunk["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    ids, counts = (
        tokens.select("ids")
        .mapInArrow(count_ids, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
        .toArrow()
        .columns
    )
    return ids.to_numpy(), counts.to_numpy()


def _read_parquet(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{name}")
