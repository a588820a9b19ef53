"""Group near-duplicate documents using SimHash fingerprints (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, struct
from xxhash import xxh64_intdigest

from launchcast.llm.anchors import find_hamming_pairs
from launchcast.llm.batches import (
    WHITE_SPACE,
    TokenizedChunk,
    annotate,
    byte_lookup_table,
    flatten_bytes,
)
from launchcast.llm.components import connected_components
from launchcast.llm.corpus import (
    IDENTITY_COLUMNS,
    join_annotations,
    checkpoint,
    identity,
)
from launchcast.llm.skew import salted_join

SEED = 42

_SEPARATORS = byte_lookup_table(WHITE_SPACE)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = TokenizedChunk.split(pc.ascii_lower(texts), _SEPARATORS)
    word_bytes, word_offsets = flatten_bytes(words.values)
    joined_words = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes()
    word_offsets = word_offsets + np.arange(len(word_offsets))

    rows = words.rows
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = np.flatnonzero(
        np.arange(len(rows)) < (words.bounds[:-1] + n_shingles)[rows]
    )
    rows = rows[starts]
    ends = np.minimum(starts + shingle_words, words.bounds[1:][rows])
    byte_ranges = zip(
        word_offsets[starts].data, (word_offsets[ends] - 1).data, strict=True
    )
    hashes = np.fromiter(
        (xxh64_intdigest(joined_words[start:end], SEED) for start, end in byte_ranges),
        "<u8",
        len(rows),
    )

    bin_offsets = rows * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
    ).view("<i8")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0, which is matched like any other. A group with only null ids has a null ``component_id``. Other
    columns are dropped.
    """
    members_df = _with_component_id(docs, shingle_words, max_distance)
    return members_df.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first row of each group from :func:`find_near_duplicate_groups`, with all its columns.

    If that row has exact duplicates, an arbitrary one is kept.
    """
    is_duplicate = (col("_doc") != col("first._doc")) | (
        col("_version") != col("first._version")
    )
    flags_df = (
        _with_component_id(docs, shingle_words, max_distance)
        .groupBy(*IDENTITY_COLUMNS, is_duplicate.alias("_goes"))
        .count()
    )
    flags_df = checkpoint(
        flags_df.filter(col("_goes") | (col("count") > 1)).drop("count")
    )

    unique_df = join_annotations(docs, flags_df, how="left_anti")
    repeated_keys_df = flags_df.filter(~col("_goes"))
    if repeated_keys_df.isEmpty():
        return unique_df
    exact_duplicates_df = join_annotations(
        docs, repeated_keys_df, how="left_semi"
    ).select("*", *identity())
    return unique_df.union(
        exact_duplicates_df.dropDuplicates(list(IDENTITY_COLUMNS)).drop(
            *IDENTITY_COLUMNS
        )
    )


def _with_component_id(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Label each document with the ``first`` document in its connected component.

    Fingerprints are deduplicated before comparison, so a group of exact duplicates costs no more than one document.
    """
    texts_df = docs.select("doc_id", "text", *identity())
    fingerprints_df = annotate(
        texts_df,
        "fingerprint bigint",
        lambda chunk: {"fingerprint": compute_fingerprints(chunk, shingle_words)},
    )
    fingerprints_df = checkpoint(fingerprints_df.drop("text"))
    doc_key = struct(*IDENTITY_COLUMNS, "doc_id")
    row_count = count("*").alias("count")
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(doc_key).alias("first_copy"), row_count
        )
    )

    components_df = connected_components(
        find_hamming_pairs(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    duplicates_df = distinct_df.join(components_df, "fingerprint", "left").filter(
        (col("count") > 1) | isnotnull("component")
    )
    duplicates_df = checkpoint(
        duplicates_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_df = checkpoint(
        duplicates_df.groupBy("component").agg(
            F.min("first_copy").alias("first"), row_count
        )
    )
    groups_df = salted_join(
        duplicates_df, canonical_df, "component", "fingerprint", counts=canonical_df
    ).select("fingerprint", "first")
    members_df = salted_join(
        fingerprints_df,
        groups_df,
        "fingerprint",
        "_doc",
        keep_all=True,
        counts=duplicates_df,
    )
    return members_df.withColumn("first", coalesce("first", doc_key))
