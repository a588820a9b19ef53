"""Exact substring deduplication: remove long substrings seen earlier in the corpus, using one suffix array per shard.

Sharding by document would require searching every shard against every other, so the corpus is sharded by content:

1. Each substring is assigned an anchor (minimizer) that depends only on its bytes. Text with a unique anchor cannot be
   a duplicate and is never shuffled.
2. The remaining text is split into single-anchor segments, sorted by anchor and divided into fixed-size shards.
3. Each shard's suffix and LCP arrays group identical substrings. All but the first occurrence are duplicates.
4. A shard's first and last anchors may continue in other shards, and a very frequent anchor spans many. For these
   anchors, each shard emits its first occurrences as a sorted run. The runs are merged by binary search, over multiple
   levels if needed.

Hashes are used only for partitioning. Duplicates are always confirmed by comparing the actual bytes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    octet_length,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)

from launchcast.functions.columns import evaluate_once, alias_columns
from launchcast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    iter_chunks,
    flatten_bytes,
)
from launchcast.llm.corpus import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    identity,
    store,
    text_or_empty,
)
from launchcast.llm.minimizers import AnchoredRuns, AnchorCounter
from launchcast.llm.spans import (
    merge_spans,
    total_length,
    with_spans,
    remove_byte_spans,
)
from launchcast.llm.suffix_arrays import (
    WORD_BYTES,
    as_byte_strings,
    build_lcp_array,
    mark_group_starts,
    argsort_sorted_runs,
    build_suffix_array,
)

STRINGS_PER_MERGE = 20_000
COPIES_PER_MERGE = 10_000

_POSITION_COLUMNS = [*IDENTITY_COLUMNS, "start"]
_SHARD_RESULT_SCHEMA = (
    f"{IDENTITY_SCHEMA}, start int, end int, shard bigint, rank int, bytes binary"
)
_RUN_TYPES = {"shard": pa.int64(), "rank": pa.int32(), "bytes": pa.binary()}


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Add ``kept``: the text's UTF-8 bytes without any ``length``-byte substring that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller id, or at a smaller offset in the same document, even
    if the two overlap. Substrings never cross document boundaries and are matched against the original input. ``spans``
    holds the maximal removed byte ranges, which may split a character. They cover ``n_removed`` of the text's
    ``n_bytes``.

    Null text is treated as empty. Rows with the same id and text are not considered duplicates of each other.
    """
    if length < WORD_BYTES:
        raise ValueError(f"Strings must be at least {WORD_BYTES} bytes long.")
    regions = store(
        _find_candidate_regions(docs.select("doc_id", "text"), length), "regions"
    )
    segments = regions.mapInArrow(
        partial(_split_into_segments, length=length),
        f"{IDENTITY_SCHEMA}, start int, anchor bigint, bytes binary",
    )
    sort_keys = ["anchor", xxhash64("bytes"), *_POSITION_COLUMNS]
    sorted_segments = segments.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    search = partial(_search_shards, length=length, shard_bytes=shard_bytes)
    duplicates = _resolve_duplicate_spans(
        store(sorted_segments.mapInArrow(search, _SHARD_RESULT_SCHEMA), "repeats")
    )

    text, spans = text_or_empty(), col("spans")
    counts = {
        "n_bytes": octet_length(text).cast("bigint"),
        "n_removed": total_length(spans),
    }
    return with_spans(docs, duplicates).withColumns(
        counts | {"kept": remove_byte_spans(text, spans)}
    )


def _find_candidate_regions(docs: DataFrame, length: int) -> DataFrame:
    """Return the ``start`` and ``bytes`` of each region covering substrings whose anchor occurs more than once.

    Anchors make up the largest shuffle, so they reference their document by a single ``owner`` key. Documents with the
    same key also get each other's regions, which only adds text to search. Most documents have a candidate region, so
    the join is not broadcast.
    """
    keyed_docs = docs.withColumn(
        "owner", coalesce(col("doc_id").cast("bigint"), xxhash64("text"))
    )
    runs = keyed_docs.select("owner", text_or_empty().alias("bytes")).mapInArrow(
        partial(_extract_anchors, length=length),
        "owner bigint, start int, end int, anchor bigint, repeats boolean",
    )
    candidates = runs.withColumn(
        "n", count("*").over(Window.partitionBy("anchor"))
    ).filter("repeats OR n > 1")

    def extract_regions(data: Column) -> Column:
        def extract_region(span: Column) -> Column:
            content = substring(
                data, span["start"] + 1, span["end"] - span["start"] + length - 1
            )
            return struct(*alias_columns({"start": span["start"], "bytes": content}))

        return transform("spans", extract_region)

    docs_with_spans = keyed_docs.join(
        merge_spans(candidates, "owner").hint("merge"), "owner"
    )
    return docs_with_spans.select(
        *identity(), inline(evaluate_once(col("text").cast("binary"), extract_regions))
    )


def _resolve_duplicate_spans(results: DataFrame) -> DataFrame:
    """Combine the duplicate spans found within shards with those found by merging the shards' sorted runs.

    All copies of a substring go to the same merge group, unless some substring occurs in more than ``COPIES_PER_MERGE``
    shards. In that case the shards are hashed into buckets, and only the first copy in each bucket advances to the next
    merge level.
    """
    needs_merge = col("shard").isNotNull()
    copy_counts = results.filter(needs_merge).groupBy(xxhash64("bytes")).count()
    n_strings, max_copies = (
        copy_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    all_results = results
    n_merges = math.ceil(n_strings / STRINGS_PER_MERGE)
    while max_copies > 1:
        max_copies = n_buckets = math.ceil(max_copies / COPIES_PER_MERGE)
        merge_key = pmod(
            xxhash64("bytes", pmod(xxhash64("shard"), n_buckets)), n_merges
        )
        merge_groups = (
            results.filter(needs_merge).withColumn("merge", merge_key).groupBy("merge")
        )
        merged = merge_groups.applyInArrow(_merge_shards, _SHARD_RESULT_SCHEMA)
        results = store(merged, "merged_runs") if n_buckets > 1 else merged
        all_results = all_results.union(results)
    return all_results.filter(~needs_merge).select(*_POSITION_COLUMNS, "end")


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's anchored runs, setting ``repeats`` if this task already knows the anchor is duplicated.

    Two runs with the same anchor are enough to detect the duplicate after the shuffle. Later runs, in any chunk, are
    keyed by their owner instead. This avoids skew: a passage in a third of all documents does not land in one task.
    """
    anchor_counter = AnchorCounter()
    for chunk in iter_chunks(batches, "bytes"):
        runs = AnchoredRuns.find(*flatten_bytes(chunk["bytes"]), length)
        is_repeated = anchor_counter.came_twice(runs.anchors)
        positions = {
            "owner": chunk["owner"].to_numpy()[runs.rows],
            "start": runs.starts,
            "end": runs.ends,
        }
        anchors = np.where(is_repeated, positions["owner"], runs.anchors)
        yield pa.record_batch(positions | {"anchor": anchors, "repeats": is_repeated})


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for regions in iter_chunks(batches, "bytes", 1 << 18):
        data, offsets = flatten_bytes(regions["bytes"])
        runs, content = AnchoredRuns.find(data, offsets, length), data.tobytes()
        starts, ends = (
            offsets[runs.rows] + runs.starts,
            offsets[runs.rows] + runs.ends + length - 1,
        )
        segments = pa.array(
            [
                content[start:end]
                for start, end in zip(starts.data, ends.data, strict=True)
            ],
            pa.binary(),
        )
        yield pa.record_batch(
            _get_corpus_positions(regions, runs.rows, runs.starts)
            | {"anchor": runs.anchors, "bytes": segments}
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's duplicate spans, plus the substrings to merge across shards, with ``shard`` and ``rank``."""
    for shard_id, segments in enumerate(
        iter_chunks(batches, "bytes", shard_bytes),
        TaskContext.get().partitionId() << 32,
    ):
        # Identical segments are adjacent and in corpus order. The suffix array only needs one copy.
        contents = segments["bytes"]
        is_first = np.concatenate(
            [[True], pc.not_equal(contents[1:], contents[:-1]).to_numpy(False)]
        )
        duplicate_idx = np.flatnonzero(
            _is_later_occurrence(segments, np.arange(len(is_first)), is_first)
        )
        yield _build_span_batch(
            segments,
            duplicate_idx,
            0,
            pc.binary_length(contents).to_numpy()[duplicate_idx],
        )
        yield from _search_shard(segments.filter(is_first), shard_id, length)


def _search_shard(
    segments: pa.RecordBatch, shard_id: int, length: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_bytes(segments["bytes"])
    sizes = np.diff(offsets)
    suffix_array = build_suffix_array(data)
    groups = np.cumsum(build_lcp_array(data, suffix_array, length) < length)
    fits_segment = (np.arange(len(data)) <= np.repeat(offsets[1:] - length, sizes))[
        suffix_array
    ]
    substring_starts = suffix_array[fits_segment]
    is_group_start = mark_group_starts(groups[fits_segment])

    segment_idx = np.repeat(np.arange(len(sizes)), sizes)
    corpus_order = np.lexsort(
        [segments[name].to_numpy() for name in reversed(_POSITION_COLUMNS)]
    )
    sort_keys = (
        np.argsort(corpus_order)[segment_idx[substring_starts]] << 32
    ) + substring_starts
    is_first = (
        sort_keys
        == np.minimum.reduceat(sort_keys, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )

    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[substring_starts[~is_first]] = True
    starts, ends = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    yield _build_span_batch(
        segments,
        segment_idx[starts],
        starts - offsets[segment_idx[starts]],
        ends - starts + length - 1,
    )

    anchors = segments["anchor"].to_numpy()
    first_starts = substring_starts[is_first]
    first_starts = first_starts[
        np.isin(anchors, anchors[[0, -1]])[segment_idx[first_starts]]
    ]
    run = {
        "shard": np.full(len(first_starts), shard_id),
        "rank": np.arange(len(first_starts), dtype=np.int32),
        "bytes": to_binary_array(
            sliding_window_view(data, length)[first_starts].ravel(),
            lengths_to_offsets([length] * len(first_starts)),
        ),
    }
    yield _build_span_batch(
        segments,
        segment_idx[first_starts],
        first_starts - offsets[segment_idx[first_starts]],
        length,
        run,
    )


def _merge_shards(handed_on: pa.Table) -> pa.Table:
    """Merge the shards' first occurrences, forwarding each substring's earliest and emitting the rest as spans."""
    runs = (
        handed_on.sort_by([("shard", "ascending"), ("rank", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    strings = flatten_bytes(runs["bytes"])[0].reshape(runs.num_rows, -1)
    order = argsort_sorted_runs(strings, runs["shard"].to_numpy())
    is_group_start = mark_group_starts(as_byte_strings(strings[order]))
    order = order[
        np.lexsort(
            [
                *(runs[name].to_numpy()[order] for name in reversed(_POSITION_COLUMNS)),
                np.cumsum(is_group_start),
            ]
        )
    ]
    first_idx = order[is_group_start]
    duplicate_idx = order[_is_later_occurrence(runs, order, is_group_start)]
    length = strings.shape[1]
    run = {
        name: runs[name].take(first_idx).cast(dtype)
        for name, dtype in _RUN_TYPES.items()
    }
    return pa.Table.from_batches(
        [
            _build_span_batch(runs, duplicate_idx, 0, length),
            _build_span_batch(runs, first_idx, 0, length, run),
        ]
    )


def _is_later_occurrence(
    batch: pa.RecordBatch, order: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Return whether each row in ``order`` has a different corpus position from the first row of its group."""
    positions = np.column_stack([batch[name].to_numpy() for name in _POSITION_COLUMNS])[
        order
    ]
    return (positions != positions[is_group_start][np.cumsum(is_group_start) - 1]).any(
        axis=1
    )


def _get_corpus_positions(
    batch: pa.RecordBatch, row_idx: np.ndarray, offsets: np.ndarray | int
) -> dict[str, np.ndarray]:
    """Convert byte ``offsets`` within the selected rows of ``batch`` to corpus positions."""
    positions = {name: batch[name].to_numpy()[row_idx] for name in _POSITION_COLUMNS}
    return positions | {"start": (positions["start"] + offsets).astype(np.int32)}


def _build_span_batch(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    offsets: np.ndarray | int,
    sizes: np.ndarray | int,
    run: dict | None = None,
) -> pa.RecordBatch:
    positions = _get_corpus_positions(batch, row_idx, offsets)
    run = run or {
        name: pa.nulls(len(row_idx), dtype) for name, dtype in _RUN_TYPES.items()
    }
    return pa.record_batch(
        positions | {"end": (positions["start"] + sizes).astype(np.int32)} | run
    )
