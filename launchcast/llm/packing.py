"""Pack tokenized documents into fixed-capacity training sequences with few splits and little padding.

Each document fills as many full sequences as possible, and the remainder is its tail. Tails are bin-packed without
splitting, using a cutting-stock plan computed only from their length histogram. Tails are then ranked by length, and
each tail's sequence is derived arithmetically from its rank.

Tails that fit no pattern well are replanned with other bin sizes: short tails use a fraction of a sequence at
single-token granularity, and long tails use a run of several sequences and are split at the sequence boundaries. The
few tails that remain after all plans are concatenated.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    transform,
    when,
)

from launchcast.functions.columns import evaluate_once, alias_columns
from launchcast.llm.batches import lengths_to_offsets
from launchcast.llm.corpus import store
from launchcast.llm.cutting_stock import rounded_plan
from launchcast.llm.tokens import ID_TYPE
from launchcast.operators.ordering import add_running_totals
from launchcast.sources.tables import create_local_df

MAX_SIZE_CLASSES = 256
RUN_LENGTHS = (2, 4, 8, 16)

# Other bin sizes are tried while more than this fraction of tails is unassigned. It also caps their patterns' padding.
NEGLIGIBLE_FRACTION = 0.02

_SLOTS_SCHEMA = """
    tail bigint, first_rank bigint, end_rank bigint, first_sequence bigint, before bigint, per_run bigint,
    run_length bigint
"""


def pack_sequences(
    tokens: DataFrame,
    capacity: int = 2048,
    max_padding: float = 0.05,
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Pack the ``id_type`` output of :func:`~launchcast.llm.tokens.tokenize`, returning one row per document piece.

    A piece holds ``length`` token ``ids``, beginning at ``start`` in a document of ``doc_tokens`` tokens. It is placed
    at ``offset`` in sequence ``sequence_id``; both are zero-based and contiguous. Patterns whose padding fraction would
    exceed ``max_padding`` are rejected, for example when all tails are just over half the capacity.

    Every row is packed regardless of its ``doc_id``. Tails of equal length are ordered by ascending id.
    """
    indexed_df = tokens.select(
        "doc_id", "n_tokens", "ids", monotonically_increasing_id().alias("row")
    )
    stored_df = store(indexed_df, "tokens")
    assignments_df = _assign_pieces_to_sequences(
        stored_df.drop("ids"), capacity, max_padding
    )
    pieces = collect_list(struct("start", "length", "sequence_id", "offset"))
    pieces_df = assignments_df.groupBy("row").agg(pieces.alias("pieces"))

    def attach_ids(ids: Column) -> Column:
        def slice_ids(piece: Column) -> Column:
            return substring(
                ids,
                piece["start"] * id_type.itemsize + 1,
                piece["length"] * id_type.itemsize,
            )

        return transform(
            "pieces", lambda piece: piece.withField("ids", slice_ids(piece))
        )

    doc_tokens = col("n_tokens").alias("doc_tokens")
    return stored_df.join(pieces_df.hint("merge"), "row").select(
        "doc_id", doc_tokens, inline(evaluate_once(col("ids"), attach_ids))
    )


def _assign_pieces_to_sequences(
    lengths_df: DataFrame, capacity: int, max_padding: float
) -> DataFrame:
    tail = col("tail")
    n_whole = col("n_whole")
    rank = col("rank") - 1
    lengths_df = lengths_df.withColumns(
        {
            "tail": col("n_tokens") % capacity,
            "n_whole": _int_div(col("n_tokens"), capacity),
        }
    )

    histogram = np.zeros(capacity, np.int64)
    total_whole = 0
    for length, n_docs, whole_count in (
        lengths_df.groupBy("tail").agg(count("*"), F.sum(n_whole)).collect()
    ):
        histogram[length], total_whole = n_docs, total_whole + whole_count
    slots_df = create_local_df(
        lengths_df.sparkSession,
        _plan_slots(histogram, total_whole, max_padding),
        _SLOTS_SCHEMA,
    )

    increments = {"rank": lit(1), "whole_end": n_whole}
    ranked_df = add_running_totals(
        lengths_df, [], ["tail", asc_nulls_last("doc_id"), "row"], increments
    )
    slotted_df = ranked_df.join(broadcast(slots_df), "tail")
    slotted_df = slotted_df.filter(
        (col("first_rank") <= rank) & (rank < col("end_rank"))
    )

    def build_piece(
        start: Column, length: Column, sequence_id: Column, offset: Column | int = 0
    ) -> Column:
        fields = {
            "start": start,
            "length": length,
            "sequence_id": sequence_id,
            "offset": lit(offset),
        }
        return struct(
            *alias_columns(
                {name: value.cast("bigint") for name, value in fields.items()}
            )
        )

    def build_whole_piece(index: Column) -> Column:
        return build_piece(
            index.cast("bigint") * capacity,
            lit(capacity),
            col("whole_end") - n_whole + index,
        )

    is_leftover = col("per_run").isNull()
    rank_in_slot = rank - col("first_rank")
    leftover_offset = col("before") + rank_in_slot * tail
    pattern_offset = _int_div(col("before") + rank_in_slot, col("per_run")) * col(
        "run_length"
    )
    run_start = col("first_sequence") + when(
        is_leftover, _int_div(leftover_offset, capacity)
    ).otherwise(pattern_offset)
    # Give each document without a tail its own window partition to avoid skew when there are many.
    run_window = Window.partitionBy("run", when(tail == 0, rank)).orderBy("rank")
    offset_in_run = when(is_leftover, leftover_offset % capacity).otherwise(
        F.sum(tail).over(run_window) - tail
    )
    slotted_df = slotted_df.withColumn("run", run_start).withColumn("at", offset_in_run)

    sequence_id = col("run") + _int_div(col("at"), capacity)
    offset = col("at") % capacity
    first_length = least(tail, capacity - offset)
    first_piece = build_piece(n_whole * capacity, first_length, sequence_id, offset)
    pieces = concat(
        transform(
            array_repeat(lit(0), n_whole.cast("int")),
            lambda _, index: build_whole_piece(index),
        ),
        array(
            first_piece,
            build_piece(
                n_whole * capacity + first_length, tail - first_length, sequence_id + 1
            ),
        ),
    )
    return slotted_df.select("row", inline(pieces)).filter(col("length") > 0)


def _plan_slots(
    histogram: np.ndarray, first_sequence: int, max_padding: float
) -> list[tuple]:
    """Map ranges of tail ranks to sequences. The number of ranges (slots) is bounded by the capacity.

    A slot's tails are packed ``per_run`` at a time into runs of ``run_length`` sequences starting at
    ``first_sequence``, after ``before`` other tails of the same size class. If ``per_run`` is null, the tails are
    concatenated as leftovers and ``before`` is their token offset.
    """
    remaining = histogram.copy()
    end_ranks = np.cumsum(histogram)
    slots = []
    for pattern, n_runs, granularity, run_length in _generate_packing_patterns(
        remaining, max_padding
    ):
        for size_class in np.flatnonzero(pattern):
            n_assigned = 0
            for tail in range(
                (size_class - 1) * granularity + 1,
                min(size_class * granularity + 1, len(remaining)),
            ):
                if n_tails := min(
                    remaining[tail], pattern[size_class] * n_runs - n_assigned
                ):
                    first_rank = end_ranks[tail] - remaining[tail]
                    slots.append(
                        (
                            tail,
                            first_rank,
                            first_rank + n_tails,
                            first_sequence,
                            n_assigned,
                            pattern[size_class],
                            run_length,
                        )
                    )
                    remaining[tail], n_assigned = (
                        remaining[tail] - n_tails,
                        n_assigned + n_tails,
                    )
        first_sequence += n_runs * run_length

    leftover_offsets = lengths_to_offsets(remaining * np.arange(len(remaining)))
    for tail in np.flatnonzero(remaining):
        slots.append(
            (
                tail,
                end_ranks[tail] - remaining[tail],
                end_ranks[tail],
                first_sequence,
                leftover_offsets[tail],
                None,
                1,
            )
        )
    return slots


def _generate_packing_patterns(
    remaining: np.ndarray, max_padding: float
) -> Iterator[tuple[np.ndarray, int, int, int]]:
    """Yield ``(pattern, n_runs, granularity, run_length)`` for patterns within the padding limit.

    The caller must subtract each pattern's tails from ``remaining`` in place.
    """
    capacity = len(remaining)
    base_granularity = _get_size_granularity(len(remaining))
    n_tails = remaining[1:].sum()
    lengths = np.arange(capacity)
    run_configs = [(base_granularity, 1, run_length) for run_length in RUN_LENGTHS]
    for granularity, n_parts, run_length in [
        (base_granularity, 1, 1),
        (1, base_granularity, 1),
        *run_configs,
    ]:
        n_sizes = capacity * run_length // (granularity * n_parts) + 1
        counts, token_totals = (
            np.bincount(-(-lengths // granularity), weights, n_sizes)[:n_sizes]
            for weights in (remaining, remaining * lengths)
        )
        for pattern, n_bins in rounded_plan(counts.astype(np.int64)):
            expected_tokens = n_parts * pattern @ (token_totals / np.maximum(counts, 1))
            prefer_exact_lengths = (
                granularity > 1
                and not pattern[MAX_SIZE_CLASSES // (2 * granularity) :].any()
            )
            if (
                expected_tokens >= (1 - max_padding) * capacity * run_length
                and not prefer_exact_lengths
            ):
                yield n_parts * pattern, n_bins // n_parts, granularity, run_length
        if remaining[1:].sum() <= max(NEGLIGIBLE_FRACTION * n_tails, MAX_SIZE_CLASSES):
            return
        max_padding = min(max_padding, NEGLIGIBLE_FRACTION)


def _get_size_granularity(capacity: int) -> int:
    """Return the multiple that tail lengths are rounded up to for planning.

    This is the smallest divisor of ``capacity`` that gives at most ``MAX_SIZE_CLASSES`` size classes.
    """
    return next(
        divisor
        for divisor in range(-(-capacity // MAX_SIZE_CLASSES), capacity + 1)
        if capacity % divisor == 0
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
