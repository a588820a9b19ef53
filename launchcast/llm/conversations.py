"""Minimum-cost repair of conversations so that turns alternate between user and assistant.

Spark groups the turns by conversation, detects their faults and applies the edits. The decoder receives only a pattern
of one character per turn, and the text of a typical conversation is shuffled once.

A conversation larger than ``PART_BYTES`` is split into parts that are decoded in parallel. Each part's transitions are
first computed from every entry state. The same decoder then treats whole parts as its stages to resolve each part's
entry and goal states. The edits match those from decoding the conversation unsplit, including tie-breaking.
"""

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_position,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    greatest,
    lag,
    lead,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_subtract,
    upper,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from launchcast.functions.columns import alias_columns
from launchcast.llm.corpus import (
    checkpoint,
    fits_broadcast,
    store,
    text_or_empty,
    with_struct_fields,
)
from launchcast.llm.turn_edits import (
    END,
    MUST_GO,
    OTHER_ROLE,
    ROLE_CODES,
    START,
    EditCosts,
    TurnEditor,
)
from launchcast.llm.viterbi import Transition, Trellis
from launchcast.operators.ordering import add_running_totals

FAULTS = BLANK, DUPLICATE, TRUNCATED = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
DEFAULT_COSTS = EditCosts()

# Each turn counts as its text size plus TURN_BYTES of overhead, so a part has at most 1,024 turns.
PART_BYTES = 1 << 21
TURN_BYTES = 1 << 11

_SORT_COLUMNS = ("turn", "role", "text")
_EDITS_SCHEMA = "struct<audit: string, cost: bigint, plan: array<struct<source: int, role: string>>>"
_TRANSITIONS_SCHEMA = "array<array<struct<label: int, cost: bigint, target: int>>>"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS
) -> DataFrame:
    """Return the repaired ``messages`` per ``conv_id``: one row if ``is_whole``, otherwise one per ascending ``part``.

    Turns are sorted by ``turn`` (nulls first), ``role`` and ``text``, and roles are identified by their first letter.
    A turn's fault is the first that applies: ``blank``; ``duplicate``, if an earlier turn has the same role and text;
    ``truncated``, if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate turns are always deleted. ``audit``
    lists the first letter of each edit in order: Delete, Insert an empty turn, Keep, Rerole. Each row also reports the
    ``cost`` and counts the faults, ``gaps`` in the turn numbers and ``illegal`` adjacent role pairs before the repair.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Repeated rows count
    as duplicates. There is no length limit on texts or conversations. Other columns are dropped, and empty input
    produces empty output.
    """
    editor = TurnEditor(costs)
    role = coalesce("role", lit(""))
    weight = octet_length("text").cast("bigint") + TURN_BYTES
    # Wrap the id in a struct to make the join key null-safe.
    columns = {
        "key": struct("conv_id"),
        "turn": col("turn").cast("bigint"),
        "role": role,
        "text": text_or_empty(),
    }
    normalized = turns.select(*alias_columns(columns))
    oversized = checkpoint(
        normalized.groupBy("key")
        .agg(F.sum(weight).alias("size"))
        .where(col("size") > PART_BYTES)
    )
    oversized_keys = (
        broadcast(oversized)
        if fits_broadcast(oversized, octet_length(col("key").cast("string")))
        else oversized
    )

    default_boundaries = {
        "entry": lit(START),
        "goal": lit(END),
        "before": lit(None).cast("struct<turn: long, role: string>"),
    }
    unsplit_turns = normalized.join(oversized_keys, "key", "left_anti").withColumns(
        {"part": lit(0), "stood_earlier": lit(False)}
    )
    repaired = _apply_edits(
        _collect_turns(unsplit_turns).withColumns(default_boundaries),
        editor,
        is_whole=True,
    )
    if oversized.isEmpty():
        return repaired
    parts = _split_into_parts(
        normalized.join(oversized_keys, "key", "left_semi"), weight
    )
    return repaired.union(
        _apply_edits(
            parts.join(_resolve_boundary_states(parts, editor), "part_id"),
            editor,
            is_whole=False,
        )
    )


def repair_report(repaired: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Summarize :func:`repair_conversations` output per conversation: counts, ``audit`` and ``repaired_sha256``.

    The digest covers all of a conversation's ``role:text`` lines, so its parts stream through a single task. A
    ``conv_id`` in ``expected`` with no turns gets zero counts, an empty audit and the digest of the empty string.
    """
    lines = transform(
        "messages", lambda message: concat_ws(":", message["role"], message["text"])
    )
    digest = sha2(array_join(lines, "\n"), 256).alias("repaired_sha256")
    unsplit_report = repaired.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )

    parts = (
        repaired.where(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    parts = parts.select(
        "conv_id", *COUNT_COLUMNS, "audit", lines.alias("lines"), "is_last"
    )
    report = unsplit_report.union(
        parts.mapInArrow(
            partial(_sum_parts, to_arrow_schema(unsplit_report.schema)),
            unsplit_report.schema,
        )
    )
    if expected is None:
        return report

    expected_keys = expected.select(struct("conv_id").alias("key")).distinct()
    defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    joined = (
        report.withColumn("key", struct("conv_id"))
        .drop("conv_id")
        .join(expected_keys, "key", "full")
    )
    return joined.select("key.conv_id", *defaults).fillna(defaults)


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect the sorted ``turns``, their ``faults`` and the decoder's input ``pattern`` per ``key`` and ``part``."""

    def detect_fault(turn: Column, index: Column) -> Column:
        is_duplicate = turn["stood_earlier"] | (
            array_position("contents", col("contents")[index]) <= index
        )
        last_char = right(rtrim(turn["text"], lit("\t\n\v\f\r ")), lit(1))
        return (
            when(last_char == "", BLANK)
            .when(is_duplicate, DUPLICATE)
            .when(~last_char.isin(*".!?"), TRUNCATED)
        )

    def encode_turn(turn: Column, fault: Column) -> Column:
        role_code = when(
            _role_initial(turn).isin(*ROLE_CODES), _role_initial(turn)
        ).otherwise(OTHER_ROLE)
        return (
            when(fault.isNull(), role_code)
            .when(fault == TRUNCATED, upper(role_code))
            .otherwise(MUST_GO)
        )

    return (
        turns.groupBy("key", "part")
        .agg(
            sort_array(collect_list(struct(*_SORT_COLUMNS, "stood_earlier"))).alias(
                "turns"
            )
        )
        .withColumn("contents", arrays_zip("turns.role", "turns.text"))
        .select(
            "key", "part", "turns", transform("turns", detect_fault).alias("faults")
        )
        .withColumn("pattern", array_join(zip_with("turns", "faults", encode_turn), ""))
    )


def _split_into_parts(turns: DataFrame, weight: Column) -> DataFrame:
    """Split oversized conversations into parts and materialize them, each with a unique ``part_id``."""
    turns = turns.withColumn("copy", monotonically_increasing_id())
    with_offsets = add_running_totals(
        store(turns, "long_turns"), ["key"], [*_SORT_COLUMNS, "copy"], {"end": weight}
    )
    with_offsets = store(
        with_offsets.withColumn("part", floor((col("end") - weight) / PART_BYTES)),
        "placed_turns",
    )
    first_occurrences = with_offsets.groupBy("key", "role", sha2("text", 256)).agg(
        min_by("copy", "end").alias("copy")
    )
    flagged = with_offsets.join(
        first_occurrences.select("copy", lit(False).alias("stood_earlier")),
        "copy",
        "left",
    )
    parts = _collect_turns(flagged.fillna(True, "stood_earlier"))
    return store(
        parts.withColumn("part_id", monotonically_increasing_id()), "conversation_parts"
    )


def _resolve_boundary_states(parts: DataFrame, editor: TurnEditor) -> DataFrame:
    """Return the optimal ``entry`` and ``goal`` states and the preceding turn (``before``) for each ``part_id``."""
    part_window = Window.partitionBy("key").orderBy("part")
    last_turn = struct(
        element_at("turns.turn", -1).alias("turn"),
        element_at("turns.role", -1).alias("role"),
    )
    transitions = _memoized_udf(editor.crossings, _TRANSITIONS_SCHEMA)("pattern").alias(
        "crossings"
    )
    summaries = parts.select(
        "key", "part", "part_id", last_turn.alias("last_turn"), transitions
    )
    is_last = lead("part").over(part_window).isNull()
    previous_turn = lag("last_turn").over(part_window)
    summaries = checkpoint(
        summaries.withColumns({"is_last": is_last, "before": previous_turn})
    )

    stages = (
        summaries.repartition("key")
        .sortWithinPartitions("key", "part")
        .select("part_id", "crossings", "is_last")
    )
    goal_states = stages.mapInArrow(
        partial(_choose_goal_states, editor), "part_id bigint, goal bigint"
    )
    return summaries.join(goal_states, "part_id").select(
        "part_id",
        lag("goal", default=START).over(part_window).alias("entry"),
        when(col("is_last"), END).otherwise(col("goal")).alias("goal"),
        "before",
    )


def _choose_goal_states(
    editor: TurnEditor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trellis = Trellis(START)
    pending_part_ids = deque()
    for batch in batches:
        goal_states = []
        for part in batch.to_pylist():
            pending_part_ids.append(part["part_id"])
            steps = trellis.advance(
                [[Transition(**step) for step in steps] for steps in part["crossings"]]
            )
            if part["is_last"]:
                steps, trellis = steps + trellis.advance(editor.closing)[:-1], Trellis(
                    START
                )
            goal_states += [
                {"part_id": pending_part_ids.popleft(), "goal": step.target}
                for step in steps
            ]
        if goal_states:
            yield pa.RecordBatch.from_pylist(goal_states)


def _apply_edits(parts: DataFrame, editor: TurnEditor, is_whole: bool) -> DataFrame:
    """Decode each part between its entry and goal states, apply the edits and count the original faults."""

    def build_message(step: Column) -> Column:
        source = get("turns", step["source"])
        role = coalesce(step["role"], source["role"])
        text = coalesce(source["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    def sum_over_pairs(metric: Callable[[Column, Column], Column]) -> Column:
        def evaluate_pair(turn: Column, index: Column) -> Column:
            return when(index == 0, metric(col("before"), turn)).otherwise(
                metric(get("turns", index - 1), turn)
            )

        return aggregate(
            array_compact(transform("turns", evaluate_pair)),
            lit(0).cast("bigint"),
            try_add,
        )

    def count_missing_turns(previous: Column, current: Column) -> Column:
        return greatest(try_subtract(current["turn"], previous["turn"]) - 1, lit(0))

    def is_illegal_transition(previous: Column, current: Column) -> Column:
        return (
            ~concat(_role_initial(previous), _role_initial(current)).isin(
                *VALID_ROLE_TRANSITIONS
            )
        ).cast("bigint")

    def count_faults(fault: str) -> Column:
        return (
            size(F.filter("faults", lambda turn_fault: turn_fault == fault))
            .cast("bigint")
            .alias(fault)
        )

    decode = _memoized_udf(
        lambda packed_args: editor.edit(
            packed_args[2:], int(packed_args[0]), int(packed_args[1])
        ),
        _EDITS_SCHEMA,
    )
    edited = with_struct_fields(
        parts,
        decode(concat_ws("", "entry", "goal", "pattern")),
        ("audit", "cost", "plan"),
    )
    return edited.select(
        "key.conv_id",
        *alias_columns(
            {
                "part": col("part").cast("bigint"),
                "is_whole": is_whole,
                "is_last": col("goal") == END,
            }
        ),
        transform("plan", build_message).alias("messages"),
        "audit",
        sum_over_pairs(count_missing_turns).alias("gaps"),
        *map(count_faults, FAULTS),
        sum_over_pairs(is_illegal_transition).alias("illegal"),
        "cost",
    )


def _sum_parts(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        "",
    )
    for part in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    ):
        totals = {name: total + part[name] for name, total in totals.items()}
        audits.append(part["audit"])
        for line in part["lines"]:
            digest.update((separator + line).encode())
            separator = "\n"
        if part["is_last"]:
            report = totals | {
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": part["conv_id"], **report}], schema
            )
            totals, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                "",
            )


def _memoized_udf(
    function: Callable[[str], object], result_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls ``function`` once per distinct string in a batch, since most patterns repeat."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        return pa.array(map(function, encoded.dictionary.to_pylist()), arrow_type).take(
            encoded.indices
        )

    return apply


def _role_initial(turn: Column) -> Column:
    return left(turn["role"], lit(1))
