"""Finding and removing passages of benchmark items in training documents.

The words of the documents stream through suffix automata of the items, in the tasks that read them. Words are runs of
ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
"""

import math
import pickle
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    regexp_count,
    size,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from launchcast.llm.automaton import SuffixAutomaton
from launchcast.llm.batches import TokenizedChunk, byte_lookup_table, chunk_slices
from launchcast.llm.corpus import (
    IDENTITY_COLUMNS,
    join_annotations,
    checkpoint,
    identity,
    store,
    text_or_empty,
    with_struct_fields,
)
from launchcast.llm.spans import remove_byte_spans

WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")

_SEPARATORS = byte_lookup_table(
    byte for byte in range(256) if not WORD_PATTERN.match(bytes([byte]))
)
_HITS_SCHEMA = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_MATCH_COLUMN_TYPES = {"hits": _HITS_SCHEMA, "items": "array<string>"}
_ELEMENT_BYTES = 48


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_hit_percent: int = 5,
    words_per_automaton: int = 250_000,
    automata_per_pass: int = 24,
) -> DataFrame:
    """Add what each document shares with the items (``item_id``, ``text``) of a benchmark.

    A window is any ``window`` consecutive words of an item, or the whole of a shorter item. ``hits`` are the maximal
    runs of a document's words inside windows, as ranges of words and of bytes; they hold ``n_hit`` of its ``n_words``.
    ``items`` are the sorted, distinct ids of the items found, as text. A document is ``contaminated`` if it has hits
    and they make up ``max_hit_percent`` of it. ``clean_text`` lacks all hits then, else those of a full window or more.

    A null text has no words and stays null. Items without words match nothing, and a null ``item_id`` reads as ``''``.
    Tasks build an automaton for about every ``words_per_automaton`` words of items, and one pass over the documents
    broadcasts ``automata_per_pass`` of them: by default six million words in some 360 MB. A larger benchmark takes more
    passes, which store their hits and no text.
    """
    found = _match_in_passes(
        docs,
        *_broadcast_automata(benchmark, window, words_per_automaton),
        automata_per_pass,
    )

    def length(hit: Column) -> Column:
        return hit["end_word"] - hit["first_word"]

    n_hit = col("n_hit")
    removed = F.filter(
        "hits", lambda hit: col("contaminated") | (length(hit) >= window)
    )
    return (
        found.withColumn(
            "n_hit",
            aggregate(
                "hits", lit(0).cast("bigint"), lambda total, hit: total + length(hit)
            ),
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= max_hit_percent * col("n_words")),
        )
        .withColumn(
            "clean_text", remove_byte_spans(col("text"), removed).cast("string")
        )
    )


def _broadcast_automata(
    benchmark: DataFrame, window: int, max_words: int
) -> tuple[Iterator[Broadcast], int]:
    """The automata, each broadcast when it is asked for, and how many there are at most."""

    def build(items: pa.Table) -> pa.Table:
        words = [
            WORD_PATTERN.findall(text.encode().lower())
            for text in items["text"].to_pylist()
        ]
        automaton = SuffixAutomaton.build(
            list(zip(items["name"].to_pylist(), words, strict=True)), window
        )
        return pa.table({"arrays": [pickle.dumps(tuple(automaton))]})

    name = coalesce(col("item_id").cast("string"), lit(""))
    context = benchmark.sparkSession.sparkContext
    items = benchmark.select(name.alias("name"), text_or_empty().alias("text"))
    n_words = items.agg(
        F.sum(regexp_count("text", lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))
    ).first()[0]
    n_automata = math.ceil((n_words or 1) / max_words)
    dealt = items.distinct().withColumn(
        "group", pmod(F.hash("name", "text"), n_automata)
    )
    built = (
        dealt.repartitionById(n_automata, "group")
        .groupBy("group")
        .applyInArrow(build, "arrays binary")
    )
    rows = checkpoint(built).toLocalIterator() if n_automata > 1 else built.collect()
    return (context.broadcast(pickle.loads(row.arrays)) for row in rows), n_automata


def _match_in_passes(
    docs: DataFrame, automata: Iterator[Broadcast], n_automata: int, per_pass: int
) -> DataFrame:
    """The last pass takes in what all the others have stored."""
    nothing_yet = {
        name: lit(None).cast(kind) for name, kind in _MATCH_COLUMN_TYPES.items()
    }
    passes = []
    for _ in range((n_automata - 1) // per_pass):
        own = list(islice(automata, per_pass))
        found = _add_hits(
            docs.select("text", *identity()).withColumns(nothing_yet), own
        )
        passes.append(
            store(
                found.where(size("hits") > 0).select(
                    *IDENTITY_COLUMNS, *_MATCH_COLUMN_TYPES
                ),
                "hits",
            )
        )
        for automaton in own:
            automaton.destroy()
    if not passes:
        return _add_hits(docs.withColumns(nothing_yet), list(automata))

    lists = [flatten(collect_set(name)).alias(name) for name in _MATCH_COLUMN_TYPES]
    earlier = checkpoint(
        reduce(DataFrame.union, passes).groupBy(*IDENTITY_COLUMNS).agg(*lists)
    )
    list_bytes = _ELEMENT_BYTES * (size("hits") + size("items")) + octet_length(
        array_join("items", "")
    )
    return _add_hits(join_annotations(docs, earlier, list_bytes), list(automata))


def _add_hits(docs: DataFrame, shared: Sequence[Broadcast]) -> DataFrame:
    """One pass over the documents, which adds to their ``hits`` and ``items``. Null stands for none."""
    fields = StructType.fromDDL(
        f"n_words bigint, hits {_HITS_SCHEMA}, items array<string>"
    )
    arrow_fields = pa.schema(to_arrow_type(fields))

    @arrow_udf(fields)
    def match_items(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automata = [SuffixAutomaton(*arrays.value) for arrays in shared]
        for texts, hits, items in batches:
            for rows in chunk_slices(texts):
                found = _match_chunk(automata, texts[rows], hits[rows], items[rows])
                yield pa.record_batch(found, arrow_fields).to_struct_array()

    return with_struct_fields(
        docs, match_items(text_or_empty(), "hits", "items"), fields.names
    )


def _match_chunk(
    automata: Sequence[SuffixAutomaton],
    texts: pa.Array,
    hits: pa.Array,
    items: pa.Array,
) -> dict:
    words = TokenizedChunk.split(pc.ascii_lower(texts), _SEPARATORS)
    distinct = words.values.dictionary_encode()
    ranges = [
        [(hit["first_word"], hit["end_word"]) for hit in earlier or ()]
        for earlier in hits.to_pylist()
    ]
    names = [set(earlier or ()) for earlier in items.to_pylist()]
    for automaton in automata:
        numbers = (
            pc.index_in(distinct.dictionary, automaton.vocabulary)
            .fill_null(-1)
            .take(distinct.indices)
            .to_numpy()
        )
        for row, first, end in _find_in_vocabulary_runs(
            numbers >= 0, words.bounds, automaton.shortest_window
        ):
            if found := list(automaton.windows_in(numbers[first:end].tolist())):
                before = first - int(words.bounds[row])
                ranges[row] += [
                    (before + start, before + stop) for start, stop, _ in found
                ]
                names[row] |= automaton.items_of({state for *_, state in found})

    def located(row: int, first_word: int, end_word: int) -> tuple[int, ...]:
        first = words.bounds[row] + first_word
        last = words.bounds[row] + end_word - 1
        return (
            first_word,
            end_word,
            words.starts[first],
            words.starts[last] + len(words.values[last].as_py()),
        )

    return {
        "n_words": words.counts,
        "hits": [
            [located(row, *hit) for hit in _merge_ranges(own)]
            for row, own in enumerate(ranges)
        ],
        "items": list(map(sorted, names)),
    }


def _find_in_vocabulary_runs(
    known: np.ndarray, bounds: np.ndarray, min_length: int
) -> list[list[int]]:
    """Row, first word and end of the runs of known words that could hold a window. Any other word ends all matches."""
    is_cut = np.diff(known, prepend=False, append=False)
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    runs = np.flatnonzero(known[cuts[:-1]] & (np.diff(cuts) >= min_length))
    return np.column_stack(
        [np.searchsorted(bounds, cuts[runs], "right") - 1, cuts[runs], cuts[runs + 1]]
    ).tolist()


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
