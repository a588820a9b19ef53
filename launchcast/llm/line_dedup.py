"""Deduplicate runs of lines across a corpus using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each minimal window of lines that meets the length threshold selects its minimum line hash as a fingerprint. Identical
windows select the same line, so no duplicate is missed. Only fingerprints selected more than once are extended in both
directions to their enclosing windows. Windows that match an earlier one are then merged into maximal duplicate runs.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    lit,
    md5,
    octet_length,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from launchcast.functions.columns import evaluate_once, alias_columns
from launchcast.llm.batches import annotate
from launchcast.llm.corpus import IDENTITY_COLUMNS, checkpoint, identity, store
from launchcast.llm.skew import salted_join
from launchcast.llm.spans import total_length, with_spans, remove_line_spans

HASH_BYTES = 16

_WINNOWED_SCHEMA = "hashes binary, numbers array<int>, windows array<struct<first: int, end: int, selected: int>>"


@dataclass(frozen=True)
class LineRunThreshold:
    """The minimum size for a duplicate run to be removed: either ``min_lines`` lines or ``min_words`` words."""

    min_lines: int = 3
    min_words: int = 50

    def windows(self, word_counts: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the shortest windows that meet the threshold and start or end at each line."""
        prefix_sums = list(accumulate(word_counts, initial=0))
        for i, offset in enumerate(prefix_sums):
            if (
                end := min(
                    i + self.min_lines,
                    bisect_left(prefix_sums, offset + self.min_words),
                )
            ) < len(prefix_sums):
                yield i, end
            if (
                start := max(
                    i - self.min_lines,
                    bisect_right(prefix_sums, offset - self.min_words) - 1,
                )
            ) >= 0:
                yield start, i


def remove_duplicate_lines(
    docs: DataFrame, threshold: LineRunThreshold = LineRunThreshold()
) -> DataFrame:
    """Add ``clean_text``, removing each run of lines that meets ``threshold`` and also starts earlier in the corpus.

    Occurrences are ordered by document id, then line number, and are matched against the original input. Lines are
    compared by a 128-bit hash after stripping surrounding whitespace. Blank lines are ignored when matching and are
    kept or removed with the preceding line. ``spans`` holds the removed line ranges, ``n_removed`` the number of
    removed lines and ``n_lines`` the original line count.

    Null and empty texts have zero lines and are unchanged. Rows with the same id and text are not duplicates of each
    other.
    """
    winnowed = annotate(
        docs.select("text", *identity()),
        _WINNOWED_SCHEMA,
        lambda texts: _winnow(texts, threshold),
    )
    winnowed = store(winnowed.drop("text"), "lines")
    runs = checkpoint(_extend(winnowed, _find_fingerprint_matches(winnowed)))

    position = struct(*IDENTITY_COLUMNS, "start")
    run_stats = runs.groupBy("run").agg(
        F.min(position).alias("first"), count("*").alias("count")
    )
    run_stats = checkpoint(run_stats.filter(col("count") > 1))
    duplicates = salted_join(runs, run_stats, "run", "_doc", counts=run_stats).filter(
        position > col("first")
    )

    text, spans = col("text"), col("spans")
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return with_spans(docs, duplicates).withColumns(
        {
            "n_lines": when(text != "", n_newlines + 1).otherwise(0).cast("bigint"),
            "n_removed": total_length(spans),
            "clean_text": remove_line_spans(text, spans),
        }
    )


def _winnow(texts: pa.Array, threshold: LineRunThreshold) -> dict:
    """Return each text's non-blank line hashes and line numbers, and its windows with their fingerprint lines.

    The line numbers end with a sentinel one past the last line.
    """
    result = {"hashes": [], "numbers": [], "windows": []}
    for text in texts.cast(pa.binary()).to_pylist():
        lines = {
            number: stripped
            for number, line in enumerate(text.split(b"\n"))
            if (stripped := line.strip())
        }
        hashes = [xxh3_128_digest(line) for line in lines.values()]
        windows = sorted(
            set(
                threshold.windows(
                    [
                        len(line.split(None, threshold.min_words))
                        for line in lines.values()
                    ]
                )
            )
        )
        result["hashes"].append(b"".join(hashes))
        result["numbers"].append([*lines, text.count(b"\n") + 1])
        result["windows"].append(
            [
                (*window, min(range(*window), key=hashes.__getitem__))
                for window in windows
            ]
        )
    return result


def _find_fingerprint_matches(winnowed: DataFrame) -> DataFrame:
    """Return the selected lines whose fingerprint is selected at more than one position."""

    def build_fingerprints(hashes: Column) -> Column:
        def build_fingerprint(line: Column) -> Column:
            return struct(
                *alias_columns(
                    {
                        "selected": line,
                        "fingerprint": xxhash64(
                            _slice_line_hashes(hashes, line, line + 1)
                        ),
                    }
                )
            )

        return transform(array_distinct("windows.selected"), build_fingerprint)

    fingerprints = winnowed.select(
        *IDENTITY_COLUMNS, inline(evaluate_once(col("hashes"), build_fingerprints))
    )
    duplicate_counts = checkpoint(
        fingerprints.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    return salted_join(
        fingerprints, duplicate_counts, "fingerprint", "_doc", counts=duplicate_counts
    )


def _extend(winnowed: DataFrame, matches: DataFrame) -> DataFrame:
    """Extend fingerprint matches to the windows that selected them, returning each line range and ``run`` hash."""

    def build_runs(hashes: Column) -> Column:
        def build_run(window: Column) -> Column:
            start = window["first"]
            end = window["end"]
            line_numbers = col("numbers")
            digest = unhex(md5(_slice_line_hashes(hashes, start, end)))
            return struct(
                *alias_columns(
                    {
                        "run": digest,
                        "start": line_numbers[start],
                        "end": line_numbers[end],
                    }
                )
            )

        return transform(
            F.filter("windows", lambda window: get("is_matched", window["selected"])),
            build_run,
        )

    # Build one flag per line up to the last match, so each window can look up its flag in constant time.
    def build_flags(line: Column, previous_line: Column) -> Column:
        return array_append(
            array_repeat(lit(False), line - coalesce(previous_line, lit(-1)) - 1), True
        )

    doc_matches = matches.groupBy(*IDENTITY_COLUMNS).agg(
        sort_array(collect_set("selected")).alias("lines")
    )
    flags = flatten(
        transform("lines", lambda line, i: build_flags(line, get("lines", i - 1)))
    )
    flagged = winnowed.join(
        doc_matches.select(*IDENTITY_COLUMNS, flags.alias("is_matched")),
        list(IDENTITY_COLUMNS),
    )
    return flagged.select(
        *IDENTITY_COLUMNS, inline(evaluate_once(col("hashes"), build_runs))
    )


def _slice_line_hashes(hashes: Column, start: Column, end: Column) -> Column:
    return substring(hashes, HASH_BYTES * start + 1, HASH_BYTES * (end - start))
