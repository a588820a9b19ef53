import random
from collections import Counter
from itertools import pairwise

import pytest

from launchcast.llm.line_dedup import LineRunThreshold, remove_duplicate_lines
from launchcast.llm.queries import repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    corpus_order,
    documents,
    random_text,
    read_sample_rows,
)


def reference_line_dedup(rows: list[tuple], rule: LineRunThreshold) -> Counter:
    """Deduplicate by brute force, comparing every run of lines, of any length, with all earlier runs."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=corpus_order):
        lines = text.encode().split(b"\n") if text else []
        nonblank_indices, removed_indices = [
            i for i, line in enumerate(lines) if line.strip()
        ], set()
        for start in range(len(nonblank_indices)):
            run, n_words = (), 0
            for line_index, next_index in pairwise(
                [*nonblank_indices[start:], len(lines)]
            ):
                run = (*run, lines[line_index].strip())
                n_words = n_words + len(lines[line_index].split())
                if run in seen and (
                    len(run) >= rule.min_lines or n_words >= rule.min_words
                ):
                    removed_indices.update(range(nonblank_indices[start], next_index))
                seen.add(run)
        clean_bytes = b"\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(removed_indices),
            text and clean_bytes.decode(),
        )
    return Counter(results[row] for row in rows)


def test_removes_later_duplicate_runs_and_keeps_short_repeats(spark):
    long_line = random_text(1, 50)
    texts = [
        f"a\nb\nc\nd\n{long_line}",
        "x\n b\n\nc\r\nd\n\ny\na\nb",
        f"d\n{long_line}\nz",
        "a\nb\nc",
    ]
    rows = list(enumerate(texts, start=1))
    actual = dict(
        remove_duplicate_lines(documents(spark, rows))
        .select("doc_id", "clean_text")
        .collect()
    )
    assert actual == {1: rows[0][1], 2: "x\ny\na\nb", 3: "z", 4: ""}


@pytest.mark.usefixtures("both_join_paths")
@pytest.mark.parametrize(
    "rule",
    [
        LineRunThreshold(),
        LineRunThreshold(min_lines=5, min_words=80),
        LineRunThreshold(min_lines=1),
    ],
    ids=str,
)
def test_winnowing_finds_all_duplicate_runs(spark, rule):
    rng = random.Random(0)
    lines = [
        "",
        " ",
        *["a frequent line"] * 6,
        *(random_text(seed, 1 + seed * 5 % 58) for seed in range(14)),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(15))))
        for doc_id in range(200)
    ] + EDGE_CASE_ROWS
    rows += [
        (300, "same\n" * 300),
        (301, "\n".join(map(str, range(200)))),
        (302, "\n".join(map(str, range(150, 250)))),
    ]
    result_df = remove_duplicate_lines(documents(spark, rows), rule)
    assert row_multiset(
        result_df, "doc_id", "n_lines", "n_removed", "clean_text"
    ) == reference_line_dedup(rows, rule)


def test_query_matches_brute_force(spark, small_dir):
    result_df = repeated_lines(spark, small_dir)
    assert row_multiset(result_df.drop("n_runs")) == reference_line_dedup(
        read_sample_rows(small_dir), LineRunThreshold()
    )
    assert (
        result_df.filter("n_runs > 0").count()
        == result_df.filter("n_removed > 0").count()
        > 0
    )
