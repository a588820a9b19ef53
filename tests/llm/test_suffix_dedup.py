import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from launchcast.llm import suffix_dedup
from launchcast.llm.minimizers import AnchorCounter
from launchcast.llm.queries import repeated_strings
from launchcast.llm.suffix_arrays import (
    build_lcp_array,
    argsort_sorted_runs,
    build_suffix_array,
)
from launchcast.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    corpus_order,
    documents,
    random_text,
    read_sample_rows,
)

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"\0" * 9, b"ab" * 10]), min_size=1
).map(b"".join)


def reference_suffix_dedup(rows: list[tuple], length: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=corpus_order):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (substring := data[start : start + length]) in seen:
                removed_mask[start : start + length] = True
            seen.add(substring)
        n_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        clean_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            int(removed_mask.sum()),
            n_spans,
            clean_bytes,
        )
    return [results[row] for row in rows]


def assert_equals_brute_force(
    spark, rows: list[tuple], length: int, shard_bytes: int
) -> None:
    result_df = remove_duplicate_substrings(documents(spark, rows), length, shard_bytes)
    summary_df = result_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans) AS n_spans", "kept"
    )
    assert row_multiset(summary_df) == Counter(reference_suffix_dedup(rows, length))


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_BYTES_STRATEGY, st.integers(1, 120))
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *suffixes], suffixes, strict=False)
    ]
    assert np.array_equal(
        build_lcp_array(data, suffix_array, limit), np.minimum(expected_lcp, limit)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.sampled_from([0, 1, 255])] * 3), min_size=1).map(
            sorted
        ),
        min_size=1,
    )
)
def test_sorted_runs_are_merged(runs):
    strings = [string for run in runs for string in run]
    order = argsort_sorted_runs(
        np.array(strings, np.uint8),
        np.repeat(np.arange(len(runs)) * 7, [len(run) for run in runs]),
    )
    assert order.tolist() == sorted(range(len(strings)), key=strings.__getitem__)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-6, 6))), st.integers(1, 13))
def test_anchor_counter_has_no_false_positives_and_is_exact_with_enough_slots(
    batches, n_slots
):
    anchor_counter = AnchorCounter(n_slots)
    seen = Counter()
    for anchors in batches:
        for anchor, seen_twice in zip(
            anchors, anchor_counter.came_twice(np.array(anchors, np.int64)), strict=True
        ):
            assert seen_twice == (seen[anchor] >= 2) or (
                n_slots < 13 and not seen_twice
            )
            seen[anchor] += 1


def test_passage_occurring_once_per_chunk_is_flagged_as_repeated():
    rng = random.Random(0)
    passage = rng.randbytes(150).hex()
    texts = [rng.randbytes(1 << 19).hex() + passage for _ in range(10)]
    batches = (
        pa.record_batch({"owner": [n], "bytes": [text]}) for n, text in enumerate(texts)
    )
    anchor_batches = list(suffix_dedup._extract_anchors(batches, 100))
    unflagged_counts = Counter(
        anchor
        for batch in anchor_batches
        for anchor in batch.to_pandas().query("not repeats")["anchor"]
    )
    assert len(anchor_batches) == len(texts)
    assert 2 <= max(unflagged_counts.values()) <= 4


@pytest.mark.usefixtures("many_partitions")
def test_substring_in_many_shards_triggers_multilevel_merge(spark, monkeypatch):
    store_calls = []
    original_store = suffix_dedup.store
    monkeypatch.setattr(
        suffix_dedup,
        "store",
        lambda df, purpose: store_calls.append(purpose) or original_store(df, purpose),
    )
    monkeypatch.setattr(suffix_dedup, "STRINGS_PER_MERGE", 400)
    monkeypatch.setattr(suffix_dedup, "COPIES_PER_MERGE", 4)
    rows = [
        (n, f"{random_text(n + 1, 6)} {random_text(0, 25)} {random_text(n + 200, 6)}")
        for n in range(80)
    ]
    assert_equals_brute_force(spark, [*rows, rows[0], rows[9]], 100, 200)
    assert store_calls.count("merged_runs") >= 2


def test_removes_only_later_occurrences_of_full_length_substrings(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=100))
    rows = [
        (5, f"<{passage}>"),
        (7, f"é{passage}é"),
        (8, f"[{passage[:99]}]"),
        (9, passage[:50]),
        (10, passage[50:]),
    ]
    actual = dict(
        remove_duplicate_substrings(documents(spark, [*rows, (11, "z" * 101)]))
        .select("doc_id", "kept")
        .collect()
    )
    assert actual == {doc_id: text.encode() for doc_id, text in rows} | {
        7: "éé".encode(),
        11: b"z",
    }


@pytest.mark.usefixtures("both_join_paths")
@pytest.mark.parametrize("shard_bytes", [1500, 1 << 19])
def test_frequent_passage_and_edge_cases_match_brute_force(spark, shard_bytes):
    frequent_passage = random_text(0, 11)
    rows = [
        (
            n,
            f"{random_text(n % 17 + 1, 9)} {frequent_passage} {random_text(n % 23 + 50, 9)}",
        )
        for n in range(300)
    ]
    rows += [(400 + n, random_text(99, 40)) for n in range(100)] + [
        (600, "abcde" * 22),
        (601, "🎮é" * 500),
        *EDGE_CASE_ROWS,
    ]
    assert_equals_brute_force(spark, rows, 100, shard_bytes)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("length", [8, 13])
def test_random_duplicates_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randrange(80), "".join(rng.choices("ab", k=rng.randrange(60))))
        for _ in range(120)
    ]
    assert_equals_brute_force(spark, rows, length, 200)


def test_query_matches_brute_force(spark, small_dir):
    expected = [
        (*row[:4], sha256(row[4]).hexdigest())
        for row in reference_suffix_dedup(read_sample_rows(small_dir), 100)
    ]
    assert row_multiset(repeated_strings(spark, small_dir)) == Counter(expected)
