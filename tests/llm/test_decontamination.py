import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from launchcast.llm import decontamination
from launchcast.llm.automaton import SuffixAutomaton
from launchcast.llm.corpus import store
from launchcast.llm.decontamination import decontaminate
from launchcast.llm.definitions import BENCHMARK_OVERLAP_SQL
from launchcast.llm.queries import benchmark_overlap
from launchcast.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, run_sql

ITEMS_SCHEMA = "item_id bigint, text string"
WORDS_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def build_ngram_index(
    items: list[tuple[str, tuple]], ngram_size: int
) -> dict[tuple, set[str]]:
    ngram_index = defaultdict(set)
    for item_id, words in items:
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    return ngram_index


def find_occurrences(
    words: tuple, ngram_index: dict[tuple, set[str]]
) -> set[tuple[int, int, str]]:
    return {
        (start, start + length, item_id)
        for length in set(map(len, ngram_index))
        for start in range(len(words) - length + 1)
        for item_id in ngram_index.get(words[start : start + length], ())
    }


def reference_overlaps(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = build_ngram_index(
        [
            ("" if item_id is None else str(item_id), tokenize_words(text))
            for item_id, text in items
        ],
        13,
    )
    results = []
    for doc_id, text in rows:
        matches = find_occurrences(words := tokenize_words(text), ngram_index)
        n_hit = len(
            {position for start, end, _ in matches for position in range(start, end)}
        )
        item_ids = tuple(sorted({item_id for *_, item_id in matches}))
        results.append(
            (
                doc_id,
                len(words),
                n_hit,
                item_ids,
                n_hit > 0 and 20 * n_hit >= len(words),
            )
        )
    return results


@settings(deadline=None, max_examples=500)
@given(st.lists(WORDS_STRATEGY, max_size=5), WORDS_STRATEGY, st.integers(1, 6))
def test_automaton_matches_reference_ngram_index(item_words, doc_words, ngram_size):
    items = [(str(i), words) for i, words in enumerate(item_words)]
    automaton = SuffixAutomaton.build(items, ngram_size)
    vocabulary = automaton.vocabulary.to_pylist()
    in_vocab_words = tuple(word for word in doc_words if word in vocabulary)
    matches = automaton.windows_in(map(vocabulary.index, in_vocab_words))
    item_matches = {
        (start, end, item_id)
        for start, end, state in matches
        for item_id in automaton.items_of([state])
    }
    assert item_matches == find_occurrences(
        in_vocab_words, build_ngram_index(items, ngram_size)
    )


@pytest.mark.usefixtures("both_join_paths")
@pytest.mark.parametrize(
    "sizes",
    [(1000, 1), (12, 24), (12, 4)],
    ids=["one automaton", "one pass", "several passes"],
)
def test_single_and_multiple_automata_match_brute_force(spark, sizes):
    items = [
        (2, random_text(1, 30)),
        (10, random_text(1, 15)),
        (3, "Two, WORDS"),
        (4, None),
        (5, "?!"),
        (None, random_text(9008, 13)),
    ]
    rows = [
        (1, random_text(1, 30).replace(" ", ",\n").replace("k", "K")),
        (2, f"{random_text(1, 12)} breaks off"),
        (3, f"{random_text(3, 247)} {random_text(1, 13)}"),
        (4, f"{random_text(3, 248)} {random_text(1, 13)}"),
        (5, f"two_words {random_text(1, 14)} two"),
        (6, "words"),
        *EDGE_CASE_ROWS,
    ]
    result_df = decontaminate(
        documents(spark, rows),
        create_local_df(spark, items * 2, ITEMS_SCHEMA),
        13,
        5,
        *sizes,
    )
    assert row_multiset(
        result_df, "doc_id", "n_words", "n_hit", "items", "contaminated"
    ) == Counter(reference_overlaps(rows, items))


def test_multi_pass_decontamination_stores_hits_without_text(spark, monkeypatch):
    stored_dfs = []

    def spy_store(df, purpose):
        stored_dfs.append(store(df, purpose))
        return stored_dfs[-1]

    monkeypatch.setattr(decontamination, "store", spy_store)
    items_df = create_local_df(
        spark, [(n, random_text(n, 20)) for n in range(4)], ITEMS_SCHEMA
    )
    docs_df = documents(spark, [(n, random_text(n, 40)) for n in range(50)]).selectExpr(
        "*", "1 AS hits", "doc_id AS own"
    )
    result_df = decontaminate(
        docs_df, items_df, words_per_automaton=20, automata_per_pass=1
    )
    assert row_multiset(result_df, "own", "n_hit") == Counter(
        (n, 20 if n < 4 else 0) for n in range(50)
    )
    assert ["text" in df.columns for df in stored_dfs] == [False] * 3
    assert 0 < sum(df.count() for df in stored_dfs) <= 4
    assert (
        decontaminate(docs_df, items_df, words_per_automaton=20)
        .filter("contaminated")
        .count()
        == 4
        and len(stored_dfs) == 3
    )


def test_removes_long_hits_from_all_docs_and_short_hits_only_from_contaminated_docs(
    spark,
):
    passage = random_text(1, 20)
    filler = random_text(2, 600)
    rows = [
        (1, f"é {passage}! and two words, {filler}"),
        (2, "Just two words."),
        (3, None),
        (4, filler),
    ]
    result_df = decontaminate(
        documents(spark, rows),
        create_local_df(spark, [(1, passage), (2, "two words")], ITEMS_SCHEMA),
    )
    expected = {1: f"é ! and two words, {filler}", 2: "Just .", 3: None, 4: filler}
    assert dict(result_df.select("doc_id", "clean_text").collect()) == expected


def test_empty_benchmark_produces_no_hits(spark):
    result_df = decontaminate(
        documents(spark, [(1, "some words")]), create_local_df(spark, [], ITEMS_SCHEMA)
    )
    assert row_multiset(result_df, "n_words", "n_hit", "contaminated") == {
        (2, 0, False): 1
    }


def test_query_matches_brute_force(spark, small_dir):
    overlaps = reference_overlaps(
        read_sample_rows(small_dir),
        read_sample_rows(small_dir, "benchmark", ("item_id", "text")),
    )
    expected = [
        (*row[:3], len(row[3]), sha256(",".join(row[3]).encode()).hexdigest(), row[4])
        for row in overlaps
    ]
    assert row_multiset(benchmark_overlap(spark, small_dir)) == Counter(
        expected
    ) and any(row[4] for row in overlaps)


def test_query_matches_reference_sql(spark, small_dir):
    views = [
        f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet';"
        for name in ("documents", "benchmark")
    ]
    assert_same_rows(
        benchmark_overlap(spark, small_dir),
        run_sql(small_dir, "".join(views) + BENCHMARK_OVERLAP_SQL),
    )
