"""Test the filter audit against applying the filters sequentially in every order. All text is synthetic."""

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from launchcast.llm import filter_audit
from launchcast.llm.corpus import SCHEMAS, identity
from launchcast.llm.definitions import FILTER_INTERACTIONS_SQL
from launchcast.llm.filter_audit import audit_filter_orders, failure_combinations
from launchcast.llm.queries import filter_interactions
from launchcast.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, random_text, run_corpus_sql
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def numbered_words(n_distinct: int, n_words: int) -> str:
    return " ".join(f"w{i % n_distinct}" for i in range(n_words))


BOUNDARY_TEXTS = [
    numbered_words(*sizes) for sizes in ((99, 99), (100, 100), (80, 100), (79, 100))
]
BOUNDARY_TEXTS += [
    "Aéééé\U0001f3aeéééé",
    "Aéééé\U0001f3aeééé",
    "a a\x1ca",
    f"{numbered_words(150, 150)} |",
]
ROWS = [(*row, "xx") for row in EDGE_CASE_ROWS]
ROWS += [
    (n, text, ("xx", None, "", "yy")[n % 4])
    for n, text in enumerate([*BOUNDARY_TEXTS, "", *BOUNDARY_TEXTS])
]
ROWS += [(n, random_text(1, 120), "hot") for n in range(100, 140)] + [
    (200, numbered_words(120, 120), "clean")
]
LABELS = [(n, n % 2, n % 3 % 2) for n in range(0, 120)] + [
    (9008, 1, None),
    (9008, 0, 1),
    (None, 1, 1),
    (77777, 1, 1),
]


def reference_audit(rows: list[tuple], labels: list[tuple]) -> Counter:
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )

    def get_failed_filters(doc_id: int | None, text: str) -> set[str]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier_texts = [
            other_text or ""
            for n, other_text, _ in rows
            if n is not None and (doc_id is None or n < doc_id)
        ]
        checks = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(set(text) & set("#$%&*|")),
            "E": text in earlier_texts,
        }
        return {name for name, fails in checks.items() if fails}

    evaluated_docs = [
        (n, lang or "", get_failed_filters(n, text or "")) for n, text, lang in rows
    ]
    audit_rows = []
    shapley = Counter()
    for group in {group for _, group, _ in evaluated_docs}:
        group_docs = [
            (n, failed) for n, doc_group, failed in evaluated_docs if doc_group == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = group_docs
            for step, name in enumerate(order, 1):
                removed_ids, remaining = [
                    n for n, failed in remaining if name in failed
                ], [doc for doc in remaining if name not in doc[1]]
                failure_sets = [failed for _, failed in group_docs if name in failed]
                removed_by_label = [
                    sum(n in labeled_ids for n in removed_ids)
                    for labeled_ids in (good_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({name}),
                    *removed_by_label,
                )
                audit_rows.append((group, order, step, name, *counts))
                shapley[group, name] += len(removed_ids)
    return Counter((*row, shapley[row[0], row[3]]) for row in audit_rows)


@pytest.mark.usefixtures("both_join_paths")
def test_edge_case_rows_with_conflicting_columns_match_sequential_filtering(spark):
    conflicting_cols = [
        lit("x").alias(name)
        for name in ("part", "words", "failed", "_doc", "_slice", "n", "good")
    ]
    docs_df = create_local_df(spark, ROWS, DOCS_SCHEMA)
    labels_df = create_local_df(spark, LABELS, SCHEMAS["labels"])
    combinations_df = failure_combinations(
        docs_df.repartition(3).select("*", *conflicting_cols),
        labels_df.select("*", *conflicting_cols),
    )
    assert row_multiset(audit_filter_orders(combinations_df)) == reference_audit(
        ROWS, LABELS
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        filter_audit, "identity", lambda: [identity()[0], lit(7).alias("_version")]
    )
    rows = [(n, f"text {n % 3}", "xx") for n in range(5)]
    combinations_df = failure_combinations(
        create_local_df(spark, rows, DOCS_SCHEMA),
        create_local_df(spark, [], SCHEMAS["labels"]),
    )
    assert row_multiset(combinations_df, "failed", "n_documents") == Counter(
        [(0, 0), (0b00001, 3), (0b10001, 2)]
    )


def test_supports_custom_rules_and_grouping_column(spark):
    rules = {"Q": lambda text, words: text.contains("?")}
    docs_df = create_local_df(
        spark,
        [(1, "a?", 5), (2, "a?", 5), (3, "b", 5)],
        "doc_id int, text string, year int",
    )
    combinations_df = failure_combinations(
        docs_df, create_local_df(spark, [], SCHEMAS["labels"]), "year", rules
    )
    expected = [
        ("5", "QE", 2, 3),
        ("5", "QE", 0, 1),
        ("5", "EQ", 1, 1),
        ("5", "EQ", 1, 3),
    ]
    assert row_multiset(
        audit_filter_orders(combinations_df, rules),
        "part",
        "filter_order",
        "removed",
        "shapley",
    ) == Counter(expected)


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        filter_interactions(spark, small_dir),
        run_corpus_sql(small_dir, FILTER_INTERACTIONS_SQL),
    )
