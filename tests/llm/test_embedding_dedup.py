"""Test the grid order join against a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from launchcast.llm import grid_order
from launchcast.llm.definitions import EMBEDDING_GROUPS_SQL
from launchcast.llm.embedding_dedup import near_duplicate_vectors
from launchcast.llm.grid_order import find_candidate_block_pairs
from launchcast.llm.queries import embedding_groups
from launchcast.sources.tables import create_local_df
from tests.llm.corpora import row_multiset, run_corpus_sql, read_sample_rows
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_groups(
    vectors: np.ndarray, labels: np.ndarray, min_cosine: float
) -> Counter:
    norms = np.linalg.norm(vectors, axis=1)
    ids = np.arange(len(vectors))
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine) & (
        labels[:, None] == labels
    )
    component_ids = ids
    while (
        component_ids
        != (component_ids := np.where(adjacency, component_ids, len(ids)).min(axis=1))
    ).any():
        pass
    return Counter(
        zip(
            ids,
            adjacency.sum(axis=1) - 1,
            component_ids,
            component_ids == ids,
            strict=True,
        )
    )


@pytest.mark.usefixtures("both_join_paths")
def test_chains_clusters_and_duplicates_across_blocks_match_brute_force(
    spark, monkeypatch
):
    for name, value in {
        "BLOCK_BYTES": 40 * 12 * 8,
        "LEAF_VECTORS": 7,
        "FAN_OUT": 4,
    }.items():
        monkeypatch.setattr(grid_order, name, value)
    rng = np.random.default_rng(0)
    anisotropic = rng.normal(size=(900, 12)) * 0.7 ** np.arange(12)
    cluster = rng.normal(size=12) + 0.13 * rng.normal(size=(500, 12))
    angles = np.arange(15) * 0.19
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (10, 0)))
    vectors = np.vstack(
        [
            anisotropic,
            cluster,
            chain,
            np.tile(cluster[0], (200, 1)),
            anisotropic[:50] * 3,
        ]
    )
    labels = np.append(rng.integers(2, size=900), np.zeros(len(vectors) - 900, int))
    order = rng.permutation(len(vectors))
    vectors, labels = vectors[order], labels[order]

    embeddings_df = create_local_df(
        spark, zip(range(len(labels)), vectors, labels, strict=True), EMBEDDINGS_SCHEMA
    ).repartition(3)
    expected = reference_groups(vectors, labels, 0.98)
    assert (
        row_multiset(near_duplicate_vectors(embeddings_df)) == expected
        and len({row[1] for row in expected}) > 100
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    cases = [
        ((n, vector, 1), (n, 0, n, True))
        for n, vector in enumerate(invalid_vectors * 2, 100)
    ]
    cases += [
        ((1, [1.0, 0.0], None), (1, 0, 1, True)),
        ((2, [1.0, 0.0], None), (2, 0, 2, True)),
        ((3, [1e300, 1e298], 1), (3, 2, 3, True)),
        ((4, [1e-300, 0.0], 1), (4, 2, 3, False)),
        ((None, [5.0, 0.0], 1), (None, 2, 3, False)),
        ((None, [0.0, 5.0], 1), (None, 0, None, True)),
        ((5, [1.0, 0.0, 0.0], 1), (5, 0, 5, True)),
        *[((6, [1.0, 0.0], 2), (6, 1, 6, True))] * 2,
        ((7, [1.0, 0.0, 0.0, 0.0], 1), (7, 1, 7, True)),
        ((8, [49.0, 7.0, 7.0, 1.0], 1), (8, 1, 7, False)),
        ((9, [49.0, -7.0, -7.0, -1.0000001], 1), (9, 0, 9, True)),
        ((10, [0.0] * 5000 + [1.0], 1), (10, 1, 10, True)),
        ((11, [0.0] * 5000 + [2.0], 1), (11, 1, 10, False)),
    ]
    embeddings_df = create_local_df(spark, [row for row, _ in cases], EMBEDDINGS_SCHEMA)
    conflicting_cols = [
        lit("x").alias(name)
        for name in ("vector", "group", "key", "point", "count", "n_links", "kept")
    ]
    assert row_multiset(
        near_duplicate_vectors(embeddings_df.select("*", *conflicting_cols))
    ) == Counter(expected for _, expected in cases)


@pytest.mark.usefixtures("many_partitions")
def test_pairs_exactly_the_blocks_with_bounding_boxes_within_radius(spark, monkeypatch):
    monkeypatch.setattr(grid_order, "FAN_OUT", 5)
    low = np.cumsum(np.random.default_rng(1).normal(0, 0.2, (120, 3)), axis=0)
    high, groups = low + 0.1, np.arange(120) // 90
    rows = zip(groups.astype(str), range(120), low, high, strict=True)
    boxes_df = create_local_df(
        spark, rows, "group string, block bigint, low array<double>, high array<double>"
    )
    gaps = np.maximum(low[:, None] - high, low - high[:, None]).clip(0)
    is_candidate = np.triu(
        (np.linalg.norm(gaps, axis=2) <= 0.2) & (groups[:, None] == groups)
    )
    assert (
        row_multiset(find_candidate_block_pairs(boxes_df, 0.2))
        == Counter(map(tuple, np.argwhere(is_candidate)))
        and 120 < is_candidate.sum() < 400
    )


def test_query_matches_reference_sql_with_injected_near_duplicates(
    spark, small_dir, tmp_path
):
    rows, rng = read_sample_rows(
        small_dir, "embeddings", ("vec_id", "embedding", "label")
    ), np.random.default_rng(2)
    rows += [
        (-n, rng.normal(vector, 0.02), label)
        for n, (_, vector, label) in enumerate(rows[:9] * 9, 1)
    ]
    create_local_df(
        spark, rows, EMBEDDINGS_SCHEMA.replace("double", "float")
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = run_corpus_sql(str(tmp_path), EMBEDDING_GROUPS_SQL)
    assert_same_rows(embedding_groups(spark, str(tmp_path)), expected)
    assert len(set(expected["n_links"].to_pylist())) > 4
