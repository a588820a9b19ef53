from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from launchcast.llm import components, skew
from launchcast.llm.anchors import BLOCK_CODES, find_hamming_pairs, with_anchors
from launchcast.llm.components import connected_components
from launchcast.llm.queries import simhash_groups
from launchcast.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from launchcast.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    corpus_order,
    documents,
    random_text,
    read_sample_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple[tuple, int, tuple]]:
    """Return each row with its fingerprint and the first row of its near-duplicate group."""
    rows = sorted(rows, key=corpus_order)
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    adjacency, roots = np.bitwise_count(
        fingerprints[:, None] ^ fingerprints
    ) <= 2, np.arange(len(rows))
    while (roots != (roots := np.where(adjacency, roots, len(rows)).min(axis=1))).any():
        pass
    return [
        (row, int(fingerprint), rows[root])
        for row, fingerprint, root in zip(rows, fingerprints, roots, strict=True)
    ]


@settings(deadline=None)
@given(st.lists(st.text("aAÉé \n\x1c ", max_size=30), min_size=1, max_size=6))
def test_fingerprints_match_reference(texts):
    assert compute_fingerprints(pa.array(texts), 3).view(np.uint64).tolist() == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "residents_per_slice"), [(2, 256), (2, 3), (3, 256)]
)
def test_hamming_pairs_match_brute_force(
    spark, monkeypatch, max_distance, residents_per_slice
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", residents_per_slice)
    rng = np.random.default_rng(max_distance)
    fingerprints = np.append(rng.integers(-(2**63), 2**63, 150), [0, -1])
    for _ in range(4):
        fingerprints = np.union1d(
            fingerprints, fingerprints ^ 1 << rng.integers(64, size=len(fingerprints))
        )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    actual = Counter(
        tuple(sorted(pair))
        for pair in find_hamming_pairs(fingerprints_df, max_distance).collect()
    )
    within_distance = np.triu(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance,
        1,
    )
    assert actual == Counter(
        map(tuple, fingerprints[np.argwhere(within_distance)].tolist())
    )


def test_each_fingerprint_maps_to_one_nearby_anchor_with_few_collisions(spark):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    anchors_pdf = with_anchors(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 0
    ).toPandas()
    assert (
        sorted(anchors_pdf.fingerprint) == sorted(fingerprints)
        and anchors_pdf.anchor.nunique() >= len(fingerprints) - 2
    )
    differences = (anchors_pdf.fingerprint ^ anchors_pdf.anchor).to_numpy()
    for code in BLOCK_CODES:
        assert np.bitwise_count(differences % 2**code.n_bits).max() == code.radius
        differences = differences >> code.n_bits


@pytest.mark.usefixtures("many_partitions")
def test_components_span_long_chains_and_hubs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 50)
    chain_edges = [(n, n + 1) for n in range(400)]
    hub_edges = [(-1, -n) for n in range(2, 300)]
    result_pdf = connected_components(
        create_local_df(
            spark, [*chain_edges, *hub_edges, (900, 901)], "a bigint, b bigint"
        )
    ).toPandas()
    members = sorted(
        sorted(group) for _, group in result_pdf.groupby("component")["node"]
    )
    assert members == [list(range(-299, 0)), list(range(401)), [900, 901]]


@pytest.mark.usefixtures("both_join_paths")
def test_groups_and_deduplicated_rows_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, random_text(n % 3, 700 + n // 3 * 4)) for n in range(90)),
    ]
    rows += [(n, "a b") for n in range(90, 150)]
    expected = reference_groups(rows)
    docs = documents(spark, rows)
    assert (
        len({fingerprint for _, fingerprint, _ in expected})
        > len({first_row for *_, first_row in expected}) + 10
    )
    groups = row_multiset(find_near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == Counter((row[0], first_row[0]) for row, _, first_row in expected)
    assert row_multiset(drop_near_duplicates(docs)) == Counter(
        {first_row for *_, first_row in expected}
    )


def test_query_matches_brute_force(spark, small_dir):
    expected = [
        (row[0], f"{fingerprint:016x}", first_row[0])
        for row, fingerprint, first_row in reference_groups(read_sample_rows(small_dir))
    ]
    assert row_multiset(simhash_groups(spark, small_dir)) == Counter(expected)
