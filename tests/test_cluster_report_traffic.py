"""Tests that cluster reports avoid broadcast joins that would collect per-game tables to the driver."""

import pytest

from launchcast.plans.discovery import queries
from launchcast.plans.discovery.jobs import discover_structure
from tests.game_joins import N_GAMES, track_game_join_types, write_feeds


@pytest.mark.parametrize("is_stored", [False, True], ids=["fitted", "stored"])
def test_topic_profile_does_not_broadcast_game_tables(
    spark, tmp_path, monkeypatch, is_stored
):
    data_dir = write_feeds(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    join_types = track_game_join_types(spark, monkeypatch)
    if is_stored:
        discover_structure(spark, data_dir, out_dir)
    profile = queries.cluster_topic_profile(spark, data_dir, out_dir).collect()
    assert len(profile) == 60 and sum(
        row.n_games * row.mean_share for row in profile
    ) == pytest.approx(N_GAMES)
    assert join_types == {"SortMergeJoin"}


@pytest.mark.parametrize(
    ("name", "n_rows"), [("success_by_cluster", 6), ("game_landscape", N_GAMES)]
)
def test_joins_games_to_clusters_without_broadcast(
    spark, tmp_path, monkeypatch, name, n_rows
):
    join_types = track_game_join_types(spark, monkeypatch)
    assert len(getattr(queries, name)(spark, write_feeds(tmp_path)).collect()) == n_rows
    assert join_types == {"SortMergeJoin"}
