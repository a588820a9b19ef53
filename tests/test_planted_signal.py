"""End-to-end tests of the ML queries on synthetic feeds that mix a planted signal with edge-case rows."""

import random

import pandas as pd
import pytest
from launchcast.plans.discovery import queries as discovery
from tests.awkward_tables import EDGE_CASE_TABLES, game, record
from tests.support import write_tables

PLANTED_APPIDS = range(1000, 1300)


def get_game_kind(appid):
    return appid % 6


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write feeds for six kinds of game with distinct tags and words. A game succeeds if it is cheap or runs on a Mac."""
    rng = random.Random(9)
    feeds = {name: list(rows) for name, rows in EDGE_CASE_TABLES.items()}
    for appid in PLANTED_APPIDS:
        kind_terms = ["abcdef"[get_game_kind(appid)] + suffix for suffix in "pqrstu"]
        price_cents = rng.randrange(100, 6000)
        supports_mac = rng.random() < 0.3
        details = {
            "price_overview": {"initial": price_cents},
            "platforms": {"mac": supports_mac},
        }
        description = " ".join(rng.choices(kind_terms, k=20))
        feeds["game_details"].append(
            game(appid, appid, short_description=description, **details)
        )
        positive = "900" if price_cents < 2500 or supports_mac else "100"
        feeds["game_stats"].append(
            record(appid, 10_000 + appid, positive=positive, negative="100")
        )
        feeds["store_pages"].append(
            record(
                appid, 20_000 + appid, user_tags=["Indie", *rng.sample(kind_terms, 5)]
            )
        )
    return write_tables(tmp_path_factory.mktemp("planted"), **feeds)


def collect_planted_rows(df) -> pd.DataFrame:
    pdf = df.toPandas()
    return pdf[pdf["appid"].isin(PLANTED_APPIDS)].assign(
        kind=lambda games: get_game_kind(games["appid"])
    )


def test_clusters_match_game_kinds(spark, data_dir):
    games = collect_planted_rows(discovery.tag_clusters(spark, data_dir))
    assert (
        games["cluster_id"].nunique()
        == games.groupby(["kind", "cluster_id"]).ngroups
        == 6
    )


def test_nearest_neighbors_share_game_kind(spark, data_dir):
    pairs = collect_planted_rows(discovery.tag_neighbors(spark, data_dir))
    assert len(pairs) == 15 * len(PLANTED_APPIDS) and pairs["kind"].equals(
        get_game_kind(pairs["neighbor_appid"])
    )


def test_pca_projection_separates_game_kinds(spark, data_dir):
    games = collect_planted_rows(discovery.tag_principal_map(spark, data_dir))
    for axis in ("map_x", "map_y"):
        assert games.groupby("kind")[axis].var().max() < games[axis].var() / 100


def test_each_dominant_topic_maps_to_one_game_kind(spark, data_dir):
    games = collect_planted_rows(discovery.description_topics(spark, data_dir))
    dominant_topic = games.filter(like="topic_").idxmax(axis=1)
    assert games.groupby(dominant_topic)["kind"].nunique().max() == 1
