"""Test queries on small synthetic datasets against manually calculated results."""

import json

import pytest

from launchcast.plans.cleaning.queries import catalog_report, recent_reviews
from launchcast.plans.collection.queries import crawl_failures, resume_collection
from launchcast.plans.scoring.queries import encode_scenarios
from tests.awkward_tables import envelope, game, listing, record, responses
from tests.support import collect_by_key, timestamp_at_minute, write_tables


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(tuple(row.values()) for row in df.toArrow().to_pylist())


def review(review_id: int, appid: int, at: int = 0) -> dict:
    text_fields = {"lang": "english", "review": f"r{review_id}"}
    return {
        "review_id": review_id,
        "appid": appid,
        "created_at": timestamp_at_minute(at),
    } | text_fields


@pytest.fixture(scope="module")
def crawl_dir(tmp_path_factory):
    page_body = json.dumps({appid: {"name": f"Game {appid}"} for appid in (1, 2, 3, 4)})
    response_rows = responses(
        (2, "details", 1, 500, None),
        (2, "details", 2, None, None),
        (3, "details", 1, 200, envelope(3, type="dlc")),
        (4, "details", 1, 200, envelope(4)),
        (4, "stats", 2, 200, "cut off"),
        (4, "store", 3, 429, None),
        (9, "details", 1, 404, None),
    )
    pages = [listing(1, 0, None, status=503), listing(2, 0, page_body)]
    return write_tables(
        tmp_path_factory.mktemp("crawl"),
        listing_pages=pages * 2,
        responses=response_rows * 2,
    )


@pytest.fixture(scope="module")
def feeds_dir(tmp_path_factory):
    details = [
        game(1, 1, is_free=True),
        game(2, 2, date="2021", price_overview={"initial": 1000}),
        game(3, 3, date=None),
        game(4, 4, price_overview={"initial": 50_000}),
        game(5, 5, coming_soon=True),
    ]
    stats = [
        record(1, 1, positive="1", negative="NA", ccu="1,204"),
        record(1, 2, at=1, positive="900", negative="100", userscore="12.0"),
        record(3, 3, positive="5", price="2000", userscore="3"),
        record(5, 4),
        record(8, 5),
    ]
    reviews = [review(review_id, 1, at=review_id // 2) for review_id in range(200)] + [
        review(170, 1, at=85)
    ] * 3
    feeds = {
        "game_details": details,
        "game_stats": stats + stats[:1],
        "user_reviews": reviews,
    }
    return write_tables(tmp_path_factory.mktemp("feeds"), **feeds)


@pytest.fixture(scope="module")
def scores_dir(tmp_path_factory):
    scores_by_run = {
        ("a", 0, "test", None): [(1, 0.9), (1, 0.8), (0, 0.65), (1, 0.5), (0, 0.2)],
        ("a", 1, "validation", None): [(1, 0.9), (1, 0.5), (0, 0.6), (0, 0.1)],
        ("b", 0, "validation", None): [(1, 0.4), (0, 0.3)],
        ("a", 0, "cv", 0): [(1, 0.5), (0, 0.5)],
        ("a", 1, "cv", 0): [(1, 0.9), (0, 0.1)],
        ("a", 1, "cv", 1): [(1, 0.3), (0, 0.3)],
    }
    scores = [
        (*run, *score)
        for run, run_scores in scores_by_run.items()
        for score in run_scores
    ]
    rows = [
        dict(
            zip(
                ("model", "candidate", "split", "fold", "y_true", "probability"),
                score,
                strict=True,
            )
        )
        | {
            "score_id": index,
            "appid": index,
            "scored_at": timestamp_at_minute(0),
            "params": f"settings {score[1]}",
        }
        for index, score in enumerate(scores)
    ]
    return write_tables(tmp_path_factory.mktemp("scores"), score_log=rows * 2)


def test_resume_collection_returns_pending_requests(spark, crawl_dir):
    assert collect_sorted_rows(resume_collection(spark, crawl_dir)) == [
        (1, "details", 0, None, None),
        (2, "details", 2, None, timestamp_at_minute(2)),
        (4, "reviews", 0, None, None),
        (4, "store", 1, 429, timestamp_at_minute(3)),
    ]


def test_crawl_failures_counts_failed_requests_by_endpoint(spark, crawl_dir):
    assert collect_sorted_rows(crawl_failures(spark, crawl_dir)) == [
        ("details", 3),
        ("listing", 1),
        ("store", 1),
    ]


def test_recent_reviews_deduplicates_at_limit_boundary(spark, feeds_dir):
    assert collect_by_key(recent_reviews(spark, feeds_dir))[1]["reviews"] == [
        f"r{review_id}" for review_id in range(199, 169, -1)
    ]


def test_catalog_report_summarizes_populated_and_empty_tables(
    spark, feeds_dir, tmp_path
):
    assert collect_sorted_rows(catalog_report(spark, feeds_dir)) == [
        (4, 1, 1, 2, 2019, 2021, 132.5, 15)
    ]
    assert collect_sorted_rows(catalog_report(spark, write_tables(tmp_path))) == [
        (0, 0, 0, 0, None, None, None, None)
    ]


def test_encode_scenarios_returns_expected_features(spark, tmp_path):
    inputs = {
        "price_usd": 0.0,
        "release_month": 4,
        "supports_mac": True,
        "supports_linux": False,
        "play_mode": "Mixed",
    }
    genres_and_tags = {
        "primary_genre": "Free To Play",
        "secondary_genres": ["RPG", "RPG", "action"],
        "tags": ["Sci-Fi", "X"],
    }
    rows = [
        {"scenario_id": 1} | inputs | genres_and_tags,
        {"scenario_id": 2, "release_month": 13, "play_mode": "Co-op"},
    ]
    data_dir = write_tables(
        tmp_path,
        scenarios=[row | {"submitted_at": timestamp_at_minute(0)} for row in rows],
    )
    feature_rows = encode_scenarios(spark, data_dir).collect()
    first, second = (
        {
            name: value
            for scenario_id, name, value in feature_rows
            if scenario_id == target_id
        }
        for target_id in (1, 2)
    )

    enabled_flags = "is_free supports_mac genre_free_to_play genre_rpg tag_sci_fi"
    play_mode_flags = (
        "cat_single_player tag_singleplayer cat_multi_player tag_multiplayer"
    )
    expected = dict.fromkeys(f"{enabled_flags} {play_mode_flags}".split(), 1) | {
        "release_month": 4,
        "release_quarter": 2,
    }
    assert (
        len(first) == 36
        and {name: value for name, value in first.items() if value} == expected
    )
    assert len(second) == 30 and {name for name, value in second.items() if value} == {
        "cat_co_op",
        "tag_co_op",
    }
