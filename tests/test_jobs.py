"""Tests for the output files of the data jobs and their behavior on rerun."""

import csv
import json
import logging
from pathlib import Path

import pytest

from launchcast import cli
from launchcast.plans import inputs
from launchcast.plans.cleaning.jobs import clean_catalog
from launchcast.plans.collection.jobs import (
    catalog_from_crawl,
    collect_feeds,
    sample_games,
)
from launchcast.plans.reports.jobs import REPORT_CHARTS, describe_catalog
from tests.awkward_tables import EDGE_CASE_TABLES, game
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    write_tables,
)


def read_json_records(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in directory.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]


def read_csv_appids(directory: Path) -> list[int]:
    return [
        int(row["appid"])
        for part in directory.glob("part-*")
        for row in csv.DictReader(part.open(newline=""))
    ]


def test_collect_feeds_deduplicates_accepted_games_and_overwrites_output(
    spark, tmp_path, caplog
):
    data_dir = write_tables(tmp_path / "data", **EDGE_CASE_TABLES)
    out_dir = tmp_path / "out"
    with caplog.at_level(logging.WARNING, "launchcast"):
        collect_feeds(spark, data_dir, str(out_dir), reviews_per_game=2)
    assert "Failed fetches" in caplog.text

    details = {
        record["appid"]: record
        for record in read_json_records(out_dir / inputs.DETAILS_FILE)
    }
    assert sorted(details) == [1, 2, 6, 9, 11, 22]
    assert details[1]["genres"] == [1, {"description": 2}, "x", None]
    assert sorted(read_csv_appids(out_dir / inputs.STATS_FILE)) == [1, 6, 11]
    [page] = read_json_records(out_dir / inputs.PAGES_FILE)
    assert page == {
        "appid": 1,
        "description": None,
        "user_tags": [],
        "n_screenshots": 0,
    }
    reviews = {
        record["appid"]: record["reviews"]
        for record in read_json_records(out_dir / inputs.REVIEWS_FILE)
    }
    assert reviews == dict.fromkeys(details, []) | {1: ["0", "1"]}

    no_responses_dir = write_tables(
        tmp_path / "later", listing_pages=EDGE_CASE_TABLES["listing_pages"]
    )
    assert (
        collect_feeds(spark, no_responses_dir, str(out_dir))
        .filter("accepted OR has_stats OR n_reviews >= 0")
        .isEmpty()
    )
    collect_feeds(spark, no_responses_dir, str(tmp_path / "new"), limit=3)
    assert sorted(path.name for path in (tmp_path / "new").iterdir()) == [
        inputs.DETAILS_FILE,
        inputs.GAME_LIST_FILE,
    ]
    assert len(read_csv_appids(tmp_path / "new" / inputs.GAME_LIST_FILE)) == 3


def test_catalog_from_crawl_matches_sql_definitions(spark, small_dir):
    catalog = collect_by_key(catalog_from_crawl(spark, small_dir))
    listed_appids = set(
        run_sql_definition(small_dir, "list_games")["appid"].to_pylist()
    )
    released_games = [
        row
        for row in run_sql_definition(small_dir, "unwrap_details").to_pylist()
        if not row["coming_soon"]
    ]
    assert {appid: (row["name"], row["genres"]) for appid, row in catalog.items()} == {
        row["appid"]: (row["name"], row["genres"])
        for row in released_games
        if row["appid"] in listed_appids
    }
    for query, column in (("unpack_stats", "n_tags"), ("unpack_reviews", "reviews")):
        expected = {
            row["appid"]: row[column]
            for row in run_sql_definition(small_dir, query).to_pylist()
        }
        assert all(row[column] == expected.get(appid) for appid, row in catalog.items())


def test_sample_games_writes_sampled_appids(spark, small_dir, tmp_path):
    games = collect_by_key(sample_games(spark, small_dir, str(tmp_path)))
    sampled_appids = sorted(appid for appid, row in games.items() if row["sampled"])
    assert sorted(games) == sorted(
        run_sql_definition(small_dir, "list_games")["appid"].to_pylist()
    )
    assert len(sampled_appids) == 100 and sampled_appids == sorted(
        read_csv_appids(tmp_path / inputs.GAME_LIST_FILE)
    )


def test_catalog_keeps_all_columns_when_optional_feeds_are_missing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", game_details=[game(1, 1)])
    for name in ("store_pages", "user_reviews"):
        (tmp_path / "data" / f"{name}.parquet").unlink()
    [row] = clean_catalog(spark, data_dir, str(tmp_path / "out")).collect()
    assert len(row) == 56
    assert (
        row.store_user_tags,
        row.reviews,
        row.n_reviews_scraped,
        row.is_successful,
    ) == (None, None, 0, None)
    assert (
        spark.read.parquet(str(tmp_path / "out/reports/catalog_summary"))
        .first()
        .n_games
        == 1
    )


def test_report_tables_match_individual_queries(spark, small_dir, tmp_path):
    describe_catalog(spark, small_dir, str(tmp_path))
    for name in set(REPORT_CHARTS) - {"summary"}:
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "reports" / name)),
            run_sql_definition(small_dir, name),
        )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("describe_catalog", 1),
        ("success_by_language_bin", 6),
        ("prerelease_correlations", 81),
        ("run_report", 16),
        ("leakage_audit", 55),
        ("feature_defaults", 0),
        ("standardize_features", 0),
        ("balanced_weights", 0),
        ("discover_structure", 0),
        ("tag_neighbors", 0),
        ("backtest_by_year", 0),
        ("compare_model_versions", 0),
        ("stream_genre_success", 0),
    ],
)
def test_empty_tables(spark, tmp_path, name, n_rows):
    assert (
        len(cli.discover_commands()[name](spark, write_tables(tmp_path)).collect())
        == n_rows
    )
